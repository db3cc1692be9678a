"""Model input layouts, manifests and alignment.

A layout lists the inputs of a model in order: base features, one-hot groups, and single
names of a stored manifest.  The levels of the groups are a table fitted on the training
rows and stored with the model.  Rows find their levels by joins and get one sparse vector,
so a group can have any number of levels.  A value without a level gives all zeros rather than
an error, and a name that a batch cannot produce is filled with 0 and reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.text import OBJECTIVE_KEYWORDS
from dealscope.operators.features import with_focus_index
from dealscope.operators.encoders import with_positions

OBJECTIVES = [name for name, _ in OBJECTIVE_KEYWORDS]
GROUPS = ["category", "deal_type", "area", "risk", "unit", "sub_unit", "city",
          "cli_ltda", "cli_estadual"]
# Base features and the feature-table column each one reads.
BASE_COLUMNS = {
    "review_quarter": "review_quarter", "won": "won", "focus": "focus_index",
    "seller_probability": "seller_probability", "amount": "amount",
    "lead_weeks": "lead_weeks", "forecast_quarter": "forecast_quarter",
    "current_quarter": "current_quarter", "map_missing": "map_missing",
    "review_year": "review_year", "review_month": "review_month",
    "forecast_year": "forecast_year", "forecast_month": "forecast_month",
    "is_shared": "is_shared", "is_private": "is_private",
    **{name: name for name in OBJECTIVES},
    **{name: name for name in ["cli_comercio", "cli_sa", "cli_secretaria", "cli_tribunal",
                               "cli_federal"]},
}
CATEGORY_GROUPS = ["category", "deal_type", "area", "risk", "unit", "sub_unit", "city"]

# Layouts: ("base", name), ("group", column) or, for stored manifests, ("name", name), in model input order.
Layout = Sequence[tuple[str, str]]
TIMING_LAYOUT = ([("base", n) for n in [
    "review_quarter", "won", "focus", "seller_probability", "amount", "lead_weeks",
    "forecast_quarter", "current_quarter", "map_missing", "review_year", "review_month",
    "forecast_year", "forecast_month", "is_shared", "is_private", "obj_produt", "obj_renov",
    "obj_licen", "obj_reduz"]] + [("group", g) for g in CATEGORY_GROUPS])

WIN_LAYOUT = ([("base", n) for n in [
    "review_quarter", "focus", "seller_probability", "amount", "map_missing", "is_shared",
    "review_year", "review_month", "forecast_year", "forecast_month", "cli_comercio", "cli_sa",
    "cli_secretaria", "cli_tribunal", "cli_federal"]]
    + [("group", "cli_ltda"), ("group", "cli_estadual"), ("base", "is_private")]
    + [("base", n) for n in OBJECTIVES] + [("group", g) for g in CATEGORY_GROUPS])

# Scoring messages carry no deal id, manager or client, so their model uses
# only what the 14 record fields give.
RECORD_LAYOUT = ([("base", n) for n in [
    "review_quarter", "focus", "seller_probability", "amount", "lead_weeks",
    "forecast_quarter", "current_quarter", "map_missing", "review_year", "review_month",
    "forecast_year", "forecast_month", "is_private"] + OBJECTIVES]
    + [("group", g) for g in CATEGORY_GROUPS])

# Names used in the stored feature manifests (the feature_manifest table), and
# the names this package gives the same features.
STORED_NAMES = {
    "Trimestre": "review_quarter",
    "Resultado": "won",
    "Foco": "focus",
    "Probabilidade_ON": "seller_probability",
    "Total_Venda_Original": "amount",
    "time_diff": "lead_weeks",
    "TrimestrePrevisao": "forecast_quarter",
    "current_tr": "current_quarter",
    "HasMap": "map_missing",
    "Cadencia_Ano": "review_year",
    "Cadencia_Mes": "review_month",
    "Previsao_Ano": "forecast_year",
    "Previsao_Mes": "forecast_month",
    "IsShared": "is_shared",
    "isPrivado": "is_private",
    "Objetivo_Produtividade": "obj_produt",
    "Objetivo_Renovacao": "obj_renov",
    "Objetivo_Licenciamento": "obj_licen",
    "Objetivo_Reduzir_Custos": "obj_reduz",
    "Objetivo_win": "obj_windows",
    "Objetivo_Office": "obj_office",
    "Objetivo_Servidores": "obj_servidores",
    "Objetivo_Suporte": "obj_suporte",
    "Objetivo_Nuvem": "obj_nuvem",
    "Objetivo_Seguranca": "obj_seguranca",
    "cliente_comercio": "cli_comercio",
    "cliente_sa": "cli_sa",
    "cliente_secretaria": "cli_secretaria",
    "cliente_tribunal": "cli_tribunal",
    "cliente_federal": "cli_federal",
}
# One-hot prefixes of the stored manifests and this package's group names.
STORED_PREFIXES = {
    "Categoria_ON_": "category_",
    "Tipo_ON_": "deal_type_",
    "Area_Unidade_Negocio_": "area_",
    "Risco_Oportunidade_": "risk_",
    "Unidade_do_Negocio_": "unit_",
    "Sub_Unidade_Negocio_": "sub_unit_",
    "Cidade_": "city_",
    "cliente_ltda_": "cli_ltda_",
    "cliente_estadual_": "cli_estadual_",
}

SENTINEL = -1.0


def translate_stored_name(name: str) -> str:
    """This package's name for a feature named in a stored manifest."""
    if name in STORED_NAMES:
        return STORED_NAMES[name]
    for prefix, ours in STORED_PREFIXES.items():
        if name.startswith(prefix):
            return ours + name[len(prefix):]
    return name


def layout_groups(layout: Layout) -> list[str]:
    return [name for kind, name in layout if kind == "group"]


def level_widths(levels: DataFrame) -> dict[str, int]:
    """Number of levels per column of a table of levels."""
    return {r["source_column"]: r["width"] for r in levels.select("source_column", "width").distinct().collect()}


def input_names(layout: Layout, levels: DataFrame, widths: dict[str, int]) -> DataFrame:
    """The manifest: ``position`` and ``name`` of each input; levels are called '<group>_<level>'."""
    single, groups, at = [], [], 0
    for kind, name in layout:
        (groups if kind == "group" else single).append((at, name))
        at += widths.get(name, 0) if kind == "group" else 1
    spark = levels.sparkSession
    starts = spark.createDataFrame(groups, "_start int, source_column string")
    placed = levels.join(starts, "source_column").select(
        (F.col("_start") + F.col("value_position")).alias("position"), F.concat_ws("_", "source_column", "value").alias("name"))
    return spark.createDataFrame(single, "position int, name string").unionByName(placed)


def resolve(name: str, columns: Sequence[str]) -> Column | None:
    """Expression for a manifest name over a frame with ``columns``; None if it cannot be made."""
    available = set(columns)
    if name in BASE_COLUMNS:
        source = BASE_COLUMNS[name]
        if source not in available:
            return None
        c = F.col(source).cast("double")
        return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(SENTINEL))
    best = None
    for group in GROUPS:
        if name.startswith(group + "_") and group in available:
            if best is None or len(group) > len(best):
                best = group
    if best is None:
        return None
    level = name[len(best) + 1:]
    return F.coalesce((F.col(best).cast("string") == F.lit(level)).cast("double"), F.lit(0.0))


def align(df: DataFrame, manifest: Sequence[str], keep: Sequence[str] = ()
          ) -> tuple[DataFrame, list[str]]:
    """Columns ``_f0..`` in manifest order (missing ones 0.0) and the names that were filled."""
    filled: list[str] = []
    exprs = []
    for i, name in enumerate(manifest):
        expr = resolve(name, df.columns)
        if expr is None:
            filled.append(name)
            expr = F.lit(0.0)
        exprs.append(expr.alias(f"_f{i}"))
    return df.select(*keep, *exprs), filled


def absent_levels(df: DataFrame, manifest: Sequence[str]) -> list[str]:
    """The one-hot names of ``manifest`` whose level no row of ``df`` holds, in its order.

    ``align`` gives these inputs 0.0 in every row.  Levels are compared where the
    rows are; only names of the manifest come back.
    """
    groups = [g for g in GROUPS if g in df.columns]
    names = [n for n in manifest if n not in BASE_COLUMNS and any(n.startswith(g + "_") for g in groups)]
    if not names:
        return []
    held = df.select(F.explode(F.array(*[F.concat(F.lit(g + "_"), F.col(g).cast("string")) for g in groups]))
                     .alias("name")).distinct()
    wanted = df.sparkSession.createDataFrame([(n,) for n in names], "name string")
    absent = {r["name"] for r in wanted.join(held, "name", "left_anti").collect()}
    return [n for n in names if n in absent]


def assemble(df: DataFrame, layout: Layout, levels: DataFrame, widths: dict[str, int], keep: Sequence[str] = ()
             ) -> tuple[DataFrame, list[str]]:
    """A ``features`` vector in layout order next to the ``keep`` columns, and the names that were filled.

    ``levels`` has the levels of the layout's groups and of ``focus``.
    """
    groups = [g for g in layout_groups(layout) if widths.get(g)]
    placed = with_positions(with_focus_index(df, levels, widths), levels, groups, widths)
    single, filled = align(placed, [n for kind, n in layout if kind != "group"], [*keep, *(f"{g}_position" for g in groups)])
    # A column that says how many levels it has spares the encoder a pass over the rows.
    hot = single.select("*", *[
        F.coalesce(f"{g}_position", F.lit(widths[g])).cast("double").alias(
            f"_at_{g}", metadata={"ml_attr": {"type": "nominal", "num_vals": widths[g]}}) for g in groups])
    if groups:
        encoder = OneHotEncoder(inputCols=[f"_at_{g}" for g in groups], outputCols=[f"_hot_{g}" for g in groups],
                                handleInvalid="keep", dropLast=True)
        hot = encoder.fit(hot).transform(hot)
    numbers = iter(range(len(layout)))
    inputs = [f"_hot_{name}" if kind == "group" else f"_f{next(numbers)}" for kind, name in layout
              if kind != "group" or name in groups]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    return assembler.transform(hot).select(*keep, "features"), filled

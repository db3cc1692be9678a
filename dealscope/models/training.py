"""Training flows of the win, timing and record models.

Rows are prepared with the same operators as every other job (cleaned history,
area labels, holdout by deal), features are derived and stored once, levels are
fitted on the training rows only, and Spark ML trains gradient-boosted trees.
Only the fitted trees and the number of levels per column reach the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.dates import same_quarter
from dealscope.functions.labels import won_flag
from dealscope.models.bundle import ModelBundle
from dealscope.models.layout import (RECORD_LAYOUT, Layout, assemble, layout_groups, level_widths,
                                     translate_stored_name)
from dealscope.operators import features as FT
from dealscope.operators import history as H
from dealscope.operators import labels as L
from dealscope.operators import records as RC
from dealscope.operators import split as S
from dealscope.operators.encoders import level_positions
from dealscope.sources.exports import parse_decimal, parse_integer
from dealscope.functions.dates import text_to_timestamp
from dealscope.session import work_dir
from dealscope.sources.tables import manifests

# Boosted trees: 100 rounds of depth-3 trees, learning rate 0.1, 70% of the
# features tried at each split, fixed seed.
GBT_SETTINGS = dict(maxIter=100, maxDepth=3, stepSize=0.1, featureSubsetStrategy="0.7", seed=10)
# Importance forest: 500 trees as deep as Spark grows them, one randomly chosen feature per split, fixed seed.
# Each row's node in every tree is kept between levels; otherwise all rows go down all trees from the root again.
FOREST_SETTINGS = dict(numTrees=500, featureSubsetStrategy="1", seed=30, maxDepth=30, maxMemoryInMB=512,
                       cacheNodeIds=True)

# Review columns the labels and features read; notes, ids and post-outcome
# amounts are left out before anything is materialised.
MODEL_INPUT_COLUMNS = ["row_id", "deal_id", "cadence_id", "cadence_ts", "forecast_ts",
                       "outcome_ts", "outcome", "review_quarter", "focus", "seller_probability",
                       "amount", "category", "deal_type", "area", "business_unit", "sales_unit",
                       "risk", "map_code", "objectives", "client_name", "manager"]


def gbt(label: str) -> GBTClassifier:
    return GBTClassifier(labelCol=label, featuresCol="features", **GBT_SETTINGS)


def forest(label: str) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol=label, featuresCol="features", **FOREST_SETTINGS)


def model_rows(reviews: DataFrame) -> DataFrame:
    """Cleaned history with won, area_won, on_time and the deal-level shared flag.

    The flag comes from all rows of the deal, as it does in scoring.  The result is
    checkpointed to the work folder: fitting the levels, training and evaluation all
    read it, and none of them should redo the deduplication, labelling and joins behind it.
    """
    work_dir(reviews.sparkSession)
    cleaned = L.with_area_won(H.clean_history(reviews.select(*MODEL_INPUT_COLUMNS)))
    return FT.with_shared_flag(cleaned, FT.deal_features(reviews)).withColumn(
        "on_time", same_quarter("outcome_ts", "forecast_ts")).checkpoint(eager=True)


# Fewer rows are not worth a task of their own, and more are too large to be held in memory at once.
ROWS_PER_PARTITION = 10_000
MOST_ROWS_PER_PARTITION = 250_000
# Many trees at once make a row so costly that even small inputs are worth all cores.
FOREST_ROWS_PER_PARTITION = 250


def training_partitions(rows: int, cores: int, many_trees: bool = False) -> int:
    """Partitions of a training input: one per core, more only when they would grow too large.

    Each tree level runs a task per partition, hundreds of times in a fit, and each task
    reports to the driver, so their number must not follow the rows.
    """
    worthwhile = -(-rows // (FOREST_ROWS_PER_PARTITION if many_trees else ROWS_PER_PARTITION))
    return max(1, min(worthwhile, cores * -(-rows // (cores * MOST_ROWS_PER_PARTITION))))


def training_input(train: DataFrame, label: str, layout: Layout, levels: DataFrame, widths: dict[str, int],
                   many_trees: bool = False) -> tuple[DataFrame, list[str]]:
    """Assembled rows with ``_label``, ready to fit, and the names of inputs they lack.

    Tree learners run several jobs per tree level, so the assembled input is
    cached and spread over as many partitions as ``training_partitions`` says.
    """
    assembled, filled = assemble(train.withColumn("_label", F.col(label).cast("double")),
                                 layout, levels, widths, ["_label"])
    parts = training_partitions(train.count(), train.sparkSession.sparkContext.defaultParallelism, many_trees)
    return assembled.repartition(parts).cache(), filled


def fit_bundle(train: DataFrame, label: str, layout: Layout, levels: DataFrame,
               estimator=None, algorithm: str = "gbt") -> ModelBundle:
    """Fit the estimator on ``label`` with the inputs of ``layout``, whose ``levels`` are given."""
    widths = level_widths(levels)
    assembled, filled = training_input(train, label, layout, levels, widths, algorithm == "forest")
    model = (estimator or gbt("_label")).fit(assembled)
    assembled.unpersist()
    return ModelBundle(model, layout, levels, widths, algorithm, filled)


def fit_levels(train: DataFrame, layout: Layout) -> DataFrame:
    """The levels of the layout's groups and of the focus flag among the training rows."""
    return level_positions(train, ["focus", *layout_groups(layout)]).checkpoint(eager=True)


def prepare_split(rows: DataFrame, layout: Layout, threshold: int = S.DEFAULT_THRESHOLD):
    """(train features, test features, levels of the train features)."""
    train_rows, test_rows = S.temporal_split(rows, threshold)
    train = FT.derive_features(train_rows).drop("objectives", "client_name").checkpoint(eager=True)
    return train, FT.derive_features(test_rows), fit_levels(train, layout)


def stored_manifest(spark: SparkSession, data_dir: str, model: str) -> list[str]:
    """A stored manifest in this package's feature names, in position order."""
    rows = (manifests(spark, data_dir).where(F.col("model") == model)
            .select("position", "name").distinct().orderBy("position").collect())
    return [translate_stored_name(r["name"]) for r in rows]


def train_stored_layout(rows: DataFrame, manifest: list[str], model: str) -> ModelBundle:
    """Production model whose input order is a stored manifest (win or timing).

    ``rows`` are the prepared rows of ``model_rows``.
    """
    label, layout = "area_won", [("name", name) for name in manifest]
    if model == "timing":
        rows, label = rows.where(F.col("won") == 1), "on_time"
    features = FT.derive_features(rows)
    return fit_bundle(features, label, layout, fit_levels(features, layout))


def record_frame(records: DataFrame) -> DataFrame:
    """Typed review columns from the text fields of scoring records (nulls already mapped)."""
    return records.select(
        "*",
        F.col("Unidade_Venda").alias("sales_unit"),
        parse_integer(F.col("Trimestre"), "int").alias("review_quarter"),
        text_to_timestamp(F.col("Data_Cadencia")).alias("cadence_ts"),
        F.col("Categoria_ON").alias("category"),
        F.col("Foco").alias("focus"),
        F.col("Objetivos_Cliente").alias("objectives"),
        text_to_timestamp(F.col("Data_Previsao")).alias("forecast_ts"),
        parse_decimal(F.col("Probabilidade_ON")).alias("seller_probability"),
        F.col("Tipo_ON").alias("deal_type"),
        F.col("Codigo_Mapeamento").alias("map_code"),
        F.col("Area_Unidade_Negocio").alias("area"),
        F.col("Unidade_Negocio").alias("business_unit"),
        parse_decimal(F.col("Total_Venda_Original")).alias("amount"),
        F.col("Risco_Oportunidade").alias("risk"))


def reviews_as_records(rows: DataFrame) -> DataFrame:
    """Review rows passed through the record text encoding and back, as scoring sees them."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    texts = [RC.null_marker_to_null(RC.as_record_text(col, types[col])).alias(name)
             for name, col in RC.RECORD_FIELDS]
    extra = [c for c in ("area_won", "won", "deal_id") if c in rows.columns]
    return record_frame(rows.select(*extra, *texts))


def train_record_model(reviews: DataFrame) -> ModelBundle:
    """Model of area_won from the 14 scoring-record fields only."""
    rows = reviews_as_records(L.with_area_won(H.clean_history(reviews.select(*MODEL_INPUT_COLUMNS))))
    features = FT.derive_features(rows, with_client=False).drop("objectives").checkpoint(eager=True)
    return fit_bundle(features, "area_won", RECORD_LAYOUT, fit_levels(features, RECORD_LAYOUT))


def train_forest(train: DataFrame, label: str, layout: Layout, levels: DataFrame) -> ModelBundle:
    return fit_bundle(train, label, layout, levels, forest("_label"), "forest")


def scoring_features(reviews: DataFrame, deals: DataFrame) -> DataFrame:
    """Features of the rows of a scoring batch (outcome hidden).

    ``deals`` has the deal features of the full history, so a row gets the same
    features whatever else is in the batch.  Rows are dealt out anew, as a few large
    files would otherwise leave the work of scoring to as few tasks.
    """
    rows = FT.with_shared_flag(reviews.repartition("row_id", "deal_id"), deals).withColumn("won", won_flag("outcome"))
    return FT.derive_features(rows)

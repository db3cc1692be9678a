"""Per-review model features, before one-hot expansion.

``derive_features`` adds the columns that depend on a single row; the shared-
deal flag needs all rows of a deal and the focus index needs a fitted
vocabulary, so they are separate steps.  ``feature_table`` chains them and
keeps only model-safe columns: no outcome, close date, manager, client id or
free text survives.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.dates import lead_weeks, quarter_of
from dealscope.functions.text import (CLIENT_FLAG_ORDER, OBJECTIVE_KEYWORDS,
                                      business_unit_parts, client_flag_columns,
                                      objective_flag_columns, sales_unit_parts)
from dealscope.operators.encoders import with_positions

# Post-outcome, identifying and bookkeeping columns that a model must not see.
UNUSABLE_COLUMNS = ["outcome_ts", "contact", "final_amount", "base_deal_id", "manager",
                    "manager_id", "client_tax_id", "proposal_due_ts", "last_note"]

OBJECTIVE_COLUMNS = [name for name, _ in OBJECTIVE_KEYWORDS]
CLIENT_COLUMNS = list(CLIENT_FLAG_ORDER)
CATEGORICAL_COLUMNS = ["category", "deal_type", "area", "risk", "unit", "sub_unit", "city"]

FEATURE_TABLE_COLUMNS = (
    ["row_id", "deal_id", "review_quarter", "focus_index", "seller_probability", "amount",
     "lead_weeks", "forecast_quarter", "current_quarter", "map_missing", "is_shared",
     "is_private", "review_year", "review_month", "forecast_year", "forecast_month"]
    + OBJECTIVE_COLUMNS + CLIENT_COLUMNS + CATEGORICAL_COLUMNS
)


def drop_unusable(df: DataFrame, columns: Sequence[str] = UNUSABLE_COLUMNS) -> DataFrame:
    """Remove columns a model must not see; names absent from ``df`` are ignored."""
    return df.drop(*columns)


def fill_defaults(df: DataFrame) -> DataFrame:
    """A missing area becomes 'Null'; a missing risk becomes 'in_progress'."""
    return df.fillna({"area": "Null", "risk": "in_progress"})


def with_missing_flag(df: DataFrame) -> DataFrame:
    """``map_missing`` is 1 when the mapping code is SQL null."""
    return df.withColumn("map_missing", F.col("map_code").isNull().cast("int"))


def with_date_parts(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "review_year": F.year("cadence_ts").cast("int"),
        "review_month": F.month("cadence_ts").cast("int"),
        "forecast_year": F.year("forecast_ts").cast("int"),
        "forecast_month": F.month("forecast_ts").cast("int"),
    })


def with_quarters(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "forecast_quarter": quarter_of("forecast_ts"),
        "current_quarter": F.when(quarter_of("forecast_ts") == F.col("review_quarter"), 1)
        .otherwise(0),
    })


def derive_features(df: DataFrame, with_client: bool = True, null_text: bool = False,
                    literal_sa: bool = False) -> DataFrame:
    """Add every single-row feature; source columns are kept for later steps.

    ``null_text`` and ``literal_sa`` choose other rules for the flags; see ``functions.text``.
    """
    unit, sub_unit = business_unit_parts("business_unit")
    is_private, city = sales_unit_parts("sales_unit", null_text)
    cols = {
        "lead_weeks": lead_weeks("cadence_ts", "forecast_ts"),
        "map_missing": F.col("map_code").isNull().cast("int"),
        "is_private": is_private,
        "city": city,
        "unit": unit,
        "sub_unit": sub_unit,
        **objective_flag_columns("objectives", null_text),
    }
    if with_client:
        cols.update(client_flag_columns("client_name", null_text, literal_sa))
    out = with_date_parts(with_quarters(df)).withColumns(cols)
    return fill_defaults(out)


def deal_features(history: DataFrame) -> DataFrame:
    """What is known of each deal as a whole: ``is_shared`` if its rows carry more than one non-null manager."""
    managers = F.count_distinct("manager")
    return history.groupBy("deal_id").agg(F.when(managers > 1, 1).otherwise(0).alias("is_shared"))


def with_shared_flag(df: DataFrame, deals: DataFrame | None = None) -> DataFrame:
    """Add ``is_shared`` from ``deals``, the deal features of the full history; of ``df`` itself by default.

    A deal that the history doesn't hold counts as not shared.
    """
    known = deal_features(df) if deals is None else deals.select("deal_id", "is_shared")
    return df.join(known, "deal_id", "left").fillna({"is_shared": 0})


def with_focus_index(df: DataFrame, levels: DataFrame, widths: Mapping[str, int] | None = None) -> DataFrame:
    """Add ``focus_index``, the place of the focus value in a table of levels."""
    return with_positions(df, levels, ["focus"], widths).withColumnRenamed("focus_position", "focus_index")


def feature_table(df: DataFrame, levels: DataFrame) -> DataFrame:
    """The per-review feature table shared by training and scoring."""
    return with_focus_index(derive_features(with_shared_flag(df)), levels).select(*FEATURE_TABLE_COLUMNS)

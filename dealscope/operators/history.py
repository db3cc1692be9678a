"""Selecting and ordering the review history.

The history has one row per deal, review (cadence) and business area, exported
periodically; rows repeat and reviews may be back-dated.  These operators pick
the rows that later steps label and model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.labels import INSTALMENT_CODE, rtrim_whitespace, won_flag
from dealscope.operators.groups import first_per_group

DEDUP_KEYS = ["deal_id", "forecast_ts", "area", "cadence_id"]


def resolved_only(df: DataFrame) -> DataFrame:
    """Rows that carry an actual close date; the outcome text plays no part."""
    return df.where(F.col("outcome_ts").isNotNull())


def exclude_outcome(df: DataFrame, value: str = INSTALMENT_CODE, trim: bool = False) -> DataFrame:
    """Drop rows whose outcome equals ``value`` byte for byte; null and variants stay.

    With ``trim``, trailing whitespace doesn't count, so padded codes go as well.
    """
    outcome = rtrim_whitespace("outcome") if trim else F.col("outcome")
    return df.where(~outcome.eqNullSafe(F.lit(value)))


def dedup_reviews(df: DataFrame) -> DataFrame:
    """One row per (deal, forecast date, area, review), null equal to null; smallest row_id."""
    return first_per_group(df, DEDUP_KEYS, ["row_id"])


def first_review_per_area(df: DataFrame) -> DataFrame:
    """Each deal-area's earliest review row: smallest cadence_id, then row_id."""
    return first_per_group(df, ["deal_id", "area"], ["cadence_id", "row_id"])


def last_review_rows(df: DataFrame) -> DataFrame:
    """Rows of each deal's latest review (largest id), one per business area.

    Per (deal, review, area) the row with the earliest review date is kept (null
    dates last, then smallest row_id); then only rows at the deal's largest
    cadence_id remain.  The per-deal maximum is a partially aggregated group-by,
    and the filter is a semi-join on (deal_id, cadence_id).
    """
    first = first_per_group(df, ["deal_id", "cadence_id", "area"],
                            [F.col("cadence_ts").asc_nulls_last(), "row_id"])
    latest = df.groupBy("deal_id").agg(F.max("cadence_id").alias("cadence_id"))
    return first.join(latest, ["deal_id", "cadence_id"], "left_semi")


def outcome_trim(df: DataFrame) -> DataFrame:
    """Remove trailing whitespace of any kind from the outcome code."""
    return df.withColumn("outcome", rtrim_whitespace("outcome"))


def outcome_label(df: DataFrame) -> DataFrame:
    """Add ``won``: 1 for a won code after trailing-whitespace trimming, else 0."""
    return df.withColumn("won", won_flag("outcome"))


def clean_history(df: DataFrame, trim: bool = False) -> DataFrame:
    """Resolved, deduplicated rows without instalments, outcome trimmed, ``won`` added.

    The order matters and is part of the definition: deduplicate resolved rows
    first, then drop rows whose *untrimmed* outcome is the instalment code, then
    trim and label.  A padded instalment code therefore survives and counts as lost,
    unless ``trim`` is set.
    """
    kept = outcome_trim(exclude_outcome(dedup_reviews(resolved_only(df)), trim=trim))
    return kept.withColumn("won", won_flag("outcome", trim=False))

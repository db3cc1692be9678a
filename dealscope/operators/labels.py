"""Area-level outcome labels.

A won deal may have offered several business areas; the areas it closed are
those of its last won review (largest cadence_id among its won rows).  Each row
of a won deal whose area is among them, earlier reviews included, gets
``area_won = 1``.  A null area is a value of its own and matches null.

The closed set is computed from a partially aggregated group-by per deal-area
(its largest won review) instead of a window over each deal's rows, so one very
large deal never lands in a single task: an area is closed exactly when its own
largest won review equals the deal's.  The deal's maximum is a window over that
small aggregate, which holds one row per area of a deal.  The rows are then joined
with the closed areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.operators.groups import null_safe_join


def closed_pairs(labelled: DataFrame) -> DataFrame:
    """(deal_id, area) pairs that the deal closed; needs deal_id, cadence_id, area, won."""
    won_rows = labelled.where(F.col("won") == 1)
    per_area = won_rows.groupBy("deal_id", "area").agg(F.max("cadence_id").alias("_area_last"))
    deal_last = F.max("_area_last").over(Window.partitionBy("deal_id"))
    return (per_area.withColumn("_deal_last", deal_last)
            .where(F.col("_area_last") == F.col("_deal_last"))
            .select("deal_id", "area"))


def with_area_won(labelled: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Add ``area_won`` to rows that carry deal_id, cadence_id, area and won."""
    if pairs is None:
        pairs = closed_pairs(labelled)
    hits = pairs.withColumn("_closed", F.lit(1))
    joined = null_safe_join(labelled, hits, ["deal_id", "area"], "left")
    area_won = F.when((F.col("won") == 1) & (F.col("_closed") == 1), 1).otherwise(0)
    return joined.withColumn("area_won", area_won).drop("_closed")


def closed_areas(labelled: DataFrame) -> DataFrame:
    """Per won deal, the sorted list of closed areas (null first) and its length."""
    pairs = closed_pairs(labelled)
    areas = F.transform(F.sort_array(F.collect_list(F.struct("area"))), lambda s: s["area"])
    return (pairs.groupBy("deal_id").agg(areas.alias("areas"))
            .withColumn("n_areas", F.size("areas").cast("int")))


def outcome_subsets(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(won rows, lost rows) by the ``won`` label; every row lands in one of them."""
    return labelled.where(F.col("won") == 1), labelled.where(F.col("won") == 0)


def union_labelled(lost: DataFrame, won: DataFrame) -> DataFrame:
    """Recombine lost rows (area_won 0) and won rows, keeping repeats."""
    return lost.withColumn("area_won", F.lit(0)).unionByName(won)

"""Per-group selection helpers.

``first_per_group`` keeps one row per key with ``row_number() == 1``.  Spark
plans that filter as a window group limit that also runs *before* the shuffle,
so each map task forwards at most one row per key and a hot key cannot pile
its rows onto one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str | Column],
                    order: Sequence[str | Column]) -> DataFrame:
    """Keep, per value of ``keys`` (null equal to null), the first row in ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_first_rank", F.row_number().over(window))
            .where(F.col("_first_rank") == 1)
            .drop("_first_rank"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as equal to null; keeps ``left``'s key columns.

    The condition is a conjunction of ``<=>`` comparisons, which Spark still plans
    as an equi-join (hash or sort-merge, or broadcast once adaptive execution has
    measured a small side), never as a nested loop.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])

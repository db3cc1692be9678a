"""Connected groups of linked rows, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.session import work_dir


def components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with the smallest node of its connected group as ``root``.

    ``links`` has the columns ``a`` and ``b``.  Every round ties a node's larger
    neighbours, then its smaller ones, to the smallest node near it, until each
    group is a star.  The number of rounds grows with the logarithm of the longest
    chain, and no group is ever gathered in one place.
    """
    work_dir(links.sparkSession)
    stars = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u != v").distinct().checkpoint())
    seen = None
    while True:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("root"))
        small = large.join(least, "u")
        stars = (small.select("v", "root").where("v != root").union(least.select("u", "root"))
                 .toDF("u", "v").distinct().checkpoint())
        state = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == seen:
            break
        seen = state
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.toDF("node", "root").union(roots)

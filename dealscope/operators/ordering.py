"""Dense global numbering of rows without a single-partition window.

Rows are range-partitioned on the ordering keys and sorted inside each
partition; a row's number is its position inside its partition plus the number
of rows in all earlier partitions.  Only one count per partition reaches the
driver.  The ranged data is checkpointed to the shared work folder first, so
the counts and the numbers are read from the same materialised partitions even
if executors are lost and tasks re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.session import work_dir


def global_rank(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in the total order ``order``.

    ``order`` must be total (end with a unique column) for the result to be
    independent of partitioning.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33))
              .checkpoint(eager=True))
    counts = sorted((r["_part"], r["n"]) for r in
                    ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], start
    for part, n_rows in counts:
        offsets.append((part, running))
        running += n_rows
    if not offsets:
        return ranged.withColumn(name, F.lit(None).cast("long")).drop("_part", "_local")
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    return (ranged.join(F.broadcast(offset_df), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))

"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dealscope.session import work_dir


class Stored:
    """Compressed Parquet tables of one run; each can be dropped once nothing reads it any more."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.base = spark, f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
        self.made: set[str] = set()

    def table(self, df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
        """Write ``df`` and read it back, which cuts its lineage.

        Spark writes and reads thousands of rows of a file at once; very long rows need a limit of ``rows_per_file``.
        """
        df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(f"{self.base}/{name}")
        self.made.add(name)
        self.spark._jvm.System.gc()  # Spark deletes the shuffle files behind the table once their plan is collected
        return self.spark.read.schema(df.schema).parquet(f"{self.base}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote."""
        for name in names:
            self.made.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

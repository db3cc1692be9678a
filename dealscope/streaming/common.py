"""Stream sources and the run-to-completion helper."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dealscope.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``table`` in ``folder``: files or folders of files named ``<table>*.parquet``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{table}*.parquet")


def run_available(stream: DataFrame, checkpoint: str,
                  handle_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handle_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id}"

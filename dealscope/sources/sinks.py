"""Table sinks that publish atomically.

``commit_table`` writes a DataFrame into a fresh version folder under ``base``
and only then adds a numbered pointer file that names it.  Pointers are never
changed or removed, and readers follow the last one, so they see either the
previous table or the new one, never a half-written one;
a run that stops half way leaves the pointer untouched and a rerun with the
same version name rewrites that version from scratch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

POINTER = "_CURRENT-"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _last_pointer(spark: SparkSession, base: str) -> int:
    """Number of the newest pointer under ``base``; 0 if there is none."""
    fs, folder = _fs_path(spark, base)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return max([0, *(int(n.removeprefix(POINTER)) for n in names
                     if n.startswith(POINTER) and n.removeprefix(POINTER).isdigit())])


def _write_pointer(spark: SparkSession, base: str, target: str) -> None:
    fs, tmp = _fs_path(spark, f"{base}/{POINTER}{uuid.uuid4().hex}.new")
    stream = fs.create(tmp, True)
    stream.write(bytearray(target.encode("utf-8")))
    stream.close()
    number = _last_pointer(spark, base) + 1
    while not fs.rename(tmp, _fs_path(spark, f"{base}/{POINTER}{number:09}")[1]):
        if _last_pointer(spark, base) < number:
            raise OSError(f"could not publish {target} under {base}")
        number += 1  # another job took the number


def current_path(spark: SparkSession, base: str) -> str | None:
    """The version folder that the newest pointer under ``base`` names, or None."""
    number = _last_pointer(spark, base)
    if not number:
        return None
    fs, current = _fs_path(spark, f"{base}/{POINTER}{number:09}")
    stream = fs.open(current)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    target = reader.readLine()
    reader.close()
    return target


def commit_table(df: DataFrame, base: str, version: str,
                 partition_by: Sequence[str] = (), reuse: bool = True) -> str:
    """Write ``df`` as version ``version`` of the table at ``base`` and publish it.

    With ``reuse`` a version that is already complete and published is kept as
    it is, so rerunning a finished job changes nothing and does not disturb
    readers of the published files.
    """
    target = f"{base.rstrip('/')}/version={version}"
    if reuse and current_path(df.sparkSession, base.rstrip("/")) == target:
        fs, done = _fs_path(df.sparkSession, f"{target}/_SUCCESS")
        if fs.exists(done):
            return target
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    _write_pointer(df.sparkSession, base.rstrip("/"), target)
    return target


def read_current(spark: SparkSession, base: str, schema: StructType | None = None) -> DataFrame:
    """Read the published version of the table at ``base``.

    A partitioned table without rows has no files, so it needs its ``schema``.
    """
    target = current_path(spark, base)
    if target is None:
        raise FileNotFoundError(f"no published table under {base}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(target)

"""Session helpers: a tuned SparkSession builder and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Settings that suit every job in the package: adaptive execution re-plans joins
# at run time (broadcasting a side only once its real size is known to be below
# the threshold), splits skewed join partitions and coalesces small ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "dealscope",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a SparkSession with the package's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, saved models and job outputs.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder of its own, so that tests and
    notebooks work out of the box; a cluster session without it is an error,
    because a machine-local folder is not visible to executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = configured or (os.path.dirname(current) if current else None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="dealscope-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not current:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def data_key(data_dir: str) -> str:
    """Short key for a data folder's files, used to keep derived artefacts apart.

    It changes whenever a file comes, goes, or gets another size or time, in any
    store that Spark can reach.
    """
    from dealscope import __version__
    parts = [__version__, os.path.abspath(data_dir) if "://" not in data_dir else data_dir]
    context = SparkContext.getOrCreate()  # the running one, from any thread
    folder = context._jvm.org.apache.hadoop.fs.Path(data_dir)
    store = folder.getFileSystem(context._jsc.hadoopConfiguration())
    if store.exists(folder):
        files, found = store.listFiles(folder, True), []
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
        parts += sorted(found)
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def job_dir(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Folder under the work folder for one job's outputs over one data folder."""
    return "/".join([work_dir(spark), "dealscope", data_key(data_dir), *names])

"""A fitted model saved together with its input layout and levels.

The bundle is what training writes and every scoring job reads: Spark ML's own
persistence for the trees, and small Parquet tables for the layout, the names of the
inputs and the fitted category levels.  Bundles live under the shared work
folder and are published with the same pointer-file commit as tables, so a
scoring job either finds a complete bundle or trains one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import (GBTClassificationModel,
                                       RandomForestClassificationModel)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.models.layout import Layout, assemble, input_names, level_widths
from dealscope.session import data_key, job_dir
from dealscope.sources.sinks import _fs_path, _write_pointer, current_path

MODEL_CLASSES = {
    "gbt": GBTClassificationModel,
    "forest": RandomForestClassificationModel,
}
DONE = "_DONE"


@dataclass
class ModelBundle:
    model: object
    layout: Layout
    levels: DataFrame
    widths: dict[str, int]
    algorithm: str = "gbt"
    filled: list[str] = field(default_factory=list)
    # What the fitted model gives a table of rows, written before the model is, to compare reloaded copies with.
    scores: DataFrame | None = None

    @property
    def manifest(self) -> DataFrame:
        """``position`` and ``name`` of each input."""
        return input_names(self.layout, self.levels, self.widths)

    def save(self, spark: SparkSession, path: str) -> None:
        if self.scores is not None:
            self.scores.write.mode("overwrite").parquet(f"{path}/scores")
        self.model.write().overwrite().save(f"{path}/model")
        self.manifest.coalesce(1).write.mode("overwrite").parquet(f"{path}/manifest")
        self.levels.write.mode("overwrite").parquet(f"{path}/levels")
        spark.createDataFrame([(i, kind, name) for i, (kind, name) in enumerate(self.layout)],
                              "position int, kind string, name string") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/layout")
        spark.createDataFrame([(self.algorithm,)], "algorithm string") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/info")
        fs, done = _fs_path(spark, f"{path}/{DONE}")
        fs.create(done, True).close()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelBundle":
        algorithm = spark.read.parquet(f"{path}/info").first()["algorithm"]
        model = MODEL_CLASSES[algorithm].load(f"{path}/model")
        layout = [(r["kind"], r["name"]) for r in spark.read.parquet(f"{path}/layout").orderBy("position").collect()]
        levels = spark.read.parquet(f"{path}/levels")
        return cls(model, layout, levels, level_widths(levels), algorithm)

    def assemble(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        assembled, self.filled = assemble(df, self.layout, self.levels, self.widths, keep)
        return assembled

    def score(self, df: DataFrame, keep: Sequence[str], threshold: float = 0.5) -> DataFrame:
        """``keep`` columns plus the positive-class probability and a 0/1 label."""
        scored = self.model.transform(self.assemble(df, keep))
        probability = vector_to_array("probability")[1]
        return scored.select(*keep, probability.alias("probability")) \
            .withColumn("prediction", (F.col("probability") > F.lit(threshold)).cast("int"))

    def importances(self, spark: SparkSession) -> DataFrame:
        """``position``, ``name`` and ``importance`` of each input; those no tree used have 0."""
        values = self.model.featureImportances
        used = [(int(i), float(values[int(i)])) for i in values.toArray().nonzero()[0]]
        return self.manifest.join(spark.createDataFrame(used, "position int, importance double"), "position", "left") \
            .select("position", "name", F.coalesce("importance", F.lit(0.0)).alias("importance"))


def bundle_base(spark: SparkSession, data_dir: str, name: str) -> str:
    return job_dir(spark, data_dir, "models", name)


def published_bundle(spark: SparkSession, data_dir: str, name: str) -> str | None:
    base = bundle_base(spark, data_dir, name)
    target = current_path(spark, base)
    if target is None:
        return None
    fs, done = _fs_path(spark, f"{target}/{DONE}")
    return target if fs.exists(done) else None


def publish_bundle(spark: SparkSession, data_dir: str, name: str, bundle: ModelBundle) -> str:
    base = bundle_base(spark, data_dir, name)
    target = f"{base}/version={data_key(data_dir)}"
    bundle.save(spark, target)
    _write_pointer(spark, base, target)
    return target


def load_or_train(spark: SparkSession, data_dir: str, name: str,
                  train: Callable[[], ModelBundle]) -> ModelBundle:
    """The published bundle ``name`` for ``data_dir``, training and publishing it if absent."""
    return load_or_train_many(spark, data_dir, {name: train})[name]


def load_or_train_many(spark: SparkSession, data_dir: str,
                       trainers: dict[str, Callable[[], ModelBundle]]) -> dict[str, ModelBundle]:
    """Several bundles at once; the missing ones are trained concurrently.

    Boosting runs its rounds one after another, each round a handful of small
    Spark jobs, so independent models are fitted from separate threads and the
    scheduler interleaves their jobs on the cluster's free cores.
    """
    missing = {name: train for name, train in trainers.items()
               if published_bundle(spark, data_dir, name) is None}
    if len(missing) == 1:
        name, train = next(iter(missing.items()))
        publish_bundle(spark, data_dir, name, train())
    elif missing:
        with ThreadPoolExecutor(max_workers=len(missing)) as pool:
            futures = {name: pool.submit(train) for name, train in missing.items()}
            fitted = {name: future.result() for name, future in futures.items()}
        for name, bundle in fitted.items():
            publish_bundle(spark, data_dir, name, bundle)
    return {name: ModelBundle.load(spark, published_bundle(spark, data_dir, name))
            for name in trainers}

"""The streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.dates import hour_start
from dealscope.models.bundle import ModelBundle
from dealscope.operators import history as H
from dealscope.operators import labels as L
from dealscope.operators import records as RC
from dealscope.session import job_dir
from dealscope.sources import exports as X
from dealscope.streaming.common import batch_path, run_available, table_stream

STREAM_INGEST_COLUMNS = ["row_id", "source_file", "deal_id", "cadence_id", "cadence_ts",
                         "forecast_ts", "outcome_ts", "outcome", "review_quarter",
                         "seller_probability", "amount", "area", "manager"]


def ingest_exports(spark: SparkSession, source: str, base: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse and validate export lines as they arrive; typed rows and quarantine per batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, quarantine = X.split_export(batch)
        valid.write.mode("overwrite").parquet(batch_path(f"{base}/typed", batch_id))
        quarantine.write.mode("overwrite").parquet(batch_path(f"{base}/quarantine", batch_id))

    stream = table_stream(spark, source, "review_exports", max_files_per_trigger)
    run_available(stream, f"{base}/checkpoint", handle)
    return spark.read.parquet(f"{base}/typed").select(*X.TYPED_COLUMNS)


def review_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous ingest of the raw export with the batch ingest's typing and validation."""
    typed = ingest_exports(spark, data_dir, job_dir(spark, data_dir, "review_stream_ingest"))
    return typed.select(*STREAM_INGEST_COLUMNS)


def score_request_stream(spark: SparkSession, source: str, base: str, bundle: ModelBundle,
                         score, retry_window: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer each (request id, record key) once, scoring with a fixed stored model.

    Bodies are parsed inside the stream; records are deduplicated on
    (request_id, key) by a streaming deduplication, so a retried request, or a
    retry of a body that failed to parse the first time, produces no second
    answer.  Bodies that do not parse flow through the same deduplication with
    their reason and are quarantined once.  With ``retry_window`` the
    deduplication state is kept only that long after the send time (bounded
    state); by default every answered key is remembered.
    """
    stream = table_stream(spark, source, "score_requests", max_files_per_trigger)
    parsed = stream.withColumn("_parsed", F.when(RC.parses("body"),
                                                 F.from_json("body", RC.REQUEST_BODY_TYPE)))
    records = F.col("_parsed")["Inputs"]["input"]
    reason = (F.when(F.col("_parsed").isNull(), F.lit("invalid json"))
              .when(records.isNull(), F.lit("no Inputs.input")))
    items = (parsed.withColumn("reason", reason)
             .select("request_id", "sent_ts", "reason",
                     F.explode_outer(F.when(F.col("reason").isNull(), records)).alias("record"))
             .withColumn("key", F.col("record")["key"].try_cast("long")))
    if retry_window:
        items = items.withWatermark("sent_ts", retry_window) \
            .dropDuplicatesWithinWatermark(["request_id", "key", "reason"])
    else:
        items = items.dropDuplicates(["request_id", "key", "reason"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(F.col("reason").isNull() & F.col("record").isNotNull()).select(
            "request_id", "sent_ts",
            *[RC.null_marker_to_null(F.col("record")[name]).alias(name)
              for name, _ in RC.RECORD_FIELDS])
        quarantine = batch.where(F.col("reason").isNotNull()).select(
            "request_id", "sent_ts", "reason")
        answers = score(good, bundle).checkpoint(eager=True)
        answers.write.mode("overwrite").parquet(batch_path(f"{base}/answers", batch_id))
        quarantine.write.mode("overwrite").parquet(batch_path(f"{base}/quarantine", batch_id))
        RC.reply_envelopes(answers).write.mode("overwrite").parquet(
            batch_path(f"{base}/replies", batch_id))

    run_available(items, f"{base}/checkpoint", handle)
    return spark.read.schema("request_id string, key long, prediction int, batch int") \
        .parquet(f"{base}/answers").select("request_id", "key", "prediction")


def request_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous scoring of request messages, one answer per request id and record key."""
    from dealscope.plans.models import record_bundle, score_records
    bundle = record_bundle(spark, data_dir)
    return score_request_stream(spark, data_dir, job_dir(spark, data_dir, "request_stream_scoring"),
                                bundle, score_records)


def count_reply_status(spark: SparkSession, source: str, base: str,
                       max_files_per_trigger: int | None = None,
                       delay: str = "2 hours") -> DataFrame:
    """Replies per clock hour and status; each hour is appended once, when it closes.

    An hour closes when a reply arrives that is ``delay`` later than its end.  ``<base>/closed``
    gets its counts then; a reply that comes later still is appended to it as a row of its own,
    marked ``late``, so none is lost.  The hours still open at the end of the
    input are written to ``<base>/open``, anew on every run.  The result adds all of them up.
    What a batch appends follows from the batches before it and the batch itself, so one
    that is repeated after a stop writes the same rows over its own.
    """
    counts = "window_start timestamp_ntz, status int, replies long, latest timestamp_ntz, batch int"
    closes = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {delay}")
    keys = ["window_start", "status"]

    def with_closing(batch_id: int) -> DataFrame:
        """All counts up to a batch, and whether their hour was closed before it (``past``) and after it (``now``)."""
        seen = spark.read.schema(counts).parquet(f"{base}/counts").where(F.col("batch") <= batch_id)
        before = F.when(F.col("batch") < batch_id, F.col("latest"))
        past, now = seen.agg(F.max(before).cast("string"), F.max("latest").cast("string")).first()
        reached = [F.coalesce(closes <= F.lit(moment).cast("timestamp_ntz"), F.lit(False)) for moment in (past, now)]
        return seen.withColumns({"past": reached[0], "now": reached[1]})

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(hour_start("received_ts").alias("window_start"), "status").agg(
            F.count(F.lit(1)).alias("replies"), F.max("received_ts").alias("latest")) \
            .write.mode("overwrite").parquet(batch_path(f"{base}/counts", batch_id))
        new = with_closing(batch_id).where(F.col("now") & (~F.col("past") | (F.col("batch") == batch_id)))
        new.groupBy(*keys, F.col("past").alias("late")).agg(F.sum("replies").alias("replies")) \
            .write.mode("overwrite").parquet(batch_path(f"{base}/closed", batch_id))

    run_available(table_stream(spark, source, "score_replies", max_files_per_trigger), f"{base}/checkpoint", handle)
    last = spark.read.schema(counts).parquet(f"{base}/counts").agg(F.max("batch")).first()[0]
    still_open = with_closing(-1 if last is None else last).where(~F.col("now"))
    still_open.groupBy(*keys).agg(F.sum("replies").alias("replies")).write.mode("overwrite").parquet(f"{base}/open")
    closed = spark.read.schema("window_start timestamp_ntz, status int, late boolean, replies long").parquet(f"{base}/closed")
    whole = closed.select(*keys, "replies").unionByName(spark.read.parquet(f"{base}/open"))
    return whole.groupBy(*keys).agg(F.sum("replies").alias("replies"))


def reply_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies per hour and status, counted continuously from the reply stream."""
    return count_reply_status(spark, data_dir, job_dir(spark, data_dir, "reply_status_stream"))


def maintain_area_labels(spark: SparkSession, source: str, base: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every review's area label current as new review rows arrive.

    Two streams read the rows.  One stores each row once, with its deal, area and won flag.
    The other keeps, as its state, the largest won review of each deal and area, and
    writes those that a batch changed.  A row's label follows from both: its area is
    closed if no other area of the deal has a later won review.  So a later review
    revises the labels of all earlier ones without reading them again, and the result does
    not depend on arrival order or batching.
    """
    stream = H.outcome_label(table_stream(spark, source, "deal_reviews", max_files_per_trigger).select(
        "row_id", "deal_id", "cadence_id", "area", "outcome"))
    won_areas = stream.where("won = 1").groupBy("deal_id", "area").agg(F.max("cadence_id").alias("cadence_id"))

    def store(table: str):
        return lambda batch, batch_id: batch.write.mode("overwrite").parquet(batch_path(f"{base}/{table}", batch_id))

    run_available(stream.select("row_id", "deal_id", "area", "won"), f"{base}/rows-checkpoint", store("rows"))
    run_available(won_areas, f"{base}/areas-checkpoint", store("areas"), output_mode="update")
    areas = spark.read.schema("deal_id long, area string, cadence_id long").parquet(f"{base}/areas")
    rows = spark.read.schema("row_id long, deal_id long, area string, won int").parquet(f"{base}/rows")
    closed = L.closed_pairs(areas.withColumn("won", F.lit(1)))
    return L.with_area_won(rows, closed).select("row_id", "deal_id", "won", "area_won")


def area_label_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-closed labels of every review, maintained as review rows stream in."""
    return maintain_area_labels(spark, data_dir, job_dir(spark, data_dir, "area_label_stream"))

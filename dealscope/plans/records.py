"""Jobs over scoring messages and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.operators import history as H
from dealscope.operators import labels as L
from dealscope.operators import records as RC
from dealscope.session import data_key, job_dir
from dealscope.sources.sinks import commit_table
from dealscope.sources.tables import replies, requests, reviews


def request_encode(spark: SparkSession, data_dir: str, batch_size: int = 1000) -> DataFrame:
    """Review rows as batched JSON scoring messages of text-only records."""
    return RC.request_encode(reviews(spark, data_dir), batch_size)


def response_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per returned prediction; bodies that do not decode are quarantined."""
    elements, quarantine = RC.decode_replies(replies(spark, data_dir))
    commit_table(quarantine, job_dir(spark, data_dir, "response_decode", "quarantine"),
                 data_key(data_dir))
    return elements


RESPONSE_DECODE_SQL = """
WITH ok AS (SELECT request_id, received_ts,
              try_cast(body AS JSON) AS j FROM score_replies WHERE status = 200),
el AS (SELECT request_id, received_ts, unnest(from_json(j->'Results'->'output',
              '[{"key": "VARCHAR", "Resultado": "VARCHAR"}]')) AS e
       FROM ok WHERE j IS NOT NULL AND json_type(j->'Results'->'output') = 'ARRAY')
SELECT request_id, received_ts, try_cast(e.key AS BIGINT),
       CASE WHEN try_cast(e.Resultado AS DOUBLE) IN (0, 1)
            THEN CAST(try_cast(e.Resultado AS DOUBLE) AS INTEGER) END
FROM el"""


def _truth(spark: SparkSession, data_dir: str) -> DataFrame:
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_id", "area", "outcome")
    return L.with_area_won(H.outcome_label(df)).select("row_id", F.col("area_won").alias("truth"))


def predictions_to_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote predictions paired with the area label of the row they scored."""
    predictions = RC.reply_predictions(replies(spark, data_dir))
    truth = _truth(spark, data_dir)
    return (predictions.join(truth, predictions["key"] == truth["row_id"], "left")
            .select("request_id", "key", "prediction", "truth"))


def remote_score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level agreement between remote predictions and the area labels."""
    paired = predictions_to_truth(spark, data_dir)
    agree = F.when(F.col("prediction") == F.col("truth"), 1).otherwise(0)
    return paired.agg(F.count(F.lit(1)).alias("predictions"),
                      F.count("truth").alias("matched"),
                      F.coalesce(F.sum(agree), F.lit(0)).cast("long").alias("agreeing")) \
        .withColumn("accuracy", F.try_divide(F.col("agreeing").cast("double"),
                                             F.col("predictions")))


def reply_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends, replies, success and first-success latency per request id."""
    return RC.retry_report(requests(spark, data_dir), replies(spark, data_dir))


REPLY_RETRY_REPORT_SQL = """
WITH s AS (SELECT request_id, count(*) sends, min(sent_ts) f FROM score_requests GROUP BY 1),
r AS (SELECT request_id, count(*) replies, max(CASE WHEN status = 200 THEN 1 ELSE 0 END) ok,
             min(CASE WHEN status = 200 THEN received_ts END) fo FROM score_replies GROUP BY 1)
SELECT coalesce(s.request_id, r.request_id), coalesce(sends, 0), coalesce(replies, 0),
       coalesce(ok, 0), f, CAST(floor(date_diff('microsecond', f, fo) / 1000.0) AS BIGINT)
FROM s FULL OUTER JOIN r ON s.request_id = r.request_id"""

"""Jobs on inputs that are large, empty, changed or oddly formed; all rows are made up here."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from dealscope.operators.encoders import hot_positions, level_positions
from dealscope.plans.reports import review_quality_report
from dealscope.sources.sinks import commit_table, read_current
from dealscope.sources.tables import SCHEMAS
from dealscope.streaming.jobs import area_label_stream, reply_status_stream


def test_vocabulary_of_any_size(spark):
    df = spark.range(2_501).select(F.col("id").alias("row_id"), F.format_string("%05d", "id").alias("city"))
    result = hot_positions(df, ["city"], level_positions(df, ["city"]))
    assert result.where("width = 2501 AND value_position = row_id").count() == 2_501


def test_the_last_table_stays_until_the_next_is_complete(spark, scratch):
    commit_table(spark.range(3), scratch, "a")
    spark.range(5).write.parquet(f"{scratch}/version=b")  # a job that stopped before it published
    assert read_current(spark, scratch).count() == 3
    commit_table(spark.range(5), scratch, "b")
    assert read_current(spark, scratch).count() == 5


def test_quality_report_without_a_broken_rule(spark, scratch):
    spark.createDataFrame([], SCHEMAS["deal_reviews"]).write.parquet(f"{scratch}/deal_reviews.parquet")
    rows = review_quality_report(spark, scratch).collect()
    assert len(rows) == 8 and all(r[1] == 0 for r in rows)


def test_streams_read_tables_of_several_files(spark, sf0001, scratch):
    for table in ("deal_reviews", "score_replies"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(
            os.path.join(scratch, f"{table}.parquet"))
    def ordered(df):
        return sorted(map(tuple, df.collect()), key=str)

    assert ordered(reply_status_stream(spark, scratch)) == ordered(reply_status_stream(spark, sf0001))
    assert area_label_stream(spark, scratch).count() == area_label_stream(spark, sf0001).count()

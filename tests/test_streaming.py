"""Streaming jobs equal their batch counterparts across batching, order and restarts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from dealscope.plans import history as HJ
from dealscope.streaming import jobs as SJ
from tests.oracle import normalise


def split_table(src: str, table: str, folder: str, parts: int, seed: int = 7) -> list[str]:
    """Write ``table`` as ``parts`` shuffled Parquet files; return their paths."""
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    import numpy as np
    order = np.random.default_rng(seed).permutation(data.num_rows)
    shuffled = data.take(order)
    size = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"staging-{table}-{i:03d}.parquet")
        pq.write_table(shuffled.slice(i * size, size), path)
        paths.append(path)
    return paths


def arrive(path: str, folder: str, table: str, i: int) -> None:
    os.rename(path, os.path.join(folder, f"{table}-{i:03d}.parquet"))


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture()
def incoming(scratch):
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    return folder


def staged_run(incoming, scratch, src, table, run, parts=3, first=2):
    staged = split_table(src, table, scratch, parts)
    for i, p in enumerate(staged[:first]):
        arrive(p, incoming, table, i)
    run()
    for i, p in enumerate(staged[first:], start=first):
        arrive(p, incoming, table, i)
    return run()


def test_area_label_stream_equals_batch(spark, odd, incoming, scratch):
    base = os.path.join(scratch, "labels")
    result = staged_run(incoming, scratch, odd, "deal_reviews",
                        lambda: SJ.maintain_area_labels(spark, incoming, base, 1))
    expected = HJ.area_outcome_label(spark, odd).select("row_id", "deal_id", "won", "area_won")
    assert rows(result) == rows(expected)
    again = SJ.maintain_area_labels(spark, incoming, base, 1)
    assert rows(again) == rows(expected)


def test_reply_status_stream_equals_batch(spark, odd, incoming, scratch):
    base = os.path.join(scratch, "status")
    result = staged_run(incoming, scratch, odd, "score_replies",
                        lambda: SJ.count_reply_status(spark, incoming, base, 1))
    replies = spark.read.parquet(f"{odd}/score_replies.parquet")
    replies.createOrReplaceTempView("replies_batch")
    expected = spark.sql("""SELECT date_trunc('HOUR', received_ts) AS window_start, status,
                            count(*) AS replies FROM replies_batch GROUP BY 1, 2""")
    assert rows(result) == rows(expected)


def test_reply_status_with_watermark_appends_closed_hours(spark, odd, incoming, scratch):
    import pyarrow.parquet as pq
    data = pq.read_table(os.path.join(odd, "score_replies.parquet")).sort_by("received_ts")
    size = -(-data.num_rows // 3)
    for i in range(3):
        pq.write_table(data.slice(i * size, size), os.path.join(incoming, f"score_replies-{i}.parquet"))
    result = SJ.count_reply_status(spark, incoming, os.path.join(scratch, "wm"), 1, "1 hour")
    replies = spark.read.parquet(f"{odd}/score_replies.parquet")
    replies.createOrReplaceTempView("replies_wm")
    expected = {tuple(r) for r in spark.sql(
        """SELECT date_trunc('HOUR', received_ts), status, count(*) FROM replies_wm
           GROUP BY 1, 2""").collect()}
    got = {tuple(r) for r in result.collect()}
    assert got and got <= expected
    assert result.groupBy("window_start", "status").count().where("count > 1").count() == 0


def test_hours_are_appended_once_and_late_replies_counted(spark, incoming, scratch):
    # made-up replies: the third file holds one for an hour that the second has closed
    base = os.path.join(scratch, "hours")
    day = dt.datetime(2019, 9, 1)

    def run(i, *hours):
        spark.createDataFrame([(f"r{h}", day + dt.timedelta(hours=h), 200, None) for h in hours],
                              "request_id string, received_ts timestamp_ntz, status int, body string").coalesce(1) \
            .write.parquet(os.path.join(incoming, f"score_replies-{i}.parquet"))
        result = {(r.window_start.hour, r.replies) for r in SJ.count_reply_status(spark, incoming, base, 1, "1 hour").collect()}
        return result, {(r.window_start.hour, r.replies, r.late) for r in spark.read.parquet(f"{base}/closed").collect()}

    assert run(0, 1.2, 1.5, 2.1) == ({(1, 2), (2, 1)}, set())
    closed = {(1, 3, False), (2, 1, False)}
    assert run(1, 1.9, 5.5) == ({(1, 3), (2, 1), (5, 1)}, closed)
    assert run(2, 1.1, 5.6) == ({(1, 4), (2, 1), (5, 2)}, closed | {(1, 1, True)})
    again = SJ.count_reply_status(spark, incoming, base, 1, "1 hour")
    assert {(r.window_start.hour, r.replies) for r in again.collect()} == {(1, 4), (2, 1), (5, 2)}


def test_each_row_is_stored_once_while_its_label_changes(spark, incoming, scratch):
    # made-up reviews of one deal: each later won review closes another area
    base = os.path.join(scratch, "labels")
    labels = []
    for i, area in enumerate(["A", "B", None]):
        spark.createDataFrame([(i, 1, i, area, "aceita")], "row_id long, deal_id long, cadence_id long, area string, outcome string") \
            .write.parquet(os.path.join(incoming, f"deal_reviews-{i}.parquet"))
        labels.append({r.row_id: r.area_won for r in SJ.maintain_area_labels(spark, incoming, base).collect()})
        assert spark.read.parquet(f"{base}/rows").count() == i + 1
    assert labels == [{0: 1}, {0: 0, 1: 1}, {0: 0, 1: 0, 2: 1}]


def test_reply_hours_do_not_depend_on_session_zone(spark, odd, incoming, scratch):
    import shutil
    shutil.copy(os.path.join(odd, "score_replies.parquet"),
                os.path.join(incoming, "score_replies-0.parquet"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        shifted = rows(SJ.count_reply_status(spark, incoming, os.path.join(scratch, "tz")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    replies = spark.read.parquet(f"{odd}/score_replies.parquet")
    replies.createOrReplaceTempView("replies_tz")
    expected = spark.sql("""SELECT date_trunc('HOUR', received_ts), status, count(*)
                            FROM replies_tz GROUP BY 1, 2""")
    assert shifted == rows(expected)

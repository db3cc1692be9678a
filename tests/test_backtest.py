"""Deals as known at past dates."""

import datetime as dt
import random

import pytest

from dealscope.functions.dates import hour_start, quarter_start


def test_quarters_begin_at_midnight_in_any_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:  # a zone in which clocks once skipped midnight, made-up dates around that
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = spark.sql("SELECT TIMESTAMP_NTZ '2017-10-15 00:30:00' AS t, TIMESTAMP_NTZ '1969-02-03 04:05:06' AS u")
        found = row.select(quarter_start("t"), hour_start("t"), quarter_start("u"), hour_start("u")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert list(found) == [dt.datetime(2017, 10, 1), dt.datetime(2017, 10, 15), dt.datetime(1969, 1, 1), dt.datetime(1969, 2, 3, 4)]

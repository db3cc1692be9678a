"""Scoring-message, reply and ingest jobs."""

import json

import pytest
from dealscope.plans import records as RJ
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_response_decode_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(RJ.response_decode(spark, data_dir), data_dir, RJ.RESPONSE_DECODE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retry_report_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(RJ.reply_retry_report(spark, data_dir), data_dir, RJ.REPLY_RETRY_REPORT_SQL)


def test_request_encode_round_trip(spark, odd):
    batches = RJ.request_encode(spark, odd, batch_size=300).collect()
    rows = spark.read.parquet(f"{odd}/deal_reviews.parquet").orderBy("row_id").collect()
    decoded = []
    for b in sorted(batches, key=lambda b: b["batch_id"]):
        body = json.loads(b["body"])
        assert body["GlobalParameters"] == {}
        assert len(body["Inputs"]["input"]) == b["n_records"] <= 300
        decoded.extend(body["Inputs"]["input"])
    assert [int(r["key"]) for r in decoded] == [r["row_id"] for r in rows]
    for rec, row in zip(decoded, rows):
        assert rec["Unidade_Venda"] == (row["sales_unit"] if row["sales_unit"] is not None else "nan")
        if row["seller_probability"] is not None:
            value = float(rec["Probabilidade_ON"])
            assert value == row["seller_probability"] or (value != value)
        expected_date = (row["cadence_ts"].strftime("%Y-%m-%d %H:%M:%S")
                         if row["cadence_ts"] is not None else "NaT")
        assert rec["Data_Cadencia"] == expected_date

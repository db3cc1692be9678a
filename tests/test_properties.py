"""Properties: results independent of partitioning; labels right on a skewed history."""

import random

import pytest

from dealscope.operators import history as H
from dealscope.operators import labels as L
from dealscope.plans import encoders as EJ
from dealscope.plans import history as HJ
from dealscope.plans import reports as RP
from tests.oracle import normalise

JOBS = [HJ.area_quarter_funnel, HJ.history_order, EJ.dense_row_key, EJ.client_first_seen_code,
        RP.deal_outcome_summary]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_partition_count_does_not_change_results(spark, odd, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(normalise([tuple(r) for r in job(spark, odd).collect()]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def brute_force_area_won(rows):
    """area_won by the definition, in plain Python (made-up rows below)."""
    won = {r[0]: int((r[4] or "").rstrip() in ("aceita", "on_contrato_base", "registropreco"))
           for r in rows}
    last = {}
    for r in rows:
        if won[r[0]]:
            last[r[1]] = max(last.get(r[1], r[2]), r[2])
    closed = {(r[1], r[3]) for r in rows if won[r[0]] and r[2] == last[r[1]]}
    return {r[0]: int(won[r[0]] and (r[1], r[3]) in closed) for r in rows}


def test_area_labels_with_a_hot_deal(spark):
    # made-up history: deal 1 holds a third of the rows; areas include null and repeats
    rnd = random.Random(11)
    outcomes = ["aceita", "aceita  ", "recusada", None, "Aceita", "registropreco\t"]
    areas = ["A", "B", None, "C"]
    rows = []
    for i in range(1, 3001):
        deal = 1 if i % 3 == 0 else rnd.randint(2, 400)
        rows.append((i, deal, rnd.randint(1, 12), rnd.choice(areas), rnd.choice(outcomes)))
    df = spark.createDataFrame(rows, "row_id long, deal_id long, cadence_id long, area string, "
                                     "outcome string").repartition(5)
    got = {r["row_id"]: r["area_won"]
           for r in L.with_area_won(H.outcome_label(df)).select("row_id", "area_won").collect()}
    assert got == brute_force_area_won(rows)


ZONED_JOBS = ["year_month_parts", "lead_weeks", "serial_date", "quarter_of_month",
              "forecast_slip", "reply_retry_report", "request_encode", "approx_distinct_deals_by_month"]


@pytest.mark.parametrize("name", ZONED_JOBS)
def test_date_jobs_do_not_depend_on_session_zone(spark, odd, name):
    from dealscope.plans import features as FJ
    from dealscope.plans import records as RJ
    job = getattr(FJ, name, None) or getattr(RP, name, None) or getattr(RJ, name)
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(normalise([tuple(r) for r in job(spark, odd).collect()]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]

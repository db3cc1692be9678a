"""Report jobs against reference SQL, brute force and their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from dealscope.operators import reports as R
from dealscope.plans import reports as RP
from tests.oracle import assert_same, duck

JOBS = [
    (RP.manager_close_rates, RP.MANAGER_CLOSE_RATES_SQL),
    (RP.client_deal_summary, RP.CLIENT_DEAL_SUMMARY_SQL),
    (RP.deal_outcome_summary, RP.DEAL_OUTCOME_SUMMARY_SQL),
    (RP.forecast_slip, RP.FORECAST_SLIP_SQL),
    (RP.open_deals_by_quarter, RP.OPEN_DEALS_BY_QUARTER_SQL),
    (RP.objective_keyword_win_rates, RP.OBJECTIVE_KEYWORD_WIN_RATES_SQL),
    (RP.unit_city_win_rates, RP.UNIT_CITY_WIN_RATES_SQL),
    (RP.seller_probability_calibration, RP.SELLER_PROBABILITY_CALIBRATION_SQL),
    (RP.stage_transition_matrix, RP.STAGE_TRANSITION_MATRIX_SQL),
    (RP.deal_cycle_days, RP.DEAL_CYCLE_DAYS_SQL),
    (RP.pipeline_value_by_stage, RP.PIPELINE_VALUE_BY_STAGE_SQL),
    (RP.manager_forecast_accuracy, RP.MANAGER_FORECAST_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_job_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_duplicate_report_against_pandas(spark, odd):
    pdf = spark.read.parquet(f"{odd}/deal_reviews.parquet").toPandas()
    content = [c for c in pdf.columns if c != "row_id"]
    expected = {}
    for deal, g in pdf.groupby("deal_id"):
        rows = len(g)
        exact = rows - len(g[content].astype(str).drop_duplicates())
        keys = rows - len(g[["cadence_id", "area"]].astype(str).drop_duplicates())
        if exact > 0 or keys > 0:
            expected[deal] = (rows, exact, keys)
    got = {r["deal_id"]: (r["rows"], r["exact_repeats"], r["key_repeats"])
           for r in RP.duplicate_review_report(spark, odd).collect()}
    assert got == expected


def test_quality_report_rules(spark, odd):
    counts = {r["rule"]: r["violations"] for r in RP.review_quality_report(spark, odd).collect()}
    assert set(counts) == set(R.RULES)
    con = duck(odd)
    padded = con.execute(
        "SELECT count(*) FROM deal_reviews WHERE outcome <> rtrim(outcome, ' \t')").fetchall()[0][0]
    assert counts["outcome_padded"] >= padded > 0
    backdated = con.execute("""
        SELECT count(*) FROM deal_reviews a WHERE EXISTS (SELECT 1 FROM deal_reviews b
        WHERE b.deal_id = a.deal_id AND b.cadence_id < a.cadence_id AND b.cadence_ts > a.cadence_ts)
    """).fetchall()[0][0]
    assert counts["backdated_review"] == backdated


def test_approx_distinct_within_bounds(spark, sf001):
    got = {(r["area"], r["month"]): r["approx_deals"]
           for r in RP.approx_distinct_deals_by_month(spark, sf001).collect()}
    exact = duck(sf001).execute("""
        SELECT coalesce(area, 'Null'), CAST(date_trunc('month', cadence_ts) AS DATE),
               count(DISTINCT deal_id) FROM deal_reviews WHERE cadence_ts IS NOT NULL
        GROUP BY 1, 2""").fetchall()
    assert set(got) == {(a, m) for a, m, _ in exact}
    for a, m, n in exact:
        if n <= 100:
            assert got[(a, m)] == n
        else:
            assert abs(got[(a, m)] - n) / n <= 0.15


def test_quantiles_within_rank_tolerance(spark, sf001):
    rows = RP.amount_quantiles_by_category(spark, sf001).collect()
    pdf = spark.read.parquet(f"{sf001}/deal_reviews.parquet").select("category", "amount") \
        .where(F.col("amount").isNotNull()).toPandas()
    for r in rows:
        values = sorted(pdf[pdf.category.isna()].amount if r["category"] is None
                        else pdf[pdf.category == r["category"]].amount)
        assert r["n"] == len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = values[max(0, int((q - 0.01) * len(values)) - 1)]
            hi = values[min(len(values) - 1, int((q + 0.01) * len(values)))]
            assert lo <= got <= hi


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_option_impact(spark, data_root, folder):
    found = RP.option_impact_report(spark, f"{data_root}/{folder}")
    assert_same(found, f"{data_root}/{folder}", RP.OPTION_IMPACT_REPORT_SQL)
    assert sum(r["rows"] > 0 for r in found.collect()) >= 2


def test_other_rules_can_be_chosen(spark):
    import datetime as dt

    from dealscope.functions.dates import same_quarter
    from dealscope.operators import features as FT
    from dealscope.operators import history as H
    # made-up rows: a close one year late, a padded instalment, names with and without the abbreviation
    day = dt.datetime(2018, 2, 1)
    rows = spark.createDataFrame([("on_ultima_parcela_contrato ", day, day.replace(year=2019), "Casa do Estado", None, None),
                                  ("aceita", day, day, "Delta S.A.", "x", "Recife (Privado)"), (None, day, None, None, "renovar", "Recife")],
                                 "outcome string, forecast_ts timestamp_ntz, outcome_ts timestamp_ntz, client_name string, "
                                 "objectives string, sales_unit string")
    assert [tuple(r) for r in rows.select(same_quarter("outcome_ts", "forecast_ts"),
                                          same_quarter("outcome_ts", "forecast_ts", match_year=True)).collect()] == [(1, 0), (1, 1), (0, 0)]
    assert (H.exclude_outcome(rows).count(), H.exclude_outcome(rows, trim=True).count()) == (3, 2)
    whole = rows.withColumns({c: F.lit(None).cast(t) for c, t in (
        ("business_unit", "string"), ("cadence_ts", "timestamp_ntz"), ("map_code", "string"), ("review_quarter", "int"),
        ("area", "string"), ("risk", "string"))})
    flags = ["cli_sa", "cli_ltda", "cli_federal", "obj_renov", "is_private"]
    assert [tuple(r) for r in FT.derive_features(whole).select(*flags).collect()] == [
        (1, 0, 0, 1, 1), (1, 0, 0, 0, 1), (0, None, 1, 1, 0)]
    assert [tuple(r) for r in FT.derive_features(whole, null_text=True, literal_sa=True).select(*flags).collect()] == [
        (0, 0, 0, 0, 0), (1, 0, 0, 0, 1), (0, 0, 0, 1, 0)]

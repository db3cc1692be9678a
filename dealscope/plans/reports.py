"""Report jobs over the review history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.dates import same_quarter
from dealscope.functions.labels import INSTALMENT_CODE, rtrim_whitespace
from dealscope.functions.text import (OBJECTIVE_KEYWORDS, business_unit_parts, client_flag_columns, objective_flag_columns,
                                      sales_unit_parts)
from dealscope.operators import reports as R
from dealscope.operators.history import clean_history
from dealscope.plans.history import cleaned_labelled
from dealscope.plans.sql import CLEAN_SQL, area_won_sql, trim, won
from dealscope.session import data_key, job_dir
from dealscope.sources.sinks import commit_table, read_current
from dealscope.sources.tables import reviews


def manager_close_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved deals worked on and won per account manager."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_id", "forecast_ts", "area",
                                         "outcome_ts", "outcome", "manager")
    return R.manager_close_rates(clean_history(df))


MANAGER_CLOSE_RATES_SQL = f"""
WITH {CLEAN_SQL.strip()},
dw AS (SELECT deal_id, max(won) w FROM cleaned GROUP BY deal_id),
p AS (SELECT DISTINCT manager, deal_id FROM cleaned WHERE manager IS NOT NULL)
SELECT manager, count(*) deals, sum(w) won_deals, sum(w) / count(*) FROM p JOIN dw USING (deal_id)
GROUP BY manager"""


def client_deal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, deals, won deals and open deals per client."""
    df = reviews(spark, data_dir).select("deal_id", "client_tax_id", "outcome", "outcome_ts")
    return R.client_deal_summary(df)


CLIENT_DEAL_SUMMARY_SQL = f"""
WITH r AS (SELECT *, {won()} AS won,
           max(CASE WHEN outcome_ts IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY deal_id) res
           FROM deal_reviews)
SELECT client_tax_id, count(*), count(DISTINCT deal_id),
       count(DISTINCT CASE WHEN won = 1 THEN deal_id END),
       count(DISTINCT CASE WHEN res = 0 THEN deal_id END)
FROM r GROUP BY client_tax_id"""


def deal_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per deal with its size, dates, outcome and closed areas."""
    df = reviews(spark, data_dir).select("deal_id", "cadence_id", "cadence_ts", "outcome_ts",
                                         "outcome", "area")
    return R.deal_outcome_summary(df).select("deal_id", "rows", "reviews", "first_review_ts",
                                             "last_cadence_id", "outcome_ts", "won", "closed_areas")


DEAL_OUTCOME_SUMMARY_SQL = f"""
WITH lab AS (SELECT *, {won()} AS won FROM deal_reviews),
{area_won_sql('lab')},
ca AS (SELECT deal_id, count(*) n FROM lab_closed GROUP BY deal_id)
SELECT deal_id, count(*), count(DISTINCT cadence_id), min(cadence_ts), max(cadence_id),
       max(outcome_ts), max(won), CAST(coalesce(max(ca.n), 0) AS INTEGER)
FROM lab LEFT JOIN ca USING (deal_id) GROUP BY deal_id"""


def forecast_slip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast changes and close-date slip per resolved deal."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_id", "forecast_ts",
                                         "outcome_ts")
    return R.forecast_slip(df).select("deal_id", "forecasts", "first_forecast_ts", "outcome_ts",
                                      "slip_days")


FORECAST_SLIP_SQL = """
WITH f AS (SELECT deal_id, arg_min(forecast_ts, (cadence_id, row_id)) ff
           FROM deal_reviews WHERE forecast_ts IS NOT NULL GROUP BY deal_id)
SELECT deal_id, count(DISTINCT forecast_ts), max(f.ff), max(outcome_ts),
       CAST(floor(date_diff('microsecond', max(f.ff), max(outcome_ts)) / 86400000000.0) AS BIGINT)
FROM deal_reviews LEFT JOIN f USING (deal_id) GROUP BY deal_id HAVING max(outcome_ts) IS NOT NULL"""


def open_deals_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open pipeline by forecast year, quarter and area at each open deal's latest review."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_id", "outcome_ts",
                                         "forecast_ts", "area", "amount")
    return R.open_deals_by_quarter(df)


OPEN_DEALS_BY_QUARTER_SQL = """
WITH d AS (SELECT *, max(CASE WHEN outcome_ts IS NOT NULL THEN 1 ELSE 0 END)
                       OVER (PARTITION BY deal_id) res,
                  max(cadence_id) OVER (PARTITION BY deal_id) lc FROM deal_reviews),
l AS (SELECT *, row_number() OVER (PARTITION BY deal_id, area ORDER BY row_id) rn
      FROM d WHERE res = 0 AND cadence_id = lc)
SELECT CAST(year(forecast_ts) AS INTEGER), CAST(quarter(forecast_ts) AS INTEGER),
       coalesce(area, 'Null'), count(*), count(DISTINCT deal_id), sum(amount)
FROM l WHERE rn = 1 GROUP BY 1, 2, 3"""


def objective_keyword_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate of cleaned rows mentioning each objective keyword."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_id", "forecast_ts", "area",
                                         "outcome_ts", "outcome", "objectives")
    return R.objective_keyword_win_rates(clean_history(df))


OBJECTIVE_KEYWORD_WIN_RATES_SQL = f"WITH {CLEAN_SQL.strip()} " + " UNION ALL ".join(
    f"""SELECT '{w}', sum(f), sum(f * won), CASE WHEN sum(f) > 0 THEN sum(f * won) / sum(f) END
FROM (SELECT won, coalesce(CAST(contains(lower(objectives), '{w}') AS INTEGER), 1) f FROM cleaned)"""
    for _, w in OBJECTIVE_KEYWORDS)


def unit_city_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows, won rows and closed deal-area rows per business unit and city."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_id", "forecast_ts", "area",
                                         "outcome_ts", "outcome", "business_unit", "sales_unit")
    unit, _ = business_unit_parts("business_unit")
    _, city = sales_unit_parts("sales_unit")
    return (cleaned_labelled(df).withColumns({"unit": unit, "city": city})
            .groupBy("unit", "city")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("won").cast("long").alias("won_rows"),
                 F.sum("area_won").cast("long").alias("area_won_rows")))


UNIT_CITY_WIN_RATES_SQL = f"""
WITH {CLEAN_SQL.strip()},
{area_won_sql('cleaned')}
SELECT string_split(replace(business_unit, ' ', ''), '-')[1] u,
       {trim("split_part(sales_unit, '(', 1)")} c, count(*), sum(won), sum(area_won)
FROM cleaned_aw GROUP BY u, c"""


def duplicate_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals with exact repeated rows or repeated (review, area) pairs."""
    return R.duplicate_review_report(reviews(spark, data_dir))


def review_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each data-quality rule; the (row_id, rule) quarantine is written too."""
    df = reviews(spark, data_dir)
    violations = R.quality_violations(df)
    base = job_dir(spark, data_dir, "review_quality", "quarantine")
    commit_table(violations, base, data_key(data_dir), partition_by=["rule"])
    return R.quality_counts(read_current(spark, base, violations.schema))


def seller_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed win rate of cleaned rows per stated seller probability."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_id", "forecast_ts", "area",
                                         "outcome_ts", "outcome", "seller_probability")
    return (clean_history(df).groupBy("seller_probability")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("won").cast("long").alias("won_rows"))
            .withColumn("win_rate", F.col("won_rows") / F.col("rows")))


SELLER_PROBABILITY_CALIBRATION_SQL = f"""
WITH {CLEAN_SQL.strip()}
SELECT seller_probability, count(*), sum(won), sum(won) / count(*) FROM cleaned
GROUP BY seller_probability"""


def approx_distinct_deals_by_month(spark: SparkSession, data_dir: str,
                                   lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct deals per area and review month from mergeable HLL sketches.

    With ``lg_config_k=12`` the sketch is exact while a group holds few deals
    and has about 1.6% relative standard error beyond that.
    """
    df = reviews(spark, data_dir).select("deal_id", "cadence_ts", "area")
    return (df.where(F.col("cadence_ts").isNotNull())
            .groupBy(F.coalesce("area", F.lit("Null")).alias("area"),
                     F.trunc(F.to_date("cadence_ts"), "month").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("deal_id", lg_config_k))
                 .cast("double").alias("approx_deals")))


def amount_quantiles_by_category(spark: SparkSession, data_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of deal amounts per category."""
    df = reviews(spark, data_dir).select("category", "amount").where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (df.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def deal_cycle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each resolved deal's first review to its close date."""
    df = reviews(spark, data_dir).select("deal_id", "cadence_id", "cadence_ts", "outcome_ts",
                                         "outcome")
    return R.deal_cycle_days(df)


DEAL_CYCLE_DAYS_SQL = f"""
SELECT deal_id, min(cadence_ts), max(outcome_ts),
       CAST(floor(date_diff('microsecond', min(cadence_ts), max(outcome_ts)) / 86400000000.0)
            AS BIGINT),
       max({won()}), count(DISTINCT cadence_id)
FROM deal_reviews GROUP BY deal_id HAVING max(outcome_ts) IS NOT NULL"""


def pipeline_value_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open pipeline by forecast quarter and early or final probability stage."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_id", "outcome_ts",
                                         "forecast_ts", "area", "amount", "seller_probability")
    return R.pipeline_value_by_stage(df)


PIPELINE_VALUE_BY_STAGE_SQL = """
WITH d AS (SELECT *, max(CASE WHEN outcome_ts IS NOT NULL THEN 1 ELSE 0 END)
                       OVER (PARTITION BY deal_id) res,
                  max(cadence_id) OVER (PARTITION BY deal_id) lc FROM deal_reviews),
l AS (SELECT *, row_number() OVER (PARTITION BY deal_id, area ORDER BY row_id) rn
      FROM d WHERE res = 0 AND cadence_id = lc)
SELECT CAST(year(forecast_ts) AS INTEGER), CAST(quarter(forecast_ts) AS INTEGER),
       CASE WHEN NOT isnan(seller_probability) AND seller_probability >= 0.7 THEN 'Final'
            ELSE 'Comeco' END st, count(*), count(DISTINCT deal_id), sum(amount)
FROM l WHERE rn = 1 GROUP BY 1, 2, 3"""


def manager_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manager, the share of won deals that closed in the first forecast's quarter."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_id", "forecast_ts", "area",
                                         "outcome_ts", "outcome", "manager")
    return R.manager_forecast_accuracy(clean_history(df))


MANAGER_FORECAST_ACCURACY_SQL = f"""
WITH {CLEAN_SQL.strip()},
d AS (SELECT deal_id, max(won) w, max(outcome_ts) o,
             arg_min(forecast_ts, (cadence_id, row_id)) FILTER (WHERE forecast_ts IS NOT NULL) f
      FROM cleaned GROUP BY deal_id),
p AS (SELECT DISTINCT manager, deal_id FROM cleaned WHERE manager IS NOT NULL)
SELECT manager, count(*), sum(CASE WHEN quarter(f) = quarter(o) THEN 1 ELSE 0 END),
       sum(CASE WHEN quarter(f) = quarter(o) THEN 1 ELSE 0 END) / count(*)
FROM p JOIN d USING (deal_id) WHERE w = 1 GROUP BY manager"""


def stage_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter, the deals moving between probability stages from one review to the next."""
    df = reviews(spark, data_dir).select("deal_id", "cadence_id", "cadence_ts", "seller_probability")
    return R.stage_transitions(df)


STAGE_TRANSITION_MATRIX_SQL = """
WITH r AS (SELECT deal_id, cadence_id, min(cadence_ts) ts,
                  CASE WHEN bool_or(coalesce(NOT isnan(seller_probability) AND seller_probability >= 0.7, false))
                       THEN 'Final' ELSE 'Comeco' END st
           FROM deal_reviews GROUP BY ALL),
m AS (SELECT deal_id, year(ts) y, quarter(ts) q, st t,
             lag(st) OVER (PARTITION BY deal_id ORDER BY cadence_id) f FROM r),
s(n) AS (VALUES ('Comeco'), ('Final')),
g AS (SELECT DISTINCT y, q, a.n f, b.n t FROM m, s a, s b WHERE m.f IS NOT NULL)
SELECT CAST(g.y AS INTEGER), CAST(g.q AS INTEGER), g.f, g.t, count(m.deal_id), count(DISTINCT m.deal_id)
FROM g LEFT JOIN m ON g.y IS NOT DISTINCT FROM m.y AND g.q IS NOT DISTINCT FROM m.q AND g.f = m.f AND g.t = m.t
GROUP BY ALL"""


def option_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many review rows, and deals, each other rule for labels and flags would change.

    Each rule is judged alone against the defaults: ``match_year`` of the on-time label,
    ``trim`` before instalments are dropped, ``null_text`` of the text flags and ``literal_sa`` of ``cli_sa``.
    """
    df = reviews(spark, data_dir).select("deal_id", "outcome", "outcome_ts", "forecast_ts", "sales_unit", "objectives",
                                         "client_name")
    close, is_instalment = ("outcome_ts", "forecast_ts"), lambda outcome: outcome.eqNullSafe(F.lit(INSTALMENT_CODE))

    def flags(**rules: bool) -> Column:
        clients = client_flag_columns("client_name", **rules)
        null_text = rules.get("null_text", False)
        return F.array(sales_unit_parts("sales_unit", null_text)[0], *objective_flag_columns("objectives", null_text).values(),
                       *clients.values())

    changed = {
        "match_year": same_quarter(*close) != same_quarter(*close, match_year=True),
        "trim": is_instalment(F.col("outcome")) != is_instalment(rtrim_whitespace("outcome")),
        "null_text": ~flags().eqNullSafe(flags(null_text=True)),
        "literal_sa": ~flags().eqNullSafe(flags(literal_sa=True)),
    }
    per_deal = df.groupBy("deal_id").agg(*[F.count_if(c).alias(name) for name, c in changed.items()])
    totals = per_deal.agg(F.array(*[F.struct(F.lit(name).alias("option"), F.coalesce(F.sum(name), F.lit(0)).alias("rows"),
                                             F.count_if(F.col(name) > 0).alias("deals")) for name in changed]).alias("options"))
    return totals.select(F.inline("options"))


OPTION_IMPACT_REPORT_SQL = f"""
WITH changed AS (
  SELECT deal_id, unnest([
    {{'option': 'match_year', 'hit': quarter(outcome_ts) = quarter(forecast_ts) AND year(outcome_ts) <> year(forecast_ts)}},
    {{'option': 'trim', 'hit': outcome <> '{INSTALMENT_CODE}' AND {trim('outcome')} = '{INSTALMENT_CODE}'}},
    {{'option': 'null_text', 'hit': sales_unit IS NULL OR objectives IS NULL OR client_name IS NULL}},
    {{'option': 'literal_sa', 'hit': regexp_matches(lower(client_name), '(?s)s.a.')
      AND NOT contains(lower(client_name), 's/a') AND NOT contains(lower(client_name), 's.a.')}}], recursive := true)
  FROM deal_reviews)
SELECT option, count(*) FILTER (hit), count(DISTINCT deal_id) FILTER (hit) FROM changed GROUP BY option"""

"""Jobs over the review history: selection, ordering, labels and the funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.dates import quarter_of, same_quarter
from dealscope.functions.labels import INSTALMENT_CODE
from dealscope.operators import history as H
from dealscope.operators import labels as L
from dealscope.operators.ordering import global_rank
from dealscope.plans.sql import CLEAN_SQL, area_won_sql, trim, won
from dealscope.sources.tables import reviews


def resolved_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows of deals with an actual close date."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_id", "outcome_ts", "outcome")
    return H.resolved_only(df)


RESOLVED_ONLY_SQL = """
SELECT row_id, deal_id, cadence_id, outcome_ts, outcome FROM deal_reviews
WHERE outcome_ts IS NOT NULL"""


def exclude_outcome(spark: SparkSession, data_dir: str, value: str = INSTALMENT_CODE) -> DataFrame:
    """Rows whose outcome is not exactly the final-instalment code."""
    return H.exclude_outcome(reviews(spark, data_dir).select("row_id", "deal_id", "outcome"), value)


EXCLUDE_OUTCOME_SQL = f"""
SELECT row_id, deal_id, outcome FROM deal_reviews
WHERE outcome IS DISTINCT FROM '{INSTALMENT_CODE}'"""


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One resolved row per deal, forecast date, area and review."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "forecast_ts", "area",
                                         "cadence_id", "outcome_ts")
    return H.dedup_reviews(H.resolved_only(df)).drop("outcome_ts")


DEDUP_REVIEWS_SQL = """
SELECT min(row_id) AS row_id, deal_id, forecast_ts, area, cadence_id FROM deal_reviews
WHERE outcome_ts IS NOT NULL GROUP BY deal_id, forecast_ts, area, cadence_id"""


def first_review_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deal-area's earliest review row."""
    df = reviews(spark, data_dir).select("deal_id", "area", "row_id", "cadence_id")
    return H.first_review_per_area(df)


FIRST_REVIEW_PER_AREA_SQL = """
SELECT deal_id, area, row_id, cadence_id FROM (
  SELECT *, row_number() OVER (PARTITION BY deal_id, area ORDER BY cadence_id, row_id) rn
  FROM deal_reviews) WHERE rn = 1"""


def last_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each deal's latest review, one per business area."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_id", "area", "cadence_ts")
    return H.last_review_rows(df).select("row_id", "deal_id", "cadence_id", "area")


LAST_REVIEW_ROWS_SQL = """
SELECT row_id, deal_id, cadence_id, area FROM (
  SELECT *, row_number() OVER (PARTITION BY deal_id, cadence_id, area
                               ORDER BY cadence_ts ASC NULLS LAST, row_id) rn,
         max(cadence_id) OVER (PARTITION BY deal_id) last_id
  FROM deal_reviews) WHERE rn = 1 AND cadence_id = last_id"""


def history_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history in deal order, reviews ascending, with a 1-based position."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_id")
    ranked = global_rank(df, ["deal_id", "cadence_id", "row_id"], "position", start=1)
    return ranked.select("position", "row_id", "deal_id", "cadence_id")


HISTORY_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY deal_id, cadence_id, row_id) AS position,
       row_id, deal_id, cadence_id FROM deal_reviews"""


def outcome_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome code without trailing whitespace."""
    return H.outcome_trim(reviews(spark, data_dir).select("row_id", "outcome"))


OUTCOME_TRIM_SQL = f"SELECT row_id, {trim('outcome')} AS outcome FROM deal_reviews"


def outcome_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won flag of every review row."""
    return H.outcome_label(reviews(spark, data_dir).select("row_id", "deal_id", "outcome")) \
        .select("row_id", "deal_id", "won")


OUTCOME_LABEL_SQL = f"SELECT row_id, deal_id, {won()} AS won FROM deal_reviews"


def outcome_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row tagged with the subset (won or lost) it falls in."""
    labelled = H.outcome_label(reviews(spark, data_dir).select("row_id", "deal_id", "outcome"))
    won_rows, lost_rows = L.outcome_subsets(labelled)
    return (won_rows.select("row_id", "deal_id", F.lit("won").alias("subset"))
            .unionByName(lost_rows.select("row_id", "deal_id", F.lit("lost").alias("subset"))))


OUTCOME_SUBSETS_SQL = f"""
SELECT row_id, deal_id, CASE WHEN {won()} = 1 THEN 'won' ELSE 'lost' END AS subset
FROM deal_reviews"""


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_id", "area", "outcome")
    return H.outcome_label(df)


def closed_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per won deal, the business areas of its last won review."""
    return L.closed_areas(_labelled(spark, data_dir)).select("deal_id", "areas", "n_areas")


CLOSED_AREAS_SQL = f"""
WITH lab AS (SELECT deal_id, cadence_id, area, {won()} AS won FROM deal_reviews),
last AS (SELECT deal_id, max(cadence_id) c FROM lab WHERE won = 1 GROUP BY deal_id),
pairs AS (SELECT DISTINCT l.deal_id, l.area FROM lab l JOIN last ON l.deal_id = last.deal_id
          AND l.cadence_id = last.c WHERE l.won = 1)
SELECT deal_id, list(area ORDER BY area ASC NULLS FIRST) AS areas,
       CAST(count(*) AS INTEGER) AS n_areas
FROM pairs GROUP BY deal_id"""


def area_outcome_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won flag and closed-area flag of every review row."""
    return L.with_area_won(_labelled(spark, data_dir)) \
        .select("row_id", "deal_id", "area", "won", "area_won")


AREA_OUTCOME_LABEL_SQL = f"""
WITH lab AS (SELECT row_id, deal_id, cadence_id, area, {won()} AS won FROM deal_reviews),
{area_won_sql('lab')}
SELECT row_id, deal_id, area, won, area_won FROM lab_aw"""


def union_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost rows and won rows, each with its area label, recombined."""
    labelled = L.with_area_won(_labelled(spark, data_dir))
    won_rows, lost_rows = L.outcome_subsets(labelled)
    return L.union_labelled(lost_rows.drop("area_won"), won_rows) \
        .select("row_id", "won", "area_won")


UNION_LABELLED_SQL = f"""
WITH lab AS (SELECT row_id, deal_id, cadence_id, area, {won()} AS won FROM deal_reviews),
{area_won_sql('lab')}
SELECT row_id, won, area_won FROM lab_aw"""


def cleaned_labelled(df: DataFrame) -> DataFrame:
    """Cleaned rows (see ``clean_history``) with ``area_won`` computed among them."""
    return L.with_area_won(H.clean_history(df))


def area_quarter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal-areas offered, closed and closed on time per business area and forecast quarter.

    Starts from the cleaned history, labels closed areas, keeps each deal-area's
    first review and counts per (area, forecast quarter).
    """
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_id", "forecast_ts",
                                         "outcome_ts", "outcome", "area")
    labelled = (cleaned_labelled(df)
                .withColumn("area", F.coalesce("area", F.lit("Null")))
                .withColumn("forecast_quarter", quarter_of("forecast_ts"))
                .withColumn("on_time", same_quarter("outcome_ts", "forecast_ts")))
    first = H.first_review_per_area(labelled)
    return (first.groupBy("area", "forecast_quarter")
            .agg(F.count(F.lit(1)).alias("offered"),
                 F.sum("area_won").cast("long").alias("closed"),
                 F.sum(F.col("area_won") * F.col("on_time")).cast("long").alias("closed_on_time")))


AREA_QUARTER_FUNNEL_SQL = f"""
WITH {CLEAN_SQL.strip()},
{area_won_sql('cleaned')},
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY deal_id, area2 ORDER BY cadence_id, row_id) rn2
  FROM (SELECT *, coalesce(area, 'Null') AS area2 FROM cleaned_aw))
SELECT area2 AS area, CAST(quarter(forecast_ts) AS INTEGER) AS forecast_quarter,
       count(*) AS offered, sum(area_won) AS closed,
       sum(area_won * CASE WHEN quarter(outcome_ts) = quarter(forecast_ts) THEN 1 ELSE 0 END)
         AS closed_on_time
FROM firsts WHERE rn2 = 1 GROUP BY 1, 2"""

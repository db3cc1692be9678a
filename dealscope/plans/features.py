"""Jobs that derive per-review feature columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.dates import quarter_of, same_quarter, serial_day_to_timestamp
from dealscope.functions.dates import lead_weeks as lead_weeks_expr
from dealscope.functions.labels import probability_stage as stage_expr
from dealscope.functions.text import (OBJECTIVE_KEYWORDS, business_unit_parts,
                                      client_flag_columns, objective_flag_columns,
                                      sales_unit_parts)
from dealscope.operators import features as FT
from dealscope.operators.encoders import hot_positions, level_positions
from dealscope.plans.sql import trim
from dealscope.sources.tables import exports, reviews


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area and risk with explicit values for missing ones."""
    return FT.fill_defaults(reviews(spark, data_dir).select("row_id", "area", "risk"))


FILL_DEFAULTS_SQL = """
SELECT row_id, coalesce(area, 'Null') AS area, coalesce(risk, 'in_progress') AS risk
FROM deal_reviews"""


def missing_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for reviews without a mapping code."""
    return FT.with_missing_flag(reviews(spark, data_dir).select("row_id", "map_code")) \
        .select("row_id", "map_missing")


MISSING_FLAG_SQL = """
SELECT row_id, CASE WHEN map_code IS NULL THEN 1 ELSE 0 END AS map_missing FROM deal_reviews"""


def business_unit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business unit split into unit and sub-unit."""
    unit, sub_unit = business_unit_parts("business_unit")
    return reviews(spark, data_dir).select("row_id", unit.alias("unit"), sub_unit.alias("sub_unit"))


BUSINESS_UNIT_SPLIT_SQL = """
SELECT row_id, string_split(replace(business_unit, ' ', ''), '-')[1] AS unit,
       string_split(replace(business_unit, ' ', ''), '-')[2] AS sub_unit FROM deal_reviews"""


def sales_unit_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and private-sector flag from the sales unit."""
    is_private, city = sales_unit_parts("sales_unit")
    return reviews(spark, data_dir).select("row_id", is_private.alias("is_private"),
                                           city.alias("city"))


SALES_UNIT_PARSE_SQL = f"""
SELECT row_id, coalesce(CAST(contains(sales_unit, 'Privado') AS INTEGER), 1) AS is_private,
       {trim("split_part(sales_unit, '(', 1)")} AS city FROM deal_reviews"""


def objective_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten keyword flags from the client objectives."""
    flags = objective_flag_columns("objectives")
    return reviews(spark, data_dir).select("row_id", *[c.alias(n) for n, c in flags.items()])


OBJECTIVE_FLAGS_SQL = "SELECT row_id, " + ", ".join(
    f"coalesce(CAST(contains(lower(objectives), '{w}') AS INTEGER), 1) AS {n}"
    for n, w in OBJECTIVE_KEYWORDS) + " FROM deal_reviews"


def client_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven legal-form and public-body flags from the client's name."""
    flags = client_flag_columns("client_name")
    return reviews(spark, data_dir).select("row_id", *[c.alias(n) for n, c in flags.items()])


CLIENT_FLAGS_SQL = """
SELECT row_id,
  CAST(contains(lower(client_name), 'ltda') AS INTEGER) AS cli_ltda,
  CAST(contains(lower(client_name), 'estado') AS INTEGER) AS cli_estadual,
  coalesce(CAST(contains(lower(client_name), 'comercio') AS INTEGER), 1) AS cli_comercio,
  coalesce(CAST(contains(lower(client_name), 's/a')
                OR regexp_matches(lower(client_name), '(?s)s.a.') AS INTEGER), 0) AS cli_sa,
  coalesce(CAST(contains(lower(client_name), 'secretaria') AS INTEGER), 1) AS cli_secretaria,
  coalesce(CAST(contains(lower(client_name), 'tribunal') AS INTEGER), 1) AS cli_tribunal,
  coalesce(CAST(contains(lower(client_name), 'federal') AS INTEGER), 1) AS cli_federal
FROM deal_reviews"""


def probability_stage(spark: SparkSession, data_dir: str, eps: float = 0.7) -> DataFrame:
    """'Final' or 'Comeco' from the seller's probability."""
    return reviews(spark, data_dir).select("row_id", stage_expr("seller_probability", eps)
                                           .alias("stage"))


PROBABILITY_STAGE_SQL = """
SELECT row_id, CASE WHEN NOT isnan(seller_probability) AND seller_probability >= 0.7
                    THEN 'Final' ELSE 'Comeco' END AS stage FROM deal_reviews"""


def year_month_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and month of the review and forecast dates."""
    df = reviews(spark, data_dir).select("row_id", "cadence_ts", "forecast_ts")
    return FT.with_date_parts(df).drop("cadence_ts", "forecast_ts")


YEAR_MONTH_PARTS_SQL = """
SELECT row_id, CAST(year(cadence_ts) AS INTEGER), CAST(month(cadence_ts) AS INTEGER),
       CAST(year(forecast_ts) AS INTEGER), CAST(month(forecast_ts) AS INTEGER) FROM deal_reviews"""


def serial_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreadsheet day numbers in the raw export's review and forecast dates, as timestamps."""
    return exports(spark, data_dir).select(
        "line_id",
        serial_day_to_timestamp("data_cadencia").alias("review_serial_ts"),
        serial_day_to_timestamp("data_previsao").alias("forecast_serial_ts"))


def _serial_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({c}), '^[0-9]+(\\.[0-9]+)?$') THEN "
            f"TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(CAST(round((CAST(trim({c}) AS "
            f"DECIMAL(30,12)) - 25569) * 86400000) AS BIGINT)) END")


SERIAL_DATE_SQL = (f"SELECT line_id, {_serial_sql('data_cadencia')} AS review_serial_ts, "
                   f"{_serial_sql('data_previsao')} AS forecast_serial_ts FROM review_exports")


def quarter_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar quarter of the forecast and actual close dates."""
    return reviews(spark, data_dir).select(
        "row_id", quarter_of("forecast_ts").alias("forecast_quarter"),
        quarter_of("outcome_ts").alias("outcome_quarter"))


QUARTER_OF_MONTH_SQL = """
SELECT row_id, CAST(quarter(forecast_ts) AS INTEGER), CAST(quarter(outcome_ts) AS INTEGER)
FROM deal_reviews"""


def lead_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks from the review to the forecast close date (floored days / 7)."""
    return reviews(spark, data_dir).select("row_id", lead_weeks_expr().alias("lead_weeks"))


LEAD_WEEKS_SQL = """
SELECT row_id, floor(date_diff('microsecond', cadence_ts, forecast_ts) / 86400000000.0) / 7.0
FROM deal_reviews"""


def on_time_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the deal closed in its forecast quarter (year ignored)."""
    return reviews(spark, data_dir).select("row_id", same_quarter("outcome_ts", "forecast_ts")
                                           .alias("on_time"))


ON_TIME_LABEL_SQL = """
SELECT row_id, CASE WHEN quarter(outcome_ts) = quarter(forecast_ts) THEN 1 ELSE 0 END
FROM deal_reviews"""


def current_quarter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the forecast close falls in the review's keyed quarter."""
    df = FT.with_quarters(reviews(spark, data_dir).select("row_id", "forecast_ts", "review_quarter"))
    return df.select("row_id", "current_quarter")


CURRENT_QUARTER_FLAG_SQL = """
SELECT row_id, CASE WHEN quarter(forecast_ts) = review_quarter THEN 1 ELSE 0 END
FROM deal_reviews"""


def drop_unusable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history without post-outcome, identifying and bookkeeping columns."""
    return FT.drop_unusable(reviews(spark, data_dir))


DROP_UNUSABLE_SQL = ("SELECT * EXCLUDE (" + ", ".join(FT.UNUSABLE_COLUMNS) + ") FROM deal_reviews")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-review feature table before one-hot expansion (focus vocabulary of the table)."""
    df = reviews(spark, data_dir)
    return FT.feature_table(df, level_positions(df, ["focus"]))


def focus_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of the focus value among the table's sorted distinct values."""
    df = reviews(spark, data_dir).select("row_id", "focus")
    return hot_positions(df, ["focus"], level_positions(df, ["focus"])).select(
        "row_id", F.col("value_position").alias("focus_index"))


FOCUS_INDEX_SQL = """
WITH v AS (SELECT focus, CAST(row_number() OVER (ORDER BY focus) - 1 AS INTEGER) AS i
           FROM (SELECT DISTINCT focus FROM deal_reviews WHERE focus IS NOT NULL))
SELECT r.row_id, v.i FROM deal_reviews r LEFT JOIN v ON r.focus = v.focus"""

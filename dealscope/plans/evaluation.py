"""Split and evaluation jobs.

The evaluation jobs here score with a rule-based stand-in prediction (the
seller's own probability of at least 0.7), which gives the roll-up and metric
code exact, checkable answers; the model jobs reuse the same operators with
real predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.dates import quarter_of, same_quarter
from dealscope.functions.labels import stand_in_prediction, won_flag
from dealscope.operators import metrics as M
from dealscope.operators import split as S
from dealscope.plans.sql import won
from dealscope.sources.tables import reviews

P_SQL = "(CASE WHEN NOT isnan(seller_probability) AND seller_probability >= 0.7 THEN 1 ELSE 0 END)"


def train_deals_semi(spark: SparkSession, data_dir: str,
                     threshold: int = S.DEFAULT_THRESHOLD) -> DataFrame:
    """Rows of deals with a review in or before the threshold year."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_ts")
    return S.train_deals_semi(df, threshold).select("row_id", "deal_id")


TRAIN_DEALS_SEMI_SQL = """
SELECT row_id, deal_id FROM deal_reviews WHERE deal_id IN
  (SELECT deal_id FROM deal_reviews WHERE year(cadence_ts) <= 2017)"""


def test_deals_anti(spark: SparkSession, data_dir: str,
                    threshold: int = S.DEFAULT_THRESHOLD) -> DataFrame:
    """Rows of deals without a review in or before the threshold year."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_ts")
    return S.test_deals_anti(df, threshold).select("row_id", "deal_id")


TEST_DEALS_ANTI_SQL = """
SELECT row_id, deal_id FROM deal_reviews WHERE deal_id NOT IN
  (SELECT deal_id FROM deal_reviews WHERE year(cadence_ts) <= 2017)"""


def temporal_split(spark: SparkSession, data_dir: str,
                   threshold: int = S.DEFAULT_THRESHOLD) -> DataFrame:
    """Each row's side of the holdout: train, test, or omitted."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "cadence_ts", "cadence_id", "area")
    train, test = S.temporal_split(df, threshold)
    return (train.select("row_id", "deal_id", F.lit("train").alias("split"))
            .unionByName(test.select("row_id", "deal_id", F.lit("test").alias("split"))))


TEMPORAL_SPLIT_SQL = """
WITH tr AS (SELECT DISTINCT deal_id FROM deal_reviews WHERE year(cadence_ts) <= 2017)
SELECT row_id, deal_id, 'train' FROM deal_reviews WHERE deal_id IN (SELECT deal_id FROM tr)
UNION ALL
SELECT row_id, deal_id, 'test' FROM (
  SELECT *, row_number() OVER (PARTITION BY deal_id, area ORDER BY cadence_id, row_id) rn
  FROM deal_reviews WHERE deal_id NOT IN (SELECT deal_id FROM tr)) WHERE rn = 1"""


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    df = reviews(spark, data_dir).select("row_id", "deal_id", "outcome", "outcome_ts",
                                         "forecast_ts", "seller_probability")
    return df.withColumns({
        "won": won_flag("outcome"),
        "on_time": same_quarter("outcome_ts", "forecast_ts"),
        "forecast_quarter": quarter_of("forecast_ts"),
        "prediction": stand_in_prediction("seller_probability"),
    })


def deal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deal, max won label and max stand-in prediction."""
    return M.deal_rollup(_scored(spark, data_dir), "won", "prediction")


DEAL_ROLLUP_SQL = f"""
SELECT deal_id, max({won()}) AS actual, max({P_SQL}) AS predicted FROM deal_reviews GROUP BY deal_id"""


def deal_quarter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deal and forecast quarter, max on-time label and max stand-in prediction."""
    return M.deal_quarter_rollup(_scored(spark, data_dir), "on_time", "prediction")


ON_TIME_SQL = "(CASE WHEN quarter(outcome_ts) = quarter(forecast_ts) THEN 1 ELSE 0 END)"
DEAL_QUARTER_ROLLUP_SQL = f"""
SELECT deal_id, CAST(quarter(forecast_ts) AS INTEGER) fq, max({ON_TIME_SQL}), max({P_SQL})
FROM deal_reviews WHERE forecast_ts IS NOT NULL GROUP BY deal_id, fq"""


def _grains(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    scored = _scored(spark, data_dir)
    rows = scored.select(F.col("won").alias("actual"), F.col("prediction").alias("predicted"))
    return [("row", rows),
            ("deal", M.deal_rollup(scored, "won", "prediction")),
            ("deal_quarter", M.deal_quarter_rollup(scored, "on_time", "prediction"))]


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct stand-in predictions at row, deal and deal-quarter grain."""
    parts = [M.accuracy(df, grain) for grain, df in _grains(spark, data_dir)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


GRAINS_SQL = f"""
WITH r AS (SELECT 'row' g, {won()} a, {P_SQL} p FROM deal_reviews),
d AS (SELECT 'deal' g, a, p FROM ({DEAL_ROLLUP_SQL}) x(deal_id, a, p)),
q AS (SELECT 'deal_quarter' g, a, p FROM ({DEAL_QUARTER_ROLLUP_SQL}) x(deal_id, fq, a, p)),
allg AS (SELECT * FROM r UNION ALL SELECT * FROM d UNION ALL SELECT * FROM q)"""

ACCURACY_SQL = GRAINS_SQL + """
SELECT g, count(*) n, sum(CASE WHEN a = p THEN 1 ELSE 0 END) c,
       sum(CASE WHEN a = p THEN 1 ELSE 0 END) / count(*) FROM allg GROUP BY g"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per actual and predicted class at each grain, zero cells included."""
    parts = [M.confusion_matrix(df, grain) for grain, df in _grains(spark, data_dir)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CONFUSION_MATRIX_SQL = GRAINS_SQL + """,
cls AS (SELECT DISTINCT g, a c FROM allg UNION SELECT DISTINCT g, p FROM allg)
SELECT x.g, x.c, y.c, (SELECT count(*) FROM allg z WHERE z.g = x.g AND z.a = x.c AND z.p = y.c)
FROM cls x JOIN cls y ON x.g = y.g"""


def attach_deal_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with its deal's actual and predicted outcome."""
    scored = _scored(spark, data_dir)
    rollup = M.deal_rollup(scored, "won", "prediction")
    return M.attach_deal_prediction(scored.select("row_id", "deal_id"), rollup) \
        .select("row_id", "deal_id", "deal_actual", "deal_predicted")


ATTACH_DEAL_PREDICTION_SQL = f"""
SELECT r.row_id, r.deal_id, d.actual, d.predicted FROM deal_reviews r
JOIN ({DEAL_ROLLUP_SQL}) d ON r.deal_id = d.deal_id"""

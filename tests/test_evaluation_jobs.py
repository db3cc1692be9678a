"""Split, roll-up and metric jobs against their reference SQL."""

import pytest
from pyspark.sql import functions as F
from dealscope.plans import evaluation as EV
from tests.oracle import assert_same

JOBS = [
    (EV.train_deals_semi, EV.TRAIN_DEALS_SEMI_SQL),
    (EV.test_deals_anti, EV.TEST_DEALS_ANTI_SQL),
    (EV.temporal_split, EV.TEMPORAL_SPLIT_SQL),
    (EV.deal_rollup, EV.DEAL_ROLLUP_SQL),
    (EV.deal_quarter_rollup, EV.DEAL_QUARTER_ROLLUP_SQL),
    (EV.accuracy, EV.ACCURACY_SQL),
    (EV.confusion_matrix, EV.CONFUSION_MATRIX_SQL),
    (EV.attach_deal_prediction, EV.ATTACH_DEAL_PREDICTION_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_evaluation_job_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_split_covers_every_row_once(spark, sf001):
    train = EV.train_deals_semi(spark, sf001)
    test = EV.test_deals_anti(spark, sf001)
    total = spark.read.parquet(f"{sf001}/deal_reviews.parquet").count()
    assert train.count() + test.count() == total
    assert train.select("deal_id").intersect(test.select("deal_id")).count() == 0
    assert EV.temporal_split(spark, sf001).groupBy("row_id").count().where(F.col("count") > 1).count() == 0

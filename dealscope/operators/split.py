"""Holdout by whole deal and review year.

A deal is a training deal when any of its reviews is dated in or before the
threshold year; all of its rows train, later ones included.  Every other deal,
including one whose review dates are all null, is a test deal, and only each
deal-area's first review is tested.  Deal membership is a distinct projection
joined back with a semi- or anti-join; no year pre-filter may be pushed below
it, since the split needs whole deals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.operators.history import first_review_per_area

DEFAULT_THRESHOLD = 2017


def training_deals(df: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return (df.where(F.year("cadence_ts") <= F.lit(threshold))
            .select("deal_id").distinct())


def train_deals_semi(df: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """All rows of deals with a review in or before ``threshold``."""
    return df.join(training_deals(df, threshold), "deal_id", "left_semi")


def test_deals_anti(df: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """All rows of deals without a review in or before ``threshold``."""
    return df.join(training_deals(df, threshold), "deal_id", "left_anti")


def temporal_split(df: DataFrame, threshold: int = DEFAULT_THRESHOLD
                   ) -> tuple[DataFrame, DataFrame]:
    """(train rows, test rows): every row of early deals; first review per area of the rest."""
    return (train_deals_semi(df, threshold),
            first_review_per_area(test_deals_anti(df, threshold)))

"""Distances between the inputs of earlier and later reviews."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealscope.operators import features as FT
from dealscope.plans import drift as D


def distances(rows, name, is_text):
    """The row of one input, from its definition."""
    sides = [[r[name] for r in rows if r["is_base"] == side] for side in (True, False)]
    if not is_text:
        sides = [[v for v in own if v is not None and not math.isnan(v)] for own in sides]
    base, current = map(Counter, sides)
    n, m = map(len, sides)
    if is_text:
        apart = sum(abs(base[v] / n - current[v] / m) for v in base | current) / 2 if n and m else None
        new = [v for v in current if v not in base]
        return name, n, m, apart, len(new), sum(current[v] for v in new)
    values = sorted(base | current)
    a = b = apart = 0
    for v in values:
        a, b = a + base[v], b + current[v]
        apart = max(apart, abs(a / n - b / m)) if n and m else None
    return name, n, m, apart if n and m else None, None, None


def rounded(rows):
    return sorted((*r[:3], None if r[3] is None else round(r[3], 9), *r[4:]) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_equals_its_definition(spark, data_root, folder):
    df = spark.read.parquet(f"{data_root}/{folder}/deal_reviews.parquet").where("cadence_ts IS NOT NULL")
    rows = FT.derive_features(df).withColumn("is_base", F.year("cadence_ts") <= 2017).select(
        "is_base", *D.TEXT_INPUTS, *D.NUMBER_INPUTS).collect()
    expected = [distances(rows, name, name in D.TEXT_INPUTS) for name in [*D.TEXT_INPUTS, *D.NUMBER_INPUTS]]
    found = D.model_input_drift(spark, f"{data_root}/{folder}").collect()
    assert rounded(found) == rounded(expected)
    assert all(r.distance is None or 0 <= r.distance <= 1 for r in found)


def test_swapping_the_sides_keeps_the_distance(spark):
    # made-up values with ties, nulls and NaN
    rows = spark.createDataFrame([(i % 3 == 0, [None, float("nan"), 1.0, 2.0, 2.0, -0.5 * i][i % 6], "ab"[i % 2] if i % 7 else None)
                                  for i in range(200)], "is_base boolean, x double, t string")
    swapped = rows.withColumn("is_base", ~F.col("is_base"))
    for drift, column, kind in ((D.number_drift, "x", "double"), (D.text_drift, "t", "string")):
        one, other = (drift(D.value_counts(df, [column], kind)).first() for df in (rows, swapped))
        assert one.distance == pytest.approx(other.distance) and 0 < one.distance < 1
        assert (one.base_rows, one.current_rows) == (other.current_rows, other.base_rows)


def test_one_side_alone_has_no_distance(spark, sf0001):
    found = D.model_input_drift(spark, sf0001, threshold=2100).collect()
    assert len(found) == 10 and all(r.distance is None and r.current_rows == 0 < r.base_rows for r in found)

"""Physical-plan properties: JVM-only expressions, no single-partition steps, pruned scans."""

import contextlib
import io

import pytest

from dealscope.plans import encoders as EJ
from dealscope.plans import evaluation as EV
from dealscope.plans import features as FJ
from dealscope.plans import history as HJ
from dealscope.plans import records as RJ
from dealscope.plans import reports as RP

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


JOBS = [HJ.area_quarter_funnel, HJ.area_outcome_label, HJ.closed_areas, HJ.history_order,
        FJ.feature_table, FJ.objective_flags, EJ.one_hot_auto, EJ.client_code_lookup,
        EJ.dense_row_key, EV.accuracy, EV.temporal_split, RP.client_deal_summary,
        RP.review_quality_report, RP.duplicate_review_report, RJ.request_encode,
        RJ.response_decode]


# Jobs whose result is one row per grain: their final aggregate gathers one
# partial row per partition into a single partition, which is expected.
GLOBAL_AGGREGATES = {"accuracy"}


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_single_partition(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    if job.__name__ in GLOBAL_AGGREGATES:
        assert "partial_" in plan
    else:
        assert "SinglePartition" not in plan


def test_funnel_scan_is_pruned_and_filtered(spark, sf0001):
    plan = plan_of(HJ.area_quarter_funnel(spark, sf0001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("last_note" not in s and "objectives" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(outcome_ts)" in plan


def test_first_row_per_key_limits_before_shuffle(spark, sf0001):
    plan = plan_of(HJ.dedup_reviews(spark, sf0001))
    before_exchange = plan.split("Exchange")[-1]
    assert "WindowGroupLimit" in plan and "WindowGroupLimit" in before_exchange

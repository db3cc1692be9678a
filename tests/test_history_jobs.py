"""History selection and labelling jobs against their reference SQL."""

import pytest

from dealscope.plans import history as P
from tests.oracle import assert_same

JOBS = [
    (P.resolved_only, P.RESOLVED_ONLY_SQL),
    (P.exclude_outcome, P.EXCLUDE_OUTCOME_SQL),
    (P.dedup_reviews, P.DEDUP_REVIEWS_SQL),
    (P.first_review_per_area, P.FIRST_REVIEW_PER_AREA_SQL),
    (P.last_review_rows, P.LAST_REVIEW_ROWS_SQL),
    (P.history_order, P.HISTORY_ORDER_SQL),
    (P.outcome_trim, P.OUTCOME_TRIM_SQL),
    (P.outcome_label, P.OUTCOME_LABEL_SQL),
    (P.outcome_subsets, P.OUTCOME_SUBSETS_SQL),
    (P.closed_areas, P.CLOSED_AREAS_SQL),
    (P.area_outcome_label, P.AREA_OUTCOME_LABEL_SQL),
    (P.union_labelled, P.UNION_LABELLED_SQL),
    (P.area_quarter_funnel, P.AREA_QUARTER_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_job_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)

"""Feature and encoder jobs against their reference SQL."""

import pytest

from dealscope.plans import encoders as E
from dealscope.plans import features as FJ
from tests.oracle import assert_same

JOBS = [
    (FJ.fill_defaults, FJ.FILL_DEFAULTS_SQL),
    (FJ.missing_flag, FJ.MISSING_FLAG_SQL),
    (FJ.business_unit_split, FJ.BUSINESS_UNIT_SPLIT_SQL),
    (FJ.sales_unit_parse, FJ.SALES_UNIT_PARSE_SQL),
    (FJ.objective_flags, FJ.OBJECTIVE_FLAGS_SQL),
    (FJ.client_flags, FJ.CLIENT_FLAGS_SQL),
    (FJ.probability_stage, FJ.PROBABILITY_STAGE_SQL),
    (FJ.year_month_parts, FJ.YEAR_MONTH_PARTS_SQL),
    (FJ.serial_date, FJ.SERIAL_DATE_SQL),
    (FJ.quarter_of_month, FJ.QUARTER_OF_MONTH_SQL),
    (FJ.lead_weeks, FJ.LEAD_WEEKS_SQL),
    (FJ.on_time_label, FJ.ON_TIME_LABEL_SQL),
    (FJ.current_quarter_flag, FJ.CURRENT_QUARTER_FLAG_SQL),
    (FJ.drop_unusable, FJ.DROP_UNUSABLE_SQL),
    (FJ.focus_index, FJ.FOCUS_INDEX_SQL),
    (E.manager_index, E.MANAGER_INDEX_SQL),
    (E.manager_one_hot, E.MANAGER_ONE_HOT_SQL),
    (E.one_hot_auto, E.ONE_HOT_AUTO_SQL),
    (E.client_first_seen_code, E.CLIENT_FIRST_SEEN_CODE_SQL),
    (E.client_code_lookup, E.CLIENT_CODE_LOOKUP_SQL),
    (E.dense_row_key, E.DENSE_ROW_KEY_SQL),
    (E.managers_per_deal, E.MANAGERS_PER_DEAL_SQL),
    (E.shared_deal_flag, E.SHARED_DEAL_FLAG_SQL),
    (E.distinct_keys, E.DISTINCT_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_job_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_client_bits_decode_to_code(spark, odd):
    rows = E.client_bits(spark, odd).collect()
    width = len(rows[0]["bits"])
    assert width >= 11 and all(len(r["bits"]) == width for r in rows)
    for r in rows:
        assert int("".join(map(str, r["bits"])), 2) == r["client_code"]


def test_code_bits_examples(spark):
    from dealscope.operators.encoders import code_bits, code_width
    df = spark.createDataFrame([(5,), (2048,)], "code long")
    got = [r[0] for r in df.select(code_bits("code", code_width(2048))).collect()]
    assert code_width(2047) == 11 and code_width(2048) == 12
    assert "".join(map(str, got[0])) == "000000000101"
    assert "".join(map(str, got[1])) == "100000000000"

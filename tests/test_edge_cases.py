"""Small hand-built inputs for each semantic trap of the labelling and feature steps."""

import datetime as dt


from dealscope.functions.dates import lead_weeks, quarter_of, same_quarter, text_to_timestamp
from dealscope.functions.labels import probability_stage, rtrim_whitespace, won_flag
from dealscope.functions.text import (business_unit_parts, client_flag_columns,
                                      objective_flag_columns, sales_unit_parts)
from dealscope.operators import features as FT
from dealscope.operators import history as H
from dealscope.operators import labels as L
from dealscope.operators import split as S
from dealscope.operators.encoders import level_positions, with_positions

HISTORY_SCHEMA = ("row_id long, deal_id long, cadence_id long, cadence_ts timestamp_ntz, "
                  "forecast_ts timestamp_ntz, outcome_ts timestamp_ntz, area string, "
                  "outcome string, manager string")


def history(spark):
    """A small history made up for the test: one forecast date; only row 8 lacks a close date."""
    f = dt.datetime(2018, 6, 1)
    o = dt.datetime(2018, 7, 1)
    y17, y18 = dt.datetime(2017, 3, 1), dt.datetime(2018, 3, 1)
    rows = [
        (1, 1, 10, y17, f, o, "A", "aceita", "m1"),
        (2, 1, 10, y17, f, o, "B", "aceita", "m1"),
        (3, 1, 11, y18, f, o, "A", "aceita", "m2"),
        (4, 1, 11, y18, f, o, None, "aceita", "m2"),
        (5, 2, 20, y18, f, o, "A", "recusada", "m1"),
        (6, 2, 20, y18, f, o, "A", "recusada", None),
        (7, 2, 21, y18, f, o, "A", "recusada", "m1"),
        (8, 3, 30, y18, f, None, "B", None, None),
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def by_row(df, col):
    return {r["row_id"]: r[col] for r in df.collect()}


def test_area_labels_on_small_history(spark):
    labelled = L.with_area_won(H.outcome_label(history(spark)))
    assert by_row(labelled, "area_won") == {1: 1, 2: 0, 3: 1, 4: 1, 5: 0, 6: 0, 7: 0, 8: 0}
    areas = {r["deal_id"]: r["areas"] for r in L.closed_areas(H.outcome_label(history(spark))).collect()}
    assert areas == {1: [None, "A"]}


def test_shared_flag_and_dedup_on_small_history(spark):
    shared = FT.with_shared_flag(history(spark))
    assert by_row(shared, "is_shared") == {1: 1, 2: 1, 3: 1, 4: 1, 5: 0, 6: 0, 7: 0, 8: 0}
    kept = {r["row_id"] for r in H.dedup_reviews(H.resolved_only(history(spark))).collect()}
    assert kept == {1, 2, 3, 4, 5, 7}
    again = {r["row_id"] for r in H.dedup_reviews(H.dedup_reviews(H.resolved_only(history(spark))))
             .collect()}
    assert again == kept


def test_split_at_2017_on_small_history(spark):
    train, test = S.temporal_split(history(spark), 2017)
    assert {r["row_id"] for r in train.collect()} == {1, 2, 3, 4}
    assert {r["row_id"] for r in test.collect()} == {5, 8}


def test_outcome_codes(spark):
    # made-up outcome spellings: padded with a tab, a no-break space, capitalised, empty
    df = spark.createDataFrame([("aceita",), ("Aceita",), (None,), ("aceita\t",), ("aceita ",),
                                ("on_ultima_parcela_contrato ",), ("   ",)], "outcome string")
    got = [tuple(r) for r in df.select(won_flag("outcome"), rtrim_whitespace("outcome")).collect()]
    assert got == [(1, "aceita"), (0, "Aceita"), (0, None), (1, "aceita"), (1, "aceita"),
                   (0, "on_ultima_parcela_contrato"), (0, "")]
    kept = H.exclude_outcome(df).collect()
    assert len(kept) == 7  # the padded instalment code and null are kept


def test_text_parts(spark):
    # business and sales units made up for the test
    df = spark.createDataFrame([("SERVIÇOS - Pós-Venda", "Recife (Privado)"),
                                ("HARDWARE", "Recife (privado)"),
                                (None, None)], "bu string, su string")
    unit, sub = business_unit_parts("bu")
    private, city = sales_unit_parts("su")
    got = [tuple(r) for r in df.select(unit, sub, private, city).collect()]
    assert got == [("SERVIÇOS", "Pós", 1, "Recife"), ("HARDWARE", None, 0, "Recife"),
                   (None, None, 1, None)]


def test_keyword_flags(spark):
    df = spark.createDataFrame([("SEGURANÇA",), ("seguranca",), (None,)], "o string")
    flags = objective_flag_columns("o")
    got = [r.asDict() for r in df.select(*[c.alias(n) for n, c in flags.items()]).collect()]
    assert sum(got[0].values()) == 1 and got[0]["obj_seguranca"] == 1
    assert sum(got[1].values()) == 0
    assert set(got[2].values()) == {1}
    # client names made up for the test
    names = spark.createDataFrame([("Secretaria do Estado",), ("Delta Comércio",), (None,)], "c string")
    cli = client_flag_columns("c")
    rows = [r.asDict() for r in names.select(*[c.alias(n) for n, c in cli.items()]).collect()]
    assert rows[0] == dict(cli_ltda=0, cli_estadual=1, cli_comercio=0, cli_sa=1, cli_secretaria=1,
                           cli_tribunal=0, cli_federal=0)
    assert set(rows[1].values()) == {0}
    assert rows[2] == dict(cli_ltda=None, cli_estadual=None, cli_comercio=1, cli_sa=0,
                           cli_secretaria=1, cli_tribunal=1, cli_federal=1)


def test_probability_stage(spark):
    df = spark.createDataFrame([(0.7,), (0.69,), (float("nan"),), (None,), (70.0,)], "p double")
    assert [r[0] for r in df.select(probability_stage("p")).collect()] == \
        ["Final", "Comeco", "Comeco", "Comeco", "Final"]


def test_dates(spark):
    df = spark.createDataFrame([("43336.5",), ("24/08/2018",), ("31/02/2018",), ("nan",),
                                ("2018-09-30 00:00:00",), (" 25569 ",)], "t string")
    got = [r[0] for r in df.select(text_to_timestamp("t")).collect()]
    assert got == [dt.datetime(2018, 8, 24, 12), dt.datetime(2018, 8, 24), None, None,
                   dt.datetime(2018, 9, 30), dt.datetime(1970, 1, 1)]
    base = dt.datetime(2018, 1, 10)
    pairs = spark.createDataFrame([(base, base + dt.timedelta(days=14)),
                                   (base, base - dt.timedelta(hours=6)),
                                   (base, base + dt.timedelta(days=13, hours=23)),
                                   (base, None)], "a timestamp_ntz, b timestamp_ntz")
    weeks = [r[0] for r in pairs.select(lead_weeks("a", "b")).collect()]
    assert weeks == [2.0, -1 / 7, 13 / 7, None]
    q = spark.createDataFrame([(dt.datetime(2017, 2, 1), dt.datetime(2018, 3, 1)),
                               (dt.datetime(2017, 2, 1), None)], "f timestamp_ntz, o timestamp_ntz")
    assert [tuple(r) for r in q.select(quarter_of("f"), same_quarter("o", "f")).collect()] == \
        [(1, 1), (1, 0)]


def test_focus_vocabulary_is_reused(spark):
    fit = spark.createDataFrame([("NAO",), ("SIM",), ("sim",), (None,)], "focus string")
    levels = level_positions(fit, ["focus"])
    assert [r["value"] for r in levels.orderBy("value_position").collect()] == ["NAO", "SIM", "sim"]
    batch = spark.createDataFrame([("SIM",), ("new",), (None,)], "focus string")
    assert {r["focus"]: r["focus_position"] for r in with_positions(batch, levels, ["focus"]).collect()} == {
        "SIM": 1, "new": None, None: None}

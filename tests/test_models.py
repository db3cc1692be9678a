"""Model jobs: holdout quality, persistence, alignment and ranking laws."""

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import functions as F

from dealscope.models import training as TR
from dealscope.models.bundle import ModelBundle
from dealscope.models.layout import absent_levels, align, assemble, input_names, level_widths, translate_stored_name
from dealscope.operators import features as FT
from dealscope.plans import encoders as EJ
from dealscope.plans import models as MJ
from dealscope.session import job_dir


def test_win_model_beats_majority(spark, sf001):
    per_deal = MJ.win_model_training(spark, sf001).collect()
    n = len(per_deal)
    positives = sum(r["actual"] for r in per_deal)
    majority = max(positives, n - positives) / n
    accuracy = sum(r["actual"] == r["predicted"] for r in per_deal) / n
    assert accuracy > majority


def test_timing_training_writes_metrics_and_manifest(spark, sf001):
    out = MJ.timing_model_training(spark, sf001)
    assert out.where(F.col("forecast_quarter").isNull()).count() == 0
    manifest = MJ.feature_manifest_build(spark, sf001).orderBy("position").collect()
    names = [r["name"] for r in manifest]
    assert names[:3] == ["review_quarter", "won", "focus"]
    assert [r["position"] for r in manifest] == list(range(len(names)))
    from dealscope.sources.sinks import read_current
    acc = read_current(spark, job_dir(spark, sf001, "timing_model_training", "accuracy"))
    assert {r["grain"] for r in acc.collect()} == {"row", "deal_quarter"}


def test_reloaded_model_scores_as_before_it_was_saved(spark, sf001, scratch):
    saved = MJ.saved_model_score(spark, sf001)
    assert saved.count() == spark.read.parquet(f"{sf001}/deal_reviews.parquet").count()
    assert saved.where((F.col("probability") > 0.5) != (F.col("prediction") == 1)).count() == 0
    # the fitted model in this session, and the copy that is loaded after it was saved
    rows = FT.derive_features(TR.model_rows(spark.read.parquet(f"{sf001}/deal_reviews.parquet").where("deal_id % 5 = 0")))
    layout = [("base", "amount"), ("group", "category"), ("base", "focus"), ("group", "city")]
    fitted = TR.fit_bundle(rows, "area_won", layout, TR.fit_levels(rows, layout), TR.gbt("_label").setMaxIter(3))
    before = {r["row_id"]: r["probability"] for r in fitted.score(rows, ["row_id"]).collect()}
    fitted.save(spark, scratch)
    loaded = ModelBundle.load(spark.newSession(), scratch)
    assert {r["row_id"]: r["probability"] for r in loaded.score(rows, ["row_id"]).collect()} == before
    assert [r["name"] for r in loaded.manifest.orderBy("position").collect()][:2] == [
        "amount", f"category_{rows.agg(F.min('category')).first()[0]}"]


def test_inputs_are_one_vector_in_layout_order(spark):
    train = spark.createDataFrame([("b", "SIM", 1.5), ("a", "NAO", 2.0), (None, None, None)],
                                  "category string, focus string, amount double")
    layout = [("base", "amount"), ("group", "category"), ("base", "focus"), ("group", "city"), ("name", "category_b"),
              ("name", "other")]
    levels = TR.fit_levels(train, [("group", "category")])
    batch = spark.createDataFrame([(1, "b", "SIM", 3.0), (2, "unseen", "NAO", float("nan")), (3, None, "sim", None)],
                                  "row_id int, category string, focus string, amount double").withColumn("city", F.lit("x"))
    vectors, filled = assemble(batch, layout, levels, level_widths(levels), ["row_id"])
    got = {r["row_id"]: r["features"].toArray().tolist() for r in vectors.collect()}
    assert got == {1: [3.0, 0, 1, 1, 1, 0], 2: [-1.0, 0, 0, 0, 0, 0], 3: [-1.0, 0, 0, -1, 0, 0]}
    assert filled == ["other"]
    names = input_names(layout, levels, level_widths(levels)).orderBy("position").collect()
    assert [r["name"] for r in names] == ["amount", "category_a", "category_b", "focus", "category_b", "other"]


def test_a_column_with_very_many_levels_trains(spark):
    # made-up rows: each has its own category, and the label follows the amount
    rows = spark.range(100_000).select(F.concat(F.lit("c"), "id").alias("category"), F.lit("SIM").alias("focus"),
                                       (F.col("id") % 2).cast("double").alias("amount"), (F.col("id") % 2).alias("y"))
    layout = [("base", "amount"), ("group", "category")]
    linear = LogisticRegression(labelCol="_label", maxIter=5)
    fitted = TR.fit_bundle(rows, "y", layout, TR.fit_levels(rows, layout), linear)
    assert fitted.widths["category"] == 100_000 and fitted.model.numFeatures == 100_001
    assert fitted.score(rows.withColumn("category", F.lit("new")), ["y"]).where("prediction != y").count() == 0


def test_the_tasks_of_a_fit_do_not_follow_the_rows():
    assert [TR.training_partitions(rows, 12) for rows in (0, 9_000, 45_000, 450_000, 3_000_000)] == [1, 1, 5, 12, 12]
    assert TR.training_partitions(27_000_000, 12) == 108  # of 250,000 rows, so that each fits into memory
    assert TR.training_partitions(5_000, 12, many_trees=True) == 12


def test_a_forest_keeps_the_nodes_of_its_rows_between_levels():
    assert TR.forest("y").getCacheNodeIds()


def test_rows_with_a_common_value_stay_in_many_tasks(spark):
    # made-up rows with one focus and one category, and levels whose size Spark does not know
    rows = spark.range(0, 40_000, 1, 4).select("id", F.lit("SIM").alias("focus"), F.lit("a").alias("category"))
    layout = [("base", "focus"), ("group", "category")]
    levels = TR.fit_levels(rows, layout)
    vectors = assemble(rows, layout, levels, level_widths(levels), ["id"])[0]
    tasks = vectors.groupBy(F.spark_partition_id()).count().collect()
    assert [r["count"] for r in tasks] == [10_000] * 4


def test_rows_of_one_file_are_scored_in_many_tasks(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/deal_reviews.parquet").coalesce(1)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # which joins the parts of so small a table
    try:
        features = TR.scoring_features(rows, FT.deal_features(rows).coalesce(1))
        tasks = features.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(coalesce)
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == rows.count()


def test_unseen_levels_give_zero_indicators(spark):
    df = spark.createDataFrame([("a",), ("z",), (None,)], "category string")
    manifest = ["category_a", "category_b"]
    aligned, filled = align(df, manifest + ["not_a_feature"], ["category"])
    got = {r["category"]: (r["_f0"], r["_f1"], r["_f2"]) for r in aligned.collect()}
    assert got == {"a": (1.0, 0.0, 0.0), "z": (0.0, 0.0, 0.0), None: (0.0, 0.0, 0.0)}
    assert filled == ["not_a_feature"]
    assert absent_levels(df, [*manifest, "not_a_feature"]) == ["category_b"]
    assert absent_levels(df.limit(0), manifest) == ["category_a", "category_b"]


def test_stored_names_translate(spark):
    assert translate_stored_name("Sub_Unidade_Negocio_Pós") == "sub_unit_Pós"
    assert translate_stored_name("cliente_ltda_1") == "cli_ltda_1"
    assert translate_stored_name("HasMap") == "map_missing"


def test_probability_label_and_batch_independence(spark, sf001):
    probs = MJ.probability_score(spark, sf001)
    preds = MJ.batch_predict(spark, sf001)
    joined = probs.join(preds, "row_id")
    assert joined.count() == spark.read.parquet(f"{sf001}/deal_reviews.parquet").count()
    assert joined.where(F.col("label") != F.col("prediction")).count() == 0
    assert joined.where((F.col("probability") > 0.5) != (F.col("label") == 1)).count() == 0
    reviews = spark.read.parquet(f"{sf001}/deal_reviews.parquet")
    part = reviews.where((F.col("row_id") % 3 == 0) & (F.col("focus") == "SIM"))  # most deals lack rows and managers here
    b = MJ.probability_score(spark, sf001, batch=part).select("row_id", F.col("probability").alias("p2"))
    both = probs.join(b, "row_id")
    assert both.count() == part.count() > 100
    assert both.where(F.col("probability") != F.col("p2")).count() == 0


def test_a_batch_keeps_the_focus_codes_of_the_history(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/deal_reviews.parquet")
    one = reviews.where("focus = 'SIM'").limit(5)
    codes = {r["value"]: r["value_position"] for r in MJ.focus_levels(spark, sf001).collect()}
    at = TR.stored_manifest(spark, sf001, "win").index("focus")
    aligned = MJ.align_features(spark, sf001, batch=one).where("model = 'win'").collect()
    assert codes["SIM"] > 0 and {r["features"][at] for r in aligned} == {codes["SIM"]}


def test_forest_importance_laws(spark, sf001):
    imp = {r["name"]: r["importance"] for r in MJ.forest_importance(spark, sf001).collect()}
    assert abs(sum(imp.values()) - 1.0) < 1e-6
    assert min(imp.values()) >= 0
    assert imp["won"] == 0.0  # constant over the won training rows
    ranking = MJ.importance_ranking(spark, sf001).collect()
    assert sorted(r["rank"] for r in ranking) == list(range(1, len(ranking) + 1))
    top = MJ.top_k_features(spark, sf001).collect()
    assert len(top) == 31 and "won" not in {r["name"] for r in top}


def test_features_are_ranked_by_the_classifier_given(spark, sf001):
    tree = DecisionTreeClassifier(maxDepth=2, seed=1)
    top = MJ.top_k_features(spark, sf001, k=5, classifier=tree).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert sum(r["importance"] > 0 for r in top) <= 3  # a tree of depth 2 splits three times at most


def test_planted_signal_ranks_first(spark):
    # made-up rows: the label copies feature "signal"; the other two are noise
    import random
    rnd = random.Random(3)
    rows = []
    for _ in range(400):
        y = rnd.randint(0, 1)
        rows.append((y, float(y), float(rnd.random()), float(rnd.randint(0, 5))))
    df = spark.createDataFrame(rows, "y int, signal double, noise_a double, noise_b double")
    manifest = ["signal", "noise_a", "noise_b"]
    renamed = df.withColumnRenamed("signal", "amount").withColumnRenamed("noise_a", "lead_weeks") \
        .withColumnRenamed("noise_b", "review_month")
    layout = [("base", "amount"), ("base", "lead_weeks"), ("base", "review_month")]
    renamed = renamed.withColumn("focus", F.lit("SIM"))
    bundle = TR.train_forest(renamed, "y", layout, TR.fit_levels(renamed, layout))
    values = bundle.model.featureImportances.toArray()
    assert values.argmax() == 0, (manifest, values)


def test_manager_index_rejects_unseen(spark, sf001):
    rows = EJ.manager_index(spark, sf001).collect()
    assert sorted(r["manager_index"] for r in rows) == list(range(len(rows)))
    model = StringIndexerModel.load(job_dir(spark, sf001, "manager_index", "indexer"))
    unseen = spark.createDataFrame([("not-a-manager",)], "manager string")
    with pytest.raises(Exception):
        model.transform(unseen).collect()


def test_cascade_keys_and_consistency(spark, sf001):
    out = MJ.cascade_scoring(spark, sf001)
    assert out.groupBy("deal_id", "forecast_quarter").count().where("count > 1").count() == 0
    per_deal = out.groupBy("deal_id").agg(F.countDistinct("won_predicted").alias("n"))
    assert per_deal.where("n > 1").count() == 0


def test_request_scoring_answers_and_quarantine(spark, sf001):
    import json
    answers = MJ.request_scoring(spark, sf001)
    assert answers.groupBy("request_id", "key").count().where("count > 1").count() == 0
    assert answers.where(~F.col("prediction").isin(0, 1)).count() == 0
    base = job_dir(spark, sf001, "request_scoring")
    from dealscope.sources.sinks import read_current
    replies = read_current(spark, f"{base}/replies").collect()
    for r in replies:
        body = json.loads(r["body"])
        assert all(set(o) == {"key", "Resultado"} for o in body["Results"]["output"])


def test_feature_manifest_reload_and_split(spark, sf001):
    rows = MJ.feature_manifest(spark, sf001).where(F.col("model") == "win") \
        .orderBy("position").collect()
    assert [r["feature"] for r in rows] == TR.stored_manifest(spark, sf001, "win")
    split = MJ.feature_label_split(spark, sf001)
    first = split.first()
    assert len(first["features"]) == MJ.win_bundle(spark, sf001).manifest.count()
    assert split.where(~F.col("label").isin(0, 1)).count() == 0

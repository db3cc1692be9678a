"""Model jobs: training, evaluation, persistence, scoring and feature ranking.

Models are trained once per data folder and published under the work folder;
every scoring job loads the published bundle (training it first if it is not
there yet), exactly as a later process would load a saved model.
"""

from __future__ import annotations

import threading

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.functions.dates import same_quarter
from dealscope.models import training as TR
from dealscope.models.bundle import (ModelBundle, load_or_train, load_or_train_many,
                                     published_bundle)
from dealscope.models.layout import TIMING_LAYOUT, WIN_LAYOUT, absent_levels, align
from dealscope.operators import features as FT
from dealscope.operators import metrics as M
from dealscope.operators import records as RC
from dealscope.operators.encoders import level_positions
from dealscope.operators.reports import open_deal_last_rows
from dealscope.session import data_key, job_dir
from dealscope.sources.sinks import commit_table, current_path, read_current
from dealscope.sources.tables import manifests, requests, reviews

# Names excluded from feature selection, as spelled in the stored manifests:
# identifiers, labels and bookkeeping columns, plus any name containing a
# client or manager field.
EXCLUDED_FEATURES = ["Cliente", "Set", "Gerente_Negocio", "Data_Cadencia", "Id_ON", "Id_Cadencia",
                     "CnpjCpf", "Cargo", "IdGerente", "Resultado", "ResultadoArea",
                     "Total_Venda_Final", "Age"]
EXCLUDED_SUBSTRINGS = ["Cliente", "Gerente"]
# The same exclusion in this package's feature names.
EXCLUDED_OWN = ["won", "area_won", "on_time", "deal_id", "cadence_id", "row_id", "cadence_ts",
                "client_name", "client_tax_id", "manager", "manager_id", "final_amount"]
EXCLUDED_OWN_SUBSTRINGS = ["client", "manager"]


def is_candidate(name: str, excluded=EXCLUDED_OWN, substrings=EXCLUDED_OWN_SUBSTRINGS) -> bool:
    """Whether feature selection may choose a feature or group of features."""
    return name not in excluded and not any(s in name for s in substrings)


def _write_metrics(spark: SparkSession, data_dir: str, job: str,
                   grains: list[tuple[str, DataFrame]]) -> None:
    """Accuracy and confusion matrix per grain, published under the job's folder."""
    acc = None
    conf = None
    for grain, df in grains:
        a, c = M.accuracy(df, grain), M.confusion_matrix(df, grain)
        acc = a if acc is None else acc.unionByName(a)
        conf = c if conf is None else conf.unionByName(c)
    base = job_dir(spark, data_dir, job)
    version = data_key(data_dir)
    commit_table(acc, f"{base}/accuracy", version)
    commit_table(conf, f"{base}/confusion_matrix", version)


def _win_split(spark: SparkSession, data_dir: str):
    rows = TR.model_rows(reviews(spark, data_dir))
    return TR.prepare_split(rows, WIN_LAYOUT)


def win_bundle(spark: SparkSession, data_dir: str, split=None) -> ModelBundle:
    """The saved win model of ``data_dir``, trained on the holdout's training deals."""
    def train():
        rows, _, levels = split or _win_split(spark, data_dir)
        return TR.fit_bundle(rows, "area_won", WIN_LAYOUT, levels)
    return load_or_train(spark, data_dir, "win", train)


def win_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the win model, save it, and evaluate it per deal on later deals.

    Vocabularies are fitted on training deals only.  The holdout is every deal
    without a review up to 2017, scored on each deal-area's first review; a deal
    is predicted won when any of its scored rows is.
    """
    split = _win_split(spark, data_dir)
    bundle = win_bundle(spark, data_dir, split)
    test = split[1]
    scored = bundle.score(test, ["row_id", "deal_id", "area_won"]).checkpoint(eager=True)
    per_deal = M.deal_rollup(scored, "area_won", "prediction").checkpoint(eager=True)
    per_row = scored.select(F.col("area_won").alias("actual"),
                            F.col("prediction").alias("predicted"))
    _write_metrics(spark, data_dir, "win_model_training", [("row", per_row), ("deal", per_deal)])
    return per_deal


def timing_split(spark: SparkSession, data_dir: str):
    """All won rows, and their split: training features, later features and levels."""
    rows = TR.model_rows(reviews(spark, data_dir)).where(F.col("won") == 1)
    return rows, TR.prepare_split(rows, TIMING_LAYOUT)


def _once(make):
    """A thread-safe memo of ``make()``: concurrent trainers share one preparation."""
    lock, box = threading.Lock(), []

    def get():
        with lock:
            if not box:
                box.append(make())
        return box[0]
    return get


def _timing_bundles(spark: SparkSession, data_dir: str, prepared=None
                    ) -> tuple[ModelBundle, ModelBundle]:
    """(holdout model, final model refitted on all won rows) of ``data_dir``."""
    split = _once(lambda: prepared or timing_split(spark, data_dir))

    def holdout():
        _, (train, _, levels) = split()
        return TR.fit_bundle(train, "on_time", TIMING_LAYOUT, levels)

    def final():
        rows, (_, _, levels) = split()
        fitted = TR.fit_bundle(FT.derive_features(rows), "on_time", TIMING_LAYOUT, levels)
        fitted.scores = _scored_reviews(spark, data_dir, fitted, ["row_id"])
        return fitted
    bundles = load_or_train_many(spark, data_dir, {"timing_holdout": holdout, "timing": final})
    return bundles["timing_holdout"], bundles["timing"]


def timing_bundle(spark: SparkSession, data_dir: str) -> ModelBundle:
    """The final timing model (refitted on all won rows) of ``data_dir``."""
    return _timing_bundles(spark, data_dir)[1]


def timing_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the on-time model on won deals, evaluate per deal and forecast quarter, save it.

    The holdout model is evaluated before the final model is refitted on all
    won rows; both are saved with the ordered manifest, and the final model's
    feature importances are written next to it.
    """
    prepared = timing_split(spark, data_dir)
    holdout, final = _timing_bundles(spark, data_dir, prepared)
    test = prepared[1][1]
    scored = holdout.score(test, ["row_id", "deal_id", "forecast_quarter", "on_time"]) \
        .checkpoint(eager=True)
    per_quarter = M.deal_quarter_rollup(scored, "on_time", "prediction").checkpoint(eager=True)
    per_row = scored.select(F.col("on_time").alias("actual"), F.col("prediction").alias("predicted"))
    _write_metrics(spark, data_dir, "timing_model_training",
                   [("row", per_row), ("deal_quarter", per_quarter)])
    commit_table(final.importances(spark), job_dir(spark, data_dir, "timing_model_training",
                                                   "importances"), data_key(data_dir))
    return per_quarter


def feature_manifest_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered inputs of the timing model, as saved next to the model and read back."""
    timing_bundle(spark, data_dir)
    target = published_bundle(spark, data_dir, "timing")
    return spark.read.parquet(f"{target}/manifest").select("position", "name")


def importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timing model's inputs ranked by importance (ties by manifest position)."""
    imp = timing_bundle(spark, data_dir).importances(spark)
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "position"))
    return imp.select(rank.cast("int").alias("rank"), "position", "name", "importance")


CANDIDATE_LAYOUT = [(kind, name) for kind, name in TIMING_LAYOUT if is_candidate(name)]


def _forests(spark: SparkSession, data_dir: str) -> dict[str, ModelBundle]:
    """The importance forests on the timing training rows: all features, and candidates only.

    Both read the same prepared rows, so whichever job needs them first fits
    the two concurrently and publishes both.
    """
    prepared = _once(lambda: timing_split(spark, data_dir)[1])

    def train(layout):
        def fit():
            rows, _, levels = prepared()
            return TR.train_forest(rows, "on_time", layout, levels)
        return fit
    return load_or_train_many(spark, data_dir, {"forest": train(TIMING_LAYOUT),
                                                "forest_candidates": train(CANDIDATE_LAYOUT)})


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timing features ranked by a 500-tree random forest trying one feature per split."""
    return _forests(spark, data_dir)["forest"].importances(spark).select("name", "importance")


def top_k_features(spark: SparkSession, data_dir: str, k: int = 31, classifier=None) -> DataFrame:
    """The ``k`` most important candidate features of a classifier fitted on the timing rows.

    ``classifier`` is any Spark classifier whose model has ``featureImportances``;
    it is fitted anew on each call.  Without one, the stored importance forest is used.
    """
    if classifier is None:
        fitted = _forests(spark, data_dir)["forest_candidates"]
    else:
        rows, _, levels = timing_split(spark, data_dir)[1]
        own = classifier.copy({classifier.labelCol: "_label", classifier.featuresCol: "features"})
        fitted = TR.fit_bundle(rows, "on_time", CANDIDATE_LAYOUT, levels, own)
    imp = fitted.importances(spark)
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "position"))
    return imp.select(rank.cast("int").alias("rank"), "name", "importance") \
        .where(F.col("rank") <= k)


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored manifest name flagged as offered to feature selection or not."""
    name = F.col("name")
    dropped = name.isin(*EXCLUDED_FEATURES)
    for s in EXCLUDED_SUBSTRINGS:
        dropped = dropped | name.contains(s)
    return manifests(spark, data_dir).select(
        "model", "position", "name", F.when(dropped, 0).otherwise(1).alias("kept"))


CANDIDATE_FEATURES_SQL = ("SELECT model, position, name, CASE WHEN name IN ("
                          + ", ".join(f"'{n}'" for n in EXCLUDED_FEATURES)
                          + ") OR contains(name, 'Cliente') OR contains(name, 'Gerente') "
                            "THEN 0 ELSE 1 END FROM feature_manifest")


def known_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal features of the full history, stored next to the models and joined to each scoring batch."""
    base = job_dir(spark, data_dir, "models", "deals")
    commit_table(FT.deal_features(reviews(spark, data_dir)), base, data_key(data_dir))
    return read_current(spark, base)


def _scored_reviews(spark: SparkSession, data_dir: str, bundle: ModelBundle,
                    keep=("row_id", "deal_id", "cadence_id"), batch: DataFrame | None = None) -> DataFrame:
    """Scores of a batch of review rows; by default of the whole history."""
    rows = reviews(spark, data_dir) if batch is None else batch
    return bundle.score(TR.scoring_features(rows, known_deals(spark, data_dir)), list(keep))


def batch_predict(spark: SparkSession, data_dir: str, batch: DataFrame | None = None) -> DataFrame:
    """The saved win model's 0/1 prediction for every review row, or for those of ``batch``."""
    return _scored_reviews(spark, data_dir, win_bundle(spark, data_dir), batch=batch) \
        .select("row_id", "prediction")


def probability_score(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                      batch: DataFrame | None = None) -> DataFrame:
    """Win probability of every review (the deal's likelihood at that step) and its label.

    A row of ``batch`` gets the same values as in the whole history.
    """
    scored = _scored_reviews(spark, data_dir, win_bundle(spark, data_dir), batch=batch)
    return scored.select("row_id", "probability",
                         (F.col("probability") > F.lit(threshold)).cast("int").alias("label"))


def open_deal_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win likelihood of each open deal at its latest review."""
    bundle = win_bundle(spark, data_dir)
    df = reviews(spark, data_dir)
    latest = df.groupBy("deal_id").agg(
        F.max(F.col("outcome_ts").isNotNull().cast("int")).alias("_resolved"),
        F.max("cadence_id").alias("cadence_id")).where(F.col("_resolved") == 0)
    features = TR.scoring_features(df, known_deals(spark, data_dir))
    rows = features.join(latest.select("deal_id", "cadence_id"), ["deal_id", "cadence_id"],
                         "left_semi")
    scored = bundle.score(rows, ["deal_id", "cadence_id"])
    return (scored.groupBy("deal_id", "cadence_id")
            .agg(F.count(F.lit(1)).cast("int").alias("areas"),
                 F.max("probability").alias("probability"))
            .withColumn("predicted", (F.col("probability") > 0.5).cast("int")))


def stage_win_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deal's win likelihood review by review, with the change from the previous one."""
    scored = _scored_reviews(spark, data_dir, win_bundle(spark, data_dir))
    per_review = scored.groupBy("deal_id", "cadence_id").agg(F.max("probability").alias("probability"))
    order = Window.partitionBy("deal_id").orderBy("cadence_id")
    return per_review.select(
        "deal_id", "cadence_id", F.row_number().over(order).cast("int").alias("step"),
        "probability", (F.col("probability") - F.lag("probability").over(order)).alias("delta"))


def saved_model_score(spark: SparkSession, data_dir: str, verify: bool = True) -> DataFrame:
    """Every review scored by the timing model reloaded, in a new session, from its bundle.

    With ``verify`` the scores are compared row by row with those that the fitted
    model gave before it was saved; the number of differing rows is published
    next to the job and any difference is an error.
    """
    timing_bundle(spark, data_dir)
    session = spark.newSession()
    path = published_bundle(session, data_dir, "timing")
    reloaded = ModelBundle.load(session, path)
    scored = _scored_reviews(session, data_dir, reloaded, ["row_id"]) \
        .select("row_id", "prediction", "probability").checkpoint(eager=True)
    if verify:
        before = session.read.parquet(f"{path}/scores").select("row_id", F.col("probability").alias("_before"))
        differing = scored.join(before, "row_id", "full").where(
            ~F.col("probability").eqNullSafe(F.col("_before"))).count()
        commit_table(spark.createDataFrame([(differing,)], "differing_rows long"),
                     job_dir(spark, data_dir, "saved_model_score", "parity"), data_key(data_dir))
        if differing:
            raise RuntimeError(f"reloaded timing model differs on {differing} rows")
    return scored


def stored_bundles(spark: SparkSession, data_dir: str) -> tuple[ModelBundle, ModelBundle]:
    """Win and timing models whose inputs follow the stored feature manifests."""
    prepared = _once(lambda: TR.model_rows(reviews(spark, data_dir)))

    def train(model):
        manifest = TR.stored_manifest(spark, data_dir, model)
        return lambda: TR.train_stored_layout(prepared(), manifest, model)
    win, timing = train("win"), train("timing")
    bundles = load_or_train_many(spark, data_dir, {"win_stored": win, "timing_stored": timing})
    return bundles["win_stored"], bundles["timing_stored"]


def focus_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The levels of the focus flag in the full history, fitted once and stored next to the models."""
    base = job_dir(spark, data_dir, "models", "focus")
    if current_path(spark, base) is None:
        commit_table(level_positions(reviews(spark, data_dir), ["focus"]), base, data_key(data_dir))
    return read_current(spark, base)


def align_features(spark: SparkSession, data_dir: str, batch: DataFrame | None = None) -> DataFrame:
    """The inputs of every review, or of ``batch``, in the order of each stored manifest.

    Returns one row per (row, model) with the aligned values; the names that the
    batch could not produce (filled with 0) are published as a report table.  The focus
    flag and the deal features are those of the full history, whatever the batch holds.
    """
    df = reviews(spark, data_dir) if batch is None else batch
    features = FT.with_focus_index(TR.scoring_features(df, known_deals(spark, data_dir)), focus_levels(spark, data_dir))
    parts, report = [], []
    for model in ("win", "timing"):
        manifest = TR.stored_manifest(spark, data_dir, model)
        aligned, filled = align(features, manifest, ["row_id"])
        values = F.array(*[F.col(f"_f{i}") for i in range(len(manifest))])
        parts.append(aligned.select("row_id", F.lit(model).alias("model"),
                                    values.alias("features")))
        report += [(model, name) for name in filled + absent_levels(features, manifest)]
    commit_table(spark.createDataFrame(report, "model string, name string"),
                 job_dir(spark, data_dir, "align_features", "filled"), data_key(data_dir))
    return parts[0].unionByName(parts[1])


def cascade_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win model per row, rolled up per deal, fed into the timing model, reported per quarter.

    Both models are loaded from their saved bundles and score every review with
    inputs aligned to the stored manifests.  Accuracy and confusion matrices at
    row, deal and deal-quarter grain and the names filled by alignment are
    published under the job's folder.
    """
    win, timing = stored_bundles(spark, data_dir)
    rows = reviews(spark, data_dir).select(*TR.MODEL_INPUT_COLUMNS)
    features = (TR.scoring_features(rows, known_deals(spark, data_dir)).withColumnRenamed("won", "won_actual")
                .withColumn("on_time", same_quarter("outcome_ts", "forecast_ts"))
                .drop("objectives", "client_name").checkpoint(eager=True))
    win_scored = win.score(features.withColumn("won", F.col("won_actual")), ["row_id", "deal_id"])
    deal_pred = win_scored.groupBy("deal_id").agg(F.max("prediction").alias("won_predicted"))
    timing_in = features.join(deal_pred, "deal_id", "left").withColumn("won", F.col("won_predicted"))
    keep = ["row_id", "deal_id", "forecast_quarter", "won_actual", "won_predicted", "on_time"]
    timing_scored = timing.score(timing_in, keep).checkpoint(eager=True)
    result = (timing_scored.where(F.col("forecast_quarter").isNotNull())
              .groupBy("deal_id", "forecast_quarter")
              .agg(F.max("on_time").cast("int").alias("on_time_actual"),
                   F.max("prediction").cast("int").alias("on_time_predicted")))
    per_deal = timing_scored.groupBy("deal_id").agg(
        F.max("won_actual").cast("int").alias("won_actual"),
        F.max("won_predicted").cast("int").alias("won_predicted"))
    out = result.join(per_deal, "deal_id").select(
        "deal_id", "forecast_quarter", "won_actual", "won_predicted", "on_time_actual",
        "on_time_predicted")
    _write_metrics(spark, data_dir, "cascade_scoring", [
        ("row", timing_scored.select(F.col("on_time").alias("actual"),
                                     F.col("prediction").alias("predicted"))),
        ("deal", per_deal.select(F.col("won_actual").alias("actual"),
                                 F.col("won_predicted").alias("predicted"))),
        ("deal_quarter", result.select(F.col("on_time_actual").alias("actual"),
                                       F.col("on_time_predicted").alias("predicted")))])
    names = {name: [n for _, n in model.layout] for name, model in (("win", win), ("timing", timing))}
    absent = set(absent_levels(features, sorted({n for own in names.values() for n in own})))
    filled = [(name, n) for name, model in (("win", win), ("timing", timing))
              for n in [*model.filled, *(n for n in names[name] if n in absent)]]
    commit_table(spark.createDataFrame(filled, "model string, name string"),
                 job_dir(spark, data_dir, "cascade_scoring", "filled"), data_key(data_dir))
    return out


def record_bundle(spark: SparkSession, data_dir: str) -> ModelBundle:
    """The saved model that scores scoring records from their 14 fields."""
    return load_or_train(spark, data_dir, "record",
                         lambda: TR.train_record_model(reviews(spark, data_dir)))


def score_records(records: DataFrame, bundle: ModelBundle) -> DataFrame:
    """One prediction per distinct (request_id, key) of decoded records."""
    typed = TR.record_frame(records).withColumn("key", F.col("key").try_cast("long"))
    scored = bundle.score(FT.derive_features(typed, with_client=False), ["request_id", "key"])
    return scored.groupBy("request_id", "key").agg(F.max("prediction").cast("int")
                                                    .alias("prediction"))


def request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode scoring messages, score each record, answer once per (request, key).

    Bodies that do not parse are quarantined with their request id; replies are
    written in the ``{"Results": {"output": [...]}}`` envelope.
    """
    bundle = record_bundle(spark, data_dir)
    records, quarantine = RC.decode_requests(requests(spark, data_dir))
    answers = score_records(records, bundle)
    base = job_dir(spark, data_dir, "request_scoring")
    version = data_key(data_dir)
    commit_table(quarantine.dropDuplicates(["request_id", "reason"]), f"{base}/quarantine", version)
    commit_table(answers, f"{base}/answers", version)
    published = read_current(spark, f"{base}/answers")
    commit_table(RC.reply_envelopes(published), f"{base}/replies", version)
    return published.select("request_id", "key", "prediction")


def expected_pipeline_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open pipeline weighted by the saved win model, per forecast year and quarter.

    Each open deal's latest review rows (one per business area) are scored; the
    expected value of a row is its win probability times its amount.
    """
    bundle = win_bundle(spark, data_dir)
    df = reviews(spark, data_dir)
    latest = open_deal_last_rows(df).select("row_id")
    features = TR.scoring_features(df, known_deals(spark, data_dir)) \
        .join(latest, "row_id", "left_semi")
    scored = bundle.score(features, ["row_id", "deal_id", "forecast_year", "forecast_quarter",
                                     "amount"])
    return (scored.groupBy("forecast_year", "forecast_quarter")
            .agg(F.count(F.lit(1)).alias("deal_areas"),
                 F.count_distinct("deal_id").alias("deals"),
                 F.sum("amount").alias("amount"),
                 F.sum(F.col("probability") * F.col("amount")).alias("expected_amount")))


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored manifests reloaded in position order, with this package's feature names."""
    from dealscope.models.layout import STORED_NAMES, STORED_PREFIXES
    name = F.col("name")
    translated = name
    for prefix, ours in reversed(list(STORED_PREFIXES.items())):
        translated = F.when(name.startswith(prefix),
                            F.concat(F.lit(ours), F.substr(name, F.lit(len(prefix) + 1)))) \
            .otherwise(translated)
    mapping = F.create_map(*[F.lit(x) for pair in STORED_NAMES.items() for x in pair])
    feature = F.coalesce(F.element_at(mapping, name), translated)
    return (manifests(spark, data_dir).dropDuplicates(["model", "position"])
            .select("model", "position", "name", feature.alias("feature")))


def feature_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the win model as (row_id, features, label), outcome hidden.

    Features are assembled in the saved win model's manifest order; the vector
    is returned as an array of doubles.
    """
    bundle = win_bundle(spark, data_dir)
    train = _win_split(spark, data_dir)[0]
    assembled = bundle.assemble(train, ["row_id", "area_won"])
    return assembled.select("row_id", vector_to_array("features").alias("features"),
                            F.col("area_won").alias("label"))

"""Pipeline reports: per-manager, per-client and per-deal summaries, data quality.

All of them are group-bys with partial (map-side) aggregation; distinct counts
use Spark's two-level distinct aggregation, so a very large client or manager
is pre-aggregated before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.dates import floor_days_between, quarter_of
from dealscope.functions.labels import KNOWN_CODES, probability_stage, rtrim_whitespace, won_flag
from dealscope.functions.text import OBJECTIVE_KEYWORDS, objective_flag_columns
from dealscope.operators.groups import first_per_group
from dealscope.operators.labels import closed_pairs

KNOWN_RISKS = ("Committed", "Committed At Risk", "Upside")
KNOWN_FOCUS = ("SIM", "NAO")


def manager_close_rates(cleaned: DataFrame) -> DataFrame:
    """Per manager: distinct resolved deals worked on, those won, and the ratio."""
    deal_won = cleaned.groupBy("deal_id").agg(F.max("won").alias("deal_won"))
    pairs = cleaned.where(F.col("manager").isNotNull()).select("manager", "deal_id").distinct()
    return (pairs.join(deal_won, "deal_id")
            .groupBy("manager")
            .agg(F.count(F.lit(1)).alias("deals"), F.sum("deal_won").cast("long").alias("won_deals"))
            .withColumn("win_rate", F.col("won_deals") / F.col("deals")))


def client_deal_summary(df: DataFrame) -> DataFrame:
    """Per client: rows, deals, won deals and deals still open in the whole table."""
    resolved = df.groupBy("deal_id").agg(
        F.max(F.col("outcome_ts").isNotNull().cast("int")).alias("_resolved"))
    rows = df.withColumn("won", won_flag("outcome")).join(resolved, "deal_id")
    return rows.groupBy("client_tax_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("deal_id").alias("deals"),
        F.count_distinct(F.when(F.col("won") == 1, F.col("deal_id"))).alias("won_deals"),
        F.count_distinct(F.when(F.col("_resolved") == 0, F.col("deal_id"))).alias("open_deals"))


def deal_outcome_summary(df: DataFrame) -> DataFrame:
    """One line per deal: size, first review date, last review id, close date, won, areas closed."""
    labelled = df.withColumn("won", won_flag("outcome"))
    per_deal = labelled.groupBy("deal_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cadence_id").alias("reviews"),
        F.min("cadence_ts").alias("first_review_ts"),
        F.max("cadence_id").alias("last_cadence_id"),
        F.max("outcome_ts").alias("outcome_ts"),
        F.max("won").cast("int").alias("won"))
    closed = closed_pairs(labelled).groupBy("deal_id").agg(
        F.count(F.lit(1)).cast("int").alias("closed_areas"))
    return (per_deal.join(closed, "deal_id", "left")
            .withColumn("closed_areas", F.coalesce("closed_areas", F.lit(0))))


def forecast_slip(df: DataFrame) -> DataFrame:
    """Per resolved deal: distinct forecasts, first forecast, close date and slip in days."""
    first = F.min(F.when(F.col("forecast_ts").isNotNull(),
                         F.struct("cadence_id", "row_id", "forecast_ts")))
    per_deal = df.groupBy("deal_id").agg(
        F.count_distinct("forecast_ts").alias("forecasts"),
        first["forecast_ts"].alias("first_forecast_ts"),
        F.max("outcome_ts").alias("outcome_ts"))
    return (per_deal.where(F.col("outcome_ts").isNotNull())
            .withColumn("slip_days",
                        floor_days_between("first_forecast_ts", "outcome_ts").cast("long")))


def open_deal_last_rows(df: DataFrame) -> DataFrame:
    """Rows of deals with no close date at their largest review id, one per area."""
    per_deal = df.groupBy("deal_id").agg(
        F.max(F.col("outcome_ts").isNotNull().cast("int")).alias("_resolved"),
        F.max("cadence_id").alias("cadence_id"))
    latest = per_deal.where(F.col("_resolved") == 0).select("deal_id", "cadence_id")
    rows = df.join(latest, ["deal_id", "cadence_id"], "left_semi")
    return first_per_group(rows, ["deal_id", "area"], ["row_id"])


def open_deals_by_quarter(df: DataFrame) -> DataFrame:
    """Open pipeline at each open deal's latest review by forecast year, quarter and area."""
    rows = open_deal_last_rows(df)
    return (rows.withColumns({"forecast_year": F.year("forecast_ts").cast("int"),
                              "forecast_quarter": quarter_of("forecast_ts"),
                              "area": F.coalesce("area", F.lit("Null"))})
            .groupBy("forecast_year", "forecast_quarter", "area")
            .agg(F.count(F.lit(1)).alias("deal_areas"),
                 F.count_distinct("deal_id").alias("deals"),
                 F.sum("amount").alias("amount")))


def objective_keyword_win_rates(cleaned: DataFrame) -> DataFrame:
    """Rows, won rows and win rate of the cleaned rows mentioning each keyword."""
    flags = objective_flag_columns("objectives")
    aggs = []
    for name, _ in OBJECTIVE_KEYWORDS:
        aggs.append(F.coalesce(F.sum(flags[name]), F.lit(0)).cast("long").alias(f"{name}__rows"))
        aggs.append(F.coalesce(F.sum(flags[name] * F.col("won")), F.lit(0)).cast("long")
                    .alias(f"{name}__won"))
    totals = cleaned.agg(*aggs)
    entries = [F.struct(F.lit(word).alias("keyword"), F.col(f"{name}__rows").alias("rows"),
                        F.col(f"{name}__won").alias("won_rows"))
               for name, word in OBJECTIVE_KEYWORDS]
    return (totals.select(F.inline(F.array(*entries)))
            .withColumn("win_rate", F.try_divide(F.col("won_rows").cast("double"), F.col("rows"))))


# Free-text columns that may be tens of kilobytes per row.
LONG_TEXT_COLUMNS = ("last_note", "objectives")


def duplicate_review_report(df: DataFrame, digest_columns=LONG_TEXT_COLUMNS) -> DataFrame:
    """Deals whose history holds exact repeats or repeated (review, area) pairs.

    Exact repeats compare every column except row_id; grouping keys treat null
    as equal to null and NaN as equal to NaN.  Long free-text columns enter the
    grouping key as their SHA-256 digest and length instead of their text, so
    the shuffle carries a few dozen bytes per row for them rather than the notes
    themselves.
    """
    content = []
    for c in df.columns:
        if c == "row_id":
            continue
        if c in digest_columns:
            content += [F.sha2(F.col(c), 256).alias(f"_{c}_sha"), F.length(c).alias(f"_{c}_len")]
        else:
            content.append(F.col(c))
    per_content = df.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
    exact = per_content.groupBy("deal_id").agg(F.sum("_n").alias("rows"),
                                               F.count(F.lit(1)).alias("_contents"))
    keys = (df.groupBy("deal_id", "cadence_id", "area").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("deal_id").agg(F.count(F.lit(1)).alias("_keys")))
    return (exact.join(keys, "deal_id")
            .select("deal_id", F.col("rows").cast("long").alias("rows"),
                    (F.col("rows") - F.col("_contents")).cast("long").alias("exact_repeats"),
                    (F.col("rows") - F.col("_keys")).cast("long").alias("key_repeats"))
            .where((F.col("exact_repeats") > 0) | (F.col("key_repeats") > 0)))


def backdated_rows(df: DataFrame) -> DataFrame:
    """row_id of rows for which an earlier review id of the same deal has a later date.

    Reviews are first reduced to (deal, review) with their latest date, so the
    per-deal running maximum runs over reviews rather than rows.
    """
    reviews = df.where(F.col("cadence_ts").isNotNull()).groupBy("deal_id", "cadence_id").agg(
        F.max("cadence_ts").alias("_latest"))
    earlier = (Window.partitionBy("deal_id").orderBy("cadence_id")
               .rangeBetween(Window.unboundedPreceding, -1))
    bound = reviews.withColumn("_prior_latest", F.max("_latest").over(earlier)) \
        .select("deal_id", "cadence_id", "_prior_latest")
    return (df.join(bound, ["deal_id", "cadence_id"])
            .where(F.col("_prior_latest") > F.col("cadence_ts"))
            .select("row_id"))


def quality_rules(df: DataFrame) -> dict[str, Column]:
    """Row-level data-quality rules; a rule holding true marks a violation."""
    trimmed = rtrim_whitespace("outcome")
    p = F.col("seller_probability")
    rules = {
        "outcome_padded": F.col("outcome") != trimmed,
        "outcome_unknown": trimmed.isNotNull() & ~trimmed.isin(*KNOWN_CODES),
        "outcome_without_date": F.col("outcome").isNotNull() & F.col("outcome_ts").isNull(),
        "probability_invalid": F.isnan(p) | (p < 0) | (p > 1),
        "amount_not_positive": F.col("amount") <= 0,
        "risk_unknown": F.col("risk").isNotNull() & ~F.col("risk").isin(*KNOWN_RISKS),
        "focus_unknown": F.col("focus").isNotNull() & ~F.col("focus").isin(*KNOWN_FOCUS),
    }
    return {name: F.coalesce(cond, F.lit(False)) for name, cond in rules.items()}


def quality_violations(df: DataFrame) -> DataFrame:
    """(row_id, rule) for every rule a row breaks, the back-dating rule included."""
    rules = quality_rules(df)
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
                      lambda r: r.isNotNull())
    per_row = df.select("row_id", F.explode(broken).alias("rule"))
    backdated = backdated_rows(df).withColumn("rule", F.lit("backdated_review"))
    return per_row.unionByName(backdated)


RULES = ["outcome_padded", "outcome_unknown", "outcome_without_date", "probability_invalid",
         "amount_not_positive", "risk_unknown", "focus_unknown", "backdated_review"]


def quality_counts(violations: DataFrame) -> DataFrame:
    """Violations per rule, every rule listed (0 allowed)."""
    counts = violations.groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    all_rules = violations.sparkSession.createDataFrame([(r,) for r in RULES], "rule string")
    return (all_rules.join(counts, "rule", "left")
            .select("rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))


def deal_cycle_days(df: DataFrame) -> DataFrame:
    """Per resolved deal: first review, close date, whole days between, won and reviews."""
    labelled = df.withColumn("won", won_flag("outcome"))
    per_deal = labelled.groupBy("deal_id").agg(
        F.min("cadence_ts").alias("first_review_ts"),
        F.max("outcome_ts").alias("outcome_ts"),
        F.max("won").cast("int").alias("won"),
        F.count_distinct("cadence_id").alias("reviews"))
    return (per_deal.where(F.col("outcome_ts").isNotNull())
            .withColumn("cycle_days",
                        floor_days_between("first_review_ts", "outcome_ts").cast("long"))
            .select("deal_id", "first_review_ts", "outcome_ts", "cycle_days", "won", "reviews"))


def pipeline_value_by_stage(df: DataFrame, eps: float = 0.7) -> DataFrame:
    """Open pipeline at each open deal's latest review by forecast quarter and probability stage."""
    from dealscope.functions.labels import probability_stage
    rows = open_deal_last_rows(df)
    return (rows.withColumns({"forecast_year": F.year("forecast_ts").cast("int"),
                              "forecast_quarter": quarter_of("forecast_ts"),
                              "stage": probability_stage("seller_probability", eps)})
            .groupBy("forecast_year", "forecast_quarter", "stage")
            .agg(F.count(F.lit(1)).alias("deal_areas"),
                 F.count_distinct("deal_id").alias("deals"),
                 F.sum("amount").alias("amount")))


def manager_forecast_accuracy(cleaned: DataFrame) -> DataFrame:
    """Per manager: won deals, and those closed in the quarter of the deal's first forecast.

    The first forecast is that of the deal's earliest cleaned review (smallest
    cadence_id, then row_id) with a forecast date; quarters ignore the year, as
    the on-time label does.
    """
    first = F.min(F.when(F.col("forecast_ts").isNotNull(),
                         F.struct("cadence_id", "row_id", "forecast_ts")))
    deals = cleaned.groupBy("deal_id").agg(
        F.max("won").alias("won"), first["forecast_ts"].alias("first_forecast_ts"),
        F.max("outcome_ts").alias("outcome_ts"))
    on_first = F.when(quarter_of("first_forecast_ts") == quarter_of("outcome_ts"), 1).otherwise(0)
    won_deals = deals.where(F.col("won") == 1).withColumn("on_first_forecast", on_first)
    pairs = cleaned.where(F.col("manager").isNotNull()).select("manager", "deal_id").distinct()
    return (pairs.join(won_deals, "deal_id")
            .groupBy("manager")
            .agg(F.count(F.lit(1)).alias("won_deals"),
                 F.sum("on_first_forecast").cast("long").alias("closed_in_first_forecast"))
            .withColumn("share", F.col("closed_in_first_forecast") / F.col("won_deals")))


def stage_transitions(df: DataFrame, eps: float = 0.7) -> DataFrame:
    """Moves between probability stages from each review of a deal to its next, per quarter.

    A review is final when any of its rows reaches ``eps``; a move belongs to the
    quarter of the later review's first date.  Every quarter with a move has all
    four pairs of stages, with the number of moves and of deals making them.
    """
    stages = ("Comeco", "Final")
    reviews = df.groupBy("deal_id", "cadence_id").agg(
        F.max(probability_stage("seller_probability", eps)).alias("to_stage"),  # 'Final' sorts last
        F.min("cadence_ts").alias("ts"))
    earlier = F.lag("to_stage").over(Window.partitionBy("deal_id").orderBy("cadence_id"))
    per_deal = (reviews.withColumn("from_stage", earlier).where("from_stage IS NOT NULL")
                .groupBy(F.year("ts").alias("year"), F.quarter("ts").alias("quarter"),
                         "from_stage", "to_stage", "deal_id").agg(F.count(F.lit(1)).alias("n")))
    cells = []
    for a in stages:
        for b in stages:
            here = (F.col("from_stage") == a) & (F.col("to_stage") == b)
            cells.append(F.struct(F.lit(a).alias("from_stage"), F.lit(b).alias("to_stage"),
                                  F.sum(F.when(here, F.col("n")).otherwise(0)).alias("transitions"),
                                  F.count_if(here).alias("deals")))
    return (per_deal.groupBy("year", "quarter").agg(F.array(*cells).alias("cells"))
            .select("year", "quarter", F.inline("cells")))

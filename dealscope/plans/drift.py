"""How far the inputs of the models have moved since the training years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.operators import features as FT
from dealscope.operators.split import DEFAULT_THRESHOLD
from dealscope.sources.tables import reviews

TEXT_INPUTS = FT.CATEGORICAL_COLUMNS
NUMBER_INPUTS = ["seller_probability", "amount", "lead_weeks"]


def value_counts(df: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """``base`` and ``current`` rows per ``feature`` and ``value``; ``df`` has a boolean ``is_base``."""
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast(kind).alias("value")) for name in columns])
    return df.select("is_base", F.inline(pairs)).groupBy("feature", "value").agg(
        F.count_if("is_base").alias("base"), F.count_if(~F.col("is_base")).alias("current"))


def text_drift(counts: DataFrame) -> DataFrame:
    """Half the sum of the differences between the values' shares, and the values that are new."""
    totals = counts.groupBy("feature").agg(F.sum("base").alias("base_rows"), F.sum("current").alias("current_rows"))
    share = F.abs(F.try_divide("base", "base_rows") - F.try_divide("current", "current_rows"))
    is_new = (F.col("base") == 0) & (F.col("current") > 0)
    return counts.join(totals, "feature").groupBy("feature", "base_rows", "current_rows").agg(
        (F.sum(share) / 2).alias("distance"), F.count_if(is_new).alias("new_values"),
        F.sum(F.when(is_new, F.col("current")).otherwise(0)).alias("new_rows"))


def number_drift(counts: DataFrame) -> DataFrame:
    """The largest difference between the shares of rows up to a value.

    The values are dealt into ranges.  Each range adds up its counts for itself and starts from
    the totals of the ranges before it, so no task sees all values of a feature.
    """
    ranged = (counts.where("value IS NOT NULL AND NOT isnan(value)")
              .repartitionByRange(F.col("feature"), F.col("value")).withColumn("range", F.spark_partition_id()).checkpoint())
    sums = ranged.groupBy("feature", "range").agg(F.sum("base").alias("_base"), F.sum("current").alias("_current"))
    whole = Window.partitionBy("feature")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("feature", "range", *[F.coalesce(F.sum(f"_{side}").over(before), F.lit(0)).alias(f"{side}_before")
                                               for side in ("base", "current")],
                         *[F.sum(f"_{side}").over(whole).alias(f"{side}_rows") for side in ("base", "current")])
    up_to = Window.partitionBy("feature", "range").orderBy("value")
    shares = [F.try_divide(F.sum(side).over(up_to) + F.col(f"{side}_before"), f"{side}_rows") for side in ("base", "current")]
    return (ranged.join(starts, ["feature", "range"])
            .select("feature", "base_rows", "current_rows", F.abs(shares[0] - shares[1]).alias("apart"))
            .groupBy("feature", "base_rows", "current_rows").agg(F.max("apart").alias("distance")))


def model_input_drift(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per model input, the distance between the reviews up to ``threshold`` (a year) and the later ones.

    0 means that the values are spread alike, 1 that no value is shared.  A null text is a value; null and
    NaN numbers are left out.  New values, and the rows that hold them, are those that the base
    years lack.  Every input has a row, without a distance if either side has no rows.
    """
    df = reviews(spark, data_dir).where("cadence_ts IS NOT NULL")
    inputs = FT.derive_features(df, with_client=False).select(
        (F.year("cadence_ts") <= threshold).alias("is_base"), *TEXT_INPUTS, *NUMBER_INPUTS)
    missing = F.lit(None).cast("long")
    found = text_drift(value_counts(inputs, TEXT_INPUTS, "string")).unionByName(
        number_drift(value_counts(inputs, NUMBER_INPUTS, "double")).withColumns({"new_values": missing, "new_rows": missing}))
    names = spark.createDataFrame([(n, n in TEXT_INPUTS) for n in [*TEXT_INPUTS, *NUMBER_INPUTS]], "feature string, is_text boolean")
    none = F.when(F.col("is_text"), F.lit(0).cast("long"))
    return names.join(found, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("base_rows", "current_rows")], "distance",
        *[F.coalesce(c, none).alias(c) for c in ("new_values", "new_rows")])

"""Categorical encoders: fitted vocabularies, indices, one-hot positions and client codes.

A vocabulary is the sorted list of distinct non-null values of a column, fitted
once (on training rows for models) and reused for every later batch, so a batch
that happens to hold one value still encodes it the same way.  ``level_positions``
numbers the levels with a distributed ranking and keeps them as a table that rows
are joined with, whatever their size; models find their inputs the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.operators.groups import null_safe_join
from dealscope.operators.ordering import global_rank

MIN_CODE_BITS = 11
SMALL_VOCABULARY = 10_000  # levels


def _column_values(df: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """One row per row of ``df`` and column: ``source_column`` and its ``value`` as text."""
    pairs = F.array(*[F.struct(F.lit(name).alias("source_column"), F.col(name).cast("string").alias("value"))
                      for name in columns])
    return df.select(*keep, F.explode(pairs).alias("_pair")).select(*keep, "_pair.*")


def level_positions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The vocabularies of ``columns`` as a table.

    One row per ``source_column`` and ``value`` with its 0-based ``value_position``
    in sorted order and the vocabulary's ``width``.
    """
    levels = _column_values(df, columns).where("value IS NOT NULL").distinct()
    ranked = global_rank(levels, ["source_column", "value"], "_rank", start=0)
    spans = ranked.groupBy("source_column").agg(F.min("_rank").alias("_first"),
                                                F.count(F.lit(1)).cast("int").alias("width"))
    return ranked.join(spans, "source_column").select(
        "source_column", "value", (F.col("_rank") - F.col("_first")).cast("int").alias("value_position"), "width")


def with_positions(df: DataFrame, levels: DataFrame, columns: Sequence[str],
                   widths: Mapping[str, int] | None = None) -> DataFrame:
    """Add ``<column>_position``: the value's place in its vocabulary; null if null or not in it.

    Vocabularies that ``widths`` tells to be small go to the rows.  Otherwise Spark may
    bring all rows with the same value, often a large part of the table, into one task.
    """
    for name in columns:
        own = levels.where(F.col("source_column") == name).select(
            F.col("value").alias("_level"), F.col("value_position").alias(f"{name}_position"))
        if widths is not None and widths.get(name, 0) <= SMALL_VOCABULARY:
            own = F.broadcast(own)
        df = df.join(own, F.col(name).cast("string") == F.col("_level"), "left").drop("_level")
    return df


def hot_positions(df: DataFrame, columns: Sequence[str], levels: DataFrame) -> DataFrame:
    """Per ``row_id`` and column: the width of its vocabulary and the value's place in it (null if none)."""
    values = _column_values(df, columns, "row_id")
    widths = levels.groupBy("source_column").agg(F.first("width").alias("width"))
    return (values.join(levels.drop("width"), ["source_column", "value"], "left")
            .join(widths, "source_column", "left")
            .select("row_id", "source_column", F.coalesce("width", F.lit(0)).alias("width"), "value_position"))


def manager_indexer(df: DataFrame, column: str = "manager",
                    handle_invalid: str = "error") -> StringIndexer:
    """A sorted-order StringIndexer; with ``error`` an unseen value fails at transform."""
    return StringIndexer(inputCol=column, outputCol=f"{column}_index",
                         stringOrderType="alphabetAsc", handleInvalid=handle_invalid)


def manager_one_hot(df: DataFrame, column: str = "manager") -> tuple[DataFrame, int]:
    """Indicator vector per row, one slot per known manager, none dropped.

    Returns the frame with ``<column>_index`` and ``<column>_vector`` and the
    number of levels.  Null and unseen managers get the extra index that the
    encoder drops, i.e. an all-zero vector.
    """
    indexer = manager_indexer(df, column, handle_invalid="keep").fit(df)
    levels = len(indexer.labelsArray[0])
    indexed = indexer.transform(df)
    encoder = OneHotEncoder(inputCols=[f"{column}_index"], outputCols=[f"{column}_vector"],
                            dropLast=True).fit(indexed)
    return encoder.transform(indexed), levels


def client_codes(df: DataFrame, column: str = "client_tax_id") -> DataFrame:
    """Number clients from 1 by the smallest row_id at which each appears (null is a client)."""
    firsts = df.groupBy(column).agg(F.min("row_id").alias("first_row_id"))
    return global_rank(firsts, ["first_row_id"], "code", start=1) \
        .select(column, "code", "first_row_id")


def attach_client_codes(df: DataFrame, codes: DataFrame,
                        column: str = "client_tax_id") -> DataFrame:
    """Left-join each row to its client's code, null matching the null client."""
    return null_safe_join(df, codes.select(column, F.col("code").alias("client_code")),
                          [column], "left")


def code_width(max_code: int, minimum: int = MIN_CODE_BITS) -> int:
    return max(minimum, int(max_code).bit_length())


def code_bits(code: str | Column, width: int) -> Column:
    """Array of ``width`` 0/1 digits of ``code``, most significant first."""
    c = F.col(code) if isinstance(code, str) else code
    return F.transform(F.sequence(F.lit(width - 1), F.lit(0), F.lit(-1)),
                       lambda i: F.getbit(c, i).cast("int"))

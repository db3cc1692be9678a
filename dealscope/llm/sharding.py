"""Sharding of a table into contiguous key ranges of nearly equal bytes.

Splitters are found as in a histogram sort.  Every round counts the exact bytes
below a set of candidate boundaries, all partitions at once, and narrows the gap
around each splitter to the two candidates that enclose its target.  The rows
themselves move once, when all splitters are settled.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.session import work_dir

PROBES = 7  # candidates tried for each splitter in a round: the gap shrinks eightfold
TOLERANCE = 0.002  # share of a shard's bytes by which a splitter may miss its target
PART_BYTES = 256 << 20  # a large shard is written by several tasks of about this size

# The position of a row: its id, then a hash of its text, so that one id can be split too.
Position = tuple[int, int]
LOWEST, SPAN = -(1 << 63), 1 << 64


def _range_of(positions: list[Position], first: int = 0) -> str:
    """SQL for how many of the ascending ``positions`` lie at or before the row, found by halving."""
    if not positions:
        return str(first)
    middle = len(positions) // 2
    key, tie = positions[middle]
    return (f"IF(_key < {key} OR _key = {key} AND _tie < {tie}, {_range_of(positions[:middle], first)}, "
            f"{_range_of(positions[middle + 1:], first + middle + 1)})")


def _below(sizes: DataFrame, positions: list[Position]) -> list[tuple[int, int]]:
    """Exact bytes and number of the rows before each position, in one pass."""
    rows = sizes.groupBy(F.expr(_range_of(positions)).alias("r")).agg(F.sum("size"), F.count(F.lit(1))).collect()
    found = {r: (n_bytes, n_rows) for r, n_bytes, n_rows in rows}
    each = [found.get(r, (0, 0)) for r in range(len(positions))]
    return list(zip(accumulate(b for b, _ in each), accumulate(n for _, n in each)))


def splitters(sizes: DataFrame, shards: int) -> list[Position]:
    """Positions that cut ``sizes`` (``_key``, ``_tie``, ``size``) into ``shards`` ranges of equal bytes."""
    low, high, total, n_rows = sizes.agg(F.min("_key"), F.max("_key"), F.sum("size"), F.count("*")).first()
    if not total:
        return [(0, LOWEST)] * (shards - 1)
    position = lambda n: (n // SPAN, n % SPAN + LOWEST)  # from one integer, in which gaps are easy to divide
    targets = [total * i // shards for i in range(1, shards)]
    # The gap around each splitter: both ends with the bytes and the rows before them.
    gaps = [((low * SPAN, 0, 0), ((high + 1) * SPAN, total, n_rows))] * len(targets)
    near = total / shards * TOLERANCE
    while True:
        # One row can't be divided, nor can one position.
        wide = [(a[0], b[0]) for (a, b), t in zip(gaps, targets)
                if b[0] - a[0] > 1 and b[2] - a[2] > 1 and min(t - a[1], b[1] - t) > near]
        if not wide:
            return [position(min(gap, key=lambda end: abs(end[1] - t))[0]) for gap, t in zip(gaps, targets)]
        probes = sorted({a + (b - a) * j // (PROBES + 1) for a, b in wide for j in range(1, PROBES + 1)})
        known = [(p, *n) for p, n in zip(probes, _below(sizes, [position(p) for p in probes]))]
        gaps = [(max([a, *(k for k in known if k[1] <= t)]), min([b, *(k for k in known if k[1] > t)]))
                for (a, b), t in zip(gaps, targets)]


def shard(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put each row into one of ``shards`` ranges of ascending ids with nearly equal bytes.

    Keeps all columns of ``docs`` and adds ``size`` (UTF-8 bytes of the text plus
    8), ``shard`` from 0 and ``slot``, the row's place in its shard, from 0 without
    gaps; columns of these names are replaced.  Null ids come first, and rows with
    the same id are ordered by a hash of their text.  Only rows that agree in both
    can't be separated, so they share a shard.
    """
    work_dir(docs.sparkSession)
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(LOWEST))
    placed = docs.withColumns({"size": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 8,
                               "_key": key, "_tie": F.xxhash64(text_col)})
    sizes = placed.select("_key", "_tie", "size").checkpoint()  # each round reads 24 bytes a row, not the texts
    cuts = splitters(sizes, shards)
    total = sizes.agg(F.sum("size")).first()[0] or 0
    parts = max(1, math.ceil(total / shards / PART_BYTES))
    where = {"shard": F.expr(_range_of(cuts)), "_part": F.pmod(F.xxhash64("_key", "_tie"), F.lit(parts)).cast("int")}

    # A row's slot: the rows in earlier parts of its shard, then its place in its own part.
    counts = sizes.withColumns(where).groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    own = Window.partitionBy("shard", "_part").orderBy("_key", "_tie")
    return (placed.withColumns(where)
            .withColumn("_place", F.row_number().over(own))
            .join(F.broadcast(starts), ["shard", "_part"])  # one row per 256 MB
            .withColumn("slot", F.col("_start") + F.col("_place") - 1)
            .drop("_key", "_tie", "_part", "_place", "_start"))

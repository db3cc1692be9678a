"""Exact nearest vectors by exhaustive term-at-a-time accumulation.

Vectors are turned into small integers, so scores are exact.  Rows are gathered
into blocks.  A block of candidates is stored as postings: for each component,
the candidates in which it is not zero, and its values there.  A query walks
through its own non-zero components and adds each one's weighted postings to a
dense array of scores, from which the best are selected; each query's best of
all blocks are then merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES = 8_192  # vectors in a block of candidates
QUERIES = 2_048  # vectors in a block of queries
SCALE = 256


def postings(matrix: np.ndarray) -> list[tuple[int, np.ndarray | slice, np.ndarray]]:
    """For each component that occurs: its number, the rows that have it, and its values there."""
    found = []
    for term, values in enumerate(matrix.T):
        rows = np.flatnonzero(values)
        if len(rows):
            # Most rows have it: adding a few zeros is quicker than looking rows up.
            full = 2 * len(rows) > len(values)
            found.append((term, slice(None) if full else rows, np.ascontiguousarray(values if full else values[rows])))
    return found


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _blocks(vectors: DataFrame, size: int, count: int, name: str) -> DataFrame:
    """Gather vectors into about ``count / size`` rows: ids and values of many vectors at once."""
    n = max(1, -(-count // size))

    def gather(batches):
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                values = part["values"].flatten().to_numpy(zero_copy_only=False).astype("<i8")
                widths = part["values"].value_lengths().to_numpy().astype("<i4")
                ids = part["vec_id"].to_numpy(zero_copy_only=False).astype("<i8")
                yield pa.record_batch([[ids.tobytes()], [widths.tobytes()], [values.tobytes()]],
                                      [f"{name}_ids", f"{name}_widths", f"{name}_values"])

    return vectors.repartition(n).mapInArrow(
        gather, f"{name}_ids binary, {name}_widths binary, {name}_values binary")


def _matrix(widths: bytes, values: bytes, columns: int) -> np.ndarray:
    """Rows of vectors, with zeros behind the shorter ones."""
    lengths = np.frombuffer(widths, "<i4")
    matrix = np.zeros((len(lengths), columns), np.int64)
    matrix[np.arange(columns) < lengths[:, None]] = np.frombuffer(values, "<i8")
    return matrix


def nearest(vectors: DataFrame, queries: Column, k: int = 5,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``queries`` selects.

    Each component x counts as floor(256 * x).  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; equal scores go to the smaller id, and a query gets
    fewer rows if there are no more.  Rows are candidates for every query but those
    with the same id.  A vector that is null, or holds a null or non-finite
    component, takes no part, and neither does a row without an id; of vectors of
    different lengths the shared components count.  An empty vector scores 0.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & sound)
    rows = usable.select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("values"))
    asked = usable.where(queries).select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("values"))
    n_rows, n_asked = usable.agg(F.count(F.lit(1)), F.count_if(queries)).first()

    # Each block of queries meets each block of candidates once, in a task that the block of candidates names.
    right = _blocks(rows, CANDIDATES, n_rows, "c").withColumn("block", F.spark_partition_id())
    n_blocks = max(1, -(-n_rows // CANDIDATES))
    left = _blocks(asked, QUERIES, n_asked, "q").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))

    def score(batches):
        import pyarrow as pa

        for batch in batches:
            for pair in batch.to_pylist():
                columns = max(np.frombuffer(pair[w], "<i4").max(initial=0) for w in ("q_widths", "c_widths"))
                wanted, there = (_matrix(pair[f"{s}_widths"], pair[f"{s}_values"], columns) for s in "qc")
                asked_ids, ids = (np.frombuffer(pair[f"{s}_ids"], "<i8") for s in "qc")
                terms, found = postings(there), []
                for query, weights in zip(asked_ids, wanted):
                    scores = np.zeros(len(ids), np.int64)
                    for term, rows_, values in terms:
                        if weights[term]:
                            scores[rows_] += weights[term] * values
                    others = np.flatnonzero(ids != query)
                    top = others[best(scores[others], ids[others], k)]
                    found.append((np.full(len(top), query), ids[top], scores[top]))
                yield pa.record_batch([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    found = (left.repartition(n_blocks, "block").join(right.repartition(n_blocks, "block"), "block").drop("block")
             .mapInArrow(score, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

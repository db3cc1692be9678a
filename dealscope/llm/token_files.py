"""Token ids stored compactly, in document order.

Ids are written in blocks by patched frame-of-reference coding.  A block stores
its smallest id once and every id's distance from it in a fixed number of bits,
chosen so that nine in ten distances fit; the few that don't are stored whole in
a list of exceptions.  Blocks are read by their place alone, because a segment
begins with an index of where they start.

A segment, up to about a million tokens of whole documents, is one row of a
Parquet table, so any store that Spark can reach will do:

    partition, segment   its place in the order of documents
    before, n_tokens     tokens of its partition before it, and in it
    doc_ids, doc_tokens  its documents in order, and their lengths
    payload              block count, block index, blocks (all little-endian)
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.wordids import IDS, as_bytes, slices, word_ids

BLOCK = 1024  # ids in a block
FITTING = 0.9  # share of a block's ids that its bit width holds
SEGMENT = 1 << 20  # tokens after which a segment is closed


def pack_block(ids: np.ndarray) -> bytes:
    """One block: count, smallest id, bit width, exceptions, packed distances."""
    least = int(ids.min())
    away = ids - IDS.type(least)
    width = int(np.partition(away, k := int(FITTING * (len(ids) - 1)))[k]).bit_length()
    over = np.flatnonzero(away >> width) if width < 32 else np.array([], int)
    head = np.array([len(ids), least, width, len(over)], IDS).tobytes()
    exceptions = over.astype("<u2").tobytes() + away[over].tobytes()
    bits = np.unpackbits(away.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return head + exceptions + np.packbits(bits, bitorder="little").tobytes()


def unpack_block(data: bytes, at: int) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    count, least, width, n_over = np.frombuffer(data, IDS, 4, at).tolist()
    at += 16
    over = np.frombuffer(data, "<u2", n_over, at)
    values = np.frombuffer(data, IDS, n_over, at + 2 * n_over)
    packed = np.frombuffer(data, np.uint8, (count * width + 7) // 8, at + 6 * n_over)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    away = np.packbits(bits, axis=1, bitorder="little").reshape(-1).view(IDS).copy()
    away[over] = values
    return away + IDS.type(least)


def pack_ids(ids: np.ndarray) -> bytes:
    """A segment's payload."""
    blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    starts = np.cumsum([4 + 4 * len(blocks), *map(len, blocks)])[:-1] if blocks else []
    return b"".join([np.array([len(blocks), *starts], IDS).tobytes(), *blocks])


def unpack_ids(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a payload; only the blocks that hold them are read."""
    n_blocks = int(np.frombuffer(data, IDS, 1)[0])
    index = np.frombuffer(data, IDS, n_blocks, 4).tolist()
    first = start // BLOCK
    last = n_blocks if stop is None else -(-stop // BLOCK)
    found = [unpack_block(data, at) for at in index[first:last]]
    ids = np.concatenate(found) if found else np.array([], IDS)
    return ids[start - first * BLOCK:None if stop is None else stop - first * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode each document, add ``end_id`` and write the ids to ``path`` in order of ``doc_id``.

    Null ids come first; rows with the same id are ordered by their text.  A null
    or empty text has the end token only.  Fails if ``path`` exists.
    """

    def segments(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, end = word_ids(tokenizer), np.array([end_id], IDS).tobytes()
        part, number, before = TaskContext.get().partitionId(), 0, 0
        ids, names, sizes, total = [], [], [], 0

        def row():
            columns = [[part], [number], [before], [total], pa.array([names], pa.list_(kind)), [sizes],
                       [pack_ids(np.frombuffer(b"".join(ids), IDS))]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(kind), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, t)
                                    for c, t in zip(columns, types)], COLUMNS)

        for batch in slices(batches, "text"):
            kind = batch["doc_id"].type
            for name, doc in zip(batch["doc_id"].to_pylist(), encoder.encode(as_bytes(batch["text"]))):
                ids.append(doc + end)
                names.append(name)
                sizes.append(len(ids[-1]) // IDS.itemsize)
                total += sizes[-1]
                if total >= SEGMENT:
                    yield row()
                    number, before = number + 1, before + total
                    ids, names, sizes, total = [], [], [], 0
        if ids:
            yield row()

    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    name = rows.schema["doc_id"].dataType.simpleString()
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(segments, f"partition int, segment int, before long, n_tokens long, doc_ids array<{name}>, "
                 "doc_tokens array<long>, payload binary")
     .write.parquet(path))


COLUMNS = ["partition", "segment", "before", "n_tokens", "doc_ids", "doc_tokens", "payload"]


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read back what ``write_token_files`` wrote, one row per document.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens``, ``ids_crc32`` of its little-endian 32-bit ids and, if asked for,
    those ``ids`` as bytes.
    """

    def documents(batches):
        import pyarrow as pa

        for batch in batches:
            for row in range(batch.num_rows):
                data = unpack_ids(batch["payload"][row].as_py()).tobytes()
                sizes = np.array(batch["doc_tokens"][row].as_py(), np.int64)
                ends = np.cumsum(sizes)
                ids = [data[4 * (b - n):4 * b] for n, b in zip(sizes.tolist(), ends.tolist())]
                columns = {"doc_id": batch["doc_ids"][row].values,
                           "start": pa.array(ends - sizes + batch["before"][row].as_py()),
                           "n_tokens": pa.array(sizes), "ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(ids, pa.binary())
                yield pa.record_batch(columns)

    stored = spark.read.parquet(path)
    name = stored.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per written partition, at most a few per executor core, so it is small enough to send around.
    bases = stored.groupBy("partition").agg(F.sum("n_tokens").alias("tokens")).selectExpr(
        "partition", "coalesce(sum(tokens) OVER (ORDER BY partition "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base")
    return (stored.join(F.broadcast(bases), "partition")
            .select("doc_ids", "doc_tokens", "payload", (F.col("base") + F.col("before")).alias("before"))
            .mapInArrow(documents, f"doc_id {name}, start long, n_tokens long, ids_crc32 long"
                        + ", ids binary" * with_ids))

"""Packing of tokenised documents into training sequences of a fixed length.

Documents are encoded and closed with an end token.  One that is longer than a
sequence is first cut into full sequences; what remains of it, and every other
document, is a piece to be packed.  Pieces are dealt out evenly and each task
packs its own by best-fit decreasing: longest first, each into the open
sequence with the least room that still suffices.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.wordids import IDS, as_bytes, slices, word_ids

PIECES_PER_TASK = 20_000  # enough for the few open sequences at the end not to matter


class OpenSequences:
    """Open sequences by the room they have left, in a segment tree.

    The tree's leaves stand for the possible amounts of room, and each node
    knows how many sequences lie below it, so the tightest fit is found in
    steps that grow with the logarithm of the capacity.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset in it of each piece, given longest first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = OpenSequences(capacity), 0
    for i, length in enumerate(lengths.tolist()):
        found = tree.take(length)
        if found is None:
            found, used = (used, capacity), used + 1
        sequence[i], room = found
        offset[i] = capacity - room
        if room > length:
            tree.add(found[0], room - length)
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
                 with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each document, add ``end_id``, and cut it into pieces of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32`` of its little-endian 32-bit ids, ``doc_tokens``
    (of the whole document, end token included) and, if asked for, the ``ids``
    themselves as bytes.  A null or empty text is a document of one end token.
    """

    def cut(batches):
        import pyarrow as pa

        encoder, end = word_ids(tokenizer), np.array([end_id], IDS).tobytes()
        step = capacity * IDS.itemsize
        for batch in slices(batches, "text"):
            row, start, ids, total = [], [], [], []
            for i, doc in enumerate(encoder.encode(as_bytes(batch["text"]))):
                doc += end
                for at in range(0, len(doc), step):
                    row.append(i)
                    start.append(at // IDS.itemsize)
                    ids.append(doc[at:at + step])
                    total.append(len(doc) // IDS.itemsize)
            columns = {"doc_id": batch["doc_id"].take(pa.array(row, pa.int64())),
                       "start": pa.array(start, pa.int64()),
                       "length": pa.array([len(x) // IDS.itemsize for x in ids], pa.int64()),
                       "ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64()),
                       "doc_tokens": pa.array(total, pa.int64())}
            if with_ids:
                columns["ids"] = pa.array(ids, pa.binary())
            yield pa.record_batch(columns)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, "
                           "doc_tokens long" + ", ids binary" * with_ids)


def pack(pieces: DataFrame, tasks: int, capacity: int = 2048) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` has a ``length`` of 1 to ``capacity`` in each row; other columns
    stay as they are.  Offsets have no gaps; what is left of a sequence is
    padding.  Pieces are dealt to ``tasks`` tasks whatever their ids, so repeated
    or null ids don't gather in one.
    """
    spare = [c for c in pieces.columns if c not in ("sequence_id", "offset")]

    def place(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        table = [b for b in batches if b.num_rows]
        if not table:
            return
        table = pa.Table.from_batches(table)
        order = [("length", "descending")] + [(c, "ascending") for c in ("doc_id", "start") if c in spare]
        table = table.sort_by(order)
        sequence, offset = best_fit_decreasing(table["length"].to_numpy(), capacity)
        sequence += TaskContext.get().partitionId() << 32
        yield from (table.append_column("sequence_id", pa.array(sequence))
                    .append_column("offset", pa.array(offset)).to_batches())

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*spare).schema)
    return (pieces.select(*spare).repartition(tasks)
            .mapInArrow(place, f"{fields}, sequence_id long, offset long"))


def packing_tasks(docs: DataFrame) -> int:
    """A number of tasks for ``pack`` that follows the number of documents."""
    return max(1, math.ceil(docs.count() / PIECES_PER_TASK))


def training_sequences(packed: DataFrame) -> DataFrame:
    """Join packed pieces, with their ``ids``, into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the ``ids`` in order as little-endian
    32-bit integers, and in the same order each piece's ``doc_ids``, ``starts``
    and ``lengths``.  A loader pads up to the sequence length.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))
    ids = F.aggregate("p", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    return (packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("p"))
            .select("sequence_id", "n_tokens", ids.alias("ids"), F.col("p.doc_id").alias("doc_ids"),
                    F.col("p.start").alias("starts"), F.col("p.length").alias("lengths")))

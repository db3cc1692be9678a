"""Removal of long strings that occur more than once in a corpus, byte for byte.

Each string of 400 bytes belongs to an anchor inside it, and equal strings to the
same, so only texts around a shared anchor can repeat each other.  Where these are
equal as a whole they need no closer look.  One copy of each different one is
indexed with its like: a Burrows-Wheeler transform, kept as runs of equal bytes with
the text positions at the ends of each run.  The longest match of any other position
follows from that of the position before it, so these samples give the matching
statistics of the whole text, and every match that is long enough is marked.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.wordids import as_bytes, slices
from dealscope.session import work_dir

LENGTH = 400  # bytes of a repeated string
ANCHOR = 192  # bytes of the anchor inside it
INDEX_BYTES = 2 << 20  # text that is indexed at once, unless a single anchor has more


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = a * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed += b
    mixed *= np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes from each place on."""
    hashes, size, half = data.astype(np.uint64), 1, None
    while size < 128:
        hashes = _mix(hashes[:-size], hashes[size:])
        size *= 2
        half = hashes if size == 64 else half
    return _mix(hashes[:len(data) - ANCHOR + 1], half[128:])


def segments(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the strings of ``LENGTH`` bytes in a text into runs that have the same anchor.

    The anchor of a string is the smallest of ``hashes`` inside it, so equal strings
    have the same.  Returns each run's first string, the end of its last, and its anchor.
    """
    span = LENGTH - ANCHOR + 1
    # Smallest of every ``span`` in a row: from the left inside blocks, and from the right.
    padded = np.full(-(-len(hashes) // span) * span, np.uint64(2**64 - 1))
    padded[:len(hashes)] = hashes
    blocks = padded.reshape(-1, span)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(hashes) - span + 1
    least = np.minimum(right[:n], left[span - 1:span - 1 + n])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return first, np.r_[first[1:], n] - 1 + LENGTH, least[first]


def _prefix_ranks(codes: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """The suffix array of ``codes``, and each suffix's rank by its first 4, 8, 16 ... codes."""
    base, padded = int(codes.max()) + 1, np.r_[codes, 0, 0, 0]
    size, key = 1, codes
    if base < 1 << 15:
        size, key = 4, ((padded[:-3] * base + padded[1:-2]) * base + padded[2:-1]) * base + padded[3:]
    levels = []
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        ranks = np.empty(len(codes), np.int32)
        ranks[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
        levels.append((size, ranks))
        if size > longest:
            return order, levels
        after = np.zeros(len(codes), np.int64)
        after[:-size] = ranks[size:]
        key = ranks * np.int64(len(codes) + 1) + after
        size *= 2


def repeated_spans(parts: list[bytes]) -> list[list[tuple[int, int]]]:
    """For each part, the stretches covered by strings of ``LENGTH`` bytes that start anywhere else in the parts."""
    sizes = np.array([len(p) + 1 for p in parts])
    ends = np.cumsum(sizes) - 1
    codes = np.zeros(sizes.sum(), np.int64)
    inside = np.ones(len(codes), bool)
    inside[ends] = False
    codes[inside] = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64) + len(parts) + 1
    codes[ends] = np.arange(1, len(parts) + 1)  # each part ends in a code of its own

    suffixes, levels = _prefix_ranks(codes, int(sizes.max()))
    transform = codes[suffixes - 1]
    head = np.flatnonzero(transform[1:] != transform[:-1]) + 1  # where a run of the transform begins
    before, after = suffixes[head - 1], suffixes[head]  # the samples at the end of a run and the start of the next
    match = np.zeros(len(head), np.int64)
    for size, ranks in reversed(levels):
        a, b = before + match, after + match
        fits = np.maximum(a, b) < len(codes)
        same = fits & (ranks[np.where(fits, a, 0)] == ranks[np.where(fits, b, 0)])
        match += size * same
    if levels[0][0] > 1:  # the last few codes, one by one
        for _ in range(levels[0][0] - 1):
            a, b = before + match, after + match
            fits = np.maximum(a, b) < len(codes)
            match += fits & (codes[np.where(fits, a, 0)] == codes[np.where(fits, b, 0)])

    long = match >= LENGTH
    change = np.zeros(len(codes) + 1, np.int64)
    for side in (before[long], after[long]):
        np.add.at(change, side, 1)
        np.add.at(change, side + match[long], -1)
    covered = np.r_[False, np.cumsum(change)[:-1] > 0, False]
    edges = np.flatnonzero(covered[1:] != covered[:-1])
    found: list[list[tuple[int, int]]] = [[] for _ in parts]
    for start, end in edges.reshape(-1, 2).tolist():
        part = int(np.searchsorted(ends, start))
        first = int(ends[part]) + 1 - int(sizes[part])
        found[part].append((start - first, end - first))
    return found


def repeats(texts: DataFrame) -> DataFrame:
    """The stretches of each text that lie in a string of ``LENGTH`` bytes found anywhere else too.

    ``texts`` has ``key`` and ``text``; rows with the same key have the same text and
    count as repeats of each other.  Returns ``key``, ``start`` and ``end`` in bytes;
    stretches of a text can overlap.
    """
    work_dir(texts.sparkSession)

    def cut(batches):
        import pyarrow as pa
        from xxhash import xxh3_64_intdigest

        for batch in slices(batches, "text"):
            columns: list[list] = [[] for _ in range(6)]
            for key, text in zip(batch["key"].to_pylist(), as_bytes(batch["text"])):
                data = np.frombuffer(text, np.uint8)
                if len(data) < LENGTH:
                    continue
                hashes = anchor_hashes(data)
                for start, end, anchor in zip(*(x.tolist() for x in segments(hashes))):
                    again = np.count_nonzero(hashes[start:end - ANCHOR + 1] == anchor) > 1
                    for column, value in zip(columns, (key, start, end, anchor - 2**63,
                                                       xxh3_64_intdigest(text[start:end]) - 2**63, again)):
                        column.append(value)
            types = [*[pa.int64()] * 5, pa.bool_()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  ["key", "start", "end", "anchor", "content", "again"])

    def fetch(batches):
        import pyarrow as pa

        for batch in slices(batches, "text"):
            rows = [(w["anchor"], w["content"], text[w["start"]:w["end"]])
                    for text, wanted in zip(as_bytes(batch["text"]), batch["wanted"].to_pylist()) for w in wanted]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
                                  ["anchor", "content", "bytes"])

    def index(batches):
        import pyarrow as pa

        def mark(rows):
            spans = repeated_spans([r[2] for r in rows])
            flat = [(a, c, *span) for (a, c, _), own in zip(rows, spans) for span in own]
            return pa.record_batch([pa.array(c, pa.int64()) for c in list(zip(*flat)) or [[]] * 4],
                                   ["anchor", "content", "from", "to"])

        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "content", "bytes"))):
                if size > INDEX_BYTES and row[0] != rows[-1][0]:
                    yield mark(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield mark(rows)

    cuts = texts.mapInArrow(cut, "key long, start long, end long, anchor long, content long, again boolean").checkpoint()
    anchors = (cuts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.bool_or("again").alias("inner"),
                                          (F.min("content") != F.max("content")).alias("differ"))
               .where("n > 1 OR inner").select("anchor", (F.col("inner") | F.col("differ")).alias("look")).checkpoint())
    shared = cuts.join(anchors, "anchor").drop("again").checkpoint()
    contents = (shared.groupBy("anchor", "content", "look")
                .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start", "end")).alias("one")).checkpoint())

    whole = shared.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select("key", "start", "end")

    wanted = (contents.where("look").select("one.*", "anchor", "content").groupBy("key")
              .agg(F.collect_list(F.struct("anchor", "content", "start", "end")).alias("wanted")))
    found = (texts.groupBy("key").agg(F.first("text").alias("text")).join(wanted, "key")
             .mapInArrow(fetch, "anchor long, content long, bytes binary")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(index, "anchor long, content long, from long, to long"))
    partly = (found.join(contents.where("n = 1").select("anchor", "content", "one"), ["anchor", "content"])
              .selectExpr("one.key", "one.start + `from`", "one.start + `to`"))
    return whole.union(partly).distinct()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of 400 bytes which also starts anywhere else.

    No copy stays, matches never cross documents, and strings are judged before
    anything is removed.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_bytes`` of the text in UTF-8, ``n_spans`` (stretches removed) and ``kept``,
    the remaining bytes, which may end inside a character.  A null text is empty.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("key"))
    spans = (repeats(rows.where(F.octet_length("text") >= LENGTH).select("key", "text"))
             .groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def cut(batches):
        import pyarrow as pa

        for batch in slices(batches, "text"):
            kept, counts, texts = [], [], as_bytes(batch["text"])
            for text, own in zip(texts, batch["spans"].to_pylist()):
                pieces, at, n = [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in own or ()):
                    if start > at or not n:
                        pieces.append(text[at:start])
                        n += 1
                    at = max(at, end)
                kept.append(b"".join([*pieces, text[at:]]))
                counts.append(n)
            yield pa.record_batch([batch["doc_id"], pa.array(map(len, texts), pa.int64()),
                                   pa.array(counts, pa.int64()), pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "n_spans", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.join(spans, "key", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_spans long, kept binary"))

"""Quality rules for documents: text statistics and compression bands.

Ordinary prose compresses at a steady rate that rises slowly with its length.
Boilerplate, loops and tables of the same line compress far better, random or
encoded data hardly at all.  A document is rejected when it, or half of its
fixed-size chunks, lies outside the band for texts of that length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.wordids import slices

# Compression ratios (UTF-8 bytes over zstandard bytes, level 3) that prose stays
# within, by length: texts of fewer bytes than the first number, lowest, highest.
BANDS = ((512, 1.0, 2.6), (1_024, 1.15, 2.8), (4_096, 1.3, 3.2), (16_384, 1.4, 3.7),
         (65_536, 1.45, 4.2), (float("inf"), 1.5, 4.8))
CHUNK = 4_096  # bytes; what is left at the end joins the last chunk if it is under half of that
SYMBOLS = re.compile(r"[#*$%&|<>]")


def outside(size: int, packed: int) -> bool:
    """Whether ``size`` bytes that compress to ``packed`` leave the band for their length."""
    low, high = next((a, b) for below, a, b in BANDS if size < below)
    return not low <= size / packed <= high


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total, end = 0, 0  # end: of the words counted so far
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(end, i)
            end = i + 3
    return total


def repeated_lines(text: bytes) -> int:
    """Lines with a word in them that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


STATISTICS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
              "n_repeat_words": "long", "base_failed": "boolean", "ratio": "double",
              "odd_chunks": "int", "n_chunks": "int", "kept": "boolean"}


def judge(text: str | None, packed: Callable[[bytes], bytes]) -> tuple:
    """The values of ``STATISTICS`` for a text; ``packed`` compresses."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()  # at ASCII white space, as bytes
    n, repeats = len(words), repeated_words(words)
    failed = n < 50 or 100 * repeats > 50 * n
    cuts = [*range(0, max(len(data) - CHUNK // 2, 1), CHUNK), len(data)]
    chunks = [data[a:b] for a, b in zip(cuts, cuts[1:])] if data else []
    odd = sum(outside(len(c), len(packed(c))) for c in chunks)
    size = len(packed(data)) if data else 0
    kept = not failed and not outside(len(data), size) and 2 * odd < len(chunks)
    return (n, len(text) - sum(map(text.count, " \t\n\v\f\r")), len(SYMBOLS.findall(text)), repeated_lines(data),
            repeats, failed, len(data) / size if size else None, odd, len(chunks), kept)


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict for each document.

    A word is a run of characters other than ASCII white space.  Returns one row
    per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 50 words, or more than half of them repeated),
    ``ratio`` of the whole text, ``odd_chunks`` and ``n_chunks`` (outside their
    band, and all), and ``kept``.  A null or empty text has no words and is
    rejected; its ratio is null.
    """


    def statistics(batches):
        import pyarrow as pa
        import zstandard

        packed = zstandard.ZstdCompressor(level=3).compress
        types = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(), "int": pa.int32()}
        for batch in slices(batches, "text"):
            columns = zip(*(judge(t, packed) for t in batch["text"].to_pylist()))
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, types[t]) for c, t in zip(columns, STATISTICS.values()))],
                                  ["doc_id", *STATISTICS])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(statistics, f"doc_id {kind}, " + ", ".join(f"{c} {t}" for c, t in STATISTICS.items()))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text ``quality_rules`` keeps, with all their columns."""

    def good(batches):
        import pyarrow as pa
        import zstandard

        packed = zstandard.ZstdCompressor(level=3).compress
        for batch in slices(batches, text_col):
            yield batch.filter(pa.array([judge(t, packed)[-1] for t in batch[text_col].to_pylist()], pa.bool_()))

    return docs.mapInArrow(good, docs.schema)

"""Phrases whose words stand together more often than apart, mined set by set.

The relation of occurrences says at which position of a block of text which word, and
later which phrase, begins; positions skip one between two pieces of text.  It is kept
in the order of positions.  Each step counts the groups of equal phrases over the whole
corpus, joins the relation with the frequent groups only, and merges it with itself one
position further on, which gives the occurrences of phrases with one more word.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.storage import Stored
from dealscope.llm.wordids import as_bytes, slices

BLOCK_BYTES = 16 << 20  # text in a block
LONGEST = 4  # words in a phrase
SCALE = 2_000_000  # score of two parts that never stand apart, times two
# Pieces end at these, words at spaces and tabs; A-Z count as a-z.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
TEXT_BYTES = bytes(ord(".") if b in PIECE_ENDS else ord(" ") if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
NUMBERS = 40  # bits for the groups of one task
RELATION = "block long, lang string, first long, positions binary, numbers binary"


def _relation(pa, block: int, lang: str, first: int, positions: np.ndarray, numbers: np.ndarray, groups):
    """One block of the relation: at each position the number of its group, and the groups from ``first`` on."""
    return pa.record_batch([pa.array([block]), pa.array([lang], pa.string()), pa.array([first]),
                            pa.array([positions.astype("<i4").tobytes()], pa.binary()),
                            pa.array([numbers.astype("<i4").tobytes()], pa.binary()),
                            pa.ListArray.from_arrays(pa.array([0, len(groups)], pa.int32()), groups)],
                           ["block", "lang", "first", "positions", "numbers", "groups"])


def word_relation(docs: DataFrame) -> DataFrame:
    """Where each word of the documents (``lang``, ``text``) stands; a block has one language."""
    def split(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        block = first = TaskContext.get().partitionId() << NUMBERS
        for batch in slices(batches, "text", BLOCK_BYTES):
            by_lang = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), as_bytes(batch["text"])):
                by_lang[lang].append(text)
            for lang, texts in by_lang.items():
                words = b"\n".join([b"", *texts]).translate(TEXT_BYTES).replace(b".", b" . ").split()
                number = {word: i for i, word in enumerate(dict.fromkeys(words), -1)}  # the first is the end of a piece
                numbers = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
                positions = np.flatnonzero(numbers >= 0)
                counts = np.bincount(numbers[positions], minlength=len(number) - 1)
                groups = pa.StructArray.from_arrays([pa.array([w.decode() for w in number][1:], pa.string()),
                                                     pa.array(counts, pa.int64())], ["word", "n"])
                yield _relation(pa, block, lang, first, positions, numbers[positions], groups)
                # Longer phrases have no more groups than there are words, so the block can number them from there, too.
                block, first = block + 1, first + len(positions)

    return docs.select("lang", "text").mapInArrow(split, f"{RELATION}, groups array<struct<word: string, n: long>>")


def longer_relation(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """Where phrases of one more word stand.

    ``frequent`` has the groups to go on with: their ``block``, ``own`` number and ``id``.  A phrase
    is two of them, one position apart: all its words but the last, and all but the first.
    """
    def extend(found, frequent):
        import pyarrow as pa

        if not found.num_rows or not frequent.num_rows:
            return pa.Table.from_batches([], pa.schema([*found.schema, ("groups", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "rest", "n")])))]))
        block, lang, first = (found[c][0].as_py() for c in ("block", "lang", "first"))
        own, ids = frequent["own"].to_numpy() - first, frequent["id"].to_numpy()
        positions, numbers = (np.frombuffer(found[c][0].as_py(), "<i4") for c in ("positions", "numbers"))
        place = np.full(max(numbers.max(initial=-1), own.max(initial=-1)) + 1, -1, np.int64)
        place[own] = np.arange(len(own))
        at = place[numbers]
        there = np.flatnonzero(at >= 0)
        positions, at = positions[there], at[there]
        next_ = np.flatnonzero(np.diff(positions) == 1)
        pairs, numbers, counts = np.unique(at[next_] * len(own) + at[next_ + 1], return_inverse=True, return_counts=True)
        groups = pa.StructArray.from_arrays(
            [pa.array(ids[pairs // len(own)]), pa.array(ids[pairs % len(own)]), pa.array(counts, pa.int64())],
            ["start", "rest", "n"])
        return pa.Table.from_batches([_relation(pa, block, lang, first, positions[next_], numbers, groups)])

    # A task holds the groups of one block at a time, however many blocks it gets.
    return (relation.drop("groups").groupBy("block").cogroup(frequent.select("block", "own", "id").groupBy("block"))
            .applyInArrow(extend, f"{RELATION}, groups array<struct<start: long, rest: long, n: long>>"))


def frequent_groups(relation: DataFrame, keys: list[str], least: int) -> DataFrame:
    """The groups of each block that occur ``least`` times in the corpus, with their count ``f``.

    Equal groups share the ``id``, which is the ``own`` number of one of them.  A group has one
    row per block at most, so even the most common phrase is a small share of the rows.
    """
    rows = relation.select("*", F.posexplode("groups").alias("number", "group")) \
        .select("*", (F.col("first") + F.col("number")).alias("own"), "group.*").select("block", "own", *keys, "n")
    alike = Window.partitionBy(*keys)
    return (rows.withColumns({"f": F.sum("n").over(alike), "id": F.min("own").over(alike)})
            .where(F.col("f") >= least).drop("n"))


def cohesion(f: Column, left: Column, right: Column) -> Column:
    """floor(SCALE * f / (left + right)), exact for any 64-bit counts."""
    wide = "decimal(19,0)"
    return F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * f.cast(wide), left.cast(wide) + right.cast(wide))


def phrase_table(groups: DataFrame, shorter: DataFrame) -> DataFrame:
    """Text and counts of the frequent phrases, from those with one word less.

    ``starts`` has the counts of the first word, the first two and so on; ``ends`` those of
    the last word, the last two and so on.
    """
    one = groups.where(F.col("id") == F.col("own")).select("id", "start", "rest", "f")
    left = shorter.select(F.col("id").alias("start"), "lang", "phrase", "starts")
    right = shorter.select(F.col("id").alias("rest"), "last", "ends")
    return one.join(left, "start").join(right, "rest").select(
        "id", "start", "rest", "lang", "f", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last",
        F.array_append("starts", F.col("f")).alias("starts"), F.array_append("ends", F.col("f")).alias("ends"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2_000, contained: int = 80,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two to four words per language whose words hold together best.

    Texts count in small letters (A-Z only) and are split into pieces at ``.,;:!?`` and line
    ends, and these into words at spaces and tabs.  A phrase needs ``least`` occurrences, a.
    Cut in two, it scores floor(2,000,000 * a / (l + r)), where l and r are the
    occurrences of its parts; the cut with the lowest score counts, the first of equal ones.
    A phrase is left out if a longer one that contains it occurs ``contained`` percent as often.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``; equal scores go to the more frequent phrase, then to the first in byte
    order.  A null language counts as ``und``, and a null text as empty.
    """
    stored = Stored(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    relation = stored.table(word_relation(texts), "relation-1", rows_per_file=1)
    words = relation.select("lang", F.aggregate("groups", F.lit(0).cast("long"), lambda n, g: n + g["n"]).alias("n")) \
        .groupBy("lang").agg(F.sum("n").alias("n")).checkpoint()
    groups = stored.table(frequent_groups(relation, ["lang", "word"], least), "groups-1")
    table = stored.table(groups.where(F.col("id") == F.col("own")).select(
        "id", "lang", "f", F.col("word").alias("phrase"), F.col("word").alias("last"),
        F.array("f").alias("starts"), F.array("f").alias("ends")), "phrases-1")
    tables = []
    for size in range(2, LONGEST + 1):
        relation = stored.table(longer_relation(relation, groups), f"relation-{size}", rows_per_file=1)
        stored.drop(f"relation-{size - 1}", f"groups-{size - 1}")
        groups = stored.table(frequent_groups(relation, ["start", "rest"], least), f"groups-{size}")
        table = stored.table(phrase_table(groups, table), f"phrases-{size}")
        tables.append(table)
    stored.drop(f"relation-{LONGEST}", f"groups-{LONGEST}")

    # The most frequent longer phrase around a phrase has just one word more.
    found = None
    for table, longer in zip(tables, [*tables[1:], tables[-1].limit(0)]):
        around = longer.select(F.explode(F.array("start", "rest")).alias("id"), F.col("f").alias("around")) \
            .groupBy("id").agg(F.max("around").alias("around"))
        wide = "decimal(19,0)"
        own = table.join(around, "id", "left").where(
            F.col("around").isNull() | (F.col("around").cast(wide) * 100 < F.col("f").cast(wide) * contained))
        found = own if found is None else found.unionByName(own)
    cut = F.array_min(F.transform(F.sequence(F.lit(1), F.size("starts") - 1), lambda k: F.struct(
        cohesion(F.col("f"), F.get("starts", k - 1), F.get("ends", F.size("ends") - k - 1)).alias("score"), k.alias("k"),
        F.get("starts", k - 1).alias("l"), F.get("ends", F.size("ends") - k - 1).alias("r"))))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.select("lang", "phrase", F.col("f").alias("a"), cut.alias("cut")).select("lang", "phrase", "a", "cut.*")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(words, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))

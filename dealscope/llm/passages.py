"""Passages that several documents share, allowing for small edits.

Every text keeps a sample of its five-word shingles as seeds, chosen so that any
five in a row hold at least one.  A seed found in several texts ties each of
them to one, its home.  The seeds that a text shares with one home are chained:
a chain runs forward in both texts, and gaps cost it.  The words around each
chain are then aligned, which gives the exact ends of each passage in them.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.alignment import SHINGLE, matching_runs, shingle_hashes, words_of
from dealscope.llm.storage import Stored
from dealscope.llm.wordids import slices

WINDOW = 5  # shingles in a row, one of which is a seed; wider ones miss short passages with a fifth of their words changed
MIN_WORDS = 50  # length of a passage
SIMILARITY = 0.8  # share of a passage's words that must match in order
SEED_GAIN, GAP_COST = 10.0, 0.1  # a chain's score per seed, and what each skipped word takes off
MARGIN = 40  # words around a chain that the alignment also looks at
WORD = re.compile(r"\S+\s*")


def seeds_of(shingles: np.ndarray) -> np.ndarray:
    """Places of the shingles with the smallest hash in some window of them."""
    if len(shingles) <= WINDOW:
        return np.flatnonzero(shingles == shingles.min())[:1] if len(shingles) else np.array([], np.int64)
    mixed = shingles * np.uint64(0xC4CEB9FE1A85EC53)
    windows = np.lib.stride_tricks.sliding_window_view(mixed, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


class PrefixBest:
    """The highest score among the first places, in a Fenwick tree."""

    def __init__(self, size: int) -> None:
        self.best: list[tuple[float, int]] = [(float("-inf"), -1)] * (size + 1)

    def put(self, place: int, score: float, item: int) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], (score, item))
            place += place & -place

    def below(self, place: int) -> tuple[float, int]:
        """The best of all places before ``place``."""
        found = (float("-inf"), -1)
        while place:
            found = max(found, self.best[place])
            place &= place - 1
        return found


def chains(matches: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Chain matching places (a, b) that ascend in both texts.

    Returns the first and the last place of each chain that spans a window, as
    (a first, a last, b first, b last), highest scores first.
    """
    matches = sorted(set(matches), key=lambda m: (m[0], -m[1]))  # so that one place in a is used once
    ranks = sorted({b for _, b in matches})
    tree, scores, before = PrefixBest(len(ranks)), [], []
    for i, (a, b) in enumerate(matches):
        # Gaps cost the words skipped in both texts, so what an earlier match is worth here
        # splits into a part of its own, kept in the tree, and a part of this place.
        rank = bisect_left(ranks, b)
        worth, j = tree.below(rank)
        gain = worth - GAP_COST * (a + b)
        scores.append(SEED_GAIN + max(0.0, gain))
        before.append(j if gain > 0 else -1)
        tree.put(rank, scores[i] + GAP_COST * (a + b), i)
    found, used = [], [False] * len(matches)
    for last in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        i, first = last, -1
        while i >= 0 and not used[i]:
            used[i], first, i = True, i, before[i]
        if first >= 0 and matches[last][0] - matches[first][0] >= WINDOW:  # as in any passage without edits
            found.append((matches[first][0], matches[last][0], matches[first][1], matches[last][1]))
    return found


def matched_passages(a: list[str], b: list[str]) -> list[tuple[int, int, int, int, float]]:
    """All stretches of ``a`` and ``b`` that match, as first and end places in both, and their similarity.

    Each begins and ends with a shingle, as single common words are chance.  The longest
    comes first, then the longest on either side of it, so none overlap.
    """
    runs = matching_runs(a, b)
    if not runs:
        return []
    start, other, size = np.array(runs).T
    matched = np.r_[0, np.cumsum(size)]
    solid = np.flatnonzero(size >= SHINGLE)
    found, parts = [], [(0, len(solid))]
    while parts:
        low, high = parts.pop()
        longest, best = MIN_WORDS - 1, None
        for i in range(low, high):
            first, last = solid[i], solid[i:high]
            spans = start[last] + size[last] - start[first]
            if spans[-1] <= longest:
                break
            similarity = (matched[last + 1] - matched[first]) / np.maximum(spans, other[last] + size[last] - other[first])
            fits = np.flatnonzero((spans > longest) & (similarity >= SIMILARITY))
            if len(fits):
                j = fits[-1]
                longest, best = spans[j], (i, i + j, float(similarity[j]))
        if best:
            i, j, similarity = best
            first, last = solid[i], solid[j]
            found.append((int(start[first]), int(start[last] + size[last]),
                          int(other[first]), int(other[last] + size[last]), similarity))
            parts += [(low, i), (j + 1, high)]
    return found


def words_around(texts: DataFrame, stretches: DataFrame) -> DataFrame:
    """The words of each different stretch (``key``, ``first``, ``last``) and ``MARGIN`` more on both sides.

    However many chains lead to a stretch, it is cut once, so a text that very many
    others share a passage with takes no more room than any other.  Returns the
    columns of ``stretches``, ``start`` (the place of the first word) and ``words``.
    """
    def cut(batches):
        import pyarrow as pa

        def table(rows):
            return pa.record_batch([pa.array(c, pa.string() if i == 4 else pa.int64())
                                    for i, c in enumerate(zip(*rows))], STRETCH)

        for batch in slices(batches, "text"):
            rows = []
            for key, text, wanted in zip(*(batch[c].to_pylist() for c in ("key", "text", "wanted"))):
                words = words_of(text)
                for w in wanted:
                    start = max(0, w["first"] - MARGIN)
                    rows.append((key, w["first"], w["last"], start, " ".join(words[start:w["last"] + SHINGLE + MARGIN])))
                    if len(rows) == 1000:
                        yield table(rows)
                        rows = []
            if rows:
                yield table(rows)

    wanted = stretches.distinct().groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("wanted"))
    return texts.join(wanted, "key").select("key", "text", "wanted").mapInArrow(
        cut, ", ".join(f"{c} {'string' if c == 'words' else 'long'}" for c in STRETCH))


def text_passages(texts: DataFrame) -> DataFrame:
    """Passages that the texts in ``texts`` (``key``, ``text``; no key twice) share with an earlier home.

    Returns ``key``, ``start`` and ``end`` (words), ``other``, ``other_start``,
    ``other_end`` and ``similarity``.  ``other`` always has the smaller key, so the
    text with the smallest key keeps a passage that is to be removed elsewhere.
    """
    stored = Stored(texts.sparkSession, "passages")

    def find_seeds(batches):
        import pyarrow as pa

        for batch in slices(batches, "text"):
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                shingles = shingle_hashes(words_of(text))
                at = seeds_of(shingles)
                yield pa.record_batch([pa.array(np.full(len(at), key)), pa.array(shingles[at].view(np.int64)),
                                       pa.array(at.astype(np.int32))], ["key", "seed", "place"])

    def find_chains(batches):
        import pyarrow as pa

        for batch in batches:
            rows = []
            for key, matches in zip(batch["key"].to_pylist(), batch["matches"].to_pylist()):
                by_home: dict[int, list[tuple[int, int]]] = {}
                for m in matches:
                    by_home.setdefault(m["home"], []).append((m["place"], m["home_place"]))
                rows += [(key, home, *chain) for home, own in by_home.items() for chain in chains(own)]
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], CHAIN)

    def compare(batches):
        import pyarrow as pa

        for batch in slices(batches, "words_a"):
            rows = []
            for r in batch.to_pylist():
                for a, a_end, b, b_end, similarity in matched_passages(r["words_a"].split(" "), r["words_b"].split(" ")):
                    rows.append((r["key"], r["start_a"] + a, r["start_a"] + a_end,
                                 r["other"], r["start_b"] + b, r["start_b"] + b_end, similarity))
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.record_batch([pa.array(c, pa.float64() if i == 6 else pa.int64())
                                   for i, c in enumerate(columns)], PASSAGE)

    # Seeds are exchanged once.  Most occur in one text only: it is their home, and they go no further.
    home = F.min(F.struct("key", "place")).over(Window.partitionBy("seed"))
    matches = (texts.mapInArrow(find_seeds, "key long, seed long, place int").withColumn("home", home)
               .where("key != home.key").select("key", F.struct(F.col("home.key").alias("home"), "place",
                                                                F.col("home.place").alias("home_place")).alias("match"))
               .groupBy("key").agg(F.collect_list("match").alias("matches")))
    found = stored.table(matches.mapInArrow(find_chains, ", ".join(f"{c} long" for c in CHAIN)), "chains")

    theirs = found.select("home", "home_first", "home_last").toDF("key", "first", "last")
    cut = stored.table(words_around(texts, found.select("key", "first", "last").union(theirs)), "words")
    own = cut.withColumnsRenamed({"start": "start_a", "words": "words_a"})
    theirs = cut.toDF("home", "home_first", "home_last", "start_b", "words_b")
    both = (found.join(own, ["key", "first", "last"]).join(theirs, ["home", "home_first", "home_last"])
            .select("key", F.col("home").alias("other"), "start_a", "words_a", "start_b", "words_b"))
    return both.mapInArrow(compare, ", ".join(f"{c} {'double' if c == 'similarity' else 'long'}" for c in PASSAGE))


CHAIN = ["key", "home", "first", "last", "home_first", "home_last"]
STRETCH = ["key", "first", "last", "start", "words"]
PASSAGE = ["key", "start", "end", "other", "other_start", "other_end", "similarity"]


def _distinct(docs: DataFrame, text_col: str) -> DataFrame:
    keyed = docs.select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    return Stored(docs.sparkSession, "texts").table(keyed.groupBy("key").agg(F.first("text").alias("text")), "distinct")


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the passages of 50 or more words that documents share, at least 0.8 of them word for word.

    Returns one row per passage of a document: ``doc_id``, ``start`` and ``end``
    (places of words), ``other_id`` (the smallest id of the text it is found in
    again), ``other_start``, ``other_end`` and ``similarity``.  A document whose
    whole text another has too gets one row for that, with the smallest id of its
    copies.  Case and white space don't count.  Null, empty and shorter texts share
    nothing; repeats within one document are not listed.
    """
    ids = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("key"),
                      F.size(F.split(F.trim(F.coalesce(text_col, F.lit(""))), r"\s+")).cast("long").alias("n_words")).checkpoint()
    texts = _distinct(docs, text_col)
    first = ids.groupBy("key").agg(F.min("doc_id").alias("other_id"), F.count(F.lit(1)).alias("copies"))
    passages = (text_passages(texts).join(first.select(F.col("key").alias("other"), "other_id"), "other")
                .join(ids.select("key", "doc_id"), "key")
                .select("doc_id", "start", "end", "other_id", "other_start", "other_end", "similarity"))
    whole = (ids.where(F.col("n_words") >= MIN_WORDS).join(first.where("copies > 1"), "key").where("doc_id != other_id")
             .select("doc_id", F.lit(0).cast("long"), "n_words", "other_id", F.lit(0).cast("long"), "n_words", F.lit(1.0)))
    return passages.union(whole)


def remove_passages(text: str, spans: list[tuple[int, int]]) -> str:
    """Cut word ranges out of a text, each with the white space behind it."""
    places = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, end in sorted(spans):
        kept.append(text[at:max(at, places[start])])
        at = max(at, places[end])
    return "".join([*kept, text[at:]])


def drop_shared_passages(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Remove from each text the passages that it shares with an earlier one.

    One text keeps each passage.  Copies of a whole text are not told apart here.
    Returns the columns of ``docs``, whatever their names; a document with nothing left goes.
    Null and empty texts, and those that share nothing, stay as they are; an empty table gives none.
    """
    spans = text_passages(_distinct(docs, text_col)).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"), F.struct(docs.columns).alias("row"))

    def remove(batches):
        import pyarrow as pa

        for batch in slices(batches, "text"):
            found = batch["spans"].to_pylist()
            texts = [remove_passages(t, [(s["start"], s["end"]) for s in own]) if own else t
                     for t, own in zip(batch["text"].to_pylist(), found)]
            keep = pa.array([not own or bool(t.strip()) for t, own in zip(texts, found)], pa.bool_())
            whole = pa.RecordBatch.from_struct_array(batch["row"])
            at = whole.schema.get_field_index(text_col)
            yield whole.set_column(at, text_col, pa.array(texts, whole[text_col].type)).filter(keep)

    return rows.join(spans, "key", "left").select("text", "row", "spans").mapInArrow(remove, docs.schema)

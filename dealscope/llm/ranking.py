"""Ranked lexical search, term by term, with a limit on which documents gather a score.

An index of all documents is written once, in blocks: for each term of a block, the
documents that hold it and how often.  A query goes through its terms from the rarest
to the most common.  A document starts to gather a score with the first term that it
holds.  As soon as the terms still to come could not lift a new document to the k-th best
score so far, no new ones start; the scores of the others are completed exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from dealscope.llm.storage import Stored
from dealscope.llm.wordids import as_bytes, slices

BLOCK_BYTES = 16 << 20  # text in a block of the index
QUERY_BYTES = 4 << 20  # text of the queries that go through the index together
MERGES = 32  # groups in which a query's best are merged first
# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def build_index(docs: DataFrame) -> DataFrame:
    """Blocks of the documents (``doc_id`` long, ``text``) that hold a term.

    ``terms`` are separated by spaces.  Term i stands in the documents
    ``places[starts[i]:starts[i + 1]]`` of the block, ``times`` each.
    """
    def gather(batches):
        import pyarrow as pa

        for batch in slices(batches, "text", BLOCK_BYTES):
            texts = list(map(terms_of, as_bytes(batch["text"])))
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            held = np.flatnonzero(lengths)
            number = {term: i for i, term in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
            at = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
            pairs, times = np.unique(at * len(held) + np.repeat(np.arange(len(held)), lengths[held]), return_counts=True)
            starts = np.searchsorted(pairs, np.arange(len(number) + 1) * len(held))
            places = pairs % max(1, len(held))
            yield pa.record_batch([
                pa.array([batch["doc_id"].take(pa.array(held)).to_pylist()], pa.list_(pa.int64())),
                *(pa.array([value], pa.binary()) for value in (
                    lengths[held].tobytes(), b" ".join(number), starts.astype("<i4").tobytes(),
                    places.astype("<i4").tobytes(), times.astype("<i4").tobytes()))],
                ["doc_ids", "lengths", "terms", "starts", "places", "times"])

    return docs.select("doc_id", "text").mapInArrow(
        gather, "doc_ids array<long>, lengths binary, terms binary, starts binary, places binary, times binary")


def document_counts(index: DataFrame, wanted: dict[bytes, int]) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, their terms in all, and in how many documents each of ``wanted`` stands."""
    shared = index.sparkSession.sparkContext.broadcast(wanted)

    def count(batches):
        import pyarrow as pa

        found, n_docs, n_terms = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in batches:
            for lengths, terms, starts in zip(*(batch[c].to_pylist() for c in ("lengths", "terms", "starts"))):
                lengths = np.frombuffer(lengths, "<i8")
                n_docs, n_terms = n_docs + len(lengths), n_terms + int(lengths.sum())
                held = np.diff(np.frombuffer(starts, "<i4"))
                for term, n in zip(terms.split(), held.tolist()):
                    if term in shared.value:
                        found[shared.value[term]] += n
        some = np.flatnonzero(found)
        yield pa.record_batch([pa.array([-2, -1, *some.tolist()], pa.int64()),
                               pa.array([n_docs, n_terms, *found[some].tolist()], pa.int64())], ["term", "n"])

    totals = dict(map(tuple, index.select("lengths", "terms", "starts").mapInArrow(count, "term long, n long")
                      .groupBy("term").agg(F.sum("n")).collect()))  # as many rows as wanted terms at most
    return totals.pop(-2, 0), totals.pop(-1, 0), totals


def best_in_block(query: list[tuple[int, int]], postings: dict[int, tuple[np.ndarray, np.ndarray, int]],
                  n_docs: int, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of a block's documents that may be among a query's best ``k``.

    ``query`` lists terms, rarest first, and how often each counts.  ``postings`` has a
    term's documents, their scores for it, and the highest of these.  Documents below
    ``least``, the k-th best score of other blocks, may be left out.
    """
    terms = [(postings[term], times) for term, times in query if term in postings]
    to_come = np.cumsum([0, *(most * times for (_, _, most), times in reversed(terms))])[::-1].tolist()
    scores, open_, survivors = np.zeros(n_docs, np.int64), True, None
    for ((places, values, _), times), rest in zip(terms, to_come):
        if open_ and rest < max(least, kth_highest(scores, k)):
            open_, survivors = False, np.flatnonzero(scores)
        if open_:
            scores[places] += values * times
        elif len(survivors):
            at = np.minimum(np.searchsorted(places, survivors), len(places) - 1)
            hit = places[at] == survivors
            scores[survivors[hit]] += values[at[hit]] * times
    found = np.flatnonzero(scores >= max(1, least, kth_highest(scores, k)))
    return found, scores[found]


def kth_highest(scores: np.ndarray, k: int) -> int:
    """The k-th highest score; 0 if there are fewer."""
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _search(index: DataFrame, queries: list[tuple[object, list[bytes]]], kind: str, k: int) -> DataFrame:
    """The best documents of ``queries`` (id and terms), some of each task."""
    wanted = {term: i for i, term in enumerate(dict.fromkeys(chain.from_iterable(terms for _, terms in queries)))}
    n_docs, n_terms, held = document_counts(index, wanted)
    weights = {i: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for i, n in held.items()}
    asked = []
    for _, terms in queries:
        times: dict[int, int] = defaultdict(int)
        for term in terms:
            times[wanted[term]] += 1
        asked.append(sorted(((t, n) for t, n in times.items() if weights.get(t)), key=lambda pair: held[pair[0]]))
    names = [name for name, _ in queries]
    id_type = to_arrow_type(index.sparkSession.createDataFrame([], f"item_id {kind}").schema["item_id"].dataType)
    shared = index.sparkSession.sparkContext.broadcast((wanted, weights, asked, names))

    def score(batches):
        import pyarrow as pa

        wanted, weights, asked, names = shared.value
        best: dict[int, list[tuple[int, int]]] = defaultdict(list)  # per query: (-score, doc_id), the best first
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch["doc_ids"][row].as_py()
                terms = batch["terms"][row].as_py().split()
                lengths, starts, places, times = (np.frombuffer(batch[c][row].as_py(), kind) for c, kind in (
                    ("lengths", "<i8"), ("starts", "<i4"), ("places", "<i4"), ("times", "<i4")))
                spread = 8 * (25 + 75 * lengths * n_docs // max(1, n_terms))
                postings = {}
                for i, term in enumerate(terms):
                    weight = weights.get(wanted.get(term))
                    if weight:
                        own, tf = places[starts[i]:starts[i + 1]], times[starts[i]:starts[i + 1]].astype(np.int64)
                        values = weight * (1_000_000_000 * tf // (1000 * tf + spread[own]))
                        postings[wanted[term]] = own, values, int(values.max())
                for q, query in enumerate(asked):
                    kept = best[q]
                    least = -kept[k - 1][0] if len(kept) >= k else 0
                    found, scores = best_in_block(query, postings, len(ids), k, least)
                    if len(found):
                        new = ((-s, ids[p]) for p, s in zip(found.tolist(), scores.tolist()) if ids[p] is not None)
                        best[q] = sorted(chain(kept, new))[:k]
        rows = [(q, doc, -score) for q, kept in best.items() for score, doc in kept]
        yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()),
                               pa.array([names[r[0]] for r in rows], id_type),
                               pa.array([r[1] for r in rows], pa.int64()),
                               pa.array([r[2] for r in rows], pa.int64())], ["query", "item_id", "doc_id", "score"])

    return index.mapInArrow(score, f"query long, item_id {kind}, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item's text.

    With N documents that have a term, L terms in all, n in the document, df documents
    that hold a term and tf its count in the document, each occurrence of a term in the
    item adds w * (10^9 * tf div (1000 * tf + 8 * m)), where w is
    floor(1000 * ln((2N + 2) / (2df + 1))) and m is 25 + 75 * n * N div L.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores go to
    the smaller id.  Documents that score 0 aren't returned, so an item without known
    terms has no rows.  A null text has no terms.  Documents without an id count
    in the totals, but aren't returned; of repeated documents each has its own rank.  Each
    row of ``items`` is searched for itself, even if its id comes twice.
    """
    spark = docs.sparkSession
    stored = Stored(spark, "ranking")
    index = stored.table(build_index(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))),
                         "index")
    asked = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    kind, found, queries, size = asked.schema["item_id"].dataType.simpleString(), [], [], 0
    for item in asked.toLocalIterator():  # the queries pass in groups of bounded size
        queries.append((item["item_id"], terms_of(item["text"].encode())))
        size += len(item["text"])
        if size > QUERY_BYTES:
            found.append(_search(index, queries, kind, k).withColumn("group", F.lit(len(found))))
            queries, size = [], 0
    found.append(_search(index, queries, kind, k).withColumn("group", F.lit(len(found))))
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    order = [F.desc("score"), "doc_id"]
    for keys in (["group", "query", F.pmod("doc_id", F.lit(MERGES))], ["group", "query"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")

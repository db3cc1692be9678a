"""Near-duplicate documents by order MinHash.

A sketch takes the few shingles of a text that come first under a hash, with
repeated shingles told apart by their occurrence number, and keeps them in text
order.  Texts agree on it only if they share those shingles in the same order,
so the chance follows their edit similarity.  Each text gets several sketches.
Texts that agree on one are first compared with one of them by a banded alignment,
and the links that hold are joined into groups.  Then all pairs that agree on a
sketch but are still in different groups are compared by their shingles where they
lie, and only those that are alike go on to the alignment.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.alignment import SHINGLE, align, shingle_hashes, words_of
from dealscope.llm.components import components
from dealscope.llm.storage import Stored
from dealscope.llm.wordids import slices

SKETCHES = 12
MINIMA = 2  # shingles in a sketch
AT_ONCE = 1 << 20  # hashes held at once; all sketches of most texts fit
SIMILARITY = 0.8
SAMPLE = 512  # shingles kept of a text for a comparison; most texts have fewer
MARGIN = 0.07  # four times the error of a similarity that is estimated from a full sample
BLOCK = 1000  # texts whose samples are compared at once


def numbered(shingles: np.ndarray) -> np.ndarray:
    """The shingles with the second, third ... occurrence of each made another item."""
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    fresh = np.r_[True, ordered[1:] != ordered[:-1]]
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(ordered)), 0))
    labelled = shingles.copy()
    labelled[order] += (np.arange(len(ordered)) - first).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return labelled


def sample(shingles: np.ndarray) -> np.ndarray:
    """The ``SAMPLE`` smallest hashes of a text's shingles in ascending order, or all if there are fewer."""
    mixed = numbered(shingles) * np.uint64(0x9FB21C651E98DF25)
    mixed ^= mixed >> np.uint64(32)
    return np.unique((mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32))[:SAMPLE]


def worth_aligning(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Whether each of the ``others`` can be as similar as ``SIMILARITY`` to ``own``, all given by their samples.

    Two whole samples are compared exactly, whatever the order of their shingles.
    A cut one tells only of the hashes up to its last, so it gets a margin.
    """
    sizes = np.array([len(o) for o in others])
    starts, flat = np.cumsum(sizes) - sizes, np.concatenate(others)
    last = np.iinfo(np.uint32).max
    reach = own[-1] if len(own) == SAMPLE else last
    reaches = np.where(sizes == SAMPLE, flat[starts + sizes - 1], last)
    common = np.add.reduceat(own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat, starts, dtype=np.int64)
    either = np.searchsorted(own, reaches, side="right") + np.add.reduceat(flat <= reach, starts, dtype=np.int64) - common
    cut = (sizes == SAMPLE) | (len(own) == SAMPLE)
    return common >= (SIMILARITY - 1e-9 - MARGIN * cut) * either


def order_sketches(shingles: np.ndarray) -> list[int]:
    """The order MinHash sketches of a text, each hashed to 64 bits."""
    labelled, found = numbered(shingles), []
    k, rows = min(MINIMA, len(labelled)), max(1, AT_ONCE // len(labelled))
    for i in range(0, SKETCHES, rows):
        value = np.arange(i, min(i + rows, SKETCHES), dtype=np.uint64)
        mixed = (labelled ^ ((value + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))[:, None]) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(33)
        mixed *= np.uint64(0xC4CEB9FE1A85EC53)
        places = np.sort(np.argpartition(mixed, k - 1, axis=1)[:, :k], axis=1)
        for shingle in shingles[places].T:
            value = (value * np.uint64(0x100000001B3) ^ shingle) * np.uint64(0x9E3779B97F4A7C15)
        found += (value ^ np.uint64(2**63)).view(np.int64).tolist()
    return found


def shared_shingles(a: list[str], b: list[str]) -> float:
    """Shingles that both texts have in the same order, as a share of all their shingles.

    Zero if the share is below ``SIMILARITY``, which the band relies on.
    """
    size = min(SHINGLE, len(a), len(b))
    if not size:
        return float(a == b)
    total = len(a) + len(b) - 2 * (size - 1)
    least = SIMILARITY / (1 + SIMILARITY) * total  # shared shingles at that similarity
    if min(len(a), len(b)) - size + 1 < least:
        return 0.0
    sets = [Counter(zip(*(words[i:] for i in range(size)))) for words in (a, b)]
    if sum((sets[0] & sets[1]).values()) < least:  # in any order
        return 0.0
    runs = align(a, b, int(total - 2 * least) + 1)
    shared = sum(max(0, length - size + 1) for _, _, length in runs or ())
    return shared / (total - shared) if shared >= least else 0.0


def near_duplicate_links(texts: DataFrame) -> DataFrame:
    """Verified links ``a``, ``b``, ``similarity`` between the keys of different texts.

    ``texts`` has ``key`` and ``text``; rows with the same key have the same text.
    Texts with the same words are linked to one of them, which stands for all.  In
    every set of texts that agree on a sketch, each is compared with one of them,
    another for each sketch.  What this leaves in different groups is compared pair
    by pair, so links connect each group without listing all of its pairs.
    """
    store = Stored(texts.sparkSession, "near-copies")

    def sketch(batches):
        import pyarrow as pa
        from xxhash import xxh3_128_digest

        for batch in slices(batches, "text"):
            words = [words_of(t) for t in batch["text"].to_pylist()]
            some = [i for i, w in enumerate(words) if w]
            shingles = [shingle_hashes(words[i]) for i in some]
            yield pa.record_batch([batch["key"].take(pa.array(some, pa.int64())),
                                   pa.array([xxh3_128_digest(" ".join(words[i])) for i in some], pa.binary()),
                                   pa.array(map(order_sketches, shingles), pa.list_(pa.int64()))], ["key", "words", "sketches"])

    every = store.table(texts.mapInArrow(sketch, "key string, words binary, sketches array<long>"), "every")
    ones = store.table(every.groupBy("words").agg(F.min(F.struct("key", "sketches")).alias("one")).select("words", "one.*"), "ones")
    same = store.table(every.select(F.col("key").alias("a"), "words").distinct()
                       .join(ones.select("words", F.col("key").alias("b")), "words")
                       .where("a != b").select("a", "b", F.lit(1.0).alias("similarity")), "same")
    store.drop("every")

    sketches = ones.select("key", F.explode("sketches").alias("sketch"))
    turn = F.struct(F.xxhash64("sketch", "key").alias("turn"), "key")
    centres = store.table(sketches.groupBy("sketch").agg(F.min(turn)["key"].alias("b"), F.count(F.lit(1)).alias("n"))
                          .where("n > 1"), "centres")
    members = store.table(sketches.join(centres, "sketch"), "members")
    own = store.table(texts.groupBy("key").agg(F.first("text").alias("text"))
                      .join(members.select("key").distinct(), "key", "left_semi"), "own")
    pairs = store.table(members.where("key != b")
                        .select(F.greatest("key", "b").alias("a"), F.least("key", "b").alias("b")).distinct(), "pairs")
    links = store.table(verified(own, pairs), "links")

    groups = components(links).toDF("key", "root")
    rooted = store.table(members.where("n > 2").select("sketch", "key", "n").join(groups, "key", "left")
                         .withColumn("root", F.coalesce("root", "key")), "rooted")
    mixed = rooted.groupBy("sketch").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    apart = store.table(rooted.join(mixed.select("sketch"), "sketch"), "apart")
    store.drop("rooted", "members", "centres")
    rest = store.table(separate_pairs(apart, ones, own).join(pairs, ["a", "b"], "left_anti"), "rest")
    store.drop("apart", "ones", "pairs")
    found = store.table(same.union(links).union(verified(own, rest)), "found")
    store.drop("rest", "own", "links", "same")
    return found


def separate_pairs(members: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that agree on a sketch, have different roots, and have like shingles.

    ``members`` has ``sketch``, ``key``, ``root`` and ``n``, the texts with that
    sketch.  Large sets are cut into blocks, and each two blocks are a row of their
    own.  Two texts are compared only under the first sketch that they share.
    """
    def sampled(batches):
        import pyarrow as pa

        for batch in slices(batches, "text"):
            found = [sample(shingle_hashes(words_of(t))).tobytes() for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["key"], pa.array(found, pa.binary())], ["key", "sample"])

    def compare(batches):
        import pyarrow as pa

        for batch in batches:
            found: list[tuple[str, str]] = []
            for sketch, pair, rows in zip(batch["sketch"].to_pylist(), batch["pair"].to_pylist(), batch["rows"]):
                rows = rows.as_py()
                samples = [np.frombuffer(r["sample"], np.uint32) for r in rows]
                sketches = np.array([r["sketches"] for r in rows])
                roots = np.unique([r["root"] for r in rows], return_inverse=True)[1]
                own = np.array([r["own"] for r in rows])
                for i in range(len(rows) - 1):
                    rest = slice(i + 1, None)
                    first = np.argmax(sketches[rest] == sketches[i], axis=1)
                    here = (roots[rest] != roots[i]) & (sketches[i][first] == sketch)
                    if pair["i"] != pair["j"]:
                        here &= own[rest] != own[i]  # each block is compared with itself in a row of its own
                    others = (np.flatnonzero(here) + i + 1).tolist()
                    if others:
                        like = worth_aligning(samples[i], [samples[j] for j in others])
                        found += [(rows[i]["key"], rows[j]["key"]) for j, ok in zip(others, like) if ok]
            yield pa.record_batch([pa.array([f(p) for p in found], pa.string()) for f in (max, min)], ["a", "b"])

    needed = members.select("key").distinct()
    known = (texts.join(needed, "key", "left_semi").mapInArrow(sampled, "key string, sample binary")
             .join(sketches.select("key", "sketches"), "key"))
    blocks = F.ceil(F.col("n") / BLOCK)
    return (members.join(known, "key")
            .withColumn("own", F.pmod(F.xxhash64("key"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .groupBy("sketch", F.struct(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("pair"))
            .agg(F.collect_list(F.struct("key", "root", "own", "sketches", "sample")).alias("rows"))
            .mapInArrow(compare, "a string, b string").distinct())


def verified(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of keys whose texts are alike, with their ``similarity``.  ``texts`` has each key once."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def verify(batches):
        import pyarrow as pa

        for batch in slices(batches, "text_a"):
            scores = [shared_shingles(words_of(a), words_of(b))
                      for a, b in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist())]
            yield pa.record_batch([batch["a"], batch["b"], pa.array(scores, pa.float64())], ["a", "b", "similarity"])

    return both.mapInArrow(verify, "a string, b string, similarity double").where(F.col("similarity") >= SIMILARITY)


def near_duplicate_groups(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Put each document into the group of its exact and near copies.

    Texts are near copies if at least 0.8 of their five-word shingles, in order and
    regardless of case and white space, are shared.  Returns all columns of
    ``docs`` and ``text_key`` (a digest of the text), ``group_key`` (the smallest
    text key in the group) and ``n_links`` (verified links of this text to other
    texts); columns of these names are replaced.  Null and empty texts are copies
    of each other.
    """
    added = ("text_key", "group_key", "n_links")
    rows = docs.select(F.struct([docs[c] for c in docs.columns if c not in added]).alias("row"),
                       F.md5(F.coalesce(text_col, F.lit(""))).alias("text_key"), F.col(text_col).alias("text"))
    links = near_duplicate_links(rows.select(F.col("text_key").alias("key"), "text"))
    counts = links.select(F.explode(F.array("a", "b")).alias("text_key")).groupBy("text_key").agg(F.count(F.lit(1)).alias("n_links"))
    groups = components(links).toDF("text_key", "group_key").join(counts, "text_key")
    return (rows.drop("text").join(groups, "text_key", "left")
            .select("row.*", "text_key", F.coalesce("group_key", "text_key").alias("group_key"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group of exact and near copies: the one with the smallest id.

    Returns the columns of ``docs``, whatever their names.  Null ids are kept only if
    the group has no other.  All null and empty texts are one group; an empty table gives none.
    """
    groups = near_duplicate_groups(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    kept = (groups.groupBy("group_key").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("first"))
            .select(F.col("first.id").alias("first_id"), F.col("first.text_key").alias("first_key")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.md5(F.coalesce(text_col, F.lit(""))).alias("key"))
    return (rows.join(kept, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("key") == F.col("first_key")), "left_semi")
            .dropDuplicates(["id", "key"]).select("row.*"))

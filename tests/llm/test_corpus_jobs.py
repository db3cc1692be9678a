"""Corpus operators against plain Python on small texts; all texts and vectors are made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dealscope.llm import (alignment, near_duplicates, packing, passages, quality, repeats, search, sharding,
                           token_counts, token_files, word_table)
from dealscope.llm.components import components
from dealscope.llm.wordids import WordIds

RANDOM = random.Random(7)
VOCABULARY = ["".join(RANDOM.choice("abcdeéñ ß中".replace(" ", "")) for _ in range(RANDOM.randint(1, 9))) for _ in range(900)]
SCHEMA = "doc_id long, text string, n_tokens string, shard string, sequence_id string"  # names that results also use


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


PASSAGE, ARTICLE = prose(90), prose(300)
NEAR = ARTICLE.split()
NEAR[120] = "changed"
TEXTS = [ARTICLE, ARTICLE, " ".join(NEAR), f"{prose(60)} {PASSAGE} {prose(70)}", f"{prose(40)}\n{PASSAGE}\n{prose(50)}",
         prose(200), prose(9000), "", None, None, "   \n\t ", "It's <|endoftext|> 12 x y\x1c  z ", "ab" * 900,
         "word " * 300, "ΑΣ İstanbul é ​ don't"]
ROWS = [(i, t, "a", None, "b") for i, t in enumerate(TEXTS)] + [(None, prose(80), None, None, None)] * 2


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_row(result, *columns):
    return Counter(tuple(r[c] for c in columns) for r in result.collect())


def test_token_counts(docs, none):
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    expected = Counter((i, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False).ids), n > 512)
                       for i, t, *_ in ROWS)
    assert by_row(token_counts.token_counts(docs, path("byte_bpe_50k.json")),
                  "doc_id", "n_bytes", "n_tokens", "over_limit") == expected
    assert token_counts.token_counts(none, path("byte_bpe_50k.json")).count() == 0


def test_coding_through_the_word_table(docs, none):
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    expected = Counter()
    for i, t, *_ in ROWS:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        expected[i, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    coded = word_table.code_texts(docs, path("word_bpe_49k.json"))
    assert Counter((r.doc_id, bytes(r.ids), r.decoded) for r in coded.collect()) == expected
    assert word_table.code_texts(none, path("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_encode_as_by_the_tokenizer_alone(name):
    tokenizer, draw = Tokenizer.from_file(path(name)), random.Random(3)
    parts = ["The", "café", "É", "İ", "ß", "x", "'s", "'", "|", ",", "...", "7", "½", " ", "  ", "\n", "\u0301", "\u0338", "=",
             "\x1c", "\u00a0", "中", "<|", "<|endoftext|>", "<|ENDOFTEXT|>", "don't", "Σ", "K"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(4000)]
    found = WordIds(path(name)).encode([t.encode() for t in texts])
    expected = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, a, b in zip(texts, found, expected) if a != b] == []


def test_long_texts_are_sketched_in_parts(monkeypatch):
    shingles = np.random.default_rng(1).integers(0, 50, 400).astype(np.uint64)
    whole = [near_duplicates.order_sketches(shingles[:n]) for n in (1, 2, 400)]
    for most in (1, 1000):
        monkeypatch.setattr(near_duplicates, "AT_ONCE", most)
        assert [near_duplicates.order_sketches(shingles[:n]) for n in (1, 2, 400)] == whole
    assert len(set(whole[2])) == near_duplicates.SKETCHES


def test_known_words_are_not_asked_for_again(monkeypatch):
    encoder, asked = WordIds(path("word_bpe_49k.json")), []
    look_up = encoder.look_up
    monkeypatch.setattr(encoder, "look_up", lambda words: asked.append(sorted(words)) or look_up(words))
    first = encoder.encode([b"one two, one", b"", b" two,\n"])
    assert encoder.encode([b"two, three", b"one two, one", b"x" * 100]) == [
        first[2] + look_up([b"three"])[0], first[0], look_up([b"x" * 100])[0]]
    encoder.encode([b"three one", b"x" * 100])  # very long words are not remembered
    assert [[w for w in words if w] for words in asked] == [[b"one", b"two,"], [b"three", b"x" * 100], [b"x" * 100]]
    assert first[1] == b"" and encoder.encode([]) == [] and encoder.encode([b""]) == [b""]


def test_blocks_round_trip():
    for size in (1, 5, 1024, 3000):
        for high in (1, 2, 50_000, 2**32):
            ids = np.random.default_rng(size).integers(0, high, size).astype("<u4")
            ids[::97] = 2**32 - 1
            assert (token_files.unpack_ids(token_files.pack_ids(ids)) == ids).all()
            assert (token_files.unpack_ids(token_files.pack_ids(ids), size // 2, size) == ids[size // 2:]).all()
    assert len(token_files.unpack_ids(token_files.pack_ids(np.array([], "<u4")))) == 0


def test_token_files_and_packing(spark, docs, none):
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    ids = {(i, t): np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t, *_ in ROWS}
    folder = f"{tempfile.mkdtemp()}/{uuid.uuid4().hex}"
    token_files.write_token_files(docs, folder, path("word_bpe_49k.json"))
    read = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, bytes(r.ids)) for r in read) == Counter((i, ids[i, t]) for i, t, *_ in ROWS)
    assert [r.start for r in read] == [0, *np.cumsum([r.n_tokens for r in read])[:-1]]
    assert [r.doc_id for r in read] == sorted((r.doc_id for r in read), key=lambda i: -1 if i is None else i)

    packed = packing.pack(packing.token_pieces(docs, path("word_bpe_49k.json"), 256), 2, 256)
    sequences = packing.training_sequences(packed).collect()
    assert all(sum(s.lengths) == s.n_tokens == len(s.ids) // 4 <= 256 for s in sequences)
    assert sum(s.n_tokens for s in sequences) == sum(len(ids[i, t]) // 4 for i, t, *_ in ROWS)
    long = sorted((r for r in packed.where("doc_id = 6").collect()), key=lambda r: r.start)
    assert b"".join(bytes(r.ids) for r in long) == ids[6, TEXTS[6]]
    assert packing.pack(packing.token_pieces(none, path("word_bpe_49k.json")), 1).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    lengths = np.array(sorted(np.random.default_rng(3).integers(1, 65, 500), reverse=True))
    sequence, offset = packing.best_fit_decreasing(lengths, 64)
    room: list[int] = []
    for length, s, o in zip(lengths, sequence, offset):
        fits = [r for r in room if r >= length]
        if not fits:
            room.append(64)
        assert room[s] == min(fits or [64]) and o == 64 - room[s]
        room[s] -= length


def test_quality_rules(docs, none):
    result = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if i != 6 else set()
        r = result[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert [result[i].kept for i in (0, 5, 6, 7, 8, 12, 13)] == [True, True, True, False, False, False, False]
    assert quality.keep_good(docs).count() == 9 and quality.keep_good(none).count() == 0


def test_repeated_spans_match_every_string_counted(monkeypatch):
    monkeypatch.setattr(repeats, "LENGTH", 7)
    for _ in range(60):
        base = [bytes(RANDOM.choice(b"ab") for _ in range(RANDOM.randint(1, 60))) for _ in range(3)]
        parts = [RANDOM.choice(base)[RANDOM.randint(0, 9):] + RANDOM.choice(base) for _ in range(5)] + [b"a" * 30]
        assert repeats.repeated_spans(parts) == covered(parts, 7)


def covered(parts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """By counting every string of ``length`` bytes."""
    counts = Counter(p[i:i + length] for p in parts for i in range(len(p) - length + 1))
    found = []
    for p in parts:
        mask = bytearray(len(p))
        for i in range(len(p) - length + 1):
            if counts[p[i:i + length]] > 1:
                mask[i:i + length] = b"x" * length
        found.append([m.span() for m in re.finditer(b"x+", bytes(mask))])
    return found


def test_remove_repeats(docs, none):
    texts = [(t or "").encode() for _, t, *_ in ROWS]
    expected = Counter()
    for (i, *_), text, spans in zip(ROWS, texts, covered(texts, 400)):
        ends = [0, *(e for _, e in spans)]
        kept = b"".join(text[a:b] for a, b in zip(ends, [*(s for s, _ in spans), len(text)]))
        expected[i, len(text), len(spans), hashlib.md5(kept).hexdigest()] += 1
    left = repeats.remove_repeats(docs).withColumn("digest", F.md5("kept"))
    assert by_row(left, "doc_id", "n_bytes", "n_spans", "digest") == expected
    assert repeats.remove_repeats(none).count() == 0


def test_near_duplicates(docs, none):
    groups = near_duplicates.near_duplicate_groups(docs)
    keys = {r.doc_id: r.group_key for r in groups.collect()}
    assert keys[0] == keys[1] == keys[2] and keys[7] == keys[8] == keys[9]
    assert len(set(keys.values())) == len(keys) - 4
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 0, 3, 4, 5, 6, 7, 10, 11, 12, 13, 14} and kept.count() == 12
    assert near_duplicates.drop_near_duplicates(none).count() == 0


def test_near_duplicates_keep_columns_of_any_name(spark):
    rows = [(1, ARTICLE, "a", "b", 1, "c"), (2, " ".join(NEAR), "d", "e", 2, "f"), (3, None, "g", None, None, "h")]
    docs = spark.createDataFrame(rows, "id long, body string, _text_key string, _root string, _links int, key string")
    assert sorted(map(tuple, near_duplicates.drop_near_duplicates(docs, "id", "body").collect())) == [rows[0], rows[2]]
    groups = near_duplicates.near_duplicate_groups(docs, "body")
    assert sorted(tuple(r)[:6] for r in groups.collect()) == rows and groups.columns[6:] == ["text_key", "group_key", "n_links"]


def test_near_duplicates_within_a_family_of_similar_texts(spark):
    template, rows = prose(400).split(), []
    for i in range(60):  # three texts each that are alike, and less so to all others
        text = list(template)
        for place in RANDOM.sample(range(400), 8):
            text[place] = f"own{i}x{place}"
        twin = list(text)
        twin[RANDOM.randrange(400)] = "changed"
        rows += [(3 * i, " ".join(text)), (3 * i + 1, " ".join(twin)), (3 * i + 2, "\n ".join(text).replace("a", "A"))]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    keys = {r.doc_id: r.group_key for r in groups.collect()}
    assert all(keys[3 * i] == keys[3 * i + 1] == keys[3 * i + 2] for i in range(60))
    assert len(set(keys.values())) > 40


def test_near_duplicate_groups_equal_those_of_all_pairs(spark):
    """One template with more or less of it rewritten, so that similarities lie on both sides of the threshold."""
    template, texts = prose(150).split(), []
    for i in range(260):
        text = list(template)
        for place in RANDOM.sample(range(150), RANDOM.randint(0, 9)):
            text[place] = f"own{i}x{place}"
        texts.append(" ".join(text))
    links = [(f"{a:03}", f"{b:03}") for a in range(260) for b in range(a)
             if near_duplicates.shared_shingles(texts[a].split(), texts[b].split())]
    expected = {r.node: r.root for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {f"{r.doc_id:03}": r.group_key for r in groups.collect()}
    assert 1 < len(set(found.values())) < 260
    together = sum(found[a] == found[b] for a, b in links)
    assert together >= 0.99 * len(links)
    alone = [key for key in found if key not in expected]
    assert alone and all(list(found.values()).count(found[key]) == 1 for key in alone)


@pytest.mark.parametrize("size", [1, 30, 500, 4000])
def test_samples_keep_every_pair_that_is_alike(size):
    values = np.random.default_rng(size)
    own = values.integers(0, 2**63, size).astype(np.uint64)
    others, similar = [], []
    for _ in range(300):
        other, changed = own.copy(), values.integers(0, size // 3 + 2)
        other[:changed] = values.integers(0, 2**63, len(other[:changed])).astype(np.uint64)
        shared = len(np.intersect1d(own, other))
        others.append(near_duplicates.sample(other))
        similar.append(shared / (2 * size - shared))
    kept, similar = near_duplicates.worth_aligning(near_duplicates.sample(own), others), np.array(similar)
    assert kept[similar >= 0.8].all() and not kept[similar < 0.65].any()
    if size <= near_duplicates.SAMPLE:
        assert (kept == (similar >= 0.8)).all()


def test_components(spark):
    chain = [(f"{i:03}", f"{i + 1:03}") for i in range(40)] + [("900", "901"), ("901", "900")]
    assert {r.node: r.root for r in components(spark.createDataFrame(chain, "a string, b string")).collect()} == \
        {f"{i:03}": "000" for i in range(41)} | {"900": "900", "901": "900"}


def test_shared_passages(docs, none):
    found = [r for r in passages.shared_passages(docs).collect()]
    pair = next(r for r in found if {r.doc_id, r.other_id} == {3, 4})
    words = {i: TEXTS[i].lower().split() for i in (3, 4)}
    assert words[pair.doc_id][pair.start:pair.end] == PASSAGE.split() == words[pair.other_id][pair.other_start:pair.other_end]
    assert {i for r in found for i in (r.doc_id, r.other_id)} <= {0, 1, 2, 3, 4, None}
    left = {r.doc_id: r.text for r in passages.drop_shared_passages(docs).collect()}
    assert sum(PASSAGE in " ".join(left[i].split()) for i in (3, 4)) == 1
    assert left[5] == TEXTS[5] and left[8] is None and left[7] == ""
    assert passages.shared_passages(none).count() == 0


@pytest.mark.parametrize("gap", [60, 150, 400])
def test_two_texts_can_share_several_passages(gap):
    first, second = prose(60).split(), prose(70).split()
    a, b = (prose(20).split() + first + prose(gap).split() + second + prose(9).split() for _ in range(2))
    found = sorted(passages.matched_passages(a, b))
    assert [a[s:e] for s, e, *_ in found] == [first, second] == [b[s:e] for _, _, s, e, _ in found]


@pytest.mark.parametrize("changed, found", [(11, 0.9), (6, 0.97), (3, 1)])
def test_edited_passages_are_found(spark, changed, found):
    rows = []
    for i in range(100):
        passage = prose(60).split()
        edited = list(passage)
        for place in RANDOM.sample(range(5, 55), changed):
            edited[place] = f"changed{place}"
        rows += [(2 * i, " ".join([prose(80), *passage, prose(40)])), (2 * i + 1, " ".join([prose(30), *edited, prose(90)]))]
    pairs = {r.doc_id // 2 for r in passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
             if r.doc_id // 2 == r.other_id // 2}
    assert len(pairs) >= 100 * found


def test_a_stretch_is_cut_once_for_all_its_chains(spark):
    texts = spark.createDataFrame([(1, PASSAGE), (2, ARTICLE)], "key long, text string")
    wanted = spark.createDataFrame([(1, 3, 40)] * 500 + [(2, 100, 120), (2, 100, 130)], "key long, first long, last long")
    found = {(r.key, r["first"], r["last"]): r for r in passages.words_around(texts, wanted).collect()}
    assert passages.words_around(texts, wanted).count() == len(found) == 3
    cut = found[2, 100, 120]
    assert ARTICLE.lower().split()[cut.start:].index(cut.words.split()[0]) == 0 and cut.start == 100 - passages.MARGIN


def test_long_parts_align_as_short_ones(monkeypatch):
    for _ in range(50):
        a, b = (np.array([RANDOM.randint(0, 3) for _ in range(RANDOM.randint(0, 30))], np.int64) for _ in range(2))
        monkeypatch.setattr(alignment, "SHORT", 0)
        runs = alignment.align_all(a, b)
        assert all((a[i:i + n] == b[j:j + n]).all() for i, j, n in runs)
        assert sum(n for *_, n in runs) == sum(n for *_, n in alignment.align(a.tolist(), b.tolist(), 60))


def test_alignment_finds_the_fewest_edits():
    for _ in range(200):
        a, b = ([RANDOM.choice("abc") for _ in range(RANDOM.randint(0, 12))] for _ in range(2))
        runs = alignment.align(a, b, 30)
        common = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                common[i + 1, j + 1] = common[i, j] + 1 if x == y else max(common[i, j + 1], common[i + 1, j])
        assert sum(n for *_, n in runs) == common[-1, -1]
        assert all(a[i:i + n] == b[j:j + n] for i, j, n in runs)


def test_nearest_vectors(spark):
    values = np.random.default_rng(5).normal(size=(300, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(300, None), (350, [None] * 8), (400, [float("nan")] * 8), (None, [1.0] * 8)]
    result = search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    whole = np.floor(values.astype("f4").astype(float) * 256).astype(int)
    expected = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(order)]
    assert sorted(map(tuple, result.collect())) == expected
    assert search.nearest(spark.createDataFrame(rows[300:303], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_shards(spark, docs, none):
    rows = spark.createDataFrame([(i, "x" * (i * 37 % 90), None) for i in range(3000)], "doc_id long, text string, slot string")
    placed = sharding.shard(rows, 7).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * 98
    assert all(sorted(own) == list(range(len(own))) for _, own in placed.groupby("shard")["slot"])
    assert placed.sort_values("doc_id")["shard"].is_monotonic_increasing
    assert sharding.shard(docs, 3).count() == len(ROWS) and sharding.shard(none, 3).count() == 0


def test_shared_passages_are_cut_whatever_the_columns_are_called(spark):
    rows = [(i, f"{prose(60)} {PASSAGE} {prose(40)}", "x", 1, None) for i in range(3)] + [(9, None, "y", 2, "z"), (10, "", "y", 2, "z")]
    docs = spark.createDataFrame(rows, "key long, text string, _key string, spans int, row string")
    left = {r["key"]: r for r in passages.drop_shared_passages(docs).collect()}
    assert sum(PASSAGE in (r["text"] or "") for r in left.values()) == 1
    assert [left[i][2:] for i in (0, 9)] == [("x", 1, None), ("y", 2, "z")] and left[9].text is None and left[10].text == ""
    assert passages.drop_shared_passages(docs.limit(0)).count() == 0

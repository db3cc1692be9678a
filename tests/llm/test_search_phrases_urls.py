"""Ranked search, collocations and the URL filter against plain Python; all texts and addresses are made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealscope.llm import phrases, ranking, url_filter
from dealscope.llm.storage import Stored

RANDOM = random.Random(11)
WORDS = ["the", "of", "Alpha", "beta", "gamma", "naïve", "x1", "straße", "zeta", "eta", "theta", "iota", "中文", "kappa\x1cmu"]
ENDS = [" "] * 12 + [", ", ". ", "\n", "\t", " ;", "\r\n", "\x85"]
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def prose(n: int) -> str:
    return "".join(RANDOM.choices(WORDS, range(len(WORDS), 0, -1))[0] + RANDOM.choice(ENDS) for _ in range(n))


def small(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


DOCS = [(i, prose(RANDOM.choice([1, 3, 20, 200])), RANDOM.choice(["en", "en", "de", None]), "x") for i in range(150)]
DOCS += [(200 + i, DOCS[7][1], "en", None) for i in range(12)] + [(300, None, "en", None), (301, "", None, None), (302, " .\n\t", "fr", "")]
SCHEMA = "doc_id long, text string, lang string, score string"  # results have a column score, too


def ranked(docs, items, k):
    terms = {d: TERM.findall(small(text)) for d, text, *_ in docs}
    held = {d: own for d, own in terms.items() if own}
    n_docs, n_terms = len(held), sum(map(len, held.values()))
    found = Counter(t for own in held.values() for t in set(own))
    rows = []
    for item, text in items:
        scores = defaultdict(int)
        for term in TERM.findall(small(text)):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found[term] + 1)))
            for d, own in held.items():
                if tf := own.count(term):
                    m = 100 - 75 + 75 * len(own) * n_docs // n_terms
                    scores[d] += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        rows += [(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    return rows


@pytest.mark.parametrize("queries_at_once", [1, 1 << 20])
def test_ranked_search(spark, monkeypatch, queries_at_once):
    monkeypatch.setattr(ranking, "QUERY_BYTES", queries_at_once)
    items = [("a", prose(6)), ("b", "the the of"), ("c", "unknown"), ("d", None), ("e", "中文 zeta ETA " + prose(30)), (None, "iota")]
    docs = spark.createDataFrame(DOCS, SCHEMA).repartition(5)
    found = ranking.rank_documents(docs, spark.createDataFrame(items, "item_id string, text string"), 4)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked(DOCS, items, 4), key=str)
    assert ranking.rank_documents(docs.limit(0), spark.createDataFrame(items, "item_id string, text string")).count() == 0
    assert ranking.rank_documents(docs, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_no_document_is_lost_when_new_ones_stop_to_gather():
    for _ in range(300):
        n_docs, k = RANDOM.randint(1, 60), RANDOM.randint(1, 6)
        postings = {}
        for term in range(RANDOM.randint(1, 8)):
            places = np.array(sorted(RANDOM.sample(range(n_docs), RANDOM.randint(1, n_docs))))
            values = np.array([RANDOM.randint(1, 100 // (term + 1)) for _ in places])
            postings[term] = places, values, int(values.max())
        query = [(term, RANDOM.randint(1, 2)) for term in sorted(postings, key=lambda t: len(postings[t][0]))] + [(99, 1)]
        scores = np.zeros(n_docs, np.int64)
        for term, times in query[:-1]:
            scores[postings[term][0]] += postings[term][1] * times
        places, got = ranking.best_in_block(query, postings, n_docs, k)
        bar = sorted(scores, reverse=True)[min(k, n_docs) - 1]
        assert dict(zip(places.tolist(), got.tolist())) == {d: s for d, s in enumerate(scores.tolist()) if s > 0 and (s >= bar or n_docs < k)}


def mined(docs, least, top):
    count, words = Counter(), Counter()
    for _, text, lang, *_ in docs:
        for piece in re.split("[.,;:!?\n-\r]", small(text)):
            own = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(own)
            count.update((lang or "und", *own[i:i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    frequent = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    rows = defaultdict(list)
    for (lang, *phrase), a in frequent.items():
        around = [p for p in frequent if p[0] == lang and len(p) > len(phrase) + 1 and 100 * frequent[p] >= 80 * a
                  and any(list(p[i:i + len(phrase)]) == phrase for i in range(1, len(p)))]
        cuts = [(2_000_000 * a // (count[lang, *phrase[:k]] + count[lang, *phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        if not around:
            text = " ".join(phrase)
            rows[lang].append((-score, -a, text.encode(), text, a, count[lang, *phrase[:k]], count[lang, *phrase[k:]], words[lang], score))
    return sorted((lang, rank, *row[3:]) for lang, own in rows.items() for rank, row in enumerate(sorted(own)[:top], 1))


@pytest.mark.parametrize("block", [100, 16 << 20])
def test_collocations(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    chorus = [(400 + i, "Now and then, kappa zeta iota eta theta", "en", None) for i in range(15)]
    docs = spark.createDataFrame(DOCS + chorus, SCHEMA).repartition(3)
    expected = mined(DOCS + chorus, 12, 40)
    assert len(expected) > 60 and sorted(map(tuple, phrases.collocations(docs, 12, 40).collect())) == expected
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_blocks_of_text_are_stored_apart(spark, monkeypatch):
    """However many blocks a task has, it writes and reads one at a time."""
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2000)
    counts = {}
    table = Stored.table

    def counted(self, df, name, **options):
        made = table(self, df, name, **options)
        if name.startswith("relation"):
            counts[name] = made.count(), made.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        return made

    monkeypatch.setattr(Stored, "table", counted)
    phrases.collocations(spark.createDataFrame(DOCS, SCHEMA).coalesce(1), 12, 40)
    assert len(counts) == phrases.LONGEST
    assert all(rows > 3 and most == 1 for rows, most in counts.values())


def test_scores_of_phrases_are_exact(spark):
    most = 2 ** 62
    row = spark.range(1).select(phrases.cohesion(F.lit(most - 1), F.lit(most), F.lit(most)).alias("score")).first()
    assert row.score == 2_000_000 * (most - 1) // (2 * most)


def test_addresses_are_taken_apart(spark):
    cases = {"http://WWW.Example.com/en/A?x#y": ("www.example.com", "/en/A"), "https://a.net?x=/b": ("a.net", ""), "b://c#/d": ("c", ""),
             "x://y/z://q": ("y", "/z://q"), "no address": ("", ""), "": ("", ""), None: ("", ""), "É://É.com/\n?": ("É.com", "/\n"),
             "http://h/" + "p" * 100_000: ("h", "/" + "p" * 100_000)}
    rows = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r[0]: (r[1], r[2]) for r in rows.select("url", *url_filter.url_parts("url")).collect()} == cases


def test_the_longest_rule_decides(spark):
    allow, block = ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/"]
    urls = {"http://a.com/": "com/", "http://a.com": None, "http://telecom/": None, "http://example.com/en/1": "example.com/en/",
            "http://m.example.com/en/1": "example.com/en/", "http://m.www.example.com/en/1": "www.example.com/en/",
            "http://myexample.com/en/1": "com/", "http://a.net/es": None, "http://a.net/es/": "net/es/", None: None}
    pages = spark.createDataFrame([(u, u, "x") for u in urls], "page_id string, url string, host string")
    found = url_filter.filter_urls(pages, allow, block).collect()
    assert {r.page_id: r.rule for r in found} == urls
    assert all((r.verdict == "allow") == (r.rule in allow) for r in found if r.rule)
    assert {r.verdict for r in url_filter.filter_urls(pages, allow, []).collect()} == {"allow"}
    assert url_filter.filter_urls(pages.limit(0), allow, block).count() == 0


def test_addresses_without_a_rule_are_judged_by_their_likeness(spark):
    def address(kind: str, top: str) -> str:
        names = {"good": ["library", "museum", "archive", "school"], "bad": ["casino", "jackpot", "cheap-pills", "free-bonus"]}[kind]
        return f"http://{RANDOM.choice(names)}{RANDOM.randint(1, 99)}.{top}/{RANDOM.choice(names)}/{RANDOM.randint(1, 999)}"

    rows = [(f"{kind}{i}", address(kind, top)) for kind, ruled in (("good", "org"), ("bad", "biz")) for top in (ruled, "info")
            for i in range(400)] + [("null", None), ("long", "http://casino" * 9000)]
    found = url_filter.filter_urls(spark.createDataFrame(rows, "page_id string, url string"), ["org/"], ["biz/"]).collect()
    judged = [(r.page_id[:3], r.verdict) for r in found if r.rule is None and r.page_id[-1].isdigit()]
    right = sum((name == "goo") == (verdict == "allow") for name, verdict in judged)
    assert len(found) == len(rows) and len(judged) == 800 and right >= 760

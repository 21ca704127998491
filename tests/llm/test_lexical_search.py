"""The search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np

from strata.llm import lexical_search as search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    counted = [(i, Counter(words(text))) for i, text in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    out = []
    for item, text in items:
        scores = []
        for doc, own in counted:
            size = 100 - 50 + 50 * sum(own.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10 ** 9 * own[w] // (1000 * own[w] + 20 * size))
                        for w in set(words(text)) if own[w])
            scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out, key=str)


def test_results_match_scoring_every_pair(spark, docs, monkeypatch):
    monkeypatch.setattr(search, "CELLS", 2_000)
    monkeypatch.setattr(search, "FIRST_SHARE", 3)
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    items = [(i, (rows[i * 3][1] or "")[:120 + i]) for i in range(12)] + [(50, None), (51, "..."), (52, "unheard"), (53, "BADO-kemié 12 É"), (53, "tulo")]
    asked = spark.createDataFrame([(*i, "own") for i in items], "item_id long, text string, doc_id string")
    for at_once in (512, 5):
        monkeypatch.setattr(search, "ITEMS_AT_ONCE", at_once)
        got = search.best_documents(docs, asked, 7)
        assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, items, 7)


def test_passed_over_batches_hold_no_result():
    draw = np.random.default_rng(4)
    kinds = np.repeat(np.eye(4), 10, axis=1)
    items, docs = ((draw.random((n, 40)) * 9).astype(int) * kinds[draw.integers(0, 4, n)] for n in (30, 500))
    scores = items @ docs.T
    floor = np.sort(scores, axis=1)[:, -5]
    met = np.zeros(scores.shape, bool)
    for asked, held in search.pairs_to_score(search.tree(items, 4), search.tree(docs, 8), floor):
        met[np.ix_(asked, held)] = True
    assert met[scores >= floor[:, None]].all() and met.mean() < 0.5


def test_empty_tables(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "bado")], "item_id long, text string")
    assert search.best_documents(no_docs, items).count() == 0 == search.best_documents(docs, items.limit(0)).count()


def test_long_texts_are_counted_whole(spark):
    draw = random.Random(2)
    rows = [(1, "one " * 400_000 + "two"), (2, " ".join(draw.choices(["three", "four"], k=20)))]
    items = [(1, "two three")]
    got = search.best_documents(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, items, 50)

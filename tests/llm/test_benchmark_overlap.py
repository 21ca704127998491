import re

from strata.llm import benchmark_overlap
from strata.llm.benchmark_overlap import benchmark_hits, without_benchmark_passages

ITEMS = "item_id long, text string, hits string"


def plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        item_words = plain_words(passage)
        size = min(10, len(item_words))
        for i in range(len(item_words) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == item_words[i:i + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_hits_match_direct_search(spark, docs, no_docs, monkeypatch):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    items = [(1, " ".join(texts[0].split()[5:18])), (20, texts[3].upper()), (3, "Bado"), (4, None), (5, "?!"),
             (6, " ".join(texts[0].split()[10:30])), (6, " ".join(texts[0].split()[10:30])), (7, "é" * 5000 + "\U0001f389")]
    table = spark.createDataFrame([(*i, "own") for i in items], ITEMS)
    expected = sorted((str(r["doc_id"]), *plain_hits(r["text"], items)) for r in docs.collect())
    for at_once in (benchmark_overlap.NGRAMS_AT_ONCE, 20):  # one scan, and several
        monkeypatch.setattr(benchmark_overlap, "NGRAMS_AT_ONCE", at_once)
        got = benchmark_hits(docs, table).collect()
        assert sorted((str(r["doc_id"]), r["n_words"], sum(h["end"] - h["start"] for h in r["hits"]), r["item_ids"])
                      for r in got) == expected
        clean = without_benchmark_passages(docs, table)
        assert clean.columns == docs.columns
        assert sorted(str(r["doc_id"]) for r in clean.collect()) == [e[0] for e in expected if not e[2]]
    assert benchmark_hits(no_docs, table).count() == 0
    assert benchmark_hits(docs, table.limit(0)).where("size(hits) > 0").count() == 0

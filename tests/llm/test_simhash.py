import random

import numpy as np
import xxhash

from strata.llm.graph import component_labels
from strata.llm.simhash import fingerprint_groups, near_duplicate_groups, one_per_group, signature_masks, text_fingerprint
from strata.llm.tables import stored


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for white in "\t\n\v\f\r":
        words = words.replace(white, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_groups_match_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    bits = [plain_fingerprint(r["text"]) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 4]
    label = components(links, range(len(rows)))
    smallest = {}
    for i, row in enumerate(rows):
        if row["doc_id"] is not None:
            smallest[label[i]] = min(row["doc_id"], smallest.get(label[i], row["doc_id"]))
    expected = sorted(((r["doc_id"], bits[i], smallest.get(label[i])) for i, r in enumerate(rows)), key=str)
    got = sorted(((r["doc_id"], r["bits"] % (1 << 64), r["component_id"]) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == expected


def groups_of(spark, values):
    """Groups of unsigned fingerprints, as the operator finds them and as all pairs give them."""
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    made = spark.createDataFrame([(v, 1 + i % 3) for i, v in enumerate(signed)], "bits long, copies long")
    got = dict(fingerprint_groups(made.repartition(3), 4).collect())
    bits = np.array(values, np.uint64)
    label = np.arange(len(bits))
    while True:
        before = label.copy()
        for i in range(len(bits)):
            near = np.bitwise_count(bits ^ bits[i]) <= 4
            label[near] = label[near].min()
        if (before == label).all():
            break
    return [got[v] for v in signed], label.tolist()


def same_partition(a, b):
    return len(set(a)) == len(set(b)) == len(set(zip(a, b)))


def test_every_close_pair_is_linked(spark):
    base = 0x0123456789ABCDEF
    for flip in (1, 1 << 63, 0b1111, 0b11111, 1 << 5 | 1 << 30 | 1 << 60, 1 << 5 | 1 << 30 | 1 << 60 | 1 << 25, 1 << 5 | 1 << 30 | 1 << 60 | 3 << 25):
        found, _ = groups_of(spark, [base, base ^ flip])
        assert (found[0] == found[1]) == (flip.bit_count() <= 4)


def test_linked_fingerprints_agree_on_a_signature():
    draw = random.Random(5)
    for max_bits in range(10):
        masks = signature_masks(max_bits)
        for _ in range(500):
            flips = sum(1 << b for b in draw.sample(range(64), max_bits))
            assert any(not flips & mask for mask in masks)
    assert len(signature_masks(4)) == 47


def test_signatures_are_shuffled_once(spark, monkeypatch):
    plans = []

    def run_first(df, job):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, job)

    monkeypatch.setattr("strata.llm.simhash.stored", run_first)
    fingerprint_groups(spark.range(1000).selectExpr("xxhash64(id) bits", "1L copies"), 4).collect()
    assert "ReusedExchange" in plans[0]


def test_large_groups_match_all_pairs_with_few_edges(spark, monkeypatch):
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(300)}
    for spread, count in ((3, 1500), (8, 1500), (14, 200)):  # a ball, a loose cloud, and mostly strangers
        centre = draw.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, spread))) for _ in range(count)}
    edges = []
    monkeypatch.setattr("strata.llm.simhash.component_labels", lambda e, job: (edges.append(e.count()), component_labels(e, job))[1])
    found, expected = groups_of(spark, sorted(values))
    assert same_partition(found, expected)
    assert edges[0] <= 2 * len(values) and edges[1] <= len(values)


def test_chains_and_stars_become_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)]
    got = dict(component_labels(spark.createDataFrame(edges, "a long, b long"), "test").collect())
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)}


def test_one_row_of_each_group_stays(docs, no_docs):
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert {0, 1, 100, None} <= set(ids) and not {101, 102, 105} & set(ids)
    assert near_duplicate_groups(no_docs).count() == 0 == one_per_group(no_docs).count()
    assert text_fingerprint(None, 4) == text_fingerprint(" \n", 4) == 0


def test_rows_that_share_an_id_are_told_apart(spark):
    """Made-up rows: ids used twice, rows repeated, and copies without an id."""
    texts = {name: " ".join(f"{name}{i}" for i in range(40)) for name in "abcde"}
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "c"), (3, "c"), (3, "c"), (None, "d"), (None, "d"), (None, "e"), (4, "e")]
    made = spark.createDataFrame([(i, texts[name], name) for i, name in rows], "doc_id long, text string, name string")
    kept = sorted((r["name"], r["doc_id"]) for r in one_per_group(made.repartition(4)).collect())
    assert kept == [("a", 1), ("b", 2), ("c", 3), ("d", None), ("e", None)]

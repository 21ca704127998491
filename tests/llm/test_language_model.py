"""The language model against plain counts, a direct normalisation and held-out texts."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from strata.llm import language_model as lm


def plain_scores(rows):
    """n_tokens, n_known, base_score of each (text, held_out) by a dictionary of counts."""
    def tokens(text):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for white in "\t\n\v\f\r":
            lowered = lowered.replace(white, " ")
        return [w for w in lowered.split(" ") if w] + [None]

    counts = Counter(t for text, held in rows if not held for t in tokens(text))
    total = sum(counts.values())
    for text, _ in rows:
        own = tokens(text)
        yield (len(own), sum(counts[t] > 0 for t in own),
               sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own), total)


def check(rows, got):
    got = sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 6), r["train_tokens"]) for r in got)
    assert got == sorted((n, known, round(base, 6), total) for n, known, base, total in plain_scores(rows))


def test_counts_match_with_and_without_joined_words(docs, monkeypatch):
    rows = [(r["text"], r["held"]) for r in docs.select("text", (F.coalesce(F.col("doc_id") % 5, F.lit(0)) == 1).alias("held")).collect()]
    for head, kept in ((1 << 16, 500_000), (20, 50), (0, 50)):
        monkeypatch.setattr(lm, "HEAD", head)
        monkeypatch.setattr(lm, "WORDS_KEPT", kept)
        got = lm.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
        check(rows, got)
        assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in got)


def test_probabilities_add_up_to_one():
    prior = np.random.default_rng(2).dirichlet(np.ones(30))
    model = lm.LogBilinear.fresh(prior)
    model.learn(np.random.default_rng(3).integers(0, 30 ** 3, 5000))
    tables = lm.Probabilities(model)
    every = np.arange(30)
    for before, last in ((0, 1), (7, 7), (29, 3)):
        p = model.params
        direct = (p["seen"][last] @ p["last"] + p["seen"][before] @ p["before"]) @ p["next"].T + p["bias"]
        got = tables.of(np.full(30, before), np.full(30, last), every)
        assert np.allclose(got, (direct - np.log(np.exp(direct).sum())) / np.log(10), atol=1e-4)
        assert abs((10 ** got).sum() - 1) < 1e-4


def test_the_model_beats_counts_on_held_out_texts(spark):
    draw = random.Random(1)
    tongues = [[a + b for a in "bdgklm" for b in own] for own in ("aei", "ouy", "xzq")]
    rows = [(i, " ".join(draw.choices(tongues[i % 3], k=80))) for i in range(1500)]
    made = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    got = lm.score_texts(made, F.col("doc_id") % 5 == 1).where("held_out").agg(F.avg("score"), F.avg("base_score")).first()
    assert got[0] > got[1] + 15  # of 81 tokens; knowing the language is worth 0.48 each


def test_no_training_rows_long_texts_and_empty_tables(spark, no_docs):
    made = spark.createDataFrame([(1, "a b"), (None, None), (2, "ab " * 900_000)], "doc_id long, text string")
    got = lm.score_texts(made, F.lit(True)).collect()
    assert sorted(r["n_tokens"] for r in got) == [1, 3, 900_001]
    assert all(r["train_tokens"] == r["n_known"] == 0 and math.isfinite(r["score"]) for r in got)
    assert lm.score_texts(no_docs, F.col("doc_id") % 5 == 1).count() == 0

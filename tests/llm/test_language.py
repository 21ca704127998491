import os
import random

from pyspark.sql import functions as F

from strata.llm.language import CrossParser, document_languages, in_known_language, learn_from, predict_language, suffix_automaton


def test_automaton_holds_exactly_the_substrings():
    text = [3, 4, 3, 5, 3, 4, 4]
    moves = suffix_automaton(text)

    def accepts(part):
        state = 0
        for s in part:
            if s not in moves[state]:
                return False
            state = moves[state][s]
        return True

    assert all(accepts(text[i:j]) for i in range(7) for j in range(i, 8))
    assert not accepts([5, 4]) and not accepts([4, 4, 4])


def test_phrases_are_longest_matches():
    parser = CrossParser({"x": ["abcabd"], "y": ["zzzz"]})
    # against abcabd: "abca", "abd", "cab"; against zzzz every letter ends a phrase
    assert parser.phrases(["abcaabdcab"]).tolist() == [[3, 11]]


def test_every_letter_of_the_samples_counts():
    """Texts of made-up words in scripts of many letters, one of them above U+FFFF."""
    draw = random.Random(3)
    starts = {"han": 0x4E00, "hangul": 0xAC00, "rare han": 0x20000}
    words = {name: ["".join(map(chr, range(at + 3 * i, at + 3 * i + 3))) for i in range(100)] for name, at in starts.items()}

    def text(name, n):
        return "".join(draw.choice(words[name]) for _ in range(n))

    parser = CrossParser({name: [text(name, 150) for _ in range(n)] for name, n in (("han", 4), ("hangul", 12), ("rare han", 8))})
    for name in starts:
        assert {lang for lang, _ in parser.classify([text(name, 30) for _ in range(20)])} == {name}


def test_lettered_texts_stay_without_a_labelled_sample(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    for source in (unlabelled, docs.withColumn("lang", F.lit("und"))):
        kept = in_known_language(source, learn_from(source))
        assert kept.count() == docs.count() - 4 and kept.where("doc_id between 100 and 103").count() == 0


def test_odd_rows_and_empty_tables(docs, no_docs):
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in predict_language(docs, learn_from(docs)).collect()}
    assert all(found[i][0] == ("xa", "yb")[i % 2] for i in range(60))
    assert [found[i] for i in (100, 101, 102, 103)] == [("und", 0.0)] * 4
    assert found[104][0] == "xa" and 0 <= found[104][1] <= 1
    kept = in_known_language(docs, learn_from(docs))
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4
    assert predict_language(no_docs, learn_from(no_docs)).count() == 0
    assert {r["lang_pred"] for r in predict_language(docs, {}).collect()} == {"und"}


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, folder).where("held_out and lang_pred != 'und'")
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_labels_follow_the_text(docs):
    wrong = docs.withColumn("lang", F.when(F.col("doc_id") < 4, F.lit("zz")).when(F.col("doc_id") >= 8, F.col("lang")))
    kept = {r["doc_id"]: r["lang"] for r in in_known_language(wrong, learn_from(docs), lang_col="lang").collect()}
    assert all(kept[i] == ("xa", "yb")[i % 2] for i in range(12))

"""The whole pipeline over a few made-up documents: what each stage keeps and changes."""

import random

import tiktoken

import corpus_pipeline
from strata.llm.byte_pairs import rank_file, read_ranks
from strata.llm.tables import read_table

STAGES = ["language", "near_duplicates", "benchmark", "personal_data", "token_ids"]


def test_stages_keep_what_they_should(spark, tmp_path):
    draw = random.Random(8)
    words = {"xa": ["bado", "kemi", "tulo", "sare", "nivo", "pagu"], "yb": ["wrth", "zynk", "qvel", "xorp", "jund", "fyxt"]}

    def prose(lang, n=120):
        return " ".join(draw.choice(words[lang]) + draw.choice(["", "a", "o"]) for _ in range(n))

    texts = {i: prose(("xa", "yb")[i % 2]) for i in range(40)}
    item = prose("xa", 30)
    people = "".join(f"{prose('xa', 9)} write to ana.{i}@mail.example.com or 10.0.0.{i} " for i in range(8))
    odd = {100: texts[3], 101: "12 ... !", 102: None, 103: f"{texts[5]} {item} {prose('yb')}", 104: people, 105: ""}
    rows = [(i, t, None if i == 7 else ("xa", "yb")[i % 2], "web", None if t is None else len(t)) for i, t in (texts | odd).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    assert [name for name, _ in corpus_pipeline.STAGES] == STAGES
    docs, kept = read_table(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, str(tmp_path)).cache()
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
        assert name == "token_ids" or docs.columns == before.columns
    clean = set(texts)
    assert set(kept["language"]) == clean | {100, 103, 104} and kept["language"][7]["lang"] == "yb"
    assert set(kept["near_duplicates"]) == clean | {103, 104}
    assert set(kept["benchmark"]) == set(kept["personal_data"]) == set(kept["token_ids"]) == clean | {104}
    masked = kept["personal_data"]
    assert all(masked[i]["text"] == texts[i] for i in clean)
    assert masked[104]["text"].count("<EMAIL>") == 8 == masked[104]["text"].count("<IP>") and "@" not in masked[104]["text"]
    assert masked[104]["n_chars"] == len(masked[104]["text"])

    ids = {r["doc_id"]: r["ids"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    words_of = tiktoken.Encoding("test", pat_str=r"(?s).+", mergeable_ranks=read_ranks(rank_file()), special_tokens={})
    assert set(ids) == clean | {104}
    assert all(words_of.decode(ids[i]) == masked[i]["text"] for i in ids)

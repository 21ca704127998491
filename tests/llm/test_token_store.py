import random

import numpy as np
from tokenizers import Tokenizer

from strata.llm import token_store
from strata.llm.token_store import (
    PerfectHash, WordIds, part_offsets, read_documents, vocabulary_file, write_token_store,
)


def test_hash_is_minimal_and_perfect():
    for n in (0, 1, 2, 3, 7, 100, 3000):
        keys = np.random.default_rng(n).permutation(10 * n + 5)[:n].astype(np.uint64)
        assert sorted(PerfectHash.build(keys).slots(keys).tolist()) == list(range(n))


def test_stored_ids_match_the_library(spark, docs, no_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_IDS", 2000)
    own = Tokenizer.from_file(vocabulary_file())
    vocabulary = open(vocabulary_file(), encoding="utf-8").read()
    path = str(tmp_path / "store")
    write_token_store(docs, path, vocabulary)
    expected = sorted((str(r["doc_id"]), own.encode(r["text"] or "", add_special_tokens=False).ids + [1]) for r in docs.collect())
    got = read_documents(spark, path).join(part_offsets(spark, path), "part").selectExpr(
        "doc_id", "token_ids", "before + part_start as start").orderBy("start").collect()
    assert sorted((str(r["doc_id"]), r["token_ids"]) for r in got) == expected
    at = 0
    for row in got:  # ascending ids, end to end
        assert row["start"] == at
        at += len(row["token_ids"])
    ids = [r["doc_id"] for r in got if r["doc_id"] is not None]
    assert ids == sorted(ids)

    asked = {r["doc_id"]: r["token_ids"] for r in read_documents(spark, path, [7, 101, 999, -5]).collect()}
    assert asked == {7: next(t for i, t in expected if i == "7"), 101: [1]}
    assert read_documents(spark, path, []).count() == 0
    write_token_store(no_docs, str(tmp_path / "none"), vocabulary)
    assert read_documents(spark, str(tmp_path / "none")).count() == 0


def test_names_of_special_tokens_are_ordinary_text(spark, tmp_path):
    text = "before <|endoftext|> and <|startoftext|><|endoftext|>after"
    with open(vocabulary_file(), encoding="utf-8") as file:
        write_token_store(spark.createDataFrame([(1, text)], "doc_id long, text string"), str(tmp_path / "store"), file.read())
    plain = Tokenizer.from_file(vocabulary_file())
    special = {plain.token_to_id("<|startoftext|>"), plain.token_to_id("<|endoftext|>")}
    assert special & set(plain.encode(text, add_special_tokens=False).ids)
    plain.encode_special_tokens = True
    got = read_documents(spark, str(tmp_path / "store")).first()["token_ids"]
    assert got == plain.encode(text, add_special_tokens=False).ids + [1] and not special & set(got)


def test_a_piece_is_encoded_once_however_it_is_written():
    with open(vocabulary_file(), encoding="utf-8") as file:
        words = WordIds(file.read(), "<u2")
    words.encode("Kémi, KÉMI.\n(kémi) kémi's kémi")
    assert set(words) == {"kémi", ",", ".", "(", ")", "'s"}


def test_pieces_have_the_ids_of_the_whole_text():
    with open(vocabulary_file(), encoding="utf-8") as file:
        vocabulary = file.read()
    words, whole = WordIds(vocabulary, "<u2"), Tokenizer.from_str(vocabulary)
    whole.encode_special_tokens = True
    latin = [chr(c) for c in range(0x100)]
    signs = ["'s", "'S", "'Re", "'ll", "''", "e\u0301", "\u0301", "\u0338", "Σ", "İ", "K", "—", "’", "½", "\u2028", "\u3000", "Ж", "中", "\U0001f389", "<|endoftext|>"]
    draw = random.Random(3)
    texts = [a + c + b for c in latin + signs for a, b in (("", ""), ("a", "b"), ("É", "'t"), ("1", "."), (" ", " "))]
    texts += ["".join(draw.choices(pool, k=40)) for pool in (latin, latin[32:127], latin[32:127] + latin[0xC0:], latin + signs) for _ in range(500)]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)

"""Personal data and secrets. All names, numbers and keys here are made up for the tests."""

import random
import re

import numpy as np

from strata.llm import personal_data, secrets_scan
from strata.llm.crf import best_tags, best_tags_of_long
from strata.llm.personal_data import find_personal_data, mask_personal_data, passes_luhn, pattern_spans
from strata.llm.secrets_scan import find_secrets, pattern_matches
from strata.llm.spans import apart_from, masked


def plain_personal(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m.group().split("."))]
    for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 14, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if low <= len(digits) <= high and (kind == "phone" or passes_luhn(digits)):
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def plain_secrets(text):
    out = [("assign", *m.span()) for m in re.finditer(
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m.group(2)) >= 8]
    out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 16]
    out += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 32]
    return sorted(out, key=lambda s: (s[1], secrets_scan.KINDS.index(s[0])))


def test_patterns_match_their_definitions():
    draw = random.Random(1)
    parts = ["a.b@c.de", "@", ".", "1.2.3.4", "300.1.1.1", "4539 5787 6362 1486", "4111-1111-1111-1111", "+1 (202) 555-0101", " ", "x",
             "+", "-", "_", "9", "password: ", "Token='", "api_key=", "AKIA", "A1B2C3D4E5F6", "deadbeef", "0" * 30, "\n", "é", "ſecret=abcdefgh1"]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(12)))
        assert pattern_spans(text) == plain_personal(text), text
        assert [s for s, _ in pattern_matches(text)] == plain_secrets(text), text
    assert pattern_spans("a" * 200_000 + "9" * 200_000) == []


def test_spans_that_overlap():
    taken = [("x", 5, 9), ("y", 7, 12), ("x", 20, 22)]
    assert apart_from([("z", 0, 5), ("z", 11, 13), ("z", 12, 20), ("z", 21, 30)], taken) == [("z", 0, 5), ("z", 12, 20)]
    assert masked("abcdefghijklmnop", [("x", 2, 5), ("y", 4, 7), ("x", 9, 10)]) == "ab<X>hi<X>klmnop"


def corpus(spark, make, seed):
    draw = random.Random(seed)
    rows = [(i, " ".join(draw.choice(["bado", "kemi", "tulo,", "sare."]) for _ in range(20)) + " " + make(draw) + " bado kemi tulo") for i in range(300)]
    return spark.createDataFrame(rows + [(900, None), (901, ""), (902, "9")], "doc_id long, text string")


def card(draw):
    body = "4" + "".join(draw.choice("0123456789") for _ in range(14))
    return body + next(d for d in "0123456789" if passes_luhn(body + d))


def test_tagger_learns_personal_data(spark, docs, no_docs):
    made = corpus(spark, lambda d: d.choice([card(d), f"+1 ({d.randrange(200, 999)}) 555-01{d.randrange(10, 99)}",
                                             f"{d.choice(['ana', 'bo'])}.{d.randrange(99)}@mail.example.com"]), 2)
    texts = [r["text"] for r in made.where("doc_id < 200").collect()]
    fresh = [r["text"] for r in made.where("doc_id between 200 and 299").collect()]
    found = personal_data.train_tagger(texts).find(fresh)
    assert sum(set(pattern_spans(t)) == set(f) for t, f in zip(fresh, found)) >= 90

    got = {r["doc_id"]: r for r in find_personal_data(made).collect()}
    assert all([tuple(s) for s in got[r["doc_id"]]["base"]] == plain_personal(r["text"] or "") for r in made.collect())
    assert all(set(r["base"]) <= set(r["spans"]) for r in got.values())
    clean = mask_personal_data(made)
    assert clean.where("text rlike '@|[0-9]{16}'").count() == 0 and clean.where("text is null").count() == 1
    assert mask_personal_data(docs).columns == docs.columns and mask_personal_data(docs).count() == docs.count()
    assert find_personal_data(no_docs).count() == 0 == mask_personal_data(no_docs).count()


def test_tagger_learns_secrets(spark, docs, no_docs):
    def secret(d):
        return "password=" + "".join(d.choice("0123456789abcdef") for _ in range(18)) if d.random() < 0.7 else f"room {d.randrange(10**8, 10**9)}"

    made = corpus(spark, secret, 4)
    tagger = secrets_scan.train_tagger([r["text"] for r in made.where("doc_id < 200").collect()])
    fresh = [r["text"] for r in made.where("doc_id between 200 and 299").collect()]
    right = [{i for _, i in pattern_matches(t)} == {s[1] for s in f} for t, f in zip(fresh, tagger.find(fresh))]
    assert sum(right) >= 90
    got = {r["doc_id"]: r for r in find_secrets(made).collect()}
    assert all([tuple(s) for s in got[r["doc_id"]]["base"]] == plain_secrets(r["text"] or "") for r in made.collect())
    assert find_secrets(docs).count() == docs.count() and find_secrets(no_docs).count() == 0


def test_long_sequences_decode_as_in_one_piece():
    draw = np.random.default_rng(1)
    for steps in (1, 7, 64, 65, 1000):
        scores, moves = draw.normal(size=(steps, 4)).astype(np.float32), draw.normal(size=(4, 4)).astype(np.float32)
        whole = best_tags(scores[:, None], moves)[:, 0]
        assert (best_tags_of_long(lambda a, b: scores[a:b], steps, moves, 8, 3) == whole).all()


def test_long_numbers_are_tagged_as_in_one_piece(monkeypatch):
    draw = random.Random(9)
    texts = [f"call {card(draw)} or +1 (202) 555-01{i:02} now" for i in range(90)]
    tagger = personal_data.train_tagger(texts)
    log = " ".join(draw.choice([card(draw), str(draw.randrange(10 ** 6)), "1.2.3.4", "+1 (303) 555-0199"]) for _ in range(4000))
    assert len(personal_data.stretches(log)) == 1 and len(log) > personal_data.LONG
    blocks = tagger.find([log, texts[0]])
    monkeypatch.setattr(personal_data, "LONG", 10 ** 9)
    assert blocks == tagger.find([log, texts[0]]) and len(blocks[0]) > 500


def test_secrets_of_letters_alone_and_very_long_lines(monkeypatch):
    draw = random.Random(6)
    words = ["bado", "kemisare", "tulovanibo", "nivopagukemi"]
    key = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in range(16))
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    tagger = secrets_scan.train_tagger([f"{prose(12)} password={key()} {prose(9)}\n{prose(20)}" for _ in range(300)])
    fresh = [(prose(5), key()) for _ in range(50)]
    found = tagger.find([f"{before} passphrase={secret} {before}\n{before}" for before, secret in fresh])
    assert sum(f == [("secret", len(b) + 12, len(b) + 12 + len(k))] for f, (b, k) in zip(found, fresh)) >= 45
    assert not any(tagger.find([prose(50) for _ in range(50)]))

    line = " ".join(f"{prose(30)} password={key()}" for _ in range(200))
    assert len(line) > secrets_scan.LONG
    blocks = tagger.find([line])
    monkeypatch.setattr(secrets_scan, "LONG", 10 ** 9)
    assert blocks == tagger.find([line]) and len(blocks[0]) >= 180

import random

from strata.llm.repeated_text import chunk_ends, without_repeated_passages


def prose(draw, n):
    return " ".join("".join(draw.choice("abcdefghiklmnoprstuvé") for _ in range(draw.randrange(2, 9))) for _ in range(n))


def test_chunks_follow_the_content():
    draw = random.Random(1)
    text = prose(draw, 500).encode()
    shifted = b"inserted words " + text
    pieces = [{data[a:b] for a, b in zip([0, *ends], ends)} for data in (text, shifted) for ends in [chunk_ends(data)]]
    assert len(pieces[0] & pieces[1]) >= len(pieces[0]) - 3
    assert chunk_ends(text)[-1] == len(text)


def test_later_passages_are_cut(spark, docs, no_docs):
    draw = random.Random(2)
    passage = prose(draw, 60)
    rows = [(i, prose(draw, 80)) for i in range(40)]
    for i in (7, 12, 33):
        rows[i] = (i, f"{prose(draw, 30)} {passage} {prose(draw, 30)}")
    rows += [(50, rows[3][1]), (51, None), (52, ""), (53, "ab"), rows[5], (None, passage)]
    got = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    assert {i for i, r in by_id.items() if r["repeated"]} == {12, 33, 50, None}
    assert by_id[12]["first_doc_ids"] == by_id[33]["first_doc_ids"] == [7] and by_id[50]["first_doc_ids"] == [3]
    assert all(by_id[i]["text"] == dict(rows)[i] for i in by_id if not by_id[i]["repeated"])
    assert passage in by_id[7]["text"]
    for i in (12, 33):  # cut at the passage's true ends, give or take a letter that happens to agree
        assert len(passage) <= by_id[i]["n_removed"] <= len(passage) + 6
    assert without_repeated_passages(docs).count() == docs.count() and without_repeated_passages(no_docs).count() == 0


def test_passages_just_long_enough_are_cut_whole(spark):
    draw = random.Random(4)
    passages = [prose(draw, 52) for _ in range(60)]
    rows = [(2 * i + later, f"{prose(draw, 25)} {p} {prose(draw, 25)}") for i, p in enumerate(passages) for later in (0, 1)]
    short = prose(draw, 20)
    rows += [(1000 + i, f"{prose(draw, 25)} {short} {prose(draw, 25)}") for i in range(5)]
    got = {r["doc_id"]: r for r in without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(r["repeated"] for i, r in got.items() if i % 2 == 0 or i >= 1000)
    whole = [len(p) <= got[2 * i + 1]["n_removed"] <= len(p) + 6 for i, p in enumerate(passages)]
    assert sum(whole) >= 59

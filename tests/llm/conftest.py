"""Small document tables with odd rows, all invented for the tests."""

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, bits string, score string"


def document_rows():
    """Prose in two made-up languages with nulls, blanks, copies, near copies and a very long text."""
    draw = random.Random(5)
    words = {"xa": ["bado", "kemi", "tulo", "sare", "nivo", "pagu"], "yb": ["wrth", "zynk", "qvel", "xorp", "jund", "fyxt"]}
    rows = []
    for i in range(60):
        lang = ("xa", "yb")[i % 2]
        rows.append([i, " ".join(draw.choice(words[lang]) + draw.choice(["", "a", "o", "."]) for _ in range(60)), lang])
    rows += [[100, None, "xa"], [101, "", "yb"], [102, " \n\t ", None], [103, "...!? 12", "xa"], [104, "Bado", None],
             [105, rows[0][1], None], [106, rows[0][1] + " kemi", None], [107, rows[2][1] * 300, "xa"],
             [None, rows[4][1], "xa"], [108, "é" * 5000 + "\U0001f389", None]]
    rows.append(list(rows[1]))  # the same row twice
    return [(i, text, lang, "s", None if text is None else len(text), "own", "own") for i, text, lang in rows]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents whose further columns carry names that the operators use themselves."""
    return spark.createDataFrame(document_rows(), DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)

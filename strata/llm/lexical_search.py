"""Finds the best documents for each of a set of texts by the words they share.

A document's score for an item sums, over the item's words, a weight that falls
with the number of documents holding the word, times a value that rises with
the word's count in the document and falls with the document's length. All
figures are whole numbers, so every order of adding gives the same score.

The search walks two trees at once, one over items and one over documents. Each
node holds, for every word, the largest weight or value below it. The product
of two nodes bounds all scores between their members; where it is less than the
weakest k-th best score of the items, the whole batch is passed over, and no
result is lost. A first search over a part of the documents sets those k-th
scores, so tasks return few rows that others beat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import map_batches, read_table, stored
from strata.llm.words import word_lists

#: Items searched for in one pass over the documents.
ITEMS_AT_ONCE = 512
#: Cells (documents x words) held at a time, and members of the trees' leaves.
CELLS = 1 << 23
ITEM_LEAF, DOC_LEAF = 4, 32
#: One document in so many takes part in the first search.
FIRST_SHARE = 64

_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                    for b in range(256))
_LAST = (1 << 63) - 1


class _Vocabulary(dict):
    def __missing__(self, word: bytes) -> int:
        return -1


def plain_words(text: str | None) -> Iterator[list[bytes]]:
    """Runs of digits, letters and anything beyond ASCII, A-Z lower-cased."""
    return word_lists((text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES))


def shared_words(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, words, times): each row's length in words, and its counts of those in ``vocabulary``."""
    def fn(batch: pa.RecordBatch, known: _Vocabulary) -> pa.RecordBatch:
        lengths, offsets, words, times = [], [0], [], []
        for text in batch.column(1):
            found, length = np.zeros(0, np.int64), 0
            for part in plain_words(text.as_py()):
                length += len(part)
                numbers = np.fromiter(map(known.__getitem__, part), np.int64, len(part))
                found = np.r_[found, numbers[numbers >= 0]]
            own, counts = np.unique(found, return_counts=True)
            lengths.append(length)
            words.append(own)
            times.append(counts)
            offsets.append(offsets[-1] + len(own))
        ends = pa.array(offsets, pa.int32())
        lists = (pa.ListArray.from_arrays(ends, pa.array(np.concatenate(part), kind)) for part, kind in ((words, pa.int32()), (times, pa.int64())))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "words", "times"])

    return map_batches(docs, fn, "doc_id long, length long, words array<int>, times array<long>", lambda: _Vocabulary(vocabulary))


@dataclass
class Node:
    """A batch of rows with the largest value in each column."""

    rows: np.ndarray
    top: np.ndarray
    parts: list[Node]


def tree(values: np.ndarray, leaf: int, rows: np.ndarray | None = None) -> Node:
    """Halves ``values`` between rows that differ most, until ``leaf`` or fewer are left."""
    rows = np.arange(len(values)) if rows is None else rows
    if len(rows) <= leaf:
        return Node(rows, values[rows].max(axis=0), [])
    own = values[rows]
    far = own[np.abs(own - own[0]).sum(axis=1).argmax()]
    order = np.argpartition(own @ (far - own[0]), len(rows) // 2)
    parts = [tree(values, leaf, rows[half]) for half in np.split(order, [len(rows) // 2])]
    return Node(rows, np.maximum(parts[0].top, parts[1].top), parts)


def pairs_to_score(items: Node, docs: Node, floor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Leaves of both trees that may hold a score of at least the item's ``floor``."""
    todo = [(items, docs)]
    while todo:
        asked, held = todo.pop()
        if asked.top @ held.top < floor[asked.rows].min():
            continue
        if not asked.parts and not held.parts:
            yield asked.rows, held.rows
        elif asked.parts and (not held.parts or len(asked.rows) * DOC_LEAF >= len(held.rows) * ITEM_LEAF):
            todo += [(part, held) for part in asked.parts]
        else:
            todo += [(asked, part) for part in held.parts]


class Corpus(NamedTuple):
    """Documents with a word, and all their words."""

    docs: int
    words: int

    def values(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a word counts in a document: more the oftener it occurs, less the longer the document."""
        size = 50 + 50 * length * self.docs // self.words
        return 1_000_000_000 * times // (1000 * times + 20 * size)


class _Best:
    """The k best documents so far of each item."""

    def __init__(self, floor: np.ndarray, k: int):
        self.floor, self.k = floor.copy(), k
        self.item = self.doc = self.score = np.zeros(0, np.int64)

    def take(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        item, doc, score = np.r_[self.item, item], np.r_[self.doc, doc], np.r_[self.score, score]
        order = np.lexsort((doc, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = place < self.k
        self.item, self.doc, self.score = item[kept], doc[order][kept], score[order][kept]
        full = place[kept] == self.k - 1
        self.floor[self.item[full]] = np.maximum(self.floor[self.item[full]], self.score[full])


def _search(table: DataFrame, weights: np.ndarray, corpus: Corpus, floor: np.ndarray, k: int) -> DataFrame:
    """(item, doc_id, score): each task's best documents, of those that reach the item's ``floor``."""
    wide = weights.shape[1]
    at_once = max(DOC_LEAF, CELLS // max(1, wide))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, best = tree(weights.astype(np.float64), ITEM_LEAF), _Best(floor, k)
        every = weights.astype(np.float64)
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                counts = part.column(2).value_lengths().to_numpy()
                words, times = (part.column(c).flatten().to_numpy() for c in (2, 3))
                row = np.repeat(np.arange(len(counts)), counts)
                if not len(row):
                    continue
                values = np.zeros((len(counts), wide), np.float32)  # all values are below a million, so this is exact
                values[row, words] = corpus.values(times, part.column(1).to_numpy()[row])
                ids = part.column(0).fill_null(_LAST).to_numpy()
                hits = []
                for asked, held in pairs_to_score(items, tree(values, DOC_LEAF), best.floor):
                    scores = every[asked] @ values[held].astype(np.float64).T  # whole numbers below 2 ** 53
                    i, d = np.nonzero(scores >= best.floor[asked][:, None])
                    hits.append((asked[i], ids[held[d]], scores[i, d].astype(np.int64)))
                if hits:
                    best.take(*map(np.concatenate, zip(*hits)))
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc), pa.array(best.score)], ["item", "doc_id", "score"])

    return table.mapInArrow(run, "item long, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _block(docs: DataFrame, items: list[tuple[object, str | None]], k: int) -> DataFrame:
    """(item, rank, doc_id, score) for the items of one block, by their places in it."""
    vocabulary: dict[bytes, int] = {}
    own = [{vocabulary.setdefault(w, len(vocabulary)) for part in plain_words(text) for w in part} for _, text in items]
    table = stored(shared_words(docs, vocabulary), "lexical_search")
    total = table.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    corpus = Corpus(total[0], total[1] or 1)
    held = np.zeros(len(vocabulary), np.int64)
    for word, count in table.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        held[word] = count
    weight = np.floor(1000 * np.log((2 * corpus.docs + 2) / (2 * held + 1))).astype(np.int64)
    weights = np.zeros((len(items), len(vocabulary)), np.int64)
    for i, words in enumerate(own):
        weights[i, list(words)] = weight[list(words)]

    floor = np.ones(len(items), np.int64)
    first = _search(table.where(F.pmod(F.xxhash64("doc_id", "length"), F.lit(FIRST_SHARE)) == 0), weights, corpus, floor, k)
    for item, _, _, score in _ranked(first, k).where(F.col("rank") == k).select("item", "rank", "doc_id", "score").collect():
        floor[item] = max(1, score)
    return _ranked(_search(table, weights, corpus, floor, k), k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that score highest for each item, of those above 0.

    Words are runs of digits, letters and characters beyond ASCII, A-Z
    lower-cased. Equal scores are ranked by document id, null ids last. Repeated
    documents are ranked each on its own, repeated items answered as often as
    they occur. Null texts have no words; an item without words, or whose words
    no document holds, has no rows. Texts may be of any length. The items are
    taken in blocks, with one pass over the documents for each; the documents
    never leave their tasks, except the best.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    asked = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    blocks = max(1, -(-asked.count() // ITEMS_AT_ONCE))
    out = None
    for block in range(blocks):
        own = [tuple(r) for r in asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        names = docs.sparkSession.createDataFrame([(i, r[0]) for i, r in enumerate(own)], f"item long, item_id {asked.schema[0].dataType.simpleString()}")
        found = names.limit(0).selectExpr("item_id", "0 as rank", "item as doc_id", "item as score") if not own else \
            _block(rows, own, k).join(F.broadcast(names), "item").select(
                "item_id", "rank", F.nullif("doc_id", F.lit(_LAST)).alias("doc_id"), "score")
        out = found if out is None else out.unionByName(found)
    return out


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

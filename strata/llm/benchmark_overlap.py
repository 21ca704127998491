"""Documents that contain passages of benchmark items.

Texts are cut into words (runs of digits, letters a-z after lower-casing A-Z,
and characters outside ASCII). The benchmark's n-grams form a hash set that
every task holds; tasks scan the word windows of their documents by rolling
hash and verify each hit on the words themselves. An item shorter than the
window is one n-gram of its own length; an item without words matches nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import map_batches, read_table, stored

WINDOW = 10
#: N-grams that one scan holds in memory; a larger benchmark takes several scans.
NGRAMS_AT_ONCE = 200_000
_SIEVE_BITS = 20
_FACTOR = 0x9E3779B97F4A7C15


def _word_table() -> bytes:
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for first, last in (b"09", b"az"):
        table[first:last + 1] = bytes(range(first, last + 1))
    table[ord("A"):ord("Z") + 1] = bytes(range(ord("a"), ord("z") + 1))
    return bytes(table)


_WORDS = _word_table()


def text_words(text: str | None) -> list[bytes]:
    """The normalised words of a text, as UTF-8; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


def item_ngrams(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """(ngram, item_ids): each distinct n-gram with the ids, as text, of the items that hold it."""
    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, grams = [], []
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = text_words(text)
            found = {b" ".join(words[i:i + window]) for i in range(max(1, len(words) - window + 1))} if words else ()
            ids += [item] * len(found)
            grams += found
        return pa.RecordBatch.from_arrays([pa.array(grams, pa.binary()), pa.array(ids, pa.string())], ["ngram", "item_id"])

    source = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("null")).alias("id"),
                          F.col(text_col).cast("string").alias("text"))
    return map_batches(source, fn, "ngram binary, item_id string").groupBy("ngram").agg(
        F.collect_set("item_id").alias("item_ids"))


class NgramSet:
    """A hash set of n-grams of any lengths, probed with all windows of a text at once."""

    def __init__(self, ngrams: dict[bytes, list[str]]):
        self.items = ngrams
        self.sieves: dict[int, np.ndarray] = {}
        by_length = defaultdict(list)
        for gram in ngrams:
            words = gram.split(b" ")
            by_length[len(words)].append(words)
        for length, grams in by_length.items():
            sieve = np.zeros(1 << _SIEVE_BITS, dtype=bool)
            hashes = self._hashes([w for words in grams for w in words])
            sieve[self._windows(hashes, length)[::length]] = True
            self.sieves[length] = sieve

    @staticmethod
    def _hashes(words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)

    @staticmethod
    def _windows(hashes: np.ndarray, length: int) -> np.ndarray:
        """The sieve slot of every window of ``length`` words, by a polynomial in 64-bit arithmetic."""
        count = len(hashes) - length + 1
        total = np.zeros(count, dtype=np.uint64)
        for k in range(length):
            total *= np.uint64(_FACTOR)
            total += hashes[k:k + count]
        total *= np.uint64(_FACTOR)
        return (total >> np.uint64(64 - _SIEVE_BITS)).astype(np.int64)

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges of all occurrences, and the ids of the items they belong to."""
        ranges, found = [], set()
        hashes = self._hashes(words)
        for length, sieve in self.sieves.items():
            if len(words) < length:
                continue
            for at in np.flatnonzero(sieve[self._windows(hashes, length)]).tolist():
                ids = self.items.get(b" ".join(words[at:at + length]))
                if ids is not None:
                    ranges.append((at, at + length))
                    found.update(ids)
        return ranges, found


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_SCANNED = ("doc_id long, text string, n_words long, hits array<struct<start: bigint, end: bigint>>, "
            "item_ids array<string>")


def _scan(docs: DataFrame, ngrams: dict[bytes, list[str]], keep_text: bool) -> DataFrame:
    """Add the hits of one set of n-grams to those found so far."""
    def fn(batch: pa.RecordBatch, held: NgramSet) -> pa.RecordBatch:
        counts, hits, items = [], [], []
        for text, had, ids in zip(*(batch.column(i) for i in (1, 3, 4))):
            words = text_words(text.as_py())
            ranges, found = held.find(words)
            counts.append(len(words))
            hits.append([{"start": a, "end": b} for a, b in
                         _merged(ranges + [(r["start"], r["end"]) for r in had.as_py()])])
            items.append(sorted(found.union(ids.as_py())))
        text = batch.column(1) if keep_text else pa.nulls(len(counts), pa.string())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), text, pa.array(counts, pa.int64()), pa.array(hits, _RANGES),
             pa.array(items, pa.list_(pa.string()))], ["doc_id", "text", "n_words", "hits", "item_ids"])

    return map_batches(docs, fn, _SCANNED, lambda: NgramSet(ngrams))


def _blocks(items: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[tuple[dict[bytes, list[str]], bool]]:
    """The benchmark's n-grams in blocks that a task can hold, each with whether it is the last."""
    ngrams = stored(item_ngrams(items, id_col, text_col, window), "benchmark_ngrams")
    count = max(1, -(-ngrams.count() // NGRAMS_AT_ONCE))
    for block in range(count):
        rows = ngrams.where(F.pmod(F.xxhash64("ngram"), F.lit(count)) == block).collect()
        yield {bytes(r["ngram"]): r["item_ids"] for r in rows}, block == count - 1


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, hits, item_ids) for every row of ``docs``.

    ``hits`` are the word ranges (end exclusive, overlaps merged) covered by
    n-grams of the benchmark, ``item_ids`` the items they come from, as sorted
    text. Null texts have no words. The n-grams are dealt into as many blocks
    as their number needs; each block costs one scan of the documents.
    """
    scanned = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                          F.lit(0).cast("long").alias("n_words"),
                          F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("hits"),
                          F.expr("cast(array() as array<string>)").alias("item_ids"))
    for ngrams, last in _blocks(items, item_id_col, item_text_col, window):
        scanned = _scan(scanned, ngrams, keep_text=not last)
        if not last:
            scanned = stored(scanned, "benchmark_scan")
    return scanned.drop("text")


def without_benchmark_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                               item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` in which no n-gram of the benchmark occurs."""
    place = docs.columns.index(text_col)
    for ngrams, last in _blocks(items, item_id_col, item_text_col, window):
        def fn(batch: pa.RecordBatch, held: NgramSet) -> pa.RecordBatch:
            clean = [not held.find(text_words(t.as_py()))[0] for t in batch.column(place)]
            return batch.filter(pa.array(clean, pa.bool_()))

        docs = map_batches(docs, fn, docs.schema, lambda ngrams=ngrams: NgramSet(ngrams))
        if not last:
            docs = stored(docs, "benchmark_scan")
    return docs


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items met."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))

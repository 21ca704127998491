"""Passages that repeat across documents, found by content-defined chunking.

A gear rolling hash over the last 16 bytes ends a chunk wherever its top bits
are zero, so chunk borders follow the content: text inserted before a passage
moves its chunks without changing them. Chunks are deduplicated by digest. The
first occurrence of a chunk, by document id and place, stays. A run of later
occurrences is extended byte by byte, against the text around the first one, to
where the passage really begins and ends; what is long enough then is cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import map_batches, read_table, stored

#: A chunk ends at one byte in 2 ** CUT_BITS, but is never shorter than SHORTEST_CHUNK.
CUT_BITS = 5
SHORTEST_CHUNK = 16
#: The least length in bytes of a run of repeated chunks that is extended.
SHORTEST_RUN = 40
#: How far a run is extended to each side, in bytes. Equal text meets a common cut long before.
REACH = 256
#: The least length in bytes of a repeated passage: some 50 short words.
SHORTEST_PASSAGE = 240

_GEAR = np.random.default_rng(7).integers(0, 1 << 16, 256, dtype=np.uint16)
_LAST = (1 << 63) - 1
#: A run, with where the text of its first byte and of its last one occurs first.
_RUN_PLACES = ("start", "end", "first_id", "first_at", "last_id", "last_at")
_RUNS_SQL = f"array<struct<{', '.join(f'{name}: long' for name in _RUN_PLACES)}, first_ids: array<long>>>"
_RUNS = pa.list_(pa.struct({**dict.fromkeys(_RUN_PLACES, pa.int64()), "first_ids": pa.list_(pa.int64())}))


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end, in bytes; the last one at its end."""
    rolled = _GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8):  # each round doubles how many bytes a value covers
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint16(step))
    ends, last = [], 0
    for end in (np.flatnonzero(rolled < 1 << (16 - CUT_BITS)) + 1).tolist():
        if end - last >= SHORTEST_CHUNK:
            ends.append(end)
            last = end
    if last < len(data):
        ends.append(len(data))
    return ends


def chunks(rows: DataFrame) -> DataFrame:
    """(digest, row_key, doc_id, start, end, earliest) of every chunk of ``rows`` (row_key, doc_id, text).

    ``earliest`` is where the same text first makes a chunk with that digest.
    """
    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        digests, starts, ends, earliest, counts = [], [], [], [], []
        for text in batch.column(2):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            own = chunk_ends(data) if data else []
            begins = [0, *own[:-1]] if own else []
            found = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(begins, own)]
            seen: dict[int, int] = {}
            earliest += map(seen.setdefault, found, begins)
            digests += found
            starts += begins
            ends += own
            counts.append(len(own))
        of_row = pa.array(np.repeat(np.arange(len(counts)), counts))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(digests, np.uint64).view(np.int64)), batch.column(0).take(of_row), batch.column(1).take(of_row),
             *(pa.array(places, pa.int64()) for places in (starts, ends, earliest))],
            ["digest", "row_key", "doc_id", "start", "end", "earliest"])

    return map_batches(rows, fn, "digest long, row_key long, doc_id long, start long, end long, earliest long")


def _runs(found: list[dict]) -> list[dict]:
    """Runs of adjacent repeated chunks, with where the text of their ends occurs first."""
    runs: list[dict] = []
    for chunk in sorted(found, key=lambda c: (c["start"], c["end"])):
        ends = {"end": chunk["end"], "last_id": chunk["first_id"], "last_at": chunk["first_at"] + chunk["end"] - chunk["start"]}
        if runs and chunk["start"] <= runs[-1]["end"]:
            runs[-1] |= ends
            runs[-1]["first_ids"].add(chunk["first_id"])
        else:
            runs.append({**{name: chunk[name] for name in ("start", "first_id", "first_at")}, "first_ids": {chunk["first_id"]}, **ends})
    return [run | {"first_ids": sorted(run["first_ids"])} for run in runs if run["end"] - run["start"] >= SHORTEST_RUN]


def _in_common(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` share at their beginnings."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _passages(data: bytes, runs: list[dict]) -> Iterator[tuple[int, int, set[int]]]:
    """The repeated passages of sufficient length around ``runs``, with the documents that hold them first."""
    passage: tuple[int, int, set[int]] | None = None
    for run in [*sorted(runs, key=lambda r: r["start"]), None]:
        if run:
            start, end = run["start"], run["end"]
            start -= _in_common(data[max(0, start - REACH):start][::-1], (run["before"] or b"")[::-1])
            end += _in_common(data[end:end + REACH], run["after"] or b"")
            if passage and start <= passage[1]:
                passage = min(start, passage[0]), max(end, passage[1]), passage[2] | set(run["first_ids"])
                continue
        if passage and passage[1] - passage[0] >= SHORTEST_PASSAGE:
            yield passage
        passage = run and (start, end, set(run["first_ids"]))


def _surroundings(rows: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, at, before, after): the text on both sides of each of ``places`` (doc_id, at)."""
    asked = places.distinct().groupBy("doc_id").agg(F.collect_list("at").alias("asked"))

    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for doc_id, text, places_in_text in zip(*batch.columns):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            out += [(doc_id.as_py(), at, data[max(0, at - REACH):at], data[at:at + REACH]) for at in places_in_text.as_py()]
        columns = zip(*out) if out else ((),) * 4
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["doc_id", "at", "before", "after"])

    found = map_batches(rows.join(asked, "doc_id").select("doc_id", "text", "asked"), fn, "doc_id long, at long, before binary, after binary")
    return found.groupBy("doc_id", "at").agg(F.min("before").alias("before"), F.min("after").alias("after"))


def _cut(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The widest part of a byte range that splits no character."""
    while start < end and start < len(data) and data[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, repeated, n_removed, first_doc_ids, text) for every row.

    ``text`` lacks the passages that occur earlier, in a document with a
    smaller id or before in the same one; ``n_removed`` counts their characters
    and ``first_doc_ids`` names the documents that keep them. Rows that repeat
    an id count as one document. Null texts stay null; documents with a null id
    come last, and are not named; a passage that only they hold is cut where its
    chunks end. An empty table gives an empty result.
    """
    rows = docs.select(F.xxhash64(id_col, text_col).alias("row_key"), F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    numbered = chunks(rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(_LAST))))
    first = numbered.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.min_by("earliest", "doc_id").alias("first_at"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").drop("n"), "repeated_text")
    later = numbered.join(first, "digest").where("doc_id > first_id or start <> first_at")
    by_row = later.select("row_key", F.struct("start", "end", "first_id", "first_at").alias("chunk")).distinct()

    def join_chunks(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = [_runs(found) for found in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, _RUNS)], ["row_key", "runs"])

    runs = map_batches(by_row.groupBy("row_key").agg(F.collect_list("chunk")), join_chunks, f"row_key long, runs {_RUNS_SQL}")
    runs = stored(runs.select("row_key", F.inline("runs")), "repeated_text")
    ends = [F.struct(F.col(f"{end}_id").alias("doc_id"), F.col(f"{end}_at").alias("at")) for end in ("first", "last")]
    around = stored(_surroundings(rows, runs.select(F.inline(F.array(*ends)))), "repeated_text")
    for end, side in (("first", "before"), ("last", "after")):
        beside = around.select(F.col("doc_id").alias(f"{end}_id"), F.col("at").alias(f"{end}_at"), side)
        runs = runs.join(beside, [f"{end}_id", f"{end}_at"], "left")
    found = runs.groupBy("row_key").agg(F.collect_list(F.struct("start", "end", "first_ids", "before", "after")).alias("found"))

    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, removed, sources = [], [], []
        for text, runs_of_text in zip(batch.column(1), batch.column(2)):
            text, taken, ids = text.as_py(), 0, set()
            if runs_of_text.is_valid:
                data, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
                for start, end, first_ids in _passages(data, runs_of_text.as_py()):
                    start, end = _cut(data, start, end)
                    kept.append(data[at:start])
                    at, ids = end, ids | first_ids
                kept = b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")
                taken, text = len(text) - len(kept), kept
            texts.append(text)
            removed.append(taken)
            sources.append(sorted(ids - {_LAST}))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([n > 0 for n in removed]), pa.array(removed, pa.int64()),
             pa.array(sources, pa.list_(pa.int64())), pa.array(texts, pa.string())],
            ["doc_id", "repeated", "n_removed", "first_doc_ids", "text"])

    joined = rows.join(found, "row_key", "left").select("doc_id", "text", "found")
    return map_batches(joined, fn, "doc_id long, repeated boolean, n_removed long, first_doc_ids array<long>, text string")


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return without_repeated_passages(read_table(spark, folder, "documents"))

"""Token ids stored in shards, with keyed access through minimal perfect hashes.

A shard is one record: the ids of consecutive documents end to end as raw
little-endian integers, and an index over their keys. The index is a minimal
perfect hash: n keys map to the n slots 0..n-1 without collision. Each slot
holds where its document lies in the payload and a fingerprint of its key, so
a lookup takes constant time and rejects keys that were never stored. Shards
are ordered by key and written as Parquet, whose column statistics lead a
lookup to the right shard.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from strata.llm.tables import collection_off, read_table
from strata.session import run_folder

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
#: Ids after which a shard is closed; a longer document has a shard of its own.
SHARD_IDS = 1 << 18
#: Distinct words and pieces a worker remembers before it starts anew; this bounds its memory, not its input.
WORDS_KEPT = 600_000
KEYS_PER_BUCKET = 2

SHARD = T.StructType([
    T.StructField("part", T.IntegerType()),         # task that wrote the shard, in key order
    T.StructField("part_start", T.LongType()),      # ids of that task before this shard
    T.StructField("n_ids", T.LongType()),
    T.StructField("first_key", T.LongType()),
    T.StructField("last_key", T.LongType()),
    T.StructField("keys", T.ArrayType(T.LongType())),
    T.StructField("seed", T.IntegerType()),
    T.StructField("displacements", T.BinaryType()),  # int64 by bucket
    T.StructField("fingerprints", T.BinaryType()),   # uint32 by slot
    T.StructField("starts", T.BinaryType()),         # int64 by slot, in ids from the shard's start
    T.StructField("sizes", T.BinaryType()),          # int64 by slot
    T.StructField("id_bytes", T.IntegerType()),
    T.StructField("payload", T.BinaryType()),
])


# Minimal perfect hash -------------------------------------------------------

def _mix(values: np.ndarray, seed: int) -> np.ndarray:
    """64 well-spread bits of each key (the finaliser of splitmix64)."""
    x = values.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps distinct 64-bit keys to the slots 0..n-1.

    Keys fall into buckets; a bucket's displacement moves all of its keys to
    free slots. Buckets of one key name their slot directly, as a negative number.
    """

    def __init__(self, size: int, seed: int, displacements: np.ndarray):
        self.size, self.seed, self.displacements = size, seed, displacements

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        seed = 0
        while (found := cls._try(keys, seed)) is None:
            seed += 1
        return found

    @classmethod
    def _try(cls, keys: np.ndarray, seed: int) -> PerfectHash | None:
        size = len(keys)
        table = cls(size, seed, np.zeros(max(1, -(-size // KEYS_PER_BUCKET)), np.int64))
        bucket, base, step = table._parts(keys)
        order = np.argsort(bucket, kind="stable")
        members = np.split(order, np.cumsum(np.bincount(bucket, minlength=len(table.displacements)))[:-1])
        places, taken, free = list(zip(base.tolist(), step.tolist())), set(), None
        for b in sorted(range(len(members)), key=lambda b: -len(members[b])):
            own = [places[i] for i in members[b].tolist()]
            if len(own) == 1:
                free = iter([slot for slot in range(size) if slot not in taken]) if free is None else free
                table.displacements[b] = -1 - next(free)
                continue
            if not len(own):
                break
            for shift in range(size):  # larger ones repeat these
                slots = {(first + shift * by) % size for first, by in own}
                if len(slots) == len(own) and taken.isdisjoint(slots):
                    taken |= slots
                    table.displacements[b] = shift
                    break
            else:
                return None
        return table

    def _parts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, second = _mix(keys, 2 * self.seed), _mix(keys, 2 * self.seed + 1)
        bucket = (first % np.uint64(len(self.displacements))).astype(np.int64)
        base = ((first >> np.uint64(32)) % np.uint64(max(1, self.size))).astype(np.int64)
        step = 1 + (second % np.uint64(max(1, self.size - 1))).astype(np.int64)
        return bucket, base, step

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for keys not built in, any slot."""
        bucket, base, step = self._parts(keys)
        shift = self.displacements[bucket]
        return np.where(shift < 0, -1 - shift, (base + shift * step) % max(1, self.size))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


def _hash_keys(ids: list[int | None]) -> np.ndarray:
    """One distinct key per row: the id itself, and for null or repeated ids also the copy's number."""
    if None not in (distinct := set(ids)) and len(distinct) == len(ids):
        return np.array(ids, np.int64).astype(np.uint64)
    keys, copies = np.empty(len(ids), np.uint64), {}
    for i, value in enumerate(ids):
        copy = copies[value] = copies.get(value, -1) + 1
        plain = np.uint64((value or 0) & (2**64 - 1))
        keys[i] = plain if value is not None and not copy else _mix(np.array([plain]), 7 + 2 * copy + (value is None))[0]
    return keys


# Encoding -------------------------------------------------------------------

#: Western European text: characters that normalising keeps, but for their case.
_plain = re.compile(r"[\n -~À-ÖØ-öø-ÿ]*").fullmatch
_letters = re.compile(r"[a-zß-öø-ÿ]+").fullmatch
#: The pieces into which the vocabulary splits such text once it is in lower case.
_pieces = re.compile(r"[a-zß-öø-ÿ]+|'(?:[stmd]|re|ve|ll)|[0-9]|[!-/:-@\[-`{-~]+").findall


class WordIds(dict):
    """The raw ids of words and of their pieces, each encoded when first met.

    The vocabulary lower-cases text, drops white space and encodes each run of
    letters, digit and run of other signs for itself, so a text's ids are those
    of its pieces end to end. Few pieces are new, however their words are
    capitalised and punctuated. Texts with characters that normalising may
    change are taken word by word.
    """

    def __init__(self, vocabulary: str, dtype: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model  # each access to the property makes a new object
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = str.maketrans({c: spell(c)[0][0] for c in map(chr, range(0xDF, 0x100))})
        self.dtype = dtype

    def __missing__(self, word: str) -> bytes:
        if _letters(word):  # nothing to normalise or split
            ids = [t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.spelling))]
        elif _plain(word) and (pieces := _pieces(word.lower())) != [word]:
            self[word] = raw = b"".join(map(self.__getitem__, pieces))
            return raw
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = raw = np.array(ids, self.dtype).tobytes()
        return raw

    def encode(self, text: str) -> bytes:
        if len(self) > WORDS_KEPT:
            self.clear()
        words = _pieces(text.lower()) if _plain(text) else text.replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _word_ids(vocabulary: str, dtype: str) -> WordIds:
    """A vocabulary's encoder, kept with the words it knows by each Python worker."""
    return WordIds(vocabulary, dtype)


def _shard(part: int, start: int, ids: list[int | None], documents: list[bytes], width: int) -> dict:
    keys = _hash_keys(ids)
    table = PerfectHash.build(keys)
    slots = table.slots(keys)
    sizes = np.fromiter(map(len, documents), np.int64, len(documents)) // width
    by_slot = np.argsort(slots)
    known = [i for i in ids if i is not None]
    return {
        "part": part, "part_start": start, "n_ids": int(sizes.sum()), "keys": ids, "seed": table.seed,
        "first_key": min(known, default=None), "last_key": max(known, default=None),
        "displacements": table.displacements.tobytes(), "fingerprints": _fingerprint(keys)[by_slot].tobytes(),
        "starts": (np.cumsum(sizes) - sizes)[by_slot].tobytes(), "sizes": sizes[by_slot].tobytes(),
        "id_bytes": width, "payload": b"".join(documents),
    }


def write_token_store(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every row's whole text, append ``end_id``, and write the ids in ascending key order.

    ``vocabulary`` is the content of a tokenizer file that treats text as
    ``word_bpe_49k.json`` does (see ``WordIds``). Null texts count as empty. Rows with a null id come
    first; rows that repeat an id are stored one after the other.
    """
    width = 2 if Tokenizer.from_str(vocabulary).get_vocab_size() <= 1 << 16 else 4
    dtype = f"<u{width}"
    schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in SHARD])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _word_ids(vocabulary, dtype).encode, np.array([end_id], dtype).tobytes()
        part, start, held, ids, documents = TaskContext.get().partitionId(), 0, 0, [], []
        with collection_off():
            for batch in batches:
                for key, text in zip(*batch.columns):
                    documents.append(encode(text.as_py() or "") + end)
                    ids.append(key.as_py())
                    held += len(documents[-1]) // width
                    if held >= SHARD_IDS:
                        yield pa.RecordBatch.from_pylist([_shard(part, start, ids, documents, width)], schema)
                        start, held, ids, documents = start + held, 0, [], []
            if ids:
                yield pa.RecordBatch.from_pylist([_shard(part, start, ids, documents, width)], schema)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, SHARD).write.option("parquet.block.size", 16 << 20).parquet(path)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    return {T.IntegerType(): pa.int32(), T.LongType(): pa.int64(), T.BinaryType(): pa.binary(),
            T.ArrayType(T.LongType()): pa.list_(pa.int64())}[kind]


# Reading --------------------------------------------------------------------

DOCUMENT = "doc_id long, part int, part_start long, token_ids array<int>"


class Shard:
    """One shard, opened for lookups."""

    def __init__(self, record: dict):
        self.starts = np.frombuffer(record["starts"], np.int64)
        self.sizes = np.frombuffer(record["sizes"], np.int64)
        self.fingerprints = np.frombuffer(record["fingerprints"], "<u4")
        self.table = PerfectHash(len(self.starts), record["seed"], np.frombuffer(record["displacements"], np.int64))
        self.payload = np.frombuffer(record["payload"], f"<u{record['id_bytes']}")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(found, start, size) of each hash key."""
        slots = self.table.slots(keys)
        return self.fingerprints[slots] == _fingerprint(keys), self.starts[slots], self.sizes[slots]


def read_documents(spark: SparkSession, path: str, ids: list[int] | None = None,
                   each: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None, schema: str = DOCUMENT) -> DataFrame:
    """(doc_id, part, part_start, token_ids) of the stored documents, found through the index.

    With ``ids``, a stated set of keys, only shards whose key range holds one
    of them are read; of a repeated id, the first copy in each shard is returned.
    ``each`` turns every batch of documents into one of ``schema`` where it is
    read, which spares moving token ids that only a summary needs.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    if ids is not None:
        ids = sorted(set(ids))
        shards = shards.where(F.exists(F.array(*map(F.lit, ids)).cast("array<bigint>"),
                                       lambda i: (i >= F.col("first_key")) & (i <= F.col("last_key")))) if ids else shards.limit(0)

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                record = batch.slice(row, 1).to_pylist()[0]
                shard, wanted = Shard(record), record["keys"] if ids is None else ids
                found, starts, sizes = shard.find(_hash_keys(wanted))
                at = np.flatnonzero(found)
                tokens = [shard.payload[starts[i]:starts[i] + sizes[i]].astype(np.int32) for i in at]
                ends = np.cumsum([0, *map(len, tokens)])
                found_documents = pa.RecordBatch.from_arrays([
                    pa.array([wanted[i] for i in at], pa.int64()), pa.array([record["part"]] * len(at), pa.int32()),
                    pa.array(record["part_start"] + starts[at], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *tokens]))),
                ], ["doc_id", "part", "part_start", "token_ids"])
                yield found_documents if each is None else each(found_documents)

    return shards.mapInArrow(fn, schema)


def part_offsets(spark: SparkSession, path: str) -> DataFrame:
    """(part, before): the ids stored by all earlier parts; one row per writing task."""
    totals = spark.read.schema(SHARD).parquet(path).groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = F.expr("aggregate(filter(all, t -> t.part < part), 0L, (s, t) -> s + t.n)")
    every = totals.agg(F.collect_list(F.struct("part", "n")).alias("all"))
    return every.select("all", F.explode("all").alias("own")).select("all", "own.part").select("part", earlier.alias("before"))


def vocabulary_file(folder: str | None = None) -> str:
    """The tokenizer's path in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and store every document, then read each back: its place, length and checksum."""
    path = f"{run_folder(spark, 'token_store')}/shards"
    with open(vocabulary_file(), encoding="utf-8") as f:
        write_token_store(read_table(spark, folder, "documents"), path, f.read())

    def summary(batch: pa.RecordBatch) -> pa.RecordBatch:
        documents = [ids.values.to_numpy() for ids in batch.column(3)]
        return pa.RecordBatch.from_arrays([
            *batch.columns[:3], pa.array(map(len, documents), pa.int64()),
            pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for ids in documents], pa.int64()),
        ], ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    read = read_documents(spark, path, each=summary, schema="doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return read.join(part_offsets(spark, path), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")

"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

The distinct words of a slice of the corpus lie side by side as chains of
tokens. An inverted index leads from each mergeable pair, named by the rank of
the token it makes, to the positions where it occurs. Ranks are taken in
ascending order; each merge touches only its positions and their neighbours,
whose new pairs enter the index. Every word thus ends in the tokens it would
get alone.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import map_batches, read_table

#: How texts are split into words before merging; the published pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Distinct words a worker remembers before it starts anew; this bounds its memory, not its input.
WORDS_KEPT = 150_000
TEXT_AT_ONCE = 2_000_000
_NONE = np.int64(1 << 40)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes lists of words by one replay of the merges, and decodes ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.first = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.size = max(ranks.values()) + 2  # the last number stands for a border between words
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.made = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(left), _NONE)
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.made[at], _NONE)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word; a word that is a token itself is that token."""
        out = [[self.ranks[w]] if w in self.ranks else [] for w in words]
        todo = [i for i, ids in enumerate(out) if not ids and words[i]]
        if todo:
            for i, ids in zip(todo, self._replay([words[i] for i in todo])):
                out[i] = ids
        return out

    def _replay(self, words: list[bytes]) -> list[list[int]]:
        border = self.size - 1
        raw = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", dtype=np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        borders = np.concatenate([[0], np.cumsum(sizes + 1)])
        token = self.first[raw]
        token[borders] = border
        after = np.arange(1, len(token) + 1)
        before = np.arange(-1, len(token) - 1)
        pair = np.full(len(token), _NONE)
        pair[:-1] = self._pair_ranks(token[:-1], token[1:])
        alive = np.ones(len(token), dtype=bool)

        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def enter(positions: np.ndarray) -> None:
            positions = positions[pair[positions] != _NONE]
            if not len(positions):
                return
            positions = positions[np.argsort(pair[positions], kind="stable")]
            found = pair[positions]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for rank, part in zip(found[np.concatenate([[0], cuts])].tolist(), np.split(positions, cuts)):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank].append(part)

        enter(np.arange(len(token)))
        while queue:
            rank = heapq.heappop(queue)
            parts = index.pop(rank)
            at = np.concatenate(parts)
            at = at[pair[at] == rank]
            follows = pair[before[at]] == rank  # overlaps the same pair to its left, which goes first
            if follows.any():
                enter(at[follows])
                at = at[~follows]
            if not len(at):
                continue
            gone = after[at]
            token[at] = rank
            alive[gone] = False
            pair[gone] = _NONE
            after[at] = after[gone]
            before[after[at]] = at
            touched = np.concatenate([before[at], at])
            pair[touched] = self._pair_ranks(token[touched], token[after[touched]])
            enter(touched)

        alive[borders] = False
        ids = token[alive].tolist()
        ends = np.cumsum(alive)[borders].tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


class WordTable(dict):
    """Numbers for words in order of appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class TextEncoder:
    """Encodes whole texts, replaying merges only for words not met before."""

    def __init__(self, replay: MergeReplay, pattern: str):
        self.replay, self.split = replay, regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.numbers = WordTable()
        self.ids = np.zeros(0, np.int32)  # the tokens of all words, one after the other
        self.ends = np.zeros(1, np.int64)  # where those of each word end, after a leading 0

    def _learn(self) -> None:
        new = [w.encode("utf-8", "surrogatepass") for w in islice(self.numbers, len(self.ends) - 1, None)]
        found = self.replay.encode(new)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, sizes.sum())])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.numbers) > WORDS_KEPT:
            self._forget()
        number = self.numbers.__getitem__
        numbered = [np.fromiter(map(number, self.split(text)), np.int64) for text in texts]
        self._learn()
        return [self._tokens(words) for words in numbered]

    def _tokens(self, words: np.ndarray) -> np.ndarray:
        starts, sizes = self.ends[words], self.ends[words + 1] - self.ends[words]
        total = np.cumsum(sizes)
        return self.ids[np.repeat(starts - total + sizes, sizes) + np.arange(total[-1] if len(total) else 0)]


@lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...], ids: tuple[int, ...], pattern: str) -> TextEncoder:
    """The encoder of a vocabulary, kept with the words it knows by each Python worker."""
    return TextEncoder(MergeReplay(dict(zip(tokens, ids))), pattern)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """The texts in runs of about TEXT_AT_ONCE characters."""
    start, chars = 0, 0
    for i, text in enumerate(texts, 1):
        chars += len(text)
        if chars >= TEXT_AT_ONCE or i == len(texts):
            yield texts[start:i]
            start, chars = i, 0


def rank_file(folder: str | None = None) -> str:
    """The vocabulary's path in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids) for every row: the byte-level BPE tokens of its whole text, without special tokens.

    A null text counts as empty and has no tokens.
    """
    tokens, numbers = tuple(ranks), tuple(ranks.values())

    def fn(batch: pa.RecordBatch, encoder: TextEncoder) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        found = [ids for part in _slices(texts) for ids in encoder.encode(part)]
        ends = np.cumsum([0, *map(len, found)])
        values = pa.array(np.concatenate(found) if found else np.zeros(0, np.int32), pa.int32())
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        return pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(source, fn, "doc_id long, ids array<int>", lambda: _encoder(tokens, numbers, pattern))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids, decoded): the bytes that the tokens of each row stand for."""
    bytes_of = {i: token for token, i in ranks.items()}

    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        decoded = [b"".join(map(bytes_of.__getitem__, ids.values.to_numpy().tolist())) for ids in batch.column(1)]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return map_batches(encoded.select("doc_id", "ids"), fn, "doc_id long, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: the number of tokens, and digests of the ids and of the bytes they decode to."""
    decoded = decode_ids(encode_texts(docs, ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return token_digests(read_table(spark, folder, "documents"), read_ranks(rank_file()))

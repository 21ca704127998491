"""Language identification by cross-parsing.

For each language a suffix automaton holds a sample of labelled text. A text
is parsed against it into phrases, each the longest match from where the last
one ended. Text of the same language is covered by few long phrases, so the
language that needs the fewest phrases, weighted by the logarithm of its
sample's length, wins.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import map_batches, read_table

UNKNOWN = "und"
#: Labelled documents sampled per language, and characters used of each.
SAMPLE_DOCS = 40
SAMPLE_CHARS = 500
#: Symbols parsed in one go; a phrase never crosses this border, for any language.
BLOCK = 256
BLOCKS_AT_ONCE = 8192

_END, _GAP, _RARE = 0, 1, 2  # padding, anything but letters, letters that no sample has


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``symbols``."""
    moves, links, lengths, last = [{}], [-1], [0], 0
    for s in symbols:
        new = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        p = last
        while p >= 0 and s not in moves[p]:
            moves[p][s] = new
            p = links[p]
        if p >= 0:
            q = moves[p][s]
            if lengths[q] == lengths[p] + 1:
                links[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                lengths.append(lengths[p] + 1)
                links.append(links[q])
                links[q] = links[new] = copy
                while p >= 0 and moves[p].get(s) == q:
                    moves[p][s] = copy
                    p = links[p]
        last = new
    return moves


def interleaved(automata: Sequence[list[dict[int, int]]], width: int) -> tuple[list[list[int]], np.ndarray, np.ndarray]:
    """The transitions of all automata in one pair of arrays, whose size grows with their number alone.

    Each state gets a place of its own, so that its transition on symbol ``s``
    lies at place + s, where ``owner`` holds the state's place and ``to`` the next
    state's. Rows are laid into the holes of others, those of most transitions first.
    """
    states = sorted(((a, k) for a, moves in enumerate(automata) for k in range(len(moves))), key=lambda s: -len(automata[s[0]][s[1]]))
    places = [[0] * len(moves) for moves in automata]
    taken, used, start, single = bytearray(4 * width), set(), width, False
    for a, k in states:
        symbols = list(automata[a][k]) or [_END]
        if len(symbols) == 1 and not single:
            start, single = width, True
        at = taken.find(0, start)
        while at - symbols[0] in used or any(taken[at - symbols[0] + s] for s in symbols):
            at = taken.find(0, at + 1)
            if at + 2 * width > len(taken):
                taken.extend(bytes(len(taken)))
        start, place = at, at - symbols[0]
        places[a][k] = place
        used.add(place)
        for s in symbols:
            taken[place + s] = 1
        if at + 3 * width > len(taken):
            taken.extend(bytes(len(taken)))
    size = max(used, default=0) + width
    owner, to = np.full(size, -1, np.int32), np.zeros(size, np.int32)
    for own, moves in zip(places, automata):
        for place, to_of in zip(own, moves):
            for s, k in to_of.items():
                owner[place + s], to[place + s] = place, own[k]
    return places, owner, to


class CrossParser:
    """Counts the phrases of texts against the labelled samples of all languages at once."""

    def __init__(self, samples: Mapping[str, Sequence[str]]):
        letters = sorted({c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha()})
        number = {c: i + 3 for i, c in enumerate(letters)}
        width = len(number) + 3
        points = map(chr, range(sys.maxunicode + 1))
        self.symbol_of = np.array([number.get(c.lower()[0], _RARE) if c.isalpha() else _GAP for c in points], np.min_scalar_type(width))
        self.languages = sorted(samples)
        automata, weights = [], []
        for language in self.languages:
            joined = []
            for text in samples[language]:
                joined += self.symbols(text).tolist() + [_RARE]
            moves = suffix_automaton(joined)
            automata.append([{s: to for s, to in to_of.items() if s != _RARE} for to_of in moves])
            weights.append(np.log2(len(joined) + 1))
        places, self.owner, self.to = interleaved(automata, width)
        self.roots = np.array([own[0] for own in places], np.int32)
        #: By language and symbol: where a new phrase that begins with the symbol stands.
        self.begun = np.repeat(self.roots[:, None], width, axis=1)
        for begun, own, moves in zip(self.begun, places, automata):
            for s, to in moves[0].items():
                begun[s] = own[to]
        self.weights = np.array(weights)

    def symbols(self, text: str) -> np.ndarray:
        """Letters as numbers, case ignored; each run of other characters as one gap."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        out = self.symbol_of[points]
        gap = out == _GAP
        return np.delete(out, np.flatnonzero(gap[1:] & gap[:-1]) + 1)

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrase counts by text and language."""
        rows, owner = [], []
        for i, text in enumerate(texts):
            s = self.symbols(text)
            blocks = -(-len(s) // BLOCK)
            padded = np.zeros(blocks * BLOCK, s.dtype)
            padded[:len(s)] = s
            rows.append(padded.reshape(blocks, BLOCK))
            owner.append(np.full(blocks, i))
        out = np.zeros((len(texts), len(self.languages)))
        if rows:
            lanes, owners = np.concatenate(rows), np.concatenate(owner)
            for at in range(0, len(lanes), BLOCKS_AT_ONCE):
                np.add.at(out, owners[at:at + BLOCKS_AT_ONCE], self._parse(lanes[at:at + BLOCKS_AT_ONCE]))
        return out

    def _parse(self, lanes: np.ndarray) -> np.ndarray:
        steps = np.ascontiguousarray(lanes.T).astype(np.int32)
        at = np.repeat(self.roots[:, None], lanes.shape[0], axis=1)
        ended = np.zeros(at.shape, np.int32)
        for symbols in steps:
            place = at + symbols
            missed = self.owner.take(place) != at
            at = np.where(missed, self.begun.take(symbols, axis=1), self.to.take(place))
            ended += missed
        return (ended + 1 - (steps == _END).sum(axis=0)).T  # padding is never matched

    def classify(self, texts: list[str]) -> list[tuple[str, float]]:
        """The language of each text and how far it leads: 1 less the ratio of its cost to the next one's."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        cost = self.phrases(texts) * self.weights
        best = cost.argmin(axis=1)
        if len(self.languages) == 1:
            return [(self.languages[0], 1.0)] * len(texts)
        two = np.partition(cost, 1, axis=1)
        lead = 1 - two[:, 0] / two[:, 1]
        return [(self.languages[b], float(s)) for b, s in zip(best, lead)]


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, tuple[str, ...]], ...]) -> CrossParser:
    """The parser of a sample, built once per Python worker."""
    return CrossParser(dict(samples))


def labelled_sample(docs: DataFrame, text_col: str, lang_col: str, order_col: str) -> dict[str, list[str]]:
    """At most SAMPLE_DOCS texts per language, cut to SAMPLE_CHARS, in the order of a hash of ``order_col``.

    The label ``und`` names no language, so its texts are no sample.
    """
    rows = docs.where((F.col(lang_col) != UNKNOWN) & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).cast("string").alias("lang"), F.substring(text_col, 1, SAMPLE_CHARS).alias("text"),
        F.xxhash64(F.col(order_col), F.lit(1)).alias("place"))
    first = Window.partitionBy("lang").orderBy("place", "text")
    sample = defaultdict(list)
    for row in rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= SAMPLE_DOCS).collect():
        sample[row["lang"]].append((row["n"], row["text"]))
    return {lang: [text for _, text in sorted(texts)] for lang, texts in sample.items()}


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _classify(texts: list[str | None], parser: CrossParser) -> list[tuple[str, float]]:
    out = [(UNKNOWN, 0.0)] * len(texts)
    known = [i for i, t in enumerate(texts) if _has_letter(t)]
    for i, found in zip(known, parser.classify([texts[i] for i in known])):
        out[i] = found
    return out


def _frozen(samples: dict[str, list[str]]) -> tuple[tuple[str, tuple[str, ...]], ...]:
    return tuple((lang, tuple(texts)) for lang, texts in sorted(samples.items()))


def predict_language(docs: DataFrame, samples: dict[str, list[str]], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there is no labelled sample. Equal costs go to the language first
    in the alphabet, with score 0.
    """
    held = _frozen(samples)

    def fn(batch: pa.RecordBatch, parser: CrossParser) -> pa.RecordBatch:
        found = _classify(batch.column(1).to_pylist(), parser)
        langs, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
        return pa.RecordBatch.from_arrays([batch.column(0), langs, scores], ["doc_id", "lang_pred", "score"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(source, fn, "doc_id long, lang_pred string, score double", lambda: _parser(held))


def in_known_language(docs: DataFrame, samples: dict[str, list[str]], text_col: str = "text",
                      lang_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is in a language: all but null texts and those without a letter.

    ``lang_col`` then names the language that the text itself shows, whatever
    label the row had. Without a labelled sample no language has a name; texts
    with letters stay, with the labels they have.
    """
    held, place = _frozen(samples), docs.columns.index(text_col)
    label = None if lang_col is None else docs.columns.index(lang_col)

    def fn(batch: pa.RecordBatch, parser: CrossParser) -> pa.RecordBatch:
        texts = batch.column(place).to_pylist()
        if not parser.languages:
            return batch.filter(pa.array(map(_has_letter, texts), pa.bool_()))
        found = [lang for lang, _ in _classify(texts, parser)]
        if label is not None:
            batch = batch.set_column(label, lang_col, pa.array(found, pa.string()))
        return batch.filter(pa.array([lang != UNKNOWN for lang in found], pa.bool_()))

    return map_batches(docs, fn, docs.schema, lambda: _parser(held))


def is_held_out(id_col: str = "doc_id"):
    """A quarter of the documents, chosen by a checksum of the id, never used for learning."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def learn_from(docs: DataFrame) -> dict[str, list[str]]:
    """The labelled sample of a document table, without its held-out quarter."""
    return labelled_sample(docs.where(~is_held_out()), "text", "lang", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, marking those never learned from."""
    docs = read_table(spark, folder, "documents")
    found = predict_language(docs, learn_from(docs))
    return found.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")

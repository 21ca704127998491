"""Personal data in text: fixed patterns, and a character-level tagger that learns from them.

The patterns find e-mail addresses, IPv4 addresses, payment cards and phone
numbers. A bidirectional LSTM with CRF transitions, trained in numpy on the
spans found in a sample, then adds spans that look alike but miss a rule, such
as a card number with a mistyped digit. It reads overlapping windows of
characters; their scores are averaged where windows overlap, and one best path
is decoded over each connected stretch, so spans never break at a window's end.
Every kind holds a digit or an @, so windows without either are left out.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.crf import Adam, best_tags, best_tags_of_long, gradients
from strata.llm.spans import (
    SPANS_SQL, Span, apart_from, as_arrow, masked, ordered, span_count, span_text,
)
from strata.llm.tables import map_batches, read_table, sampled

KINDS = ("email", "ip", "card", "phone")

WINDOW, STRIDE = 64, 32
HIDDEN = 16
#: Characters of a stretch beyond which it is decoded in blocks; this bounds memory and leaves the result as it is.
LONG = 1 << 15
#: Documents, and windows of them, that the tagger is trained on at most.
TRAIN_DOCS = 600
TRAIN_WINDOWS = 1000
STEPS = 240
BATCH = 96
#: The least number of characters of an added span.
SHORTEST = 7

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CUE = re.compile(r"[0-9@]")
_CUES = re.compile(r"[0-9@]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


# Patterns -------------------------------------------------------------------

def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Matches of ``[A-Za-z0-9._%+-]+`` @ domain, found from each @ so that long words cost no search."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return out


def pattern_spans(text: str) -> list[Span]:
    """The spans that the fixed patterns find, kind by kind from left to right, in reading order."""
    if not _CUE.search(text):
        return []
    out = _emails(text)
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m.group())
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            out.append(("phone", *m.span()))
    return ordered(out, KINDS)


# Tagger ---------------------------------------------------------------------

_MARKS = "\n @.-_+()%:/\"'=,;#"
_PAD, _OTHER, _DIGIT, _LOWER, _UPPER = range(5)
SYMBOLS = 5 + len(_MARKS)
TAGS = 1 + 2 * len(KINDS)  # outside, then begin and inside of each kind


def _symbol_table() -> np.ndarray:
    table = np.full(256, _OTHER, np.int8)
    for chars, symbol in (("0123456789", _DIGIT), ("abcdefghijklmnopqrstuvwxyz", _LOWER), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", _UPPER)):
        table[[ord(c) for c in chars]] = symbol
    table[[ord(c) for c in _MARKS]] = np.arange(5, SYMBOLS)
    return table


_SYMBOL = _symbol_table()


def stretches(text: str) -> list[tuple[int, int]]:
    """The connected parts of a text that lie within a stride of a digit or @."""
    out: list[tuple[int, int]] = []
    for m in _CUES.finditer(text):
        start, end = max(0, m.start() - STRIDE), min(len(text), m.end() + STRIDE)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


def _windows(text: str, start: int, end: int) -> np.ndarray:
    """Overlapping windows of symbols that cover a stretch, padded at its end."""
    codes = np.frombuffer(text[start:end].encode("latin-1", "replace"), np.uint8)
    count = max(1, -(-(len(codes) - STRIDE) // STRIDE))
    padded = np.full((count + 1) * STRIDE, _PAD, np.int8)
    padded[:len(codes)] = _SYMBOL[codes]
    return np.stack([padded[i * STRIDE:i * STRIDE + WINDOW] for i in range(count)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """A bidirectional character LSTM whose outputs score the tags of a CRF."""

    def __init__(self, params: dict[str, np.ndarray]):
        self.params = params

    @classmethod
    def fresh(cls, seed: int = 0) -> Tagger:
        draw = np.random.default_rng(seed)
        shapes = {"in_f": (SYMBOLS, 4 * HIDDEN), "in_b": (SYMBOLS, 4 * HIDDEN), "rec_f": (HIDDEN, 4 * HIDDEN),
                  "rec_b": (HIDDEN, 4 * HIDDEN), "out": (2 * HIDDEN, TAGS), "own": (SYMBOLS, TAGS), "moves": (TAGS, TAGS)}
        params = {k: draw.normal(0, 0.2, shape).astype(np.float32) for k, shape in shapes.items()}
        for tag in range(TAGS):  # an inside tag only follows a tag of its own kind
            if tag and tag % 2 == 0:
                params["moves"][[t for t in range(TAGS) if t not in (tag, tag - 1)], tag] = -50
        return cls(params)

    def _pass(self, symbols: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """Hidden states of one direction, (steps, windows, HIDDEN), read in that direction's order."""
        w_in, w_rec = self.params["in_" + way], self.params["rec_" + way]
        h = np.zeros((symbols.shape[1], HIDDEN), np.float32)
        c, states = h, np.empty((*symbols.shape, HIDDEN), np.float32)
        for t, s in enumerate(symbols):
            gates = h @ w_rec
            gates += w_in[s]
            gate, new = _sigmoid(gates[:, :3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN:])
            i, f, o = gate[:, :HIDDEN], gate[:, HIDDEN:2 * HIDDEN], gate[:, 2 * HIDDEN:]
            before, c = c, f * c + i * new
            squashed = np.tanh(c)
            if keep is not None:
                keep.append((h, before, i, f, o, new, squashed))
            states[t] = h = o * squashed
        return states

    def scores(self, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Tag scores of every character, (steps, windows, tags)."""
        s = np.ascontiguousarray(windows.T)
        forward = self._pass(s, "f", None if keep is None else keep.setdefault("f", []))
        backward = self._pass(s[::-1], "b", None if keep is None else keep.setdefault("b", []))[::-1]
        states = np.concatenate([forward, backward], axis=2)
        if keep is not None:
            keep["states"] = states
        return states @ self.params["out"] + self.params["own"][s]

    def _back(self, symbols: np.ndarray, d_states: np.ndarray, way: str, kept: list) -> dict[str, np.ndarray]:
        w_rec = self.params["rec_" + way]
        d_in, d_rec = np.zeros_like(self.params["in_" + way]), np.zeros_like(w_rec)
        d_h, d_c = np.zeros_like(d_states[0]), np.zeros_like(d_states[0])
        for t in range(len(symbols) - 1, -1, -1):
            h, before, i, f, o, new, squashed = kept[t]
            d_h = d_h + d_states[t]
            d_c = d_c + d_h * o * (1 - squashed ** 2)
            gates = np.concatenate([d_c * new * i * (1 - i), d_c * before * f * (1 - f),
                                    d_h * squashed * o * (1 - o), d_c * i * (1 - new ** 2)], axis=1)
            np.add.at(d_in, symbols[t], gates)
            d_rec += h.T @ gates
            d_h, d_c = gates @ w_rec.T, d_c * f
        return {"in_" + way: d_in, "rec_" + way: d_rec}

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int = STEPS, seed: int = 0) -> None:
        """Fit to windows and their tags, both (windows, characters), in small random batches."""
        adam, draw = Adam(self.params, 0.02), np.random.default_rng(seed)
        for step in range(steps):
            adam.rate = 0.02 * (1 - step / steps) + 0.001
            rows = draw.integers(0, len(windows), BATCH)
            keep: dict = {}
            s = np.ascontiguousarray(windows[rows].T)
            scores = self.scores(windows[rows], keep)
            _, d_scores, d_moves = gradients(scores, self.params["moves"], tags[rows].T, np.ones(s.shape, bool))
            d_scores = d_scores.astype(np.float32)
            d_own = np.zeros_like(self.params["own"])
            np.add.at(d_own, s, d_scores)
            d_states = d_scores @ self.params["out"].T
            grads = {"moves": d_moves.astype(np.float32), "own": d_own,
                     "out": np.tensordot(keep["states"], d_scores, ([0, 1], [0, 1]))}
            grads |= self._back(s, d_states[:, :, :HIDDEN], "f", keep["f"])
            grads |= self._back(s[::-1], d_states[::-1, :, HIDDEN:], "b", keep["b"])
            adam.step(grads)

    def find(self, texts: list[str]) -> list[list[Span]]:
        """The spans that the tagger sees in each text."""
        places = [(i, *part) for i, text in enumerate(texts) for part in stretches(text)]
        out: list[list[Span]] = [[] for _ in texts]
        places.sort(key=lambda p: p[2] - p[1])
        while places and places[-1][2] - places[-1][1] > LONG:
            i, start, end = places.pop()
            out[i] += _tag_spans(self._decode_long(texts[i], start, end)[:end - start], start)
        for group in _bounded(places):
            for (i, start, end), tags in zip(group, self._decode([_windows(texts[i], a, b) for i, a, b in group])):
                out[i] += _tag_spans(tags[:end - start], start)
        return out

    def _window_scores(self, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.scores(windows[a:a + 2048]) for a in range(0, len(windows), 2048)], axis=1).transpose(1, 0, 2)

    @staticmethod
    def _merged(scores: np.ndarray) -> np.ndarray:
        """Scores of one stretch, (characters, tags), from those of its windows, averaged where they overlap."""
        merged = np.zeros((len(scores) + 1, STRIDE, TAGS), np.float32)
        merged[:-1] += scores[:, :STRIDE]
        merged[1:] += scores[:, STRIDE:]
        merged[1:-1] /= 2
        return merged.reshape(-1, TAGS)

    def _decode(self, stretch_windows: list[np.ndarray]) -> np.ndarray:
        """Tags by stretch, with one best path each."""
        counts = [len(w) for w in stretch_windows]
        each = np.split(self._window_scores(np.concatenate(stretch_windows)), np.cumsum(counts)[:-1])
        scores = np.zeros(((max(counts) + 1) * STRIDE, len(counts), TAGS), np.float32)
        scores[:, :, 0] = 1e-3  # padding stays outside
        for column, own in enumerate(each):
            scores[:(len(own) + 1) * STRIDE, column] = self._merged(own)
        return best_tags(scores, self.params["moves"]).T

    def _decode_long(self, text: str, start: int, end: int) -> np.ndarray:
        """The tags of a long stretch, whose scores are computed part by part."""
        count = -(-(end - start - STRIDE) // STRIDE)

        def scores(a: int, b: int) -> np.ndarray:
            first, last = max(0, a // STRIDE - 1), min(count, b // STRIDE)  # windows that reach into the part
            windows = _windows(text, start + first * STRIDE, min(end, start + (last + 1) * STRIDE))
            return self._merged(self._window_scores(windows))[a - first * STRIDE:b - first * STRIDE]

        return best_tags_of_long(scores, (count + 1) * STRIDE, self.params["moves"])


def _bounded(places: list[tuple[int, int, int]], cells: int = 1 << 18) -> list[list[tuple[int, int, int]]]:
    """Stretches of like length in groups of at most ``cells`` padded characters."""
    groups: list[list[tuple[int, int, int]]] = []
    for place in places:
        if not groups or (len(groups[-1]) + 1) * (place[2] - place[1]) > cells:
            groups.append([])
        groups[-1].append(place)
    return groups


def _tag_spans(tags: np.ndarray, offset: int) -> list[Span]:
    inside = (tags > 0) & (tags % 2 == 0)
    starts, others = np.flatnonzero(tags % 2 == 1), np.r_[np.flatnonzero(~inside), len(tags)]
    ends = others[np.searchsorted(others, starts, side="right")]
    return [(KINDS[(tags[a] - 1) // 2], offset + a, offset + b) for a, b in zip(starts.tolist(), ends.tolist())]


def train_tagger(texts: list[str]) -> Tagger:
    """A tagger fitted to the pattern spans of ``texts``, in a bounded number of windows."""
    windows, tags = [], []
    for text in texts:
        labels = np.zeros(len(text) + WINDOW, np.int64)
        for kind, start, end in reversed(pattern_spans(text)):
            labels[start:end] = 2 + 2 * KINDS.index(kind)
            labels[start] -= 1
        for start, end in stretches(text):
            for k, window in enumerate(_windows(text, start, end)):
                at = start + k * STRIDE
                windows.append(window)
                tags.append(np.where(window == _PAD, 0, labels[at:at + WINDOW]))
    tagger = Tagger.fresh()
    if windows:
        rows = np.random.default_rng(0).permutation(len(windows))[:TRAIN_WINDOWS]
        tagger.train(np.stack(windows)[rows], np.stack(tags)[rows])
    return tagger


# Jobs -----------------------------------------------------------------------

def training_texts(docs: DataFrame, id_col: str, text_col: str) -> list[str]:
    """At most TRAIN_DOCS texts with a digit or @, cut to their surroundings, in the order of a hash of the id."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    first = sampled(docs, "id", F.col("text").rlike("[0-9@]"), TRAIN_DOCS, 2)
    near = F.concat_ws("\n", F.regexp_extract_all("text", F.lit(r"(?s).{0,40}[0-9@].{0,80}"), F.lit(0)))
    rows = first.select("place", F.substring(near, 1, 2000).alias("text")).collect()
    return [r["text"] for r in sorted(rows)]


def _stands_alone(text: str, span: Span) -> bool:
    """Whether a span is long enough and not a piece of a longer word or number."""
    _, start, end = span
    return end - start >= SHORTEST and not text[start - 1:start].isalnum() and not text[end:end + 1].isalnum()


def _spans_of(texts: list[str | None], tagger: Tagger | None) -> tuple[list[list[Span]], list[list[Span]]]:
    """Pattern spans, and all spans, of each text."""
    base, spans = [[] for _ in texts], [[] for _ in texts]
    cued = [i for i, t in enumerate(texts) if t and _CUE.search(t)]
    added = tagger.find([texts[i] for i in cued]) if tagger else [[] for _ in cued]
    for i, more in zip(cued, added):
        base[i] = pattern_spans(texts[i])
        spans[i] = ordered(base[i] + apart_from([s for s in more if _stands_alone(texts[i], s)], base[i]), KINDS)
    return base, spans


def _learn(docs: DataFrame, id_col: str, text_col: str) -> Tagger | None:
    texts = training_texts(docs, id_col, text_col)
    return train_tagger(texts) if texts else None


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, base, spans) for every row.

    ``base`` are the pattern spans, ``spans`` also those that the tagger adds
    where no pattern matched. A null text has no spans. Where no text has a
    digit or @ to learn from, there is nothing to find either.
    """
    tagger = _learn(docs, id_col, text_col)

    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _spans_of(batch.column(1).to_pylist(), tagger)
        return pa.RecordBatch.from_arrays([batch.column(0), *map(as_arrow, found)], ["doc_id", "base", "spans"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(source, fn, f"doc_id long, base {SPANS_SQL}, spans {SPANS_SQL}")


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text_col`` replaced by its kind, as in ``<EMAIL>``."""
    tagger, place = _learn(docs, id_col, text_col), docs.columns.index(text_col)

    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(place).to_pylist()
        clean = [masked(t, spans) if spans else t for t, spans in zip(texts, _spans_of(texts, tagger)[1])]
        return batch.set_column(place, text_col, pa.array(clean, pa.string()))

    return map_batches(docs, fn, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: pattern spans counted by kind with a digest, and all spans as text."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *(span_count("base", kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(span_text("base"), 256).alias("base_sha256"), span_text("spans").alias("spans"))

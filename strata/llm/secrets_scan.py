"""Secrets in text: fixed patterns, and a conditional random field over tokens.

The patterns find assignments to names such as ``password`` or ``api_key``,
access key ids, and long hexadecimal strings. A linear-chain CRF trained on
the spans of a sample tags the tokens of a line as secret begin, inside or
outside, from their shape, their neighbours and features of the whole file,
and adds secrets that the patterns miss. A secret found this way begins with a
token of eight or more characters; lines without one are left out.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.crf import Adam, best_tags, best_tags_of_long, gradients
from strata.llm.spans import SPANS_SQL, Span, apart_from, as_arrow, ordered, span_count, span_text
from strata.llm.tables import map_batches, read_table, sampled

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "secret")  # the last is what the tagger adds

SHORTEST = 8
#: Documents, and lines of them, that the tagger is trained on at most.
TRAIN_DOCS = 600
TRAIN_LINES = 1200
TRAIN_TOKENS = 48
EPOCHS = 60
#: Weights for the features of each role.
FEATURES = 1 << 12
#: Distinct tokens a task remembers before it starts anew; this bounds its memory, not its input.
TOKENS_KEPT = 300_000
#: Tokens decoded at a time, and those of a line beyond which it is decoded in blocks.
AT_ONCE, LONG = 1 << 19, 1 << 14

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_.-]{%d}" % SHORTEST)
_TOKEN = re.compile(r"[A-Za-z0-9+/_.-]+=*|[^\sA-Za-z0-9+/_.-]")
_REPEAT = re.compile(r"(.)\1+")
_SHAPE = {c: "9" if chr(c).isdigit() else "a" if chr(c).islower() else "A" for c in range(128) if chr(c).isalnum()}
_OUTSIDE, _BEGIN, _INSIDE = range(3)
_NEVER = np.float32(-50)


def pattern_matches(text: str) -> list[tuple[Span, int]]:
    """Each pattern span in reading order, with where its secret part starts."""
    out = []
    if ":" in text or "=" in text:
        out += [(("assign", *m.span()), m.start(2)) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    out += [(("access", *m.span()), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    out += [(("hex", *m.span()), m.start()) for m in _HEX.finditer(text)]
    return sorted(out, key=lambda s: (s[0][1], KINDS.index(s[0][0])))


def candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Start and text of each line that has a token a secret could begin with."""
    at = 0
    for line in text.split("\n"):
        if _LONG_TOKEN.search(line):
            yield at, line
        at += len(line) + 1


def may_begin(token: str) -> bool:
    return len(token) >= SHORTEST and any(map(str.isalnum, token[:64]))


def _form(token: str) -> tuple[str, int]:
    """The kinds of a token's characters in order, and how many differ, in quarters of their number."""
    start = token[:64]
    return start.translate(_SHAPE), len(set(start)) * 4 // len(start)


def _describe_form(plain: str, spread: int) -> list[str]:
    """What the tagger sees of a token's form: its shape, length and mix of characters."""
    kinds, shape = "".join(sorted(set(plain))), _REPEAT.sub(r"\1", plain)
    return [f"kinds {kinds}", f"shape {shape[:6]}", f"length {min(len(plain), 40) // 4} {kinds}", f"spread {spread} {kinds}"]


def _word(token: str) -> str:
    """The token itself as a feature, if it is short enough for a word."""
    return f"word {token.lower().rstrip('=') if len(token) < 16 else ''}"


def _describe_file(text: str) -> list[str]:
    """Features of the whole text that its tokens share."""
    digits = sum(text.count(d) for d in "0123456789") * 50 // (len(text) + 1)
    return [f"file size {len(text).bit_length() // 2}", f"file digits {min(digits, 4)}", f"file assigns {'=' in text}"]


def _slot(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % FEATURES


#: A token's own features count for its tag, and so do those of the two tokens before it and of the one after it.
ROLES = (0, 1, 2, -1)


def _with_neighbours(rows: np.ndarray) -> np.ndarray:
    """The scores of each token, from what every token adds by role; tokens lie along the first axis."""
    scores = rows[..., 0, :].copy()
    for role, shift in enumerate(ROLES[1:], 1):
        if shift > 0:
            scores[shift:] += rows[:-shift, ..., role, :]
        else:
            scores[:shift] += rows[-shift:, ..., role, :]
    return scores


def _by_role(d_scores: np.ndarray) -> np.ndarray:
    """Gradients for what every token adds by role, from those of the scores."""
    rows = np.zeros((*d_scores.shape[:-1], len(ROLES), 3), d_scores.dtype)
    rows[..., 0, :] = d_scores
    for role, shift in enumerate(ROLES[1:], 1):
        if shift > 0:
            rows[:-shift, ..., role, :] = d_scores[shift:]
        else:
            rows[-shift:, ..., role, :] = d_scores[:shift]
    return rows


class _Tokens(dict):
    """Numbers tokens, and keeps what each adds to its own scores and to those of its neighbours, by role."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.by_slot = weights
        self.rows = np.zeros((1024, len(ROLES), 3), np.float32)
        self.of_form: dict[tuple[str, int], np.ndarray] = {}

    def __missing__(self, token: str) -> int:
        number = len(self)
        if number == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        form = _form(token)
        shared = self.of_form.get(form)
        if shared is None:
            shared = self.of_form[form] = self.by_slot[list(map(_slot, _describe_form(*form)))].sum(axis=0)
        np.add(shared, self.by_slot[_slot(_word(token))], out=self.rows[number])
        if not may_begin(token):
            self.rows[number, 0, _BEGIN] += _NEVER
        self[token] = number
        return number


class SecretTagger:
    """Scores tokens by summed feature weights (feature, role, tag) and decodes lines by Viterbi."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves, self.known = weights, moves, _Tokens(weights)

    def line_scores(self, tokens: list[str], file_scores: np.ndarray) -> np.ndarray:
        numbers = np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens))
        return _with_neighbours(self.known.rows[numbers]) + file_scores

    def _long_line_tags(self, line: str, file_scores: np.ndarray) -> np.ndarray:
        """The tags of a line of many tokens, of which only the places are held."""
        starts, ends = (np.fromiter((place(m) for m in _TOKEN.finditer(line)), np.int32) for place in (re.Match.start, re.Match.end))

        def scores(a: int, b: int) -> np.ndarray:
            first, last = max(0, a - 2), min(len(starts), b + 1)  # tokens whose neighbours count
            tokens = [line[x:y] for x, y in zip(starts[first:last].tolist(), ends[first:last].tolist())]
            if len(self.known) > TOKENS_KEPT:
                self.known = _Tokens(self.weights)
            return self.line_scores(tokens, file_scores)[a - first:b - first]

        return best_tags_of_long(scores, len(starts), self.moves)

    def find(self, texts: list[str]) -> list[list[Span]]:
        """The secrets that the tagger sees in each text."""
        out: list[list[Span]] = [[] for _ in texts]
        held, size = [], 0
        for i, text in enumerate(texts):
            if len(self.known) > TOKENS_KEPT:
                self.known = _Tokens(self.weights)
            file_scores = None
            for at, line in candidate_lines(text):
                if file_scores is None:
                    file_scores = self.weights[list(map(_slot, _describe_file(text))), 0].sum(axis=0)
                if len(line) > LONG:
                    out[i] += _tag_spans(self._long_line_tags(line, file_scores), line, at)
                else:
                    held.append((i, at, line, self.line_scores(_TOKEN.findall(line), file_scores)))
                    size += len(held[-1][3])
            if size > AT_ONCE:
                self._decode(held, out)
                held, size = [], 0
        self._decode(held, out)
        return out

    def _decode(self, lines: list[tuple[int, int, str, np.ndarray]], out: list[list[Span]]) -> None:
        """Add the spans of ``lines`` to those of their texts; lines of like length are decoded together."""
        lines.sort(key=lambda line: -len(line[3]))
        while lines:
            width = max(1, (AT_ONCE >> 2) // len(lines[0][3]))
            group, lines = lines[:width], lines[width:]
            scores = np.full((len(group[0][3]), len(group), 3), _NEVER)
            scores[:, :, _OUTSIDE] = 0
            for column, line in enumerate(group):
                scores[:len(line[3]), column] = line[3]
            tags = best_tags(scores, self.moves)
            for column in np.flatnonzero(tags.any(axis=0)):
                i, at, line, own = group[column]
                out[i] += _tag_spans(tags[:len(own), column], line, at)


def _tag_spans(tags: np.ndarray, line: str, offset: int) -> list[Span]:
    """The spans of a line's tags; the places of its tokens are looked up again, as few lines have any."""
    out: list[Span] = []
    if tags.any():
        before = _OUTSIDE
        for tag, token in zip(tags.tolist(), _TOKEN.finditer(line)):
            if tag == _BEGIN:
                out.append(("secret", offset + token.start(), offset + token.end()))
            elif tag == _INSIDE and out and before != _OUTSIDE:
                out[-1] = (*out[-1][:2], offset + token.end())
            before = tag
    return out


def train_tagger(texts: list[str]) -> SecretTagger | None:
    """A tagger fitted to the pattern spans of ``texts``; None if no line has a candidate.

    Lines with a secret make up half of those it learns from at most, so that
    ordinary words are seen often enough.
    """
    features, of_file, tags = [], [], []
    for text in texts:
        secret = [(inner, span[2]) for span, inner in pattern_matches(text)]
        shared = list(map(_slot, _describe_file(text)))
        for at, line in candidate_lines(text):
            tokens = list(_TOKEN.finditer(line))
            starts = [s[0] - at for s in secret if at <= s[0] < at + len(line)]
            first = sum(t.end() <= starts[0] for t in tokens) if starts else 0
            tokens = tokens[max(0, first - TRAIN_TOKENS // 2):][:TRAIN_TOKENS]
            rows = np.full((TRAIN_TOKENS, 5), FEATURES, np.int64)  # the slot after the last is empty
            labels, before = np.full(TRAIN_TOKENS, -1), None
            for k, token in enumerate(tokens):
                rows[k] = list(map(_slot, [*_describe_form(*_form(token.group())), _word(token.group())]))
                inside = next((s for s in secret if s[0] <= at + token.start() < s[1]), None)
                labels[k] = _OUTSIDE if inside is None else _INSIDE if inside == before else _BEGIN
                before = inside
            features.append(rows)
            of_file.append(shared)
            tags.append(labels)
    if not features:
        return None
    order = np.random.default_rng(0).permutation(len(features))
    secret = np.array([(t > _OUTSIDE).any() for t in tags])[order]
    chosen = np.r_[order[secret][:TRAIN_LINES // 2], order[~secret]][:TRAIN_LINES]
    slots = np.ascontiguousarray(np.stack(features)[chosen].transpose(2, 1, 0))
    shared, labels = np.array(of_file)[chosen].T, np.stack(tags)[chosen].T
    params = {"weights": np.zeros((FEATURES + 1, len(ROLES), 3), np.float32), "moves": np.zeros((3, 3), np.float32)}
    params["moves"][_OUTSIDE, _INSIDE] = _NEVER
    adam = Adam(params, 0.1)
    for _ in range(EPOCHS):
        weights = params["weights"]
        scores = _with_neighbours(sum(weights[own] for own in slots)) + sum(weights[own, 0] for own in shared)
        _, d_scores, d_moves = gradients(scores, params["moves"], np.maximum(labels, 0), labels >= 0)
        d_weights = 1e-4 * weights
        by_role, by_file = _by_role(d_scores), d_scores.sum(axis=0)
        for role, tag in np.ndindex(weights.shape[1:]):
            added = by_role[..., role, tag].ravel()
            d_weights[:, role, tag] += sum(np.bincount(own.ravel(), added, FEATURES + 1) for own in slots)
        for tag in range(3):
            d_weights[:, 0, tag] += sum(np.bincount(own, by_file[:, tag], FEATURES + 1) for own in shared)
        d_weights[FEATURES] = 0
        adam.step({"weights": d_weights, "moves": d_moves.astype(np.float32)})
    return SecretTagger(params["weights"][:FEATURES], params["moves"])


def training_texts(docs: DataFrame, id_col: str, text_col: str) -> list[str]:
    """At most TRAIN_DOCS texts with a candidate, cut to the lines around it and its beginning, in the order of a hash of the id."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    first = sampled(docs, "id", F.col("text").rlike("[0-9][A-Za-z0-9+/_.-]{4,}"), TRAIN_DOCS, 3)
    near = F.concat_ws("\n", F.regexp_extract_all("text", F.lit(r"[^0-9\n]{0,80}+[0-9].{0,60}"), F.lit(0)), F.substring("text", 1, 400))
    rows = first.select("place", F.substring(near, 1, 2400).alias("text")).collect()
    return [r["text"] for r in sorted(rows)]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, base, spans) for every row.

    ``base`` are the pattern spans, ``spans`` also the secrets that the tagger
    adds where no pattern matched. A null text has no spans. Without any
    candidate to learn from, only patterns count.
    """
    tagger = train_tagger(training_texts(docs, id_col, text_col))
    model = (tagger.weights, tagger.moves) if tagger else None

    def fn(batch: pa.RecordBatch, held: SecretTagger | None) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        base = [[span for span, _ in pattern_matches(t)] for t in texts]
        added = held.find(texts) if held else [[] for _ in texts]
        spans = [ordered(b + apart_from(a, b), KINDS) for a, b in zip(added, base)]
        return pa.RecordBatch.from_arrays([batch.column(0), as_arrow(base), as_arrow(spans)], ["doc_id", "base", "spans"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(source, fn, f"doc_id long, base {SPANS_SQL}, spans {SPANS_SQL}",
                       lambda: SecretTagger(*model) if model else None)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: pattern spans counted by kind with a digest, and all spans as text."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", *(span_count("base", kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
                        F.sha2(span_text("base"), 256).alias("base_sha256"), span_text("spans").alias("spans"))

"""Scores texts by a log-bilinear language model and by plain word counts.

Words are counted over all training texts. The most frequent get classes of
their own, the others share one, within which a word's share is that of its
count. A log-bilinear model predicts the class of each word from the two before
it: their vectors, each turned by the matrix of its place, add up to a vector
that is compared with those of all classes. It is trained by noise-contrastive
estimation. Every task trains a copy on its own part of the texts, and the
copies are averaged by how many words each has seen.

As the two places only add up, the sums over all classes that make the model's
scores probabilities are, for all pairs of words at once, one product of two
matrices. Each task computes it once and then only looks values up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import collection_off, map_batches, read_table, stored
from strata.llm.words import word_lists

#: Words whose counts every task holds, at most; the others' counts are joined.
HEAD = 1 << 16
#: Classes of the model: one for all rarer words, one for the end of a text, and the most frequent words.
CLASSES = 1024
_RARE, _END = 0, 1
WIDTH = 16
NOISE, BATCH, RATE = 64, 1024, 0.1
#: Words from which repeated contexts are gathered before the model learns from them.
GATHERED = 1 << 20
#: Words a task remembers before it starts anew; this bounds its memory, not its input.
WORDS_KEPT = 500_000

#: The count of text ends has this key; no word has.
END_KEY = 0
_COLUMNS = [f"v{i}" for i in range(64)]


# Words ----------------------------------------------------------------------

def word_key(word: bytes) -> int:
    """A word's 64-bit hash; among a billion words the chance that any two share one is about 3%."""
    key = xxhash.xxh3_64_intdigest(word) or 1
    return key - (1 << 64) if key >> 63 else key


class Words(dict):
    """Numbers words: the given keys in their order, then all others as they come."""

    def __init__(self, head: np.ndarray):
        super().__init__()
        self.head, self.first = {key: i for i, key in enumerate(head.tolist())}, len(head)
        self.others: list[int] = []

    def __missing__(self, word: bytes) -> int:
        key = word_key(word)
        number = self.head.get(key)
        if number is None:
            number = self.first + len(self.others)
            self.others.append(key)
        self[word] = number
        return number

    def of_text(self, text: bytes) -> np.ndarray:
        """The numbers of a text's words, A-Z lower-cased."""
        parts = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in word_lists(text.lower())]
        return np.concatenate(parts) if parts else np.empty(0, np.int64)

    def restart_if_full(self) -> bool:
        if len(self) <= WORDS_KEPT:
            return False
        self.clear()
        self.others.clear()
        return True


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word, by its key, and the end of a text occur in ``texts`` (text binary)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, ends = Words(np.empty(0, np.int64)), np.zeros(0, np.int64), 0

        def found() -> pa.RecordBatch:
            keys = np.array([END_KEY, *words.others], np.int64)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.r_[ends, counts])], ["word", "n"])

        with collection_off():
            for batch in batches:
                ends += batch.num_rows
                if batch.num_rows:
                    found_now = np.concatenate([words.of_text(text.as_py() or b"") for text in batch.column(0)])
                    counts = np.bincount(found_now, minlength=len(words.others)) + np.pad(counts, (0, len(words.others) - len(counts)))
                if len(words) > WORDS_KEPT:
                    yield found()
                    words.restart_if_full()
                    counts, ends = np.zeros(0, np.int64), 0
            if ends:
                yield found()

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


class Counts(NamedTuple):
    """Counts of the most frequent words and totals over all: a text's end is the first of ``keys``, then the commonest."""

    keys: np.ndarray
    n: np.ndarray
    tokens: int
    distinct: int

    @property
    def own_class(self) -> int:
        """How many of ``keys`` have a class of their own."""
        return min(len(self.keys), CLASSES - 1)

    def prior(self) -> np.ndarray:
        """The share of each class, by counts raised by a half."""
        own = self.n[:self.own_class] + 0.5
        return np.r_[self.rare_total(), own] / (self.rare_total() + own.sum())

    def rare_total(self) -> float:
        seen = int((self.n[:self.own_class] > 0).sum())
        return self.tokens - self.n[:self.own_class].sum() + 0.5 * (self.distinct - seen + 1)


def most_frequent(counts: DataFrame) -> Counts:
    """The words above the lowest count that at most HEAD words exceed; only they and a short list of counts are gathered."""
    total = counts.agg(F.sum("n"), F.count("*")).first()
    step = F.floor(F.log2("n") * 32)
    steps = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    above = np.cumsum([s["count"] for s in steps])
    fitting = int(np.searchsorted(above, HEAD, side="right"))
    lowest = steps[fitting - 1]["step"] if fitting else 1 << 20
    table = counts.where((step >= lowest) | (F.col("word") == END_KEY)).toArrow()
    keys, n = (table.column(c).to_numpy() for c in ("word", "n"))
    words = keys != END_KEY
    order = np.lexsort((keys[words], -n[words]))
    return Counts(np.r_[END_KEY, keys[words][order]], np.r_[n[~words].sum(), n[words][order]], total[0] or 0, total[1])


# Model ----------------------------------------------------------------------

def _summed(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids`` and the sum of the rows of each."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    return ids[starts], np.add.reduceat(rows[order], starts, axis=0)


class LogBilinear:
    """Class vectors for words that predict (``seen``) and are predicted (``next``), a matrix for each place, and biases."""

    def __init__(self, params: dict[str, np.ndarray], prior: np.ndarray):
        self.params, self.log_prior = params, np.log(prior).astype(np.float32)
        self.steps = {k: np.full(v.shape, 1e-2, np.float32) for k, v in params.items()}
        self.reach, self.draw = np.cumsum(prior), np.random.default_rng(1)

    @classmethod
    def fresh(cls, prior: np.ndarray) -> LogBilinear:
        draw, size = np.random.default_rng(0), len(prior)
        return cls({"seen": draw.normal(0, 0.1, (size, WIDTH)).astype(np.float32), "next": draw.normal(0, 0.1, (size, WIDTH)).astype(np.float32),
                    "last": np.eye(WIDTH, dtype=np.float32), "before": np.eye(WIDTH, dtype=np.float32) / 2,
                    "bias": np.log(prior).astype(np.float32)}, prior)

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.params.values()])

    def refilled(self, values: np.ndarray) -> LogBilinear:
        """The same model with its parameters taken from what ``flat`` returns."""
        parts = np.split(values.astype(np.float32), np.cumsum([v.size for v in self.params.values()])[:-1])
        return LogBilinear({k: p.reshape(v.shape) for (k, v), p in zip(self.params.items(), parts)}, np.exp(self.log_prior))

    def learn(self, triples: np.ndarray) -> None:
        """One pass over words with the two before them, as numbers in base ``len(prior)``; repeated ones are taken together."""
        size = len(self.reach)
        codes, times = np.unique(triples, return_counts=True)
        order = self.draw.permutation(len(codes))
        codes, times = codes[order], times[order].astype(np.float32)
        for at in range(0, len(codes), BATCH):
            part = codes[at:at + BATCH]
            self._step(part // size ** 2, part // size % size, part % size, times[at:at + BATCH])

    def _step(self, before: np.ndarray, last: np.ndarray, word: np.ndarray, times: np.ndarray) -> None:
        p = self.params
        noise = np.minimum(np.searchsorted(self.reach, self.draw.random(NOISE)), len(self.reach) - 1)
        far, near, own = p["seen"][before], p["seen"][last], p["next"][word]
        guess = near @ p["last"] + far @ p["before"]
        # how far each true word, and each drawn one, is told from noise
        odds = p["bias"] - self.log_prior - np.float32(np.log(NOISE))
        true = times / (1 + np.exp(np.einsum("ij,ij->i", guess, own) + odds[word]))
        drawn = -times[:, None] / (1 + np.exp(-(guess @ p["next"][noise].T + odds[noise])))
        d_guess = true[:, None] * own + drawn @ p["next"][noise]
        grads = {"seen": np.zeros_like(p["seen"]), "next": np.zeros_like(p["next"]),
                 "last": near.T @ d_guess, "before": far.T @ d_guess}
        for name, ids, rows in (("next", word, true[:, None] * guess), ("next", noise, drawn.T @ guess),
                                ("seen", last, d_guess @ p["last"].T), ("seen", before, d_guess @ p["before"].T)):
            ids, rows = _summed(ids, rows)
            grads[name][ids] += rows
        size = len(self.reach)
        grads["bias"] = np.bincount(word, true, size) + np.bincount(noise, drawn.sum(axis=0), size)
        for name, grad in grads.items():
            grad = (grad / np.sqrt(times.sum())).astype(np.float32)
            self.steps[name] += grad * grad
            p[name] += RATE * grad / np.sqrt(self.steps[name])


class Probabilities:
    """Looks up normalised log10 probabilities of classes after any two classes."""

    def __init__(self, model: LogBilinear):
        seen, later, bias = (model.params[k].astype(np.float64) for k in ("seen", "next", "bias"))
        last, before = (seen @ model.params[k] @ later.T for k in ("last", "before"))
        last += bias
        tops = last.max(axis=1), before.max(axis=1)
        total = np.exp(last - tops[0][:, None]) @ np.exp(before - tops[1][:, None]).T
        self.total = ((np.log(total) + tops[0][:, None] + tops[1]) / np.log(10)).astype(np.float32)
        self.last, self.before = ((t / np.log(10)).astype(np.float32) for t in (last, before))

    def of(self, before: np.ndarray, last: np.ndarray, word: np.ndarray) -> np.ndarray:
        return self.last[last, word].astype(np.float64) + self.before[before, word] - self.total[last, before]


def _with_ends(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of all texts, each closed by number 0, and where each text starts."""
    parts, end = [], np.zeros(1, np.int64)
    for text in texts:
        parts += [words.of_text(text.as_py() or b""), end]
    lengths = np.array([len(p) + 1 for p in parts[::2]])
    return np.concatenate(parts), np.cumsum(lengths) - lengths


def _contexts(classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class two before and the one just before each word; a text starts after ends."""
    last = np.r_[_END, classes[:-1]]
    before = np.r_[_END, last[:-1]]
    before[starts] = _END
    return before, last


def _classes(numbers: np.ndarray, own_class: int) -> np.ndarray:
    return np.where(numbers < own_class, numbers + 1, _RARE)


def train(texts: DataFrame, counts: Counts) -> LogBilinear:
    """The model of all ``texts`` (text binary), trained where they lie."""
    fresh, keys, own_class = LogBilinear.fresh(counts.prior()), counts.keys[:counts.own_class], counts.own_class
    size = own_class + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words, held, seen = fresh.refilled(fresh.flat()), Words(keys), [], 0
        with collection_off():
            for batch in batches:
                if batch.num_rows:
                    words.restart_if_full()
                    numbers, starts = _with_ends(batch.column(0), words)
                    classes = _classes(numbers, own_class)
                    before, last = _contexts(classes, starts)
                    held.append((before * size + last) * size + classes)
                    seen += len(classes)
                if sum(map(len, held)) >= GATHERED:
                    model.learn(np.concatenate(held))
                    held = []
            if held:
                model.learn(np.concatenate(held))
        if seen:
            values = model.flat().astype(np.float64)
            rows = np.pad(values, (0, -len(values) % len(_COLUMNS))).reshape(-1, len(_COLUMNS)) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(np.full(len(rows), float(seen))),
                                              *map(pa.array, rows.T.copy())], ["place", "seen", *_COLUMNS])

    copies = texts.mapInArrow(run, ", ".join(["place long", "seen double", *(f"{c} double" for c in _COLUMNS)]))
    mean = copies.groupBy("place").agg(*((F.sum(c) / F.sum("seen")).alias(c) for c in _COLUMNS)).orderBy("place").toArrow()
    if not mean.num_rows:
        return fresh
    values = np.stack([mean.column(c).to_numpy() for c in _COLUMNS], axis=1).ravel()
    return fresh.refilled(values[:len(fresh.flat())])


# Scores ---------------------------------------------------------------------

class _Scorer:
    """What a task needs to score texts: words, their counts and the model's tables."""

    def __init__(self, counts: Counts, model: LogBilinear):
        self.words, self.own_class, self.tables = Words(counts.keys), counts.own_class, Probabilities(model)
        shares = np.log10(counts.n + 0.5)
        self.known = np.r_[counts.n > 0, False]
        self.base = np.r_[shares - np.log10(counts.tokens + 0.5 * (counts.distinct + 1)), 0]
        self.within = np.r_[shares - np.log10(counts.rare_total()), 0]  # the last is for words whose counts are joined
        self.within[:self.own_class] = 0
        self.row = TaskContext.get().partitionId() << 40

    def score(self, texts: pa.Array) -> list[pa.Array]:
        self.words.restart_if_full()
        numbers, starts = _with_ends(texts, self.words)
        classes = _classes(numbers, self.own_class)
        in_head = np.minimum(numbers, self.words.first)
        model = self.tables.of(*_contexts(classes, starts), classes) + self.within[in_head]
        rows = np.arange(self.row, self.row + len(texts))
        self.row += len(texts)
        # the other words of each text, once each
        others = np.flatnonzero(numbers >= self.words.first)
        text_of = np.searchsorted(starts, others, side="right") - 1
        pairs, times = np.unique(text_of << 40 | numbers[others] - self.words.first, return_counts=True)
        offsets = np.searchsorted(pairs >> 40, np.arange(len(texts) + 1)).astype(np.int32)
        keys = np.array(self.words.others, np.int64)[pairs & (1 << 40) - 1] if len(pairs) else np.empty(0, np.int64)
        other = pa.StructArray.from_arrays([pa.array(keys), pa.array(times.astype(np.int64))], ["word", "times"])
        return [pa.array(rows), pa.array(np.diff(np.r_[starts, len(numbers)])),
                pa.array(np.add.reduceat(self.known[in_head].astype(np.int64), starts)),
                pa.array(np.add.reduceat(self.base[in_head], starts)), pa.array(np.add.reduceat(model, starts)),
                pa.ListArray.from_arrays(pa.array(offsets), other)]


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    The model and the counts come from all rows for which ``held_out`` is not
    true. Words are runs of anything but ASCII white space, A-Z lower-cased; the
    end of a text counts as one more token. ``base_score`` is the log10
    probability of the text by word counts raised by a half, ``score`` that by
    the model; ``n_known`` tokens occur in the training rows.

    A null text is scored as an empty one. Repeated rows are scored, and learned
    from, each on its own. Without any training rows all words are equally
    unknown. Texts may be of any length. An empty table gives an empty result.
    """
    held = F.coalesce(held_out, F.lit(False))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), held.alias("held_out"),
                       F.col(text_col).cast("string").cast("binary").alias("text"))
    training = rows.where(~F.col("held_out")).select("text")
    counted = stored(word_counts(training), "language_model")
    counts = most_frequent(counted)
    model = train(training, counts)

    def fn(batch: pa.RecordBatch, scorer: _Scorer) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns[:2], *scorer.score(batch.column(2))], names)

    names = ["doc_id", "held_out", "row", "n_tokens", "n_known", "base_score", "score", "others"]
    schema = ("doc_id long, held_out boolean, row long, n_tokens long, n_known long, base_score double, score double, "
              "others array<struct<word: long, times: long>>")
    scored = stored(map_batches(rows, fn, schema, lambda: _Scorer(counts, model)), "language_model")

    times, n = F.col("o.times"), F.coalesce("n", F.lit(0))
    share, total = F.log10(n + 0.5), counts.tokens + 0.5 * (counts.distinct + 1)
    others = scored.select("row", F.explode("others").alias("o")).join(counted, F.col("o.word") == F.col("word"), "left")
    rest = others.groupBy("row").agg(
        F.sum(F.when(n > 0, times).otherwise(0)).alias("known"), F.sum(times * (share - F.lit(float(np.log10(total))))).alias("base"),
        F.sum(times * (share - F.lit(float(np.log10(counts.rare_total()))))).alias("model"))
    return scored.drop("others").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("model", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probabilities; one document in five, by a checksum of its id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(read_table(spark, folder, "documents"), held_out)

"""Repairs conversations to turns that alternate, with the cheapest edits.

A sound conversation is empty, or it is an optional system turn followed by
pairs of a user and an assistant turn. Turns are kept, given the other role, or
deleted, and empty turns are inserted. Blank turns and turns said before must
go; a turn that stops without an end mark may stay at a price.

Conversations are dealt out by id and sorted by turn. Each task then reads its
rows once, in order, and carries the state of a dynamic programme from one
Arrow batch to the next: the cheapest way to reach each of four ends. What has
to be read again once a conversation is over, the way taken to each end (four
bytes a turn) and the turns' text, moves to disk when it grows. So one giant
conversation needs no more memory than many small ones.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator
from functools import cache
from tempfile import SpooledTemporaryFile
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Bytes of one conversation that stay in memory before they go to disk.
HELD = 1 << 22
ROWS_OUT, CHARS_OUT = 5_000, 1 << 23

# Where a repaired conversation may stand: before its start, or after a turn of one of three roles.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT}
_FOLLOW = {"su", "ua", "au"}

_WHITE = " \t\n\v\f\r"
_EDITS = ["I" * inserted + edit for inserted in range(3) for edit in ("D", "K", "R", "")]

#: The cheapest ways so far: (state, cost above the cheapest, place in the order of their edits) of each state reached.
Ways = tuple[tuple[int, int, int], ...]


def fault(text: str, again: bool) -> str:
    """The first fault of a turn: blank, duplicate, truncated or none."""
    said = text.rstrip(_WHITE)
    if not said:
        return "blank"
    if again:
        return "duplicate"
    return "" if said[-1] in ".!?" else "truncated"


@cache
def _options(initial: str, found: str) -> list[tuple[int, int, int, str]]:
    """The best edits around one turn that lead from each state to each other: (from, to, cost, edits)."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in _NEXT:
        state = start
        for inserted in range(3):
            ways = [(state, DELETE, "D")]
            if found not in ("blank", "duplicate"):
                extra = CUT_OFF if found else 0
                ways.append((_NEXT[state], RELABEL + extra, "R"))
                if (state, initial) in _KEPT:
                    ways.append((_KEPT[state, initial], extra, "K"))
            for end, cost, edit in ways:
                offer = inserted * INSERT + cost, "I" * inserted + edit
                best[start, end] = min(offer, best.get((start, end), offer))
            state = _NEXT[state]
    return [(*ends, *offer) for ends, offer in best.items()]


@cache
def advance(ways: Ways, initial: str, found: str) -> tuple[Ways, int, bytes]:
    """The ways after one more turn, what the cheapest rose by, and for each state whence it was reached and how.

    Of equally dear ways to a state, the one whose edits come first in the
    alphabet stays. The edits of a turn end with the only one that uses it up,
    so no way's edits begin with all of another's, and the order of two ways
    never depends on what follows. Few different states occur, so each is
    worked out once.
    """
    so_far = {state: (cost, place) for state, cost, place in ways}
    offers: dict[int, tuple[int, int, str, int]] = {}
    for start, end, cost, edits in _options(initial, found):
        if start in so_far:
            offer = so_far[start][0] + cost, so_far[start][1], edits, start
            offers[end] = min(offer, offers.get(end, offer))
    least = min(offers.values())[0]
    ordered = sorted(offers, key=lambda end: offers[end][1:3])
    after = tuple((end, offers[end][0] - least, place) for place, end in enumerate(ordered))
    back = bytes(offers[end][3] << 4 | _EDITS.index(offers[end][2]) if end in offers else 0 for end in range(4))
    return after, least, back


class Repaired(NamedTuple):
    """What was wrong with a conversation, and the edits that mend it: Keep, Relabel (R), Delete, Insert."""

    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str


class Conversation:
    """The turns of one conversation, read in order."""

    def __init__(self) -> None:
        self.ways: Ways = ((_START, 0, 0),)
        self.cost = self.illegal = self.turns = 0
        self.faults = dict.fromkeys(("", "blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.before = None
        self.back, self.said = SpooledTemporaryFile(HELD), SpooledTemporaryFile(HELD)

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        found, initial = fault(text, again), role[:1]
        self.faults[found] += 1
        self.illegal += self.before is not None and self.before + initial not in _FOLLOW
        self.before = initial
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        self.ways, more, back = advance(self.ways, initial if initial in "sua" else "", found)
        self.cost += more
        self.back.write(back)
        pickle.dump((role, text), self.said, pickle.HIGHEST_PROTOCOL)

    def finish(self) -> Repaired:
        """The cheapest way to a sound end, by the way taken to each state."""
        ends = {_START: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}
        cost, _, edits, state = min((cost + INSERT * len(ends[s]), place, ends[s], s) for s, cost, place in self.ways)
        audit, at = bytearray(edits.encode()), self.back.tell()
        while at:
            size = min(at, 1 << 16)
            at -= size
            self.back.seek(at)
            block = self.back.read(size)
            for row in range(size - 4, -1, -4):
                step = block[row + state]
                audit += _EDITS[step & 15][::-1].encode()
                state = step >> 4
        audit.reverse()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return Repaired(gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal,
                        self.cost + cost, audit.decode())

    def repaired(self, audit: str) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of each turn that stays or is new."""
        self.said.seek(0)
        state = _START
        for edit in audit:
            role, text = ("", "") if edit == "I" else pickle.load(self.said)
            if edit != "D":
                state = _KEPT[state, role[:1]] if edit == "K" else _NEXT[state]
                yield edit, role if edit == "K" else _ROLE[state], text


def _in_order(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each conversation's rows together and in order, marked where role and text were said before; one shuffle."""
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))))
    same = Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = rows.repartition("id").withColumn("again", F.row_number().over(same) > 1)
    return marked.sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text", "again")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Conversation]]:
    current, own = None, None
    for batch in batches:
        for id_, turn, role, text, again in zip(*(column.to_pylist() for column in batch.columns)):
            if own is None or id_ != current:
                if own is not None:
                    yield current, own
                current, own = id_, Conversation()
            own.add(turn, role, text, again)
    if own is not None:
        yield current, own


def _for_each(rows: DataFrame, fn: Callable[[int | None, Conversation], Iterator[tuple[Any, ...]]], schema: str) -> DataFrame:
    """The rows that ``fn`` makes of each conversation, handed on in batches of bounded size."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"long": pa.int64(), "string": pa.string()}
        kinds = [types[field.split()[1]] for field in schema.split(", ")]
        held, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), kinds)], names)

        for id_, conversation in _conversations(batches):
            for row in fn(id_, conversation):
                held.append(row)
                size += len(row[-1])
                if len(held) >= ROWS_OUT or size >= CHARS_OUT:
                    yield batch()
                    held, size = [], 0
        if held:
            yield batch()

    return rows.mapInArrow(run, schema)


def repair_reports(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits, and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` each row's first fault, ``illegal`` neighbours whose roles may
    not follow each other. ``audit`` holds one letter an edit, in order; of
    equally cheap edits those first in the alphabet are taken.
    ``repaired_sha256`` is that of the lines ``role:text``.

    Rows are taken by turn, unnumbered ones first, then by role and text, so
    repeated rows are neighbours, and all but the first are duplicates. A null
    role or text counts as one space; rows without an id form a conversation of
    their own. Texts may be of any length. An empty table gives an empty result.
    """
    def report(id_: int | None, conversation: Conversation) -> Iterator[tuple[Any, ...]]:
        found, digest, line = conversation.finish(), hashlib.sha256(), ""
        for _, role, text in conversation.repaired(found.audit):
            digest.update(f"{line}{role}:{text}".encode("utf-8", "surrogatepass"))
            line = "\n"
        yield id_, *found[:-1], digest.hexdigest(), found.audit

    schema = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "repaired_sha256 string, audit string")
    return _for_each(_in_order(turns, id_col, turn_col, role_col, text_col), report, schema)


def repaired_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, turn, edit, role, text): the turns of every conversation after its repair, numbered from 0.

    ``edit`` says whether a turn was kept (K), given another role (R) or
    inserted (I). Rows are read as ``repair_reports`` reads them; a conversation
    of which nothing is left has no rows.
    """
    def rows(id_: int | None, conversation: Conversation) -> Iterator[tuple[Any, ...]]:
        for turn, row in enumerate(conversation.repaired(conversation.finish().audit)):
            yield id_, turn, *row

    schema = "conv_id long, turn long, edit string, role string, text string"
    return _for_each(_in_order(turns, id_col, turn_col, role_col, text_col), rows, schema)

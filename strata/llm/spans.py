"""Typed spans of text, shared by the operators that find them."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A span is (kind, start, end), in code points, end exclusive.
Span = tuple[str, int, int]


def ordered(spans: Sequence[Span], kinds: Sequence[str]) -> list[Span]:
    """By start, then by the kinds' order."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def apart_from(spans: Sequence[Span], taken: Sequence[Span]) -> list[Span]:
    """The ``spans`` that overlap none of ``taken``."""
    starts, ends = [], []
    for _, start, end in sorted(taken, key=lambda s: s[1]):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return [s for s in spans if (i := bisect_right(ends, s[1])) == len(ends) or starts[i] >= s[2]]


def masked(text: str, spans: Sequence[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in angle brackets."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


#: Spark and Arrow types of a list of spans.
SPANS_SQL = "array<struct<kind: string, start: bigint, end: bigint>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def as_arrow(rows: Sequence[Sequence[Span]]) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in rows], SPANS_ARROW)


def span_text(column: str) -> Column:
    """A column of spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def span_count(column: str, kind: str) -> Column:
    return F.size(F.filter(column, lambda s: s["kind"] == kind)).cast("long")

"""Splitting texts into words in bounded memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Bytes of a text that are split at a time.
PIECE = 1 << 20

_WHITE = re.compile(rb"[ \t-\r]")


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The runs of anything but ASCII white space, in order; a long text comes in several lists."""
    at = 0
    while at < len(text):
        cut = _WHITE.search(text, at + PIECE)
        end = cut.end() if cut else len(text)
        yield text[at:end].split()
        at = end

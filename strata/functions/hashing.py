"""Row fingerprints for change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(cols, sep: str = "||") -> Column:
    """Lower-case hex MD5 of the values as text joined by ``sep``, NULL as ''.

    ``concat_ws`` alone would skip NULLs and shift the fields, so every value
    is coalesced to '' first. Decimals of scale 0 print as plain integers.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.md5(F.concat_ws(sep, *parts))

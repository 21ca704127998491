"""Reading semi-structured (VARIANT) values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.parsing import rounded_whole


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_text(v: Column | str, path: str = "$") -> Column:
    """The value at ``path`` as compact JSON text with object keys sorted;
    NULL when the path is missing or holds JSON null."""
    return F.try_variant_get(_col(v), path, "string")


def json_entries(v: Column | str, path: str = "$") -> Column:
    """The object at ``path`` as a map of key to value (NULL when not an object)."""
    return F.try_variant_get(_col(v), path, "map<string,variant>")


def json_elements(v: Column | str, path: str = "$") -> Column:
    """The array at ``path`` as an array of values (NULL when not an array)."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def json_value(v: Column | str, path: str, kind: str) -> Column:
    """The value at ``path`` typed as ``kind``; a missing key or JSON null is NULL.

    ``kind`` is one of ``string``, ``long`` (numbers rounded half away from
    zero, numeric text converted), ``double``, ``boolean`` or ``date``
    (yyyy-MM-dd text). Keys are case-sensitive.
    """
    v = _col(v)
    if kind == "string":
        return F.try_variant_get(v, path, "string")
    if kind == "long":
        return rounded_whole(F.try_variant_get(v, path, "decimal(38,18)"), "bigint")
    if kind == "double":
        return F.try_variant_get(v, path, "double")
    if kind == "boolean":
        return F.try_variant_get(v, path, "boolean")
    if kind == "date":
        return F.try_to_date(F.try_variant_get(v, path, "string"), "yyyy-MM-dd")
    raise ValueError(f"unknown kind {kind!r}")

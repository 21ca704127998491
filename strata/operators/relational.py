"""Keyed deduplication, NULL-safe matching, set operations and ranking cuts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (give descending columns
    for "latest"). Include a unique column last for a deterministic winner.

    Catalyst turns the ``row_number() == 1`` filter into a per-partition group
    limit before the shuffle, so each task keeps one candidate per key.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def drop_heavy_repeats(df: DataFrame, keys: Sequence[str], newest: str, most: int = 1000) -> DataFrame:
    """``df`` without most rows that another of the same key, greater in ``newest``, replaces.

    Use it where ``latest_per_key`` follows a shuffle by only some of the
    ``keys``, so that a key repeated very often does not fill one task. The
    ``most`` keys with the most rows are looked up in a broadcast table, which
    never holds more; any other key has at most one in ``most`` of the rows.
    """
    sizes = df.groupBy(*keys).agg(F.max(newest).alias("_newest"), F.count("*").alias("_n")).where("_n > 1")
    heavy = F.broadcast(top_k(sizes, [F.desc("_n")], most))
    replaced = null_safe_equal(keys, "d", "h") & (F.col(f"d.{newest}") < F.col("h._newest"))
    return df.alias("d").join(heavy.alias("h"), replaced, "left_anti")


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b``; NULLs compare equal."""
    return a.subtract(b)


def null_safe_equal(cols: Sequence[str], left: str, right: str) -> Column:
    """All ``cols`` equal between aliases ``left`` and ``right``, NULL equal to NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``: a per-task top-k, then one merge of k×tasks rows."""
    return df.orderBy(*_cols(order)).limit(k)

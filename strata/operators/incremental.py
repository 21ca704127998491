"""Incremental loads: high-water marks, append, delete+insert and merge.

Each operator takes the target's current state and a batch and returns the
target's next state (or, for appends, the rows to add). Writing that state is
the caller's job; see ``strata.sources.sinks``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def high_water_mark(target: DataFrame | None, mark_col: str):
    """The greatest ``mark_col`` of the target, or None for an empty or absent one.

    One scalar comes back to the driver; Parquet min/max statistics make the
    scan cheap.
    """
    if target is None:
        return None
    return target.agg(F.max(mark_col)).first()[0]


def high_water_filter(batch: DataFrame, mark, src_col: str) -> DataFrame:
    """Rows strictly after ``mark``; every row when there is no mark yet.

    The mark is a literal, so the comparison reaches the scan as a pushed filter.
    """
    if mark is None:
        return batch
    return batch.where(F.col(src_col) > F.lit(mark))


def delete_insert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace every target row whose key occurs in the batch by the batch rows.

    Keys compare exactly; duplicates within the batch are all inserted.
    """
    batch_keys = batch.select(*keys).distinct()
    return target.join(batch_keys, list(keys), "left_anti").unionByName(batch)


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 as_of: Column, insert_col: str = "insert_dts",
                 update_col: str = "update_dts", null_keys_match: bool = False) -> DataFrame:
    """Upsert a batch with one row per key into a target keyed the same way.

    Matched keys take the batch's attributes, NULLs included, keep their
    ``insert_col`` and get ``update_col = as_of``; new keys get both stamps.
    Presence flags decide the side, so an update to NULL is not lost the way a
    per-column ``coalesce`` would lose it. Rows with a NULL key part never match,
    unless ``null_keys_match`` makes NULL equal NULL.
    """
    attrs = [c for c in batch.columns if c not in keys and c not in (insert_col, update_col)]
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    b = batch.withColumn("_in_b", F.lit(True)).alias("b")
    cond = F.lit(True)
    for k in keys:
        same = F.col(f"t.{k}").eqNullSafe(F.col(f"b.{k}")) if null_keys_match else F.col(f"t.{k}") == F.col(f"b.{k}")
        cond = cond & same
    joined = t.join(b, cond, "full_outer")
    from_b = F.col("b._in_b").isNotNull()
    from_t = F.col("t._in_t").isNotNull()
    out = [F.when(from_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
           for c in list(keys) + attrs]
    out.append(F.when(from_t, F.col(f"t.{insert_col}")).otherwise(as_of).alias(insert_col))
    out.append(F.when(from_b, as_of).otherwise(F.col(f"t.{update_col}")).alias(update_col))
    return joined.select(*out)


def fit_columns(batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The ``columns`` that a target takes from its source, whatever else the batch brings and in whatever order.

    New source columns are ignored; a batch that lacks a needed one is refused.
    """
    missing = [c for c in columns if c not in batch.columns]
    if missing:
        raise ValueError(f"the batch lacks the columns {', '.join(missing)}")
    return batch.select(*columns)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def running_high_water(batches: DataFrame, batch_col: str, value_col: str) -> DataFrame:
    """For each batch, the high-water mark its append run would see.

    The target of an append-only load with strict ``>`` admission only grows
    by rows above the previous mark, so after a run the mark is the greater of
    the old mark and the batch's own maximum. The mark a run sees is therefore
    the running maximum of earlier batch maxima (NULL before the first). The
    input is one row per batch, so the window over it is tiny.
    """
    per_batch = batches.groupBy(batch_col).agg(F.max(value_col).alias("_batch_max"))
    w = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.withColumn("_mark", F.max("_batch_max").over(w)).drop("_batch_max")

"""Slowly changing dimensions, version views and change feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.hashing import row_hash
from strata.operators.relational import null_safe_equal


def _differs(cols: Sequence[str], a: str, b: str, transform=None) -> Column:
    """Some column differs between struct aliases ``a`` and ``b`` (NULL-safe)."""
    cond = F.lit(False)
    for c in cols:
        x, y = F.col(f"{a}.{c}"), F.col(f"{b}.{c}")
        if transform is not None:
            x, y = transform(x), transform(y)
        cond = cond | ~x.eqNullSafe(y)
    return cond


def changed_rows(history: DataFrame, batch: DataFrame, keys: Sequence[str], hash_cols: Sequence[str],
                 end_col: str = "vrsn_end_date", hash_col: str = "row_hash") -> DataFrame:
    """The batch rows, with their hash, that have no open version or differ from it."""
    hashed = batch.withColumn(hash_col, row_hash(hash_cols))
    open_rows = history.where(F.col(end_col).isNull()).select(*keys, hash_col)
    return hashed.alias("b").join(open_rows.alias("o"), null_safe_equal([*keys, hash_col], "b", "o"), "left_anti")


def scd2_hash_apply(history: DataFrame, batch: DataFrame, keys: Sequence[str],
                    hash_cols: Sequence[str], as_of: Column,
                    start_col: str = "vrsn_start_date", end_col: str = "vrsn_end_date",
                    insert_col: str = "insert_date", update_col: str = "update_date",
                    hash_col: str = "row_hash", only_changes: bool = False) -> DataFrame:
    """One SCD2 run keyed on ``keys``, detecting change by a row hash.

    ``batch`` has one row per key. A key whose hash equals its open version's
    is left alone; otherwise the open version is closed at ``as_of`` and a new
    open version appended, both in the returned state, so closing and
    inserting land in one write. Keys absent from the batch stay open. A NULL
    key part matches NULL, so such keys have one open version too. With
    ``only_changes`` the batch is what ``changed_rows`` returned.
    """
    fresh = batch if only_changes else changed_rows(history, batch, keys, hash_cols, end_col, hash_col)
    changed_keys = fresh.select(*keys).withColumn("_changed", F.lit(True))
    closed = (history.alias("h").join(changed_keys.alias("c"), null_safe_equal(keys, "h", "c"), "left")
              .select("h.*", "c._changed")
              .withColumn(end_col, F.when(F.col(end_col).isNull() & F.col("_changed"), as_of)
                          .otherwise(F.col(end_col)))
              .drop("_changed"))
    new_versions = (fresh.withColumn(start_col, as_of)
                    .withColumn(end_col, F.lit(None).cast("timestamp_ntz"))
                    .withColumn(insert_col, as_of)
                    .withColumn(update_col, as_of))
    return closed.unionByName(new_versions.select(*history.columns))


def scd2_check_apply(history: DataFrame | None, snapshot: DataFrame, keys: Sequence[str],
                     check_cols: Sequence[str], run_ts: Column,
                     transform: Callable[[Column], Column] | None = None,
                     valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """One SCD2 snapshot run comparing ``check_cols`` with the open version.

    ``snapshot`` has one row per key. A change, including to or from NULL,
    closes the open version at ``run_ts`` and opens one from the snapshot
    row; ``transform`` (for example ``lower``) defines equality. Other
    columns and keys missing from the snapshot change nothing.
    """
    cols = [c for c in snapshot.columns]
    if history is None:
        return (snapshot.withColumn(valid_from, run_ts)
                .withColumn(valid_to, F.lit(None).cast("timestamp_ntz")))
    open_v = history.where(F.col(valid_to).isNull()).select(*keys, *check_cols)
    s = snapshot.alias("s")
    o = open_v.alias("o")
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"s.{k}") == F.col(f"o.{k}"))
    cmp = s.join(o, cond, "left")
    is_new = F.col(f"o.{keys[0]}").isNull()
    opened = (cmp.where(is_new | _differs(check_cols, "s", "o", transform))
              .select(*[F.col(f"s.{c}").alias(c) for c in cols]))
    changed_keys = (cmp.where(~is_new & _differs(check_cols, "s", "o", transform))
                    .select(*[F.col(f"s.{k}").alias(k) for k in keys])
                    .withColumn("_changed", F.lit(True)))
    closed = (history.join(changed_keys, list(keys), "left")
              .withColumn(valid_to, F.when(F.col(valid_to).isNull() & F.col("_changed"), run_ts)
                          .otherwise(F.col(valid_to)))
              .drop("_changed"))
    new_versions = (opened.withColumn(valid_from, run_ts)
                    .withColumn(valid_to, F.lit(None).cast("timestamp_ntz")))
    return closed.unionByName(new_versions.select(*history.columns))


def scd2_replay(snapshots: DataFrame, keys: Sequence[str], check_cols: Sequence[str],
                run_col: str, transform: Callable[[Column], Column] | None = None,
                valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """The history that running ``scd2_check_apply`` once per run would build.

    ``snapshots`` holds one row per key and run, stamped with ``run_col``.
    Equality (after ``transform``) is an equivalence, so a row changes the
    open version exactly when it differs from the key's previous row. One
    shuffle by key and a window over each key's runs replace a sequential
    loop; a key has at most one row per run, so no window grows with the data.
    """
    w = Window.partitionBy(*keys).orderBy(run_col)
    prev = F.lag(F.struct(*check_cols)).over(w)
    changed = F.lit(False)
    for c in check_cols:
        a, b = F.col(c), prev[c]
        if transform is not None:
            a, b = transform(a), transform(b)
        changed = changed | ~a.eqNullSafe(b)
    first = F.row_number().over(w) == 1
    versions = (snapshots.withColumn("_open", first | changed)
                .where("_open").drop("_open"))
    wv = Window.partitionBy(*keys).orderBy(run_col)
    return (versions.withColumn(valid_from, F.col(run_col))
            .withColumn(valid_to, F.lead(run_col).over(wv))
            .drop(run_col))


def version_view(history: DataFrame, valid_to: str = "valid_to",
                 open_end: str = "9999-12-31 00:00:00") -> Column:
    """The validity end as text, with the open end shown as ``open_end``."""
    return F.coalesce(F.date_format(F.col(valid_to), "yyyy-MM-dd HH:mm:ss"), F.lit(open_end))


def current_versions(history: DataFrame, valid_to: str = "valid_to") -> DataFrame:
    """The open version of every key."""
    return history.where(F.col(valid_to).isNull())


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str],
                attrs: Sequence[str]) -> DataFrame:
    """Net changes from ``before`` to ``after`` (one row per key on each side).

    Inserts and deletes give one row each; an update gives a DELETE row with
    the old image and an INSERT row with the new one, both flagged
    ``is_update``. Attributes compare exactly, NULL equal to NULL.
    """
    b = before.select(*keys, F.struct(*attrs).alias("img")).alias("b")
    a = after.select(*keys, F.struct(*attrs).alias("img")).alias("a")
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"b.{k}") == F.col(f"a.{k}"))
    j = b.join(a, cond, "full_outer")
    in_b, in_a = F.col(f"b.{keys[0]}").isNotNull(), F.col(f"a.{keys[0]}").isNotNull()
    upd = in_b & in_a & ~F.col("b.img").eqNullSafe(F.col("a.img"))
    events = F.array_compact(F.array(
        F.when(in_a & (~in_b | upd), F.struct(F.lit("INSERT").alias("action"),
                                              upd.alias("is_update"), F.col("a.img").alias("img"))),
        F.when(in_b & (~in_a | upd), F.struct(F.lit("DELETE").alias("action"),
                                              upd.alias("is_update"), F.col("b.img").alias("img"))),
    ))
    key_cols = [F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys]
    return (j.select(*key_cols, F.explode(events).alias("e"))
            .select(*keys, "e.action", "e.is_update", "e.img.*"))

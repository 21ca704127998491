"""Incremental and history operators: run-by-run application agrees with the
one-pass replays, and the laws of each operator hold."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.history import change_feed, scd2_check_apply, scd2_replay
from strata.operators.incremental import merge_upsert, running_high_water
from strata.operators.relational import drop_heavy_repeats, latest_per_key
from strata.plans import retail


def ts(day):
    return dt.datetime(2025, 1, day)


def _key_rows(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_scd2_replay_equals_run_by_run(spark):
    # Snapshot runs with a case-only edit, a change to NULL and back, a vanished key.
    runs = {
        1: [("a", "Red", "x"), ("b", "Blue", None)],
        2: [("a", "RED", "x"), ("b", "Blue", "y")],
        3: [("a", "Green", "x")],
        4: [("a", "Green", None), ("b", "Blue", "y"), ("c", "new", "z")],
        5: [("a", "Green", "x")],
    }
    schema = "k string, c1 string, c2 string"
    hist = None
    for day, rows in runs.items():
        snap = spark.createDataFrame(rows, schema)
        hist = scd2_check_apply(hist, snap, ["k"], ["c1", "c2"], F.lit(ts(day)).cast("timestamp_ntz"),
                                transform=F.lower)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    all_snaps = spark.createDataFrame(
        [(*r, ts(day)) for day, rows in runs.items() for r in rows], schema + ", run timestamp_ntz")
    replay = scd2_replay(all_snaps, ["k"], ["c1", "c2"], "run", transform=F.lower)
    cols = ["k", "c1", "c2", "valid_from", "valid_to"]
    assert _key_rows(hist.select(cols).collect()) == _key_rows(replay.select(cols).collect())
    opens = replay.where("valid_to IS NULL").groupBy("k").count().collect()
    assert all(r["count"] == 1 for r in opens)
    a = replay.where("k = 'a'").orderBy("valid_from").collect()
    assert [r.c1 for r in a] == ["Red", "Green", "Green", "Green"]


def test_change_feed_round_trip(spark):
    before = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", None)], "k string, v string")
    after = spark.createDataFrame([("a", "1"), ("b", "3"), ("d", "4"), ("c", None)], "k string, v string")
    feed = change_feed(before, after, ["k"], ["v"]).collect()
    got = sorted((r.k, r.action, r.is_update, r.v) for r in feed)
    assert got == [("b", "DELETE", True, "2"), ("b", "INSERT", True, "3"), ("d", "INSERT", False, "4")]
    state = {r.k: r.v for r in before.collect()}
    for r in feed:
        if r.action == "DELETE" and not r.is_update:
            state.pop(r.k)
        elif r.action == "INSERT":
            state[r.k] = r.v
    assert state == {r.k: r.v for r in after.collect()}


def test_merge_upsert_keeps_insert_time_and_is_idempotent(spark):
    t0, t1 = F.lit(ts(1)).cast("timestamp_ntz"), F.lit(ts(2)).cast("timestamp_ntz")
    target = merge_upsert(spark.createDataFrame([], "k string, v string, insert_dts timestamp_ntz, update_dts timestamp_ntz"),
                          spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string"), ["k"], t0)
    batch = spark.createDataFrame([("b", None), ("c", "3")], "k string, v string")
    once = merge_upsert(target, batch, ["k"], t1)
    twice = merge_upsert(once, batch, ["k"], t1)
    rows = {r.k: r for r in once.collect()}
    assert rows["b"].v is None and rows["b"].insert_dts == ts(1) and rows["b"].update_dts == ts(2)
    assert rows["c"].insert_dts == ts(2)
    assert _key_rows(once.collect()) == _key_rows(twice.collect())


def test_heavy_repeats_change_no_latest_row(spark):
    """Made-up rows: two keys repeated often, one of them null, and keys with null parts or orders."""
    rows = [("a", 1, n) for n in range(50)] + [(None, 1, n) for n in range(30)]
    rows += [("b", 1, 1), ("b", 1, None), ("c", None, 2), ("c", None, 3), ("d", 2, None)]
    df = spark.createDataFrame(rows, "k string, run int, n int")
    fewer = drop_heavy_repeats(df, ["k", "run"], "n", most=2)
    left, every = (_key_rows(latest_per_key(d, ["k", "run"], [F.desc("n")]).collect()) for d in (fewer, df))
    assert left == every and fewer.count() == 7


def test_high_water_replay_equals_runs(spark, tmp_path):
    # Made-up sales lines: a late file with older dates, NULL dates, an empty-looking run.
    rows = [("1", "1", "2024-01-05", "10", "no", "f1", 1, ts(1)),
            ("1", "1", "2024-01-12", "11", "no", "f1", 2, ts(1)),
            ("1", "2", "2024-01-19", "12", "no", "f2", 1, ts(2)),
            ("1", "2", "2024-01-05", "13", "no", "f3", 1, ts(3)),
            ("1", "2", None, "13", "no", "f3", 2, ts(3)),
            ("2", "2", "2024-01-26", "14", "yes", "f4", 1, ts(4))]
    raw = spark.createDataFrame(rows, "store_id string, department_id string, report_date string, "
                                      "weekly_sales string, is_holiday string, source_file_name string, "
                                      "source_file_row_number long, loaded_at timestamp_ntz")
    sales = retail.sales_silver(raw, F.lit(ts(9)).cast("timestamp_ntz"))
    target = str(tmp_path / "target")
    for day in (1, 2, 3, 4):
        retail.append_run(spark, target, sales.where(F.col("loaded_at") == ts(day)), ts(day))
    looped = spark.read.parquet(target).collect()
    replay = retail.high_water_appends(sales).collect()
    assert _key_rows(looped) == _key_rows(replay)
    assert sorted(r.source_file_name for r in replay) == ["f1", "f1", "f2", "f4"]
    marks = {r.loaded_at: r._mark for r in running_high_water(sales, "loaded_at", "report_date").collect()}
    assert marks[ts(1)] is None

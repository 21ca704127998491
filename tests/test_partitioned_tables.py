"""A run rewrites only the parts of a table that it touches."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.functions.dates import date_key, run_clock
from strata.functions.parsing import strict_date
from strata.plans import retail
from strata.sources.sinks import PartitionedTable


def _files(table):
    """The data files of each partition."""
    out = {}
    for path in Path(table.data).glob("_part=*/part-*"):
        out.setdefault(int(path.parent.name.split("=")[1]), set()).add(path.name)
    return out


def _kept(before, after):
    return {part for part in before if after.get(part) == before[part]}


def _values(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_partitions_are_replaced(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), F.col("k"))
    rows = lambda *r: spark.createDataFrame(list(r), "k int, v string")
    assert table.read() is None
    assert table.write(rows()).columns == ["k", "v"] and table.read().count() == 0
    table.write(rows((1, "a"), (2, "b"), (None, "c")))
    before = _files(table)
    table.write(table.read([2]).withColumn("v", F.lit("x")))  # computed from the table itself
    assert _values(table.read()) == [(1, "a"), (2, "x"), (None, "c")]
    assert _kept(before, _files(table)) == {1, -1}
    assert _values(table.read([2])) == [(2, "x")] and table.parts_of(rows((5, "y"), (5, "z"))) == [5]


def test_a_stopped_replacement_is_completed(spark, tmp_path, monkeypatch):
    table = PartitionedTable(spark, str(tmp_path), F.col("k"))
    rows = lambda *r: spark.createDataFrame(list(r), "k int, v string")
    table.write(rows((1, "a"), (2, "b")))

    def stop(self, rows):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(PartitionedTable, "_replace", stop)
        table.write(rows((2, "x")))
    assert _values(table.read()) == [(1, "a"), (2, "x")]
    os.remove(f"{table.staged}/_SUCCESS")  # a run that stopped while it wrote its rows changes nothing
    assert _values(table.read()) == [(1, "a"), (2, "x")]


def test_fact_rewrites_changed_months(spark, tiny, tmp_path):
    """The sales of the last day are corrected to a made-up amount."""
    warehouse = retail.RetailWarehouse(spark, str(tmp_path))
    sales, stores, features = retail._raw(spark, tiny)

    def run(rows, day):
        return warehouse.run(rows, stores, features, run_clock(dt.datetime(2026, 6, day)))["fact"]

    first, files = run(sales, 1), _files(warehouse.fact)
    last = first.agg(F.max("date_id")).first()[0]
    rows, changed = first.count(), first.where(F.col("date_id") == last).count()
    corrected = sales.withColumn("weekly_sales", F.when(date_key(strict_date("report_date")) == last, "987654")
                                 .otherwise(F.col("weekly_sales")))
    for day in (2, 3):  # the third run changes nothing
        assert run(corrected, day).count() == rows + changed
        assert set(files) - _kept(files, _files(warehouse.fact)) == {last // 100}

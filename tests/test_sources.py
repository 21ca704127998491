"""CSV loading with lineage, bronze naming, bad-row handling and the seed lookup."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.plans import staffing
from strata.sources.sinks import insert_rows


def _write(path, text):
    path.write_text(text)


def test_bronze_load_skips_loaded_files(spark, tmp_path, tiny):
    from strata.sources.landing import read_table
    raw = read_table(spark, tiny, "staffing_raw")
    loader = staffing.BronzeLoad(spark, str(tmp_path / "bronze"), staffing.STAFFING_COLUMNS,
                                 staffing.STAFFING_COLUMNS, reject=staffing.short_row())
    first = loader.load(raw)
    n = loader.read().count()
    again = loader.load(raw)
    assert loader.read().count() == n
    assert {r.status for r in again.collect()} == {"NO_FILES"}
    assert sum(r.rows_loaded for r in first.collect()) == n


def test_insert_rows_by_position(spark, tmp_path):
    schema = StructType.fromDDL("name string, amount long, day string")
    path = str(tmp_path / "log")
    insert_rows(spark.createDataFrame([("a", "1", None), ("b", None, "tue")], "x string, y string, z string"),
                path, schema, {"day": F.lit("mon")})
    insert_rows(spark.createDataFrame([(3,)], "other int"), path, schema, {"day": F.lit("mon")})
    got = {tuple(r) for r in spark.read.schema(schema).parquet(path).collect()}
    assert got == {("a", 1, "mon"), ("b", None, "tue"), ("3", None, "mon")}

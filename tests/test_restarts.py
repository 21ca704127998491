"""Loads keep their promises across layouts, empty input, stopped runs and reruns."""

import datetime as dt
import os
import warnings

import pytest
from pyspark.sql import functions as F

from strata.functions.json import json_value
from strata.operators.history import scd2_hash_apply
from strata.plans import contacts, countries, documents, retail, staffing
from strata.sources.landing import read_table

STREAM_JOBS = {"contact_files": [contacts.contact_file_stream_ingest, contacts.contact_scd1_stream_upsert],
               "json_landing": [documents.json_stream_ingest]}


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("table", sorted(STREAM_JOBS))
def test_streams_read_one_file_or_a_folder_of_parts(spark, tiny, tmp_path, table):
    read_table(spark, tiny, table).repartition(3).write.parquet(f"{tmp_path}/parts/{table}.parquet")
    read_table(spark, tiny, table).limit(0).write.parquet(f"{tmp_path}/none/{table}.parquet")
    for job in STREAM_JOBS[table]:
        assert _rows(job(spark, f"{tmp_path}/parts")) == _rows(job(spark, tiny))
        assert job(spark, f"{tmp_path}/none").count() == 0


def test_no_country_files(spark, tiny, tmp_path):
    read_table(spark, tiny, "json_landing").where(~F.col("file_name").contains("countr")).write.parquet(f"{tmp_path}/json_landing.parquet")
    assert countries.country_continent_marts(spark, str(tmp_path)).count() == 0


def test_bronze_load_ignores_rows_of_a_stopped_load(spark, tiny, tmp_path):
    raw = read_table(spark, tiny, "staffing_raw")
    loader = staffing.BronzeLoad(spark, str(tmp_path), staffing.STAFFING_COLUMNS, staffing.STAFFING_COLUMNS, reject=staffing.short_row())
    raw.limit(5).write.parquet(f"{tmp_path}/rows/load=0")  # written, never committed
    loaded = sum(r.rows_loaded for r in loader.load(raw).collect())
    assert loader.read().count() == loaded > 5


def test_retail_reruns_keep_one_open_version_per_key(spark, odd, tmp_path):
    warehouse = retail.RetailWarehouse(spark, str(tmp_path))
    counts = []
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        for day in (1, 2, 3):
            built = warehouse.run(*retail._raw(spark, odd), F.lit(dt.datetime(2026, 6, day)).cast("timestamp_ntz"))
            counts.append((built["fact"].count(), built["store_dim"].count()))
    assert len(set(counts)) == 1
    open_rows = built["fact"].where("vrsn_end_date is null")
    assert open_rows.count() == open_rows.select(*retail.FACT_KEYS).distinct().count()


def test_null_key_parts_are_closed(spark):
    now = F.lit(dt.datetime(2026, 1, 2)).cast("timestamp_ntz")
    empty = spark.createDataFrame([], "k int, v int, vrsn_start_date timestamp_ntz, vrsn_end_date timestamp_ntz, "
                                      "insert_date timestamp_ntz, update_date timestamp_ntz, row_hash string")
    first = scd2_hash_apply(empty, spark.createDataFrame([(None, 1), (2, 1)], "k int, v int"), ["k"], ["v"], now)
    second = scd2_hash_apply(first, spark.createDataFrame([(None, 5), (2, 1)], "k int, v int"), ["k"], ["v"], now)
    got = sorted((str(r.k), r.v, r.vrsn_end_date is None) for r in second.collect())
    assert got == [("2", 1, True), ("None", 1, False), ("None", 5, True)]


def test_whole_numbers_are_rounded_once(spark):
    docs = spark.createDataFrame([('{"a": 2.4999999999, "b": -2.5, "c": "3.5"}',)], "j string").select(F.parse_json("j").alias("v"))
    assert tuple(docs.select(*[json_value("v", f"$.{k}", "long") for k in "abc"]).first()) == (2, -3, 4)


def test_provider_files_are_parsed(spark, tmp_path):
    """Made-up provider lines: quoted fields, a cut-off line, a header, and a file of another kind."""
    full = ",".join(["007", '"Oak, ""Old"" Home"', "NA", *"abcdefghijklmnopq"])
    name, day = "NH_ProviderInfo_2025-01_x.csv", dt.datetime(2025, 1, 1)
    lines = [(name, 1, "header", day), (name, 2, full, day), (name, 3, "008,short", day), ("NH_Penalties_2025_x.csv", 2, full, day)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string, landed_at timestamp_ntz").write.parquet(f"{tmp_path}/provider_landing.parquet")
    rows = staffing.provider_bronze_load(spark, str(tmp_path)).collect()
    assert len(rows) == 1 and tuple(rows[0])[:4] == ("007", 'Oak, "Old" Home', None, "a") and rows[0]["_src_row_number"] == 2


def test_corrected_staffing_stands(spark, tiny):
    silver = staffing.staffing_silver(spark, tiny)
    raw = read_table(spark, tiny, "staffing_raw")
    homes = raw.where(~staffing.short_row()).select(F.lpad("provnum", 6, "0"), "workdate").distinct()
    assert silver.count() == homes.count() == silver.select("provnum", "workdate").distinct().count()
    assert dict(silver.dtypes)["hrs_cna"] == "decimal(10,2)" and dict(silver.dtypes)["workdate"] == "date"

"""Jobs that take in files: streamed folders, rejected lines, unloaded files, labels and changing source columns.

All rows are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from strata.plans import contacts, countries, retail, staffing
from strata.sources.landing import read_table
from strata.sources.sinks import VersionedTable


def test_a_folder_of_contact_files_is_streamed_once(spark, tmp_path):
    header = ",".join(contacts.FILE_FIELDS) + "\n"

    def land(day, name, *people):
        os.makedirs(tmp_path / "files" / f"arrived_at=2025-03-0{day} 00%3A00%3A00", exist_ok=True)
        lines = "".join(f'"Shop, ""{p}""",1,"2 Road\nBack",,Town,,NULL,Renjo,NA,{p},Lee\n' for p in people)
        (tmp_path / "files" / f"arrived_at=2025-03-0{day} 00%3A00%3A00" / name).write_text(header + lines)

    def taken():
        ingest = contacts.ingest_contact_files(spark, str(tmp_path / "files"), str(tmp_path / "root"))
        return sorted((r.source_file_name, r.source_file_row_number, r.contactfirstname, r.loaded_at.day) for r in ingest.read().collect())

    land(1, "a.csv", "Ann", "Bo")
    first = [("a.csv", 1, "Ann", 1), ("a.csv", 2, "Bo", 1)]
    assert taken() == first
    land(2, "b.csv", "Cy")
    land(3, "a.csv", "Ann", "Bo")  # sent again
    assert taken() == taken() == [*first, ("b.csv", 1, "Cy", 2)]


def test_rejected_provider_lines_are_kept(spark, tmp_path, data_root):
    landed = read_table(spark, f"{data_root}/sf0.01", "provider_landing")
    loader = staffing.provider_loader(spark, str(tmp_path))
    report = loader.load(staffing.parse_provider_lines(landed)).agg(F.sum("rows_parsed"), F.sum("errors")).first()
    rejected = loader.rejected()
    assert report[0] == loader.read().count() + rejected.count() and report[1] == rejected.count() > 0
    same = rejected.join(landed, [F.col("_src_file_name") == F.col("file_name"), F.col("_src_row_number") == F.col("line_no")])
    assert same.where(F.col("line_no").isNotNull() & (rejected["line"] == landed["line"])).count() == rejected.count()


def test_files_with_nothing_loaded(spark):
    landed = spark.createDataFrame([("x1",), ("x1",), ("x2",), ("y",)], "name string")
    report = spark.createDataFrame([("x1", 3), ("x2", 0)], "file_name string, rows_loaded long")
    got = staffing.unloaded_files(landed, "name", F.col("file_name").startswith("x"), report)
    assert sorted(map(tuple, got.collect())) == [("x2", "NOTHING_LOADED"), ("y", "NOT_MATCHED")]


def test_new_source_columns_are_ignored_and_missing_ones_refused(spark, tiny, tmp_path):
    raw = read_table(spark, tiny, "store_features_raw")
    times = [r[0] for r in raw.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    table = VersionedTable(spark, str(tmp_path))
    for time in [*times, times[-1]]:  # the last load comes twice
        load = raw.where(F.col("loaded_at") == F.lit(time).cast("timestamp_ntz"))
        load = load.select("markdown_1", *reversed([c for c in load.columns if not c.startswith("markdown")]), F.lit(1).alias("brand_new"))
        merged = retail.merge_features(table, load, F.lit(time).cast("timestamp_ntz"))
    expected = retail.store_features_merge(spark, tiny)
    assert merged.columns == expected.columns and merged.exceptAll(expected).count() == 0 and merged.count() == expected.count()
    with pytest.raises(ValueError, match="cpi"):
        retail.merge_features(table, raw.drop("cpi"), F.lit(times[0]).cast("timestamp_ntz"))
    assert table.read().count() == merged.count()


COUNTRIES = [
    {"name": {"common": "Xan", "official": "Land of Xan"}, "continents": ["Asia", "Europe"], "latlng": [1.50, -2], "population": 12.5,
     "currencies": {"XNA": {"name": "xana", "symbol": "x"}, "YNA": {"name": None}}, "languages": {"q": "Qua", "b": "Bee"}, "capital": ["Xo"],
     "unMember": True, "car": {"side": "left"}, "area": None, "flags": {"png": "f.png"}},
    {"name": {"common": "Nowhere"}, "continents": [], "currencies": {"ZZZ": {}}},
    {"name": {"common": "Ice"}, "continents": ["Atlantis"], "currencies": {"ICE": {"name": "ice"}}, "Population": 9},
    {"name": {"common": "Free"}, "continents": ["Asia"], "currencies": None},
]


def test_country_documents(spark, tmp_path):
    lines = [("countries/a.json", 1, json.dumps(COUNTRIES), dt.datetime(2025, 1, 1)), ("other.json", 1, "{}", dt.datetime(2025, 1, 1))]
    spark.createDataFrame(lines, "file_name string, line_no long, doc string, landed_at timestamp_ntz").write.parquet(f"{tmp_path}/json_landing.parquet")
    raw = countries.country_raw(spark, str(tmp_path)).orderBy("position").collect()
    assert [(r.file_name, r.position) for r in raw] == [("countries/a.json", i) for i in range(4)]
    assert raw[2].country_json == '{"Population":9,"continents":["Atlantis"],"currencies":{"ICE":{"name":"ice"}},"name":{"common":"Ice"}}'
    details = countries.country_details(spark, str(tmp_path)).collect()
    got = {(r.country_common_name, r.country_continent_name, r.country_currency, r.country_currency_name, r.country_population) for r in details}
    assert got == {("Xan", place, *money, 13) for place in ("Asia", "Europe") for money in (("XNA", "xana"), ("YNA", None))} | {("Ice", "Atlantis", "ICE", "ice", None)}
    xan = next(r for r in details if r.country_common_name == "Xan")
    assert (xan.country_latlng, xan.country_language, xan.country_capital_name) == ("[1.5,-2]", '{"b":"Bee","q":"Qua"}', '["Xo"]')
    assert (xan.country_un_member_status, xan.country_driving_lane, xan.country_total_area) == (True, "left", None)
    marts = countries.country_continent_marts(spark, str(tmp_path)).collect()
    assert sorted((r.mart, r.country_currency) for r in marts) == [(m, c) for m in ("ASIA", "EUROPE") for c in ("XNA", "YNA")]

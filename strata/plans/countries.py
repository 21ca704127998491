"""Country reference data: raw country documents, typed details and continent marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import run_clock
from strata.functions.json import json_elements, json_entries, json_text, json_value
from strata.operators import quality as Q
from strata.session import run_folder
from strata.sources.landing import read_table
from strata.sources.sinks import write_table

AS_OF = "2026-01-01 00:00:00"
COUNTRY_FILE_PREFIX = "countries/"
# The continent marts, by upper-cased continent name.
CONTINENT_MARTS = ("AFRICA", "ANTARCTICA", "ASIA", "EUROPE", "NORTH AMERICA", "OCEANIA",
                   "SOUTH AMERICA")


def explode_country_arrays(landed: DataFrame, as_of) -> DataFrame:
    """One row per element of each line's JSON array, with its 0-based position.

    A whole array arrives on one line, so one task parses it; the elements
    are then independent rows.
    """
    docs = landed.select("file_name", F.parse_json("doc").alias("doc"))
    return docs.select("file_name", F.posexplode(json_elements("doc")).alias("position", "country"),
                       as_of.alias("insert_dts"))


def country_details_rows(raw: DataFrame) -> DataFrame:
    """Typed attributes, one row per country, continent and currency.

    An empty or missing continents list or currencies object gives no rows.
    """
    c = F.col("country")
    by_continent = raw.select("*", F.explode(json_elements(c, "$.continents")).alias("continent"))
    by_currency = by_continent.select(
        "*", F.explode(json_entries(c, "$.currencies")).alias("currency", "cur"))
    return by_currency.select(
        "file_name", F.col("position").cast("int").alias("position"),
        json_value(c, "$.name.official", "string").alias("country_official_name"),
        json_value(c, "$.name.common", "string").alias("country_common_name"),
        json_text(c, "$.latlng").alias("country_latlng"),
        json_value("continent", "$", "string").alias("country_continent_name"),
        json_value(c, "$.region", "string").alias("country_region_name"),
        json_value(c, "$.subregion", "string").alias("country_subregion_name"),
        json_text(c, "$.capital").alias("country_capital_name"),
        json_text(c, "$.capitalInfo.latlng").alias("country_capital_latlng"),
        json_value(c, "$.area", "long").alias("country_total_area"),
        json_value(c, "$.population", "long").alias("country_population"),
        F.col("currency").alias("country_currency"),
        json_value("cur", "$.name", "string").alias("country_currency_name"),
        json_value("cur", "$.symbol", "string").alias("country_currency_symbol"),
        json_value(c, "$.flags.png", "string").alias("country_flag"),
        json_value(c, "$.maps.googleMaps", "string").alias("country_map"),
        json_text(c, "$.languages").alias("country_language"),
        json_value(c, "$.startOfWeek", "string").alias("country_start_of_week"),
        json_value(c, "$.unMember", "boolean").alias("country_un_member_status"),
        json_value(c, "$.car.side", "string").alias("country_driving_lane"),
        "insert_dts",
    )


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    landed = read_table(spark, folder, "json_landing").where(
        F.col("file_name").startswith(COUNTRY_FILE_PREFIX))
    return explode_country_arrays(landed, run_clock(AS_OF))


def country_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Full reload of the raw country table, with its document tests run."""
    raw = write_table(_raw(spark, folder), f"{run_folder(spark, 'countries')}/country_raw")
    text = raw.select("file_name", "position", F.to_json("country").alias("country_json"),
                      "insert_dts")
    Q.warn_on_failures(Q.check_report(text, [
        Q.not_null("country_json_not_null", "country_json"),
        Q.unique("country_json_unique", ["country_json"], skip_null_keys=True)]))
    return text.select("file_name", F.col("position").cast("int").alias("position"),
                       "country_json", "insert_dts")


def country_details(spark: SparkSession, folder: str) -> DataFrame:
    return country_details_rows(_raw(spark, folder))


def route_to_marts(details: DataFrame) -> DataFrame:
    """Rows whose upper-cased continent names a mart, tagged with it; others go nowhere."""
    mart = F.upper("country_continent_name")
    return (details.where(mart.isin(*CONTINENT_MARTS))
            .select(mart.alias("mart"), *details.columns))


MART_KEY = ["file_name", "position", "country_continent_name", "country_currency"]


def country_continent_marts(spark: SparkSession, folder: str) -> DataFrame:
    """All seven marts written in one pass (partitioned by mart), then tested with the mart in the key."""
    routed = route_to_marts(country_details(spark, folder))
    marts = write_table(routed, f"{run_folder(spark, 'countries')}/marts", partition_by=["mart"])
    Q.warn_on_failures(Q.check_report(marts, [
        Q.not_null("country_official_name_not_null", "country_official_name"),
        Q.unique("mart_key_unique", ["mart", *MART_KEY]),
        Q.accepted_values("mart_accepted", "mart", CONTINENT_MARTS)]))
    return marts.select("mart", *[c for c in routed.columns if c != "mart"])

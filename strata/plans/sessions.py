"""Web sessions, orders and the calendar: lookup enrichment, cleaning and a date spine."""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import parse_us_date, run_clock
from strata.session import run_folder
from strata.sources.landing import read_table

SESSION_AS_OF = "2024-02-01 00:00:00"
ORDERS_AS_OF = "2002-01-01 00:00:00"
CALENDAR_START = "01/01/2023"
CALENDAR_AS_OF = "2026-06-01"
CALENDAR_DAYS_AHEAD = 7
# Sessions carry a country code derived from the user id modulo this.
COUNTRY_CODES = 30
SEED_SCHEMA = "country_code STRING, country_name STRING, continent STRING"


def write_country_seed(nation: DataFrame, region: DataFrame, path: str) -> None:
    """Write the country lookup as a headed CSV seed (one row per nation)."""
    seed = (nation.join(region, nation.n_regionkey == region.r_regionkey, "left")
            .select(F.col("n_nationkey").cast("string").alias("country_code"),
                    F.col("n_name").alias("country_name"), F.col("r_name").alias("continent")))
    seed.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_seed(spark: SparkSession, path: str, schema: str = SEED_SCHEMA) -> DataFrame:
    """A small headed CSV lookup with a fixed schema."""
    return spark.read.schema(schema).option("header", True).csv(path)


def enrich_sessions(sessions: DataFrame, countries: DataFrame, as_of) -> DataFrame:
    """Country name and continent in place of the code; unmatched sessions stay."""
    return (sessions.join(countries, "country_code", "left")
            .select("session_id", "user_id", "start_time", "country_name", "continent",
                    as_of.alias("insert_dts")))


def session_enrich(spark: SparkSession, folder: str) -> DataFrame:
    events = read_table(spark, folder, "events")
    sessions = events.select(F.col("event_id").alias("session_id"), "user_id",
                             F.col("ts").alias("start_time"),
                             (F.col("user_id") % COUNTRY_CODES).cast("string").alias("country_code"))
    seed_path = f"{run_folder(spark, 'seeds')}/country_code"
    write_country_seed(read_table(spark, folder, "nation"), read_table(spark, folder, "region"),
                       seed_path)
    return enrich_sessions(sessions, read_seed(spark, seed_path), run_clock(SESSION_AS_OF))


def clean_orders(orders: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Dated orders with the customer's name upper-cased, 'NA' when unknown."""
    names = customers.select(F.col("c_custkey").alias("customer_id"),
                             F.col("c_name").alias("customer_name"))
    dated = (orders.select(F.col("o_orderkey").alias("order_id"),
                           F.to_date("o_orderdate").alias("order_date"),
                           F.col("o_custkey").alias("customer_id"))
             .where(F.col("order_date").isNotNull()))
    return (dated.join(names, "customer_id", "left")
            .select("order_id", "order_date", "customer_id",
                    F.coalesce(F.upper("customer_name"), F.lit("NA")).alias("customer_name"),
                    as_of.alias("insert_dts")))


def orders_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_orders(read_table(spark, folder, "orders"), read_table(spark, folder, "customer"),
                        run_clock(ORDERS_AS_OF))


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One ``date_day`` per day from ``start`` (included) to ``end`` (excluded).

    Generated with ``range`` over the day offsets, so it is split across tasks
    like any other table; an empty or reversed range gives no rows.
    """
    bounds = spark.range(1).select(start.alias("s"), end.alias("e"))
    days = bounds.select(F.greatest(F.date_diff("e", "s"), F.lit(0)).alias("n")).first()["n"]
    return (spark.range(days)
            .select(F.date_add(start, F.col("id").cast("int")).alias("date_day")))


def calendar_spine(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar used by the weekly sales, from the fixed start to a week past as-of.

    The sales table is its consumer: report dates outside the calendar are
    reported as a warning.
    """
    end = dt.date.fromisoformat(CALENDAR_AS_OF) + dt.timedelta(days=CALENDAR_DAYS_AHEAD)
    spine = date_spine(spark, parse_us_date(F.lit(CALENDAR_START)), run_clock(end, "date"))
    sales_dates = (read_table(spark, folder, "dept_sales_raw")
                   .select(F.try_to_date("report_date", "yyyy-MM-dd").alias("date_day"))
                   .where(F.col("date_day").isNotNull()).distinct())
    uncovered = sales_dates.join(spine, "date_day", "left_anti").count()
    if uncovered:
        warnings.warn(f"{uncovered} sales dates fall outside the calendar", stacklevel=2)
    return spine

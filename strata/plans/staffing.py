"""Nursing-home staffing: bronze loads of landed CSV lines, load reports and freshness.

Landed staffing lines carry every field as text plus lineage. The bronze load
binds fields by position into lower-case names, maps null tokens to NULL,
rejects short lines (whose trailing fields are all missing) and loads each
file once, skipping files already in the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import run_clock
from strata.functions.parsing import NULL_TOKENS_BRONZE, nullify_tokens, plain_number, strict_date
from strata.operators import quality as Q
from strata.operators.relational import latest_per_key
from strata.session import run_folder
from strata.sources.files import bronze_column_name
from strata.sources.landing import read_table
from strata.sources.sinks import list_children, path_exists, write_table

FRESHNESS_AS_OF = "2025-09-01 00:00:00"
STAFFING_PATTERN = "PBJ_Daily_Nurse_Staffing_"
PROVIDER_PATTERN = r".*NH_ProviderInfo_.*\.csv"
ROLES = ("rndon", "rnadmin", "rn", "lpnadmin", "lpn", "cna", "natrn", "medaide")
STAFFING_COLUMNS = (("provnum", "provname", "city", "state", "county_name", "county_fips",
                     "cy_qtr", "workdate", "mdscensus")
                    + tuple(f"hrs_{r}{s}" for r in ROLES for s in ("", "_emp", "_ctr")))
# A line is short when these trailing fields are all missing.
SHORT_ROW_FIELDS = STAFFING_COLUMNS[-9:]
# Provider information file headers, in file order.
PROVIDER_HEADERS = (
    "CMS Certification Number (CCN)", "Provider Name", "Provider Address",
    "City/Town", "State", "ZIP Code", "Telephone Number",
    "Provider SSA County Code", "County/Parish", "Ownership Type",
    "Number of Citations from Infection Control Inspections",
    "Number of Fines", "Total Amount of Fines in Dollars",
    "Number of Payment Denials", "Total Number of Penalties", "Location",
    "Latitude", "Longitude", "Geocoding Footnote", "Processing Date")
LINEAGE_OUT = ("_src_file_name", "_src_row_number", "_ingested_at")


def short_row(fields: Sequence[str] = SHORT_ROW_FIELDS) -> Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNull()
    return cond


def first_arrivals(landed: DataFrame, file_col: str = "source_file_name",
                   time_col: str = "ingested_at") -> DataFrame:
    """Lines of each file's first arrival: a file is loaded once."""
    first = landed.groupBy(file_col).agg(F.min(time_col).alias(time_col))
    return landed.join(first, [file_col, time_col], "left_semi")


class BronzeLoad:
    """Append landed CSV lines to an all-text bronze table, each file once.

    ``columns`` are the landed field names in file order; ``names`` the
    bronze column names they bind to by position. Lines for which ``reject``
    holds are kept apart, as the text ``line``. Each load writes its lines to
    ``<path>/rows/load=<n>`` and then its per-file report to
    ``<path>/reports/load=<n>``. The finished report commits the load: rows
    without one are ignored and written anew, and later loads look up loaded
    files in the small reports, not in the rows.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str],
                 names: Sequence[str], reject: Column | None = None, line: Column | None = None):
        self.spark = spark
        self.path = path
        self.columns = list(columns)
        self.names = list(names)
        self.reject = reject if reject is not None else F.lit(False)
        self.line = line if line is not None else F.to_csv(F.struct(*columns))

    def _committed(self) -> list[str]:
        reports = f"{self.path}/reports"
        return [name for name in list_children(self.spark, reports)
                if path_exists(self.spark, f"{reports}/{name}/_SUCCESS")]

    def reports(self) -> DataFrame | None:
        """The load reports so far, or None before the first load."""
        done = [f"{self.path}/reports/{name}" for name in self._committed()]
        return self.spark.read.schema(REPORT_SCHEMA).parquet(*done) if done else None

    def load(self, landed: DataFrame) -> DataFrame:
        """Append new files' good lines; returns the per-file load report."""
        batch = first_arrivals(landed)
        done = self.reports()
        if done is not None:
            batch = batch.join(done.select(F.col("file_name").alias("source_file_name")), "source_file_name", "left_anti")
        number = len(self._committed())
        rows = write_table(self._bronze(batch), f"{self.path}/rows/load={number}")
        parsed = rows.select(F.col("_src_file_name").alias("source_file_name"), F.col("_rejected_line").isNotNull().alias("_rejected"))
        return write_table(load_report(parsed), f"{self.path}/reports/load={number}")

    def _bronze(self, batch: DataFrame) -> DataFrame:
        return batch.select(
            *[nullify_tokens(F.col(src), NULL_TOKENS_BRONZE).alias(dst)
              for src, dst in zip(self.columns, self.names)],
            F.col("source_file_name").alias("_src_file_name"),
            F.col("source_file_row_number").alias("_src_row_number"),
            F.col("ingested_at").alias("_ingested_at"),
            F.when(self.reject, F.coalesce(self.line, F.lit(""))).alias("_rejected_line"))

    def _lines(self) -> DataFrame:
        schema = ", ".join([*(f"`{n}` string" for n in self.names), "_src_file_name string",
                            "_src_row_number long", "_ingested_at timestamp_ntz", "_rejected_line string"])
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/rows/{name}" for name in self._committed()])

    def read(self) -> DataFrame:
        """The good rows of all committed loads."""
        return self._lines().where("_rejected_line is null").drop("_rejected_line")

    def rejected(self) -> DataFrame:
        """The lines that committed loads rejected, with their file, number and load time."""
        return self._lines().where("_rejected_line is not null").select(
            "_src_file_name", "_src_row_number", "_ingested_at", F.col("_rejected_line").alias("line"))


REPORT_SCHEMA = "file_name string, status string, rows_parsed long, rows_loaded long, errors long"


def load_report(parsed: DataFrame) -> DataFrame:
    """Per file: lines parsed and loaded, errors and status; one NO_FILES row when
    nothing matched. ``parsed`` carries a boolean ``_rejected``."""
    per_file = (parsed.groupBy(F.col("source_file_name").alias("file_name"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("rows_parsed"),
                     F.count_if(~F.col("_rejected")).cast("bigint").alias("rows_loaded"))
                .withColumn("errors", F.col("rows_parsed") - F.col("rows_loaded"))
                .withColumn("status", F.when(F.col("errors") == 0, "LOADED")
                            .when(F.col("rows_loaded") > 0, "PARTIALLY_LOADED")
                            .otherwise("LOAD_FAILED")))
    none = (per_file.agg(F.count(F.lit(1)).alias("n")).where("n = 0")
            .select(F.lit(None).cast("string").alias("file_name"),
                    F.lit(0).cast("bigint").alias("rows_parsed"),
                    F.lit(0).cast("bigint").alias("rows_loaded"),
                    F.lit(0).cast("bigint").alias("errors"),
                    F.lit("NO_FILES").alias("status")))
    return (per_file.unionByName(none)
            .select("file_name", "status", "rows_parsed", "rows_loaded", "errors"))


def _staffing_files(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "staffing_raw")
    return raw.where(F.col("source_file_name").contains(STAFFING_PATTERN))


def staffing_bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """The staffing bronze table after loading every matching landed file."""
    loader = BronzeLoad(spark, f"{run_folder(spark, 'staffing')}/pbj_daily_nurse_staffing",
                        STAFFING_COLUMNS, STAFFING_COLUMNS, reject=short_row())
    loader.load(_staffing_files(spark, folder))
    return loader.read().select(*STAFFING_COLUMNS, *LINEAGE_OUT)


def staffing_load_report(spark: SparkSession, folder: str) -> DataFrame:
    parsed = _staffing_files(spark, folder).withColumn("_rejected", short_row())
    return load_report(parsed)


def parse_provider_lines(landed: DataFrame) -> DataFrame:
    """Landed provider-information lines as fields ``f0``.. with lineage; headers are left out.

    ``_short_line`` is the text of a line that does not hold exactly the expected fields.
    """
    fields = [f"f{i}" for i in range(len(PROVIDER_HEADERS))]
    schema = ", ".join(f"{f} string" for f in [*fields, "_bad"])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad", "quote": '"', "escape": '"'}
    matching = landed.where(F.col("file_name").rlike(f"^(?:{PROVIDER_PATTERN})$") & (F.col("line_no") > 1))
    return (matching.withColumn("_row", F.from_csv("line", schema, options))
            .select(*[F.col(f"_row.{f}") for f in fields], F.when(F.col("_row._bad").isNotNull(), F.col("line")).alias("_short_line"),
                    F.col("file_name").alias("source_file_name"), F.col("line_no").alias("source_file_row_number"),
                    F.col("landed_at").alias("ingested_at")))


def provider_loader(spark: SparkSession, path: str) -> BronzeLoad:
    """The load of provider information at ``path``; it rejects lines without exactly twenty fields, and keeps them."""
    return BronzeLoad(spark, path, [f"f{i}" for i in range(len(PROVIDER_HEADERS))],
                      [bronze_column_name(h) for h in PROVIDER_HEADERS],
                      reject=F.col("_short_line").isNotNull(), line=F.col("_short_line"))


def provider_bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Provider information files bound by position to the twenty provider columns (names keep their punctuation)."""
    loader = provider_loader(spark, f"{run_folder(spark, 'staffing')}/providerinfo")
    loader.load(parse_provider_lines(read_table(spark, folder, "provider_landing")))
    return loader.read()


def unloaded_files(landed: DataFrame, file_col: str, matching: Column, report: DataFrame) -> DataFrame:
    """(file_name, reason) of the landed files from which a load took no row, by that load's report."""
    taken = report.where("rows_loaded > 0").select("file_name")
    return (landed.select(F.col(file_col).alias("file_name")).distinct().join(taken, "file_name", "left_anti")
            .select("file_name", F.when(matching, "NOTHING_LOADED").otherwise("NOT_MATCHED").alias("reason")))


def unloaded_healthcare_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed staffing and provider files of which no row was loaded, and why."""
    providers = parse_provider_lines(read_table(spark, folder, "provider_landing"))
    found = [("staffing_raw", "source_file_name", F.col("file_name").contains(STAFFING_PATTERN), staffing_load_report(spark, folder)),
             ("provider_landing", "file_name", F.col("file_name").rlike(f"^(?:{PROVIDER_PATTERN})$"),
              load_report(providers.withColumn("_rejected", F.col("_short_line").isNotNull())))]
    parts = [unloaded_files(read_table(spark, folder, table), column, matching, report)
             .select(F.lit(table).alias("table_name"), "file_name", "reason") for table, column, matching, report in found]
    return parts[0].unionByName(parts[1])


def silver_staffing(bronze: DataFrame) -> DataFrame:
    """Typed staffing, one current row per nursing home and day.

    Provider numbers regain lost leading zeros first, so a correction meets
    the row it corrects. The latest load of a day stands whole, its NULLs
    included. Text that is no plain number becomes NULL; a work date that does
    not parse fails the job.
    """
    numbers = {"mdscensus": "bigint"} | {c: "decimal(10,2)" for c in STAFFING_COLUMNS if c.startswith("hrs_")}
    typed = bronze.withColumn("provnum", _six_digits("provnum")).withColumn("workdate", strict_date("workdate", "yyyyMMdd"))
    latest = latest_per_key(typed, ["provnum", "workdate"],
                            [F.desc("_ingested_at"), F.desc("_src_file_name"), F.desc("_src_row_number")])
    return latest.select(*[F.round(plain_number(F.col(c)), 0 if numbers[c] == "bigint" else 2).cast(numbers[c]).alias(c)
                           if c in numbers else F.col(c) for c in STAFFING_COLUMNS], *LINEAGE_OUT)


def staffing_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The typed staffing table, written from the bronze one."""
    return write_table(silver_staffing(staffing_bronze_load(spark, folder)), f"{run_folder(spark, 'staffing')}/silver")


def _six_digits(number: str) -> Column:
    """A provider number with its lost leading zeros."""
    return F.when(F.length(number) < 6, F.lpad(number, 6, "0")).otherwise(F.col(number))


def staffing_levels(silver: DataFrame, providers: DataFrame) -> DataFrame:
    """Nurse hours per resident day for each nursing home and quarter, with the home's latest details.

    Only days with a census and all eight totals count. A home without
    provider information stays, with these details NULL.
    """
    number, name, owner, fines = (bronze_column_name(PROVIDER_HEADERS[i]) for i in (0, 1, 9, 11))
    totals = [f"hrs_{role}" for role in ROLES]
    levels = (silver.dropna(subset=["mdscensus", *totals])
              .groupBy("provnum", F.concat(F.year("workdate"), F.lit("Q"), F.quarter("workdate")).alias("quarter"))
              .agg(F.count(F.lit(1)).alias("days"), F.sum("mdscensus").alias("resident_days"),
                   F.sum(sum((F.col(c) for c in totals[1:]), F.col(totals[0]))).cast("decimal(20,2)").alias("nurse_hours")))
    known = providers.select(F.col(f"`{number}`").alias("ccn"), F.col(f"`{name}`").alias("provider_name"),
                             F.col(f"`{owner}`").alias("ownership_type"), F.col(f"`{fines}`").alias("fines"), *LINEAGE_OUT)
    latest = latest_per_key(known.withColumn("provnum", _six_digits("ccn")), ["provnum"],
                            [F.desc("_ingested_at"), F.desc("_src_file_name"), F.desc("_src_row_number")])
    per_day = F.col("nurse_hours").cast("double") / F.nullif(F.col("resident_days"), F.lit(0)).cast("double")
    return (levels.join(latest, "provnum", "left")
            .select("provnum", "quarter", "provider_name", "ownership_type",
                    F.when(F.col("fines").rlike("^[+-]?[0-9]+$"), F.col("fines").try_cast("bigint")).alias("number_of_fines"),
                    "days", "resident_days", "nurse_hours", per_day.alias("hours_per_resident_day")))


def provider_staffing_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Load staffing and provider files, type the staffing, and store the levels per nursing home and quarter."""
    levels = staffing_levels(staffing_silver(spark, folder), provider_bronze_load(spark, folder))
    return write_table(levels, f"{run_folder(spark, 'staffing')}/levels")


def staffing_freshness_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.freshness(read_table(spark, folder, "staffing_raw"), "ingested_at",
                       run_clock(FRESHNESS_AS_OF))

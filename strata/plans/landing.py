"""Reconciliation of the landing area: files landed per table, and row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.landing import read_table

# Landed tables with their file-name and load-time columns.
LANDED_FILES = {
    "dept_sales_raw": ("source_file_name", "loaded_at"),
    "store_info_raw": ("source_file_name", "loaded_at"),
    "store_features_raw": ("source_file_name", "loaded_at"),
    "product_files": ("source_file_name", "loaded_at"),
    "contact_files": ("source_file_name", "arrived_at"),
    "staffing_raw": ("source_file_name", "ingested_at"),
    "json_landing": ("file_name", "landed_at"),
}
COUNTED_TABLES = ("dept_sales_raw", "store_info_raw", "store_features_raw", "product_files",
                  "contact_files", "staffing_raw", "hr_employees", "json_landing", "users",
                  "follows", "posts", "comments")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per table, file and load time with the file's line count."""
    parts = []
    for table, (file_col, time_col) in LANDED_FILES.items():
        parts.append(read_table(spark, folder, table)
                     .groupBy(F.col(file_col).alias("file_name"), F.col(time_col).alias("loaded_at"))
                     .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                     .select(F.lit(table).alias("table_name"), "file_name", "loaded_at", "rows"))
    return _union(parts)


def landing_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every landing table (answered from Parquet metadata where possible)."""
    return _union([read_table(spark, folder, t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                   .select(F.lit(t).alias("table_name"), "row_count") for t in COUNTED_TABLES])

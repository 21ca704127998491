"""Landing tables: one Parquet table per landed source, named by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_stream(spark: SparkSession, folder: str, name: str):
    """The same table read as a stream of its files, each taken exactly once.

    The table may be one file or a folder of parts: the name is given as a
    pattern, under which Spark lists either.
    """
    schema = read_table(spark, folder, name).schema
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")

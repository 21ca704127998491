"""Reading input tables and storing intermediate ones in the shared work folder."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The landing table ``name`` of ``folder``, stored as one file or as a folder of parts."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then read files that outlive any executor, instead of
    computing ``df`` again.
    """
    path = f"{run_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(docs: DataFrame, id_col: str, wanted: Column, count: int, seed: int) -> DataFrame:
    """At most ``count`` rows of ``docs`` for which ``wanted`` holds: those with the least hash of their id, as ``place``.

    The hashes alone are ranked first, so only the chosen rows' texts are moved.
    """
    placed = docs.withColumn("place", F.xxhash64(F.col(id_col), F.lit(seed))).where(wanted)
    last = placed.select("place").orderBy("place").limit(count).agg(F.max("place")).first()[0]
    return placed.where(F.col("place") <= F.lit(last)).limit(count)


@contextmanager
def collection_off() -> Iterator[None]:
    """No cyclic garbage collection: batches hold many short strings and no cycles, which it would scan in vain."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def map_batches(df: DataFrame, fn: Callable[..., pa.RecordBatch], schema: str | StructType,
                prepare: Callable[[], Any] | None = None) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df``; with ``prepare``, also to its result, made once per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with collection_off():
            held = () if prepare is None else (prepare(),)
            for batch in batches:
                yield fn(batch, *held)
        pa.default_memory_pool().release_unused()  # workers live on, beside others

    return df.mapInArrow(run, schema)

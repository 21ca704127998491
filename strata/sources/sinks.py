"""Writing tables: full rebuilds, appends and versioned (committed) states.

Spark cannot overwrite a table it is reading, and plain Parquet has no
transactions. A table whose next state is computed from its current state is
therefore kept as numbered versions: a run writes a new version folder, and
the job's ``_SUCCESS`` marker is its commit. Readers take the newest committed
version, so a failed run leaves the previous state intact. Large tables are
plain partitioned ones, of which a run overwrites only what it touches.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when absent)."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (full rebuild by default) and return the stored table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def insert_rows(df: DataFrame, path: str, schema: StructType, defaults: Mapping[str, Column] | None = None) -> None:
    """Append ``df`` to the table at ``path``, binding columns by position.

    Each column is cast to the type that ``schema`` has in its place; a value
    that does not fit fails the job. Columns of ``schema`` beyond those of
    ``df`` are omitted ones. An omitted or NULL value takes the column's
    default, or stays NULL where it has none.
    """
    if len(df.columns) > len(schema):
        raise ValueError(f"{len(df.columns)} columns do not fit a table of {len(schema)}")
    given = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    cols = []
    for i, field in enumerate(schema):
        value = F.col(f"_{i}") if i < len(df.columns) else F.lit(None)
        if defaults and field.name in defaults:
            value = F.coalesce(value, defaults[field.name])
        cols.append(value.cast(field.dataType).alias(field.name))
    given.select(*cols).write.mode("append").parquet(path)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """A named query re-evaluated on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class VersionedTable:
    """A table stored as committed versions ``v=<number>`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("v=") and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self, before: int | None = None) -> int | None:
        vs = [v for v in self._committed() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int | None = None, before: int | None = None) -> DataFrame | None:
        """The given version, or the newest committed one (optionally older than ``before``)."""
        v = version if version is not None else self.latest_version(before)
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v={v}")

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as ``version`` (default: next number) and return it as stored.

        Writing the same version again overwrites it with the same content,
        which makes a replayed run harmless.
        """
        if version is None:
            last = self.latest_version()
            version = 0 if last is None else last + 1
        return write_table(df, f"{self.root}/v={version}")


class PartitionedTable:
    """A Parquet table partitioned by ``part``, of which a run replaces some partitions.

    ``part`` is a whole-number expression over the table's columns, such as a
    month or ``hashed_part``; NULL counts as part -1. A run first writes the new
    rows to ``staged``, as they are often computed from the table itself, and
    then overwrites the partitions they fall into. A run that stopped in between
    is completed by the next one, before it reads the table. Partitions without
    new rows keep their files, so rows can be replaced but a partition is never
    emptied. One run writes at a time.
    """

    def __init__(self, spark: SparkSession, root: str, part: Column):
        self.spark = spark
        self.data, self.staged = f"{root.rstrip('/')}/data", f"{root.rstrip('/')}/staged"
        self.part = F.coalesce(part.cast("long"), F.lit(-1).cast("long"))

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that ``rows`` fall into."""
        return [r[0] for r in rows.select(self.part).distinct().collect()]

    def read(self, parts: Collection[int] | None = None) -> DataFrame | None:
        """The table, whole or only some ``parts``; None before the first run."""
        if not path_exists(self.spark, f"{self.staged}/_SUCCESS"):
            if path_exists(self.spark, self.data):  # a run stopped while it wrote its rows
                return self._table(self.spark.read.parquet(self.data).drop("_part").schema, parts)
            return None
        schema = self.spark.read.parquet(self.staged).schema
        if not path_exists(self.spark, f"{self.staged}/_replaced"):
            self._replace(self.spark.read.schema(schema).parquet(self.staged))
        return self._table(schema, parts)

    def _table(self, schema: StructType, parts: Collection[int] | None) -> DataFrame:
        table = self.spark.read.schema(StructType([*schema.fields, StructField("_part", LongType())])).parquet(self.data)
        return (table if parts is None else table.where(F.col("_part").isin(*parts))).drop("_part")

    def _replace(self, rows: DataFrame) -> None:
        dealt = rows.withColumn("_part", self.part).hint("rebalance", F.col("_part"))
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_part").parquet(self.data)
        fs, marker = hadoop_fs(self.spark, f"{self.staged}/_replaced")
        fs.create(marker, True).close()

    def write(self, rows: DataFrame) -> DataFrame:
        """Replace the partitions that ``rows`` fall into by ``rows``, and return the table."""
        self._replace(write_table(rows, self.staged))
        return self._table(rows.schema, None)


def hashed_part(*keys: str, count: int = 8) -> Column:
    """Deals rows into ``count`` parts by a hash of their keys; a large table needs more, of some 100 MB each."""
    return F.pmod(F.xxhash64(*keys), F.lit(count))

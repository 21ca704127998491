"""Global rank cuts (top buckets, percent ranks) without a single-partition window.

A window ordered over the whole table runs in one task. These cuts instead
count rows per distinct value with a partial aggregation, find the cut on
that much smaller table, and filter the full table with the cut as a literal.
Rows tied at the cut are taken by position with per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import run_folder
from strata.sources.sinks import write_table


def take_exactly(df: DataFrame, m: int) -> DataFrame:
    """Any ``m`` rows of ``df`` (all when it has fewer), chosen in parallel.

    Rows are numbered by (partition, position) through per-partition counts,
    so no task gathers the ``m`` rows the way a global ``limit`` does.
    """
    if m <= 0:
        return df.limit(0)
    tagged = (df.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    parts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (tagged.join(parts.select("_pid", "_off", "_m0"), "_pid")
            .where(F.col("_off") + F.col("_mid") - F.col("_m0") < F.lit(m))
            .drop("_pid", "_mid", "_off", "_m0"))


def _value_counts_desc(df: DataFrame, col: str) -> DataFrame:
    """Per distinct non-NULL value: its rows and the rows strictly above it.

    The values are dealt into ranges, stored so that the ranges stay as they
    are, and counted within each; only one total per range is summed in one task.
    """
    counts = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
              .repartitionByRange(F.col(col).desc()).withColumn("_range", F.spark_partition_id()))
    counts = write_table(counts, f"{run_folder(df.sparkSession, 'ranking')}/value_counts")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.groupBy("_range").agg(F.sum("_cnt").alias("_total"))
               .select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset")))
    higher = Window.partitionBy("_range").orderBy(F.col(col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("_within", F.coalesce(F.sum("_cnt").over(higher), F.lit(0)))
            .join(offsets, "_range")
            .select(col, "_cnt", (F.col("_offset") + F.col("_within")).alias("_above")))


def top_fraction_bucket(df: DataFrame, col: str, buckets: int = 10) -> DataFrame:
    """The first of ``buckets`` near-equal buckets by ``col`` descending, NULL largest.

    That is the ceil(n / buckets) highest rows; rows tied at the edge are
    taken in any order, and every returned value is >= every other value.
    """
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(col).isNull()).alias("nulls")).first()
    n, nulls = stats["n"], stats["nulls"]
    k = -(-n // buckets)
    if k == 0:
        return df.limit(0)
    if nulls >= k:
        return take_exactly(df.where(F.col(col).isNull()), k)
    need = k - nulls
    cut = (_value_counts_desc(df, col)
           .where((F.col("_above") < need) & (F.col("_above") + F.col("_cnt") >= need))
           .select(col, "_above").first())
    threshold, above = cut[col], cut["_above"]
    return (df.where(F.col(col).isNull() | (F.col(col) > F.lit(threshold)))
            .unionByName(take_exactly(df.where(F.col(col) == F.lit(threshold)), need - above)))


def top_percent_rank(df: DataFrame, col: str, max_rank: float = 0.10) -> DataFrame:
    """Rows whose descending percent rank, (rank - 1) / (n - 1), is at most ``max_rank``.

    rank is 1 + the rows strictly above, NULL counting as highest; tied rows
    stay together. The qualifying values form a top range, so the cut is one
    threshold value.
    """
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(col).isNull()).alias("nulls")).first()
    n, nulls = stats["n"], stats["nulls"]
    if n <= 1:
        return df
    limit = max_rank * (n - 1)
    cut = (_value_counts_desc(df, col)
           .where(F.col("_above") + F.lit(nulls) <= F.lit(limit))
           .agg(F.min(col).alias("t")).first()["t"])
    cond = F.col(col).isNull()
    if cut is not None:
        cond = cond | (F.col(col) >= F.lit(cut))
    return df.where(cond)

"""Grouped counts and flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import normalize_text


def any_true(flag: Column | str) -> Column:
    """Aggregate: true if any row is true; NULL flags count as false."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(F.bool_or(flag), F.lit(False))


def degree_counts(edges: DataFrame, src: str = "follower_id", dst: str = "followee_id",
                  node: str = "user_id") -> DataFrame:
    """In-degree (followers) and out-degree (followings) per node.

    Each edge is emitted once per endpoint and summed in one aggregation, so
    the edge table is scanned once and partially aggregated before the
    shuffle; a hot node costs one partial row per task.
    """
    ends = edges.select(
        F.explode(F.array(
            F.struct(F.col(dst).alias(node), F.lit(1).alias("fin"), F.lit(0).alias("fout")),
            F.struct(F.col(src).alias(node), F.lit(0).alias("fin"), F.lit(1).alias("fout")),
        )).alias("e")).select("e.*")
    return (ends.where(F.col(node).isNotNull())
            .groupBy(node)
            .agg(F.sum("fin").cast("bigint").alias("followers"),
                 F.sum("fout").cast("bigint").alias("followings")))


def duplicate_text_counts(df: DataFrame, keys: Sequence[str], text: str,
                          prefix: str = "") -> DataFrame:
    """Per key: rows, distinct normalized texts, and rows minus distinct texts.

    Distinct texts are counted in two steps (key+text, then key) rather than
    with ``count(DISTINCT)``, so a key with millions of rows is spread over
    many tasks by its texts instead of being counted in one.
    """
    per_text = (df.withColumn("_t", normalize_text(text))
                .groupBy(*keys, "_t").agg(F.count(F.lit(1)).alias("_n")))
    return (per_text.groupBy(*keys)
            .agg(F.sum("_n").cast("bigint").alias(f"{prefix}comments"),
                 F.count("_t").cast("bigint").alias(f"{prefix}distinct_texts"))
            .withColumn(f"{prefix}duplicates",
                        F.col(f"{prefix}comments") - F.col(f"{prefix}distinct_texts")))


def refresh_aggregate(stored: DataFrame, delta: DataFrame, keys: Sequence[str],
                      value: str, sum_col: str, count_col: str,
                      nonnull_col: str = "value_rows") -> DataFrame:
    """Refresh a stored sum and row count per key from signed row deltas.

    ``stored`` has ``keys``, ``sum_col``, ``count_col`` and ``nonnull_col``
    (rows with a non-NULL value); ``delta`` has ``keys``, ``value`` and a
    ``sign`` of +1 (insert) or -1 (delete). Only the delta is aggregated; the
    stored rows are added to it, so the work follows the change, not the
    table. Groups left without rows are dropped and a sum over no non-NULL
    values is NULL.
    """
    v = F.col(value)
    d = (delta.groupBy(*keys)
         .agg(F.sum(F.col("sign") * v).alias("_s"),
              F.sum("sign").cast("bigint").alias("_c"),
              F.sum(F.when(v.isNotNull(), F.col("sign")).otherwise(0)).cast("bigint").alias("_nn")))
    s = stored.select(*keys, F.col(sum_col).alias("_s"), F.col(count_col).alias("_c"),
                      F.col(nonnull_col).alias("_nn"))
    merged = (s.unionByName(d).groupBy(*keys)
              .agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"), F.sum("_nn").alias("_nn")))
    return (merged.where(F.col("_c") > 0)
            .select(*keys,
                    F.when(F.col("_nn") > 0, F.coalesce(F.col("_s"), F.lit(0))).alias(sum_col),
                    F.col("_c").cast("bigint").alias(count_col),
                    F.col("_nn").cast("bigint").alias(nonnull_col)))


def stored_aggregate(rows: DataFrame, keys: Sequence[str], value: str, sum_col: str,
                     count_col: str, nonnull_col: str = "value_rows") -> DataFrame:
    """The initial stored aggregate of ``rows``, in ``refresh_aggregate``'s layout."""
    return rows.groupBy(*keys).agg(F.sum(value).alias(sum_col),
                                   F.count(F.lit(1)).cast("bigint").alias(count_col),
                                   F.count(value).cast("bigint").alias(nonnull_col))

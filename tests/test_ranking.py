"""Rank cuts compared with Spark's own window functions on rows with ties and NULLs."""

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.ranking import take_exactly, top_fraction_bucket, top_percent_rank


def _rows(n, seed):
    rnd = random.Random(seed)
    vals = [None, Decimal("100.00"), Decimal("100.00"), Decimal("50.00")]
    return [(i, rnd.choice(vals + [Decimal(rnd.randint(1, 30))])) for i in range(n)]


def test_top_fraction_bucket_matches_ntile(spark):
    for n, seed in [(1, 0), (9, 1), (10, 2), (57, 3), (200, 4)]:
        df = spark.createDataFrame(_rows(n, seed), "id int, v decimal(10,2)").repartition(3)
        got = top_fraction_bucket(df, "v", 10).collect()
        w = Window.orderBy(F.col("v").desc_nulls_first())
        ref = df.withColumn("b", F.ntile(10).over(w)).where("b = 1").collect()
        assert len(got) == len(ref)
        chosen = sorted((r.v is None, r.v or 0) for r in got)
        reference = sorted((r.v is None, r.v or 0) for r in ref)
        assert chosen == reference


def test_top_percent_rank_matches_percent_rank(spark):
    for n, seed in [(1, 0), (2, 1), (11, 2), (31, 3), (150, 4)]:
        df = spark.createDataFrame(_rows(n, seed), "id int, v decimal(10,2)").repartition(3)
        got = sorted(r.id for r in top_percent_rank(df, "v", 0.10).collect())
        w = Window.orderBy(F.col("v").desc_nulls_first())
        ref = sorted(r.id for r in df.withColumn("p", F.percent_rank().over(w)).where("p <= 0.10").collect())
        assert got == ref


def test_take_exactly(spark):
    df = spark.range(0, 1000, numPartitions=7)
    for m in [0, 1, 13, 999, 1000, 5000]:
        got = take_exactly(df, m).collect()
        assert len(got) == min(m, 1000)
        assert len({r.id for r in got}) == len(got)

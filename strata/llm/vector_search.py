"""Nearest neighbours by multi-index hashing.

A rotation learned on a sample turns each vector into a 64-bit code whose bits
keep near vectors close. The codes are dealt into shards; within a shard each
code is indexed under every one of its eight bytes. Two codes at most r bits
apart agree to within r // 8 bits in at least one byte, so probing the bytes
within that distance retrieves every code within the radius. Those are checked
in full and ranked by the inner product of the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read_table

BITS, BYTES = 64, 8
#: Vectors that the rotation and the search radius are learned from, at most.
SAMPLE = 8000
SAMPLE_QUERIES = 300
#: Share of the sample's true neighbours that the radius has to reach.
REACH = 0.97
#: Vectors indexed, and queries answered, by one task at a time.
SHARD_ROWS = 16_384
QUERY_ROWS = 4_096

_BIT_COUNTS = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class Codes:
    """Binary codes by a learned rotation (iterative quantisation)."""

    def __init__(self, centre: np.ndarray, rotation: np.ndarray, radius: int):
        self.centre, self.rotation, self.radius = centre, rotation, radius

    @classmethod
    def learn(cls, sample: np.ndarray, k: int) -> Codes:
        centre, draw = sample.mean(axis=0), np.random.default_rng(0)
        axes = np.linalg.svd(sample - centre, full_matrices=False)[2][:BITS].T
        spread = np.zeros((axes.shape[0], BITS))
        spread[:, :axes.shape[1]] = axes
        turn = np.linalg.qr(draw.normal(size=(BITS, BITS)))[0]
        flat = (sample - centre) @ spread
        for _ in range(20):
            u, _, v = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
            turn = (u @ v).T
        codes = cls(centre, spread @ turn, BITS)
        queries = sample[:SAMPLE_QUERIES]
        if len(sample) > 4 * k:
            scores = queries @ sample.T
            np.fill_diagonal(scores, -np.inf)
            near = np.argpartition(-scores, k, axis=1)[:, :k]
            packed = codes.encode(sample)
            apart = np.bitwise_count(packed[:len(queries), None] ^ packed[near])
            codes.radius = int(np.quantile(apart, REACH))
        return codes

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.centre) @ self.rotation >= 0
        return np.packbits(bits, axis=1).view(np.uint64).reshape(-1)


class MultiIndex:
    """One shard of codes, each listed under every one of its bytes."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        parts = codes.view(np.uint8).reshape(-1, BYTES)
        self.lists = [np.argsort(parts[:, b], kind="stable") for b in range(BYTES)]
        self.sorted = [parts[order, b] for b, order in enumerate(self.lists)]
        self.bounds = [np.searchsorted(s, np.arange(257)) for s in self.sorted]
        self.near = _BIT_COUNTS <= radius // BYTES

    def probe(self, code: np.ndarray) -> np.ndarray:
        """Positions of all codes within the radius of ``code``."""
        met = np.zeros(len(self.codes), dtype=bool)
        for b, value in enumerate(code.reshape(1).view(np.uint8)):
            sizes = np.diff(self.bounds[b])
            met[self.lists[b][np.repeat(self.near[value], sizes)]] = True
        found = np.flatnonzero(met)
        return found[np.bitwise_count(self.codes[found] ^ code) <= self.radius]


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of the rows whose vector is finite, not all zero, and of the usual length."""
    rows = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(F.col("vec_id").isNotNull() & fine)
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def nearest(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each of a stated set of queries.

    Both tables hold (vec_id, vector) as ``usable_vectors`` returns them. Every
    row of ``index`` is searched but the query's own id. Nearness is the inner
    product in double precision; ties go to the smaller id. Where a shard has
    fewer than ``k`` codes within the radius, all of its vectors are ranked, so
    a query gets ``k`` rows whenever there are so many.
    """
    rows, asked = index.count(), queries.count()
    schema = "query_id long, vec_id long, score double"
    if not rows or not asked:
        return index.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = index.orderBy(F.xxhash64("vec_id", F.lit(5))).limit(SAMPLE).select("vector").toArrow()
    codes = Codes.learn(_matrix(sample.column(0)), k)
    shards, blocks = -(-rows // SHARD_ROWS), -(-asked // QUERY_ROWS)

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))
        return df.select(F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own), every.alias(other), "vec_id", "vector")

    def search(members: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        if members.num_rows and asking.num_rows:
            ids, vectors = members.column("vec_id").to_numpy(), _matrix(members.column("vector"))
            query_ids, query_vectors = asking.column("vec_id").to_numpy(), _matrix(asking.column("vector"))
            shard = MultiIndex(codes.encode(vectors), codes.radius)
            for query, vector, code in zip(query_ids, query_vectors, codes.encode(query_vectors)):
                found = shard.probe(code)
                found = found[ids[found] != query]
                if len(found) < k:
                    found = np.flatnonzero(ids != query)
                scores = np.einsum("ij,j->i", vectors[found], vector)
                best = np.lexsort((ids[found], -scores))[:k]
                out.append((np.full(len(best), query), ids[found][best], scores[best]))
        columns = [np.concatenate([o[i] for o in out]) if out else [] for i in range(3)]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    members = dealt(index, "shard", shards, "block", blocks).groupBy("shard", "block")
    asking = dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = members.cogroup(asking).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)

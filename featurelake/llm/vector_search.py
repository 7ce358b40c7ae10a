"""Exact top-k search by inner product with a pivot-distance index.

The index keys every vector by its nearest pivot and its distance from it, in annuli.  For a query the
triangle inequality bounds the distance, and with the annulus's longest vector the product, that any vector of an
annulus can have.  Each query first visits its most promising annuli; its k-th best score there then
rules out all annuli whose bound is lower, and only the others are visited.

Components are turned into integers, floor(256 x), so scores are exact.  Vectors that are null or hold null or
non-finite components take no part.  Vectors of each length are searched by themselves.  A repeated vec_id counts as one vector: the
row with the least components.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.llm.graphs import groups_of
from featurelake.llm.vectors import is_finite, matrix, one_of_each, sample_matrix
from featurelake.sources.stored import stored
from featurelake.sources.tables import read_table

K, SCALE = 5, 256
PIVOTS, ANNULI, FIRST_VISITS = 16, 8, 3
# Vectors, and queries, that are multiplied at once.
BLOCK = 4096


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products; in doubles as long as these hold every sum."""
    if queries.size and vectors.size and np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def best_of_block(rows: pa.Table, k: int) -> pa.RecordBatch:
    """Each query's k best vectors in one block, ties to the smaller id; a query never finds itself."""
    asks = rows.column("is_query").to_numpy()
    ids, values = rows.column("vec_id").to_numpy(), matrix(rows.column("v"))
    order = np.argsort(ids[~asks], kind="stable")
    vector_ids, vectors = ids[~asks][order], values[~asks][order]
    out: list[tuple[np.ndarray, ...]] = []
    for start in range(0, int(asks.sum()), 256):
        query_ids = ids[asks][start : start + 256]
        scores = products(values[asks][start : start + 256], vectors)
        for q, row in zip(query_ids, scores, strict=True):
            others = np.flatnonzero(vector_ids != q)
            row = row[others]
            if len(row) > k:
                least = np.partition(row, len(row) - k)[len(row) - k]
                others, row = others[row >= least], row[row >= least]
            best = np.argsort(-row, kind="stable")[:k]
            out.append((np.full(len(best), q), vector_ids[others[best]], row[best]))
    columns = [np.concatenate(c) if out else np.zeros(0, np.int64) for c in (zip(*out, strict=True) if out else [()] * 3)]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best other vectors for each row where ``is_query`` holds.

    ``vectors`` has vec_id and embedding.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    single = one_of_each(vectors.where(is_finite("embedding")), "embedding")
    numbers = stored(single.select("vec_id", whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    lengths = sorted(r.length for r in numbers.select(F.size("v").alias("length")).distinct().collect())
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionByName, [best_of_length(numbers.where(F.size("v") == length), k) for length in lengths], empty)


def best_of_length(numbers: DataFrame, k: int) -> DataFrame:
    """The search among vectors ``v`` of one length, each with its vec_id and whether it ``asks``."""
    sample = sample_matrix(numbers, "v")
    width = sample.shape[1]
    random = np.random.default_rng(3)
    pivots = sample[random.permutation(len(sample))[:PIVOTS]] if len(sample) else np.zeros((1, width))

    def distances(rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((rows**2).sum(1)[:, None] + (pivots**2).sum(1)[None, :] - 2 * rows @ pivots.T, 0))

    near = distances(sample).min(1) if len(sample) else np.zeros(1)
    borders = np.quantile(near, np.arange(1, ANNULI) / ANNULI)

    def place(batches):
        for batch in batches:
            rows = matrix(batch.column(1))
            far = distances(rows) if len(rows) else np.zeros((0, len(pivots)))
            pivot, r = (far.argmin(1), far.min(1)) if len(rows) else (np.zeros(0, int), np.zeros(0))
            annulus = pivot * ANNULI + np.searchsorted(borders, r)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(annulus, pa.int32()), pa.array(r), pa.array(np.sqrt((rows**2).sum(1)))],
                names=["vec_id", "v", "asks", "annulus", "r", "norm"],
            )

    index = stored(
        numbers.mapInArrow(place, "vec_id long, v array<double>, asks boolean, annulus int, r double, norm double"), "vector-index"
    )
    # At most PIVOTS * ANNULI rows.
    annuli = index.groupBy("annulus").agg(F.count("*").alias("n"), F.min("r").alias("near"), F.max("r").alias("far"), F.max("norm").alias("norm")).orderBy("annulus").toPandas()
    queries = index.where("asks").select("vec_id", "v")
    query_blocks = max(1, -(-queries.count() // BLOCK))
    keys, counts = annuli.annulus.to_numpy(), annuli.n.to_numpy()

    def bounds(rows: np.ndarray) -> np.ndarray:
        """The highest product that each query can have in each annulus, rounding errors included."""
        to_pivot = distances(rows)[:, keys // ANNULI]
        apart = np.maximum(np.maximum(annuli.near.to_numpy() - to_pivot, to_pivot - annuli.far.to_numpy()), 0)
        norm = np.sqrt((rows**2).sum(1))[:, None]
        longest = annuli.norm.to_numpy()[None, :]
        by_distance = (norm**2 + longest**2 - apart**2) / 2
        by_pivot = (rows @ pivots.T)[:, keys // ANNULI] + norm * annuli.far.to_numpy()
        bound = np.minimum(np.minimum(by_distance, by_pivot), norm * longest)
        return bound + 1e-6 * (norm + longest) ** 2

    def first_visits(high: np.ndarray) -> np.ndarray:
        """The most promising annuli of each query."""
        rank = np.argsort(np.argsort(-high, axis=1, kind="stable"), axis=1, kind="stable")
        return rank < FIRST_VISITS

    def visits(chosen) -> Column:
        @F.arrow_udf("array<int>")
        def choose(v: pa.Array, least: pa.Array) -> pa.Array:
            if not len(v):
                return pa.array([], pa.list_(pa.int32()))
            high = bounds(matrix(v))
            marks = chosen(high, np.array([-np.inf if x is None else x for x in least.to_pylist()], float)[:, None])
            return pa.array([keys[m].tolist() for m in marks], pa.list_(pa.int32()))

        return choose("v", "least")

    parts = F.create_map(*[F.lit(int(x)) for a, n in zip(keys, counts, strict=True) for x in (a, -(-n // BLOCK))]) if len(keys) else F.create_map(F.lit(0), F.lit(1))

    def search(asked: DataFrame, chosen) -> DataFrame:
        """Best vectors of each query in each block of the annuli that it visits."""
        going = (
            asked.select("vec_id", "v", F.explode(visits(chosen)).alias("annulus"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), parts[F.col("annulus")] - 1)))
            .select("annulus", "part", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("block"), "vec_id", "v", F.lit(True).alias("is_query"))
        )
        # Vectors go only to the blocks of queries that visit their annulus.
        visited = going.select("annulus", "block").distinct()
        there = index.join(visited, "annulus").select(
            "annulus", F.pmod(F.xxhash64("vec_id"), parts[F.col("annulus")]).cast("int").alias("part"), "block", "vec_id", "v", F.lit(False).alias("is_query")
        )
        blocks = going.unionByName(there).repartition("annulus", "part", "block").sortWithinPartitions("annulus", "part", "block")

        def run(batches):
            for rows in groups_of(batches, ["annulus", "part", "block"]):
                yield best_of_block(rows, k)

        return blocks.mapInArrow(run, "query_id long, vec_id long, score long")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = stored(search(queries.withColumn("least", F.lit(None).cast("double")), lambda high, _: first_visits(high)), "search")
    reached = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))
    rest = search(
        queries.join(reached, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "v", "least"),
        lambda high, least: (high >= least) & ~first_visits(high),
    )
    found = first.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches in the whole table for every fiftieth embedding."""
    return top_k(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 50 == 0)

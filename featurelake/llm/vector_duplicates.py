"""Near-duplicate embeddings by a tiled comparison in PCA order.

Two vectors of the same label are linked when their cosine is 0.93 or more.  Unit vectors are rotated
to their principal axes, which keeps all products.  Linked vectors lie close together on every axis, so
each vector is compared only with its own and the adjacent cells of a grid on the first two axes.  A tile
adds up the products axis by axis, most telling first; the norms of what is left bound the rest, and pairs
that cannot reach the threshold any more are given up.  Cosines next to the threshold are
worked out again from the stored components.

Vectors that are null, zero or hold null or non-finite components, and vectors without a label, link with
nothing; so do vectors of different length.  Equal vectors of a label are compared once and linked with each other.
A repeated vec_id counts as one vector: the row with the least label and components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.graphs import groups_of, in_tiles, roots
from featurelake.llm.vectors import is_finite, matrix, one_of_each, sample_matrix
from featurelake.operators.components import connected_components
from featurelake.sources.stored import stored
from featurelake.sources.tables import read_table

COSINE = 0.93
TILE, AXES_AT_ONCE, ROWS_AT_ONCE = 1024, 16, 256


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """A rotation whose first columns carry most of the vectors' squared length."""
    if not len(vectors):
        return np.eye(vectors.shape[1])
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1].copy()


def blocks_to_compare(home: np.ndarray, part: np.ndarray, whole: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a tile, and those to compare them with, so that each pair that has to meet here does so in one block.

    Two guests are compared where one of them is at home.  A tile of two parts leaves pairs within a part to the ``whole`` tile of that part.
    """
    if whole:
        order, last = np.argsort(~home, kind="stable"), np.count_nonzero(home)
        for start in range(0, last, ROWS_AT_ONCE):
            yield order[start : min(start + ROWS_AT_ONCE, last)], order[start:]
        return
    one = part == part[0]
    for some, others in ((one & home, ~one), (one & ~home, ~one & home)):
        rows, columns = np.flatnonzero(some), np.flatnonzero(others)
        if len(columns):
            for start in range(0, len(rows), ROWS_AT_ONCE):
                yield rows[start : start + ROWS_AT_ONCE], columns


def linked_pairs(vectors: np.ndarray, blocks: Iterable[tuple[np.ndarray, np.ndarray]], axes: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of ``blocks`` have a cosine of at least ``threshold``, as a symmetric matrix without its diagonal."""
    rotated = unit(vectors) @ axes if len(axes) == vectors.shape[1] else unit(vectors)
    n, width = rotated.shape
    left = np.sqrt(np.maximum((rotated[:, ::-1] ** 2).cumsum(1)[:, ::-1], 0))  # norm of the axes from each one on
    linked = np.zeros((n, n), bool)
    for rows, columns in blocks:
        product = np.zeros((len(rows), len(columns)))
        for axis in range(0, width, AXES_AT_ONCE):
            some = slice(axis, axis + AXES_AT_ONCE)
            product += rotated[rows, some] @ rotated[columns, some].T
            if axis + AXES_AT_ONCE < width:
                rest = left[:, axis + AXES_AT_ONCE]
                can = product + np.outer(rest[rows], rest[columns]) >= threshold - 1e-9
                a, b = can.any(1), can.any(0)
                rows, columns, product = rows[a], columns[b], product[np.ix_(a, b)]
                if not len(rows):
                    break
        if len(rows):
            near = np.abs(product - threshold) < 1e-9
            found = product >= threshold
            for i, j in zip(*np.nonzero(near), strict=True):
                x, y = vectors[rows[i]], vectors[columns[j]]
                found[i, j] = x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= threshold
            linked[np.ix_(rows, columns)] = found
            linked[np.ix_(columns, rows)] = found.T
    np.fill_diagonal(linked, False)
    return linked


def link_vectors(vectors: DataFrame, threshold: float = COSINE) -> DataFrame:
    """n_links and component_id for the rows of ``vectors`` (vec_id, label, embedding) that link with any other."""
    usable = is_finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    keyed = one_of_each(vectors, "label", "embedding").where(usable).select("vec_id", "label", "embedding", F.xxhash64("embedding").alias("h1"), F.hash("embedding").alias("h2"))
    # Equal vectors have one row here, under their smallest id.
    distinct = stored(
        keyed.groupBy("label", "h1", "h2").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        "vectors",
    )
    axes = principal_axes(unit(sample) if len(sample := sample_matrix(distinct, "embedding")) else sample)
    reach = np.sqrt(2 - 2 * threshold) * (1 + 1e-9)

    @F.arrow_udf("array<int>")
    def cell(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        out = np.zeros((len(lengths), 3), np.int32)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            own = unit(matrix(embeddings.take(pa.array(rows))))
            if length == len(axes):
                # Summed row by row: unlike a matrix product, this cannot round otherwise in another batch.
                own = np.column_stack([(own * axis).sum(1) for axis in axes.T[:2]])
            out[rows, 0] = length
            out[rows, 1:] = np.floor(own[:, :2] / reach)  # a single component counts for both axes
        return pa.array(list(out), pa.list_(pa.int32()))

    placed = distinct.withColumn("cell", cell("embedding"))
    # A vector is at home in its cell, and a guest in the cells that it is a forward neighbour of.
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))])
    visits = placed.withColumn("step", F.explode(steps)).select(
        "label", F.col("cell")[0].alias("length"), (F.col("cell")[1] - F.col("step.a")).alias("x"), (F.col("cell")[2] - F.col("step.b")).alias("y"),
        ((F.col("step.a") == 0) & (F.col("step.b") == 0)).alias("home"), "vec_id", "copies", "embedding",
    )
    keys = ["label", "length", "x", "y"]
    sizes = visits.groupBy(*keys).agg(F.count("*").alias("size"), F.max("home").alias("lived_in")).where("lived_in and size > 1").drop("lived_in")
    tiles = in_tiles(visits.join(sizes, keys), keys, "size", TILE, "vec_id")

    def run(batches):
        for rows in groups_of(batches, [*keys, "low", "high"]):
            home, part = rows.column("home").to_numpy(), rows.column("part").to_numpy()
            if rows.num_rows < 2 or not home.any():
                continue
            blocks = blocks_to_compare(home, part, rows.column("low")[0] == rows.column("high")[0])
            linked = linked_pairs(matrix(rows.column("embedding")), blocks, axes, threshold)
            found = np.flatnonzero(linked.any(1))
            linked, ids, copies = linked[np.ix_(found, found)], *(rows.column(c).to_numpy()[found] for c in ("vec_id", "copies"))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked @ copies), pa.array(ids[roots(linked)])], names=["vec_id", "links", "root"])

    links = stored(tiles.mapInArrow(run, "vec_id long, links long, root long"), "vector-links")
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "vec_id")
    first = (
        distinct.drop("embedding")
        .join(links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(components, "vec_id", "left")
        .select("label", "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .where("n_links > 0")
    )
    return keyed.drop("embedding").join(first, ["label", "h1", "h2"]).select("vec_id", "n_links", "component_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding; the first of each component is kept."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    found = vectors.select("vec_id").distinct().join(link_vectors(vectors), "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))

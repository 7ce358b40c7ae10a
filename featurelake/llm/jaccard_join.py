"""Near-duplicate texts by a chosen-path join on word shingles.

A text is the set of its runs of five words (a shorter text has one run of all its words); two
texts are linked when the Jaccard similarity of their sets is 0.8 or more.  MinHash tokens sample
each set, so that two sets share a token with a probability equal to their similarity.  From a root,
every node samples two token positions, and a set goes on to the child that its token names: similar
sets keep meeting, others part.  The nodes at the last level are buckets.  Independent trees are
grown, as many as the target recall needs.

Within a bucket all sets are compared exactly.  Large buckets are cut into tiles that are compared in
separate tasks; no bucket or partner is left out.  Two sets that share several buckets are counted
in the first one only.

Copies of a text are compared once.  Texts without words, null ones included, link with nothing.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.graphs import groups_of, in_slices, in_tiles, roots
from featurelake.operators.components import connected_components
from featurelake.sources.stored import stored
from featurelake.sources.tables import read_table

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.995
TOKENS, DEPTH = 64, 3
# Texts of a bucket that are compared at once.
TILE = 256
HAS_WORD = r"[^ \t-\r]"


def chance_to_meet(similarity: float, depth: int) -> float:
    """Probability that two sets share a node at ``depth`` of one tree, where each node samples two tokens."""
    chance = 1.0
    for _ in range(depth):
        chance = 1 - (1 - similarity * chance) ** 2
    return chance


def trees_for(recall: float, similarity: float) -> int:
    return math.ceil(math.log(1 - recall) / math.log(1 - chance_to_meet(similarity, DEPTH)))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the text's word runs."""
    parts = text.encode("utf-8", "replace").split()
    if not parts:
        return np.zeros(0, np.uint32)
    codes = np.fromiter(map(crc32, parts), np.uint64, len(parts))
    runs = np.zeros(max(1, len(codes) - words + 1), np.uint64)
    for i in range(min(words, len(codes))):
        runs = mixed(runs + codes[i : i + len(runs)] + np.uint64(1))
    return np.unique((runs >> np.uint64(32)).astype(np.uint32))


def min_tokens(sets: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """One MinHash token per seed; long sets are taken in pieces."""
    best = np.full(len(seeds), 2**32 - 1, np.uint64)
    for start in range(0, len(sets), 4096):
        part = mixed(sets[start : start + 4096].astype(np.uint64) + np.uint64(1))
        best = np.minimum(best, ((part[None, :] * seeds[:, None]) >> np.uint64(32)).min(1))
    return best.astype(np.uint32)


def sampled_children(nodes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Both children of each node (rows: sets): the node samples two token positions, the set's tokens there name the children."""
    first = mixed(nodes + np.uint64(1)) % np.uint64(TOKENS)
    second = (first + np.uint64(1) + mixed(nodes + np.uint64(2)) % np.uint64(TOKENS - 1)) % np.uint64(TOKENS)
    out = [mixed(mixed(nodes ^ p) + np.take_along_axis(tokens, p.astype(np.int64), 1)) for p in (first, second)]
    return np.hstack(out)


def text_key(text: str = "text"):
    return F.unhex(F.md5(text))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """text_key, tokens, number of copies and smallest doc_id of every distinct text that has a word."""

    def run(batches):
        seeds = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in in_slices(batches):
            tokens = [min_tokens(shingles(t), seeds).tobytes() for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.binary())], names=["text_key", "doc_id", "tokens"]
            )

    rows = docs.where(F.col("text").rlike(HAS_WORD)).select(text_key().alias("text_key"), "doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (
        rows.mapInArrow(run, f"text_key binary, doc_id {kind}, tokens binary")
        .groupBy("text_key")
        .agg(F.first("tokens").alias("tokens"), F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    )


def bucket_members(texts: DataFrame, trees: int) -> DataFrame:
    """text_key, and bucket with its size, for all buckets of two texts or more."""

    def run(batches):
        roots_of_trees = mixed(np.arange(1, trees + 1, dtype=np.uint64))
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, TOKENS).astype(np.uint64)
            nodes = np.repeat(roots_of_trees[None, :], len(tokens), 0)
            for _ in range(DEPTH):
                nodes = sampled_children(nodes, tokens)
            buckets = pa.array(list(nodes.astype(np.int64)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), buckets], names=["text_key", "buckets"])

    nodes = stored(texts.select("text_key", "tokens").mapInArrow(run, "text_key binary, buckets array<long>"), "buckets")
    members = nodes.select("text_key", F.explode(F.array_distinct("buckets")).alias("bucket"))
    return members.join(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket")


def with_shingles(rows: DataFrame) -> DataFrame:
    """Replace the column ``text`` by the packed shingles."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t).tobytes() for t in texts.to_pylist()], pa.binary())

    return rows.withColumn("text", packed("text")).withColumnRenamed("text", "shingles")


def compare(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links found in one tile: for each text that has any, the linked rows and its root among the linked texts.

    A tile of two parts compares texts of different parts only.
    """
    keys = rows.column("text_key").to_pylist()
    first = sorted({k: i for i, k in reversed(list(enumerate(keys)))}.values())
    if len(first) < len(keys):  # rows of one id and text
        rows, keys = rows.take(first), [keys[i] for i in first]
    sets = [np.frombuffer(s, np.uint32) for s in rows.column("shingles").to_pylist()]
    n, sizes = len(sets), np.array([len(s) for s in sets], float)
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes.astype(int))
    common = shared_counts(flat, owner, n)
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9
    np.fill_diagonal(linked, False)
    part = rows.column("part").to_numpy()
    if part.min() != part.max():
        linked &= part[:, None] != part[None, :]
    if linked.any():
        buckets = rows.column("buckets").to_pylist()
        here = rows.column("bucket")[0].as_py()
        earlier = [(b, i) for i, own in enumerate(buckets) for b in set(own) if b < here]
        if earlier:
            met = shared_counts(np.array([b for b, _ in earlier]), np.array([i for _, i in earlier]), n)
            linked &= met == 0
    found = np.flatnonzero(linked.any(1))
    links = linked @ rows.column("copies").to_numpy()
    root = roots(linked)
    return pa.RecordBatch.from_arrays(
        [pa.array([keys[i] for i in found], pa.binary()), pa.array(links[found], pa.int64()), pa.array([keys[root[i]] for i in found], pa.binary())],
        names=["text_key", "links", "root"],
    )


def shared_counts(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of n owners share; no owner has a value twice."""
    _, code, times = np.unique(values, return_inverse=True, return_counts=True)
    keep = times[code] > 1
    code, owner = np.unique(code[keep], return_inverse=True)[1], owner[keep]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    total = np.zeros((n, n), np.float32)
    width = 4096
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        a, b = np.searchsorted(code, (start, start + width))
        block = np.zeros((n, min(width, int(code[b - 1]) + 1 - start)), np.float32)
        block[owner[a:b], code[a:b] - start] = 1
        total += block @ block.T
    return total


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """text_key, class_id and n_links of every distinct text with a word in ``docs`` (doc_id, text).

    ``class_id`` is the smallest doc_id among all texts connected by links, and ``n_links`` the number of other
    rows linked with a row of that text, its copies included.
    """
    texts = stored(distinct_texts(docs), "texts")
    own = F.struct("bucket", "size")
    candidates = bucket_members(texts, trees_for(recall, threshold)).groupBy("text_key").agg(F.collect_list(own).alias("buckets"))
    wanted = candidates.join(texts.select("text_key", "copies", "first_id"), "text_key")
    sets = with_shingles(
        docs.select(text_key().alias("text_key"), F.col("doc_id").alias("first_id"), "text").join(
            wanted.withColumnRenamed("first_id", "id").withColumnRenamed("text_key", "key"),
            (F.col("text_key") == F.col("key")) & F.col("first_id").eqNullSafe(F.col("id")),
        ).select("text_key", "copies", "buckets", "text")
    )
    members = sets.select("text_key", "copies", "shingles", F.col("buckets.bucket").alias("buckets"), F.explode("buckets").alias("own")).select(
        F.col("own.bucket").alias("bucket"), F.col("own.size").alias("size"), "text_key", "copies", "buckets", "shingles"
    )
    tiles = in_tiles(members, ["bucket"], "size", TILE, "text_key")

    def run(batches):
        for rows in groups_of(batches, ["bucket", "low", "high"]):
            if rows.num_rows > 1:
                yield compare(rows, threshold)

    links = stored(tiles.mapInArrow(run, "text_key binary, links long, root binary"), "links")
    components = connected_components(links.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("text_key").agg(F.sum("links").alias("links"))
    joined = stored(
        texts.select("text_key", "copies", "first_id")
        .join(counts, "text_key", "left")
        .join(components.withColumnRenamed("id", "text_key"), "text_key", "left")
        .select("text_key", "first_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "text_key").alias("component")),
        "classes",
    )
    heads = joined.groupBy("component").agg(F.min(F.struct("first_id", "text_key")).alias("head"))
    return joined.join(heads, "component").select(
        "text_key", "first_id", F.col("head.first_id").alias("class_id"), "n_links", (F.col("head.text_key") == F.col("text_key")).alias("is_head")
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest doc_id.  Texts without words all stay."""
    heads = near_duplicate_classes(docs, threshold).where("is_head").select(F.col("text_key").alias("_key"), F.col("first_id").alias("_id"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), text_key().alias("_text"))
    has_word = F.coalesce(F.col("_row.text").rlike(HAS_WORD), F.lit(False))
    kept = (
        rows.where(has_word)
        .join(heads, (F.col("_text") == F.col("_key")) & F.col("_row.doc_id").eqNullSafe(F.col("_id")), "left_semi")
        .dropDuplicates(["_text"])
        .unionByName(rows.where(~has_word))
    )
    return kept.select(*[F.col(f"_row.`{c}`").alias(c) for c in docs.columns])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document; a document without near duplicates is its own class."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    classes = near_duplicate_classes(docs).withColumnRenamed("text_key", "key")
    return (
        docs.select("doc_id", F.when(F.col("text").rlike(HAS_WORD), text_key()).alias("text_key"))
        .join(classes, F.col("text_key") == F.col("key"), "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )

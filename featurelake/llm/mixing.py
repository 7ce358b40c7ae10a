"""Mixing document sources to target weights.

Each source's documents are dealt to blocks by a hash, and the mix draws blocks until the source's target of words is reached,
going round once more where the target exceeds the source.  Documents are taken whole: in the last block drawn, as many as
come nearest to the target.  A splitting tree deals each source's draws out to the output shards: every node halves its
shards and draws the halves' block counts from the multivariate hypergeometric distribution, so that the
counts are exact at every level.  A pseudo-random permutation of a source's draws then fills
the quotas with disjoint blocks, and the documents are shuffled within their shards.

A null text has no words.  Documents without words count nothing towards a target and are taken once.
A null source is a source of its own.  Repeated rows are separate documents.  The same
rows give the same mix, however they are partitioned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.sources.stored import stored
from featurelake.sources.tables import read_table

WEIGHTS, SHARE, MOST_REPEATS = (5, 2, 1), 1.5, 2
# A block has at least this many words, and a shard about so many.
BLOCK_WORDS, SHARD_WORDS, MOST_SHARDS = 20_000, 1_000_000, 4096
SEED = 7
# Parts of each shard that are dealt to output partitions by themselves.
PARTS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def target_sizes(sizes: dict[str | None, int], weights=WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take from each source: ``share`` of all words by weight, but at most ``most`` times the source.

    Weights go round over the sources in code-point order, null last.  What a full source cannot take is
    shared by weight among the others until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_ones, targets = share * sum(sizes.values()), list(order), {}
    while open_ones:
        total = sum(weight[s] for s in open_ones)
        full = [s for s in open_ones if left * weight[s] / total > most * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_ones}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ones = [s for s in open_ones if s not in targets]
    return targets


def shard_quotas(blocks: list[int], shards: int, seed: int = SEED) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), by halving the shards recursively."""
    quotas = np.zeros((shards, len(blocks)), np.int64)

    def split(first: int, last: int, counts: np.ndarray) -> None:
        if last - first == 1:
            quotas[first] = counts
            return
        middle = (first + last) // 2
        draws = int(counts.sum()) * (middle - first) // (last - first)
        random = np.random.default_rng([seed, first, last])
        left = random.multivariate_hypergeometric(counts, draws, method="marginals") if len(counts) else counts
        split(first, middle, left)
        split(middle, last, counts - left)

    split(0, shards, np.array(blocks, np.int64))
    return quotas


@dataclass
class Mix:
    """``takes``: one row per document with its takes; ``columns`` of the input are kept in ``row``."""

    takes: DataFrame
    targets: dict[str | None, float]


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, shards: int | None = None, block_words: int | None = None) -> Mix:
    """Plan the mix of ``docs`` (doc_id, source, text).

    The plan has for each document: doc_id, text_hash, source, size, source_size, target and ``takes``, an array of
    (words, shard, place), one for each time that its block is drawn and the document taken.  By default, shards and
    blocks follow the number of words; blocks grow with its root, so that neither a source's blocks nor a block's documents outgrow a task.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), size.alias("size")), "document-sizes")
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}  # one row per source
    targets = target_sizes(sizes, weights, share)
    words = sum(sizes.values())
    block_words = block_words or max(BLOCK_WORDS, math.isqrt(words))
    shards = shards or min(MOST_SHARDS, math.ceil(share * words / SHARD_WORDS)) or 1
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    spark = docs.sparkSession
    facts = F.broadcast(
        spark.createDataFrame([(s, sizes[s], float(targets[s]), max(1, math.ceil(sizes[s] / block_words))) for s in order], "of string, source_size long, target double, blocks long")
    )
    keyed = (
        sized.join(facts, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("place", F.xxhash64("doc_id", "text_hash", F.lit(SEED)))
        .withColumn("block", F.pmod("place", "blocks"))
    )
    before = Window.partitionBy("of").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = keyed.groupBy("of", "target", "source_size", "block").agg(F.sum("size").alias("words")).withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    # What the target leaves for each block, in the first and the second round; a block is drawn while anything is left.
    left = [(F.col("target") - F.col("start") - again * F.col("source_size")).alias(f"left_{again}") for again in (0, 1)]
    draws = blocks.select("of", "block", *left)
    counts = {r.of: r for r in draws.groupBy("of").agg(*[F.count_if(F.col(f"left_{again}") > 0).alias(f"n_{again}") for again in (0, 1)]).collect()}
    drawn = [counts[s].n_0 + counts[s].n_1 if s in counts else 0 for s in order]
    quotas = shard_quotas(drawn, shards).cumsum(0)
    random = np.random.default_rng(SEED)

    def step(n: int) -> int:
        """A number without a common factor with n, so that its multiples permute n blocks."""
        s = int(random.integers(1, max(2, n)))
        while math.gcd(s, max(1, n)) != 1:
            s += 1
        return s

    dealt = F.broadcast(
        spark.createDataFrame(
            [(s, counts[s].n_0 if s in counts else 0, max(1, drawn[i]), step(drawn[i]), quotas[:, i].tolist()) for i, s in enumerate(order)],
            "source_of_draws string, once long, drawn long, step long, quotas array<long>",
        )
    )
    numbered = draws.join(dealt, F.col("of").eqNullSafe(F.col("source_of_draws")))

    def shard(again: int):
        position = F.pmod((F.col("block") + again * F.col("once")) * F.col("step"), F.col("drawn"))
        return F.size(F.filter("quotas", lambda q: q <= position)).alias(f"shard_{again}")

    dealt_blocks = numbered.select(F.col("of").alias("in_source"), F.col("block").alias("in_block"), "left_0", "left_1", shard(0), shard(1))
    within = Window.partitionBy("source", "block").orderBy("place", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        dealt_blocks, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("block") == F.col("in_block"))
    )

    def take(again: int):
        """The document in its block's first or second draw, if more than half of it lies within what is left."""
        inside = (F.col("size") > 0) & (F.col("offset") + F.col("size") / 2 <= F.col(f"left_{again}"))
        wordless = (F.col("size") == 0) & F.lit(again == 0)
        one = F.struct(F.col("size").alias("words"), F.least(F.col(f"shard_{again}"), F.lit(shards - 1)).alias("shard"), F.xxhash64("place", F.lit(again)).alias("place"))
        return F.when(inside | wordless, one)

    taken = F.array_compact(F.array(take(0), take(1)))
    return Mix(placed.select("doc_id", "text_hash", "source", "size", "source_size", "target", taken.alias("takes")), targets)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: every document comes whole, as often as it is taken.

    Shards are spread over the output partitions by parts of even size, each shuffled within.
    """
    takes = (
        mix_sources(docs, **options).takes.where(F.size("takes") > 0)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.max("takes").alias("takes"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.xxhash64("text").alias("_text"))
    joined = (
        rows.join(takes, F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")))
        .select("_row", F.explode("takes").alias("_take"))
        .repartition(F.col("_take.shard"), F.pmod("_take.place", F.lit(PARTS)))
        .sortWithinPartitions("_take.shard", "_take.place")
    )
    return joined.select(*[F.col(f"_row.`{c}`").alias(c) for c in docs.columns])


def document_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    takes = mix_sources(read_table(spark, folder, "documents")).takes
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda n, t: n + t["words"])
    return takes.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")

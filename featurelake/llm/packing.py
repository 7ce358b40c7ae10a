"""Packing of tokenized documents into sequences of a fixed length, by bulk-synchronous best-fit.

Every document is turned into token ids and an end id.  Only documents longer than a sequence are cut; their first piece
takes what is left over, so that all others fill a sequence each.

Pieces are placed in classes of falling length.  In each sweep, pieces and the gaps of open sequences are sorted together by
size over range partitions.  Going down in size, every piece takes the smallest gap so far that holds it.
What a partition cannot match by itself is matched by rank: one summary row per partition and length tells which ranks
of free gaps go to which ranks of waiting pieces.  Gaps are then updated and the sweep is repeated while it places a fair share of
the class; the rest opens new sequences, which later classes fill up.

A null text is an empty one: a piece with the end id alone.  Repeated documents are packed as often as they occur, and the
documents' other columns play no part.  An empty table gives no pieces.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.llm.graphs import in_slices
from featurelake.sources.stored import Stored
from featurelake.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CAPACITY, END_ID = 1024, 2
# Borders of the length classes, as pieces that fit into one sequence.
CLASSES = (1, 2, 3, 4, 6, 8, 16, 32)
# Sweeps are repeated while they place at least this share of a class.
FAIR_SHARE = 0.02
# Distinct chunks of text whose ids a task remembers, and the longest that it does.
REMEMBERED_CHUNKS, REMEMBERED_CHARS = 400_000, 32
# Latin words with the space before them, and everything else up to a space that follows a visible character.  The
# tokenizer always splits at these borders, so the parts can be encoded by themselves.
CHUNK = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?![A-Za-z\u0080-\U0010ffff])|.[^ ]*(?:(?<=\s) [^ ]*)*", re.DOTALL)
WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default the byte-level vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class ByteEncoder:
    """The ids that the tokenizers library gives for a byte-level vocabulary, with each frequent chunk encoded once.

    Plain words are merged by tiktoken from the same vocabulary, all else by the tokenizers library itself.
    """

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        # Byte-level vocabularies write each byte as a character: visible ones as themselves, the others from U+0100 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
        special = {t["content"] for t in json.loads(definition)["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in json.loads(definition)["model"]["vocab"].items() if token not in special}
        self.words = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as unsigned 32-bit integers."""
        parts = [CHUNK.findall(t or "") for t in texts]
        new = {c for p in parts for c in p} - self.known.keys()
        words = [c for c in new if WORD.fullmatch(c)]
        others = [c for c in new if not WORD.fullmatch(c)]
        found = {c: array("I", self.words.encode_ordinary(c)).tobytes() for c in words}
        for c, one in zip(others, self.library.encode_batch_fast(others, add_special_tokens=False), strict=True):
            found[c] = array("I", one.ids).tobytes()
        if len(self.known) + len(found) > REMEMBERED_CHUNKS:
            self.known = {c: self.known[c] for p in parts for c in p if c in self.known}
        self.known |= found
        encoded = [b"".join(map(self.known.__getitem__, p)) for p in parts]
        for c in found:
            if len(c) > REMEMBERED_CHARS:
                del self.known[c]
        return encoded


def cut_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text): doc_id, piece (from 0), start, length, ids_crc32, piece_id and, if wanted, ids.

    ``piece_id`` is unique within one run: store the pieces before they are used more than once.
    """

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, number = ByteEncoder(definition), TaskContext.get().partitionId() << 40
        end = array("I", [END_ID]).tobytes()
        for batch in in_slices(batches):
            rows: list[tuple] = []
            values = []
            for row, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                ids += end
                size = len(ids) // 4
                start = 0
                for piece, stop in enumerate(range((size - 1) % capacity + 1, size + 1, capacity)):
                    own = ids[4 * start : 4 * stop]
                    rows.append((row, piece, start, stop - start, zlib.crc32(own), number))
                    values.append(own)
                    start, number = stop, number + 1
            of, *columns = (np.array(c, np.int64) for c in zip(*rows, strict=True))
            names = ["piece", "start", "length", "ids_crc32", "piece_id"]
            arrays = [batch.column(0).take(pa.array(of)), *[pa.array(c.astype(np.int32) if n == "piece" else c) for n, c in zip(names, columns, strict=True)]]
            if keep_ids:
                flat = pa.array(np.frombuffer(b"".join(values), np.uint32).astype(np.int32))
                ends = np.concatenate([[0], np.cumsum(columns[2])]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), flat))
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", *names, *["ids"] * keep_ids])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, piece_id long"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * keep_ids)


def best_fits(is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (gap, piece) of positions in rows sorted by falling size: each piece takes the last free gap before it."""
    depth = np.cumsum(np.where(is_gap, 1, -1))
    lowest = np.minimum.accumulate(np.minimum(depth, 0))
    served = is_gap | (depth >= np.concatenate([[0], lowest[:-1]]))
    level = (depth - lowest + ~is_gap)[served]
    order = np.argsort(level, kind="stable")
    rows, level = np.flatnonzero(served)[order], level[order]
    pairs = np.flatnonzero(is_gap[rows[:-1]] & ~is_gap[rows[1:]] & (level[:-1] == level[1:]))
    return rows[pairs], rows[pairs + 1]


def sweep(batches):
    """Match the pieces and gaps of one range partition; what stays unmatched is ranked in its order."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    size, is_gap, ids = (rows.column(c).to_numpy() for c in ("size", "is_gap", "id"))
    gaps, pieces = best_fits(is_gap)
    n = len(gaps)
    rest = np.ones(len(size), bool)
    rest[gaps] = rest[pieces] = False
    part = np.full(n + rest.sum(), TaskContext.get().partitionId(), np.int32)
    free, loose = np.flatnonzero(rest & is_gap), np.flatnonzero(rest & ~is_gap)

    def column(of_pairs, of_free, of_loose) -> pa.Array:
        kinds = [pa.array(c, pa.int64()) if c is not None else pa.nulls(k, pa.int64()) for c, k in zip((of_pairs, of_free, of_loose), (n, len(free), len(loose)), strict=True)]
        return pa.concat_arrays(kinds)

    columns = [
        column(ids[pieces], None, ids[loose]), column(ids[gaps], ids[free], None), column(size[pieces], None, size[loose]),
        column(size[gaps] - size[pieces], size[free], None), column(None, np.arange(len(free)), np.arange(len(loose))),
    ]
    found = pa.Table.from_arrays([*columns, pa.array(part)], names=["piece_id", "sequence_id", "length", "room", "rank", "part"])
    yield from found.to_batches(max_chunksize=10_000)


SWEPT = "piece_id long, sequence_id long, length long, room long, rank long, part int"
PLANNED = "of_part int, first long, last long, gap_part int, gap_rank long, sequence long, together long, opens boolean"


def plan_by_rank(summary: list, may_open: bool, capacity: int, next_sequence: int) -> tuple[list[tuple], int, int]:
    """Where the unmatched pieces of each partition go: to free gaps of earlier partitions, or into new sequences.

    ``summary`` has (part, length, n), with length None for free gaps.  Returns ranges of ranks (see PLANNED), the number of
    pieces still waiting, and the next unused sequence number.  There are at most a few ranges for each summary row.
    """
    free: list[list[int]] = []  # part and number of gaps left there; the smallest gaps come last
    plan, waiting = [], 0
    inside = 0  # pieces that the newest sequence can still take
    for part in sorted({r.part for r in summary}):
        rank = 0
        lengths = sorted(((r.length, r.n) for r in summary if r.part == part and r.length is not None), reverse=True)
        for length, n in lengths:
            while n and free:
                some = min(n, free[-1][1])
                plan.append((part, rank, rank + some - 1, free[-1][0], free[-1][1] - 1, None, None, False))
                free[-1][1] -= some
                if not free[-1][1]:
                    free.pop()
                rank, n = rank + some, n - some
            if n and not may_open:
                waiting, rank = waiting + n, rank + n
            elif n:
                some = min(n, inside)
                if some:
                    plan.append((part, rank, rank + some - 1, None, None, next_sequence - 1, some, False))
                    rank, n, inside = rank + some, n - some, inside - some
                if n:
                    each = capacity // length
                    plan.append((part, rank, rank + n - 1, None, None, next_sequence, each, True))
                    opened = -(-n // each)
                    rank, next_sequence, inside = rank + n, next_sequence + opened, opened * each - n
        gaps = sum(r.n for r in summary if r.part == part and r.length is None)
        if gaps:
            free.append([part, gaps])
    return plan, waiting, next_sequence


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """piece_id and sequence_id for all ``pieces`` (unique piece_id, length from 1 to ``capacity``)."""
    spark = pieces.sparkSession
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most ``capacity`` rows
    state: DataFrame | None = None
    placed: list[DataFrame] = []
    sequences = 0
    for most, least in zip(CLASSES, [*CLASSES[1:], capacity + 1], strict=True):
        lengths = [n for n in counts if capacity // least < n <= capacity // most]
        if not lengths:
            continue
        waiting = pieces.where(F.col("length").between(min(lengths), max(lengths))).select("piece_id", "length")
        left = sum(counts[n] for n in lengths)
        while left:
            sized = waiting.select(F.col("length").alias("size"), F.lit(False).alias("is_gap"), F.col("piece_id").alias("id"))
            if state is not None:
                # A gap with room for several of the longest pieces takes part as so many gaps.
                longest = F.lit(max(lengths)).cast("long")
                rooms = state.where("sequence_id IS NOT NULL").groupBy("sequence_id").agg(F.sum("room").alias("room")).where("room > 0")
                slots = F.greatest(F.floor(F.col("room") / longest), F.lit(1))
                split = rooms.select("sequence_id", "room", slots.alias("slots"), F.explode(F.sequence(F.lit(1).cast("long"), slots)).alias("slot"))
                size = F.when(F.col("slot") < F.col("slots"), longest).otherwise(F.col("room") - (F.col("slots") - 1) * longest)
                sized = sized.unionByName(split.select(size.alias("size"), F.lit(True).alias("is_gap"), F.col("sequence_id").alias("id")))
            order = [F.desc("size"), F.desc("is_gap"), F.xxhash64("id"), F.col("id")]
            swept = Stored(sized.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(sweep, SWEPT), "packing-sweep")
            unmatched = swept.rows.where("rank IS NOT NULL")
            summary = unmatched.groupBy("part", "length").agg(F.count("*").alias("n")).collect()  # a row per partition and length
            plan, rest, _ = plan_by_rank(summary, False, capacity, sequences)
            if rest and left - rest < FAIR_SHARE * left:
                plan, rest, sequences = plan_by_rank(summary, True, capacity, sequences)
            planned = F.broadcast(spark.createDataFrame(plan, PLANNED))
            going = unmatched.where("piece_id IS NOT NULL").join(
                planned, (F.col("part") == F.col("of_part")) & F.col("rank").between(F.col("first"), F.col("last")), "left"
            )
            step = F.col("rank") - F.col("first")
            gaps = unmatched.where("piece_id IS NULL").select(F.col("part").alias("gap_part"), F.col("rank").alias("at"), F.col("sequence_id").alias("old"), F.col("room").alias("free"))
            matched = going.where("gap_part IS NOT NULL").withColumn("at", F.col("gap_rank") - step).select("piece_id", "length", "gap_part", "at")
            moved = [
                swept.rows.where("rank IS NULL").select("piece_id", "sequence_id", "length", "room"),
                gaps.join(matched, ["gap_part", "at"], "left").select("piece_id", F.col("old").alias("sequence_id"), "length", (F.col("free") - F.coalesce("length", F.lit(0))).alias("room")),
                going.where("gap_part IS NULL").select(
                    "piece_id", (F.col("sequence") + F.floor(step / F.col("together"))).alias("sequence_id"), "length",
                    (F.when(F.col("opens") & (step % F.col("together") == 0), F.lit(capacity)).otherwise(0) - F.col("length")).alias("room"),
                ),
            ]
            state = Stored(reduce(DataFrame.unionByName, moved), "packing").rows
            swept.drop()
            placed.append(state.where("piece_id IS NOT NULL AND sequence_id IS NOT NULL").select("piece_id", "sequence_id"))
            waiting, left = state.where("sequence_id IS NULL").select("piece_id", "length"), rest
    empty = spark.createDataFrame([], "piece_id long, sequence_id long")
    return reduce(DataFrame.unionByName, placed, empty)


def pack_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """The pieces of ``docs`` (see ``cut_documents``) with their sequence_id and their offset in it."""
    pieces = Stored(cut_documents(docs, definition, capacity, keep_ids), "pieces").rows
    before = Window.partitionBy("sequence_id").orderBy("piece_id").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.join(pack(pieces, capacity), "piece_id").withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def training_sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and token ids of every sequence, from packed pieces that kept their ids."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(inside, lambda p: p["ids"])).alias("ids"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence and place of every piece of every document."""
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_json(), keep_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

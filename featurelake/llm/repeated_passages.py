"""Removal of byte strings that already occur earlier in a corpus.

A byte goes if a string of 100 bytes that covers it also starts earlier: in a document with a smaller
doc_id, or further up in the same one.  Overlaps count, and strings are judged on the input.

To bring equal strings together without moving the corpus's suffixes, every 100-byte window names an anchor, the
short run of bytes within it whose hash is lowest.  Equal windows name equal anchors.  Neighbouring windows mostly
share theirs and form one context.  A context that has occurred before in the same form is covered whole.  Where
contexts of an anchor differ, as at the borders of copied passages, their windows are compared in a suffix
array: breadth-first backward extension on its Burrows-Wheeler transform finds common prefixes by
increasing length and stops at 100 bytes; rows not separated by then hold equal windows.  An anchor with very many
different contexts, such as a common line, would make such an array too large for a task.  The windows of its
contexts are spread by their digests instead, and each digest's first window covers the others.

A null text counts as empty.  Rows without a doc_id stay whole.  Rows of one doc_id with the same text count as one
document.  Texts of fewer than 100 bytes stay whole.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.graphs import groups_of, in_slices
from featurelake.sources.stored import stored
from featurelake.sources.tables import read_table

LENGTH, ANCHOR = 100, 32
# Windows hashed at once, and those of a differing context that are compared under one key.
SEGMENT, NEIGHBOURS = 1 << 18, 32
# Bytes of one suffix array, about, and anchors of one map-side collapse.
BLOCK, COLLAPSE = 1 << 19, 500_000
# Different contexts of one anchor that may enter one suffix array.
TOGETHER = 4096

POSITION = np.uint64((1 << 20) - 1)
BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


class WindowHasher:
    """Anchors and contexts of a text's windows, by prefix sums of a polynomial hash."""

    def __init__(self):
        n = SEGMENT + LENGTH + 1
        self.code = np.random.default_rng(9).integers(1, 2**63, 256, np.uint64)
        self.up, self.down = _powers(BASE, n), _powers(pow(BASE, -1, 2**64), n)

    def contexts(self, data: np.ndarray) -> np.ndarray:
        """One row per context: anchor, hash of the context, start, number of windows, anchor's place in the first window."""
        found = [self._segment(data[a : a + SEGMENT + LENGTH - 1], a) for a in range(0, max(0, len(data) - LENGTH + 1), SEGMENT)]
        return np.concatenate(found) if found else np.zeros((0, 5), np.int64)

    def _segment(self, data: np.ndarray, offset: int) -> np.ndarray:
        n = len(data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.code[data] * self.up[:n], out=sums[1:])
        grams = (sums[ANCHOR:] - sums[:-ANCHOR]) * self.down[: n - ANCHOR + 1]
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        lowest = (grams & ~POSITION) | np.arange(len(grams), dtype=np.uint64)
        width, reach = LENGTH - ANCHOR + 1, 1
        while reach * 2 <= width:
            lowest = np.minimum(lowest[:-reach], lowest[reach:])
            reach *= 2
        if width > reach:
            lowest = np.minimum(lowest[: reach - width], lowest[width - reach :])
        at = (lowest & POSITION).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
        windows = np.diff(starts, append=len(at))
        context = (sums[starts + windows + LENGTH - 1] - sums[starts]) * self.down[starts]
        context ^= context >> np.uint64(31)
        anchors = grams[at[starts]].astype(np.int64)
        return np.column_stack([anchors, context.astype(np.int64), starts + offset, windows, at[starts] - starts])


CONTEXT = "anchor long, context long, doc_id long, start int, windows int, place int, covered boolean"
# Contexts of the same form agree in all of these.
FORM = ("anchor", "context", "windows", "place")


def find_contexts(docs: DataFrame) -> DataFrame:
    """The contexts of every text.  Of equal ones within a task, all but the first are marked as covered at once."""

    def run(batches):
        hasher, held, count = WindowHasher(), [], 0

        def flush():
            rows = np.concatenate(held)
            rows = rows[np.lexsort((rows[:, 2], rows[:, 5], rows[:, 4], rows[:, 3], rows[:, 1], rows[:, 0]))]
            same = np.zeros(len(rows), bool)
            same[1:] = (rows[1:, [0, 1, 3, 4]] == rows[:-1, [0, 1, 3, 4]]).all(1)
            twice = np.zeros(len(rows), bool)
            twice[1:] = same[1:] & (rows[1:, 2] == rows[:-1, 2]) & (rows[1:, 5] == rows[:-1, 5])
            rows, same = rows[~twice], same[~twice]
            rows[same, 0] ^= (rows[same, 5] + rows[same, 2]) * 0x5851F42D4C957F2D  # covered ones need not meet, so they are spread
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
            columns = [pa.array(rows[:, i], t) for i, t in zip((0, 1, 5, 2, 3, 4), types, strict=True)]
            for part in pa.RecordBatch.from_arrays([*columns, pa.array(same)], names=[c.split()[0] for c in CONTEXT.split(", ")]), :
                for start in range(0, part.num_rows, 50_000):
                    yield part.slice(start, 50_000)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                if not text or key is None:
                    continue
                found = hasher.contexts(np.frombuffer(text.encode("utf-8", "replace"), np.uint8))
                if len(found):
                    held.append(np.column_stack([found, np.full(len(found), key)]))
                    count += len(found)
                if count > COLLAPSE:
                    yield from flush()
                    held, count = [], 0
        if held:
            yield from flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, CONTEXT)


def classify(batches):
    """From contexts sorted by form and place of occurrence: later copies as covered, and differing ones as open.

    Contexts whose anchor occurs in one form only, once, are dropped.  Holds one batch and one row.
    """
    held, done = None, False  # the last group's only row so far, or a row of its last context that has been dealt with
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch])
        covered = table.column("covered").to_numpy()
        fields = [table.column(c).to_numpy() for c in (*FORM, "doc_id", "start")]
        change = [np.concatenate([[True], f[1:] != f[:-1]]) for f in fields]
        group = change[0] | covered | np.concatenate([[True], covered[:-1]])
        form = group | change[1] | change[2] | change[3]
        again = ~(form | change[4] | change[5])  # the same occurrence, from a repeated row
        number = np.cumsum(group) - 1
        forms = np.bincount(number[form], minlength=number[-1] + 1)[number]
        is_open = form & ~covered & (~group | (forms > 1))
        is_covered = covered | (~form & ~again)
        if held is not None and done:
            is_open |= form & ~covered & (number == 0)
            is_open[0] = is_covered[0] = False
        last = len(group) - 1
        several = forms[last] > 1 or (done and number[last] == 0)
        if covered[last]:
            held, done = None, False
        else:
            first_of_last = int(np.flatnonzero(form)[-1])
            held, done = table.slice(first_of_last, 1).combine_chunks().to_batches()[0], bool(several)
        keep = np.flatnonzero(is_open | is_covered)
        if len(keep):
            out = table.take(keep).drop_columns(["covered", "context"]).append_column("open", pa.array(is_open[keep]))
            yield from out.combine_chunks().to_batches()


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the length that the ranks tell apart; at first as many symbols as fit into a number."""
    n = len(text)
    symbols, code = np.unique(text, return_inverse=True)
    base = len(symbols) + 1
    length = int(62 / np.log2(base))
    padded = np.concatenate([code + 1, np.zeros(length, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(length):
        key = key * base + padded[i : i + n]
    while True:
        order = np.argsort(key)
        key = key[order]
        new = np.concatenate([[0], key[1:] != key[:-1]]).cumsum()
        if new[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = new + 1
        key = rank * (n + 1)
        key[: max(0, n - length)] += rank[length:]
        length *= 2


def equal_runs(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``text`` and which of its rows share at least ``length`` symbols with the row before.

    Extending backward: a row and the one before it that is preceded by the same symbol c lead to neighbouring
    rows, whose common prefix is longer by c than the shortest one between the two.  So each round finds the rows whose common
    prefix is one longer, from those of the round before.
    """
    order = suffix_array(text).astype(np.int32)
    n = len(order)
    row = np.empty(n, np.int32)
    row[order] = np.arange(n, dtype=np.int32)
    transform = text[order - 1]
    by_symbol = np.argsort(transform, kind="stable").astype(np.int32)
    same = transform[by_symbol[1:]] == transform[by_symbol[:-1]]
    before = np.full(n, -1, np.int32)
    before[by_symbol[1:][same]] = by_symbol[:-1][same]
    extended = row[order - 1]
    separated = np.concatenate([[True], text[order[1:]] != text[order[:-1]]])
    waiting = np.flatnonzero((before >= 0) & ~separated[extended]).astype(np.int32)
    before, extended = before[waiting], extended[waiting]
    new, passed = separated.copy(), np.empty(n, np.int32)
    for _ in range(1, length):
        np.cumsum(new, out=passed)
        hit = passed[waiting] > passed[before]
        found, left = extended[hit], ~hit
        if not len(found):
            break
        new[:] = False
        new[found] = separated[found] = True
        waiting, before, extended = waiting[left], before[left], extended[left]
    return order, ~separated


PIECE = "key long, doc_id long, start int, windows int, bytes binary"
PIECE_FIELDS = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("bytes", pa.binary())])


def window_digests(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Two 64-bit hashes (columns) of the window at each start."""
    factors = np.random.default_rng(12).integers(1, 2**63, (LENGTH // 4, 2), np.uint64) * np.uint64(2) + np.uint64(1)
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    found = np.empty((len(starts), 2), np.uint64)
    for a in range(0, len(starts), 4096):
        found[a : a + 4096] = windows[starts[a : a + 4096]].view(np.uint32).astype(np.uint64) @ factors
    return found


def single_windows(doc: int, data: bytes, contexts: list[dict]) -> pa.RecordBatch:
    """Every window of the contexts as a piece of its own that holds half of its digest; the other half is the key.

    Keys of single windows are negative and those of longer pieces are not, so that single windows come first.
    """
    starts = np.concatenate([np.arange(c["start"], c["start"] + c["windows"]) for c in contexts])
    digests, n = window_digests(np.frombuffer(data, np.uint8), starts), len(starts)
    rest = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.arange(0, 8 * n + 1, 8, np.int32)), pa.py_buffer(digests[:, 1].tobytes())])
    keys = -1 - (digests[:, 0] >> np.uint64(1)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(n, doc)), pa.array(starts, pa.int32()), pa.array(np.ones(n, np.int32)), rest], schema=PIECE_FIELDS)


def later_than_first(new: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, int]:
    """Which windows come after the first of their run, and where the last run begins.

    Runs of equal windows begin where ``new`` is true and are sorted by place; the first one's repeated rows don't count.
    """
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (doc != doc[first]) | (start != start[first]), int(first[-1])


def repeated_digests(rows: pa.Table) -> tuple[list[pa.RecordBatch], pa.Table]:
    """Single windows that equal an earlier one, from rows sorted by digest and place; and the first row of the last digest."""
    fields = [rows.column(c).to_numpy() for c in ("key", "doc_id", "start")]
    rest = np.frombuffer(b"".join(rows.column("bytes").to_pylist()), np.int64)
    new = np.concatenate([[True], (fields[0][1:] != fields[0][:-1]) | (rest[1:] != rest[:-1])])
    later, last = later_than_first(new, *fields[1:])
    return rows.select(["doc_id", "start", "windows"]).filter(pa.array(later)).combine_chunks().to_batches(), rows.slice(last, 1)


def covered_windows(pieces: list[pa.Table]) -> list[pa.RecordBatch]:
    """Windows of the pieces that equal an earlier one, as (doc_id, start, windows).

    Equal pieces enter the suffix array once, as the earliest; the later ones are covered whole.
    """
    rows = pa.concat_tables(pieces).sort_by([("doc_id", "ascending"), ("start", "ascending")])
    place, contents, first = list(zip(rows.column("doc_id").to_pylist(), rows.column("start").to_pylist(), strict=True)), rows.column("bytes").to_pylist(), {}
    copies = [i for i, b in enumerate(contents) if place[first.setdefault(b, i)] != place[i]]
    whole = rows.take(copies).select(["doc_id", "start", "windows"]).combine_chunks()
    rows = rows.take(list(first.values()))
    texts = [np.frombuffer(b, np.uint8) for b in first]
    lengths = np.array([len(t) + 1 for t in texts])
    begins = np.concatenate([[0], lengths.cumsum()[:-1]])
    text = np.zeros(lengths.sum(), np.int16)
    piece = np.repeat(np.arange(len(texts)), lengths)
    inside = np.arange(len(text)) - begins[piece]
    text[inside < lengths[piece] - 1] = np.concatenate(texts).astype(np.int16) + 1
    order, equal = equal_runs(text)
    run = np.cumsum(~equal)
    valid = inside[order] < rows.column("windows").to_numpy()[piece[order]]
    run, order = run[valid], order[valid]
    doc = rows.column("doc_id").to_numpy()[piece[order]]
    start = rows.column("start").to_numpy()[piece[order]] + inside[order]
    by = np.lexsort((start, doc, run))
    run, doc, start = run[by], doc[by], start[by]
    later, _ = later_than_first(np.concatenate([[True], run[1:] != run[:-1]]), doc, start)
    doc, start = doc[later], start[later]
    single = pa.table([pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(np.ones(len(doc), np.int32))], names=["doc_id", "start", "windows"])
    return pa.concat_tables([whole, single]).combine_chunks().to_batches()


def keyed_texts(docs: DataFrame) -> DataFrame:
    """doc_id and text of the rows with an id.  Both joins with texts use this, so Spark shuffles the texts once for both."""
    return docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())


def compare_contexts(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """Covered windows of the open contexts (anchor, doc_id, start, windows, place)."""
    frequent = contexts.groupBy(F.col("anchor").alias("of")).agg(F.count("*").alias("n")).where(F.col("n") > TOGETHER)
    marked = contexts.join(frequent, F.col("anchor") == F.col("of"), "left").withColumn("spread", F.col("of").isNotNull())
    wanted = marked.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("anchor", "start", "windows", "place", "spread")).alias("wanted"))

    def cut(batches):
        for batch in in_slices(batches):
            out: list[tuple] = []
            singles: list[pa.RecordBatch] = []
            for doc, text, contexts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode("utf-8", "replace")
                if spread := [c for c in contexts if c["spread"]]:
                    singles.append(single_windows(doc, data, spread))
                for c in contexts:
                    if c["spread"]:
                        continue
                    # Windows count from the anchor, so that equal ones of different contexts fall into the same piece.
                    first, last = -c["place"], -c["place"] + c["windows"]
                    anchor, name = c["start"] + c["place"], c["anchor"].to_bytes(8, "little", signed=True)
                    for n in range(first // NEIGHBOURS, (last - 1) // NEIGHBOURS + 1):
                        a, b = max(first, n * NEIGHBOURS), min(last, (n + 1) * NEIGHBOURS)
                        shared = data[anchor + (n + 1) * NEIGHBOURS - 1 : anchor + n * NEIGHBOURS + LENGTH]
                        key = int.from_bytes(hashlib.blake2b(shared, digest_size=8, salt=bytes([n + 100]), person=name).digest(), "little")
                        out.append((key // 2, doc, anchor + a, b - a, data[anchor + a : anchor + b - 1 + LENGTH]))
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECE_FIELDS.types, strict=True)], schema=PIECE_FIELDS)
            yield from pa.Table.from_batches(singles, PIECE_FIELDS).combine_chunks().to_batches(50_000)

    texts = keyed_texts(docs).join(wanted, F.col("doc_id") == F.col("id")).select("doc_id", "text", "wanted")
    pieces = texts.mapInArrow(cut, PIECE).repartition("key").sortWithinPartitions("key", "bytes", "doc_id", "start")

    def run(batches):
        first, pieces = [], []
        for batch in batches:
            singles = int(np.searchsorted(batch.column(0).to_numpy(), 0))
            if singles:
                covered, last = repeated_digests(pa.concat_tables([*first, pa.Table.from_batches([batch.slice(0, singles)])]))
                first = [last]
                yield from covered
            if singles < batch.num_rows:
                pieces = [batch.slice(singles)]
                break
        held, size = [], 0
        for group in groups_of(chain(pieces, batches), ["key"]):
            if group.num_rows > 1:
                held.append(group)
                size += group.num_rows * (LENGTH + NEIGHBOURS)
            if size > BLOCK:
                yield from covered_windows(held)
                held, size = [], 0
        if held:
            yield from covered_windows(held)

    return pieces.mapInArrow(run, "doc_id long, start int, windows int")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Covered windows of every document of ``docs`` (doc_id, text): doc_id and ``runs``, an array of (start, windows)."""
    found = stored(
        find_contexts(docs).repartition("anchor").sortWithinPartitions("covered", *FORM, "doc_id", "start").mapInArrow(
            classify, "anchor long, doc_id long, start int, windows int, place int, open boolean"
        ),
        "contexts",
    )
    open_ones = compare_contexts(docs, found.where("open").drop("open"))
    covered = found.where("not open").select("doc_id", "start", "windows").unionByName(open_ones)
    return covered.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def removed_bytes(runs: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal byte ranges that the windows cover."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((r["start"], r["start"] + r["windows"] - 1 + LENGTH) for r in runs or []):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], b))
        else:
            out.append((a, b))
    return out


def remove_repeated(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, ``removed`` (byte ranges, end exclusive) and ``kept``, the remaining bytes, for every row of ``docs``."""

    def run(batches):
        for batch in in_slices(batches):
            sizes, removed, kept = [], [], []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data, ranges = (text or "").encode("utf-8", "replace"), removed_bytes(runs)
                borders = [0, *(x for r in ranges for x in r), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in ranges])
                kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))
            ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, ranges), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"]
            )

    spans = repeated_spans(docs).withColumnRenamed("doc_id", "id")
    without_id = docs.where(F.col("doc_id").isNull()).select(F.lit(None).cast("long").alias("doc_id"), "text")
    rows = (
        keyed_texts(docs)
        .join(spans, F.col("doc_id") == F.col("id"), "left")
        .select("doc_id", "text", "runs")
        .unionByName(without_id, allowMissingColumns=True)
    )
    return rows.mapInArrow(run, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document, and a digest of what is left."""
    cleaned = remove_repeated(read_table(spark, folder, "documents").select("doc_id", "text"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cleaned.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

"""Personal data in texts: fixed formats as seeds, and contexts learnt from them.

Every text is scanned once for e-mail addresses, IP addresses, card numbers and phone numbers
in their usual formats, and for all other words that hold a digit or an at sign; neighbouring groups of
digits, such as ``030 5555 9999``, count as one word if they have enough digits together.  The words around
each find are its lexical patterns.  Over the graph of patterns and found values, Spark scores in turn
how purely a pattern's values are of one kind and which values occur in pure patterns.  Unknown
values with enough digits or an at sign in a pattern of high confidence are personal data too.  Until a pattern announces
them, they speak neither for nor against one; words that cannot be identifiers speak against it.

A null text counts as empty and has no spans.  Rows that are repeated give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.graphs import in_slices
from featurelake.sources.stored import stored
from featurelake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# A pattern is trusted from this share of one kind among its values, and this many different known values.
CONFIDENCE, SUPPORT, ROUNDS = 0.8, 5, 2
# Digits that an unknown value without an at sign needs to be an identifier.
LEAST_DIGITS = 7

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
BLANK = re.compile(r"\s")
NO_DIGIT = re.compile(r"[^0-9]+")
# A word of digits that may begin a number written in groups, one that may go on with it, and what may lie between the two.
FIRST_GROUP = re.compile(r"(?:[^\W\d]+[=:#])?[+(]*[0-9][0-9()/.-]*(?<!\.)")
NEXT_GROUP = re.compile(r"\(?[0-9][0-9()/.-]*(?<!\.)")
LAST_GROUP = re.compile(r"\(?[0-9][0-9()/.-]*[^\w\s]*")
BETWEEN_GROUPS = re.compile(r"[ \u00a0\u202f()/.-]+")

SPAN = "struct<kind: string, start: int, end: int>"
MENTION = "struct<kind: string, start: int, end: int, value: string, patterns: array<string>>"


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, in time linear in the text: each at sign is looked at once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def fixed_formats(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of all values in the usual formats, by kind and start."""
    spans = [("email", a, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = NO_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(NO_DIGIT.sub("", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def words_with_signs(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Words that hold a digit or an at sign and touch no span of ``taken``."""
    borders = sorted((a, b) for _, a, b in taken)
    i = position = 0
    while m := SIGN.search(text, position):
        start = m.start()
        while start > position and not text[start - 1].isspace():
            start -= 1
        blank = BLANK.search(text, m.end())
        position = end = blank.start() if blank else len(text)
        while i < len(borders) and borders[i][1] <= start:
            i += 1
        if i == len(borders) or borders[i][0] >= end:
            yield start, end


def joined_groups(text: str, words: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The same words, with neighbouring groups of digits on a line joined where they have enough digits together."""
    run: list[tuple[int, int]] = []
    goes_on = False

    def joined() -> list[tuple[int, int]]:
        if len(run) > 1 and sum(len(NO_DIGIT.sub("", text[a:b])) for a, b in run) >= LEAST_DIGITS:
            return [(run[0][0], run[-1][1])]
        return run

    for start, end in words:
        if goes_on and BETWEEN_GROUPS.fullmatch(text, run[-1][1], start) and LAST_GROUP.fullmatch(text, start, end):
            run.append((start, end))
            goes_on = NEXT_GROUP.fullmatch(text, start, end) is not None
        else:
            yield from joined()
            run = [(start, end)]
            goes_on = FIRST_GROUP.fullmatch(text, start, end) is not None
    yield from joined()


def lexical_patterns(text: str, start: int, end: int) -> list[str]:
    """The word before, the word after and a label such as ``id=`` within the value."""
    before = [f"before {w.lower()}" for w in text[max(0, start - 40) : start].split()[-1:]]
    after = [f"after {w.lower()}" for w in text[end : end + 40].split()[:1]]
    label = [f"label {m[0].lower()}" for m in re.finditer(r"^[^\W\d]+[=:#]", text[start:end])]
    return before + after + label


def scan(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, text_hash, base spans and all mentions with their patterns."""

    def run(batches):
        for batch in in_slices(batches):
            spans, mentions = [], []
            for text in batch.column(2).to_pylist():
                if not text or not SIGN.search(text):
                    spans.append([])
                    mentions.append([])
                    continue
                base = fixed_formats(text)
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in base])
                found = base + [(None, a, b) for a, b in joined_groups(text, words_with_signs(text, base))]
                mentions.append(
                    [
                        {"kind": k, "start": a, "end": b, "value": text[a:b], "patterns": lexical_patterns(text, a, b)}
                        for k, a, b in found
                    ]
                )
            span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            mention = pa.struct([*span, ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(spans, pa.list_(span)), pa.array(mentions, pa.list_(mention))],
                names=["doc_id", "text_hash", "base", "mentions"],
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash long, base array<{SPAN}>, mentions array<{MENTION}>")


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """Patterns of high confidence with the kind they announce: pattern, found_kind, confidence.

    ``mentions`` has value, kind (null: unknown) and patterns.  The first round knows the seeds, and the words that
    cannot be identifiers; each further round also counts values that trusted patterns have announced, weighed by confidence.
    """
    edges = stored(
        mentions.select("value", "kind", F.explode("patterns").alias("pattern")).groupBy("pattern", "value").agg(F.max("kind").alias("kind")),
        "patterns",
    )
    is_open = F.col("kind").isNull() & may_identify(F.col("value"))
    settled = edges.where(~is_open).select("pattern", F.col("kind").alias("found_kind"), F.lit(1.0).alias("belief"))
    known, patterns = settled, None
    for _ in range(ROUNDS):
        counts = known.groupBy("pattern", "found_kind").agg(F.sum("belief").alias("belief"), F.count("*").alias("support"))
        sizes = counts.groupBy("pattern").agg(F.sum("support").alias("values"))
        patterns = stored(
            counts.where(F.col("found_kind").isNotNull() & (F.col("support") >= SUPPORT))
            .join(sizes, "pattern")
            # Rounded, as the order of a sum must not decide at the limit.
            .select("pattern", "found_kind", F.round(F.col("belief") / (F.col("values") + 1), 9).alias("confidence"))
            .where(F.col("confidence") >= CONFIDENCE),
            "patterns",
        )
        announced = (
            edges.where(is_open).join(patterns, "pattern").groupBy("value").agg(F.max(F.struct("confidence", "found_kind")).alias("best"))
        )
        known = settled.unionByName(
            edges.where(is_open).join(announced, "value").select("pattern", F.col("best.found_kind").alias("found_kind"), F.col("best.confidence").alias("belief"))
        )
    return patterns


def may_identify(value):
    """Whether an unknown value has enough digits, or an at sign with a name or a host beside it."""
    return (F.length(F.regexp_replace(value, "[^0-9]+", "")) >= LEAST_DIGITS) | value.rlike(r"(?U)\w@|@\w")


def find_private_data(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, ``base`` (values in the usual formats) and ``spans`` (those and the learnt ones) of every row."""
    scanned = stored(scan(docs), "private-data")
    mentions = scanned.select("doc_id", "text_hash", F.explode("mentions").alias("m")).select("doc_id", "text_hash", "m.*")
    unknown = mentions.where(F.col("kind").isNull() & may_identify(F.col("value")))
    added = (
        unknown.select("doc_id", "text_hash", "start", "end", F.explode("patterns").alias("pattern"))
        .join(trusted_patterns(mentions), "pattern")
        .groupBy("doc_id", "text_hash", "start", "end")
        .agg(F.max(F.struct("confidence", "found_kind")).alias("best"))
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
        .agg(F.collect_list(F.struct(F.col("best.found_kind").alias("kind"), "start", "end")).alias("added"))
    )
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    ordered = F.transform(
        F.array_sort(
            F.transform(
                F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>"))),
                lambda s: F.struct(rank[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
            )
        ),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return scanned.join(added, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left").select(
        "doc_id", "text_hash", "base", ordered.alias("spans")
    )


def redact_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each personal value in ``text`` replaced by its kind in brackets; where spans overlap, by the first one's."""
    spans = (
        find_private_data(docs).where(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
        .dropDuplicates(["_id", "_hash"])
    )

    @F.arrow_udf("string")
    def replace(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, marks in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            parts, end = [], 0
            for mark in sorted(marks or [], key=lambda m: (m["start"], -m["end"])):
                if mark["start"] >= end:
                    parts += [text[end : mark["start"]], f"[{mark['kind']}]"]
                end = max(end, mark["end"])
            out.append("".join([*parts, text[end:]]) if parts else text)
        return pa.array(out, pa.string())

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.xxhash64("text").alias("_text"))
    joined = rows.join(spans, F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")), "left")
    return joined.select(
        *[
            (replace(F.col("_row.text"), F.col("_spans")) if c == "text" else F.col(f"_row.`{c}`")).alias(c)
            for c in docs.columns
        ]
    )


def listed(spans):
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of values in the usual formats, their digest and all spans, for every document."""
    found = find_private_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )

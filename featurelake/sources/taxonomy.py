"""The category taxonomy file: ``code; [level1, level2, ...]`` lines, root first.

The file arrives as a table of raw lines (``line_no``, ``line``).  Line 1 is
the header.  Every later line that is not blank and holds a ';' is one
category: the code is the text before the first ';', the path the text after
it with brackets removed, split on ','.  Everything is stripped of white
space (carriage returns included).  Lines without ';' are quarantined with
their line numbers instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions.text import strip

DEFAULT_HEADER = ("category_code", "category_path")


def read_category_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a category file on storage as (line_no, line), line_no starting at 1.

    Lines are numbered with ``zipWithIndex``, which keeps file order across
    partitions without sending all lines through one task.
    """
    raw = spark.read.text(path)
    numbered = raw.rdd.zipWithIndex().map(lambda t: (t[1] + 1, t[0][0]))
    return spark.createDataFrame(numbered, "line_no bigint, line string")


def header_names(lines: DataFrame) -> tuple[str, str]:
    """Column names from the header line: stripped, lowercased, spaces to '_'."""
    rows = lines.where(F.col("line_no") == 1).select("line").collect()
    if not rows or rows[0]["line"] is None or ";" not in rows[0]["line"]:
        return DEFAULT_HEADER
    names = [n.strip().lower().replace(" ", "_") for n in rows[0]["line"].split(";")]
    if len(names) < 2 or not names[0] or not names[1]:
        return DEFAULT_HEADER
    return names[0], names[1]


def _body(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("line_no") > 1) & (strip(F.col("line")) != ""))


def parse_taxonomy(lines: DataFrame) -> DataFrame:
    """One row per category line: line_no, code, path (array), list_length. Repeated codes stay."""
    body = _body(lines).where(F.col("line").contains(";"))
    path_text = strip(F.regexp_extract(F.col("line"), r"(?s)^[^;]*;(.*)$", 1))
    path_text = F.regexp_replace(path_text, r"^[\[\]]+|[\[\]]+$", "")
    path = F.transform(F.split(path_text, ","), strip)
    return body.select(
        F.col("line_no"),
        strip(F.substring_index(F.col("line"), ";", 1)).alias("code"),
        path.alias("path"),
    ).withColumn("list_length", F.size("path").cast("int"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Non-blank body lines without ';': they cannot be parsed and are set aside with their numbers."""
    return _body(lines).where(~F.col("line").contains(";")).select("line_no", "line")


def read_taxonomy(lines: DataFrame, names: tuple[str, str] | None = None) -> DataFrame:
    """Parsed taxonomy named by the header: line_no, <code>, <path>, list_length."""
    code_name, path_name = names or DEFAULT_HEADER
    return parse_taxonomy(lines).select(
        "line_no", F.col("code").alias(code_name), F.col("path").alias(path_name), "list_length"
    )


def unique_codes(parsed: DataFrame) -> DataFrame:
    """One row per code; for a repeated code the lowest line_no wins."""
    return parsed.groupBy("code").agg(
        F.min_by(F.col("path"), F.col("line_no")).alias("path")
    ).withColumn("list_length", F.size("path").cast("int"))


def taxonomy_depth(parsed: DataFrame) -> int:
    """Greatest path length over all parsed lines (0 for an empty taxonomy)."""
    row = parsed.agg(F.max("list_length").alias("d")).collect()[0]
    return int(row["d"] or 0)

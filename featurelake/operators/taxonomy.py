"""Taxonomy operators: level columns, column widths and the ancestry lookup join.

The taxonomy is a small dimension (one row per category code).  Its level
columns are laid out once as ``category_01..NN``; the lookup is a left
equi-join from features to that dimension.  Spark broadcasts the dimension when
its size allows, and otherwise shuffles and splits hot categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.functions.text import is_missing_text
from featurelake.sources.taxonomy import taxonomy_depth, unique_codes


def level_name(prefix: str, level: int) -> str:
    return f"{prefix}_{level:02d}"


def taxonomy_levels(parsed: DataFrame, depth: int | None = None, prefix: str = "category") -> DataFrame:
    """One row per distinct code: category_code, list_length, category_01..NN.

    NN is the greatest path length over all parsed lines unless given.
    Level k holds path item k (level 01 is the root), NULL past the path's end.
    """
    depth = taxonomy_depth(parsed) if depth is None else depth
    codes = unique_codes(parsed)
    return codes.select(
        F.col("code").alias(f"{prefix}_code"),
        F.col("list_length"),
        *[F.get(F.col("path"), k).alias(level_name(prefix, k + 1)) for k in range(depth)],
    )


def taxonomy_widths(levels: DataFrame) -> DataFrame:
    """Longest text in each ``category*`` column (0 when all NULL), to size stored text fields."""
    cols = [c for c in levels.columns if c.startswith("category")]
    if not cols:
        return levels.sparkSession.createDataFrame([], "column_name string, max_length int")
    agg = levels.agg(*[F.coalesce(F.max(F.length(F.col(c))), F.lit(0)).cast("int").alias(c) for c in cols])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("max_length")) for c in cols])
    )
    return agg.select(stacked.alias("w")).select("w.column_name", "w.max_length")


def lookup_key(df: DataFrame, category_column: str | None = None) -> Column:
    """The lookup key: ``categories.primary`` (or the given column), NULL when it is missing text."""
    if category_column is None:
        dtype = df.schema["categories"].dataType.simpleString()
        if dtype == "string":
            from featurelake.functions.jsontext import get_text, parse_text

            key = get_text(parse_text(F.col("categories")), "$.primary")
        else:
            key = F.col("categories")["primary"]
    else:
        if category_column.split(".")[0] not in df.columns:
            raise ValueError(f"category column {category_column!r} is not in the table")
        key = F.col(category_column)
    return F.when(~is_missing_text(key), key)


def taxonomy_join(
    df: DataFrame,
    parsed: DataFrame,
    category_column: str | None = None,
    prefix: str | None = None,
    depth: int | None = None,
) -> DataFrame:
    """Add ``<prefix>_code`` and ``<prefix>_01..NN``: the matched code and its ancestry.

    By default the key is ``categories.primary`` and the prefix
    ``primary_category``; a caller that names another column names the prefix too.  A missing key or one equal to no code (exact,
    case-sensitive, untrimmed) gives NULL code and levels; rows are never
    dropped or repeated, because the dimension has one row per code.
    """
    if prefix is None:
        if category_column is not None:
            raise ValueError("a category column needs a prefix for the new columns")
        prefix = "primary_category"
    depth = taxonomy_depth(parsed) if depth is None else depth
    codes = unique_codes(parsed).select(
        F.col("code").alias("__tx_code"),
        *[F.get(F.col("path"), k).alias(f"__tx_{k + 1:02d}") for k in range(depth)],
    )
    keyed = df.withColumn("__tx_key", lookup_key(df, category_column))
    out_cols = [level_name(prefix, k + 1) for k in range(depth)]
    replaced = {f"{prefix}_code", *out_cols}
    joined = keyed.join(codes, keyed["__tx_key"] == codes["__tx_code"], "left")
    return joined.select(
        *[F.col(c) for c in df.columns if c not in replaced],
        F.col("__tx_code").alias(f"{prefix}_code"),
        *[F.col(f"__tx_{k + 1:02d}").alias(level_name(prefix, k + 1)) for k in range(depth)],
    )

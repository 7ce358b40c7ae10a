"""Access-restriction operators: key sets, sparse key maps, the key vocabulary and flag columns.

Key sets are computed per row with built-in expressions
(:mod:`featurelake.functions.access`).  The vocabulary is a distinct over the
exploded keys, which shuffles only distinct keys after a map-side partial
aggregation.  Flag columns need the vocabulary before the plan exists, so
:func:`add_access_flags` runs one small action, then adds every flag in a
single projection.  When the vocabulary is too large for
columns, :func:`access_key_maps` (one sparse map per row) is the form to use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from featurelake.functions.access import access_keys_native, access_keys_parsed, parse_rule_text
from featurelake.sources.stored import stored

ACCESS_COLUMN = "access_restrictions"


def _with_keys(df: DataFrame, column: str) -> DataFrame:
    """Adds ``__keys``, the key set, and ``__is_list``, whether the rules are a list (an empty one included)."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, StringType):
        parsed = df.withColumn("__rules", parse_rule_text(F.col(column)))
        keyed = parsed.withColumns({"__keys": access_keys_parsed(F.col("__rules.rules")), "__is_list": F.col("__rules.is_list")})
        return keyed.drop("__rules")
    return df.withColumns({"__keys": access_keys_native(F.col(column), dtype), "__is_list": F.col(column).isNotNull()})


def add_access_keys(
    df: DataFrame, column: str = ACCESS_COLUMN, name: str = "access_keys", is_list: str | None = None
) -> DataFrame:
    """Add the sorted distinct slugged key set of each row ([] when no rules), and on request whether its rules are a list."""
    added = {name: F.col("__keys")} | ({is_list: F.col("__is_list")} if is_list else {})
    return _with_keys(df, column).withColumns(added).drop("__keys", "__is_list")


def access_key_maps(df: DataFrame, column: str = ACCESS_COLUMN, name: str = "access_map") -> DataFrame:
    """Rows whose rules are a list, each with a sparse ``map<key, 1>``; other rows are dropped."""
    entries = F.transform("__keys", lambda k: F.struct(k, F.lit(1).cast("smallint")))
    return _with_keys(df, column).where("__is_list").withColumn(name, F.map_from_entries(entries)).drop("__keys", "__is_list")


def _keys_by_row(df: DataFrame, column: str, name: str) -> DataFrame:
    return _with_keys(df.select(column), column).select(F.explode("__keys").alias(name))


def access_vocabulary(df: DataFrame, column: str = ACCESS_COLUMN) -> DataFrame:
    """Distinct access keys of a table as slugs, ascending: the column list of the flag job."""
    return (
        _keys_by_row(df, column, "access_key")
        .distinct()
        .orderBy("access_key")
    )


def access_key_counts(df: DataFrame, column: str = ACCESS_COLUMN) -> DataFrame:
    """Number of rows carrying each key (repeated rows counted)."""
    return (
        _keys_by_row(df, column, "access_key")
        .groupBy("access_key")
        .agg(F.count(F.lit(1)).alias("n_segments"))
    )


def approx_vocabulary_size(df: DataFrame, column: str = ACCESS_COLUMN, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the number of distinct keys (one row, ``approx_keys``)."""
    return _keys_by_row(df, column, "k").agg(
        F.approx_count_distinct("k", rsd).cast("double").alias("approx_keys")
    )


def add_access_flags(
    df: DataFrame,
    column: str = ACCESS_COLUMN,
    vocabulary: list[str] | None = None,
) -> DataFrame:
    """Add one smallint 0/1 column per access key, named by slug in ascending order.

    Without an explicit vocabulary, the table is stored with its key sets, whose distinct keys are
    collected first; they are the names of the result's own columns.  A NULL or empty
    rule list gives 0 everywhere, never NULL.  Two raw keys with the same slug
    share one column.  Flags replace columns of their name, such as those of an
    earlier run, but never the rules: a key of that name gets the suffix ``_flag``.
    """
    keyed = _with_keys(df, column)
    if vocabulary is None:
        # The rules are flattened once; both the vocabulary and the flags come from the stored key sets.
        keyed = stored(keyed, "access-keys")
        vocabulary = [r[0] for r in keyed.select(F.explode("__keys")).distinct().collect()]
    vocabulary = sorted(set(vocabulary))
    if not vocabulary:
        return df
    existing = [c for c in df.columns if c == column or c not in vocabulary]
    return keyed.select(
        *existing,
        *[
            F.coalesce(F.array_contains(F.col("__keys"), F.lit(k)), F.lit(False)).cast("smallint").alias(f"{k}_flag" if k == column else k)
            for k in vocabulary
        ],
    )

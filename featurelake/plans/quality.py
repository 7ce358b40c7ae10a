"""Data checks across releases: duplicate rows and release-to-release changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.plans.common import catalog_files, current_release
from featurelake.sources import catalog
from featurelake.sources.tables import FEATURE_TABLES, read_features


def _canonical(c: Column, dtype: T.DataType) -> Column:
    """A comparable form of any value: maps become key-sorted entry arrays, recursively."""
    if isinstance(dtype, T.MapType):
        entries = F.map_entries(c)
        et = T.StructType([T.StructField("key", dtype.keyType), T.StructField("value", dtype.valueType)])
        return F.array_sort(F.transform(entries, lambda e: _canonical(e, et)))
    if isinstance(dtype, T.StructType):
        return F.when(
            c.isNotNull(),
            F.struct(*[_canonical(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]),
        )
    if isinstance(dtype, T.ArrayType) and _has_map(dtype.elementType):
        return F.transform(c, lambda e: _canonical(e, dtype.elementType))
    return c


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    return False


def duplicate_rows(df: DataFrame, table_name: str, keys=("release", "id")) -> DataFrame:
    """Keys occurring in more than one row, with the number of rows and of distinct rows.

    Keys are counted first, which reads and shuffles nothing else.  Only the rows
    of repeated keys are compared on every column (NULLs equal, maps by content).
    """
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > 1).select(*keys)
    canon = [_canonical(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields]
    suspects = df.join(repeated, list(keys), "left_semi")
    per_row = suspects.select(*canon).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(table_name).alias("table_name"), *keys, "n_rows", "n_distinct")
    )


def duplicate_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Features whose id occurs more than once within one release, in any feature table."""
    out = None
    for t, table in FEATURE_TABLES.items():
        d = duplicate_rows(read_features(spark, folder, t), table)
        out = d if out is None else out.unionByName(d)
    return out


def release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Places added, removed or changed between the previous and the current complete release."""
    return changed_places(spark, folder).drop("releases")


def changed_places(spark: SparkSession, folder: str) -> DataFrame:
    """The same with ``releases``, the two that were compared."""
    cur = current_release(spark, folder)
    prev = catalog.previous_release(catalog_files(spark, folder), cur)
    df = read_features(spark, folder, "place")
    rels = [cur] + ([prev] if prev is not None else [])
    versions = (
        df.where(F.col("release").isin(*rels))
        .groupBy("id")
        .agg(
            F.max(F.when(F.col("release") == F.lit(prev), F.col("version"))).alias("old_version"),
            F.max(F.when(F.col("release") == F.lit(cur), F.col("version"))).alias("new_version"),
            F.max(F.when(F.col("release") == F.lit(prev), 1)).alias("in_old"),
            F.max(F.when(F.col("release") == F.lit(cur), 1)).alias("in_new"),
        )
    )
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(F.col("old_version") != F.col("new_version"), F.lit("changed"))
    )
    releases = F.array(*map(F.lit, rels)).alias("releases")
    return versions.select("id", change.alias("change"), "old_version", "new_version", releases).where(
        F.col("change").isNotNull()
    )


# Reference SQL (DuckDB) stating what the release comparison returns.

RELEASE_CHANGES_SQL = r"""
WITH files AS (
    SELECT regexp_extract(path, '^(.*)/release/([^/]+)/theme=([^/]+)/type=([^/]+)/([^/]*\.parquet)$', 2) AS release,
           regexp_extract(path, '^(.*)/release/([^/]+)/theme=([^/]+)/type=([^/]+)/([^/]*\.parquet)$', 3) AS theme
    FROM release_files
    WHERE regexp_matches(path, '^(.*)/release/([^/]+)/theme=([^/]+)/type=([^/]+)/([^/]*\.parquet)$')
),
complete AS (SELECT release FROM files GROUP BY release HAVING count(DISTINCT theme) >= 5),
cur AS (SELECT max(release) AS r FROM complete),
prev AS (SELECT max(release) AS r FROM complete WHERE release < (SELECT r FROM cur)),
o AS (SELECT id, max(version) AS v FROM place_features WHERE release = (SELECT r FROM prev) GROUP BY id),
n AS (SELECT id, max(version) AS v FROM place_features WHERE release = (SELECT r FROM cur) GROUP BY id)
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.v AS old_version, n.v AS new_version
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.v <> n.v
"""

"""Streaming jobs over arriving feature files and catalog listings.

Each job reads a table as a file stream, applies the same stateless
operators as the batch jobs (they are plain projections and filters, so they
run unchanged on streams) and writes to a sink whose commit protocol makes
restarts exact: file sinks record committed files in their metadata log,
and the upsert sinks rewrite the key buckets that a micro-batch touches,
in which a batch replayed after a stop changes nothing.

Every ``run_*`` function takes explicit source, output and checkpoint
locations plus trigger options; the ``(spark, folder)`` functions run a job
to completion over a table folder (``availableNow``) into a fresh output
folder and return the sink's final content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelake.operators import attributes as A
from featurelake.operators.access import access_key_maps
from featurelake.operators.nested import nested_to_json
from featurelake.operators.spatial import validate_window, window_predicate
from featurelake.operators.taxonomy import taxonomy_join
from featurelake.plans.common import STUDY_WINDOW, current_release, parsed_taxonomy
from featurelake.sources import catalog
from featurelake.sources.buckets import BucketedTable
from featurelake.sources.sinks import is_folder, layer_name, new_output_dir
from featurelake.sources.tables import LISTING_TABLE, PLACE_EXPORTS_TABLE, table_path

# ------------------------------------------------------------------ helpers


def stream_table(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """A table of the folder read as a file stream (schema taken from the stored table).

    The table is a folder of part files, or a single file beside the others.
    """
    path = table_path(folder, table)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return stream_files(spark, path, schema, max_files)
    return stream_files(spark, folder, schema, max_files, f"{table}.parquet")


def stream_files(spark: SparkSession, source: str, schema, max_files: int | None = None, names: str | None = None) -> DataFrame:
    """Every Parquet file arriving in a folder, as a stream; ``max_files`` bounds the files of one micro-batch."""
    options = {"maxFilesPerTrigger": max_files, "pathGlobFilter": names}
    return spark.readStream.schema(schema).options(**{k: v for k, v in options.items() if v is not None}).parquet(source)


def _run(writer, trigger: dict | None) -> None:
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(df: DataFrame, output: str, checkpoint: str, trigger: dict | None, partition_by=None) -> None:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    _run(writer.outputMode("append"), trigger)


def _upsert_sink(df: DataFrame, output: str, checkpoint: str, trigger: dict | None, mode: str, keys: list[str], order: list[str]) -> None:
    """Keep the bucketed table at ``output`` at one row per key: the greatest by ``order``, then the last to arrive."""
    table = BucketedTable(df.sparkSession, output)

    def latest(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch.withColumn("__arrived", F.lit(1))
        if stored is not None:
            rows = stored.withColumn("__arrived", F.lit(0)).unionByName(rows)
        return latest_by_key(rows, keys, [*order, "__arrived"]).drop("__arrived")

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        table.merge(batch, keys, latest)
        batch.unpersist()

    _run(df.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).outputMode(mode), trigger)


def latest_by_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` values."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def _upserted(spark: SparkSession, output: str, schema) -> DataFrame:
    """The upserted table, or an empty one when no row has arrived."""
    rows = BucketedTable(spark, output).read()
    return spark.createDataFrame([], schema) if rows is None else rows


# --------------------------------------------------------------- transforms


def extract_window_rows(df: DataFrame, release: str, window) -> DataFrame:
    """Rows of one release inside the window, release dropped, nested columns as JSON text."""
    kept = df.where((F.col("release") == F.lit(release)) & window_predicate("bbox", window))
    return nested_to_json(kept.drop("release"))


def enrich_place_rows(df: DataFrame, parsed) -> DataFrame:
    """Name, category, website and top-level category of place rows."""
    enriched = taxonomy_join(df, parsed)
    return enriched.select(
        "id", "release", "version",
        A.primary_name_expr(df).alias("primary_name"),
        A.primary_category_expr(df).alias("primary_category"),
        A.alternate_category_expr(df).alias("alternate_category"),
        A.website_expr(df).alias("website"),
        "primary_category_01",
    )


def export_attribute_rows(df: DataFrame) -> DataFrame:
    """Derived text attributes of stored place rows whose nested attributes are JSON text."""
    return df.select(
        "object_id", "edit_time",
        A.primary_name_expr(df).alias("primary_name"),
        A.primary_category_expr(df).alias("primary_category"),
        A.alternate_category_expr(df).alias("alternate_category"),
        A.website_expr(df).alias("website"),
    )


def release_theme_firsts(listing: DataFrame) -> DataFrame:
    """Running (release, theme) -> earliest data-file time and file count, as a streaming aggregate."""
    files = catalog.catalog_scan(listing)
    return files.groupBy("release", "theme").agg(
        F.min("modified").alias("first_modified"), F.count(F.lit(1)).alias("data_files")
    )


def completed_releases(theme_firsts: DataFrame, min_themes: int = catalog.MIN_THEMES) -> DataFrame:
    """Releases with at least ``min_themes`` themes and the time the last needed theme arrived."""
    per = theme_firsts.groupBy("release").agg(
        F.count(F.lit(1)).cast("int").alias("n_themes"),
        F.array_sort(F.collect_list("first_modified")).alias("firsts"),
    )
    return per.where(F.col("n_themes") >= min_themes).select(
        "release", "n_themes", F.get(F.col("firsts"), min_themes - 1).alias("became_complete")
    )


# ---------------------------------------------------------------- run_* jobs


def run_extract_window(spark, rows: DataFrame, release: str, window, output: str, checkpoint: str, trigger=None):
    _file_sink(extract_window_rows(rows, release, validate_window(window)), output, checkpoint, trigger)


def run_enrich_places(spark, rows: DataFrame, parsed, output: str, checkpoint: str, trigger=None):
    _file_sink(enrich_place_rows(rows, parsed), output, checkpoint, trigger)


def run_access_key_maps(spark, rows: DataFrame, output: str, checkpoint: str, trigger=None):
    maps = access_key_maps(rows).select("id", "release", "version", "access_map")
    _file_sink(maps, output, checkpoint, trigger)


def run_split_by_class(spark, rows: DataFrame, output: str, checkpoint: str, trigger=None, field: str = "class"):
    _file_sink(rows.withColumn("layer", layer_name(field, F.col(field))), output, checkpoint, trigger, "layer")


def run_export_enrichment(spark, rows: DataFrame, output: str, checkpoint: str, trigger=None):
    _upsert_sink(export_attribute_rows(rows), output, checkpoint, trigger, "append", ["object_id"], ["edit_time"])


def run_complete_releases(spark, listing: DataFrame, output: str, checkpoint: str, trigger=None):
    _upsert_sink(release_theme_firsts(listing), output, checkpoint, trigger, "update", ["release", "theme"], [])


# --------------------------------------------------- (spark, folder) queries


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = new_output_dir(spark, job)
    return f"{base}/data", f"{base}/_checkpoint"


def stream_extract_window(spark: SparkSession, folder: str, window=STUDY_WINDOW) -> DataFrame:
    """Current-release places inside the window, extracted from arriving rows into a flat folder."""
    window = validate_window(window)
    release = current_release(spark, folder)
    out, ck = _dirs(spark, "stream_extract_window")
    run_extract_window(spark, stream_table(spark, folder, "place_features"), release, window, out, ck)
    return spark.read.parquet(out)


def stream_enrich_places(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving place rows with name, categories, website and top-level category."""
    out, ck = _dirs(spark, "stream_enrich_places")
    run_enrich_places(spark, stream_table(spark, folder, "place_features"), parsed_taxonomy(spark, folder), out, ck)
    return spark.read.parquet(out)


def stream_access_key_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving segment rows flattened into sparse access-key maps."""
    out, ck = _dirs(spark, "stream_access_key_maps")
    run_access_key_maps(spark, stream_table(spark, folder, "segment_features"), out, ck)
    return spark.read.parquet(out)


def stream_split_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving segment rows routed to one folder per class; reports rows per layer."""
    out, ck = _dirs(spark, "stream_split_by_class")
    rows = stream_table(spark, folder, "segment_features")
    run_split_by_class(spark, rows, out, ck)
    stored = spark.read.parquet(out)
    return stored.groupBy("layer", "class").agg(F.count(F.lit(1)).alias("row_count"))


def stream_export_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Edits of the stored place table upserted by object_id, latest edit time winning."""
    out, ck = _dirs(spark, "stream_export_enrichment")
    rows = stream_table(spark, folder, PLACE_EXPORTS_TABLE)
    run_export_enrichment(spark, rows, out, ck)
    schema = export_attribute_rows(spark.read.parquet(table_path(folder, PLACE_EXPORTS_TABLE))).schema
    return _upserted(spark, out, schema)


def stream_complete_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Releases that became complete while the catalog listing arrived, with the time they did."""
    out, ck = _dirs(spark, "stream_complete_releases")
    listing = stream_table(spark, folder, LISTING_TABLE)
    run_complete_releases(spark, listing, out, ck)
    schema = release_theme_firsts(spark.read.parquet(table_path(folder, LISTING_TABLE))).schema
    return completed_releases(_upserted(spark, out, schema))


# Reference SQL (DuckDB) stating the final results of two streaming jobs.

STREAM_SPLIT_BY_CLASS_SQL = """
SELECT 'class_' || coalesce(class, 'None') AS layer, class, count(*) AS row_count
FROM segment_features GROUP BY class
"""

STREAM_COMPLETE_RELEASES_SQL = r"""
WITH files AS (
    SELECT regexp_extract(path, '^(.*)/release/([^/]+)/theme=([^/]+)/type=([^/]+)/([^/]*\.parquet)$', 2) AS release,
           regexp_extract(path, '^(.*)/release/([^/]+)/theme=([^/]+)/type=([^/]+)/([^/]*\.parquet)$', 3) AS theme,
           modified
    FROM release_files
    WHERE regexp_matches(path, '^(.*)/release/([^/]+)/theme=([^/]+)/type=([^/]+)/([^/]*\.parquet)$')
),
firsts AS (SELECT release, theme, min(modified) AS m FROM files GROUP BY release, theme),
ranked AS (
    SELECT release, m, row_number() OVER (PARTITION BY release ORDER BY m) AS rn,
           count(*) OVER (PARTITION BY release) AS n
    FROM firsts
)
SELECT release, CAST(max(n) AS INTEGER) AS n_themes, max(CASE WHEN rn = 5 THEN m END) AS became_complete
FROM ranked GROUP BY release HAVING max(n) >= 5
"""

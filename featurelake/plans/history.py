"""Jobs that keep features over several releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelake.operators.history import feature_history
from featurelake.plans.catalog_reports import DATA_FILES_CTE
from featurelake.plans.common import catalog_files
from featurelake.sources import catalog
from featurelake.sources.sinks import new_output_dir, read_published, write_published
from featurelake.sources.tables import read_features


def place_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store one history of places over all complete releases; returns its ids, versions and spans.

    ``operators.history.extend_history`` adds a newer release to it, and ``as_of`` reads the state of any release back.
    """
    releases = sorted(r["release"] for r in catalog.complete_releases(catalog_files(spark, folder)).collect())
    target = new_output_dir(spark, "place_history")
    write_published(feature_history(read_features(spark, folder, "place"), releases), target)
    return read_published(spark, target).select("id", "version", "valid_from", "valid_to")


# Reference SQL (DuckDB) stating what the history holds.

PLACE_HISTORY_SQL = DATA_FILES_CTE + """,
numbered AS (SELECT release, row_number() OVER (ORDER BY release) AS n FROM complete),
held AS (SELECT DISTINCT id, version, n FROM place_features JOIN numbered USING (release)),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY id, version ORDER BY n) AS run FROM held),
spans AS (SELECT id, version, min(n) AS first, max(n) + 1 AS next FROM runs GROUP BY id, version, run)
SELECT id, version, a.release AS valid_from, b.release AS valid_to
FROM spans JOIN numbered a ON a.n = first LEFT JOIN numbered b ON b.n = next
"""

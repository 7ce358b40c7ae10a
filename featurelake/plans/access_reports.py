"""Access-restriction queries and jobs over segment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelake.operators import access as AC
from featurelake.plans.common import current_features
from featurelake.sources.sinks import flat_features, new_output_dir, read_published, write_published
from featurelake.sources.tables import SEGMENT_EXPORTS_TABLE, read_features, read_table

_KEYS = ["id", "release", "version"]


def access_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every segment with its sorted set of column-safe access keys."""
    df = read_features(spark, folder, "segment")
    return AC.add_access_keys(df).select(*_KEYS, "access_keys")


def access_key_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Segments that carry a rule list, each with a sparse key-to-1 map."""
    df = read_features(spark, folder, "segment")
    return AC.access_key_maps(df).select(*_KEYS, "access_map")


def access_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """All distinct access keys of the segment table, sorted."""
    return AC.access_vocabulary(read_features(spark, folder, "segment"))


def access_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every segment with one 0/1 column per access key of the table."""
    df = read_features(spark, folder, "segment")
    return AC.add_access_flags(df)


def access_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored segment table with one 0/1 column per access key, written back as a new dataset."""
    df = read_table(spark, folder, SEGMENT_EXPORTS_TABLE)
    flagged = AC.add_access_flags(df)
    target = new_output_dir(spark, "access_flags_job")
    write_published(flat_features(flagged), target)
    return read_published(spark, target)


def access_keys_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Access key sets of the stored segment table, whose rules are JSON text."""
    df = read_table(spark, folder, SEGMENT_EXPORTS_TABLE)
    return AC.add_access_keys(df, is_list="has_rule_list").select("object_id", "has_rule_list", "access_keys")


def access_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many current-release segments carry each access key."""
    return AC.access_key_counts(current_features(spark, folder, "segment"))


def approx_access_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct access keys, to choose between flag columns and maps."""
    return AC.approx_vocabulary_size(read_features(spark, folder, "segment"))

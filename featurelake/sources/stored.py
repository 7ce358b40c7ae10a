"""Intermediate tables in the session's shared folder, which survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featurelake.sources.sinks import new_output_dir


class Stored:
    """A written table: ``rows`` reads it, ``drop`` removes the files that this object wrote."""

    def __init__(self, df: DataFrame, job: str):
        self._spark = df.sparkSession
        self._path = new_output_dir(self._spark, job)
        df.write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither recompute nor lose it."""
    return Stored(df, job).rows

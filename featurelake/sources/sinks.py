"""Sinks: stored flat features, split layers and atomically published datasets.

Outputs go to Parquet.  Geometry stays WKB and its field is tagged with
metadata (encoding WKB, EPSG:4326), which Spark keeps in the Parquet schema.
Nested attributes are written as JSON text, since flat-feature consumers
cannot hold nested types.

Jobs that must never leave a partial dataset write each version of it into a
folder of its own and mark that folder last.  Readers take the newest marked
version, so a stop at any point, on any storage, leaves the one before in force.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators.nested import nested_to_json

# Empty file that marks a finished version.
FINISHED = "_FINISHED"
# Folder beside stored features with each file's envelope.
FILE_ENVELOPES = "_envelopes"
ENVELOPE = "xmin float, xmax float, ymin float, ymax float"

GEOMETRY_METADATA_WKB = {"encoding": "WKB", "crs": "EPSG:4326", "srid": 4326}


# ---------------------------------------------------------------- workspace


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs and streaming checkpoints.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir``).  On a
    local master with none configured, a fresh temporary folder is created
    and registered as the checkpoint folder; on a cluster it must be set.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        base = tempfile.mkdtemp(prefix="featurelake-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused output folder for one run of a job."""
    return f"{work_dir(spark)}/featurelake/{job}/{uuid.uuid4().hex}"


# ---------------------------------------------------------------- filesystem


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def published_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest finished version of a published dataset; None when there is none."""
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return None
    names = sorted(child.getPath().getName() for child in fs.listStatus(p) if child.isDirectory())
    finished = [n for n in names if fs.exists(_fs(spark, f"{target}/{n}/{FINISHED}")[1])]
    return f"{target}/{finished[-1]}" if finished else None


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The newest finished version of a published dataset."""
    version = published_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no finished version of {target}")
    return spark.read.parquet(version)


# ------------------------------------------------------------------- writers


def flat_features(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Nested attributes as JSON text and the WKB geometry field tagged as EPSG:4326."""
    flat = nested_to_json(df)
    if geometry not in flat.columns:
        return flat
    return flat.select(
        *[
            F.col(geometry).alias(geometry, metadata=GEOMETRY_METADATA_WKB) if c == geometry else F.col(f"`{c}`")
            for c in flat.columns
        ]
    )


def write_features(df: DataFrame, path: str, geometry: str = "geometry") -> DataFrame:
    """Store a feature table as flat features and return the stored dataset.

    Features with a ``bbox`` are laid out so that neighbours share a file, and the files' envelopes are kept beside them, for
    ``read_stored_window``.  An empty input still writes a dataset with the full schema.
    """
    spark = df.sparkSession
    if "bbox" not in df.columns:
        flat_features(df, geometry).write.parquet(path)
        return spark.read.parquet(path)
    order = [along_curve("bbox"), F.xxhash64(geometry)]
    flat_features(df.repartitionByRange(*order).sortWithinPartitions(*order), geometry).write.parquet(path)
    stored = spark.read.parquet(path)
    box = F.from_json("bbox", ENVELOPE)
    sides = [f(box[c]).alias(c) for f, c in ((F.min, "xmin"), (F.max, "xmax"), (F.min, "ymin"), (F.max, "ymax"))]
    stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(*sides).coalesce(1).write.parquet(f"{path}/{FILE_ENVELOPES}")
    return stored


def along_curve(bbox: str) -> Column:
    """Place of an envelope's centre on a curve that fills the map: its coordinates in 65,536 steps each, with their bits in turn."""
    spread = []
    for low, high, least, extent in (("xmin", "xmax", -180, 360), ("ymin", "ymax", -90, 180)):
        middle = (F.col(f"{bbox}.{low}") + F.col(f"{bbox}.{high}")) / 2
        bits = F.least(F.greatest(F.floor((middle - least) / extent * 65536), F.lit(0)), F.lit(65535))
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask).cast("long"))
        spread.append(bits)
    return spread[0].bitwiseOR(F.shiftleft(spread[1], 1))


def read_stored_window(spark: SparkSession, path: str, window: tuple[float, float, float, float]) -> DataFrame:
    """Features stored by ``write_features`` whose envelope strictly overlaps the window; only files that can hold some are opened."""
    xmin, ymin, xmax, ymax = window
    inside = lambda b: (b("xmin") < xmax) & (b("xmax") > xmin) & (b("ymin") < ymax) & (b("ymax") > ymin)
    files = [r["file"] for r in spark.read.parquet(f"{path}/{FILE_ENVELOPES}").where(inside(F.col)).collect()]
    rows = spark.read.schema(spark.read.parquet(path).schema).parquet(*files) if files else spark.read.parquet(path).limit(0)
    box = F.from_json("bbox", ENVELOPE)
    return rows.where(inside(lambda side: box[side]))


def write_published(df: DataFrame, target: str) -> bool:
    """Write ``df`` as the dataset ``target``, all or nothing; returns False when a finished one exists."""
    if published_version(df.sparkSession, target):
        return False
    write_version(df, target)
    return True


def write_version(df: DataFrame, target: str) -> str:
    """Write ``df`` as the new version of ``target``, which may read the one before; returns its folder."""
    spark = df.sparkSession
    before = published_version(spark, target)
    number = int(before.rpartition("/")[2].split("-")[0]) + 1 if before else 0
    version = f"{target}/{number:012d}-{uuid.uuid4().hex}"
    df.write.parquet(version)
    fs, marker = _fs(spark, f"{version}/{FINISHED}")
    fs.create(marker).close()
    return version


def remove_version(spark: SparkSession, version: str) -> None:
    """Remove a version that the caller wrote in this run."""
    fs, p = _fs(spark, version)
    fs.delete(p, True)


def layer_name(prefix: str, value) -> "F.Column":
    """``<prefix>_<value>``; NULL becomes ``<prefix>_None``."""
    return F.concat(F.lit(prefix + "_"), F.coalesce(value.cast("string"), F.lit("None")))


def split_by_value(df: DataFrame, field: str, path: str, prefix: str | None = None) -> DataFrame:
    """Store one subset per distinct value of ``field`` and report them.

    Subsets are partition folders keyed by the layer name ``<field>_<value>``
    (NULL gives ``<field>_None``), which Spark escapes, so quotes or slashes in
    a value never break a subset and '' stays apart from NULL.  The original
    column is kept in the files.  Rows are brought together by layer, and large
    layers are spread over several tasks.  Returns (layer, <field>, row_count) read back from the
    stored subsets, whose counts sum to the input row count.
    """
    prefix = prefix or field
    layered = df.withColumn("layer", layer_name(prefix, F.col(field)))
    layered.hint("rebalance", "layer").write.mode("errorifexists").partitionBy("layer").parquet(path)
    spark = df.sparkSession
    stored = spark.read.schema(df.select(field).schema.add("layer", "string")).parquet(path)
    return stored.groupBy("layer", field).agg(F.count(F.lit(1)).alias("row_count")).select(
        "layer", field, "row_count"
    )

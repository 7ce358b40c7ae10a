"""Spatial operators: window filter, geometry decoding, centroids, area envelopes and area joins.

Window filters compare the stored float envelope (``bbox``) with the window
and are pushed into the Parquet scan.  Geometry is decoded once by a
vectorised Arrow UDF; everything after that (centroids, envelopes,
intersection) is JVM-side.

Matching features against areas of interest is a join on grid cells.  Area
outlines are cut by cell once: a cell wholly inside an area needs no further test, and any
other cell holds just the edges that pass through it, so the cost of a match does not
grow with the area's outline.
"""

from __future__ import annotations

from numbers import Real

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from featurelake.functions import geometry as G
from featurelake.functions.flat import flat_shapes
from featurelake.functions.grid import COARSEST, FINEST, GRID_SHIFT, Pieces, cut_areas, edges_meet_pieces, points_meet_pieces, split_pieces
from featurelake.functions.wkb import decode_wkb, wkb_centroid, wkb_line_centroid, wkb_type
from featurelake.operators.edges import line_edges
from featurelake.sources.stored import stored

SHAPE = "shape"
# Outlines that a task cuts at once.
AREAS_AT_ONCE = 512


# ------------------------------------------------------------------ windows


def validate_window(bbox) -> tuple[float, float, float, float]:
    """Check a window ``(xmin, ymin, xmax, ymax)`` in degrees; raise ValueError when invalid.

    Checks in order: four values; all numbers; xmin < xmax and ymin < ymax;
    longitudes within [-180, 180] and latitudes within [-90, 90].  Zero-area
    windows and NaN fail.
    """
    if bbox is None or isinstance(bbox, (str, bytes)) or not hasattr(bbox, "__len__") or len(bbox) != 4:
        raise ValueError("bounding box must have exactly four values: (xmin, ymin, xmax, ymax)")
    if not all(isinstance(v, Real) and not isinstance(v, bool) for v in bbox):
        raise ValueError("bounding box values must all be numbers")
    xmin, ymin, xmax, ymax = (float(v) for v in bbox)
    if not (xmin < xmax and ymin < ymax):
        raise ValueError("bounding box must satisfy xmin < xmax and ymin < ymax")
    if not (-180 <= xmin <= 180 and -180 <= xmax <= 180 and -90 <= ymin <= 90 and -90 <= ymax <= 90):
        raise ValueError("bounding box must lie within longitude [-180, 180] and latitude [-90, 90]")
    return xmin, ymin, xmax, ymax


def window_predicate(bbox_col: str, window) -> Column:
    """Strict envelope overlap for use in a filter; NULL envelopes fail (NULL is not true).

    Float fields widen exactly to double.  The bare comparisons are what the
    Parquet reader can push down and check against row-group statistics.
    """
    xmin, ymin, xmax, ymax = window
    b = F.col(bbox_col)
    return (b["xmin"] < F.lit(xmax)) & (b["xmax"] > F.lit(xmin)) & (b["ymin"] < F.lit(ymax)) & (b["ymax"] > F.lit(ymin))


def bbox_filter(df: DataFrame, window, bbox_col: str = "bbox", validate: bool = True) -> DataFrame:
    """Keep rows whose envelope strictly overlaps the window; nothing is clipped."""
    if validate:
        window = validate_window(window)
    return df.where(window_predicate(bbox_col, window))


# ----------------------------------------------------------------- decoding


def decode_geometry(
    df: DataFrame, geometry: str = "geometry", name: str = SHAPE, observation: Observation | None = None
) -> DataFrame:
    """Add the decoded shape of a WKB column; bad input gives NULL and keeps the row.

    With an ``Observation``, the number of non-NULL inputs that failed to
    decode (``undecodable``) and of NULL inputs (``null_geometry``) are
    counted as a side effect of whatever action runs the plan.
    """
    out = df.withColumn(name, decode_wkb(F.col(geometry)))
    if observation is not None:
        out = out.observe(
            observation,
            F.count(F.when(F.col(geometry).isNotNull() & F.col(name).isNull(), 1)).alias("undecodable"),
            F.count(F.when(F.col(geometry).isNull(), 1)).alias("null_geometry"),
        )
    return out


def geometry_quality(df: DataFrame, table_name: str, geometry: str = "geometry") -> DataFrame:
    """Rows per decoded geometry type of one table (with 'null' and 'invalid')."""
    label = F.when(F.col("__missing"), F.lit("null")).otherwise(F.coalesce("__type", F.lit("invalid")))
    return (
        df.select(F.col(geometry).isNull().alias("__missing"), wkb_type(F.col(geometry)).alias("__type"))
        .select(label.alias("geometry_type"))
        .groupBy("geometry_type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "geometry_type", "rows")
    )


def to_spatial_frame(df: DataFrame, geometry: str = "geometry", observation: Observation | None = None) -> DataFrame:
    """Flat attribute table with the geometry column replaced by its decoded shape, tagged EPSG:4326.

    Nested attributes become JSON text (see ``nested_to_json``); column names
    and order are unchanged.  With an ``Observation``, rows whose geometry is
    NULL or undecodable are counted (``undecodable`` counts bytes that failed).
    """
    from featurelake.operators.nested import nested_to_json

    flat = nested_to_json(df.withColumnRenamed(geometry, "__wkb"))
    result = flat.select(
        *[
            decode_wkb(F.col("__wkb")).alias(geometry, metadata=GEOMETRY_METADATA_DECODED)
            if c == geometry
            else F.col(f"`{c}`")
            for c in df.columns
        ],
        F.col("__wkb"),
    )
    if observation is not None:
        result = result.observe(
            observation,
            F.count(F.when(F.col("__wkb").isNotNull() & F.col(geometry).isNull(), 1)).alias("undecodable"),
            F.count(F.when(F.col("__wkb").isNull(), 1)).alias("null_geometry"),
        )
    return result.drop("__wkb")


GEOMETRY_METADATA_WKB = {"encoding": "WKB", "crs": "EPSG:4326", "srid": 4326}
GEOMETRY_METADATA_DECODED = {"encoding": "shape", "crs": "EPSG:4326", "srid": 4326}


# ---------------------------------------------------------------- centroids


def add_centroid(df: DataFrame, geometry: str = "geometry", x: str = "cx", y: str = "cy") -> DataFrame:
    """Add the planar centroid (x, y) of each feature; NULL for NULL or undecodable geometry.

    Area-weighted for polygons (holes subtracted), length-weighted for lines,
    the mean for points; computed straight from the WKB bytes.
    """
    return df.withColumn("__centroid", wkb_centroid(F.col(geometry))).withColumn(
        x, F.col("__centroid.x")
    ).withColumn(y, F.col("__centroid.y")).drop("__centroid")


def add_line_centroid(df: DataFrame, geometry: str = "geometry", x: str = "cx", y: str = "cy") -> DataFrame:
    """Add the length-weighted centroid of line features (first vertex for zero length)."""
    return df.withColumn("__centroid", wkb_line_centroid(F.col(geometry))).withColumn(
        x, F.col("__centroid.x")
    ).withColumn(y, F.col("__centroid.y")).drop("__centroid")


# ------------------------------------------------------------------- areas


def area_envelopes(areas: DataFrame, geometry: str = "geometry", srid: str = "srid") -> DataFrame:
    """Per area: its envelope in degrees (NULL when the geometry is NULL or undecodable)."""
    keep = [c for c in areas.columns if c != geometry]
    decoded = areas.select(*keep, decode_wkb(F.col(geometry)).alias("__raw"))
    shaped = decoded.select(*keep, G.to_degrees(F.col("__raw"), F.col(srid)).alias("__shape"))
    env = G.envelope(F.col("__shape"))
    return shaped.select(*keep, *[env[k].alias(k) for k in ("xmin", "ymin", "xmax", "ymax")])


def area_extent(areas: DataFrame, geometry: str = "geometry", srid: str = "srid") -> DataFrame:
    """Overall envelope of all decodable areas in degrees (one row)."""
    env = area_envelopes(areas, geometry, srid)
    return env.agg(
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax")
    )


# ---------------------------------------------------------------- area joins

EDGE = "struct<ax: double, ay: double, bx: double, by: double>"
PIECE = f"level int, cx bigint, cy bigint, inner boolean, members array<struct<corner: boolean, edges: array<{EDGE}>>>"


def _piece_columns(found: Pieces) -> list[pa.Array]:
    """level, cx, cy, inner and members of cut outlines."""
    edges = pa.StructArray.from_arrays([pa.array(c) for c in found.edges.T], names=["ax", "ay", "bx", "by"])
    edges = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(found.counts)), pa.int32()), edges)
    members = pa.StructArray.from_arrays([pa.array(found.corner), edges], names=["corner", "edges"])
    members = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(found.members)), pa.int32()), members)
    return [pa.array(found.level, pa.int32()), pa.array(found.cx), pa.array(found.cy), pa.array(found.inner), members]


def area_pieces(
    areas: DataFrame, key: str = "area_id", geometry: str = "geometry", srid: str = "srid", equal_area: bool = False, coarsest: int = COARSEST, finest: int = FINEST
) -> DataFrame:
    """The outlines of ``areas`` cut by grid cell, to be stored and joined with: key, level, cx, cy, inner, members.

    ``inner`` cells lie wholly inside the area; the others have the edges of each ``members`` entry that pass through them, and whether
    the cell's corner lies inside it.  Outlines with more edges are cut into more cells.  Areas with NULL or undecodable
    geometry are left out; one without an outline has a row without a cell.  An srid other than 4326 or 3857 fails the job.
    With ``equal_area``, latitudes are replaced by their sines (as degrees), which keeps sizes in proportion.
    """
    kind = areas.schema[key].dataType.simpleString()

    def cut(batches):
        for batch in (b.slice(i, AREAS_AT_ONCE) for b in batches for i in range(0, b.num_rows, AREAS_AT_ONCE)):
            shapes = flat_shapes(batch.column(2))
            projected = batch.column(1).to_numpy(zero_copy_only=False) == G.WEB_MERCATOR
            mine = projected[shapes.row_of_ring[shapes.ring_of_vertex]]
            shapes.x, shapes.y = shapes.x.copy(), shapes.y.copy()
            shapes.x[mine] = np.degrees(shapes.x[mine] / G.EARTH_RADIUS_M)
            shapes.y[mine] = np.degrees(2 * np.arctan(np.exp(shapes.y[mine] / G.EARTH_RADIUS_M)) - np.pi / 2)
            if equal_area:
                shapes.y = np.degrees(np.sin(np.radians(shapes.y)))
            found = cut_areas(shapes, coarsest, finest)
            columns = _piece_columns(found)
            names = [key, "level", "cx", "cy", "inner", "members"]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(found.row)), *columns], names=names)
            empty = np.setdiff1d(np.flatnonzero(shapes.kind), found.row)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(empty)), *[pa.nulls(len(empty), c.type) for c in columns]], names=names)

    known = areas.select(key, G.check_srid(F.col(srid)).cast("int").alias("srid"), geometry)
    return known.mapInArrow(cut, f"`{key}` {kind}, {PIECE}")


def finer_pieces(pieces: DataFrame, level: int, steps: int) -> DataFrame:
    """Pieces of ``level``, none of them ``inner``, cut again ``steps`` levels finer: level, cx, cy, inner, members."""

    def cut(batches):
        for batch in batches:
            found = split_pieces(*(batch.column(i).to_numpy() for i in (0, 1)), level, batch.column(2), steps)
            yield pa.RecordBatch.from_arrays(_piece_columns(found), names=["level", "cx", "cy", "inner", "members"])

    return pieces.select("cx", "cy", "members").mapInArrow(cut, PIECE)


def _cell(c: Column, axis: str, level: Column) -> Column:
    return F.floor((c + GRID_SHIFT["xy".index(axis)]) * F.pow(F.lit(2.0), level))


def _levels(pieces: DataFrame) -> list[int]:
    """The grid levels in use, of at most a few."""
    return sorted(r["level"] for r in pieces.select("level").distinct().collect() if r["level"] is not None)


def spots_in_areas(spots: DataFrame, pieces: DataFrame) -> DataFrame:
    """``spots`` (columns __x and __y among others) with the pieces of the areas that they lie in or on, one for each area.

    A spot meets only the pieces of its own cell on each grid level.
    """
    placed = spots.withColumn("__level", F.explode(F.array(*map(F.lit, _levels(pieces) or [0]))))
    placed = placed.withColumns({f"__c{axis}": _cell(F.col(f"__{axis}"), axis, F.col("__level")) for axis in "xy"})
    same_cell = (F.col("__level") == F.col("level")) & (F.col("__cx") == F.col("cx")) & (F.col("__cy") == F.col("cy"))
    return placed.join(pieces, same_cell).where(
        F.arrow_udf(points_meet_pieces, "boolean")("__x", "__y", "cx", "cy", "level", "inner", "members")
    )


def points_in_areas(points: DataFrame, pieces: DataFrame, geometry: str = "geometry") -> DataFrame:
    """``points`` with the key of each area that their WKB point lies in or on, once for each area."""
    spots = points.withColumn("__at", wkb_centroid(F.col(geometry))).where("__at IS NOT NULL").withColumns({"__x": F.col("__at.x"), "__y": F.col("__at.y")})
    return spots_in_areas(spots, pieces).select(*[F.col(f"`{c}`") for c in points.columns], F.col(f"`{pieces.columns[0]}`"))


def shapes_in_areas(shapes: DataFrame, pieces: DataFrame, geometry: str = "geometry", polygons: bool = False) -> DataFrame:
    """``shapes`` (lines or, if so said, polygons) with the key of each area that they share a point with, once for each area.

    Each edge looks for pieces on their own level or, where it would take many cells there, on the level
    that fits its length, on which pieces lie in the cell around theirs.  Equal shapes are tested once.
    """
    key = pieces.columns[0]
    named = shapes.withColumn("__shape", F.md5(geometry))
    distinct = named.select("__shape", F.col(geometry).alias("__wkb")).dropDuplicates(["__shape"])
    edges = line_edges(distinct, "__shape", "__wkb")
    levels = _levels(pieces) or [0]
    size = F.greatest(F.abs(F.col("bx") - F.col("ax")), F.abs(F.col("by") - F.col("ay")))
    fitting = F.array_max(F.filter(F.array(*map(F.lit, range(COARSEST, FINEST + 1, 2))), lambda k: F.pow(F.lit(2.0), -k) >= size))
    sized = edges.withColumn("own", F.least(F.coalesce(fitting, F.lit(COARSEST)), F.lit(levels[-1])))
    place = lambda level, around: F.struct(level.alias("at"), F.lit(around).alias("around"))
    same = F.transform(F.filter(F.array(*map(F.lit, levels)), lambda k: k <= F.col("own")), lambda k: place(k, False))
    coarser = F.transform(F.filter(F.array("own"), lambda k: k < levels[-1]), lambda k: place(k, True))
    cells = sized.select("*", F.inline(F.concat(same, coarser)))
    for axis in "xy":
        ends = [_cell(f(f"a{axis}", f"b{axis}"), axis, F.col("at")) for f in (F.least, F.greatest)]
        cells = cells.withColumn(f"at_{axis}", F.explode(F.sequence(*ends)))
    wider = F.transform(F.filter(F.array(*map(F.lit, range(COARSEST, levels[-1], 2))), lambda k: k < F.col("level")), lambda k: place(k, True))
    index = pieces.where("level IS NOT NULL").select("*", F.inline(F.concat(F.array(place(F.col("level"), False)), wider)))
    up = F.pow(F.lit(2.0), F.col("at") - F.col("level"))
    index = index.withColumn("at_x", F.floor(F.col("cx") * up)).withColumn("at_y", F.floor(F.col("cy") * up))
    # Pairs that met in a wider cell are first compared by the piece's own one.
    width = F.pow(F.lit(2.0), -F.col("level"))
    near = [(F.greatest(f"a{c}", f"b{c}") >= low) & (F.least(f"a{c}", f"b{c}") <= low + width) for c, low in (("x", F.col("cx") * width - GRID_SHIFT[0]), ("y", F.col("cy") * width - GRID_SHIFT[1]))]
    meets = F.arrow_udf(edges_meet_pieces, "boolean")("ax", "ay", "bx", "by", "cx", "cy", "level", "inner", "members")
    met = cells.join(index, ["at", "around", "at_x", "at_y"]).where(near[0] & near[1]).where(meets)
    hits = met.select(F.col("line_id").alias("__hit"), F.col(f"`{key}`"))
    if polygons:
        # An area may lie inside a polygon without touching its outline: then its own corners do.
        corners = pieces.select(F.col(f"`{key}`").alias("__area"), F.inline(F.transform("members", lambda m: F.struct(m["edges"][0]["ax"].alias("__x"), m["edges"][0]["ay"].alias("__y")))))
        own = stored(area_pieces(distinct.withColumn("__srid", F.lit(4326)), "__shape", "__wkb", "__srid"), "shape-pieces")
        hits = hits.union(spots_in_areas(corners, own).select("__shape", "__area"))
    met_once = named.join(hits.distinct(), F.col("__shape") == F.col("__hit"))
    return met_once.select(*[F.col(f"`{c}`") for c in shapes.columns], F.col(f"`{key}`"))


def semi_join_areas(points: DataFrame, pieces: DataFrame, how: str = "left_semi", geometry: str = "geometry") -> DataFrame:
    """Points that lie in at least one area (``left_semi``) or in none (``left_anti``).

    Every input row appears at most once however many areas it meets.  Rows
    with NULL or undecodable geometry never match: they are absent from the
    semi side and present in the anti side, so semi plus anti is the input.
    Whether a row matches depends on its stored geometry alone, so the distinct
    matching ones are found first and select the rows.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError("how must be 'left_semi' or 'left_anti'")
    hits = points_in_areas(points.select(F.col(geometry).alias("__hit")).distinct(), pieces, "__hit").select("__hit").distinct()
    return points.join(hits, F.col(geometry) == F.col("__hit"), how)


def area_counts(areas: DataFrame, pairs: DataFrame, name: str, key: str = "area_id") -> DataFrame:
    """Pairs for each area in ``areas``, with 0 for those that meet nothing."""
    counts = pairs.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return areas.select(key).join(counts, key, "left").select(key, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))

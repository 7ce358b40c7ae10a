"""OGC well-known binary (WKB) decoding into a nested Spark struct.

The decoded shape is ``struct<type:string, parts:array<array<array<struct<x,y>>>>>``:
members, then rings (one ring for points and lines), then vertices in stored
order.  Supported types are Point, LineString, Polygon and their Multi forms,
in either byte order, with ISO (+1000/+2000/+3000) or extended (high-bit)
Z/M flags and an optional extended SRID; Z and M ordinates are dropped.
NULL, truncated, unknown and collection input decodes to NULL.

The decoder runs as a scalar Arrow UDF on whole Arrow batches.  Ordinary rows are
read all at once (see :mod:`featurelake.functions.flat`); only multi-part,
big-endian, Z and M values are parsed one by one.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.functions.flat import TYPES, centroids, flat_shapes

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
SHAPE_TYPE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(POINT_TYPE)))),
    ]
)

def decode_wkb_arrow(values: pa.Array) -> pa.Array:
    """Vectorised decode of an Arrow binary array into the nested shape struct array."""
    flat = flat_shapes(values)
    parts = pa.StructArray.from_arrays([pa.array(flat.x), pa.array(flat.y)], names=["x", "y"])
    for offsets in (flat.vertices, flat.rings):
        parts = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts)
    bad = pa.array(flat.kind == 0)
    parts = pa.ListArray.from_arrays(pa.array(flat.members, pa.int32()), parts, mask=bad)
    names = pa.array([None, *TYPES]).take(pa.array(flat.kind))
    return pa.StructArray.from_arrays([names, parts], names=["type", "parts"], mask=bad)


_decode_udf = None


def decode_wkb(c: Column) -> Column:
    """Column expression decoding WKB into the shape struct; bad input gives NULL."""
    global _decode_udf
    if _decode_udf is None:
        # Marked nondeterministic only so that Catalyst never copies the call into
        # each place the shape is used (which would decode every row several times).
        _decode_udf = F.arrow_udf(decode_wkb_arrow, SHAPE_TYPE).asNondeterministic()
    return _decode_udf(c)


def wkb_type_arrow(values: pa.Array) -> pa.Array:
    """Type name of each WKB value; NULL for bad input."""
    return pc.struct_field(decode_wkb_arrow(values), "type")


def wkb_type(c: Column) -> Column:
    """Type name of WKB geometry, without its coordinates; bad input gives NULL."""
    return F.arrow_udf(wkb_type_arrow, "string").asNondeterministic()(c)


# ---------------------------------------------------------------- centroids


def _centroids(values: pa.Array, lines_only: bool) -> pa.Array:
    """Vectorised centroid of a WKB array as ``struct<x, y>``; NULL for bad or empty geometry."""
    x, y, found = centroids(flat_shapes(values), lines_only)
    return pa.StructArray.from_arrays([pa.array(x), pa.array(y)], names=["x", "y"], mask=pa.array(~found))


_centroid_udf = None
_line_centroid_udf = None


def wkb_centroid(c: Column) -> Column:
    """Planar centroid (struct<x, y>) of WKB geometry, by dimension."""
    global _centroid_udf
    if _centroid_udf is None:
        _centroid_udf = F.arrow_udf(centroid_arrow, POINT_TYPE).asNondeterministic()
    return _centroid_udf(c)


def centroid_arrow(values: pa.Array) -> pa.Array:
    """Centroid by dimension of each WKB value."""
    return _centroids(values, False)


def _line_centroid_arrow(values: pa.Array) -> pa.Array:
    return _centroids(values, True)


def wkb_line_centroid(c: Column) -> Column:
    """Length-weighted centroid (struct<x, y>) of WKB geometry read as lines."""
    global _line_centroid_udf
    if _line_centroid_udf is None:
        _line_centroid_udf = F.arrow_udf(_line_centroid_arrow, POINT_TYPE).asNondeterministic()
    return _line_centroid_udf(c)

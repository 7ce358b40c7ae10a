"""Geometry expressions over decoded shapes, evaluated inside the JVM.

All functions take and return Columns built from Spark higher-order
functions (``transform``, ``aggregate``, ``exists``, ``zip_with``), so no
Python runs per row once a shape is decoded.  Shapes have the layout of
:data:`featurelake.functions.wkb.SHAPE_TYPE`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0  # spherical Web Mercator radius (EPSG:3857)
WEB_MERCATOR = 3857
SUPPORTED_SRIDS = (4326, WEB_MERCATOR)


# ----------------------------------------------------------------- vertices


def vertices(shape: Column) -> Column:
    """All vertices of a shape as ``array<struct<x,y>>`` (NULL for a NULL shape)."""
    return F.flatten(F.flatten(shape["parts"]))


def envelope(shape: Column) -> dict[str, Column]:
    """Min and max of the vertex coordinates: keys xmin, ymin, xmax, ymax."""
    pts = vertices(shape)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return {"xmin": F.array_min(xs), "ymin": F.array_min(ys), "xmax": F.array_max(xs), "ymax": F.array_max(ys)}


# --------------------------------------------------------------- projection


def mercator_x_to_lon(x: Column) -> Column:
    return F.degrees(x / F.lit(EARTH_RADIUS_M))


def mercator_y_to_lat(y: Column) -> Column:
    return F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(EARTH_RADIUS_M))) - F.lit(math.pi / 2))


def check_srid(srid: Column) -> Column:
    """The srid itself, or a runtime error for any system other than EPSG:4326 and EPSG:3857."""
    return F.when(srid.isin(*SUPPORTED_SRIDS), srid).otherwise(
        F.raise_error(F.concat(F.lit("unsupported spatial reference system: EPSG:"), srid.cast("string")))
    )


def to_degrees(shape: Column, srid: Column) -> Column:
    """Shape in longitude/latitude degrees; EPSG:3857 vertices are unprojected, others rejected."""
    checked = check_srid(srid)
    converted = F.transform(
        shape["parts"],
        lambda m: F.transform(
            m,
            lambda r: F.transform(
                r, lambda p: F.struct(mercator_x_to_lon(p["x"]).alias("x"), mercator_y_to_lat(p["y"]).alias("y"))
            ),
        ),
    )
    return F.when(
        checked == 3857, F.struct(shape["type"].alias("type"), converted.alias("parts"))
    ).otherwise(shape)

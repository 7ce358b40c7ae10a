"""Nearest-neighbour join of points with lines.

Lines are cut into edges, and the edges entered into a grid whose cells hold a few lines each.  A point first looks into its own
cell, and then into those cells around it that can hold something closer.  If its nearest edge there is closer than anything outside
that ring can be, it is done.  The others do the same on a coarser grid, which suits places with few lines.
Those still left, far from all lines, search from above: the occupied cells of a coarse grid are split step by step, and of the smaller cells only
those stay whose nearest corner is not farther than some other cell's farthest one.  So neither step compares a
point with lines that are out of the question, however far its nearest one is.

Distances are planar metres around the point: degrees of longitude are scaled by the cosine of its latitude.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.functions.grid import MOST_DEGREES, cells_of_edges
from featurelake.functions.wkb import wkb_centroid
from featurelake.operators.edges import line_edges
from featurelake.sources.stored import Stored, stored

METRES_PER_DEGREE = 6371008.8 * math.pi / 180
# Lines at most this much farther than the nearest one count as equally near.
TOLERANCE_M = 0.001
# Each coarser grid has cells 2 ** STEP times as wide.
STEP = 2
# The second grid for sparse places has cells 2 ** SPARSER times as wide.
SPARSER = 3
POINT = ["x", "y", "narrowing"]
ENDS = ["ax", "ay", "bx", "by"]


def in_cells(edges: DataFrame, level: int) -> DataFrame:
    """The edges with each cell (cx, cy) that they pass through; cells of ``level`` are 2 ** -level degrees wide."""

    def place(batches):
        for batch in batches:
            ends = np.column_stack([batch.column(i).to_numpy() for i in range(1, 5)])
            edge, cx, cy = cells_of_edges(ends, 2.0**-level)
            columns = batch.take(pa.array(edge)).columns
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cx), pa.array(cy)], names=[*batch.schema.names, "cx", "cy"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in edges.schema)
    return edges.mapInArrow(place, f"{fields}, cx long, cy long")


def _metres(dx: Column, dy: Column) -> Column:
    return F.hypot(dx * F.col("narrowing"), dy) * METRES_PER_DEGREE


def edge_distance() -> Column:
    """Metres from the point (x, y) to the edge (ax, ay, bx, by) of the same row."""
    x, y = (F.col("ax") - F.col("x")) * F.col("narrowing"), F.col("ay") - F.col("y")
    dx, dy = (F.col("bx") - F.col("ax")) * F.col("narrowing"), F.col("by") - F.col("ay")
    length = dx * dx + dy * dy
    along = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(x * dx + y * dy) / length))).otherwise(0.0)
    return F.hypot(x + along * dx, y + along * dy) * METRES_PER_DEGREE


def cell_distance(size: float, farthest: bool) -> Column:
    """Metres from the point to the nearest or farthest place of the cell (cx, cy)."""
    apart = []
    for axis in "xy":
        low, high = F.col(f"c{axis}") * size - F.col(axis), (F.col(f"c{axis}") + 1) * size - F.col(axis)
        apart.append(F.greatest(F.abs(low), F.abs(high)) if farthest else F.greatest(low, -high, F.lit(0.0)))
    return _metres(*apart)


def nearest_in_cells(visits: DataFrame, edges: DataFrame, size: float) -> DataFrame:
    """For each point (x, y) of ``visits``, which has a row for each cell to look into: least distance and its smallest line_id.

    The distances come first, as one number for each point; a second look finds the lines at that distance.
    """
    visits = visits.select(*POINT, "cx", "cy")
    least = visits.join(edges, ["cx", "cy"]).groupBy(*POINT).agg(F.min(edge_distance()).alias("distance"))
    again = visits.join(least, POINT).where(cell_distance(size, False) <= F.col("distance") + 2 * TOLERANCE_M)
    near = again.join(edges, ["cx", "cy"]).where(edge_distance() <= F.col("distance") + TOLERANCE_M)
    return near.groupBy(*POINT).agg(F.min("distance").alias("distance"), F.min("line_id").alias("line_id"))


def _around(size: float) -> Column:
    """The cells (cx, cy) around the point, its own among them."""
    own = [F.floor(F.col(c) / size) for c in "xy"]
    return F.inline(F.array(*[F.struct((own[0] + i).alias("cx"), (own[1] + j).alias("cy")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))


def distances_around(places: DataFrame, edges: DataFrame, size: float) -> DataFrame:
    """The distance of each point to the nearest edge in the cells around it, and whether none outside can be as near (``final``).

    Both looks into the cells are one query, in which Spark reads and shuffles the edges, and the distances of the first look, only once.
    """
    own = [F.floor(F.col(c) / size) for c in "xy"]
    ends = edges.select(*ENDS, "cx", "cy")
    here = places.select(*POINT, own[0].alias("cx"), own[1].alias("cy")).join(ends, ["cx", "cy"], "left")
    first = here.groupBy(*POINT).agg(F.min(edge_distance()).alias("distance"))
    # Only cells that may hold something closer are worth a visit.
    visits = first.select(*POINT, "distance", _around(size)).where((F.col("cx") != own[0]) | (F.col("cy") != own[1]))
    visits = visits.where(F.col("distance").isNull() | (cell_distance(size, False) < F.col("distance"))).drop("distance")
    others = visits.join(ends, ["cx", "cy"]).groupBy(*POINT).agg(F.min(edge_distance()).alias("distance"))
    least = first.union(others).groupBy(*POINT).agg(F.min("distance").alias("distance"))
    # From the point to the nearest place outside the ring.
    gaps = [F.least(F.col(c) - (o - 1) * size, (o + 2) * size - F.col(c)) for c, o in zip("xy", own, strict=True)]
    reach = F.least(gaps[0] * F.col("narrowing"), gaps[1]) * METRES_PER_DEGREE
    return stored(least.withColumn("final", F.coalesce(F.col("distance") + 2 * TOLERANCE_M <= reach, F.lit(False))), "near")


def lines_at_distance(places: DataFrame, edges: DataFrame, size: float) -> DataFrame:
    """Points with their least distance, and the smallest line_id of the edges that are so near, all in the cells around."""
    visits = places.select(*POINT, "distance", _around(size)).where(cell_distance(size, False) <= F.col("distance") + 2 * TOLERANCE_M)
    near = visits.join(edges, ["cx", "cy"]).where(edge_distance() <= F.col("distance") + TOLERANCE_M)
    return near.groupBy(*POINT).agg(F.min("distance").alias("distance"), F.min("line_id").alias("line_id"))


def cells_from_above(points: DataFrame, edges: DataFrame, level: int) -> DataFrame:
    """The occupied cells of ``level`` that may hold the nearest line of each point, whose ``distance`` is a bound or null."""
    top = level
    while 2.0**-top < MOST_DEGREES:
        top -= STEP
    corners = F.array(*[F.struct(F.lit(cx).cast("long").alias("cx"), F.lit(cy).cast("long").alias("cy")) for cx in (-1, 0) for cy in (-1, 0)])
    found = points.select(*POINT, "distance", F.inline(corners))
    occupied = stored(edges.select("cx", "cy").distinct(), "edge-cells")
    for finer in range(top + STEP, level + 1, STEP):
        up = level - finer
        cells = occupied.select(F.shiftright("cx", up).alias("cx"), F.shiftright("cy", up).alias("cy")).distinct()
        inner = cells.select(F.shiftright("cx", STEP).alias("px"), F.shiftright("cy", STEP).alias("py"), "cx", "cy")
        split = found.withColumnsRenamed({"cx": "px", "cy": "py"}).join(inner, ["px", "py"])
        bound = F.least("distance", F.min(cell_distance(2.0**-finer, True)).over(Window.partitionBy(*POINT)))
        found = split.withColumn("distance", bound).where(cell_distance(2.0**-finer, False) <= F.col("distance") + 2 * TOLERANCE_M).drop("px", "py")
    return stored(found, "edge-cells")


def grid_level(edges: DataFrame) -> int:
    """The level whose cells hold a few lines each where most of them are."""
    quartiles = [F.percentile_approx(c, [0.25, 0.75]).alias(c) for c in ("ax", "ay")]
    found = edges.agg(F.approx_count_distinct("line_id").alias("n"), *quartiles).collect()[0]
    if not found.n:
        return 0
    middle = max((found.ax[1] - found.ax[0]) * (found.ay[1] - found.ay[0]), 1e-12)
    return min(14, max(-6, math.floor(-math.log2(math.sqrt(8 * middle / found.n)))))


def nearest_lines(points: DataFrame, lines: DataFrame, key: str = "id", geometry: str = "geometry") -> DataFrame:
    """``key``, line_id and distance_m of the line nearest to every row of ``points``; both tables have ``key`` and WKB ``geometry``.

    Of lines equally near, to a millimetre, the smallest key is taken.  Points without decodable geometry, and all points
    if there are no lines, get NULLs.
    """
    spot = wkb_centroid(F.col(geometry))
    located = Stored(points.select(key, spot.alias("at")).select(key, "at.x", "at.y").withColumn("narrowing", F.abs(F.cos(F.radians("y")))), "points")
    whole = Stored(line_edges(lines, key, geometry), "edges")
    level = grid_level(whole.rows)
    # Points at one place are searched for once.
    left = located.rows.where((F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))).select(*POINT).distinct()
    found = []
    for level in (level, level - SPARSER):
        edges, size = stored(in_cells(whole.rows, level), "edge-cells"), 2.0**-level
        near = distances_around(left, edges, size)
        found.append(lines_at_distance(near.where("final"), edges, size))
        left = near.where("NOT final")
    whole.drop()
    if not left.isEmpty():
        found.append(nearest_in_cells(cells_from_above(left, edges, level), edges, size))
    found = reduce(DataFrame.unionByName, found)
    distance = F.when(F.col("distance") < TOLERANCE_M, 0.0).otherwise(F.col("distance"))
    return located.rows.join(found, POINT, "left").select(key, "line_id", distance.alias("distance_m"))

"""Matching of records with places by name and position."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.functions.text import strip

EARTH_RADIUS_M = 6371008.8
# Cells are so many times as wide as the search.
CELL = 3


def _axes(x: Column, y: Column) -> list[Column]:
    """The position as metres from the earth's centre, where neither poles nor the date line need care."""
    lon, lat = F.radians(x), F.radians(y)
    return [EARTH_RADIUS_M * F.cos(lat) * F.cos(lon), EARTH_RADIUS_M * F.cos(lat) * F.sin(lon), EARTH_RADIUS_M * F.sin(lat)]


def _great_circle(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    a, b = F.radians(ay), F.radians(by)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(bx - ax) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _squares(sides: Iterable[Column]) -> Column:
    return reduce(add, [side * side for side in sides])


def cells_around(records: DataFrame, metres: float) -> DataFrame:
    """``records`` with their position a0, a1, a2 as floats, and a row for each cell c0, c1, c2 that may hold a place within ``metres``.

    Cells are cubes.  Most of those around a record lie above or below the ground, or only touch a corner of the search.
    """
    width = CELL * metres
    for i, c in enumerate(_axes(F.col("x"), F.col("y"))):
        records = records.withColumn(f"a{i}", c.cast("float")).withColumn(f"c{i}", F.explode(F.sequence(F.floor((c - metres) / width), F.floor((c + metres) / width))))
    lows, at = [F.col(f"c{i}") * width for i in range(3)], [F.col(f"a{i}") for i in range(3)]
    apart = _squares(F.greatest(low - a, a - low - width, F.lit(0.0)) for low, a in zip(lows, at, strict=True))
    lowest = _squares(F.greatest(low, -low - width, F.lit(0.0)) for low in lows)
    highest = _squares(F.greatest(-low, low + width) for low in lows)
    # A metre more than enough, for rounding.
    return records.where((apart <= (metres + 1) ** 2) & (lowest <= (EARTH_RADIUS_M + 1) ** 2) & (highest >= (EARTH_RADIUS_M - 1) ** 2))


def _letter_pairs(name: str) -> Column:
    """The pairs of successive letters in a column, ends included, as 64 bits; an edit changes at most four of them."""
    framed = f"concat(' ', {name}, ' ')"
    return F.expr(f"aggregate(sequence(1, length({name}) + 1), 0L, (bits, i) -> bits | shiftleft(1L, pmod(hash(substring({framed}, i, 2)), 64)))")


def match_by_name(records: DataFrame, places: DataFrame, metres: float = 50, tolerance: float = 1 / 3) -> DataFrame:
    """``records`` with the place_id of the place that each means, and the number of ``edits`` between their names.

    Both tables have name, x and y in degrees; places have an id.  Places within ``metres`` are considered whose name takes at
    most ``tolerance`` times the record's length in edits, ignoring case and white space at the ends.  The fewest
    edits win, then the shortest distance, then the smallest id; without a match both columns are NULL.  Records are searched for by name and
    position, equal ones once.  Each looks into the cells that hold ground near it, about four on average.

    Where places lie densely, nearly all pairs are too far apart or have quite different names.  Straight distances and shared
    pairs of letters tell so at little cost, so that few pairs need their exact distance and edits.
    """
    plain = F.lower(strip(F.col("name")))
    wanted = records.select(plain.alias("plain"), "x", "y").distinct()
    # A name can differ by no fewer edits than its length does.
    wanted = wanted.withColumn("most", F.floor(F.length("plain") * tolerance + 1e-9).cast("int")).withColumn("pairs", _letter_pairs("plain"))
    there = places.select("id", plain.alias("other"), F.col("x").alias("px"), F.col("y").alias("py")).distinct().withColumn("other_pairs", _letter_pairs("other"))
    for i, d in enumerate(_axes(F.col("px"), F.col("py"))):
        there = there.withColumn(f"b{i}", d.cast("float")).withColumn(f"d{i}", F.floor(d / (CELL * metres)))
    # Positions as floats are off by less than half a metre on each axis.
    apart = [F.col(f"a{i}") - F.col(f"b{i}") for i in range(3)]
    far, edits = _great_circle(F.col("x"), F.col("y"), F.col("px"), F.col("py")), F.expr("levenshtein(plain, other, most)")
    alike = cells_around(wanted, metres).join(
        there,
        [F.col(f"c{i}") == F.col(f"d{i}") for i in range(3)]
        + [
            apart[0] * apart[0] + apart[1] * apart[1] + apart[2] * apart[2] <= (metres + 2) ** 2,
            # Without the coalesce, Spark works the bits out once more to leave out NULLs.
            F.coalesce(F.bit_count(F.col("pairs").bitwiseXOR(F.col("other_pairs"))), F.lit(0)) <= 4 * F.col("most"),
            far <= metres,
            edits >= 0,
        ],
    )
    best = alike.groupBy("plain", "x", "y").agg(F.min(F.struct(edits.alias("edits"), far.alias("far"), "id")).alias("best"))
    found = records.withColumn("plain", plain).join(best, ["plain", "x", "y"], "left")
    return found.select(*records.columns, F.col("best.id").alias("place_id"), F.col("best.edits").alias("edits"))

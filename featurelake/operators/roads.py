"""Road networks: routable edges between connectors, and the parts that hang together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.functions.wkb import decode_wkb
from featurelake.operators.components import connected_components

EARTH_RADIUS_M = 6371008.8
# Conditions of an access rule other than its direction.
CONDITIONS = ("during", "using", "recognized", "mode", "vehicle")


def successive(items: Column, pair) -> Column:
    """``pair(item, next item)`` for all but the last item of an array."""
    n = F.greatest(F.size(items) - 1, F.lit(0))
    return F.zip_with(F.slice(items, 1, n), F.slice(items, 2, n), pair)


def great_circle_m(p: Column, q: Column) -> Column:
    """Metres between two points in degrees, by the haversine formula."""
    half = lambda axis: F.sin(F.radians(q[axis] - p[axis]) / 2)
    h = half("y") * half("y") + F.cos(F.radians(p["y"])) * F.cos(F.radians(q["y"])) * half("x") * half("x")
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def line_length_m(shape: Column) -> Column:
    """Length of a decoded line; NULL for a NULL shape."""
    steps = F.flatten(F.transform(F.flatten(shape["parts"]), lambda line: successive(line, great_circle_m)))
    return F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)


def unconditional_denials(rules: Column) -> Column:
    """Rules that deny access at any time and to everyone, as (heading, low, high); without a usable range, low is NULL."""
    unset = lambda when, name: when[name].isNull() | ((F.length(when[name]) if name == "during" else F.size(when[name])) == 0)

    def denies(rule: Column) -> Column:
        free = F.lit(True)
        for name in CONDITIONS:
            free = free & unset(rule["when"], name)
        return F.coalesce((rule["access_type"] == "denied") & free, F.lit(False))

    def ranged(rule: Column) -> Column:
        a, b = F.get(rule["between"], F.lit(0)), F.get(rule["between"], F.lit(1))
        two = (F.size(rule["between"]) == 2) & a.isNotNull() & b.isNotNull()
        return F.struct(
            rule["when"]["heading"].alias("heading"), F.when(two, F.least(a, b)).alias("low"), F.when(two, F.greatest(a, b)).alias("high")
        )

    return F.coalesce(F.transform(F.filter(rules, denies), ranged), F.array().cast("array<struct<heading:string,low:double,high:double>>"))


def road_edges(roads: DataFrame) -> DataFrame:
    """The edges of ``roads`` (id, geometry, connectors, access_restrictions; one row per id) between successive connectors.

    Connectors without an id, or with a place outside 0 to 1, are left out; a road with fewer than two has no edges.
    """
    usable = lambda c: c["connector_id"].isNotNull() & (c["at"] >= 0) & (c["at"] <= 1)
    stops = F.transform(F.filter("connectors", usable), lambda c: F.struct(c["at"].alias("at"), c["connector_id"].alias("connector")))
    pairs = successive(F.col("stops"), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    edges = (
        roads.select("id", "geometry", F.array_sort(F.array_distinct(stops)).alias("stops"), unconditional_denials(F.col("access_restrictions")).alias("denials"))
        .where(F.size("stops") > 1)
        .withColumn("shape", decode_wkb(F.col("geometry")))
        .select("id", "denials", line_length_m(F.col("shape")).alias("length"), F.posexplode(pairs).alias("n", "edge"))
    )
    start, end = F.col("edge.a.at"), F.col("edge.b.at")

    def denied(heading: str) -> Column:
        return F.exists(
            "denials",
            lambda d: F.coalesce(d["heading"] == heading, F.lit(True)) & (d["low"].isNull() | (F.least(d["high"], end) > F.greatest(d["low"], start))),
        )

    return edges.select(
        F.col("id").alias("segment_id"), (F.col("n") + 1).cast("int").alias("edge_no"),
        F.col("edge.a.connector").alias("from_connector"), F.col("edge.b.connector").alias("to_connector"),
        start.alias("start_at"), end.alias("end_at"), ((end - start) * F.col("length")).alias("length_m"),
        denied("forward").alias("forward_denied"), denied("backward").alias("backward_denied"),
    )


def road_parts(roads: DataFrame) -> DataFrame:
    """segment_id, part_id and n_roads for ``roads`` (id, connectors; one row per id) joined by shared connectors.

    Every road of a connector is linked with the connector's first road only, so that busy connectors give few links.
    """
    stops = roads.select("id", F.explode("connectors.connector_id").alias("connector")).where(F.col("connector").isNotNull()).distinct()
    first = stops.groupBy(F.col("connector").alias("at")).agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    parts = connected_components(stops.join(first, F.col("connector") == F.col("at")).select(F.col("id").alias("a"), "b"))
    sizes = parts.groupBy(F.col("component").alias("part")).agg(F.count("*").alias("n_roads"))
    sized = parts.join(sizes, F.col("component") == F.col("part")).select(F.col("id").alias("road"), "part", "n_roads")
    return roads.join(sized, F.col("id") == F.col("road"), "left").select(
        F.col("id").alias("segment_id"), F.coalesce("part", "id").alias("part_id"), F.coalesce("n_roads", F.lit(1)).alias("n_roads")
    )

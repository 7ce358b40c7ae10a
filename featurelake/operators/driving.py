"""Shortest drives through a road network to the nearest of many ends.

The network is cut into tiles of neighbouring edges.  A round works out the shortest drives within each tile whose border
got closer to an end in the round before, and passes what it found on to the tiles around it.  So the number of rounds
grows with the tiles that a drive crosses, not with its edges, and no task holds more than a tile.  Rounds keep only the distances of
junctions on borders; all others follow from these in one last pass.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.sources.stored import Stored, stored

EDGES_PER_TILE = 20_000
# Smaller gains, in metres, are rounding errors.
LEAST_GAIN = 1e-6


def _drives_in_tile(links: pd.DataFrame, known: pd.DataFrame, borders_only: bool) -> pd.DataFrame:
    """Junctions of one tile with their shortest drives by its links, from what is ``known``; or only those on its border that got closer."""
    into = defaultdict(list)
    for start, stop, length in zip(links.start, links.stop, links.length, strict=True):
        into[stop].append((start, length))
    best = {}
    for junction, distance, end in zip(known.junction, known.distance, known.end, strict=True):
        if distance < best.get(junction, (float("inf"),))[0]:
            best[junction] = (distance, end)
    before = {j: d for j, (d, _) in best.items()}
    queue = [(d, j) for j, d in before.items()]
    heapq.heapify(queue)
    while queue:
        distance, junction = heapq.heappop(queue)
        if distance > best[junction][0]:
            continue
        for start, length in into[junction]:
            if distance + length < best.get(start, (float("inf"),))[0] - LEAST_GAIN:
                best[start] = (distance + length, best[junction][1])
                heapq.heappush(queue, (distance + length, start))
    if borders_only:
        border = set(known.junction[known.border])
        best = {j: b for j, b in best.items() if j in border and b[0] < before.get(j, float("inf"))}
    tile = links.tile.iloc[0] if len(links) else 0
    return pd.DataFrame([(tile, j, d, e) for j, (d, e) in best.items()], columns=["tile", "junction", "distance", "end"])


def drive_distances(edges: DataFrame, ends: DataFrame, per_tile: int = EDGES_PER_TILE) -> DataFrame:
    """connector_id, distance_m and end of the shortest drive from every junction that ``edges`` name; NULLs where no end can be reached.

    ``edges`` has from_connector, to_connector, length_m, forward_denied, backward_denied and ``place``, a number that is close for
    neighbouring edges; those without a length cannot be driven.  ``ends`` has junction and end, the label of what is there.
    """
    n = edges.count()
    tiles = -(-n // per_tile)
    borders = edges.agg(F.percentile_approx("place", [i / tiles for i in range(1, tiles)], 10_000)).collect()[0][0] if tiles > 1 else []
    tile = F.size(F.filter(F.array(*map(F.lit, sorted(set(borders)))).cast("array<long>"), lambda b: b < F.coalesce("place", F.lit(0)))).alias("tile")
    drivable = edges.where("length_m IS NOT NULL")
    ways = [("from_connector", "to_connector", "forward_denied"), ("to_connector", "from_connector", "backward_denied")]
    one_way = [drivable.where(f"NOT {denied}").select(tile, F.col(a).alias("start"), F.col(b).alias("stop"), F.col("length_m").alias("length")) for a, b, denied in ways]
    links = stored(one_way[0].union(one_way[1]).groupBy("tile", "start", "stop").agg(F.min("length").alias("length")), "links")
    places = stored(links.select("tile", F.explode(F.array("start", "stop")).alias("junction")).distinct(), "junctions")
    at_ends = stored(ends.groupBy("junction").agg(F.lit(0.0).alias("distance"), F.min("end").alias("end")), "ends")
    inside = stored(places.join(at_ends, "junction").select("tile", "junction", "distance", "end", F.lit(False).alias("border")), "ends")
    shared = stored(places.join(places.groupBy("junction").count().where("count > 1"), "junction", "left_semi").select("tile", "junction"), "borders")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in inside.drop("border").schema)

    def drives(links: DataFrame, known: DataFrame, borders_only: bool) -> DataFrame:
        return links.groupBy("tile").cogroup(known.groupBy("tile")).applyInPandas(lambda a, b: _drives_in_tile(a, b, borders_only), fields)

    best = Stored(at_ends.join(shared, "junction", "left_semi"), "drives")
    active = Stored(inside.join(shared, "tile", "left_semi").select("tile").distinct(), "tiles")
    while not active.rows.isEmpty():
        known = inside.unionByName(shared.join(best.rows, "junction", "left").select("tile", "junction", "distance", "end", F.lit(True).alias("border")))
        found = Stored(drives(links.join(active.rows, "tile"), known.join(active.rows, "tile"), True), "drives-found")
        merged = best.rows.unionByName(found.rows.drop("tile")).groupBy("junction").agg(F.min(F.struct("distance", "end")).alias("best")).select("junction", "best.*")
        after = Stored(merged, "drives")
        active.drop()
        # The tile that found a shorter drive has used it already; the others at that junction have not.
        news = found.rows.select("junction", F.col("tile").alias("finder"))
        active = Stored(shared.join(news, "junction").where("tile != finder").select("tile").distinct(), "tiles")
        best.drop()
        found.drop()
        best = after
    known = inside.unionByName(shared.join(best.rows, "junction").select("tile", "junction", "distance", "end", F.lit(True).alias("border")))
    reached = drives(links, known, False).drop("tile").unionByName(at_ends).groupBy("junction").agg(F.min(F.struct("distance", "end")).alias("best"))
    named = edges.select(F.explode(F.array("from_connector", "to_connector")).alias("connector_id")).distinct()
    return named.join(reached.select(F.col("junction").alias("connector_id"), F.col("best.distance").alias("distance_m"), "best.end"), "connector_id", "left")

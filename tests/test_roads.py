"""Road edges and network parts against plain Python over the same rows."""

from __future__ import annotations

import heapq
import math
import random
import struct

import pandas as pd
import pytest

from featurelake.operators.driving import _drives_in_tile, drive_distances
from featurelake.operators.roads import road_edges
from featurelake.plans import roads
from featurelake.plans.common import current_release
from featurelake.sources.tables import read_features

ROAD = (
    "id string, geometry binary, connectors array<struct<connector_id: string, at: double>>, access_restrictions array<struct<access_type: string, "
    "when: struct<during: string, heading: string, using: array<string>, recognized: array<string>, mode: array<string>, "
    "vehicle: array<struct<dimension: string>>>, between: array<double>>>"
)


def current_roads(spark, folder):
    release = current_release(spark, folder)
    rows = read_features(spark, folder, "segment").where("subtype = 'road'").collect()
    return {r["id"]: r for r in rows if r["release"] == release}


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_parts_equal_a_walk_through_the_network(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = current_roads(spark, folder)
    at: dict[str, set[str]] = {}
    for r in rows.values():
        for c in r["connectors"] or []:
            if c and c["connector_id"] is not None:
                at.setdefault(c["connector_id"], set()).add(r["id"])
    near: dict[str, set[str]] = {i: set() for i in rows}
    for ids in at.values():
        for i in ids:
            near[i] |= ids
    expected = {}
    for i in sorted(rows):
        if i not in expected:
            part, open_ones = {i}, [i]
            while open_ones:
                new = near[open_ones.pop()] - part
                part |= new
                open_ones += new
            expected |= {j: (i, len(part)) for j in part}
    assert sorted(map(tuple, roads.connected_roads(spark, folder).collect())) == sorted((i, *p) for i, p in expected.items())


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_edges_run_between_the_stops_of_every_road(spark, request, name):
    folder = request.getfixturevalue(name)
    expected = []
    for r in current_roads(spark, folder).values():
        usable = [c for c in r["connectors"] or [] if c and None not in c and 0 <= c["at"] <= 1]
        stops = sorted({(c["at"], c["connector_id"]) for c in usable})
        expected += [(r["id"], n + 1, a[1], b[1], a[0], b[0]) for n, (a, b) in enumerate(zip(stops, stops[1:], strict=False))]
    edges = roads.road_graph(spark, folder)
    assert sorted(tuple(r)[:6] for r in edges.collect()) == sorted(expected)


def test_length_and_denied_directions(spark):
    line = struct.pack("<BII4d", 1, 2, 2, 0.0, 0.0, 1.0, 0.0)
    when = lambda heading=None, during=None, mode=None: (during, heading, None, [], mode, None)
    rules = [
        ("denied", when("forward"), [0.6, 0.2]), ("denied", when("backward", mode=["car"]), None), ("Denied", None, None),
        ("denied", when("backward", during=""), [0.5, 0.9]), (None, None, None), None,
    ]
    stops = [("a", 0.0), ("b", 0.5), ("c", 1.0), ("c", 1.0), ("d", 1.5), (None, 0.1), None]
    rows = [("r", line, stops, rules), ("s", b"\x01", stops[:2], [("denied", None, [0.5, 0.9])]), ("t", None, stops[:2], [("denied", None, [0.5])]), ("u", line, None, None)]
    got = {(r["segment_id"], r["edge_no"]): r for r in road_edges(spark.createDataFrame(rows, ROAD)).collect()}
    denied = {k: (r["forward_denied"], r["backward_denied"]) for k, r in got.items()}
    assert denied == {("r", 1): (True, False), ("r", 2): (True, True), ("s", 1): (False, False), ("t", 1): (True, True)}
    assert got["r", 1]["length_m"] == pytest.approx(6371008.8 * math.pi / 360)
    assert got["s", 1]["length_m"] is None and got["t", 1]["length_m"] is None


def plain_distances(edges, ends):
    """Shortest drives over the whole network at once."""
    into = {}
    for a, b, length, forward, backward in edges:
        if length is not None:
            into.setdefault(b, []).extend([(a, length)] * (not forward))
            into.setdefault(a, []).extend([(b, length)] * (not backward))
    best, queue = dict.fromkeys(ends, 0.0), [(0.0, e) for e in ends]
    while queue:
        far, at = heapq.heappop(queue)
        for start, length in into.get(at, []) if far == best[at] else []:
            if far + length < best.get(start, math.inf):
                best[start] = far + length
                heapq.heappush(queue, (far + length, start))
    return {c: best.get(c) for e in edges for c in e[:2]}


@pytest.mark.parametrize("per_tile", [7, 10_000])
def test_drives_across_tiles_equal_one_search(spark, per_tile):
    made = random.Random(per_tile)
    edges = []
    for i in range(14):
        for j in range(14):
            for k, m in ((i + 1, j), (i, j + 1)):
                if made.random() < 0.8:
                    edges.append((f"{i}-{j}", f"{k}-{m}", made.choice([None, 1.0, made.uniform(0, 9)]) if made.random() < 0.5 else 2.0, made.random() < 0.2, made.random() < 0.2, 14 * i + j))
    ends = [("0-0", "s1"), ("0-0", "s0"), ("9-9", "s2"), ("elsewhere", "s3")]
    table = spark.createDataFrame(edges + edges[:5], "from_connector string, to_connector string, length_m double, forward_denied boolean, backward_denied boolean, place long")
    got = drive_distances(table, spark.createDataFrame(ends, "junction string, end string"), per_tile).collect()
    expected = plain_distances([e[:5] for e in edges], {j for j, _ in ends})
    assert {r["connector_id"]: r["distance_m"] for r in got} == {c: d if d is None else pytest.approx(d, abs=1e-3) for c, d in expected.items()}
    assert {r["end"] for r in got} <= {"s0", "s2", None} and all((r["end"] is None) == (r["distance_m"] is None) for r in got)


def test_rounds_pass_on_only_what_got_closer_on_the_border():
    links = pd.DataFrame([(3, f"j{i + 1}", f"j{i}", 1.0) for i in range(9)], columns=["tile", "start", "stop", "length"])
    known = pd.DataFrame(
        [("j0", 0.0, "shop", False), ("j4", 9.0, "far", True), ("j6", None, None, True), ("j8", 2.0, "near", True)], columns=["junction", "distance", "end", "border"]
    )
    assert _drives_in_tile(links, known, True).values.tolist() == [[3, "j4", 4.0, "shop"], [3, "j6", 6.0, "shop"]]
    assert dict(_drives_in_tile(links, known, False)[["junction", "distance"]].values) == {**{f"j{i}": i for i in range(8)}, "j8": 2, "j9": 3}


def test_shops_by_road_equal_one_search(spark, odd):
    edges = [(r["segment_id"], r["from_connector"], r["to_connector"], r["length_m"], r["forward_denied"], r["backward_denied"]) for r in roads.road_graph(spark, odd).collect()]
    release = current_release(spark, odd)
    shops = {r["id"] for r in read_features(spark, odd, "place").where("categories.primary = 'coffee_shop'").collect() if r["release"] == release}
    at = {r["segment_id"] for r in roads.nearest_road_per_place(spark, odd).collect() if r["id"] in shops}
    expected = plain_distances([e[1:] for e in edges], {c for e in edges if e[0] in at for c in e[1:3]})
    got = {r["connector_id"]: r["distance_m"] for r in roads.nearest_shop_by_road(spark, odd).collect()}
    assert got == {c: d if d is None else pytest.approx(d, abs=1e-3) for c, d in expected.items()} and any(d for d in got.values())

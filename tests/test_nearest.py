"""Nearest roads against brute force over all roads."""

from __future__ import annotations

import math
import random
import struct

import pytest

from featurelake.functions.flat import parse_wkb
from featurelake.operators import nearest
from featurelake.plans import roads
from featurelake.plans.common import current_release

K = 6371008.8 * math.pi / 180


def members(wkb):
    try:
        return parse_wkb(bytes(wkb))[1] if wkb is not None else []
    except ValueError:
        return []


def distance(x0, y0, xs, ys):
    """Metres from (x0, y0) to the closest point of a line."""
    at = [(K * (x - x0) * math.cos(math.radians(y0)), K * (y - y0)) for x, y in zip(xs, ys, strict=True)]
    best = math.hypot(*at[0])
    for (ax, ay), (bx, by) in zip(at, at[1:], strict=False):
        dx, dy = bx - ax, by - ay
        t = min(1, max(0, -(ax * dx + ay * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        best = min(best, math.hypot(ax + t * dx, ay + t * dy))
    return best


def nearest_of(wkb, lines):
    spot = members(wkb)
    if not spot:
        return None, None
    x, y = float(spot[0][0][0][0]), float(spot[0][0][1][0])
    far = [(min(distance(x, y, *ring) for m in shape for ring in m), i) for i, shape in lines]
    least = min(far)[0]
    return min(i for d, i in far if d <= least + 0.001), 0.0 if least < 0.001 else pytest.approx(least, rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_nearest_roads_equal_brute_force(spark, request, name):
    folder = request.getfixturevalue(name)
    release = current_release(spark, folder)
    read = lambda t: [r for r in spark.read.parquet(f"{folder}/{t}_features.parquet").collect() if r["release"] == release]
    lines = [(r["id"], members(r["geometry"])) for r in read("segment") if r["subtype"] == "road"]
    lines = [(i, shape) for i, shape in lines if shape]
    got = {r["id"]: (r["segment_id"], r["distance_m"]) for r in roads.nearest_road_per_place(spark, folder).collect()}
    places = {r["id"]: r["geometry"] for r in sorted(read("place"), key=lambda r: bytes(r["geometry"] or b"\xff"), reverse=True)}
    assert got.keys() == places.keys()
    for i, wkb in places.items():
        assert got[i] == nearest_of(wkb, lines), i
    plan = roads.nearest_road_per_place(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ties_long_lines_and_lone_vertices(spark):
    made = random.Random(8)
    line = lambda *p: struct.pack(f"<BII{2 * len(p)}d", 1, 2, len(p), *[c for q in p for c in q])
    point = lambda x, y: struct.pack("<BIdd", 1, 1, x, y)
    lines = [("b", line((0, 0), (1, 1))), ("a", line((1, 1), (0, 0))), ("a", line((1, 1), (0, 0))), ("long", line((-170, -80), (170, 80))), ("dot", line((5, 50))), ("none", line()), ("bad", b"\x01")]
    lines += [(f"r{i}", line(*[(made.uniform(2, 3), made.uniform(2, 3)) for _ in range(3)])) for i in range(200)]
    points = [(str(i), point(made.uniform(-180, 180), made.uniform(-90, 90))) for i in range(60)]
    points += [("near", point(0.5, 0.5)), ("at", point(5, 50)), ("pole", point(3, 90)), ("null", None), ("again", point(5, 50))] + [(f"n{i}", point(made.uniform(1, 4), made.uniform(1, 4))) for i in range(40)]
    table = lambda rows: spark.createDataFrame(rows, "id string, geometry binary")
    usable = [(i, members(w)) for i, w in lines if members(w) and len(members(w)[0][0][0])]
    got = {r["id"]: (r["line_id"], r["distance_m"]) for r in nearest.nearest_lines(table(points), table(lines)).collect()}
    assert got == {i: nearest_of(w, usable) for i, w in points}
    assert {tuple(r)[1:] for r in nearest.nearest_lines(table(points), table(lines[-1:]).limit(0)).collect()} == {(None, None)}


def test_places_among_few_lines_need_no_search_from_above(spark, monkeypatch):
    made = random.Random(4)
    line = lambda x, y: struct.pack("<BII4d", 1, 2, 2, x, y, x + 0.01, y + 0.02)
    lines = [(f"town{i}", line(made.uniform(2, 2.4), made.uniform(2, 2.4))) for i in range(300)]
    lines += [(f"land{i}-{j}", line(1 + i / 5, 1 + j / 5)) for i in range(11) for j in range(11)]
    points = [(str(i), struct.pack("<BIdd", 1, 1, made.uniform(1, 3), made.uniform(1, 3))) for i in range(60)]
    table = lambda rows: spark.createDataFrame(rows, "id string, geometry binary")
    monkeypatch.setattr(nearest, "cells_from_above", lambda *_: pytest.fail("searched from above"))
    got = {r["id"]: (r["line_id"], r["distance_m"]) for r in nearest.nearest_lines(table(points), table(lines)).collect()}
    assert got == {i: nearest_of(w, [(n, members(g)) for n, g in lines]) for i, w in points}


def test_both_looks_into_the_cells_share_their_shuffles(spark, monkeypatch):
    made = random.Random(3)
    spot = lambda: made.uniform(0, 4)
    edges = [(x, y, x + 0.3, y + 0.1, int(x), int(y)) for x, y in ((spot(), spot()) for _ in range(200))]
    points = [(spot(), spot(), 1.0) for _ in range(100)] + [(50.0, 50.0, 1.0)]
    monkeypatch.setattr(nearest, "stored", lambda df, job: df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = nearest.distances_around(spark.createDataFrame(points, "x double, y double, narrowing double"), spark.createDataFrame(edges, "ax double, ay double, bx double, by double, cx long, cy long"), 1.0)
        assert len(found.collect()) == len(points)
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("ReusedExchange") >= 2  # the edges, and the distances within each point's own cell

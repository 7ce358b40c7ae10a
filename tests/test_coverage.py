"""Covered ground against sums over a fine lattice of rectangles, and against single polygons."""

from __future__ import annotations

import math
import random
import struct

import pytest
from featurelake.operators import coverage
from featurelake.operators.coverage import covered_ground

R = 6371008.8


def polygon(*rings):
    return struct.pack("<BII", 1, 3, len(rings)) + b"".join(struct.pack(f"<I{2 * len(r)}d", len(r), *[c for p in r for c in p]) for r in rings)


def several(*polygons):
    return struct.pack("<BII", 1, 6, len(polygons)) + b"".join(polygons)


def box(a, b, c, d):
    return [(a, b), (c, b), (c, d), (a, d)]


def size(ring):
    """Square metres of one ring on the map that keeps sizes."""
    at = [(R * math.radians(x), R * math.sin(math.radians(y))) for x, y in ring]
    return abs(sum(ax * by - bx * ay for (ax, ay), (bx, by) in zip(at, at[1:] + at[:1], strict=True))) / 2


def test_overlapping_rectangles_count_once(spark):
    made = random.Random(3)
    rectangle = lambda w: (x := 10 + made.random() / 50, y := 44 + made.random() / 50, x + made.random() * w, y + made.random() * w)
    own = {i: [rectangle(0.02) for _ in range(2)] for i in range(3)}
    built = [rectangle(0.004) for _ in range(120)]
    table = lambda rows, name: spark.createDataFrame(rows, f"{name} int, srid int, geometry binary")
    rows = [(i, 4326, several(*[polygon(box(*r)) for r in rs])) for i, rs in own.items()] + [(7, 4326, polygon()), (8, 4326, None)]
    covers = [(0, 4326, polygon(box(*r))) for r in built]
    got = {r[0]: tuple(r)[1:] for r in covered_ground(table(rows, "area_id"), table(covers + covers[:9] + [(0, 4326, None)], "id")).collect()}
    assert got.keys() == {0, 1, 2, 7} and got[7] == (0, 0)
    xs, ys = (sorted({r[k] for r in built + sum(own.values(), []) for k in axis}) for axis in ((0, 2), (1, 3)))
    within = lambda rs, x, y: any(a < x < c and b < y < d for a, b, c, d in rs)
    for i, rs in own.items():
        cells = [(size(box(a, b, c, d)), (a + c) / 2, (b + d) / 2) for a, c in zip(xs, xs[1:], strict=False) for b, d in zip(ys, ys[1:], strict=False) if within(rs, (a + c) / 2, (b + d) / 2)]
        assert got[i] == pytest.approx((sum(c[0] for c in cells), sum(n for n, x, y in cells if within(built, x, y))), rel=1e-6)


def test_slanting_polygons_and_holes(spark):
    area, hole = [(10, 44), (10.4, 44.1), (10.1, 44.5)], [(10.15, 44.15), (10.2, 44.15), (10.15, 44.25)]
    inside, in_hole = [(10.2, 44.2), (10.201, 44.2004), (10.2003, 44.201)], [(10.16, 44.16), (10.161, 44.16), (10.16, 44.161)]
    table = lambda *rings: spark.createDataFrame([(1, 4326, polygon(*r)) for r in rings], "area_id int, srid int, geometry binary")
    got = covered_ground(table([area, hole]), table([inside], [in_hole], [inside[1:] + inside[:1]])).collect()[0]
    assert tuple(got)[1:] == pytest.approx((size(area) - size(hole), size(inside)), rel=1e-6)
    around = covered_ground(table([inside]), table([area, hole])).collect()[0]
    assert around["built_m2"] == pytest.approx(around["area_m2"], rel=1e-6) == pytest.approx(size(inside), rel=1e-6)


def test_crowded_ground_is_compared_in_small_groups(spark):
    made = random.Random(5)
    rectangle = lambda: (x := 10 + made.random() / 2000, y := 44 + made.random() / 2000, x + made.random() / 3000, y + made.random() / 3000)
    built = [rectangle() for _ in range(150)]
    table = lambda rows: spark.createDataFrame([(i, 4326, polygon(box(*r))) for i, r in enumerate(rows)], "area_id int, srid int, geometry binary")
    cells = coverage._covered_cells(table(built).withColumnRenamed("area_id", "id")).collect()
    assert max(len(r["all"] or []) for r in cells) <= 30 and any(r["full"] for r in cells)
    xs, ys = (sorted({r[k] for r in built for k in axis}) for axis in ((0, 2), (1, 3)))
    steps = [(a, b, c, d) for a, c in zip(xs, xs[1:], strict=False) for b, d in zip(ys, ys[1:], strict=False)]
    flat = lambda a, b, c, d: R * math.radians(c - a) * R * (math.sin(math.radians(d)) - math.sin(math.radians(b)))
    expected = sum(flat(*s) for s in steps if any(r[0] <= s[0] and r[1] <= s[1] and r[2] >= s[2] and r[3] >= s[3] for r in built))
    got = covered_ground(table([(9.9, 43.9, 10.1, 44.1), (10, 44, 10.001, 44.001)]), table(built)).collect()
    assert [r["built_m2"] for r in got] == pytest.approx([expected] * 2, rel=1e-6)

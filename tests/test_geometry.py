"""WKB decoding, centroids, envelopes and area joins against hand-computed answers."""

from __future__ import annotations

import math
import random
import struct

import pyarrow as pa
import pytest

from featurelake.functions.flat import parse_wkb
from featurelake.functions.wkb import centroid_arrow, decode_wkb_arrow, wkb_type_arrow
from featurelake.operators import spatial as S
from featurelake.plans import areas


def wkb_point(x, y, big=False):
    e = ">" if big else "<"
    return struct.pack(e[0] == ">" and "B" or "B", 0 if big else 1) + struct.pack(e + "Idd", 1, x, y)


def wkb_line(pts, big=False):
    e = ">" if big else "<"
    return bytes([0 if big else 1]) + struct.pack(e + "II", 2, len(pts)) + b"".join(struct.pack(e + "dd", *p) for p in pts)


def wkb_polygon(rings, big=False, code=3):
    e = ">" if big else "<"
    out = bytes([0 if big else 1]) + struct.pack(e + "II", code, len(rings))
    for r in rings:
        out += struct.pack(e + "I", len(r)) + b"".join(struct.pack(e + "dd", *p) for p in r)
    return out


def wkb_multipolygon(polys):
    return bytes([1]) + struct.pack("<II", 6, len(polys)) + b"".join(wkb_polygon(p) for p in polys)


SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
HOLE = [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)]


def test_parse_both_byte_orders_and_z():
    assert parse_wkb(wkb_point(1.5, -2.0))[0] == "Point"
    t, members = parse_wkb(wkb_point(1.5, -2.0, big=True))
    assert t == "Point" and members[0][0][0][0] == 1.5 and members[0][0][1][0] == -2.0
    z = bytes([1]) + struct.pack("<Iddd", 1001, 3.0, 4.0, 9.0)
    t, members = parse_wkb(z)
    assert members[0][0][0][0] == 3.0 and members[0][0][1][0] == 4.0


@pytest.mark.parametrize(
    "bad",
    [b"", b"\x01", wkb_point(1, 2)[:-3], b"\x02" + wkb_point(1, 2)[1:], bytes([1]) + struct.pack("<II", 7, 0)],
)
def test_bad_wkb_is_rejected(bad):
    with pytest.raises(ValueError):
        parse_wkb(bad)


def centroid_of(*values):
    """Centroid of the first value, decoded together with the others."""
    return tuple(centroid_arrow(pa.array(values, pa.binary())).to_pylist()[0].values())


def test_polygon_centroid_with_hole_and_multipolygon():
    cx, cy = centroid_of(wkb_polygon([SQUARE, HOLE]))
    # Square area 16 centred (2, 2) minus hole area 1 centred (1.5, 1.5).
    assert cx == pytest.approx((16 * 2 - 1.5) / 15, rel=1e-12)
    assert cy == pytest.approx((16 * 2 - 1.5) / 15, rel=1e-12)
    cx, _ = centroid_of(wkb_multipolygon([[SQUARE], [[(10, 0), (12, 0), (12, 2), (10, 2), (10, 0)]]]))
    assert cx == pytest.approx((16 * 2 + 4 * 11) / 20, rel=1e-12)


def test_line_centroid_is_length_weighted():
    cx, cy = centroid_of(wkb_line([(0, 0), (2, 0), (2, 1)]))
    assert (cx, cy) == (pytest.approx((2 * 1 + 1 * 2) / 3), pytest.approx((2 * 0 + 1 * 0.5) / 3))
    assert centroid_of(wkb_line([(5, 5), (5, 5)])) == (5, 5)


def test_small_polygon_far_from_origin_keeps_precision():
    x0, y0, d = 9.6012345, 44.4012345, 1e-4
    ring = [(x0, y0), (x0 + d, y0), (x0 + d, y0 + d), (x0, y0 + d), (x0, y0)]
    cx, cy = centroid_of(wkb_polygon([ring]))
    assert cx == pytest.approx(x0 + d / 2, rel=1e-13)
    assert cy == pytest.approx(y0 + d / 2, rel=1e-13)


def test_decode_and_centroid_in_spark_keep_rows(spark):
    rows = [
        (1, wkb_polygon([SQUARE, HOLE])),
        (2, None),
        (3, wkb_point(1, 2)[:-1]),
        (4, wkb_polygon([SQUARE], big=True)),
    ]
    df = spark.createDataFrame(rows, "k int, geometry binary")
    out = {r["k"]: r for r in S.add_centroid(S.decode_geometry(df)).collect()}
    assert len(out) == 4
    assert out[2]["shape"] is None and out[3]["shape"] is None and out[3]["cx"] is None
    assert out[1]["shape"]["type"] == "Polygon" and len(out[1]["shape"]["parts"][0]) == 2
    assert out[4]["cx"] == pytest.approx(2.0)


def test_plain_points_decode_like_all_others():
    values = [wkb_point(1, 2), None, wkb_line([(0, 0), (1, 1)]), wkb_point(3, 4, big=True), wkb_point(5, 6)[:-1], b"\x01\x02" + wkb_point(0, 0)[2:], wkb_point(7, 8), wkb_point(math.nan, math.nan)]
    array = pa.array([b"before", *values, b"after"], pa.binary()).slice(1, len(values))
    assert decode_wkb_arrow(array).to_pylist() == [decode_wkb_arrow(pa.array([v], pa.binary())).to_pylist()[0] for v in values]
    points = [(s["type"], s["parts"]) for s in decode_wkb_arrow(pa.array([values[0], values[6]], pa.binary())).to_pylist()]
    assert points == [("Point", [[[{"x": 1.0, "y": 2.0}]]]), ("Point", [[[{"x": 7.0, "y": 8.0}]]])]
    assert wkb_type_arrow(array).to_pylist() == ["Point", None, "LineString", "Point", None, "LineString", "Point", "Point"]


def test_whole_batches_decode_like_single_values():
    made = random.Random(3)
    ring = lambda n: [(made.uniform(-9, 9), made.uniform(-9, 9)) for _ in range(n)]
    values = [wkb_polygon([]), wkb_line([]), wkb_polygon([[], SQUARE]), wkb_multipolygon([]), wkb_polygon([SQUARE]) + b"rest", None, b""]
    for _ in range(300):
        big = made.random() < 0.2
        value = made.choice([
            wkb_line(ring(made.randrange(6)), big), wkb_polygon([ring(made.randrange(5)) for _ in range(made.randrange(4))], big),
            wkb_multipolygon([[ring(4)], [ring(3), ring(3)]]), wkb_point(*ring(1)[0], big),
        ])
        values.append(value[: made.randrange(len(value))] if made.random() < 0.1 else value)
    made.shuffle(values)
    for array, wanted in ((decode_wkb_arrow(pa.array(values, pa.binary())), None), (centroid_arrow(pa.array(values, pa.binary())), centroid_arrow)):
        for value, got in zip(values, array.to_pylist(), strict=True):
            if wanted:
                alone = wanted(pa.array([value], pa.binary())).to_pylist()[0]
                assert got == alone or all(got[k] == pytest.approx(alone[k], rel=1e-12) for k in "xy")
            elif (shape := _shape(value)) is None:
                assert got is None
            else:
                assert got["parts"] == [[[{"x": x, "y": y} for x, y in zip(*r, strict=True)] for r in m] for m in shape]


def test_geometry_quality_labels(spark):
    rows = [(wkb_point(0, 0),), (None,), (b"\x01\x02",), (wkb_line([(0, 0), (1, 1)]),)]
    df = spark.createDataFrame(rows, "geometry binary")
    got = {r["geometry_type"]: r["rows"] for r in S.geometry_quality(df, "t").collect()}
    assert got == {"Point": 1, "null": 1, "invalid": 1, "LineString": 1}


def _areas(spark):
    # Square with a hole, a triangle and an area without geometry.
    tri = [(10, 0), (14, 0), (10, 4), (10, 0)]
    rows = [
        (1, "holed", 4326, wkb_polygon([SQUARE, HOLE])),
        (2, "triangle", 4326, wkb_polygon([tri])),
        (3, "", 4326, None),
    ]
    return spark.createDataFrame(rows, "area_id bigint, label string, srid int, geometry binary")


def test_point_semi_and_anti_join_partition_the_input(spark):
    pts = [
        ("in", wkb_point(3, 3)),
        ("hole", wkb_point(1.5, 1.5)),
        ("hole_edge", wkb_point(1, 1.5)),
        ("outer_edge", wkb_point(4, 2)),
        ("tri_edge", wkb_point(12, 2)),
        ("tri_out", wkb_point(13, 3)),
        ("null", None),
        ("in", wkb_point(3, 3)),
    ]
    df = spark.createDataFrame(pts, "name string, geometry binary")
    pieces = S.area_pieces(_areas(spark))
    semi = sorted(r["name"] for r in S.semi_join_areas(df, pieces, how="left_semi").collect())
    anti = sorted(r["name"] for r in S.semi_join_areas(df, pieces, how="left_anti").collect())
    assert semi == ["hole_edge", "in", "in", "outer_edge", "tri_edge"]
    assert anti == ["hole", "null", "tri_out"]


def test_line_pairs_counted_once_per_area(spark):
    lines = [
        ("crossing", wkb_line([(-1, 3), (5, 3)])),
        ("inside_hole", wkb_line([(1.2, 1.2), (1.8, 1.8)])),
        ("touching", wkb_line([(4, 5), (4, 4)])),
        ("both", wkb_line([(3, 0.5), (11, 0.5)])),
        ("away", wkb_line([(30, 30), (31, 31)])),
    ]
    df = spark.createDataFrame(lines + lines[:1], "name string, geometry binary")
    pieces = S.area_pieces(_areas(spark))
    pairs = sorted((r["name"], r["area_id"]) for r in S.shapes_in_areas(df, pieces).collect())
    assert pairs == [("both", 1), ("both", 2), ("crossing", 1), ("crossing", 1), ("touching", 1)]
    around = [("hole", wkb_polygon([[(1.1, 1.1), (1.9, 1.1), (1.9, 1.9)]])), ("all", wkb_polygon([[(-9, -9), (30, -9), (30, 30), (-9, 30)]])), ("in", wkb_polygon([[(3, 3), (3.5, 3), (3, 3.5)]]))]
    pairs = S.shapes_in_areas(spark.createDataFrame(around, "name string, geometry binary"), pieces, polygons=True)
    assert sorted((r["name"], r["area_id"]) for r in pairs.collect()) == [("all", 1), ("all", 2), ("in", 1)]


def test_mercator_areas_are_unprojected(spark):
    r = 6378137.0
    x = math.radians(10.0) * r
    y = r * math.log(math.tan(math.pi / 4 + math.radians(45.0) / 2))
    rows = [(1, "m", 3857, wkb_polygon([[(0, 0), (x, 0), (x, y), (0, 0)]]))]
    env = S.area_envelopes(spark.createDataFrame(rows, "area_id bigint, label string, srid int, geometry binary"))
    got = env.collect()[0]
    assert got["xmax"] == pytest.approx(10.0, rel=1e-12)
    assert got["ymax"] == pytest.approx(45.0, rel=1e-12)


def test_unknown_srid_fails(spark):
    rows = [(1, "x", 2154, wkb_polygon([SQUARE]))]
    df = spark.createDataFrame(rows, "area_id bigint, label string, srid int, geometry binary")
    with pytest.raises(Exception, match="unsupported spatial reference system"):
        S.area_extent(df).collect()


def test_window_validation():
    with pytest.raises(ValueError, match="four"):
        S.validate_window((-119.911, 48.3852, -119.8784))
    with pytest.raises(ValueError, match="numbers"):
        S.validate_window((-119.911, 48.3852, "foo", 48.4028))
    with pytest.raises(ValueError, match="xmin < xmax"):
        S.validate_window((-119.8784, 48.3852, -119.911, 48.4028))
    with pytest.raises(ValueError, match="longitude"):
        S.validate_window((-190.0, 0.0, -139.9, 0.1))
    assert S.validate_window((-140.0, 0.0, -139.9, 0.1)) == (-140.0, 0.0, -139.9, 0.1)


def test_bbox_filter_is_strict_and_pushed_down(spark, sf001):
    from featurelake.sources.tables import read_features

    df = S.bbox_filter(read_features(spark, sf001, "place"), (9.55, 44.35, 9.70, 44.47)).select("id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "bbox.xmin" in plan
    # Edges exactly representable as float: touching the window edge fails.
    edge = spark.createDataFrame(
        [((9.75, 9.875, 44.375, 44.4375),), ((9.625, 9.6875, 44.375, 44.4375),), (None,), ((9.0, 9.5, 44.375, 44.4375),)],
        "bbox struct<xmin:float,xmax:float,ymin:float,ymax:float>",
    )
    assert S.bbox_filter(edge, (9.5, 44.25, 9.75, 44.5)).count() == 1
    # A float edge just below the double window edge is inside.
    near = spark.createDataFrame([((9.70, 9.80, 44.40, 44.41),)], "bbox struct<xmin:float,xmax:float,ymin:float,ymax:float>")
    assert S.bbox_filter(near, (9.55, 44.35, 9.70, 44.47)).count() == 1


def test_tiny_areas_and_long_lines(spark):
    tiny = [(i, 4326, wkb_polygon([[(i, i), (i + 1e-5, i), (i + 1e-5, i + 1e-5), (i, i)]])) for i in range(20)]
    empty = (99, 4326, wkb_polygon([]))
    areas = spark.createDataFrame([*tiny, empty], "area_id int, srid int, geometry binary")
    pieces = S.area_pieces(areas)
    assert pieces.count() <= 20 * 9 + 1
    lines = spark.createDataFrame([("long", wkb_line([(-5, -5), (30, 30)])), ("short", wkb_line([(3, 3), (3.00001, 3)]))], "name string, geometry binary")
    pairs = S.shapes_in_areas(lines, pieces)
    assert sorted((r["name"], r["area_id"]) for r in pairs.collect()) == [("long", i) for i in range(20)] + [("short", 3)]
    counts = {r["area_id"]: r["n"] for r in S.area_counts(areas, pairs, "n").collect()}
    assert counts == {i: 2 if i == 3 else 1 for i in range(20)} | {99: 0}


def test_pieces_of_many_edges_equal_whole_outlines(spark):
    made = random.Random(12)
    star = lambda x, y, r, n: [(x + r * made.uniform(0.3, 1) * math.cos(a), y + r * made.uniform(0.3, 1) * math.sin(a)) for a in (2 * math.pi * i / n for i in range(n))]
    shapes = {i: [[star(x, y, 2, n), star(x, y, 0.5, 9)], [star(x + 1, y, 1.5, 40)]] for i, (x, y, n) in enumerate([(0, 0, 700), (1, 1, 40), (-3, 2, 3)])}
    shapes[9] = [[[(0, 0), (1, 0), (1, 1), (0, 1)], [(0.25, 0.25), (0.25, 0.75), (0.75, 0.75), (0.75, 0.25)]]]
    pieces = S.area_pieces(spark.createDataFrame([(i, 4326, wkb_multipolygon(s)) for i, s in shapes.items()], "area_id int, srid int, geometry binary")).cache()
    assert pieces.where("inner").count() > 10 and pieces.where("area_id = 0").selectExpr("max(size(get(members, 0).edges))").collect()[0][0] < 100
    spots = [(made.uniform(-6, 4), made.uniform(-3, 5)) for _ in range(3000)] + [(made.randrange(-8, 8) / 8, made.randrange(-8, 8) / 8) for _ in range(300)]
    points = spark.createDataFrame([(i, wkb_point(*p)) for i, p in enumerate(spots)], "spot int, geometry binary")
    got = sorted((r["spot"], r["area_id"]) for r in S.points_in_areas(points, pieces).collect())
    rings = {i: [[tuple(zip(*r, strict=True)) for r in m] for m in s] for i, s in shapes.items()}
    assert got == [(i, a) for i, p in enumerate(spots) for a, members in sorted(rings.items()) if any(_inside(*p, m) for m in members)]
    lines = [[made.choice(spots) for _ in range(2)] for _ in range(60)] + [[(x, y), (x + made.uniform(-0.1, 0.1), y + 0.05)] for x, y in made.sample(spots, 100)]
    met = S.shapes_in_areas(spark.createDataFrame([(i, wkb_line(p)) for i, p in enumerate(lines)], "line int, geometry binary"), pieces)

    def crosses(a, b, c, d):
        side = lambda p, q, r: (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
        return side(a, b, c) * side(a, b, d) <= 0 and side(c, d, a) * side(c, d, b) <= 0

    def meets(line, members):
        return any(_inside(*line[0], [tuple(zip(*r, strict=True)) for r in m]) or any(crosses(*line, r[i - 1], r[i]) for r in m for i in range(len(r))) for m in members)

    assert sorted((r["line"], r["area_id"]) for r in met.collect()) == [(i, a) for i, p in enumerate(lines) for a, s in sorted(shapes.items()) if meets(p, s)]


def _inside(x, y, rings):
    """Even-odd test of a point against all rings of one polygon, boundary included."""
    odd = False
    for xs, ys in rings:
        for i in range(len(xs)):
            ax, ay, bx, by = xs[i - 1], ys[i - 1], xs[i], ys[i]
            if (bx - ax) * (y - ay) == (by - ay) * (x - ax) and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return True
            if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
                odd = not odd
    return odd


def _shape(buf):
    try:
        return parse_wkb(bytes(buf))[1] if buf is not None else None
    except ValueError:
        return None


def _place_points(spark, folder, releases):
    rows = spark.read.parquet(f"{folder}/place_features.parquet").select("id", "version", "release", "geometry").collect()
    shapes = [(r["id"], r["version"], r["release"], _shape(r["geometry"])) for r in rows if r["release"] in releases]
    return [(i, v, rel, (m[0][0][0][0], m[0][0][1][0]) if m else None) for i, v, rel, m in shapes]


def _area_shapes(spark, folder):
    """Members of each area in degrees."""
    out = {}
    for r in spark.read.parquet(f"{folder}/study_areas.parquet").collect():
        members = _shape(r["geometry"])
        if members is not None:
            if r["srid"] == 3857:
                lat = [[[math.degrees(2 * math.atan(math.exp(y / 6378137.0)) - math.pi / 2) for y in ys] for _, ys in m] for m in members]
                members = [[([math.degrees(x / 6378137.0) for x in ring[0]], lat[i][j]) for j, ring in enumerate(m)] for i, m in enumerate(members)]
            out[r["area_id"]] = members
    return out

"""Place histories, packages of areas, matching by name and stored windows against plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from featurelake.operators import history as H
from featurelake.operators.matching import cells_around, match_by_name
from featurelake.plans import areas, extracts
from featurelake.sources.sinks import read_stored_window, write_features
from featurelake.sources.tables import read_features


def _by_id(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["id"]].append(r)
    return out


def test_extended_history_equals_one_built_anew(spark):
    made = random.Random(4)
    releases = ["a", "b", "c", "d", "e"]
    rows = [(f"p{i}", r, made.randrange(2), f"{r}{i}") for i in range(60) for r in releases if r != "c" and made.random() < 0.7]
    features = spark.createDataFrame(rows + rows[:9], "id string, release string, version int, name string")
    key = lambda df: sorted(map(repr, df.select("id", "version", "name", "valid_from", "valid_to").collect()))
    grown = H.feature_history(features, releases[:1])
    for n in range(1, len(releases)):
        grown = H.extend_history(grown, features.where(F.col("release") == releases[n]), releases[n])
        assert key(grown) == key(H.feature_history(features, releases[: n + 1]))
    assert sorted(r["id"] for r in H.as_of(grown, "b").collect()) == sorted(r[0] for r in rows if r[1] == "b")
    assert H.as_of(grown, "c").count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_matches_equal_brute_force(spark):
    made = random.Random(9)
    spot = lambda: made.choice([(180 - made.random() / 1000, 10.0), (-180 + made.random() / 1000, 10.0), (made.uniform(-180, 180), 89.9999), (9 + made.random() / 500, 44 + made.random() / 500)])
    name = lambda: made.choice(["", " "]) + "".join(made.choice("abAB") for _ in range(made.randrange(1, 8))) + made.choice(["", "\t"])
    places = [(f"p{i}", name(), *spot()) for i in range(300)]
    records = [(i, name(), *spot()) for i in range(150)]
    records += [(150, *records[0][1:]), (151, None, 9.0, 44.0)]
    got = match_by_name(spark.createDataFrame(records, "record int, name string, x double, y double"), spark.createDataFrame(places, "id string, name string, x double, y double"))

    def far(ax, ay, bx, by):
        a, b, half = math.radians(ay), math.radians(by), math.radians(bx - ax) / 2
        return 2 * 6371008.8 * math.asin(math.sqrt(math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(half) ** 2))

    expected = {}
    for i, text, x, y in records:
        plain = (text or "").strip().lower()
        near = [(_edits(plain, n.strip().lower()), far(x, y, px, py), p) for p, n, px, py in places if far(x, y, px, py) <= 50]
        best = min((n for n in near if 3 * n[0] <= len(plain)), default=(None, None, None))
        expected[i] = (best[2], best[0])
    assert {r["record"]: (r["place_id"], r["edits"]) for r in got.collect()} == expected
    assert sum(p is not None for p, _ in expected.values()) > 20


def test_records_look_into_few_cells_and_miss_no_place(spark):
    made = random.Random(6)
    records, places = [], []
    for i in range(2000):
        x, y = made.uniform(-180, 180), made.choice([math.degrees(math.asin(made.uniform(-1, 1))), 0.0, 90.0, -89.9999])
        # A place about as far off as a match can be, in any direction.
        way, off = made.uniform(0, 2 * math.pi), math.degrees(49.99 / 6371008.8)
        north = min(90.0, max(-90.0, y + off * math.sin(way)))
        east = x + off * math.cos(way) / max(math.cos(math.radians(y)), 1e-9) if abs(y) < 89 else x
        records.append((i, f"name {i}", x, y))
        places.append((str(i), f"name {i}", east, north))
    records = spark.createDataFrame(records, "record int, name string, x double, y double")
    got = match_by_name(records, spark.createDataFrame(places, "id string, name string, x double, y double"))
    assert all(r["place_id"] == str(r["record"]) for r in got.collect())
    assert cells_around(records, 50).count() < 5 * 2000
    odd = spark.createDataFrame([(0, "a", float("nan"), 1.0), (1, "a", None, 1.0)], records.schema)
    assert [r["place_id"] for r in match_by_name(odd, odd.withColumn("id", odd.name)).collect()] == [None, None]


def test_stored_windows_open_only_files_that_overlap(spark, sf001, tmp_path):
    places = read_features(spark, sf001, "place").where("bbox IS NOT NULL")
    window = (10.2, 44.7, 10.45, 44.95)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_features(places, f"{tmp_path}/places")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = read_stored_window(spark, f"{tmp_path}/places", window)
    expected = extracts.window_filter(places, window)
    assert sorted(r["id"] for r in stored.collect()) == sorted(r["id"] for r in expected.select("id").collect())
    assert 0 < len(stored.inputFiles()) < len(spark.read.parquet(f"{tmp_path}/places").inputFiles())
    assert read_stored_window(spark, f"{tmp_path}/places", (-1.0, -89.5, -0.9, -89.4)).count() == 0

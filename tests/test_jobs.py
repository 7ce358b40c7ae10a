"""Stored outputs: flat features, empty extracts, layer splits, resumable extracts and streams."""

from __future__ import annotations

import json
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from featurelake.plans import attribute_reports, extracts, taxonomy_reports
from featurelake.plans.common import current_release
from featurelake.sources import catalog
from featurelake.sources.buckets import BucketedTable
from featurelake.sources.sinks import read_published, split_by_value, write_features, write_published, write_version
from featurelake.sources.tables import read_features
from featurelake.streaming import jobs as J


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-featurelake-")


def test_empty_extract_writes_full_schema(spark, sf001):
    df = read_features(spark, sf001, "segment").where(F.lit(False)).drop("release")
    out = f"{scratch()}/empty"
    stored = write_features(df, out)
    assert stored.count() == 0
    assert stored.columns == df.columns
    assert stored.schema["geometry"].metadata["crs"] == "EPSG:4326"


def test_extract_features_rejects_bad_arguments(spark, sf001):
    with pytest.raises(ValueError, match="valid types"):
        extracts.extract_features(spark, sf001, "not_a_type")
    with pytest.raises(ValueError):
        extracts.extract_features(spark, sf001, "segment", (-119.8784, 48.3852, -119.911, 48.4028))


def test_split_by_value_keeps_odd_values_apart(spark):
    df = spark.createDataFrame([("a", 1), ("", 2), (None, 3), ("o'k/x", 4), ("o'k/x", 5)], "class string, k int")
    out = f"{scratch()}/layers"
    report = {(r["layer"], r["class"]): r["row_count"] for r in split_by_value(df, "class", out).collect()}
    assert report == {("class_a", "a"): 1, ("class_", ""): 1, ("class_None", None): 1, ("class_o'k/x", "o'k/x"): 2}
    stored = spark.read.parquet(out)
    assert "class" in stored.columns and stored.count() == 5


def test_published_writes_are_all_or_nothing(spark):
    df = spark.range(5)
    target = f"{scratch()}/published"
    assert write_published(df, target)
    assert not write_published(df, target)
    assert read_published(spark, target).count() == 5
    # A version without its marker, as a stopped job leaves it, is not read and not taken as finished.
    spark.range(7).write.parquet(f"{target}/999999999999-stopped")
    assert read_published(spark, target).count() == 5
    write_version(read_published(spark, target).union(spark.range(1)), target)
    assert read_published(spark, target).count() == 6
    stopped = f"{scratch()}/stopped"
    spark.range(7).write.parquet(f"{stopped}/000000000000-stopped")
    assert write_published(df, stopped) and read_published(spark, stopped).count() == 5


def test_extract_all_types_resumes_without_duplicates(spark, sf001):
    out = f"{scratch()}/all"
    first = {r["type"]: r["rows_written"] for r in extracts.extract_all_types(spark, sf001, output=out).collect()}
    again = {r["type"]: r["rows_written"] for r in extracts.extract_all_types(spark, sf001, output=out).collect()}
    assert first == again and set(first) == {"place", "segment", "building"}


def _split_source(spark, folder: str, table: str, dest: str, column: str):
    """Copy a table into several files so that a stream sees several arrivals."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    df.repartition(4, column).write.parquet(dest)
    return df.schema


def test_stream_restart_neither_loses_nor_repeats(spark, sf001):
    base = scratch()
    src = f"{base}/src"
    schema = _split_source(spark, sf001, "segment_features", src, "id")
    out, ck = f"{base}/out", f"{base}/ck"
    rows = J.stream_files(spark, src, schema, max_files=1)
    J.run_access_key_maps(spark, rows, out, ck, trigger={"once": True})
    partial = spark.read.parquet(out).count()
    rows = J.stream_files(spark, src, schema, max_files=1)
    J.run_access_key_maps(spark, rows, out, ck)
    expected = spark.read.parquet(src).where("access_restrictions is not null").count()
    assert 0 < partial <= expected
    assert spark.read.parquet(out).count() == expected


def test_stream_upsert_restart_is_exact(spark, sf001):
    base = scratch()
    src = f"{base}/src"
    schema = _split_source(spark, sf001, "place_exports", src, "object_id")
    out, ck = f"{base}/out", f"{base}/ck"
    J.run_export_enrichment(spark, J.stream_files(spark, src, schema, max_files=1), out, ck, trigger={"once": True})
    J.run_export_enrichment(spark, J.stream_files(spark, src, schema, max_files=1), out, ck)
    table = BucketedTable(spark, out).read()
    first = BucketedTable(spark, out).manifest()
    assert sorted(r[0] for r in table.select("object_id").collect()) == sorted(r[0] for r in spark.read.parquet(src).select("object_id").collect())
    # A later and an earlier edit of one row, made up for the test: the table keeps the later one.
    row = spark.read.parquet(src).orderBy("object_id").limit(1)
    for days, name in ((1, "later"), (-1, "earlier")):
        edit = row.withColumn("edit_time", F.col("edit_time") + F.expr(f"INTERVAL {days} DAYS")).withColumn("names", F.lit(json.dumps({"primary": name})))
        edit.write.mode("append").parquet(src)
    J.run_export_enrichment(spark, J.stream_files(spark, src, schema, max_files=1), out, ck)
    changed = {b for b, folder in BucketedTable(spark, out).manifest()["folders"].items() if first["folders"].get(b) != folder}
    assert len(changed) == 1 < len(first["folders"])
    after = BucketedTable(spark, out).read()
    assert after.count() == table.count() and after.orderBy("object_id").first()["primary_name"] == "later"


def _canon(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "asDict"):
        return _canon(tuple(v))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def test_duplicate_rows_match_brute_force(spark, odd):
    from collections import defaultdict

    from featurelake.plans import quality

    got = {(r.table_name, r.release, r.id): (r.n_rows, r.n_distinct) for r in quality.duplicate_feature_rows(spark, odd).collect()}
    expected = {}
    for t in ["place_features", "segment_features", "building_features"]:
        groups = defaultdict(list)
        for r in spark.read.parquet(f"{odd}/{t}.parquet").collect():
            groups[(r["release"], r["id"])].append(_canon(r))
        for (rel, i), rows in groups.items():
            if len(rows) > 1:
                expected[(t, rel, i)] = (len(rows), len(set(rows)))
    assert got == expected


def test_a_table_of_part_files_streams_whole(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/release_files.parquet").repartition(3).write.parquet(f"{tmp_path}/release_files.parquet")
    one, parts = J.stream_complete_releases(spark, sf001), J.stream_complete_releases(spark, str(tmp_path))
    assert one.count() > 0
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, parts.collect()))


def test_a_newer_release_is_read_within_the_session(spark, tmp_path):
    def publish(release):
        rows = [(f"s3://c/release/{release}/theme=t{i}/type=x{i}/a.parquet", 1) for i in range(5)]
        listing = spark.createDataFrame(rows, "path string, size_bytes long").selectExpr("*", "timestamp'2026-01-01' AS modified")
        listing.write.mode("append").parquet(f"{tmp_path}/release_files.parquet")

    publish("2026-01-01.0")
    assert current_release(spark, str(tmp_path)) == "2026-01-01.0"
    publish("2026-02-01.0")
    assert current_release(spark, str(tmp_path)) == "2026-02-01.0"


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), buckets=4)
    add = lambda stored, new: new if stored is None else stored.union(new)
    table.merge(spark.range(20), ["id"], add)
    table.merge(spark.range(0), ["id"], add)

    class Stopped(BucketedTable):
        def _write_manifest(self, manifest, version):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        Stopped(spark, str(tmp_path)).merge(spark.range(20, 30), ["id"], add)
    assert sorted(r.id for r in table.read().collect()) == list(range(20))
    for start in (20, 30, 40):
        table.merge(spark.range(start, start + 10), ["id"], add)
    assert sorted(r.id for r in BucketedTable(spark, str(tmp_path)).read().collect()) == list(range(50)) and table.manifest()["buckets"] == 4


def test_refreshed_exports_follow_the_current_release(spark, odd, tmp_path):
    stored = {r["object_id"]: r for r in spark.read.parquet(f"{odd}/place_exports.parquet").collect()}
    release = current_release(spark, odd)
    places = {r["id"]: r for r in spark.read.parquet(f"{odd}/place_features.parquet").where(F.col("release") == release).collect()}
    rows = extracts.refresh_place_exports(spark, odd).collect()
    kept = {r["object_id"]: r for r in rows if r["object_id"] in stored}
    assert set(kept) == {k for k, r in stored.items() if r["id"] in places}
    assert all(r["edit_time"] == stored[k]["edit_time"] and r["id"] == stored[k]["id"] for k, r in kept.items())
    new = [r for r in rows if r["object_id"] not in stored]
    assert sorted(r["id"] for r in new) == sorted(set(places) - {r["id"] for r in stored.values()})
    assert sorted(r["object_id"] for r in new) == list(range(max(stored) + 1, max(stored) + 1 + len(new)))
    for r in rows:
        place = places[r["id"]]
        assert (r["confidence"], r["geometry"]) == (place["confidence"], place["geometry"])
        assert json.loads(r["categories"]) == (place["categories"] and place["categories"].asDict())
        assert json.loads(r["websites"]) == place["websites"]


def test_merged_features_keep_every_row(spark, odd):
    release = current_release(spark, odd)
    merged = extracts.merge_features(spark, odd)
    counts = {r["type"]: r["count"] for r in merged.groupBy("type").count().collect()}
    assert counts == {t: read_features(spark, odd, t).where(F.col("release") == release).count() for t in ("place", "segment", "building")}
    assert merged.where("type = 'place' AND height IS NOT NULL").isEmpty()


def test_enriched_places_carry_the_attributes_of_their_own_queries(spark, odd):
    release = current_release(spark, odd)
    enriched = extracts.enrich_place_attributes(spark, odd)
    for query in (attribute_reports.primary_name, attribute_reports.website, attribute_reports.alternate_category, taxonomy_reports.taxonomy_join):
        expected = query(spark, odd)
        expected = expected.where(F.col("release") == release).drop("release") if "release" in expected.columns else expected
        got = enriched.select(*expected.columns)
        assert got.exceptAll(expected).isEmpty() and got.count() == read_features(spark, odd, "place").where(F.col("release") == release).count()


def test_undecodable_geometries_are_counted(spark, odd):
    seen = Observation("failures")
    rows = extracts.decode_geometry(spark, odd, seen).collect()
    nulls = read_features(spark, odd, "building").where("geometry IS NULL").count()
    assert seen.get == {"undecodable": sum(r["shape"] is None for r in rows) - nulls, "null_geometry": nulls}


def test_a_release_tree_is_read_by_type_and_release(spark, tmp_path):
    def store(release, theme, name, rows, geometry="geometry", declared="geometry"):
        folder = tmp_path / "release" / release / f"theme={theme}" / f"type={name}"
        folder.mkdir(parents=True)
        table = pa.table({"id": [f"{release}/{r}" for r in rows], "version": [0] * len(rows), geometry: [b"x"] * len(rows)})
        geo = {"geo": json.dumps({"primary_column": declared})} if declared else {}
        pq.write_table(table.replace_schema_metadata(geo), folder / "part-0.parquet")

    for i in range(5):
        store("2026-01-01.0", f"t{i}", "connector" if i == 0 else f"x{i}", ["a", "b"], "outline", "outline")
    store("2026-02-01.0", "t0", "connector", ["c"])
    store("2026-02-01.0", "t1", "undeclared", ["c"], declared=None)
    store("2026-02-01.0", "t2", "mistaken", ["c"], declared="shape")
    root = f"file:{tmp_path}"

    def ids(**choice):
        return sorted(r["id"] for r in catalog.read_release(spark, root, ["connector"], **choice)["connector"].select("id", "geometry").collect())

    assert ids() == ["2026-01-01.0/a", "2026-01-01.0/b"]  # the newest release is incomplete
    assert ids(release="2026-02-01.0") == ["2026-02-01.0/c"]
    assert catalog.release_features(spark, root).count() == 10
    with pytest.raises(ValueError, match="valid types are: connector, x1"):
        catalog.read_release(spark, root, ["road"])
    with pytest.raises(ValueError, match="declares no geometry"):
        catalog.read_release(spark, root, ["undeclared"], "2026-02-01.0")
    with pytest.raises(ValueError, match="no such column"):
        catalog.read_release(spark, root, ["mistaken"], "2026-02-01.0")

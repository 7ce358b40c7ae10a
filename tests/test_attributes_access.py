"""Attribute enrichers and access keys against plain-Python versions of their rules."""

from __future__ import annotations

import json

import pytest

from featurelake.plans import access_reports, attribute_reports, taxonomy_reports
from featurelake.operators import access as AC
from featurelake.operators import attributes
from featurelake.sources.tables import read_features, read_table


def py_strip(v: str) -> str:
    return v.strip()


def missing(v) -> bool:
    return v is None or py_strip(v) in ("", "None") or py_strip(v).lower() == "null"


def alt_join(v):
    if v is None:
        return None
    joined = ", ".join(x for x in v if x is not None) if isinstance(v, list) else v
    return None if joined in ("", "None", "none") else joined


def website(ws):
    if not ws:
        return None
    w = ws[0]
    if w is None or not (1 <= len(w) <= 255) or w.strip().lower() == "none":
        return None
    return w


# Rules made up for the test, as JSON text, with the keys that they must give.
RULE_KEYS = [
    ('[{"access_type": "denied"}]', ["access_denied"]),
    ('[{"access_type": "denied", "when": {"mode": ["motor vehicle", "bus"]}}]', ["access_denied_when_mode_bus", "access_denied_when_mode_motor_vehicle"]),
    ('[{"access_type": "allowed", "when": {"during": "Mo-Fr 07:00"}}]', ["access_allowed_when_during_mofr_0700"]),
    ('[{"access_type": "denied", "when": {}}]', []),
    ('{"access_type": "denied", "when": {"heading": "forward"}}', ["access_denied_when_heading_forward"]),
    ("[]", []),
    ("null", []),
    ("{'access_type': 'denied'}", []),
    ('[{"access_type": "den', []),
    ('[{"access_type": "denied"}] trailing', []),
    ('[{"access_type": "denied", "access_type": "allowed"}]', ["access_allowed"]),
    ('[{"limit": [1e7, 10.50, 15.0, 3, true, null]}]', ["limit_10000000_0", "limit_10_5", "limit_15_0", "limit_3", "limit_true"]),
    ('[{"limit": {"a": {"b": {"c": {"d": 1}}}}}]', ["limit_a_b_c_d_1"]),
]


def test_attribute_text_must_be_strict_json(spark):
    # Texts made up for the test.
    texts = [('{"primary": "x"} trailing',), ('{"primary": "x", "primary": "y"}',), ('{"primary": "z"}',), ("{'primary': 'x'}",), (None,)]
    names = attributes.add_primary_name(spark.createDataFrame(texts, "names string")).collect()
    assert [r["primary_name"] for r in names] == [None, "y", "z", None, None]


def test_access_keys_of_each_rule_shape(spark):
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(RULE_KEYS)], "i int, r string")
    got = {row["i"]: list(row["access_keys"]) for row in AC.add_access_keys(table, "r").collect()}
    assert got == {i: keys for i, (_, keys) in enumerate(RULE_KEYS)}


def test_flags_have_no_limit_and_keep_the_rules(spark):
    rules = [{"access_type": f"t{i:04d}"} for i in range(2001)] + [{"access_type": "restrictions"}]
    table = spark.createDataFrame([(rules,)], "access_restrictions array<struct<access_type: string>>")
    flagged = AC.add_access_flags(table)
    assert len(flagged.columns) == 2003
    assert "access_restrictions" in flagged.columns and "access_restrictions_flag" in flagged.columns


def test_native_and_text_rules_agree(spark):
    # Rules made up for the test: a vehicle limit with a NULL unit, an untyped rule and a non-object item.
    rules = [
        {"access_type": "denied", "when": {"heading": "backward", "mode": None, "vehicle": None}},
        {"access_type": "denied", "when": {"heading": None, "mode": ["bicycle"],
                                           "vehicle": [{"dimension": "height", "comparison": "greater_than",
                                                        "value": 15.0, "unit": None}]}},
        {"access_type": "", "when": {"heading": None, "mode": ["foot", None], "vehicle": None}},
        {"access_type": "Denied", "when": {"heading": None, "mode": None, "vehicle": None}},
    ]
    schema = (
        "r array<struct<access_type:string, when:struct<heading:string, mode:array<string>, "
        "vehicle:array<struct<dimension:string, comparison:string, value:double, unit:string>>>>>"
    )
    native = spark.createDataFrame([(rules,)], schema)
    text = spark.createDataFrame([(json.dumps(rules),), (json.dumps(rules[0]),), ("{'access_type': 'x'}",), ("null",)], "r string")
    n = AC.add_access_keys(native, "r").collect()[0]["access_keys"]
    t = [row["access_keys"] for row in AC.add_access_keys(text, "r").collect()]
    assert list(n) == t[0] == [
        "access_denied_when_heading_backward",
        "access_denied_when_mode_bicycle",
        "access_denied_when_vehicle_dimension_height_comparison_greater_than_value_15_0_unit_none",
        "access_type_",
        "when_mode_foot",
    ]
    assert list(t[1]) == ["access_denied_when_heading_backward"]
    assert list(t[2]) == [] and list(t[3]) == []


def test_access_flags_are_zero_or_one_and_cover_vocabulary(spark, sf001):
    df = read_features(spark, sf001, "segment")
    vocab = [r["access_key"] for r in AC.access_vocabulary(df).collect()]
    flagged = AC.add_access_flags(df)
    assert [c for c in flagged.columns if c in vocab] == sorted(vocab)
    row_keys = AC.add_access_keys(df).select("access_keys").collect()
    flags = flagged.select(*vocab).collect()
    for keys, f in zip(row_keys, flags):
        assert {k for k in vocab if f[k] == 1} == set(keys["access_keys"])
        assert all(f[k] in (0, 1) for k in vocab)


def test_access_key_maps_keep_list_rows_only(spark, sf001):
    df = read_features(spark, sf001, "segment")
    maps = AC.access_key_maps(df).collect()
    assert len(maps) == df.where("access_restrictions is not null").count()
    assert all(set(m["access_map"].values()) <= {1} for m in maps)


def test_approx_vocabulary_within_five_percent(spark, sf001):
    exact = access_reports.access_vocabulary(spark, sf001).count()
    approx = access_reports.approx_access_vocabulary_size(spark, sf001).collect()[0]["approx_keys"]
    assert abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_place_attributes_from_text(spark, folder_name):
    import os

    folder = f"{os.environ['TEST_DATA_DIR']}/{folder_name}"
    got = {r["object_id"]: r for r in attribute_reports.place_attributes_from_text(spark, folder).collect()}
    for src in read_table(spark, folder, "place_exports").collect():

        def parse(t):
            if missing(t):
                return None
            try:
                return json.loads(t)
            except ValueError:
                return None

        names, cats, webs = parse(src["names"]), parse(src["categories"]), parse(src["websites"])
        r = got[src["object_id"]]
        assert r["primary_name"] == (names.get("primary") if isinstance(names, dict) else None)
        prim = cats.get("primary") if isinstance(cats, dict) else None
        assert r["primary_category"] == (None if prim in (None, "None", "none", "") else prim)
        alt = cats.get("alternate") if isinstance(cats, dict) else None
        assert r["alternate_category"] == alt_join(alt)
        assert r["website"] == (website(webs) if isinstance(webs, list) else None)


def test_taxonomy_levels_first_line_wins_and_widths(spark, odd):
    levels = taxonomy_reports.taxonomy_levels(spark, odd)
    codes = [r["category_code"] for r in levels.collect()]
    assert len(codes) == len(set(codes))
    widths = {r["column_name"]: r["max_length"] for r in taxonomy_reports.taxonomy_widths(spark, odd).collect()}
    assert set(widths) == {"category_code", *[f"category_{i:02d}" for i in range(1, 7)]}
    quarantine = taxonomy_reports.taxonomy_quarantine(spark, odd).collect()
    assert all(";" not in r["line"] for r in quarantine)

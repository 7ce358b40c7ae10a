"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEATURE_AND_CATALOG_TABLES = [
    "place_features", "segment_features", "building_features", "release_files",
    "category_file_lines", "study_areas", "place_exports", "segment_exports",
]


def normalise(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return normalise(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return normalise(tuple(v), digits)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_key)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in FEATURE_AND_CATALOG_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(normalise(v) for v in r) for r in cur.fetchall()), key=_key)
    return cols, rows


def assert_same(df, folder: str, sql: str):
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )

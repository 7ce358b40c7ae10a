"""Reading nested attributes that were stored as JSON text.

Stored tables keep nested values as text.  Text that is not strict JSON
(single quotes, cut-off text, anything after the value) yields nothing, and of
a repeated field the last value counts.  Spark's own parsers differ on the last
two points, so each text is first rewritten as plain JSON in Arrow batches; its
fields are then read from a VARIANT inside the JVM.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def parse_strict(text: str | None):
    """The value of a JSON text; None when it is NULL or not strict JSON."""
    try:
        return None if text is None else json.loads(text, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None


def valid_text(text: str) -> str:
    """Text with lone surrogates, which JSON escapes can hold, replaced."""
    return text.encode("utf-8", "replace").decode()


def _plain_json(texts: pa.Array) -> pa.Array:
    values = (parse_strict(t) for t in texts.to_pylist())
    return pa.array([None if v is None else json.dumps(v) for v in values], pa.string())


def parse_text(text: Column) -> Column:
    """VARIANT of a JSON text value, or NULL when missing or unparseable."""
    return F.try_parse_json(F.arrow_udf(_plain_json, "string")(text))


def variant_kind(v: Column) -> Column:
    """JSON kind of a variant: OBJECT, ARRAY, VOID (JSON null), STRING, BIGINT, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def get_text(v: Column, path: str) -> Column:
    """String value at a JSON path of a variant; NULL when absent, null or not convertible."""
    return F.try_variant_get(v, path, "string")


def get_text_list(v: Column, path: str) -> Column:
    """List of strings at a JSON path, or NULL when the value there is not a list."""
    return F.try_variant_get(v, path, "array<string>")

"""Access-rule keys: flatten nested access restrictions into flat key names.

A segment carries a list of access rules.  Each rule becomes a set of keys:

* a *typed* rule (``access_type`` non-NULL and non-empty) with no ``when``
  gives ``access_<type>``; with a ``when`` object every non-NULL field ``k``
  gives ``access_<type>_when_<k>_<value>`` (one key per non-NULL item for
  lists).  ``between`` is ignored, and a ``when`` holding only NULLs gives no
  key at all;
* an *untyped* rule flattens every non-NULL field: ``<k>_<value>`` for
  scalars, ``<k>_<item>`` for lists and ``<k>_<subkey>_<value or item>`` for
  objects.

Object items (vehicle limits) are rendered as ``<field>_<value>`` pairs in
field order with NULL as ``None``; numbers use Python's shortest float form.
Every key is then slugged (see :func:`featurelake.functions.text.slug`).

Two builders produce the same keys: one walks a native ``array<struct>``
column by its schema with Spark expressions alone, the other first parses
JSON text in Arrow batches.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from featurelake.functions.jsontext import parse_strict, valid_text
from featurelake.functions.text import python_float_text, slug

def _empty() -> Column:
    return F.array().cast("array<string>")


# --------------------------------------------------------------------------
# Native nested input
# --------------------------------------------------------------------------


def _render_native(c: Column, dtype: T.DataType) -> Column:
    """Text of a value as the key builder prints it; NULL stays NULL."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return python_float_text(c.cast("double"))
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if isinstance(dtype, T.StructType):
        pairs = [
            F.concat(F.lit(f.name + "_"), F.coalesce(_render_native(c[f.name], f.dataType), F.lit("None")))
            for f in dtype.fields
        ]
        return F.when(c.isNotNull(), F.concat_ws("_", *pairs) if pairs else F.lit(""))
    if isinstance(dtype, T.ArrayType):
        et = dtype.elementType
        return F.when(
            c.isNotNull(),
            F.array_join(F.transform(c, lambda e: F.coalesce(_render_native(e, et), F.lit("None"))), "_"),
        )
    if isinstance(dtype, T.MapType):
        vt = dtype.valueType
        return F.when(
            c.isNotNull(),
            F.array_join(
                F.transform(
                    F.map_entries(c),
                    lambda e: F.concat(e["key"].cast("string"), F.lit("_"),
                                       F.coalesce(_render_native(e["value"], vt), F.lit("None"))),
                ),
                "_",
            ),
        )
    return c.cast("string")


def _value_keys_native(prefix: Column, c: Column, dtype: T.DataType) -> Column:
    """Keys ``<prefix><value>`` for one field: one per non-NULL item of a list."""
    if isinstance(dtype, T.ArrayType):
        et = dtype.elementType
        items = F.filter(F.coalesce(c, F.array().cast(dtype)), lambda e: e.isNotNull())
        return F.transform(items, lambda e: F.concat(prefix, _render_native(e, et)))
    return F.when(c.isNotNull(), F.array(F.concat(prefix, _render_native(c, dtype)))).otherwise(_empty())


def _object_keys_native(prefix: str | Column, c: Column, dtype: T.StructType) -> Column:
    """Keys ``<prefix><field>_<value>`` for every non-NULL field of a struct, in field order."""
    pre = F.lit(prefix) if isinstance(prefix, str) else prefix
    parts = [
        _value_keys_native(F.concat(pre, F.lit(f.name + "_")), c[f.name], f.dataType) for f in dtype.fields
    ]
    if not parts:
        return _empty()
    return F.when(c.isNotNull(), F.concat(*parts)).otherwise(_empty())


def _rule_keys_native(r: Column, rule_type: T.StructType) -> Column:
    names = {f.name: f for f in rule_type.fields}
    atype = r["access_type"].cast("string") if "access_type" in names else F.lit(None).cast("string")
    typed = atype.isNotNull() & (atype != "")
    if "when" in names and isinstance(names["when"].dataType, T.StructType):
        when = r["when"]
        typed_keys = F.when(when.isNull(), F.array(F.concat(F.lit("access_"), atype))).otherwise(
            _object_keys_native(F.concat(F.lit("access_"), atype, F.lit("_when_")), when, names["when"].dataType)
        )
    elif "when" in names:
        # A non-object 'when' counts as absent.
        typed_keys = F.array(F.concat(F.lit("access_"), atype))
    else:
        typed_keys = F.array(F.concat(F.lit("access_"), atype))
    untyped_parts = []
    for f in rule_type.fields:
        if isinstance(f.dataType, T.StructType):
            untyped_parts.append(_object_keys_native(f.name + "_", r[f.name], f.dataType))
        else:
            untyped_parts.append(_value_keys_native(F.lit(f.name + "_"), r[f.name], f.dataType))
    untyped_keys = F.concat(*untyped_parts) if untyped_parts else _empty()
    return F.when(r.isNull(), _empty()).when(typed, typed_keys).otherwise(untyped_keys)


def access_keys_native(c: Column, dtype: T.DataType) -> Column:
    """Sorted distinct slugged keys of a native ``array<struct>`` rule column; [] for NULL."""
    if not isinstance(dtype, T.ArrayType) or not isinstance(dtype.elementType, T.StructType):
        raise TypeError(f"access rules must be array<struct<...>>, got {dtype.simpleString()}")
    rule_type = dtype.elementType
    raw = F.flatten(F.transform(F.coalesce(c, F.array().cast(dtype)), lambda r: _rule_keys_native(r, rule_type)))
    return F.array_sort(F.array_distinct(F.transform(raw, slug)))


# --------------------------------------------------------------------------
# JSON text input
# --------------------------------------------------------------------------
#
# Each text is parsed once, in Arrow batches, into the fields of its rules with
# their values as text.  The keys are then put together by Spark expressions.

_FIELD = pa.struct([("parent", pa.string()), ("path", pa.string()), ("values", pa.list_(pa.string()))])
_RULE = pa.struct([("type", pa.string()), ("has_when", pa.bool_()), ("fields", pa.list_(_FIELD))])
_RULES = pa.struct([("is_list", pa.bool_()), ("rules", pa.list_(_RULE))])


def value_text(v) -> str:
    """Text of a JSON value of any depth: objects as field_value pairs, lists item by item."""
    if isinstance(v, dict):
        return "_".join(f"{name}_{value_text(x)}" for name, x in v.items())
    if isinstance(v, list):
        return "_".join(value_text(x) for x in v)
    return str(v)


def _field(parent: str, path: str, v) -> dict:
    items = [x for x in (v if isinstance(v, list) else [v]) if x is not None]
    return {"parent": parent, "path": valid_text(path), "values": [valid_text(value_text(x)) for x in items]}


def _rule(rule: dict) -> dict:
    nested = [_field(k, f"{k}_{sub}", x) for k, v in rule.items() if isinstance(v, dict) for sub, x in v.items()]
    flat = [_field("", k, v) for k, v in rule.items() if not isinstance(v, dict)]
    kind = rule.get("access_type")
    return {
        "type": None if kind is None else valid_text(value_text(kind)),
        "has_when": isinstance(rule.get("when"), dict),
        "fields": nested + flat,
    }


def _rules_arrow(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts.to_pylist():
        value = parse_strict(text)
        rules = value if isinstance(value, list) else [value]
        out.append({"is_list": isinstance(value, list), "rules": [_rule(r) for r in rules if isinstance(r, dict)]})
    return pa.array(out, _RULES)


def parse_rule_text(text: Column) -> Column:
    """``is_list`` and the rules of JSON rule text.

    A JSON list is the rule list; one JSON object is a one-rule list.  NULL,
    ``null``, unparseable or single-quoted text gives no rules.  ``is_list`` is
    true only when the text is a JSON list (an empty one included).
    """
    # Nondeterministic only so that Catalyst keeps one call instead of copying it into every use.
    return F.arrow_udf(_rules_arrow, from_arrow_type(_RULES)).asNondeterministic()(text)


def access_keys_parsed(rules: Column) -> Column:
    """Sorted distinct slugged keys of parsed rules (see :func:`parse_rule_text`)."""

    def keys_of(fields: Column, prefix: Column) -> Column:
        return F.flatten(F.transform(fields, lambda f: F.transform(f["values"], lambda v: F.concat(prefix, f["path"], F.lit("_"), v))))

    def keys(r: Column) -> Column:
        prefix = F.concat(F.lit("access_"), r["type"])
        conditions = F.filter(r["fields"], lambda f: f["parent"] == "when")
        typed = F.when(r["has_when"], keys_of(conditions, F.concat(prefix, F.lit("_")))).otherwise(F.array(prefix))
        return F.when(r["type"] != "", typed).otherwise(keys_of(r["fields"], F.lit("")))

    return F.array_sort(F.array_distinct(F.transform(F.flatten(F.transform(rules, keys)), slug)))

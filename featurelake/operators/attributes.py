"""Per-row attribute enrichers: name, trail flag, categories and website.

Each enricher adds (or replaces) one column and keeps every row, so chains of
enrichers collapse into a single projection over the scan.  Inputs may be
native nested columns or the JSON text of a stored table; the form is chosen
from the schema at plan time.  Replacing rather than appending makes every
enricher idempotent: running it twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.functions.jsontext import get_text, get_text_list, parse_text, variant_kind
from featurelake.functions.text import TRAIL_CLASSES, placeholder_to_null, strip

MAX_TEXT_LENGTH = 255


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.StringType)


# ---------------------------------------------------------------- expressions


def primary_name_expr(df: DataFrame, names: str = "names") -> Column:
    """``names.primary`` exactly as stored; NULL when names or primary is NULL.

    For JSON text a missing or unparseable source gives NULL.
    """
    if _is_text(df, names):
        return get_text(parse_text(F.col(names)), "$.primary")
    return F.col(names)["primary"]


def trail_expr(class_col: Column) -> Column:
    """1 (smallint) for the trail classes, compared exactly; otherwise NULL, never 0."""
    return F.when(class_col.isin(*TRAIL_CLASSES), F.lit(1)).cast("smallint")


def primary_category_expr(df: DataFrame, categories: str = "categories") -> Column:
    """``categories.primary`` with the placeholders 'None', 'none' and '' turned into NULL."""
    if _is_text(df, categories):
        v = get_text(parse_text(F.col(categories)), "$.primary")
    else:
        v = F.col(categories)["primary"]
    return placeholder_to_null(v)


def join_alternates(items: Column) -> Column:
    """Non-NULL items joined with ', ' in order; NULL for NULL input."""
    return F.array_join(items, ", ")


def alternate_category_expr(df: DataFrame, categories: str = "categories") -> Column:
    """Alternate codes joined by ', ', then 'None', 'none' and '' become NULL.

    Joining comes first, so ``[]`` and ``['none']`` give NULL while
    ``['none', 'a']`` gives ``'none, a'``.  A text value (stored tables only)
    passes through the same placeholder rule.
    """
    if _is_text(df, categories):
        v = parse_text(F.col(categories))
        alt = F.try_variant_get(v, "$.alternate", "variant")
        kind = variant_kind(alt)
        joined = (
            F.when(kind == "ARRAY", join_alternates(get_text_list(v, "$.alternate")))
            .when(kind.isin("VOID", "OBJECT"), F.lit(None).cast("string"))
            .otherwise(get_text(v, "$.alternate"))
        )
    else:
        alt_type = df.schema[categories].dataType["alternate"].dataType
        alt = F.col(categories)["alternate"]
        joined = join_alternates(alt) if isinstance(alt_type, T.ArrayType) else alt.cast("string")
    return placeholder_to_null(joined)


def website_expr(df: DataFrame, websites: str = "websites") -> Column:
    """First URL when usable: non-NULL, 1..255 characters, not 'none' after lowercasing and stripping.

    Only element 0 is ever looked at; it is returned untrimmed, and a URL that
    is too long is dropped rather than cut.
    """
    if _is_text(df, websites):
        # '$[0]' yields NULL unless the parsed value is a list.
        first = get_text(parse_text(F.col(websites)), "$[0]")
    else:
        first = F.get(F.col(websites), 0)
    ok = first.isNotNull() & F.length(first).between(1, MAX_TEXT_LENGTH) & (F.lower(strip(first)) != "none")
    return F.when(ok, first)


# ------------------------------------------------------------------ operators


def add_primary_name(df: DataFrame, names: str = "names") -> DataFrame:
    """Add ``primary_name`` from the nested names attribute."""
    return df.withColumn("primary_name", primary_name_expr(df, names))


def add_trail_flag(df: DataFrame, class_column: str = "class") -> DataFrame:
    """Add ``trail``: 1 for classes track, path, footway, trail and cycleway, else NULL."""
    return df.withColumn("trail", trail_expr(F.col(class_column)))


def add_primary_category(df: DataFrame, categories: str = "categories") -> DataFrame:
    """Add ``primary_category`` with placeholder codes turned into NULL."""
    return df.withColumn("primary_category", primary_category_expr(df, categories))


def add_alternate_category(df: DataFrame, categories: str = "categories") -> DataFrame:
    """Add ``alternate_category``: the alternate codes joined into one text."""
    return df.withColumn("alternate_category", alternate_category_expr(df, categories))


def add_website(df: DataFrame, websites: str = "websites") -> DataFrame:
    """Add ``website``: the first listed URL when it is usable."""
    return df.withColumn("website", website_expr(df, websites))


def usable_name_expr(df: DataFrame, names: str = "names") -> Column:
    """True when the primary name is present and not blank after stripping."""
    n = primary_name_expr(df, names)
    return n.isNotNull() & (strip(n) != "")


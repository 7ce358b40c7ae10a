"""Text expressions: stripping, missing-text guards, placeholders and slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a strip: Unicode white space plus the information
# separators U+001C..U+001F, which Python's str.strip also removes.
_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"^{_SPACE}+|{_SPACE}+$"

# Values that stand for "no category" in category codes.
CATEGORY_PLACEHOLDERS = ["None", "none", ""]

# Classes of segments that are trails.
TRAIL_CLASSES = ["track", "path", "footway", "trail", "cycleway"]


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def is_missing_text(c: Column) -> Column:
    """True when a text source is NULL, empty, 'None' or 'null' (any case) after stripping."""
    s = strip(c)
    return c.isNull() | (s == "") | (s == "None") | (F.lower(s) == "null")


def placeholder_to_null(c: Column) -> Column:
    """NULL for the exact placeholders 'None', 'none' and ''; other values unchanged."""
    return F.when(~c.isin(*CATEGORY_PLACEHOLDERS), c)


def slug(c: Column) -> Column:
    """Column-safe key: lowercase, '.' and ' ' to '_', then keep only letters, digits and '_'."""
    return F.regexp_replace(F.translate(F.lower(c), ". ", "__"), r"[^\p{L}\p{N}_]", "")


def python_float_text(c: Column) -> Column:
    """Render a double the way Python's repr does (shortest form, '.0' kept).

    Spark prints doubles like Java (``1.0E7``, ``1.0E-4``); Python prints
    ``10000000.0`` and ``0.0001`` and switches to ``1e+16`` / ``1e-05``.  Keys
    built from numbers must match the Python form, so the scientific cases are
    rewritten here.  Values in [1e-3, 1e7) print the same in both.
    """
    s = c.cast("string")
    pat = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, pat, 1)
    raw = F.concat(F.regexp_extract(s, pat, 2), F.regexp_extract(s, pat, 3))
    digits = F.regexp_replace(raw, "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(s, pat, 4).cast("int")
    n = F.length(digits)
    head = digits.substr(F.lit(1), exp + 1)
    tail = digits.substr(exp + 2, F.lit(1 << 20))
    plain_big = F.when(n <= exp + 1, F.concat(sign, F.rpad(digits, exp + 1, "0"), F.lit(".0"))).otherwise(
        F.concat(sign, head, F.lit("."), tail)
    )
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    mant = F.when(n == 1, digits).otherwise(F.concat(digits.substr(1, 1), F.lit("."), digits.substr(F.lit(2), F.lit(1 << 20))))
    exp_txt = F.concat(F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(exp).cast("string"), 2, "0"))
    sci = F.concat(sign, mant, F.lit("e"), exp_txt)
    is_sci = s.rlike(pat)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(~is_sci, s)
        .when((exp >= 16) | (exp < -4), sci)
        .when(exp >= 0, plain_big)
        .otherwise(plain_small)
    )

"""Cleaning rules for raw text cells, as Spark column expressions.

Raw tables arrive as text, the way a CSV reader sees them.  These helpers
decide when a cell is missing, trim it, and convert numbers, all without
leaving the JVM, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values read as missing: the default NA tokens of the pandas CSV reader,
# compared exactly (untrimmed, case as listed).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "-nan", "-NaN",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# White space of any kind, as Python's str.strip() sees it.
WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# A finite decimal number, optionally signed, with an optional exponent.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER = r"^[+-]?[0-9]+$"

# A date of the shape YYYY-MM-DD, without a calendar check.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """The cell, or NULL when it is NULL or one of the missing tokens."""
    c = col(c)
    return F.when(c.isNull() | c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


# The same white space as characters, for the set-based trim (no regex per cell).
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.btrim(col(c), F.lit(WS_CHARS))


def clean_text(c: Column | str) -> Column:
    """Trimmed text, NULL when missing; an all-blank cell becomes empty text."""
    return strip_ws(present(c))


def to_integer_text(t: Column) -> Column:
    """Integer value of already-trimmed text, truncated toward zero, else NULL."""
    return (
        F.when(t.rlike(INTEGER), t.try_cast("bigint"))
        .when(t.rlike(NUMBER), t.try_cast("decimal(38,18)").try_cast("bigint"))
    )


def to_integer(c: Column | str) -> Column:
    """Convert a raw cell to bigint: trim, read a finite decimal number, truncate."""
    return to_integer_text(strip_ws(present(col(c).cast("string"))))


def to_decimal_text(t: Column, precision: int = 18, scale: int = 6) -> Column:
    """Decimal value of already-trimmed text, NULL if it does not read as a finite number."""
    return F.when(t.rlike(NUMBER), t.try_cast(f"decimal({precision},{scale})"))


def to_decimal(c: Column | str, precision: int = 18, scale: int = 6) -> Column:
    """Convert a raw cell to a decimal number, NULL if it does not read."""
    return to_decimal_text(strip_ws(present(col(c).cast("string"))), precision, scale)


def slug(c: Column | str) -> Column:
    """Node-key fragment: trimmed text with each char outside [A-Za-z0-9_] as '_'."""
    return F.regexp_replace(strip_ws(col(c)), "[^A-Za-z0-9_]", "_")


def standard_date(c: Column | str) -> Column:
    """Strip leading '+', keep ten characters, accept only the YYYY-MM-DD shape."""
    t = F.substring(F.regexp_replace(col(c), r"^\++", ""), 1, 10)
    return F.when(t.rlike(DATE_SHAPE), t)


def standard_id(c: Column | str) -> Column:
    """Repair an external id: numbers become integer text, other text is trimmed.

    '9678.0' -> '9678', '12.9' -> '12', ' abc ' -> 'abc'; empty becomes NULL.
    """
    t = strip_ws(col(c))
    n = to_integer_text(t)
    out = F.coalesce(n.cast("string"), t)
    return F.when(out != "", out)


def leading_int(c: Column | str, n: int = 4) -> Column:
    """The first ``n`` characters read as an integer (white space allowed), else NULL."""
    t = strip_ws(F.substring(col(c), 1, n))
    return F.when(t.rlike(INTEGER), t.try_cast("bigint"))


def empty_to_null(c: Column | str) -> Column:
    c = col(c)
    return F.when(c != "", c)

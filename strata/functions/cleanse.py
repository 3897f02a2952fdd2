"""Column expressions that cleanse and conform raw values.

All of them are built from ``pyspark.sql.functions`` so they run inside whole-stage
codegen; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnLike) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(col(c))


def normalised_code(c: ColumnLike) -> Column:
    """Upper-cased, space-trimmed form used to match short codes."""
    return F.upper(F.trim(col(c)))


def decode(c: ColumnLike, mapping: Mapping[str, str], default: str | None = "N/A",
           normalise: bool = True) -> Column:
    """Map codes to labels with a CASE chain; unknown values and NULL give ``default``.

    With ``normalise`` the value is trimmed and upper-cased before matching.
    """
    key = normalised_code(c) if normalise else col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(key == F.lit(code), F.lit(label)) if expr is None else expr.when(
            key == F.lit(code), F.lit(label))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def decode_prefix(c: ColumnLike, mapping: Mapping[str, str], default: str = "N/A") -> Column:
    """Map values by a case-insensitive leading prefix, without trimming.

    A value starting with a space therefore matches no prefix.
    """
    value = col(c)
    expr = None
    for prefix, label in mapping.items():
        test = F.lower(F.substring(value, 1, len(prefix))) == F.lit(prefix.lower())
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(default))


def strip_prefix(c: ColumnLike, prefix: str) -> Column:
    """Remove ``prefix`` (matched in any letter case) from the start of the value."""
    value = col(c)
    starts = F.lower(F.substring(value, 1, len(prefix))) == F.lit(prefix.lower())
    return F.when(starts, F.substr(value, F.lit(len(prefix) + 1))).otherwise(value)


def remove_all(c: ColumnLike, text: str) -> Column:
    """Remove every occurrence of a literal substring (not a pattern)."""
    return F.replace(col(c), F.lit(text), F.lit(""))


def canonical_country(c: ColumnLike) -> Column:
    """Normalise country codes and names; blanks become ``N/A``.

    Matching is on the space-trimmed value and case-sensitive; values that match no
    rule are returned as they were, untrimmed.
    """
    value = col(c)
    t = F.trim(value)
    return (
        F.when(t == F.lit("DE"), F.lit("Germany"))
        .when(t.isin("US", "USA", "United States"), F.lit("United States Of America"))
        .when(value.isNull() | (t == F.lit("")), F.lit("N/A"))
        .otherwise(value)
    )


def parse_int_date(c: ColumnLike, strict: bool = False, fmt: str = "yyyyMMdd") -> Column:
    """Read an integer such as 20130228 as a date.

    0, NULL and values whose decimal text is not eight characters give NULL. An
    eight-character value that is no real calendar date gives NULL, or, with
    ``strict``, raises an error so that the whole load fails.
    """
    value = col(c)
    text = value.cast("string")
    if fmt == "yyyyMMdd":
        # The decimal text of an integer has eight characters exactly in these two
        # ranges (the negative one counts the sign); no string is built per row.
        eight = (((value >= 10000000) & (value <= 99999999))
                 | ((value >= -9999999) & (value <= -1000000)))
        parsed = _yyyymmdd(value)
    else:
        eight = F.length(text) == 8
        parsed = F.try_to_date(text, fmt)
    blank = value.isNull() | (value == 0) | ~eight
    if strict:
        parsed = F.when(parsed.isNull(), F.raise_error(
            F.concat(F.lit("impossible date: "), text)).cast("date")).otherwise(parsed)
    return F.when(blank, F.lit(None).cast("date")).otherwise(parsed)


def _yyyymmdd(value: Column) -> Column:
    """The date an integer yyyymmdd stands for, NULL if it is no real date.

    Digit arithmetic and calendar functions instead of a text pattern parser: the same
    result for every eight-digit value, at a fraction of the cost per row."""
    y = F.floor(value / 10000).cast("int")
    m = (F.floor(value / 100) % 100).cast("int")
    d = (value % 100).cast("int")
    first = F.make_date(y, m, F.lit(1))
    plausible = (value >= 10000000) & (value <= 99999999) & (m >= 1) & (m <= 12)
    in_month = (d >= 1) & (d <= F.dayofmonth(F.last_day(first)))
    return F.when(plausible, F.when(in_month, F.date_add(first, d - 1)))


def null_if_after(c: ColumnLike, as_of: dt.datetime | dt.date) -> Column:
    """NULL for dates later than ``as_of``; a date on ``as_of``'s own day is kept."""
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    value = col(c)
    return F.when(value > F.lit(day), F.lit(None).cast("date")).otherwise(value)


def truncating_div(a: ColumnLike, b: ColumnLike) -> Column:
    """Integer division truncating toward zero; NULL when ``b`` is NULL or 0."""
    num, den = col(a), col(b)
    return (num.cast("double") / F.nullif(den, F.lit(0)).cast("double")).cast("int")


def repaired_sales(sales: ColumnLike, qty: ColumnLike, price: ColumnLike) -> Column:
    """Rebuild a line amount as quantity times (signed) price when the amount is
    missing, not positive, or differs from quantity times the absolute price."""
    s, q, p = col(sales), col(qty), col(price)
    bad = s.isNull() | (s <= 0) | (s != q * F.abs(p))
    return F.when(bad, q * p).otherwise(s)


def repaired_price(sales: ColumnLike, qty: ColumnLike, price: ColumnLike) -> Column:
    """Rebuild a missing or non-positive unit price from the original amount and
    quantity (integer division truncating toward zero)."""
    s, q, p = col(sales), col(qty), col(price)
    return F.when(p.isNull() | (p <= 0), truncating_div(s, q)).otherwise(p)


def prefer(primary: ColumnLike, fallback: ColumnLike, unknown: str = "N/A") -> Column:
    """Take ``primary`` unless it is ``unknown`` (or NULL), else ``fallback``, else
    ``unknown``."""
    p = col(primary)
    use_primary = p.isNotNull() & (p != F.lit(unknown))
    return F.when(use_primary, p).otherwise(F.coalesce(col(fallback), F.lit(unknown)))


def month_start(c: ColumnLike) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(c), "month")


def batch_stamp(ts: dt.datetime | Column) -> Column:
    """A load-time literal of type TIMESTAMP_NTZ, identical for every row it stamps.

    A Column is passed through, e.g. ``F.localtimestamp()``, which a streaming query
    fixes per micro-batch."""
    if isinstance(ts, Column):
        return ts.cast("timestamp_ntz")
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def any_of(columns: Sequence[Column]) -> Column:
    """Logical OR of several predicates where NULL counts as not true."""
    out = F.lit(False)
    for c in columns:
        out = out | F.coalesce(c, F.lit(False))
    return out

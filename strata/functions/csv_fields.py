"""Split CSV records held in a string column into fields, as Column expressions.

Rules: fields are separated by commas outside double quotes; a quoted field may hold
commas and line breaks, and a doubled quote inside it stands for one quote. An
unquoted empty field is NULL, a quoted empty field is the empty string, and outer
spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.cleanse import ColumnLike, col

# One field per match: a comma, then runs without commas and quotes, and quoted runs. A quote
# that is never closed reaches to the end of the record. The record is matched with a comma
# put in front, so every match is non-empty and an empty first field is not skipped. The
# possessive quantifiers keep the stack flat however long a field is.
FIELD_PATTERN = r',((?:[^",]++|"(?:[^"]++|"")*+(?:"|\z))*+)'

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def split_record(c: ColumnLike) -> Column:
    """Array of raw field texts (quotes still on) of one CSV record."""
    return F.regexp_extract_all(F.concat(F.lit(","), col(c)), F.lit(FIELD_PATTERN), 1)


def field_value(raw: Column) -> Column:
    """Value of one raw field: the quotes around a wholly quoted field are removed and its
    doubled quotes undone; an unquoted empty field is NULL; any other text stays as it is."""
    inner = F.substring(raw, 2, 2147483647)
    inner = F.substr(inner, F.lit(1), F.length(inner) - 1)
    quoted = (F.startswith(raw, F.lit('"')) & F.endswith(raw, F.lit('"')) & (F.length(raw) >= 2)
              & ~F.contains(F.replace(inner, F.lit('""'), F.lit("")), F.lit('"')))
    return (
        F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"')))
        .when(raw != F.lit(""), raw)
    )


def is_integer_text(value: Column) -> Column:
    """True when the text is a whole number that fits a BIGINT."""
    return F.regexp_like(value, F.lit(INTEGER_PATTERN)) & value.try_cast("bigint").isNotNull()


def is_iso_date_text(value: Column) -> Column:
    """True when the text is a real calendar date written yyyy-MM-dd."""
    return F.regexp_like(value, F.lit(ISO_DATE_PATTERN)) & F.try_to_date(
        value, "yyyy-MM-dd").isNotNull()

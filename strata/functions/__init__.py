"""Column expressions (no UDFs) used by the warehouse operators and plans."""

from strata.functions.cleanse import (
    batch_stamp,
    canonical_country,
    decode,
    decode_prefix,
    month_start,
    null_if_after,
    parse_int_date,
    prefer,
    remove_all,
    repaired_price,
    repaired_sales,
    strip_prefix,
    trim_spaces,
    truncating_div,
)

__all__ = [
    "batch_stamp", "canonical_country", "decode", "decode_prefix", "month_start",
    "null_if_after", "parse_int_date", "prefer", "remove_all", "repaired_price",
    "repaired_sales", "strip_prefix", "trim_spaces", "truncating_div",
]

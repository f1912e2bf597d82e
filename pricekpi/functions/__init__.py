"""Column-level building blocks (parsing, rounding, change ratios)."""

from pricekpi.functions.columns import (
    DATE_HEADER,
    DECIMAL_PATTERN,
    PRICE_HEADER,
    is_decimal_text,
    month_start_from_text,
    next_month,
    parse_day_month_year,
    parse_iso_date_strict,
    ratio_change,
    round_half_even,
    trim_spaces,
)

__all__ = [
    "DATE_HEADER",
    "DECIMAL_PATTERN",
    "PRICE_HEADER",
    "is_decimal_text",
    "month_start_from_text",
    "next_month",
    "parse_day_month_year",
    "parse_iso_date_strict",
    "ratio_change",
    "round_half_even",
    "trim_spaces",
]

"""Scalar column expressions shared by every operator.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header texts that mark the date and the spot-price column of a price sheet.
DATE_HEADER = "Data"
PRICE_HEADER = "À vista R$"

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

# A sheet month label: M/yyyy or MM/yyyy, month 1 to 12, nothing else around it.
MONTH_LABEL_PATTERN = r"^(0?[1-9]|1[0-2])/([0-9]{4})\z"

# A strict ISO calendar date.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A day/month/four-digit-year feed date, day and month with one or two digits.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing space characters (only U+0020)."""
    return F.btrim(_col(c), F.lit(" "))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text, already trimmed, is a plain decimal number."""
    return _col(c).rlike("^" + DECIMAL_PATTERN + r"\z")


def round_half_even(c: Column | str, scale: int = 2) -> Column:
    """Round on the binary double as ``rint(x * 10^scale) / 10^scale``.

    This is what NumPy's ``round`` does, and it differs from both Spark's
    ``round`` (half up on the decimal value) and ``bround``: 290.125 gives
    290.12, 1.015 gives 1.01 and 0.545 gives 0.55.  Adding 0.0 turns -0.0
    into 0.0 so equal values also hash and compare equal.
    """
    factor = float(10**scale)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor) + F.lit(0.0)


def month_start_from_text(c: Column | str) -> Column:
    """First day of the month named by an ``M/yyyy`` or ``MM/yyyy`` label.

    Anything else (``13/2020``, ``00/2019``, ``2021-05``, padding) is NULL.
    """
    text = _col(c)
    return F.when(
        text.rlike(MONTH_LABEL_PATTERN),
        F.make_date(
            F.regexp_extract(text, MONTH_LABEL_PATTERN, 2).cast("int"),
            F.regexp_extract(text, MONTH_LABEL_PATTERN, 1).cast("int"),
            F.lit(1),
        ),
    )


def parse_day_month_year(c: Column | str) -> Column:
    """``dd/MM/yyyy`` or ``d/M/yyyy`` text to a date; NULL when not a real date."""
    text = _col(c)
    return F.when(text.rlike(DAY_MONTH_YEAR_PATTERN), F.try_to_date(text, "d/M/yyyy"))


def parse_iso_date_strict(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL when the text is not exactly that."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def next_month(c: Column | str, months: int = 1) -> Column:
    """First day of the month ``months`` after the date's month."""
    return F.add_months(F.trunc(_col(c), "month"), months)


def ratio_change(current: Column | str, previous: Column | str) -> Column:
    """``current / previous - 1`` as a fraction, computed in that form.

    A zero divisor gives +/-infinity by the sign of ``current`` and NULL when
    ``current`` is zero too, the way floating-point division behaves; Spark's
    ANSI division would raise instead.  NULL when either side is NULL.
    """
    cur, prev = _col(current), _col(previous)
    infinite = (
        F.when(cur > 0, F.lit(float("inf")))
        .when(cur < 0, F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )
    return F.when(cur.isNull() | prev.isNull(), F.lit(None).cast("double")).when(
        prev == 0, infinite
    ).otherwise(cur / prev - F.lit(1.0))

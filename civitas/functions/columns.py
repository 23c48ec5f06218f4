"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitas.schemas import AMOUNT

# \z is the end of the text; $ would also match before a final line break.
# Dates in raw files are written year-month-day, with one- or two-digit month and day.
RAW_DATE_PATTERN = "yyyy-M-d"
RAW_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DIGITS = r"^[0-9]+\z"
# After commas become points: an optional sign, digits, and at most two decimal places.
DECIMAL_SHAPE = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_start(year: int) -> dt.date:
    return dt.date(year, 1, 1)


def in_year(c: str | Column, year: int) -> Column:
    """``year(c) = year`` written as a half-open date range, so Parquet pushes it down."""
    col = _col(c)
    return (col >= F.lit(dt.date(year, 1, 1))) & (col < F.lit(dt.date(year + 1, 1, 1)))


def month_label(c: str | Column, pattern: str = "MM-yyyy") -> Column:
    return F.date_format(_col(c), pattern)


def months_between_index(c: str | Column) -> Column:
    """A month's position on a single axis, ``year * 12 + month``."""
    col = _col(c)
    return F.year(col) * 12 + F.month(col)


def is_blank(c: str | Column) -> Column:
    """A raw id is blank when it is null or the empty string (a space is not blank)."""
    col = _col(c)
    return col.isNull() | (col == F.lit(""))


def parse_month(c: str | Column) -> Column:
    """Raw month text to a date; null when it is not a real year-month-day date."""
    col = _col(c)
    return F.when(col.rlike(RAW_DATE_SHAPE), F.try_to_date(col, RAW_DATE_PATTERN))


def parse_code(c: str | Column) -> Column:
    """Raw municipality code (digits, leading zeros allowed) to an int; null otherwise."""
    col = _col(c)
    return F.when(col.rlike(DIGITS), col.try_cast("int"))


def parse_person_id(c: str | Column) -> Column:
    """Raw social id (digits, leading zeros allowed) to a bigint; null otherwise."""
    col = _col(c)
    return F.when(col.rlike(DIGITS), col.try_cast("bigint"))


def parse_amount(c: str | Column) -> Column:
    """Decimal-comma amount text to decimal(10,2); null when it is not such a number.

    Every comma becomes a point, so a thousands separator (``1.234,56``) is rejected, as is
    anything with more than two places or an absolute value of 100,000,000 or more.
    """
    text = F.replace(_col(c), F.lit(","), F.lit("."))
    return F.when(text.rlike(DECIMAL_SHAPE), text.try_cast(AMOUNT))


def exact_ratio_round(numerator: str | Column, denominator: str | Column, places: int) -> Column:
    """``round(numerator / denominator, places)`` on exact integers, halves away from zero.

    Both inputs are whole numbers (counts, or products of counts). The quotient is formed
    on decimal(38,0) operands with an exact remainder, so no binary floating point is
    involved: ``sign(n) * floor((2 * |n| * 10^p + d) / (2 * d)) / 10^p`` for ``d > 0``.
    The result is a decimal(20, places), null when the denominator is 0 or null.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    scale = 10**places
    two_d = (d * F.lit(2)).cast("decimal(38,0)")
    m = (F.abs(n) * F.lit(2 * scale) + d).cast("decimal(38,0)")
    units = ((m - m % two_d) / two_d).cast("decimal(38,0)")
    signed = F.when(n < 0, -units).otherwise(units)
    value = (signed / F.lit(scale)).cast(f"decimal(20,{places})")
    return F.when(d > 0, value)

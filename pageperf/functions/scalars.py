"""Scalar column expressions: parsing, validation, scaling, exact means."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a decimal number as analytics reports write it: optional sign,
# digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A compact calendar date, YYYYMMDD.
COMPACT_DATE_PATTERN = r"^[0-9]{8}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_date(c: str | Column, lenient: bool = False) -> Column:
    """``YYYYMMDD`` text to a date.

    Strict mode raises on bad input (ANSI parsing), as a bad date in the
    event log is a broken export.  Lenient mode gives NULL for anything that
    is not eight digits forming a real calendar date.
    """
    c = _col(c)
    if not lenient:
        return F.to_date(c, "yyyyMMdd")
    return F.when(c.rlike(COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def is_compact_date(c: str | Column) -> Column:
    """True when the text is eight digits forming a real calendar date."""
    return F.coalesce(parse_compact_date(c, lenient=True).isNotNull(), F.lit(False))


def parse_decimal_number(c: str | Column) -> Column:
    """Text to double when it is a finite decimal number; NULL otherwise.

    NaN, infinities, blanks and words such as ``(other)`` are rejected.
    """
    c = _col(c)
    value = F.when(c.rlike(DECIMAL_NUMBER_PATTERN), c.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def is_decimal_number(c: str | Column) -> Column:
    return F.coalesce(parse_decimal_number(c).isNotNull(), F.lit(False))


def cast_measures(df, measures, lenient: bool = False):
    """Cast text measures to double.  Strict mode raises on bad text (ANSI
    casting); lenient mode gives NULL for anything but a finite decimal number."""
    return df.select(*[
        (parse_decimal_number(c) if lenient else F.col(c).cast("double")).alias(c) if c in measures else F.col(c)
        for c in df.columns
    ])


def scale_round(c: str | Column, divisor: int = 1000, digits: int = 3) -> Column:
    """Divide by a power of ten and round half away from zero.

    The rounding is judged on the exact decimal value of the quotient: with
    ``divisor = 10**k``, ``round(x / 10**k, d)`` equals ``round(x, d - k) /
    10**k``, and rounding ``x`` itself avoids the binary error that the
    division would introduce first (500.5 / 1000 must give 0.501).
    """
    k = round(math.log10(divisor))
    if divisor <= 0 or 10**k != divisor:
        raise ValueError(f"divisor must be a power of ten, got {divisor}")
    return F.round(_col(c), digits - k) / F.lit(float(divisor))


def threshold_excess(value: str | Column, threshold: str | Column) -> Column:
    """How far a value lies above its threshold (``value - threshold``)."""
    return _col(value) - _col(threshold)


# Fraction digits kept by exact sums; measures carry at most a few decimals.
EXACT_SCALE = 9


def exact_sum(c: str | Column, scale: int = EXACT_SCALE) -> Column:
    """Sum of doubles taken as decimals, so that the result does not depend on
    the order in which partitions are added.  Returns a double."""
    return F.sum(_col(c).cast(f"decimal(38,{scale})")).cast("double")


def exact_mean(c: str | Column, scale: int = EXACT_SCALE) -> Column:
    """Mean of the non-null values, order independent; NULL when there are none."""
    c = _col(c)
    return exact_sum(c, scale) / F.count(c).cast("double")

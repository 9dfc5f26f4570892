"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain numeric literal: optional sign, digits, optional fraction and
# optional exponent.  Anything else ('n/a', 'NaN', '1,200', '1d') is not a number.
NUMERIC_LITERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_key(ts: str | Column) -> Column:
    """``yyyyMM`` integer of a date or timestamp; null for a null input."""
    ts = col(ts)
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def date_parts(ts: str | Column) -> tuple[Column, Column, Column]:
    """Calendar date, year as text and zero-padded month as text."""
    d = F.to_date(col(ts))
    return d, F.date_format(d, "yyyy"), F.date_format(d, "MM")


def period_date(period: str | Column) -> Column:
    """First day of a ``yyyyMM`` integer month."""
    p = col(period)
    return F.make_date(F.floor(p / 100).cast("int"), (p % 100).cast("int"), F.lit(1))


def month_index(period: str | Column) -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    p = col(period)
    return (F.floor(p / 100) * 12 + p % 100 - 1).cast("int")


def month_sequence(first: int, last: int) -> Column:
    """Array of every ``yyyyMM`` month from ``first`` to ``last`` inclusive."""
    months = F.sequence(
        period_date(F.lit(first)), period_date(F.lit(last)), F.expr("INTERVAL 1 MONTH")
    )
    return F.transform(months, lambda d: period_key(d))


def trim_space(c: str | Column) -> Column:
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def numeric_text(c: str | Column, default: float = 0.0) -> Column:
    """Parse a count delivered as text; anything but a numeric literal gives ``default``."""
    t = trim_space(c)
    return F.when(t.rlike(NUMERIC_LITERAL), t.cast("double")).otherwise(F.lit(default))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, null when the denominator is 0 or either side is null."""
    return F.try_divide(col(num), col(den))


def nan_to_null(c: str | Column) -> Column:
    return F.nanvl(col(c), F.lit(None).cast("double"))


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, 0 where it fails or is null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def blank(c: str | Column) -> Column:
    """Null, or nothing but white space."""
    return col(c).isNull() | (trim_space(c) == "")


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone.

    Built from the calendar day and the time of day, so no session time zone
    (and no daylight-saving gap) enters the value.
    """
    t = col(ts)
    day = F.unix_date(F.to_date(t)).cast("long")
    tod = (F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("long") * 1_000_000
    frac = F.date_format(t, "SSSSSS").cast("long")
    return day * 86_400_000_000 + tod + frac


# Significant digits kept by ``stable_round``: far below any modelling use,
# far above the last-bit noise of a distributed floating-point sum.
STABLE_DIGITS = 12


def stable_round(c: str | Column, digits: int = STABLE_DIGITS) -> Column:
    """``c`` rounded to ``digits`` significant digits (half up).

    A sum, mean or spread of doubles depends in its last bits on the order in
    which partial results are merged, which varies from run to run and
    cluster to cluster.  Rounding makes such statistics reproducible, so the
    distinct values and ties of the features built on them are too.  The value
    is brought to ``digits`` digits before the point by a power of ten, rounded
    and brought back.  From 1e-11 to 1e33 that power is an exact double and
    each step a single IEEE operation, so any engine that follows the same
    recipe agrees to the last bit.
    """
    x = col(c)
    scale = F.lit(digits - 1) - F.floor(F.log10(F.abs(x)))
    up = F.pow(F.lit(10.0), F.least(F.greatest(scale, F.lit(0)), F.lit(308)))
    down = F.pow(F.lit(10.0), F.greatest(-scale, F.lit(0)))
    as_is = x.isNull() | (x == 0) | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(as_is, x).otherwise(F.floor(x * up / down + 0.5) / up * down)

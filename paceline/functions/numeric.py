"""Exact decimal arithmetic for report figures.

Measures arrive as doubles.  Report figures are rounded half away from zero
on the *exact* value, so sums and ratios are computed in decimals (a double
such as 1.79 becomes exactly 1.79) and rounded once at the end.  Every
division goes through ``ratio``, which returns NULL for a zero or NULL
divisor instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Row-level measures: 12 integer digits and 8 decimals.
ROW_DECIMAL = T.DecimalType(20, 8)
#: Aggregates and operands of divisions: room for club-wide totals.
WIDE_DECIMAL = T.DecimalType(30, 8)


def exact(c: Column | str) -> Column:
    """A double measure as an exact decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(ROW_DECIMAL)


def exact_sum(c: Column | str) -> Column:
    """Exact sum of a double measure; NULL when the group has no value."""
    return F.sum(exact(c))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a decimal with 8 places; NULL on a zero or NULL divisor."""
    return F.try_divide(num.cast(WIDE_DECIMAL), den.cast(WIDE_DECIMAL))


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values, exact to 8 places."""
    return ratio(exact_sum(c), F.count(c))


def hours(seconds_sum: Column) -> Column:
    """Seconds (an integer sum) as hours, exact to 8 places."""
    return ratio(seconds_sum, F.lit(3600))


def rnd(c: Column, places: int) -> Column:
    """Round half away from zero and return a double."""
    return F.round(c.cast(WIDE_DECIMAL), places).cast("double")


def r2(c: Column) -> Column:
    return rnd(c, 2)


def r0(c: Column) -> Column:
    return rnd(c, 0)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))

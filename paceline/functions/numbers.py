"""Exact decimal ratios and the two number-text conventions of the reports.

Report figures are ratios N / D of an exact decimal numerator (built from a
metre sum, 9 decimals) and a whole-number divisor. Folding every constant
factor of a formula into N and D keeps the arithmetic exact until the one
final division, which Spark carries out at 17 decimal places. A ratio that is
not exactly a two-decimal tie lies at least 1 / (200 * D * 10^9) from one;
for every divisor used here (D < 10^6) that exceeds the division's rounding
error, so rounding the quotient decides exactly as rounding the true value.
The numerator keeps 21 integer digits, room for any realistic metre total
times the largest multiplier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numerator: 21 integer digits and the 9 decimals of the distance columns.
_NUM = "decimal(30,9)"
_DEN = "decimal(10,0)"


def _lit_or(c: Column | int | float) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def exact_ratio(numerator: Column, multiplier: int = 1, divisor: Column | int = 1) -> Column:
    """numerator * multiplier / divisor as decimal(38,17); null on a zero divisor."""
    n = numerator.cast(_NUM)
    if multiplier != 1:
        n = (n * F.lit(multiplier).cast("decimal(4,0)")).cast(_NUM)
    return F.try_divide(n, _lit_or(divisor).cast(_DEN))


def goal_metres_left(goal_km: Column | float, metres: Column) -> Column:
    """Goal minus total, in metres, exact."""
    g = (_lit_or(goal_km).cast("decimal(18,6)") * F.lit(1000)).cast(_NUM)
    return (g - metres.cast(_NUM)).cast(_NUM)


def even_text(value: Column) -> Column:
    """Round half to even to two decimals and print exactly two decimals.

    A negative value keeps its '-' even when it rounds to zero ('-0.00').
    """
    mag = F.bround(F.abs(value), 2).cast("decimal(38,2)").cast("string")
    return F.when(value.isNull(), F.lit(None)).when(value < 0, F.concat(F.lit("-"), mag)).otherwise(mag)


def up_text(value: Column) -> Column:
    """Round half away from zero to two decimals, then drop trailing zeros and point."""
    s = F.round(value, 2).cast("decimal(38,2)").cast("string")
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(s, r"\.$", "")

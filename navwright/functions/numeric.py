"""Money and NAV arithmetic that neither loses digits nor depends on row order.

Reports round sums and means to two places, half away from zero. Summing
doubles makes the last bits depend on the order rows meet, which at a
``.xx5`` boundary flips the rounded result between runs and partitionings.
So every double is split into a decimal with twelve places, which is summed
exactly, and what such a decimal cannot hold, which is summed as a double.
The second part is zero for ordinary values, and then the decimal decides.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Holds values below 1e20 with twelve places.
EXACT_TYPE = "decimal(32,12)"


def exact(c: Column) -> Column:
    """The part of a double that a decimal with twelve places holds; 0 for one too large, null for null."""
    return F.when(c.isNotNull(), F.coalesce(c.try_cast(EXACT_TYPE), F.lit(0).cast(EXACT_TYPE)))


def _rest(c: Column) -> Column:
    return F.sum(c - exact(c).cast("double"))


def exact_sum(c: Column) -> Column:
    """Sum of a double column as double, whatever the order of rows; null when every value is null."""
    return F.sum(exact(c)).cast("double") + _rest(c)


def rounded_sum(c: Column, places: int = 2) -> Column:
    """Sum of a double column, rounded half away from zero."""
    return F.when(_rest(c) == 0, F.round(F.sum(exact(c)), places).cast("double")).otherwise(
        F.round(exact_sum(c), places))


def rounded_mean(c: Column, places: int = 2) -> Column:
    """Mean of a double column, rounded half away from zero."""
    return F.when(_rest(c) == 0, F.round(F.avg(exact(c)), places).cast("double")).otherwise(
        F.round(F.try_divide(exact_sum(c), F.count(c).cast("double")), places))


def round_half_away(c: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, half away from zero, as double.

    A double input is rounded on its shortest decimal text, so ``1.005``
    gives ``1.01``; a decimal input is rounded exactly.
    """
    return F.round(c, places).cast("double")


# Fixed point used for exact percent changes: values in millionths.
_MICRO = 1_000_000
_MOST_EXACT = 2e8


def rounded_percent_change(new: Column, old: Column) -> Column:
    """``(new - old) * 100 / old`` rounded to two places, half away from zero; null when old is 0.

    Values of at most six places and moderate size are compared exactly, any
    others as doubles. Both are taken in millionths as integers, and the result
    in hundredths of a percent is an integer quotient, so no binary
    fraction decides a tie: a change of exactly 331.545 percent gives 331.55.
    The quotient of an exact multiple is taken in decimals to stay exact
    beyond 2^53.
    """
    new, old = new.cast("double"), old.cast("double")
    whole = lambda c: (F.abs(c) < _MOST_EXACT) & (F.round(c * _MICRO) / _MICRO == c)
    n = F.round(F.when(F.abs(new) < _MOST_EXACT, new) * _MICRO).cast("long")
    o = F.round(F.when(F.abs(old) < _MOST_EXACT, old) * _MICRO).cast("long")
    hundredths = (n - o) * 10000
    numerator = F.abs(hundredths) * 2 + F.abs(o)
    denominator = F.abs(o) * 2
    multiple = numerator - F.pmod(numerator, denominator)
    quotient = (multiple.cast("decimal(38,0)") / denominator.cast("decimal(38,0)")).cast("long")
    signed = quotient * F.signum(hundredths).cast("long") * F.signum(o).cast("long")
    return F.when(old != 0, F.when(whole(new) & whole(old), signed / 100).otherwise(
        F.round((new / old - 1) * 100, 2)))

"""Typed reading of landed text.

Spark 4 runs in ANSI mode, where a plain cast of bad text raises. These
helpers guard every cast with a pattern and use ``try_cast`` /
``try_to_date`` so a bad value becomes null instead of failing the job. The
number pattern also keeps out spellings a bare cast would accept, such as
``NaN``, ``Infinity`` or ``1d``, and thousands separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional point, optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# ISO day, optionally followed by a time of day that is cut off.
ISO_DAY_PREFIX = r"^\d{4}-\d{2}-\d{2}(?:[ T].*)?$"
YEAR_MONTH = r"^(\d{4}-\d{2})$"
DAY_MONTH_YEAR = r"^\d{2}-\d{2}-\d{4}$"
DAY_MONTHNAME_YEAR = r"^\d{2}-[A-Za-z]{3}-\d{4}$"


def to_number(c: Column) -> Column:
    """Plain decimal text as double, else null."""
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def to_key(c: Column, numeric_input: bool = False) -> Column:
    """A code as bigint, truncated toward zero (``12.7`` gives 12), else null.

    ``numeric_input`` marks a column that is already numeric, which only needs
    the truncating cast.
    """
    number = c.try_cast("double") if numeric_input else to_number(c)
    return number.try_cast("bigint")


def to_iso_date(c: Column) -> Column:
    """``yyyy-MM-dd`` with any trailing time cut, else null (``2023-02-30`` included).

    The pattern fixes the shape, so the built-in text-to-date cast, which
    is cheaper than a formatter, reads exactly the same dates.
    """
    return F.when(c.rlike(ISO_DAY_PREFIX), F.substring(c, 1, 10).try_cast("date"))


def to_month(c: Column) -> Column:
    """``yyyy-MM`` as the first day of that month, else null."""
    ym = F.regexp_extract(c, YEAR_MONTH, 1)
    return F.when(ym != "", F.concat(ym, F.lit("-01")).try_cast("date"))


def to_day_month_year(c: Column) -> Column:
    """``dd-MM-yyyy`` (day first), else null."""
    return F.when(c.rlike(DAY_MONTH_YEAR), F.try_to_date(c, "dd-MM-yyyy"))


def to_day_monthname_year(c: Column) -> Column:
    """``dd-MMM-yyyy`` with an English month abbreviation such as ``Jan``, else null."""
    return F.when(c.rlike(DAY_MONTHNAME_YEAR), F.try_to_date(c, "dd-MMM-yyyy"))


def to_date_formats(c: Column, formats: list[str]) -> Column:
    """The first of ``formats`` (Spark datetime patterns) that reads the text as a date, else null."""
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])

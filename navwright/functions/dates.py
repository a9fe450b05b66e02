"""Calendar helpers for the date dimension and monthly grains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(c: Column) -> Column:
    """Integer key ``year * 10000 + month * 100 + day`` of a date."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_start(c: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(c, "month")


def full_month_name(c: Column) -> Column:
    """Full English month name, such as ``June``."""
    return F.date_format(c, "MMMM")

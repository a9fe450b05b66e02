"""Column expressions shared by every job. All are built-in Spark functions."""

from navwright.functions.text import NULL_TOKENS, STRIPPED_NULL_TOKENS, normalize_value, strip_outer
from navwright.functions.coerce import (
    PLAIN_NUMBER,
    to_key,
    to_number,
    to_iso_date,
    to_month,
    to_day_month_year,
    to_day_monthname_year,
    to_date_formats,
)
from navwright.functions.dates import date_key, month_start, full_month_name
from navwright.functions.numeric import (
    exact,
    exact_sum,
    round_half_away,
    rounded_mean,
    rounded_percent_change,
    rounded_sum,
)

__all__ = [
    "NULL_TOKENS",
    "STRIPPED_NULL_TOKENS",
    "normalize_value",
    "strip_outer",
    "PLAIN_NUMBER",
    "to_key",
    "to_number",
    "to_iso_date",
    "to_month",
    "to_day_month_year",
    "to_day_monthname_year",
    "to_date_formats",
    "date_key",
    "month_start",
    "full_month_name",
    "exact",
    "round_half_away",
    "exact_sum",
    "rounded_mean",
    "rounded_sum",
    "rounded_percent_change",
]

"""Daily NAV feed text: semicolon records among headers, titles and blank lines.

A record line has exactly six ``;`` fields (empty fields count):
``code;isin_growth_or_payout;isin_reinvestment;scheme_name;nav;dd-MMM-yyyy``.
Header lines start with ``Scheme Code``. Group titles, house names, blank
lines and five- or seven-field lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navwright.functions import strip_outer, to_day_monthname_year, to_number

FEED_FIELDS = ("scheme_code", "isin_growth_or_div_payout", "isin_div_reinvestment", "scheme_name",
               "net_asset_value", "date")
HEADER_FIRST_FIELD = "Scheme Code"


def parse_nav_feed(lines: DataFrame) -> DataFrame:
    """Records of ``(file_name, line_no, line)`` rows; every field stripped, NAV and date typed.

    Only outer whitespace is removed from fields, so ``-`` and other tokens
    stay as text. Rows whose NAV or date fail to parse are kept with nulls.
    """
    fields = F.split(F.col("line"), ";", -1)
    records = lines.select("file_name", "line_no", fields.alias("_f")).where(F.size("_f") == 6)
    stripped = records.select("file_name", "line_no",
                              *[strip_outer(F.col("_f")[i]).alias(name) for i, name in enumerate(FEED_FIELDS)])
    stripped = stripped.where(F.col("scheme_code") != HEADER_FIRST_FIELD)
    return stripped.select(
        "file_name", "line_no", "scheme_code", "isin_growth_or_div_payout", "isin_div_reinvestment", "scheme_name",
        to_number(F.col("net_asset_value")).alias("net_asset_value"),
        to_day_monthname_year(F.col("date")).alias("date"),
    )


def feed_nav_records(parsed: DataFrame) -> DataFrame:
    """Feed records usable as prices: an all-digit code, a date and a positive NAV."""
    return parsed.where(F.col("scheme_code").rlike(r"^\d+$") & F.col("date").isNotNull()
                        & (F.col("net_asset_value") > 0)).select(
        F.col("scheme_code").try_cast("bigint").alias("amfi_code"), "date",
        F.col("net_asset_value").alias("nav"), "file_name", "line_no")

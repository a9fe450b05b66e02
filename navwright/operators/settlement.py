"""Transactions priced at a NAV that was revised later, and what investors are owed for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navwright.operators.cleaners import valid_nav_rows
from navwright.operators.timeseries import fill_daily


def first_and_last_nav(raw_nav: DataFrame) -> DataFrame:
    """Per fund and day the first landed valid NAV (``nav``) and the last (``corrected_nav``), ties to the smaller."""
    typed = valid_nav_rows(raw_nav.select("scheme_code", "date", "nav", "landed_at"))
    valid = typed.where(F.col("amfi_code").isNotNull() & F.col("date").isNotNull() & (F.col("nav") > 0))
    return valid.groupBy("amfi_code", "date").agg(
        F.min_by("nav", F.struct("landed_at", "nav")).alias("first"),
        F.max_by("nav", F.struct("landed_at", -F.col("nav"))).alias("corrected_nav")).withColumnRenamed("first", "nav")


def correction_settlement(transactions: DataFrame, raw_nav: DataFrame) -> DataFrame:
    """Transactions whose NAV was corrected, with the units and money owed to the investor; negative if overpaid.

    A day without an own NAV has that of the day before, corrected or not. Only
    the days whose NAV changed are joined with transactions, on fund and
    day; a transaction after the fund's last day is priced at that day.
    """
    navs = first_and_last_nav(raw_nav)
    changed = fill_daily(navs, carry=("corrected_nav",)).where("nav <> corrected_nav").select(
        "amfi_code", F.col("date").alias("nav_date"), "nav", "corrected_nav")
    ends = navs.groupBy("amfi_code").agg(F.max("date").alias("last_date"), F.max_by("corrected_nav", "date").alias("latest_nav"))
    dated = transactions.join(ends, "amfi_code").withColumn("nav_date", F.least("transaction_date", "last_date"))
    priced = dated.join(changed, ["amfi_code", "nav_date"]).withColumns({
        "units": F.col("amount") / F.col("nav"), "corrected_units": F.col("amount") / F.col("corrected_nav")})
    more = F.col("corrected_units") - F.col("units")
    owed = F.when(F.col("transaction_type") == "Redemption", -more).otherwise(more)
    return priced.withColumn("units_owed", owed).select(
        "transaction_id", "investor_id", "amfi_code", "transaction_type", "transaction_date", "amount", "nav_date", "nav",
        "corrected_nav", "units", "corrected_units", "units_owed", (F.col("units_owed") * F.col("latest_nav")).alias("value_owed"))

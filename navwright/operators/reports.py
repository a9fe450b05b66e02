"""The ten analytical reports over the star schema.

Joins are plain equi-joins; Spark picks broadcast or sort-merge at run time
from measured sizes (adaptive execution), so no side is forced into memory.
Sums and means go through exact decimals before rounding (see
``navwright.functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navwright.functions import exact_sum, rounded_mean, rounded_sum
from navwright.operators.timeseries import period_growth


def top_funds_by_aum(fact_aum: DataFrame, dim_fund: DataFrame, k: int = 5) -> DataFrame:
    """The k largest fund AUM rows; ties by amfi_code, then month. A fund may repeat."""
    joined = fact_aum.join(dim_fund.select("amfi_code", "scheme_name", "fund_house"), "amfi_code")
    top = joined.orderBy(F.col("aum_crore").desc(), F.col("amfi_code").asc(), F.col("month_date_key").asc()).limit(k)
    return top.select("scheme_name", "fund_house", "aum_crore")


def calendar_of(df: DataFrame, key: str, dim_date: DataFrame | None) -> DataFrame:
    """Add ``year``, ``month`` and ``full_date`` for the date key ``key``.

    With ``dim_date`` this is the star join. Without it the parts are read off
    the key itself, which gives the same rows whenever every fact date is in
    the dimension (true by construction: the dimension is built from the
    facts' own dates) and spares building the dimension.
    """
    if dim_date is not None:
        return df.join(dim_date.select(F.col("date_key").alias(key), "year", "month", "full_date"), key)
    k = F.col(key)
    year, month, day = (k / 10000).cast("int"), (k / 100).cast("int") % 100, k % 100
    return df.withColumns({"year": year, "month": month, "full_date": F.make_date(year, month, day)})


def monthly_average_nav(fact_nav: DataFrame, dim_fund: DataFrame, dim_date: DataFrame | None = None) -> DataFrame:
    """Mean NAV per scheme name and calendar month, filled days included; namesakes merge."""
    joined = calendar_of(fact_nav.join(dim_fund.select("amfi_code", "scheme_name"), "amfi_code"), "date_key",
                         dim_date)
    agg = joined.groupBy("scheme_name", "year", "month").agg(
        rounded_mean(F.col("nav")).alias("avg_monthly_nav"))
    return agg.orderBy(F.col("scheme_name").asc_nulls_first(), "year", "month")


def sip_yoy_growth(sip: DataFrame) -> DataFrame:
    """Yearly SIP totals and growth over the latest earlier year present."""
    totals = sip.groupBy(F.date_format("month", "yyyy").alias("year")).agg(
        exact_sum(F.col("sip_contribution_crore")).alias("total_sip_crore"))
    grown = period_growth(totals, "year", "total_sip_crore", "previous_year_sip", "yoy_growth_percent")
    return grown.select("year", "total_sip_crore", "previous_year_sip", "yoy_growth_percent").orderBy("year")


def transactions_by_state(fact_transactions: DataFrame) -> DataFrame:
    """Count and total amount per state value; redemptions add, nothing is netted."""
    agg = fact_transactions.groupBy("state").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        rounded_sum(F.col("amount")).alias("total_amount"))
    return agg.orderBy(F.col("total_amount").desc())


def low_expense_funds(fact_performance: DataFrame, dim_fund: DataFrame, below: float = 1.0) -> DataFrame:
    """Funds with an expense ratio strictly below ``below``, cheapest first."""
    cheap = fact_performance.where(F.col("expense_ratio") < below)
    joined = cheap.join(dim_fund.select("amfi_code", "scheme_name", "fund_house"), "amfi_code")
    return joined.orderBy("expense_ratio", "amfi_code").select("scheme_name", "fund_house", "expense_ratio")


def top_funds_by_return(fact_performance: DataFrame, dim_fund: DataFrame, k: int = 5) -> DataFrame:
    """The k highest one-year returns, nulls last but not excluded, ties by amfi_code."""
    joined = fact_performance.join(dim_fund.select("amfi_code", "scheme_name"), "amfi_code")
    top = joined.orderBy(F.col("one_year_return_percent").desc_nulls_last(), F.col("amfi_code").asc()).limit(k)
    return top.select("scheme_name", "one_year_return_percent")


def monthly_transactions_by_type(fact_transactions: DataFrame, dim_date: DataFrame | None = None) -> DataFrame:
    """Count and amount per calendar month and transaction type."""
    joined = calendar_of(fact_transactions, "transaction_date_key", dim_date)
    agg = joined.groupBy("year", "month", "transaction_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        rounded_sum(F.col("amount")).alias("total_amount"))
    return agg.orderBy("year", "month", "transaction_type")


def latest_nav_per_fund(fact_nav: DataFrame, dim_fund: DataFrame, dim_date: DataFrame | None = None) -> DataFrame:
    """Each fund's NAV on its own latest date; the fact holds one row per fund and date.

    A latest date is always an observed one, so a fact without filled days gives the same.
    """
    dated = calendar_of(fact_nav, "date_key", dim_date)
    latest = dated.groupBy("amfi_code").agg(F.max_by("nav", "full_date").alias("nav"), F.max("full_date").alias("full_date"))
    joined = latest.join(dim_fund.select("amfi_code", "scheme_name"), "amfi_code")
    return joined.orderBy(F.col("scheme_name").asc_nulls_first()).select("scheme_name", "nav", "full_date")


def aum_by_fund_house(fact_aum: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Total AUM per house over all months and funds, as carried by the AUM fact."""
    joined = fact_aum.join(dim_fund.select("amfi_code", "fund_house"), "amfi_code")
    agg = joined.groupBy("fund_house").agg(
        rounded_sum(F.col("aum_crore")).alias("total_aum_crore"))
    return agg.orderBy(F.col("total_aum_crore").desc())


def return_anomaly_funds(fact_performance: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Funds flagged for an anomalous total return."""
    flagged = fact_performance.where(F.col("return_anomaly_flag") == 1)
    joined = flagged.join(dim_fund.select("amfi_code", "scheme_name"), "amfi_code")
    return joined.select("scheme_name", "total_return_percent", "return_anomaly_flag")

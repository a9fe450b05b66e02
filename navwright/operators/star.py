"""Star schema: two dimensions and four facts over the cleaned datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navwright.functions import date_key, full_month_name
from navwright.operators.ids import with_dense_id

DIM_FUND_COLUMNS = ("amfi_code", "scheme_label", "scheme_name", "fund_house", "scheme_type", "scheme_category",
                    "risk_grade", "isin_growth", "isin_div_reinvestment")


def dim_fund(funds: DataFrame) -> DataFrame:
    """The nine columns of the cleaned fund master; ``amfi_code`` is the key."""
    return funds.select(*DIM_FUND_COLUMNS)


def dim_date(nav: DataFrame, transactions: DataFrame, aum: DataFrame) -> DataFrame:
    """Distinct dates seen in cleaned NAV (filled days too), transactions and AUM, with calendar parts.

    Not a contiguous calendar. Each side is reduced to its distinct dates
    before the union, so the shuffle carries at most one row per date per side.
    """
    dates = (
        nav.select(F.col("date").alias("full_date")).distinct()
        .unionByName(transactions.select(F.col("transaction_date").alias("full_date")).distinct())
        .unionByName(aum.select(F.col("month").alias("full_date")).distinct())
        .where(F.col("full_date").isNotNull())
        .distinct()
    )
    return dates.select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        full_month_name(F.col("full_date")).alias("month_name"),
        F.dayofmonth("full_date").alias("day"),
    )


def fact_nav(nav: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """One row per cleaned NAV day; ``nav_id`` numbers rows in (amfi_code, date) order.

    The cleaned history holds exactly one row per calendar day between each
    fund's first and last date, so a row's id is the number of rows of funds
    with smaller codes, plus its days since the fund's first date, plus one.
    That needs only a per-fund count (one row per fund, small whatever the
    history's length) instead of a sort of the whole fact. ``bounds``
    (``amfi_code, _first, _last``) spares building the history a second time
    for that count.
    """
    if bounds is None:
        bounds = nav.groupBy("amfi_code").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    per_fund = bounds.withColumn("_days", F.datediff("_last", "_first") + 1)
    before = F.sum("_days").over(Window.orderBy("amfi_code").rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_fund.select("amfi_code", "_first", F.coalesce(before, F.lit(0)).alias("_offset"))
    numbered = nav.join(offsets, "amfi_code").withColumn(
        "nav_id", (F.col("_offset") + F.datediff(F.col("date"), F.col("_first")) + 1).cast("bigint"))
    return numbered.select("nav_id", "amfi_code", date_key(F.col("date")).alias("date_key"), "nav",
                           F.col("nav_filled_flag").cast("int").alias("nav_filled_flag"))


def fact_transactions(transactions: DataFrame) -> DataFrame:
    """Every cleaned transaction with its date replaced by the date key; unknown codes stay."""
    return transactions.select(
        "transaction_id", "investor_id", "amfi_code", "transaction_type",
        date_key(F.col("transaction_date")).alias("transaction_date_key"),
        "amount", "kyc_status", "state")


def fact_performance(performance: DataFrame) -> DataFrame:
    """Cleaned performance with flags as 0/1; ``performance_id`` in amfi_code order."""
    base = performance.select(
        "amfi_code", "latest_nav", "first_nav", "one_year_return_percent", "three_year_return_percent",
        "total_return_percent", "expense_ratio",
        F.col("return_anomaly_flag").cast("int").alias("return_anomaly_flag"),
        F.col("expense_ratio_anomaly_flag").cast("int").alias("expense_ratio_anomaly_flag"))
    return with_dense_id(base, "performance_id", ["amfi_code"]).select(
        "performance_id", "amfi_code", "latest_nav", "first_nav", "one_year_return_percent",
        "three_year_return_percent", "total_return_percent", "expense_ratio", "return_anomaly_flag",
        "expense_ratio_anomaly_flag")


def fact_aum(aum: DataFrame, funds: DataFrame, equal_split: bool = False) -> DataFrame:
    """Each fund paired with every AUM row of its exactly-named house; houses with no fund vanish.

    By default each fund carries the house's whole AUM, so sums over funds
    count a house once per fund. ``equal_split`` divides each house row by the
    number of funds of that house instead, so the split values add back to it.
    """
    houses = funds.select("amfi_code", "fund_house").where(F.col("fund_house").isNotNull())
    if equal_split:
        per_house = houses.groupBy("fund_house").agg(F.count(F.lit(1)).alias("_funds"))
        houses = houses.join(per_house, "fund_house")
    paired = aum.join(houses, "fund_house")
    value = F.col("aum_crore") / F.col("_funds") if equal_split else F.col("aum_crore")
    base = paired.select("amfi_code", date_key(F.col("month")).alias("month_date_key"), value.alias("aum_crore"))
    return with_dense_id(base, "aum_id", ["amfi_code", "month_date_key", "aum_crore"]).select(
        "aum_id", "amfi_code", "month_date_key", "aum_crore")

"""One nested record per fund: NAV, returns, rank among peers, risk, cost, benchmarks, holdings and sectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navwright.functions import rounded_sum


def heaviest(holdings: DataFrame, name: str, into: str, most: int | None = None) -> DataFrame:
    """Per fund the values of ``name`` with their weight to four places, heaviest first, ties by name; ``most`` of them."""
    weights = holdings.groupBy("amfi_code", name).agg(rounded_sum(F.col("holding_percent"), 4).alias("weight_percent"))
    if most:
        place = F.row_number().over(Window.partitionBy("amfi_code").orderBy(F.desc("weight_percent"), name))
        weights = weights.withColumn("_place", place).where(F.col("_place") <= most)
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("weight_percent")).alias("_order"), name, "weight_percent")))
    return weights.groupBy("amfi_code").agg(F.transform(ranked, lambda r: F.struct(
        r[name].alias(name), r["weight_percent"].alias("weight_percent"))).alias(into))


def ranked_returns(funds: DataFrame, returns: DataFrame) -> DataFrame:
    """Returns per fund, and its place by one-year return among the funds of its category that have one."""
    peers = Window.partitionBy("scheme_category")
    rated = funds.select("amfi_code", "scheme_category").join(returns, "amfi_code")
    counts = F.col("scheme_category").isNotNull() & F.col("one_year_return_percent").isNotNull()
    return rated.select(
        "amfi_code", "one_year_return_percent", "three_year_return_percent",
        F.when(counts, F.rank().over(peers.orderBy(F.desc_nulls_last("one_year_return_percent")))).cast("long").alias("category_rank"),
        F.when(counts, F.count("one_year_return_percent").over(peers)).alias("category_funds"))


def factsheets(funds: DataFrame, observed: DataFrame, returns: DataFrame, risk: DataFrame, performance: DataFrame,
               benchmarks: DataFrame, holdings: DataFrame) -> DataFrame:
    """A record for every one of ``funds``. What is not known of a fund is null, or an empty list.

    Every other input is first brought to one row per fund, so the joins stay
    as small as the fund master.
    """
    latest = observed.groupBy("amfi_code").agg(F.max("date").alias("nav_date"), F.max_by("nav", "date").alias("nav"))
    parts = [
        latest, ranked_returns(funds, returns),
        risk.select("amfi_code", "volatility_percent", "max_drawdown_percent"),
        performance.select("amfi_code", "expense_ratio"),
        benchmarks.groupBy("amfi_code").agg(F.array_sort(F.collect_set("benchmark")).alias("benchmarks")),
        heaviest(holdings, "stock_name", "top_holdings", 10), heaviest(holdings, "sector", "sectors"),
    ]
    sheet = funds.select("amfi_code", "scheme_name", "fund_house", "scheme_category")
    for part in parts:
        sheet = sheet.join(part, "amfi_code", "left")
    lists = ("benchmarks", "top_holdings", "sectors")
    return sheet.withColumns({c: F.coalesce(c, F.array().cast(sheet.schema[c].dataType)) for c in lists})

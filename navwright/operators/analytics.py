"""Analytical operators over cleaned and raw datasets.

Every operator here is a grouped aggregate or an equi-join, so Spark runs it
with map-side partial aggregation and an adaptive join choice. Hot keys (one
fund may hold a large share of all transactions) are absorbed by the partial
aggregation before the shuffle; distinct counts shuffle on the key plus the
counted value, which spreads a hot fund over its investors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navwright.functions import exact_sum, month_start, to_number
from navwright.operators.cleaners import normalize_text, risk_grade, standard_transaction_type, valid_nav_rows
from navwright.operators.dedup import content_keys
from navwright.operators.funds import name_variants
from navwright.operators.timeseries import period_growth


def nav_revision_conflicts(raw_nav: DataFrame) -> DataFrame:
    """Fund-days holding more than one distinct valid NAV, with the value cleaning keeps."""
    typed = valid_nav_rows(raw_nav).where(
        F.col("amfi_code").isNotNull() & F.col("date").isNotNull() & (F.col("nav") > 0))
    agg = typed.groupBy("amfi_code", "date").agg(
        F.count_distinct("nav").alias("versions"),
        F.min("nav").alias("min_nav"),
        F.max("nav").alias("max_nav"),
        F.min_by("nav", F.struct("landed_at", "nav")).alias("kept_nav"),
    )
    return agg.where(F.col("versions") >= 2)


def transaction_id_conflicts(raw_txns: DataFrame) -> DataFrame:
    """Transaction ids landed with differing contents; exact repeats are not conflicts."""
    content = F.struct(*content_keys(raw_txns, [c for c in raw_txns.columns if c not in ("transaction_id", "landed_at")]))
    agg = raw_txns.groupBy("transaction_id").agg(
        F.count_distinct(content).alias("versions"),
        F.count(F.lit(1)).alias("landed_rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return agg.where(F.col("versions") >= 2)


def feed_vs_history_nav(feed_records: DataFrame, nav_history: DataFrame) -> DataFrame:
    """Feed NAVs beside observed history NAVs for the same fund and date."""
    feed = (feed_records.where(F.col("scheme_code").rlike(r"^\d+$") & F.col("net_asset_value").isNotNull()
                               & F.col("date").isNotNull())
            .select(F.col("scheme_code").try_cast("bigint").alias("amfi_code"), "date", "net_asset_value")
            .groupBy("amfi_code", "date").agg(F.min("net_asset_value").alias("feed_nav")))
    hist = nav_history.where(~F.col("nav_filled_flag")).select("amfi_code", "date", F.col("nav").alias("history_nav"))
    joined = feed.join(hist, ["amfi_code", "date"])
    return joined.select("amfi_code", "date", "feed_nav", "history_nav",
                         (F.col("feed_nav") - F.col("history_nav")).alias("difference"))


def price_at_or_before(transactions: DataFrame, nav_history: DataFrame, bounds: DataFrame | None = None,
                       carry: Sequence[str] = ()) -> DataFrame:
    """Each transaction priced at its fund's NAV on its date or the latest date before it.

    ``nav_history`` must be gap-filled (one row per calendar day between each
    fund's first and last date), which turns the as-of lookup into an
    equi-join: the lookup day is the transaction date capped at the fund's
    last day, and there is no price before the fund's first day. The join
    key includes the day, so a fund with a large share of transactions is
    spread over all its days; adaptive skew handling splits any hot day.
    Transactions without a price get made-up days that match nothing, which
    spreads them too.

    ``bounds`` (``amfi_code, _first, _last``) may be given when it is cheaper
    to get than from the filled history, such as from the valid landed rows.
    ``carry`` names more columns of the transactions to keep.
    """
    if bounds is None:
        bounds = nav_history.groupBy("amfi_code").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    priced = transactions.join(bounds, "amfi_code", "left").withColumn(
        "_lookup", F.coalesce(
            F.when(F.col("transaction_date") >= F.col("_first"),
                   F.unix_date(F.least(F.col("transaction_date"), F.col("_last")))),
            (F.pmod(F.xxhash64("transaction_id"), F.lit(1_000_000)) - 1_000_000_000).cast("int")))
    days = nav_history.select("amfi_code", F.unix_date("date").alias("_lookup"), F.col("date").alias("nav_date"), "nav")
    out = priced.join(days, ["amfi_code", "_lookup"], "left")
    return out.select("transaction_id", "amfi_code", "transaction_date", "amount", "nav_date", "nav",
                      (F.col("amount") / F.col("nav")).alias("units"), *carry)


def investors_per_fund_month(transactions: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct investors and transactions per fund and calendar month.

    ``approximate`` swaps the exact distinct count for the estimate of a
    sketch, which is small for a small group and never exceeds a few kilobytes.
    """
    month = month_start(F.col("transaction_date")).alias("month")
    investors = (F.hll_sketch_estimate(F.hll_sketch_agg("investor_id", F.lit(14))).alias("investors_estimate") if approximate
                 else F.count_distinct("investor_id").alias("investors"))
    return transactions.groupBy("amfi_code", month).agg(investors, F.count(F.lit(1)).alias("transactions"))


def folio_vs_active_investors(folios: DataFrame, investors: DataFrame) -> DataFrame:
    """Largest reported folio count per fund-month beside investors who transacted (0 if none)."""
    reported = folios.groupBy("amfi_code", "month").agg(F.max("folio_count").alias("folio_count"))
    joined = reported.join(investors.select("amfi_code", "month", "investors"), ["amfi_code", "month"], "left")
    return joined.select("amfi_code", "month", "folio_count",
                         F.coalesce(F.col("investors"), F.lit(0)).cast("bigint").alias("active_investors"))


def holdings_sector_exposure(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy("amfi_code", "sector").agg(
        exact_sum(F.col("holding_percent")).alias("total_percent"), F.count(F.lit(1)).alias("holdings"))


def holdings_weight_totals(holdings: DataFrame) -> DataFrame:
    agg = holdings.groupBy("amfi_code").agg(
        exact_sum(F.col("holding_percent")).alias("_total"),
        F.count(F.lit(1)).alias("holdings"),
        F.count_distinct("stock_name").alias("distinct_stocks"))
    return agg.select("amfi_code", F.col("_total").alias("total_percent"), "holdings",
                      "distinct_stocks", (F.col("_total") > 100).alias("over_100"))


def fund_vs_benchmark_returns(performance: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Derived one-year fund return beside each of its benchmarks' one-year returns."""
    joined = performance.select("amfi_code", F.col("one_year_return_percent").alias("fund_return_1y")).join(
        benchmarks.select("amfi_code", "benchmark", F.col("benchmark_return_1y_percent").alias("benchmark_return_1y")),
        "amfi_code")
    return joined.select("amfi_code", "benchmark", "fund_return_1y", "benchmark_return_1y",
                         (F.col("fund_return_1y") - F.col("benchmark_return_1y")).alias("excess_return_1y"))


def monthly_net_flows(transactions: DataFrame) -> DataFrame:
    """Purchases (SIP and Lumpsum), redemptions and net flow per fund and calendar month."""
    is_purchase = F.col("transaction_type").isin("SIP", "Lumpsum")
    is_redemption = F.col("transaction_type") == "Redemption"
    amount, none = F.col("amount"), F.lit(0.0)
    return transactions.groupBy("amfi_code", month_start(F.col("transaction_date")).alias("month")).agg(
        exact_sum(F.when(is_purchase, amount).otherwise(none)).alias("purchases"),
        exact_sum(F.when(is_redemption, amount).otherwise(none)).alias("redemptions"),
        exact_sum(F.when(is_purchase, amount).when(is_redemption, -amount).otherwise(none)).alias("net_flow"))


def category_flows_by_year(flows: DataFrame) -> DataFrame:
    """Yearly gross and net flows per category, with the category's previous year's net inflow."""
    agg = flows.groupBy("scheme_category", F.year("month").alias("year")).agg(
        *[exact_sum(F.col(c)).alias(c) for c in ("gross_inflow_crore", "gross_outflow_crore", "net_inflow_crore")])
    w = Window.partitionBy("scheme_category").orderBy("year")
    return agg.withColumn("previous_year_net_inflow", F.lag("net_inflow_crore").over(w))


def sip_month_over_month(sip: DataFrame) -> DataFrame:
    totals = sip.groupBy("month").agg(exact_sum(F.col("sip_contribution_crore")).alias("total_sip_crore"))
    return period_growth(totals, "month", "total_sip_crore", "previous_month_sip", "growth_percent").select(
        "month", "total_sip_crore", "previous_month_sip", "growth_percent")


def house_name_variants(*house_columns: DataFrame) -> DataFrame:
    """House names that differ only in case or whitespace from another spelling.

    Each input is a one-column DataFrame of normalised ``fund_house`` values.
    """
    return name_variants(reduce(DataFrame.union, house_columns), "fund_house_variant")


def aum_share_by_house_month(aum: DataFrame) -> DataFrame:
    """Each house's share of the month's total AUM; shares of a month add to 100.

    Both the house sum and the month total are exact decimal sums, so the
    share does not depend on the order rows are added in.
    """
    per_house = aum.groupBy("month", "fund_house").agg(exact_sum(F.col("aum_crore")).alias("_exact"))
    month_total = F.sum("_exact").over(Window.partitionBy("month"))
    return per_house.select("month", "fund_house", F.col("_exact").alias("aum_crore"),
                            (F.col("_exact") * 100 / month_total).alias("share_percent"))


def amount_quantiles_by_type(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of amounts per type; rank error at most n / accuracy."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = transactions.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("transaction_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def net_inflow_check(flows: DataFrame) -> DataFrame:
    computed = F.col("gross_inflow_crore") - F.col("gross_outflow_crore")
    return flows.select("*", computed.alias("computed_net_inflow_crore")).withColumn(
        "net_difference", F.col("net_inflow_crore") - F.col("computed_net_inflow_crore"))


def transaction_type_audit(raw_txns: DataFrame) -> DataFrame:
    """Landed type spellings (normalised, case kept), their standard type and row counts."""
    typed = normalize_text(raw_txns.select("transaction_type"))
    agg = typed.groupBy(F.col("transaction_type").alias("transaction_type_raw")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return agg.select("transaction_type_raw", standard_transaction_type(F.col("transaction_type_raw")).alias(
        "mapped_type"), "row_count")


def house_word(name: Column) -> Column:
    """The text before the first space, or the whole name; null for null."""
    return F.substring_index(name, " ", 1)


def scheme_attributes(funds: DataFrame) -> DataFrame:
    name = F.col("scheme_name")
    return funds.select(
        "amfi_code", "scheme_name", house_word(name).alias("fund_house_word"),
        F.coalesce(F.lower(name).contains("direct"), F.lit(False)).alias("is_direct_plan"),
        F.coalesce(F.lower(name).contains("growth"), F.lit(False)).alias("is_growth_plan"))


def risk_grade_by_category(raw_master: DataFrame) -> DataFrame:
    cats = normalize_text(raw_master.select("scheme_category")).distinct()
    return cats.select("scheme_category", risk_grade(F.col("scheme_category")).alias("risk_grade"))


def fund_house_counts(funds: DataFrame) -> DataFrame:
    named = funds.where(F.col("scheme_name").isNotNull())
    agg = named.groupBy(house_word(F.col("scheme_name")).alias("fund_house")).agg(
        F.count(F.lit(1)).alias("scheme_count"))
    return agg.orderBy(F.col("scheme_count").desc(), "fund_house")


def fund_categories(raw_nav: DataFrame) -> DataFrame:
    cats = normalize_text(raw_nav.select("scheme_category"))
    return cats.where(F.col("scheme_category").isNotNull()).distinct().orderBy("scheme_category")


def _nav_typed_with(raw_nav: DataFrame, group: str) -> DataFrame:
    typed = normalize_text(raw_nav.select("scheme_code", group, "nav"))
    return typed.select(F.col("scheme_code"), group, to_number(F.col("nav")).alias("nav"))


def exact_mean(c: Column) -> Column:
    """Mean as the exact decimal sum, taken to double, divided by the count: one rounding, order-free.

    Null when no value is present.
    """
    return F.try_divide(exact_sum(c), F.count(c).cast("double"))


def scheme_type_summary(raw_nav: DataFrame) -> DataFrame:
    typed = _nav_typed_with(raw_nav, "scheme_type").where(F.col("scheme_type").isNotNull())
    return typed.groupBy("scheme_type").agg(
        F.count_distinct("scheme_code").alias("scheme_count"), F.count("nav").alias("nav_records"),
        exact_mean(F.col("nav")).alias("avg_nav"))


def scheme_category_summary(raw_nav: DataFrame) -> DataFrame:
    typed = _nav_typed_with(raw_nav, "scheme_category").where(F.col("scheme_category").isNotNull())
    agg = typed.groupBy("scheme_category").agg(
        F.count_distinct("scheme_code").alias("scheme_count"), F.count("nav").alias("nav_records"),
        F.min("nav").alias("min_nav"), F.max("nav").alias("max_nav"),
        exact_mean(F.col("nav")).alias("avg_nav"))
    return agg.orderBy(F.col("scheme_count").desc(), "scheme_category")


def nav_quality_report(raw_nav: DataFrame) -> DataFrame:
    """Per fund: first non-null name by landing, NAV completeness and the date range."""
    typed = valid_nav_rows(raw_nav)
    named_first = F.when(F.col("scheme_name").isNotNull(), F.struct("landed_at", "scheme_name"))
    return typed.groupBy("amfi_code").agg(
        F.min_by("scheme_name", named_first).alias("scheme_name"),
        F.count("nav").alias("total_records"),
        F.count_if(F.col("nav").isNull()).alias("missing_nav"),
        F.count_if(F.col("date").isNull()).alias("missing_date"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"))


def gap_fill_summary(nav_history: DataFrame) -> DataFrame:
    return nav_history.groupBy("amfi_code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_if(~F.col("nav_filled_flag")).alias("observed_days"),
        F.count_if(F.col("nav_filled_flag")).alias("filled_days"))



def nav_gap_runs(nav_history: DataFrame, min_days: int = 5) -> DataFrame:
    """Runs of consecutive gap-filled days per fund that last at least ``min_days`` days.

    Every observed day is followed by exactly the filled days up to the
    fund's next observation, so runs come from one ``lead`` over a fund's
    observed days (at most one row per calendar day). Weekends and single
    holidays give runs of two to four days; longer runs point at a feed
    that stopped landing.
    """
    observed = nav_history.where(~F.col("nav_filled_flag")).select("amfi_code", "date")
    nxt = F.lead("date").over(Window.partitionBy("amfi_code").orderBy("date"))
    spans = observed.withColumn("_next", nxt).where(F.col("_next").isNotNull())
    runs = spans.select("amfi_code", F.date_add("date", 1).alias("gap_start"),
                        F.date_sub("_next", 1).alias("gap_end"),
                        (F.datediff("_next", "date") - 1).alias("gap_days"))
    return runs.where(F.col("gap_days") >= min_days)

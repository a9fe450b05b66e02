"""Studies of funds and houses: risk, index tracking, versions of master data, assets per account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navwright.functions import exact_sum, to_iso_date, to_number
from navwright.operators.cleaners import code_of, normalize_text
from navwright.operators.dedup import keep_first, row_order
from navwright.operators.star import DIM_FUND_COLUMNS

#: Trading days in a year, for yearly figures from daily returns.
TRADING_DAYS = 252


def canonical_name(name: Column) -> Column:
    """A name in lower case with every run of whitespace as one space."""
    return F.lower(F.regexp_replace(name, r"(?U)\s+", " "))


def name_variants(names: DataFrame, variant: str) -> DataFrame:
    """Values of the one-column ``names`` that differ from another only in case or spacing, with their rows.

    Values are counted first, so the window runs over one row per distinct spelling.
    """
    value = F.col(names.columns[0])
    counted = names.where(value.isNotNull()).groupBy(value.alias(variant)).agg(F.count(F.lit(1)).alias("rows"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return counted.withColumn("canonical", canonical_name(F.col(variant))).withColumn("_spellings", spellings).where(
        F.col("_spellings") >= 2).select(variant, "canonical", "rows")


def _yearly_percent(daily: Column) -> Column:
    return F.stddev_samp(daily) * F.sqrt(F.lit(TRADING_DAYS)) * 100


def risk_profile(observed: DataFrame) -> DataFrame:
    """Yearly volatility and deepest fall from a peak per fund, from one observed NAV per fund and day.

    Returns run from one observation to the next. Of equal falls the earliest
    counts, and of equal peaks too. The dates are null when the NAV never falls.
    """
    days = Window.partitionBy("amfi_code").orderBy("date")
    earliest = -F.unix_date("date")
    peak = F.max(F.struct("nav", earliest.alias("day"))).over(days.rowsBetween(Window.unboundedPreceding, 0))
    rows = observed.select("amfi_code", "date", "nav", (F.col("nav") / F.lag("nav").over(days) - 1).alias("change"),
                           peak.alias("peak"))
    rows = rows.withColumn("fall", (F.col("peak.nav") - F.col("nav")) / F.col("peak.nav") * 100)
    deepest = F.max_by(F.struct("date", F.date_from_unix_date(-F.col("peak.day")).alias("peak_date")),
                       F.struct("fall", earliest))
    per_fund = rows.groupBy("amfi_code").agg(
        F.count("change").alias("returns"), _yearly_percent(F.col("change")).alias("volatility_percent"),
        F.max("fall").alias("max_drawdown_percent"), deepest.alias("deepest"))
    fell = F.col("max_drawdown_percent") > 0
    return per_fund.select("amfi_code", "returns", "volatility_percent", "max_drawdown_percent",
                           F.when(fell, F.col("deepest.peak_date")).alias("peak_date"),
                           F.when(fell, F.col("deepest.date")).alias("trough_date"))


def clean_index_levels(raw: DataFrame) -> DataFrame:
    """``index`` (canonical name), ``date`` and ``level``: the first landed valid level of each index and day."""
    df = normalize_text(raw)
    typed = df.select(canonical_name(F.col("index_name")).alias("index"), to_iso_date(F.col("date")).alias("date"),
                      to_number(F.col("close_level")).alias("level"), "landed_at")
    valid = typed.where(F.col("index").isNotNull() & F.col("date").isNotNull() & (F.col("level") > 0))
    return keep_first(valid, ["index", "date"], [F.col("landed_at").asc_nulls_last(), F.col("level").asc()]).drop("landed_at")


def index_tracking(observed: DataFrame, benchmarks: DataFrame, levels: DataFrame) -> DataFrame:
    """Beta, correlation and tracking error of each fund against each of its benchmarks.

    Returns run between neighbouring days on which both the fund and the
    index have a value. A benchmark without levels keeps its row, with no returns.
    """
    pairs = benchmarks.select("amfi_code", "benchmark", canonical_name(F.col("benchmark")).alias("index"))
    days = Window.partitionBy("amfi_code", "benchmark").orderBy("date")
    common = observed.select("amfi_code", "date", "nav").join(pairs, "amfi_code").join(levels, ["index", "date"])
    changes = common.select("amfi_code", "benchmark", (F.col("nav") / F.lag("nav").over(days) - 1).alias("fund"),
                            (F.col("level") / F.lag("level").over(days) - 1).alias("market")).where("fund is not null")
    together = F.covar_samp("fund", "market")
    measured = changes.groupBy("amfi_code", "benchmark").agg(
        F.count(F.lit(1)).alias("returns"),
        F.try_divide(together, F.var_samp("market")).alias("beta"),
        F.try_divide(together, F.stddev_samp("fund") * F.stddev_samp("market")).alias("correlation"),
        _yearly_percent(F.col("fund") - F.col("market")).alias("tracking_error_percent"))
    return pairs.join(measured, ["amfi_code", "benchmark"], "left").select(
        "amfi_code", "benchmark", F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"), "beta", "correlation",
        "tracking_error_percent")


def fund_versions(raw: DataFrame) -> DataFrame:
    """Every version of a fund's master data with the time from which, and until which, it held.

    A landed row that changes nothing starts no version; a return to earlier
    values does. Of rows landed at the same time the smallest counts.
    """
    texts = [c for c in DIM_FUND_COLUMNS if c != "amfi_code"]
    df = normalize_text(raw)
    df = df.withColumn("amfi_code", code_of(df)).where(F.col("amfi_code").isNotNull())
    landed = keep_first(df, ["amfi_code", "landed_at"], row_order(df, ["landed_at"], exclude=["amfi_code"]))
    times = Window.partitionBy("amfi_code").orderBy("landed_at")
    now = F.struct(*texts)
    changed = landed.withColumn("_changed", ~now.eqNullSafe(F.lag(now).over(times))).where("_changed")
    until = F.lead("landed_at").over(times)
    return changed.select("amfi_code", "scheme_label", "fund_house", "scheme_type", "scheme_category", "scheme_name",
                          "isin_growth", "isin_div_reinvestment", "risk_grade", F.col("landed_at").alias("valid_from"),
                          until.alias("valid_to"), until.isNull().alias("is_current"))


def assets_per_folio(aum: DataFrame, folios: DataFrame) -> DataFrame:
    """Each house's monthly assets in rupees per investor account, and growth since its latest earlier month."""
    assets = aum.groupBy("fund_house", "month").agg(exact_sum(F.col("aum_crore")).alias("aum_crore"))
    accounts = folios.groupBy("fund_house", "month", "amfi_code").agg(F.max("folio_count").alias("folio_count")).groupBy(
        "fund_house", "month").agg(F.sum("folio_count").alias("folio_count"))
    previous = F.lag("aum_per_folio").over(Window.partitionBy("fund_house").orderBy("month"))
    return assets.join(accounts, ["fund_house", "month"]).select(
        "fund_house", "month", "aum_crore", "folio_count",
        (F.col("aum_crore") * 10_000_000 / F.col("folio_count")).alias("aum_per_folio"),
    ).withColumn("previous_aum_per_folio", previous).withColumn("growth_percent", (
        F.col("aum_per_folio") - F.col("previous_aum_per_folio")) * 100 / F.col("previous_aum_per_folio"))


def rolling_returns(nav_history: DataFrame, years: tuple[int, ...] = (1, 3)) -> DataFrame:
    """Returns in percent over all holding periods of ``years`` calendar years that start on an observed day.

    ``nav_history`` is gap-filled, so a period's end is found by its date. A period that ends after the fund's last day does not count.
    """
    starts = nav_history.where("NOT nav_filled_flag").select(
        "amfi_code", F.col("date").alias("start"), F.col("nav").alias("start_nav"), F.explode(F.array(*map(F.lit, years))).alias("years"))
    ends = nav_history.select("amfi_code", "date", F.col("nav").alias("end_nav"))
    periods = starts.withColumn("date", F.add_months("start", F.col("years") * 12)).join(ends, ["amfi_code", "date"])
    gained = periods.withColumn("percent", (F.col("end_nav") - F.col("start_nav")) / F.col("start_nav") * 100)
    return gained.groupBy("amfi_code", "years").agg(
        F.count(F.lit(1)).alias("periods"), F.avg("percent").alias("mean_return_percent"), F.median("percent").alias("median_return_percent"),
        F.min("percent").alias("lowest_return_percent"), F.max("percent").alias("highest_return_percent"),
        (F.count_if(F.col("end_nav") < F.col("start_nav")) * 100 / F.count(F.lit(1))).alias("loss_percent"),
        F.min_by("start", F.struct("percent", "start")).alias("worst_start"))

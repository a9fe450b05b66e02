"""Daily NAV series: gap fill, metadata fill, latest rows, trailing returns, period growth.

The gap fill needs no calendar table and no range join: each observed day is
exploded forward to the day before the fund's next observation, in the same
stage as the window that finds that next observation. A fund's window holds
at most one row per calendar day, so its size is bounded by the calendar and
not by the volume of landed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navwright.functions import rounded_percent_change
from navwright.operators.cleaners import valid_nav_rows
from navwright.operators.dedup import keep_first

# Scheme metadata carried on every NAV row and filled across days.
NAV_METADATA = ("scheme_label", "scheme_name", "fund_house", "scheme_type", "scheme_category")
NAV_HISTORY_COLUMNS = ("date", "amfi_code", *NAV_METADATA, "nav", "nav_filled_flag")


def fill_metadata(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> list[Column]:
    """Per column: the row's own value, else the latest earlier non-null, else the earliest later non-null.

    The backward part only matters before a key's first non-null value, where
    the earliest later non-null is the first non-null of the whole key, so a
    whole-partition frame replaces a frame running to the end of the key.
    """
    running = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                               Window.unboundedFollowing)
    return [F.coalesce(F.last(c, True).over(running), F.first(c, True).over(whole)).alias(c) for c in columns]


def fill_daily(observed: DataFrame, key: str = "amfi_code", date: str = "date", value: str = "nav",
               carry: Sequence[str] = NAV_METADATA, flag: str = "nav_filled_flag") -> DataFrame:
    """One row per calendar day between each key's own first and last date.

    ``observed`` must hold one row per key and date. New days copy the value
    and filled metadata of the latest earlier observation and are flagged.
    """
    w = Window.partitionBy(key).orderBy(date)
    spans = observed.select(
        key, F.col(date).alias("_observed"), value,
        *fill_metadata(observed, key, date, carry),
        F.lead(date).over(w).alias("_next"),
    )
    days = F.sequence(F.col("_observed"), F.coalesce(F.date_sub(F.col("_next"), 1), F.col("_observed")))
    exploded = spans.select("*", F.explode(days).alias(date))
    return exploded.select(date, key, *carry, value, (F.col(date) != F.col("_observed")).alias(flag))


def nav_keep_order(carry: Sequence[str] = NAV_METADATA) -> list[Column]:
    """Which landed row of a fund-day is kept: earliest landed, then smallest NAV, then the smallest row."""
    return [F.col("landed_at").asc(), F.col("nav").asc()] + [F.col(c).asc_nulls_last() for c in carry]


def observed_nav(raw: DataFrame, carry: Sequence[str] = NAV_METADATA) -> DataFrame:
    """Valid NAV rows, one per fund and date: earliest landed, ties to the smallest NAV.

    ``carry`` names the metadata to keep. Without any, only the code, date,
    NAV and landing time are read and shuffled; the NAV kept is the same.
    """
    typed = valid_nav_rows(raw if carry else raw.select("scheme_code", "date", "nav", "landed_at"))
    for c in carry:
        if c not in typed.columns:
            typed = typed.withColumn(c, F.lit(None).cast("string"))
    flagged = typed.withColumn("_valid", F.col("amfi_code").isNotNull() & F.col("date").isNotNull()
                               & F.coalesce(F.col("nav") > 0, F.lit(False)))
    return keep_first(flagged, ["amfi_code", "date"], nav_keep_order(carry), valid="_valid")


def history_bounds(raw: DataFrame) -> DataFrame:
    """Each fund's first and last valid date: the span of its cleaned, gap-filled history.

    Deduplication and the fill keep exactly the valid dates' range, so this
    one aggregate over the landed rows gives the span without running them.
    """
    typed = valid_nav_rows(raw.select("scheme_code", "date", "nav"))
    valid = typed.where(F.col("amfi_code").isNotNull() & F.col("date").isNotNull() & (F.col("nav") > 0))
    return valid.groupBy("amfi_code").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))


def clean_nav_history(raw: DataFrame) -> DataFrame:
    """Validate, keep the first landed NAV per fund and day, then fill every missing calendar day."""
    return fill_daily(observed_nav(raw).drop("landed_at"))


def daily_nav(raw: DataFrame) -> DataFrame:
    """``clean_nav_history`` without scheme metadata: date, code, NAV and fill flag."""
    return fill_daily(observed_nav(raw, carry=()).drop("landed_at"), carry=())


def latest_nav_snapshot(raw: DataFrame) -> DataFrame:
    """Each fund's newest landed row from the raw history, nothing deduplicated or filtered.

    Null dates rank below every date; among rows of the latest date the
    earliest landed wins, then the smallest NAV, nulls last, then the
    smallest row. A null NAV is kept. One grouped ``min_by`` over a sort key
    that puts the wanted row first, so partial aggregation applies.
    """
    typed = valid_nav_rows(raw)
    cols = ["scheme_label", "scheme_name", "fund_house", "scheme_type", "scheme_category", "date", "nav"]
    key = F.struct(
        F.col("date").isNull(), -F.unix_date(F.col("date")),
        F.col("landed_at"),
        F.col("nav").isNull(), F.col("nav"),
        *[x for c in NAV_METADATA for x in (F.col(c).isNull(), F.col(c))],
    )
    best = typed.groupBy("amfi_code").agg(F.min_by(F.struct(*cols), key).alias("_row"))
    return best.select("amfi_code", *[F.col(f"_row.{c}").alias(c) for c in cols])


def cumulative_return(latest: Column, base: Column) -> Column:
    """(latest - base) / base * 100 to two places; null for a null or zero base."""
    return rounded_percent_change(latest, base)


def derive_scheme_performance(raw_nav: DataFrame, funds: DataFrame) -> DataFrame:
    """First and latest NAV and 1-year, 3-year and total cumulative returns per fund.

    Works on the raw history (not deduplicated, filtered or filled), rows with
    a null date ignored. Funds are the codes of ``funds`` with at least two
    rows. Rows are ordered by date, then earliest landing, then smallest NAV.
    A horizon's base is the first row on or after the fund's latest date
    minus 12 or 36 calendar months; it is null when fewer than two rows lie on
    or after that cutoff. Two aggregations: the per-fund latest date, joined
    back (one row per fund, so adaptive execution can broadcast it), then one
    grouped pass with conditional ``min_by``.
    """
    typed = valid_nav_rows(raw_nav).where(F.col("date").isNotNull()).select("amfi_code", "date", "nav",
                                                                              "landed_at")
    hist = typed.join(funds.select("amfi_code").distinct(), "amfi_code", "left_semi")
    last = hist.groupBy("amfi_code").agg(F.max("date").alias("_last"))
    h = hist.join(last, "amfi_code").withColumns({
        "_cut1": F.add_months(F.col("_last"), -12),
        "_cut3": F.add_months(F.col("_last"), -36),
    })
    order = F.struct(F.col("date"), F.col("landed_at"), F.col("nav").isNull(), F.col("nav"))
    agg = h.groupBy("amfi_code").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min_by("nav", order).alias("first_nav"),
        F.max_by("nav", order).alias("latest_nav"),
        F.min_by("nav", F.when(F.col("date") >= F.col("_cut1"), order)).alias("_base1"),
        F.count_if(F.col("date") >= F.col("_cut1")).alias("_n1"),
        F.min_by("nav", F.when(F.col("date") >= F.col("_cut3"), order)).alias("_base3"),
        F.count_if(F.col("date") >= F.col("_cut3")).alias("_n3"),
    ).where(F.col("_rows") >= 2)
    return agg.select(
        "amfi_code", "first_nav", "latest_nav",
        F.when(F.col("_n1") >= 2, cumulative_return(F.col("latest_nav"), F.col("_base1"))).alias(
            "one_year_return_percent"),
        F.when(F.col("_n3") >= 2, cumulative_return(F.col("latest_nav"), F.col("_base3"))).alias(
            "three_year_return_percent"),
        cumulative_return(F.col("latest_nav"), F.col("first_nav")).alias("total_return_percent"),
    )


def period_growth(totals: DataFrame, period: str, total: str, previous: str, growth: str,
                  partition: Sequence[str] = ()) -> DataFrame:
    """Previous period present (gaps skipped) and growth percent to two places.

    ``totals`` holds one row per period (per partition); it is small, one row
    per month or year, so an unpartitioned window over it is cheap.
    """
    w = Window.partitionBy(*partition).orderBy(period) if partition else Window.orderBy(period)
    prev = F.lag(total).over(w)
    return totals.select(
        "*", prev.alias(previous),
    ).withColumn(growth, rounded_percent_change(F.col(total), F.col(previous)))


def merged_history(sources: dict[str, DataFrame]) -> DataFrame:
    """One daily NAV history from several sources of ``amfi_code``, ``date`` and ``nav``, each with one row per fund and day.

    A day's NAV comes from the first source, in the order given, that has one;
    ``source`` names it. Days that none has copy the day before and are ``filled``.
    """
    ranked = [df.select("amfi_code", "date", "nav", F.lit(name).alias("source"), F.lit(k).alias("_rank"))
              for k, (name, df) in enumerate(sources.items())]
    best = reduce(DataFrame.union, ranked).groupBy("amfi_code", "date").agg(F.min_by(F.struct("nav", "source"), "_rank").alias("_b"))
    filled = fill_daily(best.select("amfi_code", "date", "_b.*"), carry=("source",), flag="_filled")
    return filled.select("amfi_code", "date", "nav", F.when(F.col("_filled"), "filled").otherwise(F.col("source")).alias("source"))

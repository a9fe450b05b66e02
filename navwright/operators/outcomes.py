"""What cleaning does with every landed row: kept, a repeat of a kept row, or rejected for the first bad value."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navwright.functions import to_iso_date, to_month, to_number
from navwright.operators import cleaners
from navwright.operators.timeseries import clean_nav_history

#: Each landed dataset's cleaner.
CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "scheme_master": cleaners.clean_fund_master, "nav_rows": clean_nav_history, "house_aum": cleaners.clean_aum,
    "sip_monthly": cleaners.clean_monthly_sip, "category_flows": cleaners.clean_category_inflows,
    "folio_counts": cleaners.clean_folio_count, "scheme_returns": cleaners.clean_scheme_performance,
    "investor_txns": cleaners.clean_transactions, "portfolio_holdings": cleaners.clean_holdings,
    "index_benchmarks": cleaners.clean_benchmark,
}

KEPT, REPEAT = "kept", "repeat"


@dataclass(frozen=True)
class Rule:
    """Columns that must have a value, in order, those of them that must be above zero, and the columns kept once."""

    required: tuple[str, ...]
    key: tuple[str, ...]
    positive: tuple[str, ...] = ()


RULES = {
    "scheme_master": Rule(("amfi_code",), ("amfi_code",)),
    "nav_rows": Rule(("date", "amfi_code", "nav"), ("date", "amfi_code"), ("nav",)),
    "house_aum": Rule(("fund_house", "aum_crore", "month"), ("fund_house", "aum_crore", "month"), ("aum_crore",)),
    "sip_monthly": Rule(("month", "sip_contribution_crore", "sip_accounts_lakh"),
                        ("month", "sip_contribution_crore", "sip_accounts_lakh"), ("sip_contribution_crore", "sip_accounts_lakh")),
    "category_flows": Rule(("scheme_category", "month"),
                           ("scheme_category", "month", "gross_inflow_crore", "gross_outflow_crore", "net_inflow_crore")),
    "folio_counts": Rule(("amfi_code", "folio_count", "month"),
                         ("amfi_code", "scheme_name", "fund_house", "folio_count", "month"), ("folio_count",)),
    "scheme_returns": Rule(("amfi_code",), ("amfi_code",)),
    "investor_txns": Rule(("transaction_id", "investor_id", "amfi_code", "transaction_type", "transaction_date", "amount"),
                          ("transaction_id",), ("amount",)),
    "portfolio_holdings": Rule(("amfi_code", "stock_name", "sector", "holding_percent"),
                               ("amfi_code", "scheme_name", "stock_name", "sector", "holding_percent"), ("holding_percent",)),
    "index_benchmarks": Rule(("amfi_code", "benchmark"), ("amfi_code", "benchmark")),
}

_NUMBERS = {"nav", "aum_crore", "sip_contribution_crore", "sip_accounts_lakh", "gross_inflow_crore", "gross_outflow_crore",
            "net_inflow_crore", "amount", "holding_percent"}


def _value(df: DataFrame, column: str) -> Column:
    """A cleaned column, read from the normalised landed one."""
    if column == "amfi_code":
        return cleaners.code_of(df)
    if column == "transaction_type":
        return cleaners.standard_transaction_type(F.col(column))
    if column == "folio_count":
        return to_number(F.col(column)).try_cast("bigint")
    readers = {"month": to_month, "date": to_iso_date, "transaction_date": to_iso_date, **dict.fromkeys(_NUMBERS, to_number)}
    return readers.get(column, lambda c: c)(F.col(column))


def judged_rows(raw: DataFrame, rule: Rule) -> DataFrame:
    """``landed`` (the row as it came), ``outcome`` (the first column with a bad value, else null) and ``key``."""
    df = cleaners.normalize_text(raw.select("*", F.struct("*").alias("landed")))
    values = df.select("landed", F.struct(*[_value(df, c).alias(c) for c in dict.fromkeys((*rule.required, *rule.key))]).alias("v"))
    bad = [F.when(F.coalesce(F.col(f"v.{c}") <= 0, F.lit(True)) if c in rule.positive else F.col(f"v.{c}").isNull(), F.lit(c))
           for c in rule.required]
    outcome = F.coalesce(*bad)
    return values.select("landed", outcome.alias("outcome"), F.when(outcome.isNull(), F.struct(*[f"v.{c}" for c in rule.key])).alias("key"))


def rejected_rows(judged: DataFrame) -> DataFrame:
    """Rejected rows with all their columns as landed and, as ``outcome``, the column that rejects them."""
    return judged.where("outcome IS NOT NULL").select("landed.*", "outcome")


def outcome_counts(judged: DataFrame) -> DataFrame:
    """Landed rows per outcome that occurs. Copies are counted before the shuffle, so a row landed very often costs no task more."""
    counted = judged.groupBy("outcome", "key").agg(F.count(F.lit(1)).alias("n"))
    of_key = F.when(F.col("outcome").isNull(), F.map_from_arrays(F.array(F.lit(KEPT), F.lit(REPEAT)), F.array(F.lit(1).cast("long"), F.col("n") - 1)))
    return counted.select(F.explode(F.coalesce(of_key, F.create_map("outcome", "n"))).alias("outcome", "n")).groupBy("outcome").agg(
        F.sum("n").alias("rows")).where("rows > 0")

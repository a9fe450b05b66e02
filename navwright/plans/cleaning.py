"""Cleaning jobs: one per landed dataset, plus text normalising of the fund master.

Each job reads its landed table under ``root`` and returns the cleaned
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navwright.operators import cleaners
from navwright.operators.timeseries import clean_nav_history as _clean_nav_history
from navwright.plans import sqltext as q
from navwright.sources.tables import read_table


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """The fund master with null tokens nulled and outer whitespace stripped, row for row."""
    return cleaners.normalize_text(read_table(spark, root, "scheme_master"))


def clean_fund_master(spark: SparkSession, root: str) -> DataFrame:
    return cleaners.clean_fund_master(read_table(spark, root, "scheme_master"))


def clean_nav_history(spark: SparkSession, root: str) -> DataFrame:
    return _clean_nav_history(read_table(spark, root, "nav_rows"))


def clean_aum(spark: SparkSession, root: str) -> DataFrame:
    return cleaners.clean_aum(read_table(spark, root, "house_aum"))


def clean_monthly_sip(spark: SparkSession, root: str) -> DataFrame:
    return cleaners.clean_monthly_sip(read_table(spark, root, "sip_monthly"))


def clean_category_inflows(spark: SparkSession, root: str) -> DataFrame:
    return cleaners.clean_category_inflows(read_table(spark, root, "category_flows"))


def clean_folio_count(spark: SparkSession, root: str) -> DataFrame:
    return cleaners.clean_folio_count(read_table(spark, root, "folio_counts"))


def clean_scheme_performance(spark: SparkSession, root: str) -> DataFrame:
    return cleaners.clean_scheme_performance(read_table(spark, root, "scheme_returns"))


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    return cleaners.clean_transactions(read_table(spark, root, "investor_txns"))


def clean_holdings(spark: SparkSession, root: str) -> DataFrame:
    return cleaners.clean_holdings(read_table(spark, root, "portfolio_holdings"))


def clean_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return cleaners.clean_benchmark(read_table(spark, root, "index_benchmarks"))


NORMALIZED_FUND_MASTER_SQL = q.normalized("scheme_master", q.SCHEME_MASTER_TEXT, ["landed_at"])
CLEAN_FUND_MASTER_SQL = q.with_ctes(q.CLEAN_FUND_MASTER_CTE) + " SELECT * FROM clean_fund_master"
CLEAN_NAV_HISTORY_SQL = q.with_ctes(q.CLEAN_NAV_HISTORY_CTE) + " SELECT * FROM clean_nav_history"
CLEAN_AUM_SQL = q.with_ctes(q.CLEAN_AUM_CTE) + " SELECT * FROM clean_aum"
CLEAN_MONTHLY_SIP_SQL = q.with_ctes(q.CLEAN_MONTHLY_SIP_CTE) + " SELECT * FROM clean_monthly_sip"
CLEAN_CATEGORY_INFLOWS_SQL = q.with_ctes(q.CLEAN_CATEGORY_INFLOWS_CTE) + " SELECT * FROM clean_category_inflows"
CLEAN_FOLIO_COUNT_SQL = q.with_ctes(q.CLEAN_FOLIO_COUNT_CTE) + " SELECT * FROM clean_folio_count"
CLEAN_SCHEME_PERFORMANCE_SQL = (q.with_ctes(q.CLEAN_SCHEME_PERFORMANCE_CTE)
                                + " SELECT * FROM clean_scheme_performance")
CLEAN_TRANSACTIONS_SQL = q.with_ctes(q.CLEAN_TRANSACTIONS_CTE) + " SELECT * FROM clean_transactions"
CLEAN_HOLDINGS_SQL = q.with_ctes(q.CLEAN_HOLDINGS_CTE) + " SELECT * FROM clean_holdings"
CLEAN_BENCHMARK_SQL = q.with_ctes(q.CLEAN_BENCHMARK_CTE) + " SELECT * FROM clean_benchmark"

"""Report jobs over the star schema, built from the landed tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.operators import reports
from navwright.operators import star as star_ops
from navwright.operators.timeseries import observed_nav
from navwright.plans import sqltext as q
from navwright.plans.star import CleanInputs, fact_aum_rows, fact_nav_rows, fact_performance_rows
from navwright.sources.tables import read_table


class _Star:
    """Star tables without surrogate ids, each built only when a report reads it.

    Reports take calendar parts from date keys, so the date dimension (which
    needs every cleaned dataset) is never built for them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.inputs = CleanInputs(spark, root)

    @property
    def dim_fund(self) -> DataFrame:
        return star_ops.dim_fund(self.inputs.funds)

    @property
    def fact_nav(self) -> DataFrame:
        return fact_nav_rows(self.inputs.daily_nav)

    @property
    def fact_transactions(self) -> DataFrame:
        return star_ops.fact_transactions(self.inputs.transactions)

    @property
    def fact_performance(self) -> DataFrame:
        return fact_performance_rows(self.inputs.performance)

    @property
    def fact_aum(self) -> DataFrame:
        return fact_aum_rows(self.inputs.aum, self.inputs.funds)


def top_funds_by_aum(spark: SparkSession, root: str) -> DataFrame:
    s = _Star(spark, root)
    return reports.top_funds_by_aum(s.fact_aum, s.dim_fund)


def monthly_average_nav(spark: SparkSession, root: str) -> DataFrame:
    s = _Star(spark, root)
    return reports.monthly_average_nav(s.fact_nav, s.dim_fund)


def sip_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.sip_yoy_growth(CleanInputs(spark, root).sip)


def transactions_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.transactions_by_state(_Star(spark, root).fact_transactions)


def low_expense_funds(spark: SparkSession, root: str) -> DataFrame:
    s = _Star(spark, root)
    return reports.low_expense_funds(s.fact_performance, s.dim_fund)


def top_funds_by_return(spark: SparkSession, root: str) -> DataFrame:
    s = _Star(spark, root)
    return reports.top_funds_by_return(s.fact_performance, s.dim_fund)


def monthly_transactions_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_transactions_by_type(_Star(spark, root).fact_transactions)


def latest_nav_per_fund(spark: SparkSession, root: str) -> DataFrame:
    observed = observed_nav(read_table(spark, root, "nav_rows"), carry=()).withColumn("nav_filled_flag", F.lit(False))
    return reports.latest_nav_per_fund(fact_nav_rows(observed), _Star(spark, root).dim_fund)


def aum_by_fund_house(spark: SparkSession, root: str) -> DataFrame:
    s = _Star(spark, root)
    return reports.aum_by_fund_house(s.fact_aum, s.dim_fund)


def return_anomaly_funds(spark: SparkSession, root: str) -> DataFrame:
    s = _Star(spark, root)
    return reports.return_anomaly_funds(s.fact_performance, s.dim_fund)


SIP_YOY_GROWTH_SQL = q.with_ctes(q.CLEAN_MONTHLY_SIP_CTE) + f""",
years AS (SELECT strftime(month, '%Y') AS year, CAST(sum({q.exact('sip_contribution_crore')}) AS DOUBLE) AS total
          FROM clean_monthly_sip GROUP BY 1),
lagged AS (SELECT year, total, lag(total) OVER (ORDER BY year) AS previous FROM years)
SELECT year, total AS total_sip_crore, previous AS previous_year_sip,
       {q.pct_change('total', 'previous')} AS yoy_growth_percent
FROM lagged ORDER BY year"""

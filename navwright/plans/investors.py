"""Jobs on investors' gains, positions and returns over the landed tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.operators import investors
from navwright.operators.analytics import price_at_or_before
from navwright.operators.settlement import correction_settlement
from navwright.plans import sqltext as q
from navwright.plans.star import CleanInputs
from navwright.session import checkpoint_root


def _lots(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """All cleaned transactions, priced and matched to lots, and the funds' latest NAVs."""
    inputs = CleanInputs(spark, root)
    priced = price_at_or_before(inputs.transactions, inputs.daily_nav, bounds=inputs.nav_bounds,
                                carry=("investor_id", "transaction_type"))
    return investors.matched_lots(priced), investors.latest_navs(inputs.raw("nav_rows"))


def realised_gains_fifo(spark: SparkSession, root: str) -> DataFrame:
    """Cost, proceeds and gain of every redemption, matched to the investor's oldest purchases first."""
    return investors.realised_gains(_lots(spark, root)[0])


def investor_portfolio_statement(spark: SparkSession, root: str) -> DataFrame:
    """Units, cost, value and gains of every investor in every fund they traded."""
    return investors.positions(*_lots(spark, root))


def investor_money_weighted_return(spark: SparkSession, root: str) -> DataFrame:
    """Yearly money-weighted return of every investor over all funds."""
    checkpoint_root(spark)
    lots, latest = _lots(spark, root)
    lots = lots.checkpoint()
    return investors.money_weighted_returns(lots, latest, latest.agg(F.max("nav_date")).first()[0])


def fund_value_movement(spark: SparkSession, root: str) -> DataFrame:
    """Month by month, why the value that investors hold in each fund changed."""
    return investors.fund_value_movement(_lots(spark, root)[0], CleanInputs(spark, root).daily_nav)


def sip_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How long the investors who began systematic investing in a month keep paying."""
    return investors.sip_cohort_retention(CleanInputs(spark, root).transactions)


def nav_correction_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Transactions priced at a NAV that was revised later, with the units and money owed to the investor."""
    inputs = CleanInputs(spark, root)
    return correction_settlement(inputs.transactions, inputs.raw("nav_rows"))


SIP_COHORT_RETENTION_SQL = q.with_ctes(q.CLEAN_TRANSACTIONS_CTE) + f""",
paid AS (
  SELECT investor_id, date_trunc('month', transaction_date) AS month, sum({q.exact('amount')}) AS amount
  FROM clean_transactions WHERE transaction_type = 'SIP' GROUP BY 1, 2),
cohorts AS (SELECT investor_id, min(month) AS cohort_month FROM paid GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_investors FROM cohorts GROUP BY 1)
SELECT CAST(cohort_month AS DATE), date_diff('month', cohort_month, month) AS months_since, any_value(cohort_investors),
       count(*) AS active_investors, count(*) * 100.0 / any_value(cohort_investors) AS retention_percent, CAST(sum(amount) AS DOUBLE) AS amount
FROM paid JOIN cohorts USING (investor_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month"""

NAV_CORRECTION_SETTLEMENT_SQL = q.with_ctes(q.CLEAN_TRANSACTIONS_CTE, q.CLEAN_NAV_HISTORY_CTE) + """,
last_navs AS (
  SELECT amfi_code, date, arg_max(nav, (landed_at, -nav)) AS nav FROM nav_typed
  WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND nav > 0 GROUP BY 1, 2),
latest AS (SELECT amfi_code, arg_max(nav, date) AS nav FROM last_navs GROUP BY 1),
priced AS (
  SELECT t.*, h.date AS nav_date, h.nav FROM clean_transactions t ASOF JOIN clean_nav_history h
  ON t.amfi_code = h.amfi_code AND t.transaction_date >= h.date),
both_navs AS (
  SELECT p.*, c.nav AS corrected_nav, amount / c.nav - amount / p.nav AS more
  FROM priced p ASOF JOIN last_navs c ON p.amfi_code = c.amfi_code AND p.transaction_date >= c.date),
owed AS (SELECT *, CASE transaction_type WHEN 'Redemption' THEN -more ELSE more END AS units_owed FROM both_navs WHERE nav <> corrected_nav)
SELECT transaction_id, investor_id, o.amfi_code, transaction_type, transaction_date, amount, nav_date, o.nav, corrected_nav,
       amount / o.nav AS units, amount / corrected_nav AS corrected_units, units_owed, units_owed * l.nav AS value_owed
FROM owed o JOIN latest l ON o.amfi_code = l.amfi_code"""

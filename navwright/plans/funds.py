"""Jobs on funds and houses over the landed tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navwright.operators import funds
from navwright.operators.cleaners import normalize_text
from navwright.operators.factsheets import factsheets
from navwright.operators.index_mix import index_mix
from navwright.operators.labels import label_audit
from navwright.operators.overlap import most_overlapping
from navwright.operators.timeseries import derive_scheme_performance, observed_nav
from navwright.plans import sqltext as q
from navwright.plans.star import CleanInputs
from navwright.sources.tables import read_table


def fund_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volatility and deepest fall of every fund, from its observed NAVs."""
    return funds.risk_profile(observed_nav(read_table(spark, root, "nav_rows"), carry=()))


def fund_index_tracking(spark: SparkSession, root: str) -> DataFrame:
    """How closely every fund follows each of its benchmark indices."""
    levels = funds.clean_index_levels(read_table(spark, root, "index_levels"))
    observed = observed_nav(read_table(spark, root, "nav_rows"), carry=())
    return funds.index_tracking(observed, CleanInputs(spark, root).benchmarks, levels)


def dim_fund_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of the fund master, later corrections included."""
    return funds.fund_versions(read_table(spark, root, "scheme_master"))


def aum_vs_folio_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly assets per investor account of every fund house."""
    inputs = CleanInputs(spark, root)
    return funds.assets_per_folio(inputs.aum, inputs.folios)


def benchmark_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark names that differ only in case or spacing, across funds and index levels."""
    of_funds = normalize_text(read_table(spark, root, "index_benchmarks").select("benchmark"))
    of_levels = normalize_text(read_table(spark, root, "index_levels").select("index_name"))
    return funds.name_variants(of_funds.union(of_levels), "benchmark_variant")


def fund_overlap_top(spark: SparkSession, root: str) -> DataFrame:
    """The five funds whose holdings overlap each fund's most."""
    return most_overlapping(CleanInputs(spark, root).holdings)


def rolling_returns(spark: SparkSession, root: str) -> DataFrame:
    """What every one-year and three-year holding period of a fund returned."""
    return funds.rolling_returns(CleanInputs(spark, root).daily_nav)


def scheme_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Labels that stand beside the wrong fund, and the fund that each of them names."""
    return label_audit(CleanInputs(spark, root).funds)


def fund_index_mix(spark: SparkSession, root: str) -> DataFrame:
    """The indices that every fund really follows, beside those it declares."""
    levels = funds.clean_index_levels(read_table(spark, root, "index_levels"))
    return index_mix(observed_nav(read_table(spark, root, "nav_rows"), carry=()), CleanInputs(spark, root).benchmarks, levels)


def fund_factsheet(spark: SparkSession, root: str) -> DataFrame:
    """Everything known of a fund in one nested record."""
    inputs, raw_nav = CleanInputs(spark, root), read_table(spark, root, "nav_rows")
    observed = observed_nav(raw_nav, carry=())
    return factsheets(inputs.funds, observed, derive_scheme_performance(raw_nav, inputs.funds), funds.risk_profile(observed),
                      inputs.performance, inputs.benchmarks, inputs.holdings)


ROLLING_RETURNS_SQL = q.with_ctes(q.CLEAN_NAV_HISTORY_CTE) + """,
periods AS (
  SELECT s.amfi_code, y.years, s.date AS start, (e.nav - s.nav) / s.nav * 100 AS percent, e.nav < s.nav AS lost
  FROM clean_nav_history s CROSS JOIN (VALUES (1), (3)) y(years)
  JOIN clean_nav_history e ON e.amfi_code = s.amfi_code AND e.date = CAST(s.date + to_years(y.years) AS DATE)
  WHERE NOT s.nav_filled_flag)
SELECT amfi_code, years, count(*) AS periods, avg(percent) AS mean_return_percent, quantile_cont(percent, 0.5) AS median_return_percent,
       min(percent) AS lowest_return_percent, max(percent) AS highest_return_percent,
       count(*) FILTER (lost) * 100.0 / count(*) AS loss_percent, arg_min(start, (percent, start)) AS worst_start
FROM periods GROUP BY 1, 2"""

FUND_OVERLAP_TOP_SQL = q.with_ctes(q.CLEAN_HOLDINGS_CTE) + f""",
weights AS (SELECT amfi_code, stock_name, sum({q.exact('holding_percent')}) AS weight FROM clean_holdings GROUP BY 1, 2),
pairs AS (
  SELECT a.amfi_code, b.amfi_code AS other_amfi_code, round(sum(least(a.weight, b.weight)), 4) AS overlap, count(*) AS shared_stocks
  FROM weights a JOIN weights b ON a.stock_name = b.stock_name AND a.amfi_code <> b.amfi_code GROUP BY 1, 2)
SELECT amfi_code, row_number() OVER (PARTITION BY amfi_code ORDER BY overlap DESC, other_amfi_code) AS position,
       other_amfi_code, CAST(overlap AS DOUBLE) AS overlap_percent, shared_stocks
FROM pairs QUALIFY position <= 5"""

SCHEME_LABEL_AUDIT_SQL = q.with_ctes(q.CLEAN_FUND_MASTER_CTE) + r""",
worded AS (
  SELECT amfi_code, scheme_label, scheme_name,
         list_distinct(list_transform(regexp_extract_all(scheme_label, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS label,
         list_distinct(list_transform(regexp_extract_all(coalesce(scheme_name, ''), '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS name
  FROM clean_fund_master),
fits AS (
  SELECT a.amfi_code, count(*) AS fitting_funds, bool_or(a.amfi_code = b.amfi_code) AS own,
         arg_min(b.amfi_code, (len(b.name), b.amfi_code)) AS best
  FROM worded a JOIN worded b ON list_has_all(b.name, a.label) WHERE len(a.label) > 0 GROUP BY 1)
SELECT w.amfi_code, w.scheme_label, w.scheme_name, coalesce(own, false) AS label_is_right, coalesce(fitting_funds, 0) AS fitting_funds,
       CASE WHEN own THEN w.amfi_code ELSE best END AS named_amfi_code, n.scheme_name AS named_scheme_name
FROM worded w LEFT JOIN fits f ON w.amfi_code = f.amfi_code
LEFT JOIN clean_fund_master n ON n.amfi_code = CASE WHEN own THEN w.amfi_code ELSE best END
WHERE len(w.label) > 0"""

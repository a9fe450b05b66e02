"""Analytical jobs over the landed tables under ``root``.

Each job returns a DataFrame; the ``*_SQL`` constants state the same result
in DuckDB SQL for jobs whose answer is fixed. The two approximate jobs have
no SQL: they are checked against exact counts and ranks within their stated
error instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navwright.operators import analytics as a
from navwright.operators.timeseries import derive_scheme_performance as _derive
from navwright.operators.timeseries import latest_nav_snapshot as _snapshot
from navwright.plans import sqltext as q
from navwright.plans.ingest import PARSED_PAYLOAD_CTE
from navwright.plans.star import CleanInputs
from navwright.sources.feed import parse_nav_feed as _parse_feed
from navwright.sources.tables import read_table


def nav_revision_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return a.nav_revision_conflicts(read_table(spark, root, "nav_rows"))


def transaction_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return a.transaction_id_conflicts(read_table(spark, root, "investor_txns"))


def feed_vs_history_nav(spark: SparkSession, root: str) -> DataFrame:
    feed = _parse_feed(read_table(spark, root, "nav_feed"))
    return a.feed_vs_history_nav(feed, CleanInputs(spark, root).daily_nav)


def transaction_nav_asof(spark: SparkSession, root: str) -> DataFrame:
    inputs = CleanInputs(spark, root)
    return a.price_at_or_before(inputs.transactions, inputs.daily_nav, bounds=inputs.nav_bounds)


def distinct_investors_per_fund_month(spark: SparkSession, root: str) -> DataFrame:
    return a.investors_per_fund_month(CleanInputs(spark, root).transactions)


def approx_distinct_investors_per_fund_month(spark: SparkSession, root: str) -> DataFrame:
    return a.investors_per_fund_month(CleanInputs(spark, root).transactions, approximate=True)


def folio_vs_active_investors(spark: SparkSession, root: str) -> DataFrame:
    inputs = CleanInputs(spark, root)
    return a.folio_vs_active_investors(inputs.folios, a.investors_per_fund_month(inputs.transactions))


def holdings_sector_exposure(spark: SparkSession, root: str) -> DataFrame:
    return a.holdings_sector_exposure(CleanInputs(spark, root).holdings)


def holdings_weight_totals(spark: SparkSession, root: str) -> DataFrame:
    return a.holdings_weight_totals(CleanInputs(spark, root).holdings)


def derive_scheme_performance(spark: SparkSession, root: str) -> DataFrame:
    inputs = CleanInputs(spark, root)
    return _derive(inputs.raw("nav_rows"), inputs.funds)


def fund_vs_benchmark_returns(spark: SparkSession, root: str) -> DataFrame:
    inputs = CleanInputs(spark, root)
    return a.fund_vs_benchmark_returns(_derive(inputs.raw("nav_rows"), inputs.funds), inputs.benchmarks)


def monthly_net_flows_by_scheme(spark: SparkSession, root: str) -> DataFrame:
    return a.monthly_net_flows(CleanInputs(spark, root).transactions)


def category_flows_by_year(spark: SparkSession, root: str) -> DataFrame:
    return a.category_flows_by_year(CleanInputs(spark, root).flows)


def sip_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return a.sip_month_over_month(CleanInputs(spark, root).sip)


def house_name_variants(spark: SparkSession, root: str) -> DataFrame:
    from navwright.operators.cleaners import normalize_text

    master = normalize_text(read_table(spark, root, "scheme_master").select("fund_house"))
    aum = normalize_text(read_table(spark, root, "house_aum").select("fund_house"))
    return a.house_name_variants(master, aum)


def aum_share_by_house_month(spark: SparkSession, root: str) -> DataFrame:
    return a.aum_share_by_house_month(CleanInputs(spark, root).aum)


def approx_amount_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return a.amount_quantiles_by_type(CleanInputs(spark, root).transactions)


def net_inflow_check(spark: SparkSession, root: str) -> DataFrame:
    return a.net_inflow_check(CleanInputs(spark, root).flows)


def transaction_type_audit(spark: SparkSession, root: str) -> DataFrame:
    return a.transaction_type_audit(read_table(spark, root, "investor_txns"))


def scheme_attributes(spark: SparkSession, root: str) -> DataFrame:
    return a.scheme_attributes(CleanInputs(spark, root).funds)


def risk_grade_by_category(spark: SparkSession, root: str) -> DataFrame:
    return a.risk_grade_by_category(read_table(spark, root, "scheme_master"))


def latest_nav_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _snapshot(read_table(spark, root, "nav_rows"))


def fund_house_counts(spark: SparkSession, root: str) -> DataFrame:
    return a.fund_house_counts(CleanInputs(spark, root).funds)


def fund_categories(spark: SparkSession, root: str) -> DataFrame:
    return a.fund_categories(read_table(spark, root, "nav_rows"))


def scheme_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return a.scheme_type_summary(read_table(spark, root, "nav_rows"))


def scheme_category_summary(spark: SparkSession, root: str) -> DataFrame:
    return a.scheme_category_summary(read_table(spark, root, "nav_rows"))


def nav_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return a.nav_quality_report(read_table(spark, root, "nav_rows"))


def gap_fill_summary(spark: SparkSession, root: str) -> DataFrame:
    return a.gap_fill_summary(CleanInputs(spark, root).daily_nav)


def nav_gap_runs(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled runs of five days or more per fund in the cleaned NAV history."""
    return a.nav_gap_runs(CleanInputs(spark, root).daily_nav)


def parse_nav_feed(spark: SparkSession, root: str) -> DataFrame:
    return _parse_feed(read_table(spark, root, "nav_feed"))


# ---- DuckDB cross-check statements ------------------------------------------------------------------------------

_VALID_NAV = "amfi_code IS NOT NULL AND date IS NOT NULL AND nav > 0"

NAV_REVISION_CONFLICTS_SQL = q.with_ctes(q.NAV_TYPED_CTE) + f"""
SELECT amfi_code, date, count(DISTINCT nav) AS versions, min(nav) AS min_nav, max(nav) AS max_nav,
       arg_min(nav, (landed_at, nav)) AS kept_nav
FROM nav_typed WHERE {_VALID_NAV} GROUP BY amfi_code, date HAVING count(DISTINCT nav) >= 2"""

TRANSACTION_ID_CONFLICTS_SQL = """
SELECT transaction_id, count(DISTINCT c) AS versions, count(*) AS landed_rows, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM (SELECT *, ROW(investor_id, scheme_code, transaction_type, transaction_date, amount, kyc_status, state) AS c
      FROM investor_txns)
GROUP BY transaction_id
HAVING count(DISTINCT c) >= 2"""

_FEED_FIELDS_SQL = ", ".join(
    f"{q.strip(f'string_split(line, {chr(39)};{chr(39)})[{i + 1}]')} AS f{i + 1}" for i in range(6))

PARSE_NAV_FEED_CTE = f"""
feed_split AS (
  SELECT file_name, line_no, {_FEED_FIELDS_SQL} FROM nav_feed WHERE len(string_split(line, ';')) = 6),
parsed_feed AS (
  SELECT file_name, line_no, f1 AS scheme_code, f2 AS isin_growth_or_div_payout, f3 AS isin_div_reinvestment,
         f4 AS scheme_name, {q.number('f5')} AS net_asset_value, {q.dmony_date('f6')} AS date
  FROM feed_split WHERE f1 <> 'Scheme Code')"""

PARSE_NAV_FEED_SQL = q.with_ctes(PARSE_NAV_FEED_CTE) + " SELECT * FROM parsed_feed"

FEED_VS_HISTORY_NAV_SQL = q.with_ctes(PARSE_NAV_FEED_CTE, q.CLEAN_NAV_HISTORY_CTE) + """,
feed AS (SELECT CAST(scheme_code AS BIGINT) AS amfi_code, date, min(net_asset_value) AS feed_nav FROM parsed_feed
         WHERE regexp_full_match(scheme_code, '\\d+') AND net_asset_value IS NOT NULL AND date IS NOT NULL
         GROUP BY 1, 2)
SELECT f.amfi_code, f.date, f.feed_nav, h.nav AS history_nav, f.feed_nav - h.nav AS difference
FROM feed f JOIN clean_nav_history h ON f.amfi_code = h.amfi_code AND f.date = h.date AND NOT h.nav_filled_flag"""

TRANSACTION_NAV_ASOF_SQL = q.with_ctes(q.CLEAN_TRANSACTIONS_CTE, q.CLEAN_NAV_HISTORY_CTE) + """
SELECT t.transaction_id, t.amfi_code, t.transaction_date, t.amount, h.date AS nav_date, h.nav,
       t.amount / h.nav AS units
FROM clean_transactions t ASOF LEFT JOIN clean_nav_history h
  ON t.amfi_code = h.amfi_code AND t.transaction_date >= h.date"""

DISTINCT_INVESTORS_PER_FUND_MONTH_SQL = q.with_ctes(q.CLEAN_TRANSACTIONS_CTE) + """
SELECT amfi_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(DISTINCT investor_id) AS investors,
       count(*) AS transactions FROM clean_transactions GROUP BY 1, 2"""

FOLIO_VS_ACTIVE_INVESTORS_SQL = q.with_ctes(q.CLEAN_FOLIO_COUNT_CTE, q.CLEAN_TRANSACTIONS_CTE) + """,
inv AS (SELECT amfi_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
               count(DISTINCT investor_id) AS investors FROM clean_transactions GROUP BY 1, 2),
rep AS (SELECT amfi_code, month, max(folio_count) AS folio_count FROM clean_folio_count GROUP BY 1, 2)
SELECT r.amfi_code, r.month, r.folio_count, coalesce(i.investors, 0) AS active_investors
FROM rep r LEFT JOIN inv i ON r.amfi_code = i.amfi_code AND r.month = i.month"""

HOLDINGS_SECTOR_EXPOSURE_SQL = q.with_ctes(q.CLEAN_HOLDINGS_CTE) + f"""
SELECT amfi_code, sector, CAST(sum({q.exact('holding_percent')}) AS DOUBLE) AS total_percent, count(*) AS holdings
FROM clean_holdings GROUP BY 1, 2"""

HOLDINGS_WEIGHT_TOTALS_SQL = q.with_ctes(q.CLEAN_HOLDINGS_CTE) + f"""
SELECT amfi_code, CAST(sum({q.exact('holding_percent')}) AS DOUBLE) AS total_percent, count(*) AS holdings,
       count(DISTINCT stock_name) AS distinct_stocks, sum({q.exact('holding_percent')}) > 100 AS over_100
FROM clean_holdings GROUP BY 1"""


def _return(latest: str, base: str) -> str:
    return q.pct_change(latest, base)


DERIVE_SCHEME_PERFORMANCE_CTE = q.NAV_TYPED_CTE + ",\n" + q.CLEAN_FUND_MASTER_CTE.strip() + f""",
perf_hist AS (
  SELECT h.amfi_code, h.date, h.nav, h.landed_at, max(h.date) OVER (PARTITION BY h.amfi_code) AS last_date
  FROM nav_typed h WHERE h.date IS NOT NULL AND h.amfi_code IN (SELECT amfi_code FROM clean_fund_master)),
perf_agg AS (
  SELECT amfi_code, count(*) AS n,
         arg_min_null(nav, (date, landed_at, nav IS NULL, nav)) AS first_nav,
         arg_max_null(nav, (date, landed_at, nav IS NULL, nav)) AS latest_nav,
         arg_min_null(nav, (date, landed_at, nav IS NULL, nav)) FILTER (WHERE date >= last_date - INTERVAL 12 MONTH) AS b1,
         count(*) FILTER (WHERE date >= last_date - INTERVAL 12 MONTH) AS n1,
         arg_min_null(nav, (date, landed_at, nav IS NULL, nav)) FILTER (WHERE date >= last_date - INTERVAL 36 MONTH) AS b3,
         count(*) FILTER (WHERE date >= last_date - INTERVAL 36 MONTH) AS n3
  FROM perf_hist GROUP BY amfi_code HAVING count(*) >= 2),
derived_performance AS (
  SELECT amfi_code, first_nav, latest_nav,
         CASE WHEN n1 >= 2 THEN {_return('latest_nav', 'b1')} END AS one_year_return_percent,
         CASE WHEN n3 >= 2 THEN {_return('latest_nav', 'b3')} END AS three_year_return_percent,
         {_return('latest_nav', 'first_nav')} AS total_return_percent
  FROM perf_agg)"""

DERIVE_SCHEME_PERFORMANCE_SQL = q.with_ctes(DERIVE_SCHEME_PERFORMANCE_CTE) + " SELECT * FROM derived_performance"

FUND_VS_BENCHMARK_RETURNS_SQL = q.with_ctes(DERIVE_SCHEME_PERFORMANCE_CTE, q.CLEAN_BENCHMARK_CTE) + """
SELECT p.amfi_code, b.benchmark, p.one_year_return_percent AS fund_return_1y,
       b.benchmark_return_1y_percent AS benchmark_return_1y,
       p.one_year_return_percent - b.benchmark_return_1y_percent AS excess_return_1y
FROM derived_performance p JOIN clean_benchmark b ON p.amfi_code = b.amfi_code"""

MONTHLY_NET_FLOWS_BY_SCHEME_SQL = q.with_ctes(q.CLEAN_TRANSACTIONS_CTE) + f"""
SELECT amfi_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CAST(coalesce(sum({q.exact('amount')}) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')), 0) AS DOUBLE)
         AS purchases,
       CAST(coalesce(sum({q.exact('amount')}) FILTER (WHERE transaction_type = 'Redemption'), 0) AS DOUBLE)
         AS redemptions,
       CAST(coalesce(sum({q.exact('amount')}) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')), 0)
            - coalesce(sum({q.exact('amount')}) FILTER (WHERE transaction_type = 'Redemption'), 0) AS DOUBLE)
         AS net_flow
FROM clean_transactions GROUP BY 1, 2"""

CATEGORY_FLOWS_BY_YEAR_SQL = q.with_ctes(q.CLEAN_CATEGORY_INFLOWS_CTE) + f""",
y AS (SELECT scheme_category, CAST(year(month) AS INTEGER) AS year,
             CAST(sum({q.exact('gross_inflow_crore')}) AS DOUBLE) AS gross_inflow_crore,
             CAST(sum({q.exact('gross_outflow_crore')}) AS DOUBLE) AS gross_outflow_crore,
             CAST(sum({q.exact('net_inflow_crore')}) AS DOUBLE) AS net_inflow_crore
      FROM clean_category_inflows GROUP BY 1, 2)
SELECT *, lag(net_inflow_crore) OVER (PARTITION BY scheme_category ORDER BY year) AS previous_year_net_inflow FROM y"""

SIP_MONTH_OVER_MONTH_SQL = q.with_ctes(q.CLEAN_MONTHLY_SIP_CTE) + f""",
m AS (SELECT month, CAST(sum({q.exact('sip_contribution_crore')}) AS DOUBLE) AS total_sip_crore
      FROM clean_monthly_sip GROUP BY 1),
l AS (SELECT month, total_sip_crore, lag(total_sip_crore) OVER (ORDER BY month) AS previous_month_sip FROM m)
SELECT month, total_sip_crore, previous_month_sip,
       {q.pct_change('total_sip_crore', 'previous_month_sip')} AS growth_percent
FROM l"""

HOUSE_NAME_VARIANTS_SQL = f"""
WITH v AS (SELECT {q.norm('fund_house')} AS fund_house FROM scheme_master
           UNION ALL SELECT {q.norm('fund_house')} FROM house_aum),
c AS (SELECT fund_house, count(*) AS rows,
             lower(regexp_replace(fund_house, '[\\t\\n\\x0B\\f\\r\\x85\\p{{Z}}]+', ' ', 'g')) AS canonical
      FROM v WHERE fund_house IS NOT NULL GROUP BY fund_house)
SELECT fund_house AS fund_house_variant, canonical, rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)"""

AUM_SHARE_BY_HOUSE_MONTH_SQL = q.with_ctes(q.CLEAN_AUM_CTE) + f""",
h AS (SELECT month, fund_house, sum({q.exact('aum_crore')}) AS exact_aum FROM clean_aum GROUP BY 1, 2)
SELECT month, fund_house, CAST(exact_aum AS DOUBLE) AS aum_crore,
       CAST(exact_aum AS DOUBLE) * 100 / CAST(sum(exact_aum) OVER (PARTITION BY month) AS DOUBLE) AS share_percent
FROM h"""

NET_INFLOW_CHECK_SQL = q.with_ctes(q.CLEAN_CATEGORY_INFLOWS_CTE) + """
SELECT *, gross_inflow_crore - gross_outflow_crore AS computed_net_inflow_crore,
       net_inflow_crore - (gross_inflow_crore - gross_outflow_crore) AS net_difference
FROM clean_category_inflows"""

_TYPE_MAP_RAW = q._TYPE_MAP.replace("transaction_type", "transaction_type_raw")

TRANSACTION_TYPE_AUDIT_SQL = f"""
SELECT transaction_type_raw, {_TYPE_MAP_RAW} AS mapped_type, count(*) AS row_count
FROM (SELECT {q.norm('transaction_type')} AS transaction_type_raw FROM investor_txns) GROUP BY 1"""

SCHEME_ATTRIBUTES_SQL = q.with_ctes(q.CLEAN_FUND_MASTER_CTE) + """
SELECT amfi_code, scheme_name, split_part(scheme_name, ' ', 1) AS fund_house_word,
       coalesce(contains(lower(scheme_name), 'direct'), false) AS is_direct_plan,
       coalesce(contains(lower(scheme_name), 'growth'), false) AS is_growth_plan
FROM clean_fund_master"""

_RISK_SQL = ("CASE WHEN contains(lower(scheme_category), 'equity') THEN 'Very High' "
             "WHEN contains(lower(scheme_category), 'debt') THEN 'Low to Moderate' ELSE 'Not Available' END")

RISK_GRADE_BY_CATEGORY_SQL = f"""
SELECT scheme_category, {_RISK_SQL} AS risk_grade
FROM (SELECT DISTINCT {q.norm('scheme_category')} AS scheme_category FROM scheme_master)"""

LATEST_NAV_SNAPSHOT_SQL = q.with_ctes(q.NAV_TYPED_CTE) + """
SELECT amfi_code, scheme_label, scheme_name, fund_house, scheme_type, scheme_category, date, nav FROM (
  SELECT *, row_number() OVER (PARTITION BY amfi_code ORDER BY date DESC NULLS LAST, landed_at ASC,
                               nav ASC NULLS LAST, scheme_label ASC NULLS LAST, scheme_name ASC NULLS LAST,
                               fund_house ASC NULLS LAST, scheme_type ASC NULLS LAST,
                               scheme_category ASC NULLS LAST) AS rn FROM nav_typed) WHERE rn = 1"""

FUND_HOUSE_COUNTS_SQL = q.with_ctes(q.CLEAN_FUND_MASTER_CTE) + """
SELECT split_part(scheme_name, ' ', 1) AS fund_house, count(*) AS scheme_count FROM clean_fund_master
WHERE scheme_name IS NOT NULL GROUP BY 1 ORDER BY scheme_count DESC, fund_house"""

FUND_CATEGORIES_SQL = f"""
SELECT DISTINCT {q.norm('scheme_category')} AS scheme_category FROM nav_rows
WHERE {q.norm('scheme_category')} IS NOT NULL ORDER BY 1"""

SCHEME_TYPE_SUMMARY_SQL = q.with_ctes(q.NAV_TYPED_CTE) + f"""
SELECT scheme_type, count(DISTINCT amfi_code) AS scheme_count, count(nav) AS nav_records,
       CAST(sum({q.exact('nav')}) AS DOUBLE) / count(nav) AS avg_nav
FROM nav_typed WHERE scheme_type IS NOT NULL GROUP BY 1"""

SCHEME_CATEGORY_SUMMARY_SQL = q.with_ctes(q.NAV_TYPED_CTE) + f"""
SELECT scheme_category, count(DISTINCT amfi_code) AS scheme_count, count(nav) AS nav_records, min(nav) AS min_nav,
       max(nav) AS max_nav, CAST(sum({q.exact('nav')}) AS DOUBLE) / count(nav) AS avg_nav
FROM nav_typed WHERE scheme_category IS NOT NULL GROUP BY 1 ORDER BY scheme_count DESC, scheme_category"""

NAV_QUALITY_REPORT_SQL = q.with_ctes(q.NAV_TYPED_CTE) + """
SELECT amfi_code, arg_min(scheme_name, (landed_at, scheme_name)) FILTER (WHERE scheme_name IS NOT NULL) AS scheme_name,
       count(nav) AS total_records, count(*) FILTER (WHERE nav IS NULL) AS missing_nav,
       count(*) FILTER (WHERE date IS NULL) AS missing_date, min(date) AS min_date, max(date) AS max_date
FROM nav_typed GROUP BY 1"""

GAP_FILL_SUMMARY_SQL = q.with_ctes(q.CLEAN_NAV_HISTORY_CTE) + """
SELECT amfi_code, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE NOT nav_filled_flag) AS observed_days, count(*) FILTER (WHERE nav_filled_flag) AS filled_days
FROM clean_nav_history GROUP BY 1"""


NAV_GAP_RUNS_SQL = q.with_ctes(q.CLEAN_NAV_HISTORY_CTE) + """,
obs AS (SELECT amfi_code, date, lead(date) OVER (PARTITION BY amfi_code ORDER BY date) AS next_date
        FROM clean_nav_history WHERE NOT nav_filled_flag)
SELECT amfi_code, CAST(date + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(next_date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(datediff('day', date, next_date) - 1 AS INTEGER) AS gap_days
FROM obs WHERE next_date IS NOT NULL AND datediff('day', date, next_date) - 1 >= 5"""

NAV_HISTORY_ALL_SOURCES_SQL = q.with_ctes(q.CLEAN_NAV_HISTORY_CTE, PARSED_PAYLOAD_CTE, PARSE_NAV_FEED_CTE) + """,
observations AS (
  SELECT amfi_code, date, nav, 'history' AS source, 0 AS rank FROM clean_nav_history WHERE NOT nav_filled_flag
  UNION ALL
  SELECT scheme_code, date, arg_max(nav, (fetched_at, -nav)), 'payload', 1 FROM parsed_history
  WHERE date IS NOT NULL AND nav > 0 GROUP BY 1, 2
  UNION ALL
  SELECT CAST(scheme_code AS BIGINT), date, arg_max(net_asset_value, (file_name, line_no)), 'feed', 2 FROM parsed_feed
  WHERE regexp_full_match(scheme_code, '\\d+') AND date IS NOT NULL AND net_asset_value > 0 GROUP BY 1, 2),
best AS (SELECT amfi_code, date, arg_min(nav, rank) AS nav, arg_min(source, rank) AS source FROM observations GROUP BY 1, 2),
spans AS (SELECT *, lead(date) OVER (PARTITION BY amfi_code ORDER BY date) AS following FROM best),
days AS (SELECT *, unnest(generate_series(date, coalesce(following - 1, date), INTERVAL 1 DAY)) AS day FROM spans)
SELECT amfi_code, CAST(day AS DATE) AS date, nav, CASE WHEN day = date THEN source ELSE 'filled' END AS source FROM days"""

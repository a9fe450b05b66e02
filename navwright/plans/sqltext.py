"""DuckDB SQL building blocks for the cross-check statements of each job.

Every job in ``navwright.plans`` that has a fixed answer carries a DuckDB
statement over the landed tables (registered as views under their dataset
names) stating the same result independently of Spark. The tests run both
and compare. These helpers spell the shared rules once: the null-token and
whitespace rule, guarded number and date reading, and the cleaned datasets
as common table expressions.
"""

from __future__ import annotations

from navwright.functions.text import NULL_TOKENS, STRIPPED_NULL_TOKENS, WHITESPACE

def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def norm(c: str) -> str:
    stripped = strip(c)
    return (f"(CASE WHEN {c} IS NULL OR {c} IN ({_quoted(NULL_TOKENS)}) THEN NULL "
            f"WHEN {stripped} IN ({_quoted(STRIPPED_NULL_TOKENS)}) THEN NULL ELSE {stripped} END)")


def strip(c: str) -> str:
    return f"trim({c}, '{WHITESPACE}')"


def number(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN TRY_CAST({c} AS DOUBLE) END)")


def key(c: str) -> str:
    return f"TRY_CAST(trunc({number(c)}) AS BIGINT)"


def iso_date(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})(?:[ T].*)?$', 1), '') AS DATE)"


def month(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '^(\\d{{4}}-\\d{{2}})$', 1), '') || '-01' AS DATE)"


def dmy_date(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{4}}') THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END)"


def dmony_date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '\\d{{2}}-[A-Za-z]{{3}}-\\d{{4}}') "
            f"THEN CAST(try_strptime({c}, '%d-%b-%Y') AS DATE) END)")


def pct_change(new: str, old: str) -> str:
    """Exact percent change rounded half away from zero, by integer arithmetic in millionths."""
    n = f"CAST(round(CAST({new} AS DOUBLE) * 1000000) AS HUGEINT)"
    o = f"CAST(round(CAST({old} AS DOUBLE) * 1000000) AS HUGEINT)"
    h = f"(({n} - {o}) * 10000)"
    return (f"(CASE WHEN {o} <> 0 THEN CAST(sign({h}) * sign({o}) * ((2 * abs({h}) + abs({o})) // (2 * abs({o})))"
            f" AS DOUBLE) / 100 END)")


def exact(x: str) -> str:
    return f"CAST({x} AS DECIMAL(28,6))"


def rounded_sum(x: str) -> str:
    return f"CAST(round(sum({exact(x)}), 2) AS DOUBLE)"


def rounded_mean(x: str) -> str:
    """Exact mean of six-place decimals, rounded half away from zero, by integer arithmetic."""
    s = f"sum(CAST({exact(x)} * 1000000 AS HUGEINT))"
    c = "CAST(count(*) AS HUGEINT)"
    return f"(CAST(sign({s}) * ((2 * abs({s}) + {c} * 10000) // (2 * {c} * 10000)) AS DOUBLE) / 100)"


def date_key(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


def order_rest(columns, exclude=()) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in columns if c not in exclude)


SCHEME_MASTER_TEXT = ("scheme_code", "scheme_label", "fund_house", "scheme_type", "scheme_category", "scheme_name",
                      "isin_growth", "isin_div_reinvestment", "risk_grade")
NAV_META = ("scheme_label", "scheme_name", "fund_house", "scheme_type", "scheme_category")
TXN_TEXT = ("transaction_id", "investor_id", "scheme_code", "transaction_type", "transaction_date", "amount",
            "kyc_status", "state")


def normalized(table: str, text_columns, other_columns=()) -> str:
    cols = [f"{norm(c)} AS {c}" for c in text_columns] + list(other_columns)
    return f"SELECT {', '.join(cols)} FROM {table}"


CLEAN_FUND_MASTER_CTE = f"""
fm_norm AS ({normalized('scheme_master', SCHEME_MASTER_TEXT, ['landed_at'])}),
fm_ranked AS (
  SELECT *, {key('scheme_code')} AS amfi_code,
         row_number() OVER (PARTITION BY {key('scheme_code')} ORDER BY landed_at ASC NULLS LAST,
                            {order_rest(SCHEME_MASTER_TEXT)}) AS rn
  FROM fm_norm WHERE {key('scheme_code')} IS NOT NULL),
clean_fund_master AS (
  SELECT amfi_code, scheme_label, fund_house, scheme_type, scheme_category, scheme_name, isin_growth,
         isin_div_reinvestment, risk_grade FROM fm_ranked WHERE rn = 1)"""

NAV_TYPED_CTE = f"""
nav_typed AS (
  SELECT CAST(scheme_code AS BIGINT) AS amfi_code, {', '.join(f'{norm(c)} AS {c}' for c in NAV_META)},
         {iso_date(norm('date'))} AS date, {number(norm('nav'))} AS nav, landed_at
  FROM nav_rows)"""

CLEAN_NAV_HISTORY_CTE = NAV_TYPED_CTE + f""",
nav_kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY amfi_code, date ORDER BY landed_at, nav,
                                 {order_rest(NAV_META)}) AS rn
    FROM nav_typed WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND nav > 0) WHERE rn = 1),
nav_spans AS (
  SELECT amfi_code, date AS observed, nav,
         {', '.join(f'''coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY amfi_code ORDER BY date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                       first_value({c} IGNORE NULLS) OVER (PARTITION BY amfi_code ORDER BY date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {c}''' for c in NAV_META)},
         lead(date) OVER (PARTITION BY amfi_code ORDER BY date) AS next_date
  FROM nav_kept),
clean_nav_history AS (
  SELECT CAST(d.day AS DATE) AS date, amfi_code, {', '.join(NAV_META)}, nav,
         CAST(d.day AS DATE) <> observed AS nav_filled_flag
  FROM nav_spans,
       LATERAL (SELECT unnest(generate_series(observed, coalesce(next_date - 1, observed), INTERVAL 1 DAY)) AS day) d)"""

CLEAN_AUM_CTE = f"""
clean_aum AS (
  SELECT DISTINCT * FROM (
    SELECT {norm('fund_house')} AS fund_house, {number(norm('aum_crore'))} AS aum_crore,
           {month(norm('month'))} AS month FROM house_aum)
  WHERE fund_house IS NOT NULL AND aum_crore IS NOT NULL AND month IS NOT NULL AND aum_crore > 0)"""

CLEAN_MONTHLY_SIP_CTE = f"""
clean_monthly_sip AS (
  SELECT DISTINCT * FROM (
    SELECT {month(norm('month'))} AS month, {number(norm('sip_contribution_crore'))} AS sip_contribution_crore,
           {number(norm('sip_accounts_lakh'))} AS sip_accounts_lakh FROM sip_monthly)
  WHERE month IS NOT NULL AND sip_contribution_crore > 0 AND sip_accounts_lakh > 0)"""

CLEAN_CATEGORY_INFLOWS_CTE = f"""
clean_category_inflows AS (
  SELECT DISTINCT * FROM (
    SELECT {norm('scheme_category')} AS scheme_category, {month(norm('month'))} AS month,
           {number(norm('gross_inflow_crore'))} AS gross_inflow_crore,
           {number(norm('gross_outflow_crore'))} AS gross_outflow_crore,
           {number(norm('net_inflow_crore'))} AS net_inflow_crore FROM category_flows)
  WHERE scheme_category IS NOT NULL AND month IS NOT NULL)"""

CLEAN_FOLIO_COUNT_CTE = f"""
clean_folio_count AS (
  SELECT DISTINCT * FROM (
    SELECT {key(norm('scheme_code'))} AS amfi_code, {norm('scheme_name')} AS scheme_name,
           {norm('fund_house')} AS fund_house, TRY_CAST(trunc({number(norm('folio_count'))}) AS BIGINT) AS folio_count,
           {month(norm('month'))} AS month FROM folio_counts)
  WHERE amfi_code IS NOT NULL AND folio_count IS NOT NULL AND month IS NOT NULL AND folio_count > 0)"""

_PERF_TEXT = ("scheme_code", "latest_nav", "first_nav", "one_year_return_percent", "three_year_return_percent",
              "total_return_percent", "expense_ratio")

CLEAN_SCHEME_PERFORMANCE_CTE = f"""
perf_norm AS ({normalized('scheme_returns', _PERF_TEXT, ['landed_at'])}),
perf_kept AS (
  SELECT * FROM (
    SELECT *, {key('scheme_code')} AS amfi_code,
           row_number() OVER (PARTITION BY {key('scheme_code')} ORDER BY landed_at ASC NULLS LAST,
                              {order_rest(_PERF_TEXT)}) AS rn
    FROM perf_norm WHERE {key('scheme_code')} IS NOT NULL) WHERE rn = 1),
clean_scheme_performance AS (
  SELECT amfi_code, {', '.join(f'{number(c)} AS {c}' for c in _PERF_TEXT[1:])},
         coalesce({number('total_return_percent')} < -100 OR {number('total_return_percent')} > 1000, false)
           AS return_anomaly_flag,
         coalesce(NOT ({number('expense_ratio')} BETWEEN 0.1 AND 2.5), true) AS expense_ratio_anomaly_flag
  FROM perf_kept)"""

_TYPE_MAP = ("CASE upper(transaction_type) WHEN 'BUY' THEN 'Lumpsum' WHEN 'PURCHASE' THEN 'Lumpsum' "
             "WHEN 'LUMPSUM' THEN 'Lumpsum' WHEN 'LUMP SUM' THEN 'Lumpsum' WHEN 'SIP' THEN 'SIP' "
             "WHEN 'SELL' THEN 'Redemption' WHEN 'REDEEM' THEN 'Redemption' WHEN 'REDEMPTION' THEN 'Redemption' END")

CLEAN_TRANSACTIONS_CTE = f"""
txn_norm AS ({normalized('investor_txns', TXN_TEXT, ['landed_at'])}),
txn_valid AS (
  SELECT *, {key('scheme_code')} AS t_code, {_TYPE_MAP} AS t_type, {iso_date('transaction_date')} AS t_date,
         {number('amount')} AS t_amount
  FROM txn_norm),
txn_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at ASC NULLS LAST,
                                 {order_rest(TXN_TEXT)}) AS rn
    FROM txn_valid
    WHERE transaction_id IS NOT NULL AND investor_id IS NOT NULL AND t_code IS NOT NULL AND t_type IS NOT NULL
      AND t_date IS NOT NULL AND t_amount > 0) WHERE rn = 1),
clean_transactions AS (
  SELECT transaction_id, investor_id, t_code AS amfi_code, t_type AS transaction_type, t_date AS transaction_date,
         t_amount AS amount,
         CASE WHEN kyc_status IN ('Verified', 'Pending', 'Rejected') THEN kyc_status ELSE 'Pending' END AS kyc_status,
         state
  FROM txn_kept)"""

CLEAN_HOLDINGS_CTE = f"""
clean_holdings AS (
  SELECT DISTINCT * FROM (
    SELECT {key(norm('scheme_code'))} AS amfi_code, {norm('scheme_name')} AS scheme_name,
           {norm('stock_name')} AS stock_name, {norm('sector')} AS sector,
           {number(norm('holding_percent'))} AS holding_percent FROM portfolio_holdings)
  WHERE amfi_code IS NOT NULL AND holding_percent IS NOT NULL AND stock_name IS NOT NULL AND sector IS NOT NULL
    AND holding_percent > 0)"""

_BENCH_TEXT = ("scheme_code", "scheme_name", "benchmark", "benchmark_return_1y_percent", "benchmark_return_3y_percent")

CLEAN_BENCHMARK_CTE = f"""
bench_norm AS ({normalized('index_benchmarks', _BENCH_TEXT, ['landed_at'])}),
clean_benchmark AS (
  SELECT amfi_code, scheme_name, benchmark, {number('benchmark_return_1y_percent')} AS benchmark_return_1y_percent,
         {number('benchmark_return_3y_percent')} AS benchmark_return_3y_percent
  FROM (
    SELECT *, {key('scheme_code')} AS amfi_code,
           row_number() OVER (PARTITION BY {key('scheme_code')}, benchmark ORDER BY landed_at ASC NULLS LAST,
                              {order_rest(_BENCH_TEXT)}) AS rn
    FROM bench_norm WHERE {key('scheme_code')} IS NOT NULL AND benchmark IS NOT NULL) WHERE rn = 1)"""

DIM_DATE_CTE = f"""
dim_date AS (
  SELECT {date_key('full_date')} AS date_key, full_date, CAST(year(full_date) AS INTEGER) AS year,
         CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(month(full_date) AS INTEGER) AS month,
         strftime(full_date, '%B') AS month_name, CAST(day(full_date) AS INTEGER) AS day
  FROM (SELECT date AS full_date FROM clean_nav_history UNION SELECT transaction_date FROM clean_transactions
        UNION SELECT month FROM clean_aum) WHERE full_date IS NOT NULL)"""

FACT_NAV_CTE = f"""
fact_nav AS (
  SELECT row_number() OVER (ORDER BY amfi_code, date) AS nav_id, amfi_code, {date_key('date')} AS date_key, nav,
         CAST(nav_filled_flag AS INTEGER) AS nav_filled_flag FROM clean_nav_history)"""

FACT_TRANSACTIONS_CTE = f"""
fact_transactions AS (
  SELECT transaction_id, investor_id, amfi_code, transaction_type, {date_key('transaction_date')}
         AS transaction_date_key, amount, kyc_status, state FROM clean_transactions)"""

FACT_PERFORMANCE_CTE = """
fact_performance AS (
  SELECT row_number() OVER (ORDER BY amfi_code) AS performance_id, amfi_code, latest_nav, first_nav,
         one_year_return_percent, three_year_return_percent, total_return_percent, expense_ratio,
         CAST(return_anomaly_flag AS INTEGER) AS return_anomaly_flag,
         CAST(expense_ratio_anomaly_flag AS INTEGER) AS expense_ratio_anomaly_flag
  FROM clean_scheme_performance)"""

FACT_AUM_CTE = f"""
fact_aum AS (
  SELECT row_number() OVER (ORDER BY f.amfi_code, {date_key('a.month')}, a.aum_crore) AS aum_id, f.amfi_code,
         {date_key('a.month')} AS month_date_key, a.aum_crore
  FROM clean_aum a JOIN clean_fund_master f ON a.fund_house = f.fund_house)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes)

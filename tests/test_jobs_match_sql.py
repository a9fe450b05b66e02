"""Every job with a fixed answer matches its DuckDB cross-check statement on real and odd tables."""

import pytest

from navwright.plans import analytics, cleaning, funds, ingest, investors, quality, reports, star
from support import assert_same_rows

PAIRS = {
    "normalize_text": (cleaning.normalize_text, cleaning.NORMALIZED_FUND_MASTER_SQL),
    "clean_fund_master": (cleaning.clean_fund_master, cleaning.CLEAN_FUND_MASTER_SQL),
    "clean_nav_history": (cleaning.clean_nav_history, cleaning.CLEAN_NAV_HISTORY_SQL),
    "clean_aum": (cleaning.clean_aum, cleaning.CLEAN_AUM_SQL),
    "clean_monthly_sip": (cleaning.clean_monthly_sip, cleaning.CLEAN_MONTHLY_SIP_SQL),
    "clean_category_inflows": (cleaning.clean_category_inflows, cleaning.CLEAN_CATEGORY_INFLOWS_SQL),
    "clean_folio_count": (cleaning.clean_folio_count, cleaning.CLEAN_FOLIO_COUNT_SQL),
    "clean_scheme_performance": (cleaning.clean_scheme_performance, cleaning.CLEAN_SCHEME_PERFORMANCE_SQL),
    "clean_transactions": (cleaning.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    "clean_holdings": (cleaning.clean_holdings, cleaning.CLEAN_HOLDINGS_SQL),
    "clean_benchmark": (cleaning.clean_benchmark, cleaning.CLEAN_BENCHMARK_SQL),
    "dim_fund": (star.dim_fund, star.DIM_FUND_SQL),
    "dim_date": (star.dim_date, star.DIM_DATE_SQL),
    "fact_nav": (star.fact_nav, star.FACT_NAV_SQL),
    "fact_transactions": (star.fact_transactions, star.FACT_TRANSACTIONS_SQL),
    "fact_performance": (star.fact_performance, star.FACT_PERFORMANCE_SQL),
    "fact_aum": (star.fact_aum, star.FACT_AUM_SQL),
    "fact_aum_equal_split": (star.fact_aum_equal_split, star.FACT_AUM_EQUAL_SPLIT_SQL),
    "sip_yoy_growth": (reports.sip_yoy_growth, reports.SIP_YOY_GROWTH_SQL),
    "nav_revision_conflicts": (analytics.nav_revision_conflicts, analytics.NAV_REVISION_CONFLICTS_SQL),
    "transaction_id_conflicts": (analytics.transaction_id_conflicts, analytics.TRANSACTION_ID_CONFLICTS_SQL),
    "fund_overlap_top": (funds.fund_overlap_top, funds.FUND_OVERLAP_TOP_SQL),
    "rolling_returns": (funds.rolling_returns, funds.ROLLING_RETURNS_SQL),
    "scheme_label_audit": (funds.scheme_label_audit, funds.SCHEME_LABEL_AUDIT_SQL),
    "nav_correction_settlement": (investors.nav_correction_settlement, investors.NAV_CORRECTION_SETTLEMENT_SQL),
    "sip_cohort_retention": (investors.sip_cohort_retention, investors.SIP_COHORT_RETENTION_SQL),
    "nav_history_all_sources": (ingest.nav_history_all_sources, analytics.NAV_HISTORY_ALL_SOURCES_SQL),
    "parse_nav_feed": (analytics.parse_nav_feed, analytics.PARSE_NAV_FEED_SQL),
    "feed_vs_history_nav": (analytics.feed_vs_history_nav, analytics.FEED_VS_HISTORY_NAV_SQL),
    "transaction_nav_asof": (analytics.transaction_nav_asof, analytics.TRANSACTION_NAV_ASOF_SQL),
    "distinct_investors_per_fund_month": (analytics.distinct_investors_per_fund_month, analytics.DISTINCT_INVESTORS_PER_FUND_MONTH_SQL),
    "folio_vs_active_investors": (analytics.folio_vs_active_investors, analytics.FOLIO_VS_ACTIVE_INVESTORS_SQL),
    "holdings_sector_exposure": (analytics.holdings_sector_exposure, analytics.HOLDINGS_SECTOR_EXPOSURE_SQL),
    "holdings_weight_totals": (analytics.holdings_weight_totals, analytics.HOLDINGS_WEIGHT_TOTALS_SQL),
    "derive_scheme_performance": (analytics.derive_scheme_performance, analytics.DERIVE_SCHEME_PERFORMANCE_SQL),
    "fund_vs_benchmark_returns": (analytics.fund_vs_benchmark_returns, analytics.FUND_VS_BENCHMARK_RETURNS_SQL),
    "monthly_net_flows_by_scheme": (analytics.monthly_net_flows_by_scheme, analytics.MONTHLY_NET_FLOWS_BY_SCHEME_SQL),
    "category_flows_by_year": (analytics.category_flows_by_year, analytics.CATEGORY_FLOWS_BY_YEAR_SQL),
    "sip_month_over_month": (analytics.sip_month_over_month, analytics.SIP_MONTH_OVER_MONTH_SQL),
    "house_name_variants": (analytics.house_name_variants, analytics.HOUSE_NAME_VARIANTS_SQL),
    "aum_share_by_house_month": (analytics.aum_share_by_house_month, analytics.AUM_SHARE_BY_HOUSE_MONTH_SQL),
    "net_inflow_check": (analytics.net_inflow_check, analytics.NET_INFLOW_CHECK_SQL),
    "transaction_type_audit": (analytics.transaction_type_audit, analytics.TRANSACTION_TYPE_AUDIT_SQL),
    "scheme_attributes": (analytics.scheme_attributes, analytics.SCHEME_ATTRIBUTES_SQL),
    "risk_grade_by_category": (analytics.risk_grade_by_category, analytics.RISK_GRADE_BY_CATEGORY_SQL),
    "latest_nav_snapshot": (analytics.latest_nav_snapshot, analytics.LATEST_NAV_SNAPSHOT_SQL),
    "fund_house_counts": (analytics.fund_house_counts, analytics.FUND_HOUSE_COUNTS_SQL),
    "fund_categories": (analytics.fund_categories, analytics.FUND_CATEGORIES_SQL),
    "scheme_type_summary": (analytics.scheme_type_summary, analytics.SCHEME_TYPE_SUMMARY_SQL),
    "scheme_category_summary": (analytics.scheme_category_summary, analytics.SCHEME_CATEGORY_SUMMARY_SQL),
    "nav_quality_report": (analytics.nav_quality_report, analytics.NAV_QUALITY_REPORT_SQL),
    "gap_fill_summary": (analytics.gap_fill_summary, analytics.GAP_FILL_SUMMARY_SQL),
    "nav_gap_runs": (analytics.nav_gap_runs, analytics.NAV_GAP_RUNS_SQL),
    "parse_nav_history": (ingest.parse_nav_history, ingest.PARSE_NAV_HISTORY_SQL),
    "parse_fund_master_payloads": (ingest.parse_fund_master_payloads, ingest.PARSE_FUND_MASTER_PAYLOADS_SQL),
    "write_nav_by_fund": (ingest.write_nav_by_fund, ingest.WRITE_NAV_BY_FUND_SQL),
    "ingest_nav_payloads": (ingest.ingest_nav_payloads, ingest.INGEST_NAV_PAYLOADS_SQL),
    "load_dataset_status": (quality.load_dataset_status, quality.LOAD_DATASET_STATUS_SQL),
    "duplicate_rows_report": (quality.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    "column_profile": (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    "column_domains": (quality.column_domains, quality.COLUMN_DOMAINS_SQL),
    "check_columns": (quality.check_columns, quality.CHECK_COLUMNS_SQL),
    "key_coverage": (quality.key_coverage, quality.KEY_COVERAGE_SQL),
    "check_constraints": (quality.check_constraints, quality.CHECK_CONSTRAINTS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_small_scale(name, spark, small_root, duck_small):
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, small_root), duck_small, sql)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_odd_tables(name, spark, odd_root, duck_odd):
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, odd_root), duck_odd, sql)

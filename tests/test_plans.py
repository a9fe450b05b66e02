"""Plan properties of the jobs: no Python evaluation, no cartesian or nested-loop joins, pruned scans,
and no unpartitioned window outside the jobs whose window holds one row per period."""

import re

import pytest

from navwright.plans import analytics, cleaning, ingest, quality, reports, star

JOBS = {
    "clean_fund_master": cleaning.clean_fund_master,
    "clean_nav_history": cleaning.clean_nav_history,
    "clean_transactions": cleaning.clean_transactions,
    "clean_scheme_performance": cleaning.clean_scheme_performance,
    "clean_benchmark": cleaning.clean_benchmark,
    "clean_holdings": cleaning.clean_holdings,
    "dim_date": star.dim_date,
    "fact_transactions": star.fact_transactions,
    "monthly_average_nav": reports.monthly_average_nav,
    "transactions_by_state": reports.transactions_by_state,
    "monthly_transactions_by_type": reports.monthly_transactions_by_type,
    "latest_nav_per_fund": reports.latest_nav_per_fund,
    "aum_by_fund_house": reports.aum_by_fund_house,
    "top_funds_by_aum": reports.top_funds_by_aum,
    "sip_yoy_growth": reports.sip_yoy_growth,
    "transaction_nav_asof": analytics.transaction_nav_asof,
    "derive_scheme_performance": analytics.derive_scheme_performance,
    "distinct_investors_per_fund_month": analytics.distinct_investors_per_fund_month,
    "approx_distinct_investors_per_fund_month": analytics.approx_distinct_investors_per_fund_month,
    "monthly_net_flows_by_scheme": analytics.monthly_net_flows_by_scheme,
    "feed_vs_history_nav": analytics.feed_vs_history_nav,
    "nav_revision_conflicts": analytics.nav_revision_conflicts,
    "transaction_id_conflicts": analytics.transaction_id_conflicts,
    "house_name_variants": analytics.house_name_variants,
    "latest_nav_snapshot": analytics.latest_nav_snapshot,
    "parse_nav_history": ingest.parse_nav_history,
    "duplicate_rows_report": quality.duplicate_rows_report,
    "column_profile": quality.column_profile,
    "key_coverage": quality.key_coverage,
}

# Jobs whose unpartitioned window runs over one row per year or month of a small cleaned table.
SMALL_SINGLE_PARTITION = {"sip_yoy_growth"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(name, spark, small_root):
    plan = plan_text(JOBS[name](spark, small_root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"
    if name not in SMALL_SINGLE_PARTITION:
        windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
        assert all("], [], [" not in w for w in windows), f"{name}: unpartitioned window"


def test_scan_reads_only_needed_columns(spark, small_root):
    plan = plan_text(analytics.nav_quality_report(spark, small_root))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("fund_house" not in s and "scheme_type" not in s for s in schemas)
    assert any("scheme_name" in s for s in schemas)


def test_keep_first_limits_before_the_shuffle(spark, small_root):
    plan = plan_text(cleaning.clean_transactions(spark, small_root))
    assert "WindowGroupLimit" in plan and "Partial" in plan

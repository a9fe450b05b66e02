"""End-to-end jobs: clean and load the star schema, and build the catalogue outputs.

``clean_and_load_star`` runs the ten cleaners, writes each as a staging
table (Parquet, plus CSV with a header), builds the six star tables, checks
their constraints before any star write, writes dimensions before facts and
reconciles row counts against what was read back. Row counts of what was
written are observed during the write itself (``DataFrame.observe``), so no
table is computed twice to count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navwright.operators import analytics, quality
from navwright.operators.timeseries import latest_nav_snapshot
from navwright.plans import sqltext as q
from navwright.plans.star import CleanInputs, star_to_check
from navwright.session import run_path
from navwright.sources.feed import feed_nav_records, parse_nav_feed
from navwright.sources.sinks import STAR_LOAD_ORDER, write_csv, write_star, write_table
from navwright.sources.tables import read_table

STAGING_TABLES = (
    ("clean_01_fund_master", "funds"),
    ("clean_02_nav_history", "nav"),
    ("clean_03_aum_by_fund_house", "aum"),
    ("clean_04_monthly_sip", "sip"),
    ("clean_05_category_inflows", "flows"),
    ("clean_06_folio_count", "folios"),
    ("clean_07_scheme_performance", "performance"),
    ("clean_08_transactions", "transactions"),
    ("clean_09_holdings", "holdings"),
    ("clean_10_benchmark", "benchmarks"),
)
STAR_ORDER = STAR_LOAD_ORDER

RECONCILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("source_rows", T.LongType()),
    T.StructField("match_status", T.StringType()),
])


def _write_observed(df: DataFrame, path: str, name: str) -> int:
    obs = Observation(name)
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def clean_and_load_star(spark: SparkSession, root: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Clean, stage, build, check, load and reconcile; returns one reconciliation row per written table."""
    out = out or run_path(spark, "navwright", "warehouse")
    inputs = CleanInputs(spark, root)
    staged = {}
    source_rows = {}
    for table, attr in STAGING_TABLES:
        source_rows[table] = _write_observed(getattr(inputs, attr), f"{out}/staging/{table}", table)
        staged[table] = spark.read.parquet(f"{out}/staging/{table}")
        write_csv(staged[table], f"{out}/csv/{table}")

    # The star is built from the written staging tables, so the cleaners run once.
    reread = CleanInputs(spark, root).use(**{attr: staged[table] for table, attr in STAGING_TABLES})
    star = star_to_check(reread)
    report = quality.check_constraints(star)
    write_table(report, f"{out}/reports/constraint_violations")
    report = spark.read.parquet(f"{out}/reports/constraint_violations")
    if strict:
        failing = report.where("violations > 0").collect()
        if failing:
            raise ValueError(f"star constraints violated, nothing loaded: {[tuple(r) for r in failing]}")
    write_star(star, out)

    counts = []
    meta = [(t, source_rows[t], None) for t, _ in STAGING_TABLES] + [(n, None, "INFO") for n in STAR_ORDER]
    for table, _, _ in meta:
        folder = "star" if table in STAR_ORDER else "staging"
        counts.append(spark.read.parquet(f"{out}/{folder}/{table}").agg(F.count(F.lit(1)).alias("database_rows"))
                      .select(F.lit(table).alias("table_name"), "database_rows"))
    read_back = counts[0]
    for c in counts[1:]:
        read_back = read_back.unionByName(c)
    sources = spark.createDataFrame(meta, RECONCILE_SCHEMA)
    recon = sources.join(read_back, "table_name").select(
        "table_name", "source_rows", "database_rows",
        F.coalesce(F.col("match_status"), F.when(F.col("source_rows") == F.col("database_rows"), F.lit("MATCH"))
                   .otherwise(F.lit("MISMATCH"))).alias("match_status"))
    write_table(recon, f"{out}/reports/row_counts")
    return spark.read.parquet(f"{out}/reports/row_counts")


def build_catalog_outputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scheme list, house counts, categories, type and category summaries, quality report and latest NAVs.

    Each output is written under ``out``; the returned manifest lists every
    output with its row count, read back from what was written.
    """
    out = out or run_path(spark, "navwright", "catalog")
    inputs = CleanInputs(spark, root)
    raw_nav = read_table(spark, root, "nav_rows")
    feed = feed_nav_records(parse_nav_feed(read_table(spark, root, "nav_feed")))
    feed_latest = feed.groupBy("amfi_code").agg(
        F.max_by(F.struct("date", "nav"), F.struct("date", "file_name", "line_no")).alias("_l")).select(
        "amfi_code", "_l.date", "_l.nav")
    outputs = {
        "scheme_list": analytics.scheme_attributes(inputs.funds),
        "fund_house_counts": analytics.fund_house_counts(inputs.funds),
        "fund_categories": analytics.fund_categories(raw_nav),
        "scheme_type_summary": analytics.scheme_type_summary(raw_nav),
        "scheme_category_summary": analytics.scheme_category_summary(raw_nav),
        "nav_quality_report": analytics.nav_quality_report(raw_nav),
        "latest_nav_history": latest_nav_snapshot(raw_nav),
        "latest_nav_feed": feed_latest,
    }
    parts = []
    for name, df in outputs.items():
        write_table(df, f"{out}/{name}")
        parts.append(spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.lit(f"{out}/{name}").alias("path"), "rows"))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return manifest


_STAGED_CTES = {
    "clean_01_fund_master": ("clean_fund_master", q.CLEAN_FUND_MASTER_CTE),
    "clean_02_nav_history": ("clean_nav_history", q.CLEAN_NAV_HISTORY_CTE),
    "clean_03_aum_by_fund_house": ("clean_aum", q.CLEAN_AUM_CTE),
    "clean_04_monthly_sip": ("clean_monthly_sip", q.CLEAN_MONTHLY_SIP_CTE),
    "clean_05_category_inflows": ("clean_category_inflows", q.CLEAN_CATEGORY_INFLOWS_CTE),
    "clean_06_folio_count": ("clean_folio_count", q.CLEAN_FOLIO_COUNT_CTE),
    "clean_07_scheme_performance": ("clean_scheme_performance", q.CLEAN_SCHEME_PERFORMANCE_CTE),
    "clean_08_transactions": ("clean_transactions", q.CLEAN_TRANSACTIONS_CTE),
    "clean_09_holdings": ("clean_holdings", q.CLEAN_HOLDINGS_CTE),
    "clean_10_benchmark": ("clean_benchmark", q.CLEAN_BENCHMARK_CTE),
}
_STAR_SOURCES = {"dim_fund": "clean_fund_master", "dim_date": "dim_date", "fact_nav": "fact_nav",
                 "fact_transactions": "fact_transactions", "fact_performance": "fact_performance",
                 "fact_aum": "fact_aum"}

CLEAN_AND_LOAD_STAR_SQL = q.with_ctes(
    *[cte for _, cte in _STAGED_CTES.values()], q.DIM_DATE_CTE, q.FACT_NAV_CTE, q.FACT_TRANSACTIONS_CTE,
    q.FACT_PERFORMANCE_CTE, q.FACT_AUM_CTE) + " " + " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, count(*) AS source_rows, count(*) AS database_rows, 'MATCH' AS match_status "
     f"FROM {view}" for t, (view, _) in _STAGED_CTES.items()]
    + [f"SELECT '{t}', CAST(NULL AS BIGINT), count(*), 'INFO' FROM {view}" for t, view in _STAR_SOURCES.items()])

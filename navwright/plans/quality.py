"""Data-quality jobs over the landed datasets under ``root``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.operators import quality
from navwright.plans import sqltext as q
from navwright.plans.star import CleanInputs, star_to_check
from navwright.session import run_path
from navwright.sources.sinks import write_table
from navwright.sources.tables import EXPECTED_COLUMNS, RAW_DATASETS, dataset_status, load_datasets, read_table


def _loaded(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {r.dataset: r.frame for r in load_datasets(spark, root) if r.frame is not None}


def load_dataset_status(spark: SparkSession, root: str) -> DataFrame:
    """Which of the ten expected datasets loaded, are missing or unreadable, with their shapes."""
    return dataset_status(spark, load_datasets(spark, root))


def preview_raw_datasets(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows of each dataset as landed, one row per cell."""
    cells = [quality.preview_cells(frame).select(F.lit(name).alias("dataset"), "*")
             for name, frame in _loaded(spark, root).items()]
    return reduce(DataFrame.unionByName, cells)


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_rows_report(_loaded(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_profiles(_loaded(spark, root))


def column_domains(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_domains(read_table(spark, root, "scheme_master"))


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    present = {r.dataset: (r.frame.columns if r.frame is not None else None) for r in load_datasets(spark, root)}
    return quality.check_columns(spark, present, EXPECTED_COLUMNS)


def key_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.key_coverage(read_table(spark, root, "scheme_master"), read_table(spark, root, "nav_rows"))


def check_constraints(spark: SparkSession, root: str, strict: bool = False, out: str | None = None) -> DataFrame:
    """Violations per star rule, written as a report; ``strict`` raises when any count is above zero.

    The cleaned inputs feed several star tables, so they are written once under
    the work folder and read back: nothing is computed twice, and a lost
    executor loses nothing. No star table is written, here or under ``out``.
    """
    out = out or run_path(spark, "navwright", "reports", "constraint_check")
    inputs = CleanInputs(spark, root)
    cleaned = {}
    for name in ("funds", "nav", "transactions", "aum", "performance"):
        write_table(getattr(inputs, name), f"{out}/cleaned/{name}")
        cleaned[name] = spark.read.parquet(f"{out}/cleaned/{name}")
    star = star_to_check(CleanInputs(spark, root).use(**cleaned))
    write_table(quality.check_constraints(star), f"{out}/violations")
    report = spark.read.parquet(f"{out}/violations")
    if strict:
        failing = report.where("violations > 0").collect()
        if failing:
            raise ValueError(f"star constraints violated: {[tuple(r) for r in failing]}")
    return report


def profile_raw_datasets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Findings over the ten raw datasets, written as a report; findings never stop the run."""
    results = load_datasets(spark, root)
    loaded = {r.dataset: r.frame for r in results if r.frame is not None}
    not_loaded = {r.dataset: r.status for r in results if r.frame is None}
    findings = quality.quality_findings(spark, loaded, not_loaded)
    out = out or run_path(spark, "navwright", "reports", "quality_findings")
    write_table(findings, out)
    return spark.read.parquet(out)


# ---- DuckDB cross-check statements ------------------------------------------------------------------------------

def _group_all(name: str) -> str:
    return ", ".join(EXPECTED_COLUMNS[name])


DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS dataset, CAST(sum(c) AS BIGINT) AS rows, CAST({len(EXPECTED_COLUMNS[n])} AS INTEGER) AS columns, "
    f"CAST(sum(c - 1) AS BIGINT) AS duplicate_rows, CAST(count(*) AS BIGINT) AS distinct_rows "
    f"FROM (SELECT count(*) AS c FROM {n} GROUP BY {_group_all(n)})" for n in RAW_DATASETS)

# Stored types of the landed columns that are not text.
_NON_TEXT = {("nav_rows", "scheme_code"): "bigint"}


def _col_profile(dataset: str, column: str) -> str:
    kind = _NON_TEXT.get((dataset, column), "timestamp" if column in ("landed_at", "fetched_at") else "string")
    if kind == "string":
        v = q.norm(column)
        number = f"regexp_full_match({v}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')"
        date = f"({q.iso_date(v)} IS NOT NULL OR {q.month(v)} IS NOT NULL)"
        nulls, numbers, dates = f"{v} IS NULL", f"{v} IS NOT NULL AND {number}", f"{v} IS NOT NULL AND {date}"
    elif kind == "bigint":
        nulls, numbers, dates = f"{column} IS NULL", f"{column} IS NOT NULL", "false"
    else:
        nulls, numbers, dates = f"{column} IS NULL", "false", f"{column} IS NOT NULL"
    return (f"SELECT '{dataset}' AS dataset, '{column}' AS column_name, '{kind}' AS data_type, "
            f"count(*) FILTER (WHERE {nulls}) AS null_count, count(*) FILTER (WHERE {numbers}) AS numeric_count, "
            f"count(*) FILTER (WHERE {dates}) AS date_count FROM {dataset}")


COLUMN_PROFILE_SQL = " UNION ALL ".join(_col_profile(n, c) for n in RAW_DATASETS for c in EXPECTED_COLUMNS[n])

COLUMN_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, v AS value, count(*) AS rows FROM (SELECT {q.norm(c)} AS v FROM scheme_master) "
    f"WHERE v IS NOT NULL GROUP BY v" for c in ("fund_house", "scheme_type", "scheme_category", "risk_grade"))

CHECK_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS dataset, '{c}' AS column_name, true AS present, 'info' AS severity"
    for n in RAW_DATASETS for c in EXPECTED_COLUMNS[n])

KEY_COVERAGE_SQL = f"""
WITH m AS (SELECT DISTINCT {q.key(q.norm('scheme_code'))} AS amfi_code FROM scheme_master
           WHERE {q.key(q.norm('scheme_code'))} IS NOT NULL),
h AS (SELECT DISTINCT scheme_code AS amfi_code FROM nav_rows WHERE scheme_code IS NOT NULL)
SELECT amfi_code, 'missing_from_history' AS side FROM m WHERE amfi_code NOT IN (SELECT amfi_code FROM h)
UNION ALL
SELECT amfi_code, 'extra_in_history' AS side FROM h WHERE amfi_code NOT IN (SELECT amfi_code FROM m)"""

_STAR = q.with_ctes(q.CLEAN_FUND_MASTER_CTE, q.CLEAN_NAV_HISTORY_CTE, q.CLEAN_TRANSACTIONS_CTE, q.CLEAN_AUM_CTE,
                    q.CLEAN_SCHEME_PERFORMANCE_CTE, q.DIM_DATE_CTE, q.FACT_NAV_CTE, q.FACT_TRANSACTIONS_CTE,
                    q.FACT_PERFORMANCE_CTE, q.FACT_AUM_CTE)


def _rule(table: str, rule: str, count_sql: str) -> str:
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST(({count_sql}) AS BIGINT) AS violations"


def _constraint_rules() -> list[str]:
    rules = []
    fund = "clean_fund_master"
    for table, pk in quality.PRIMARY_KEYS.items():
        src = fund if table == "dim_fund" else table
        rules.append(_rule(table, "pk", f"SELECT count(*) - count(DISTINCT {pk}) FROM {src}"))
        for c in quality.NOT_NULL.get(table, ()):
            rules.append(_rule(table, f"not_null:{c}", f"SELECT count(*) FILTER (WHERE {c} IS NULL) FROM {src}"))
        checks = {
            "fact_nav": {"nav": "NOT (nav > 0)"},
            "fact_transactions": {"transaction_type": "transaction_type NOT IN ('SIP', 'Lumpsum', 'Redemption')",
                                  "amount": "NOT (amount > 0)",
                                  "kyc_status": "kyc_status NOT IN ('Verified', 'Pending', 'Rejected')"},
            "fact_performance": {"expense_ratio": "NOT (expense_ratio BETWEEN 0.1 AND 2.5)"},
            "fact_aum": {"aum_crore": "NOT (aum_crore > 0)"},
        }.get(table, {})
        for c, bad in checks.items():
            rules.append(_rule(table, f"check:{c}", f"SELECT count(*) FILTER (WHERE coalesce({bad}, false)) FROM {src}"))
        for column, ref_table, ref_column in quality.FOREIGN_KEYS.get(table, ()):
            ref = fund if ref_table == "dim_fund" else ref_table
            rules.append(_rule(table, f"fk:{column}",
                               f"SELECT count(*) FROM {src} WHERE {column} IS NOT NULL AND {column} NOT IN "
                               f"(SELECT {ref_column} FROM {ref} WHERE {ref_column} IS NOT NULL)"))
    return rules


CHECK_CONSTRAINTS_SQL = _STAR + " " + " UNION ALL ".join(_constraint_rules())

LOAD_DATASET_STATUS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS dataset, 'loaded' AS status, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST({len(EXPECTED_COLUMNS[n])} AS INTEGER) AS columns FROM {n}" for n in RAW_DATASETS)


def _missing_values(dataset: str) -> str:
    parts = []
    for c in EXPECTED_COLUMNS[dataset]:
        kind = _NON_TEXT.get((dataset, c), "timestamp" if c in ("landed_at", "fetched_at") else "string")
        nulls = f"{q.norm(c)} IS NULL" if kind == "string" else f"{c} IS NULL"
        parts.append(f"SELECT '{dataset}' AS dataset, 'missing_values' AS \"check\", '{c}' AS \"column\", "
                     f"count(*) FILTER (WHERE {nulls}) AS value FROM {dataset}")
    return " UNION ALL ".join(parts)


_FINDINGS = " UNION ALL ".join(
    [f"SELECT '{n}' AS dataset, 'rows' AS \"check\", NULL AS \"column\", count(*) AS value FROM {n}"
     for n in RAW_DATASETS]
    + [f"SELECT '{n}', 'columns', NULL, {len(EXPECTED_COLUMNS[n])}" for n in RAW_DATASETS]
    + [f"SELECT '{n}', 'duplicate_rows', NULL, (SELECT coalesce(sum(c - 1), 0) FROM "
       f"(SELECT count(*) AS c FROM {n} GROUP BY {_group_all(n)}))" for n in RAW_DATASETS]
    + [_missing_values(n) for n in RAW_DATASETS]
    + [f"SELECT 'scheme_master', 'expected_column', '{c}', 1" for c in quality.MASTER_KEY_COLUMNS]
    + ["SELECT 'scheme_master', 'risk_columns', NULL, 1"]
    + [f"SELECT '{ds}', '{side}', NULL, (SELECT count(*) FROM coverage WHERE side = '{side}')"
       for side, ds in (("missing_from_history", "scheme_master"), ("extra_in_history", "nav_rows"))])

PROFILE_RAW_DATASETS_SQL = "WITH coverage AS (" + KEY_COVERAGE_SQL + "), findings AS (" + _FINDINGS + """)
SELECT dataset, "check", "column", CAST(value AS BIGINT) AS value,
       CASE WHEN "check" IN ('rows', 'columns') AND value = 0 THEN 'anomaly'
            WHEN "check" IN ('duplicate_rows', 'missing_values') AND value > 0 THEN 'anomaly'
            WHEN "check" = 'expected_column' AND value = 0 THEN 'anomaly'
            WHEN "check" = 'missing_from_history' AND value > 0 THEN 'fail'
            WHEN "check" = 'risk_columns' AND value = 0 THEN 'note'
            ELSE 'info' END AS severity
FROM findings"""

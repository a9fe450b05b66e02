"""Ingest jobs for landed NAV payloads and per-fund NAV outputs.

Outputs go under the session's shared checkpoint folder in a fixed place
per job, so a rerun replaces the previous run's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.operators.timeseries import merged_history, observed_nav
from navwright.plans import sqltext as q
from navwright.plans.star import CleanInputs
from navwright.session import run_path
from navwright.sources import payloads as p
from navwright.sources.feed import feed_nav_records, parse_nav_feed
from navwright.sources.sinks import key_manifest, read_by_key_summary, write_by_key, write_table
from navwright.sources.tables import read_table


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "nav_payloads")


def parse_nav_history(spark: SparkSession, root: str) -> DataFrame:
    return p.parse_nav_history(_payloads(spark, root))


def parse_fund_master_payloads(spark: SparkSession, root: str) -> DataFrame:
    return p.parse_fund_master_payloads(_payloads(spark, root))


def write_nav_by_fund(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the cleaned NAV history as one output per fund, newest first; report what each holds."""
    out = out or run_path(spark, "navwright", "nav_by_fund")
    write_by_key(CleanInputs(spark, root).nav, out, "amfi_code", "date")
    return read_by_key_summary(spark, out, "amfi_code", "date")


def ingest_nav_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse payloads; write NAV history, fund master, per-fund outputs and the fetch summary.

    The parsed history is written once and read back for the other outputs,
    so the JSON is parsed a single time.
    """
    out = out or run_path(spark, "navwright", "ingest")
    payloads = _payloads(spark, root)
    write_table(p.parse_nav_history(payloads), f"{out}/nav_history")
    history = spark.read.parquet(f"{out}/nav_history")
    write_table(p.parse_fund_master_payloads(payloads), f"{out}/fund_master")
    write_by_key(history, f"{out}/nav_by_fund", "scheme_code", "date")
    write_table(p.fetch_summary(history), f"{out}/fetch_summary")
    return spark.read.parquet(f"{out}/fetch_summary")


def nav_output_manifest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every fund's parsed payload rows to an output of its own, newest first, and tell where each lies.

    The manifest is read back from the outputs and written beside them. A
    rerun with the same ``out`` replaces both.
    """
    out = out or run_path(spark, "navwright", "nav_outputs")
    write_by_key(p.parse_nav_history(_payloads(spark, root)), f"{out}/nav_by_fund", "scheme_code", "date")
    write_table(key_manifest(spark, f"{out}/nav_by_fund", "scheme_code", "date"), f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")


def nav_history_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """One daily NAV history from the landed rows, then the payloads, then the feed, so that fewer days are mere copies.

    A fund's payload NAV of a day is that of the latest fetch, the smallest of several there; its
    feed NAV is that of the last line of the greatest file name.
    """
    fetched = p.parse_nav_history(_payloads(spark, root)).where("date IS NOT NULL AND nav > 0").groupBy(
        F.col("scheme_code").alias("amfi_code"), "date").agg(F.max_by("nav", F.struct("fetched_at", -F.col("nav"))).alias("nav"))
    feed = feed_nav_records(parse_nav_feed(read_table(spark, root, "nav_feed"))).groupBy("amfi_code", "date").agg(
        F.max_by("nav", F.struct("file_name", "line_no")).alias("nav"))
    return merged_history({"history": observed_nav(read_table(spark, root, "nav_rows"), carry=()), "payload": fetched, "feed": feed})


_JSON_OK = "json_valid(body) AND coalesce(json_array_length(json_extract(body, '$.data')), 0) > 0"

PARSED_PAYLOAD_CTE = f"""
usable AS (SELECT * FROM nav_payloads WHERE {_JSON_OK}),
elements AS (
  SELECT scheme_code, scheme_label, fetched_at, body, unnest(json_extract(body, '$.data[*]')) AS e FROM usable),
parsed_history AS (
  SELECT scheme_code, scheme_label,
         json_extract_string(body, '$.meta.scheme_name') AS scheme_name,
         json_extract_string(body, '$.meta.fund_house') AS fund_house,
         json_extract_string(body, '$.meta.scheme_type') AS scheme_type,
         json_extract_string(body, '$.meta.scheme_category') AS scheme_category,
         {q.dmy_date("json_extract_string(e, '$.date')")} AS date,
         {q.number("json_extract_string(e, '$.nav')")} AS nav,
         fetched_at
  FROM elements)"""

PARSE_NAV_HISTORY_SQL = q.with_ctes(PARSED_PAYLOAD_CTE) + " SELECT * FROM parsed_history"

PARSE_FUND_MASTER_PAYLOADS_SQL = f"""
SELECT scheme_code, scheme_label,
       {', '.join(f"json_extract_string(body, '$.meta.{f}') AS {f}" for f in
                  ('fund_house', 'scheme_type', 'scheme_category', 'scheme_name', 'isin_growth',
                   'isin_div_reinvestment'))},
       fetched_at
FROM nav_payloads WHERE {_JSON_OK}"""

INGEST_NAV_PAYLOADS_SQL = q.with_ctes(PARSED_PAYLOAD_CTE) + """
SELECT scheme_code,
       arg_max_null(scheme_label, fetched_at) AS scheme_label,
       arg_max_null(scheme_name, fetched_at) AS api_scheme_name,
       arg_max_null(fund_house, fetched_at) AS fund_house,
       arg_max_null(scheme_type, fetched_at) AS scheme_type,
       arg_max_null(scheme_category, fetched_at) AS scheme_category,
       count(*) AS records_fetched,
       max(date) AS latest_date,
       arg_max_null(nav, (date, fetched_at)) FILTER (WHERE date IS NOT NULL) AS latest_nav
FROM parsed_history GROUP BY scheme_code"""

WRITE_NAV_BY_FUND_SQL = q.with_ctes(q.CLEAN_NAV_HISTORY_CTE) + """
SELECT amfi_code, count(*) AS rows_written, max(date) AS newest_date, min(date) AS oldest_date
FROM clean_nav_history GROUP BY 1"""

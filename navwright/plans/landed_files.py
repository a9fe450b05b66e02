"""Jobs over all ten landed datasets at once: cleaning plain CSV files, and accounting for every landed row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.functions import exact_sum
from navwright.operators.outcomes import CLEANERS, RULES, judged_rows, outcome_counts, rejected_rows
from navwright.session import run_path
from navwright.sources.sinks import write_csv, write_table
from navwright.sources.tables import read_csv_dataset, read_table, read_written_csv, table_path

#: The column summed over each cleaned dataset.
CONTROL_COLUMNS = {
    "nav_rows": "nav", "house_aum": "aum_crore", "sip_monthly": "sip_contribution_crore", "category_flows": "net_inflow_crore",
    "folio_counts": "folio_count", "scheme_returns": "expense_ratio", "investor_txns": "amount",
    "portfolio_holdings": "holding_percent", "index_benchmarks": "benchmark_return_1y_percent",
}


def clean_csv_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean ``<dataset>.csv`` for all ten datasets under ``root`` and reconcile them.

    The files carry no landing times: of rows that cleaning keeps once, the
    first in its file stays. Each cleaned dataset is written as gzipped CSV
    (``.csv.gz``) under ``out``, since names and labels repeat on every row. Returned per dataset: rows read, rows written, and the total of
    its control column as written. A missing file is an error.
    """
    out = out or run_path(spark, "navwright", "clean_csv")
    landed = {name: read_csv_dataset(spark, table_path(root, name, "csv"), place="landed_at") for name in CLEANERS}
    parts = [spark.createDataFrame([(name, 0, 0, None) for name in CLEANERS],
                                   "dataset string, source_rows long, clean_rows long, value double")]
    for name, clean in CLEANERS.items():
        cleaned = clean(landed[name])
        write_csv(cleaned, f"{out}/{name}", compression="gzip")
        written = read_written_csv(spark, f"{out}/{name}", cleaned.schema)
        value = F.col(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else F.lit(None)
        parts += [landed[name].select(F.lit(name), F.lit(1), F.lit(0), F.lit(None)),
                  written.select(F.lit(name), F.lit(0), F.lit(1), value.cast("double"))]
    return reduce(DataFrame.union, parts).groupBy("dataset").agg(
        F.sum("source_rows").alias("source_rows"), F.sum("clean_rows").alias("clean_rows"), exact_sum(F.col("value")).alias("control_total"))


def quarantine_rejected_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count what cleaning does with the rows of the ten datasets, and set the rejected ones aside.

    ``outcome`` is ``kept``, ``repeat``, or the first column whose value
    rejects the row. Rejected rows are written as landed to a table per dataset under
    ``out``, replacing those of an earlier run there.
    """
    out = out or run_path(spark, "navwright", "quarantine")
    counts = []
    for name, rule in RULES.items():
        judged = judged_rows(read_table(spark, root, name), rule)
        write_table(rejected_rows(judged), f"{out}/{name}")
        counts.append(outcome_counts(judged).select(F.lit(name).alias("dataset"), "outcome", "rows"))
    return reduce(DataFrame.union, counts)

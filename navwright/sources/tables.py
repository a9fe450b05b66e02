"""Landed datasets: names, paths and tolerant loading.

A root folder holds one Parquet table per landed dataset, named
``<dataset>.parquet``. The ten raw datasets the cleaning jobs expect are
listed in ``RAW_DATASETS`` in load order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten raw datasets the cleaners expect, in load order.
RAW_DATASETS = (
    "scheme_master",
    "nav_rows",
    "house_aum",
    "sip_monthly",
    "category_flows",
    "folio_counts",
    "scheme_returns",
    "investor_txns",
    "portfolio_holdings",
    "index_benchmarks",
)

# Columns each raw dataset is expected to carry, as landed.
EXPECTED_COLUMNS = {
    "scheme_master": ("scheme_code", "scheme_label", "fund_house", "scheme_type", "scheme_category", "scheme_name",
                      "isin_growth", "isin_div_reinvestment", "risk_grade", "landed_at"),
    "nav_rows": ("scheme_code", "scheme_label", "scheme_name", "fund_house", "scheme_type", "scheme_category",
                 "date", "nav", "landed_at"),
    "house_aum": ("fund_house", "aum_crore", "month"),
    "sip_monthly": ("month", "sip_contribution_crore", "sip_accounts_lakh"),
    "category_flows": ("scheme_category", "month", "gross_inflow_crore", "gross_outflow_crore", "net_inflow_crore"),
    "folio_counts": ("scheme_code", "scheme_name", "fund_house", "folio_count", "month"),
    "scheme_returns": ("scheme_code", "latest_nav", "first_nav", "one_year_return_percent",
                       "three_year_return_percent", "total_return_percent", "expense_ratio", "landed_at"),
    "investor_txns": ("transaction_id", "investor_id", "scheme_code", "transaction_type", "transaction_date",
                      "amount", "kyc_status", "state", "landed_at"),
    "portfolio_holdings": ("scheme_code", "scheme_name", "stock_name", "sector", "holding_percent"),
    "index_benchmarks": ("scheme_code", "scheme_name", "benchmark", "benchmark_return_1y_percent",
                         "benchmark_return_3y_percent", "landed_at"),
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; a missing table is an error."""
    return spark.read.parquet(table_path(root, name))


def read_csv_dataset(spark: SparkSession, path: str, place: str | None = None) -> DataFrame:
    """A landed CSV with a header, every column as text, doubled quotes unescaped, line breaks inside quotes kept.

    Columns bind by header name, and a value that is
    exactly one of the common null spellings becomes null, as a typical CSV
    reader does before any cleaning. A missing file is an error, as are parts of one dataset with differing headers.
    ``place`` names a column to add that orders the rows as they stand in the files.

    Each file is read by one task, since a line break may be part of a value;
    land large datasets as folders of many files. Where a file's rows end in
    CR LF, one inside a value is read as LF.
    """
    from navwright.functions.text import NULL_TOKENS

    raw = spark.read.options(header=True, escape='"', inferSchema=False, multiLine=True, enforceSchema=False).csv(path)
    values = [F.when(F.col(f"`{c}`").isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(F.col(f"`{c}`")).alias(c)
              for c in raw.columns]
    return raw.select(*values, *([_source_order().alias(place)] if place else []))


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What ``write_csv`` wrote at ``path``, with the types that it had; an empty text is quoted there, a null is not."""
    return spark.read.schema(schema).options(header=True, escape='"', multiLine=True, nullValue="\0").csv(path)


def _source_order() -> Column:
    return F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id())


def with_source_order(df: DataFrame) -> DataFrame:
    """Add ``_source_order``: file, position in the file and row position, in landing order.

    Keep-first on data without a landing time needs the order rows had in
    their files; this struct orders by file path, then block start, then a
    monotonically increasing id taken at the scan.
    """
    return df.withColumn("_source_order", _source_order())


@dataclass
class LoadResult:
    dataset: str
    status: str
    frame: DataFrame | None
    error: str | None = None


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def load_datasets(spark: SparkSession, root: str, names=RAW_DATASETS, fmt: str = "parquet") -> list[LoadResult]:
    """Try every expected dataset; a missing or unreadable one is recorded and the rest still load.

    ``fmt`` is ``parquet`` (``<name>.parquet``) or ``csv`` (``<name>.csv``,
    read as text with a header). Reading only touches file footers or
    headers here, so this loop over a fixed list of names runs no job per
    dataset.
    """
    results = []
    for name in names:
        path = table_path(root, name, fmt)
        if not _path_exists(spark, path):
            results.append(LoadResult(name, "missing", None))
            continue
        try:
            frame = read_csv_dataset(spark, path) if fmt == "csv" else spark.read.parquet(path)
            frame.schema  # forces footer and schema reading
            results.append(LoadResult(name, "loaded", frame))
        except Exception as exc:  # any read failure is reported, never raised
            results.append(LoadResult(name, "error", None, str(exc).splitlines()[0][:500]))
    return results


STATUS_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("columns", T.IntegerType()),
])


def dataset_status(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """One row per expected dataset: status, and row and column counts when loaded.

    Each dataset is counted by itself, so a damaged file makes its own dataset
    an error and leaves the others as they are.
    """
    rows = []
    for r in results:
        status, count, columns = r.status, None, None
        if r.frame is not None:
            try:
                count, columns = r.frame.count(), len(r.frame.columns)
            except Exception:
                status = "error"
        rows.append((r.dataset, status, count, columns))
    return spark.createDataFrame(rows, STATUS_SCHEMA)

"""Writers: cleaned datasets, per-fund outputs, staging and star tables.

Every writer replaces what an earlier run wrote at the same path
(``mode("overwrite")``), so reruns are idempotent. Paths always come from the
caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Parquet, replacing any earlier output at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """CSV with a header, quotes doubled and outer spaces kept, replacing any earlier output at ``path``."""
    df.write.mode("overwrite").options(header=True, compression=compression, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def write_by_key(df: DataFrame, path: str, key: str, newest_first: str) -> None:
    """One output folder per key value (``key=value``), rows ordered by ``newest_first`` descending.

    Rows are range-partitioned on (key, date descending) and sorted within
    each task, so every task writes a contiguous slice: a key with a large
    share of the rows is spread over several tasks, and its part files, read
    in name order, run from newest to oldest. A reader selects one key's
    folder without scanning the others.
    """
    order = [F.col(key), F.col(newest_first).desc()]
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.write.mode("overwrite").partitionBy(key).parquet(path)


def read_by_key_summary(spark: SparkSession, path: str, key: str, date: str) -> DataFrame:
    """Rows, newest and oldest date per key, read back from a ``write_by_key`` output."""
    back = spark.read.parquet(path)
    return back.groupBy(F.col(key).cast("bigint").alias(key)).agg(
        F.count(F.lit(1)).alias("rows_written"), F.max(date).alias("newest_date"), F.min(date).alias("oldest_date"))


# Star tables in load order: dimensions before facts.
STAR_LOAD_ORDER = ("dim_fund", "dim_date", "fact_nav", "fact_transactions", "fact_performance", "fact_aum")


def write_star(star: dict[str, DataFrame], root: str) -> list[str]:
    """Full refresh of the star tables under ``root/star``, dimensions first; returns the paths written."""
    paths = []
    for name in STAR_LOAD_ORDER:
        write_table(star[name], f"{root}/star/{name}")
        paths.append(f"{root}/star/{name}")
    return paths


def write_staging(cleaned: dict[str, DataFrame], root: str, with_csv: bool = True) -> dict[str, str]:
    """Replace each staging table (Parquet, and CSV with a header when asked); returns name to path."""
    paths = {}
    for name, df in cleaned.items():
        write_table(df, f"{root}/staging/{name}")
        if with_csv:
            write_csv(df, f"{root}/csv/{name}")
        paths[name] = f"{root}/staging/{name}"
    return paths


def key_manifest(spark: SparkSession, path: str, key: str, date: str) -> DataFrame:
    """Where ``write_by_key`` put each key's rows, and what is there: ``output_path``, rows, oldest and newest date."""
    folder = F.regexp_extract(F.col("_metadata.file_path"), "^(.*)/[^/]*$", 1)
    return spark.read.parquet(path).select(F.col(key).cast("bigint").alias(key), folder.alias("output_path"), date).groupBy(
        key, "output_path").agg(F.count(F.lit(1)).alias("records_written"), F.min(date).alias("oldest_date"), F.max(date).alias("newest_date"))

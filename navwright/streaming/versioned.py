"""Batch-keyed outputs that make ``foreachBatch`` sinks exactly-once.

A micro-batch may run twice (a restart replays the last uncommitted batch
with the same rows). Every write here is keyed by the batch id and replaces
only that key's folder, and every read of earlier state takes only keys
below the current one, so a replay rewrites the same result instead of
adding to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_keys(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Keys of ``root/<prefix>=<key>`` folders holding a completed write."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    keys = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix + "=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            keys.append(int(name.split("=", 1)[1]))
    return sorted(keys)


def write_key(df: DataFrame, root: str, prefix: str, key: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{prefix}={key}")


def read_key(spark: SparkSession, root: str, prefix: str, key: int) -> DataFrame:
    return spark.read.parquet(f"{root}/{prefix}={key}")


def latest_below(spark: SparkSession, root: str, prefix: str, key: int) -> int | None:
    below = [k for k in committed_keys(spark, root, prefix) if k < key]
    return below[-1] if below else None


def read_all(spark: SparkSession, root: str, prefix: str) -> DataFrame | None:
    paths = [f"{root}/{prefix}={k}" for k in committed_keys(spark, root, prefix)]
    return spark.read.parquet(*paths) if paths else None


MONTHS = "months"
PUBLISHED = "published"


def _published(spark: SparkSession, root: str, version: int) -> dict[dt.date, int]:
    """The version that holds each month as of ``version``: one entry per calendar month."""
    latest = latest_below(spark, root, PUBLISHED, version + 1)
    return {} if latest is None else {r["month"]: r["version"] for r in read_key(spark, root, PUBLISHED, latest).collect()}


def read_months(spark: SparkSession, root: str, version: int, months: Sequence[dt.date] | None = None) -> DataFrame | None:
    """The table as of ``version``, or only the given months of it; None if there is nothing to read."""
    held = _published(spark, root, version)
    paths = [f"{root}/{MONTHS}={v}/month={m}" for m, v in held.items() if months is None or m in set(months)]
    return spark.read.parquet(*paths) if paths else None


def publish_months(df: DataFrame, root: str, version: int, months: Sequence[dt.date], date: str = "date") -> None:
    """Replace the given months by the rows of ``df``, which must hold rows of each and of no other.

    The months go to files of their own, and a list of which version holds
    each month is written last. Readers see the new months all at once when it
    is complete; until then, and after a stop at any point, the earlier ones
    stand. Other months' files are not touched. Replaced months stay on storage until
    their folders are retired from outside.
    """
    spark = df.sparkSession
    earlier = _published(spark, root, version - 1)
    if months:
        by_month = df.withColumn("month", F.trunc(date, "month")).hint("rebalance", "month")
        by_month.write.mode("overwrite").partitionBy("month").parquet(f"{root}/{MONTHS}={version}")
    held = earlier | dict.fromkeys(months, version)
    write_key(spark.createDataFrame(list(held.items()), "month date, version long").coalesce(1), root, PUBLISHED, version)


def months_of(df: DataFrame, date: str = "date") -> list[dt.date]:
    """The distinct calendar months of a date column."""
    return [r[0] for r in df.select(F.trunc(date, "month")).distinct().collect()]

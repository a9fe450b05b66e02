"""Incremental merge of newly landed NAV rows into the cleaned, gap-filled history.

Each run takes the landed rows after the high-water mark of earlier runs
(optionally up to a given landing time), validates them and merges them
under the cleaning rules:

- a fund-day already held from an observed row keeps its value (the earlier
  landing wins, ties to the smaller NAV);
- an observed row replaces a filled day;
- dates outside a fund's range extend it, with the days between filled;
- the metadata fill is redone for the affected funds only.

The target keeps two tables by calendar month: the kept observations (with
their own metadata, needed to redo the fill) and the filled history. A run
reads the affected funds, and writes only months in which something changed:
one new day rewrites its own month, and the files of all others stay. Both
tables are published under a new run number; the high-water mark is written
last and is the commit. A rerun before that replaces the half-written run; a repeated
run finds no new rows and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.operators.dedup import keep_first
from navwright.operators.timeseries import NAV_HISTORY_COLUMNS, fill_daily, nav_keep_order, observed_nav
from navwright.session import checkpoint_root
from navwright.streaming import versioned

OBSERVED = "observed"
HISTORY = "history"
MARK = "mark"


def _latest(spark: SparkSession, target: str, prefix: str) -> int | None:
    keys = versioned.committed_keys(spark, target, prefix)
    return keys[-1] if keys else None


def high_water_mark(spark: SparkSession, target: str):
    """Latest landing time processed by committed runs, or None before the first run."""
    run = _latest(spark, target, MARK)
    if run is None:
        return None, 0
    row = versioned.read_key(spark, target, MARK, run).first()
    return row["landed_at"], run


def merge_landed_nav(spark: SparkSession, nav_rows: DataFrame, target: str, up_to=None) -> DataFrame:
    """Merge rows landed after the mark (and at or before ``up_to`` when given); returns the history."""
    mark, run = high_water_mark(spark, target)
    new = nav_rows
    if mark is not None:
        new = new.where(F.col("landed_at") > F.lit(mark))
    if up_to is not None:
        new = new.where(F.col("landed_at") <= F.lit(up_to))
    new_mark = new.agg(F.max("landed_at").alias("landed_at")).first()["landed_at"]
    if new_mark is None:
        return read_history(spark, target)

    checkpoint_root(spark)
    observed_at, history_at, next_run = f"{target}/{OBSERVED}", f"{target}/{HISTORY}", run + 1
    incoming = observed_nav(new).checkpoint()
    affected = incoming.select("amfi_code").distinct()
    observed = versioned.read_months(spark, observed_at, run) if run else None
    history = versioned.read_months(spark, history_at, run) if run else None
    merged = incoming
    if observed is not None:
        earlier = observed.join(affected, "amfi_code", "left_semi")
        merged = keep_first(earlier.unionByName(incoming), ["amfi_code", "date"], nav_keep_order()).checkpoint()
    filled = fill_daily(merged.drop("landed_at")).select(*NAV_HISTORY_COLUMNS).checkpoint()
    _publish(merged, observed, affected, observed_at, next_run)
    _publish(filled, history, affected, history_at, next_run)
    mark_row = spark.createDataFrame([(new_mark if mark is None else max(mark, new_mark),)], "landed_at timestamp")
    versioned.write_key(mark_row, target, MARK, next_run)
    return read_history(spark, target)


def _sums(rows: DataFrame) -> DataFrame:
    """Number and checksum of the rows of each month."""
    return rows.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")).alias("sum"))


def _publish(new: DataFrame, table: DataFrame | None, affected: DataFrame, path: str, run: int) -> None:
    """Replace the affected funds' rows by ``new`` in every month where they differ."""
    if table is None:
        versioned.publish_months(new, path, run, versioned.months_of(new))
        return
    earlier = table.join(affected, "amfi_code", "left_semi")
    months = [r["month"] for r in _sums(new).exceptAll(_sums(earlier.select(*new.columns))).select("month").collect()]
    in_months = F.trunc("date", "month").isin(months)
    others = table.where(in_months).join(affected, "amfi_code", "left_anti").select(*new.columns)
    versioned.publish_months(new.where(in_months).unionByName(others), path, run, months)


def read_history(spark: SparkSession, target: str) -> DataFrame:
    run = _latest(spark, target, MARK)
    if run is None:
        return spark.createDataFrame([], "date date, amfi_code bigint, scheme_label string, scheme_name string, "
                                         "fund_house string, scheme_type string, scheme_category string, "
                                         "nav double, nav_filled_flag boolean")
    return versioned.read_months(spark, f"{target}/{HISTORY}", run).select(*NAV_HISTORY_COLUMNS)

"""Landed NAV payloads streamed into a NAV table keyed by fund and date, newest fetch winning.

Payload files are read as a stream with a declared schema. Each batch is
parsed like the batch parser, valid observations (a date and a NAV above
zero) are reduced to one row per fund and date from the latest fetch, and
merged into the table under the same rule. A later payload replaces a day's
NAV but never removes a day. Unparseable payloads are skipped by the parser
without stopping the stream.

The table is kept by the month of the observation. A payload carries only
its newest observations, so a batch touches few months; only those are read,
merged and written anew, and one small write publishes them all together. A
stop at any point leaves the table as it was, and the replayed batch writes the same months again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from navwright.session import checkpoint_root
from navwright.sources.payloads import PAYLOAD_TABLE_SCHEMA, parse_nav_history
from navwright.streaming import versioned

NAV_COLUMNS = ("amfi_code", "date", "nav", "fetched_at")


def newest_fetch(rows: DataFrame) -> DataFrame:
    """One row per fund and date: the NAV of the latest fetch holding it."""
    best = rows.groupBy("amfi_code", "date").agg(
        F.max_by(F.struct("nav", "fetched_at"), F.struct("fetched_at", "nav")).alias("_b"))
    return best.select("amfi_code", "date", "_b.nav", "_b.fetched_at")


def _process(spark: SparkSession, target: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_nav_history(batch).where(F.col("date").isNotNull() & (F.col("nav") > 0))
        rows = newest_fetch(parsed.select(F.col("scheme_code").alias("amfi_code"), "date", "nav", "fetched_at"))
        rows = rows.checkpoint(eager=True)
        months = versioned.months_of(rows)
        current = versioned.read_months(spark, target, batch_id - 1, months)
        merged = rows if current is None else newest_fetch(rows.unionByName(current.select(*NAV_COLUMNS)))
        versioned.publish_months(merged, target, batch_id, months)
    return handle


def start_payload_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start merging landed payload files under ``source`` into the NAV table at ``target``."""
    checkpoint_root(spark)
    reader = spark.readStream.schema(PAYLOAD_TABLE_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(_process(spark, target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def nav_table(spark: SparkSession, target: str) -> DataFrame:
    keys = versioned.committed_keys(spark, target, versioned.PUBLISHED)
    table = versioned.read_months(spark, target, keys[-1]) if keys else None
    if table is None:
        return spark.createDataFrame([], "amfi_code bigint, date date, nav double, fetched_at timestamp")
    return table.select(*NAV_COLUMNS)

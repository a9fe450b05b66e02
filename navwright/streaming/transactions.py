"""Streaming transaction cleaning: each transaction id emitted once, and monthly totals by type.

Landed transaction files are read as a stream with a declared schema, in
landing order. Rows are validated and standardised exactly as the batch
cleaner does. The stream's state remembers every id with its first valid row
and the batch it came in, so a batch reads no earlier output. Rows are
never dropped for lateness: a transaction landing years after its date
still counts and updates the month it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from navwright.functions import exact, round_half_away
from navwright.operators.cleaners import shape_transactions, standardize_transactions
from navwright.streaming import versioned

LANDED_TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("transaction_id", "investor_id", "scheme_code", "transaction_type",
                                                "transaction_date", "amount", "kyc_status", "state")]
    + [T.StructField("landed_at", T.TimestampType())])

#: Holds a stream's ids on disk; in memory they would grow with every id ever landed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

EMITTED = "emitted"
MONTHLY = "monthly"


def first_new_transactions(landed: DataFrame) -> DataFrame:
    """Cleaned rows of a stream of landed ones, each id once: in the batch that holds its first valid row.

    The time of the batch is the same for all its rows and kept when it is
    replayed. An id is new where the first batch with it is also the latest.
    """
    shaped = shape_transactions(standardize_transactions(landed), "landed_at", "_valid")
    row = F.struct(*[c for c in shaped.columns if c not in ("transaction_id", "landed_at", "_valid")]).alias("_row")
    # A filter would move below the typed columns and compute each of them again; a list of none or one row does not.
    cleaned = shaped.select(F.inline(F.when(F.col("_valid"), F.array(F.struct("transaction_id", "landed_at", row)))))
    first = cleaned.withColumn("_batch", F.current_timestamp()).groupBy("transaction_id").agg(
        F.min_by("_row", "landed_at").alias("_row"), F.min("_batch").alias("_first"), F.max("_batch").alias("_latest"))
    return first.where("_first = _latest").select("transaction_id", "_row.*")


def monthly_totals(rows: DataFrame) -> DataFrame:
    """Count and amount per (year, month, type) of cleaned rows; what the exact amount cannot hold is added beside it."""
    rest = F.col("amount") - exact(F.col("amount")).cast("double")
    return rows.groupBy(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"),
                        "transaction_type").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum(exact(F.col("amount"))).alias("amount_exact"),
        F.sum(rest).alias("amount_rest"))


def _process(spark: SparkSession, target: str, with_monthly: bool):
    def handle(batch: DataFrame, batch_id: int) -> None:
        versioned.write_key(batch, target, EMITTED, batch_id)
        if with_monthly:
            delta = monthly_totals(versioned.read_key(spark, target, EMITTED, batch_id))
            previous = versioned.latest_below(spark, target, MONTHLY, batch_id)
            if previous is not None:
                delta = delta.unionByName(versioned.read_key(spark, target, MONTHLY, previous))
            merged = delta.groupBy("year", "month", "transaction_type").agg(
                F.sum("transaction_count").alias("transaction_count"), F.sum("amount_exact").alias("amount_exact"),
                F.sum("amount_rest").alias("amount_rest"))
            versioned.write_key(merged, target, MONTHLY, batch_id)
    return handle


def _start_with_disk_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with ``STATE_STORE``, unless the session names a state store; the session's settings stay as they are."""
    provider = next(iter(STATE_STORE))
    if provider in spark.conf.getAll:
        return writer.start()
    earlier = {k: spark.conf.getAll.get(k) for k in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in earlier.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_transaction_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                             with_monthly: bool = False, max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start cleaning landed transaction files under ``source`` into ``target``.

    The query's progress lives in ``checkpoint``; starting again with the
    same folders resumes after the last committed batch.
    """
    reader = spark.readStream.schema(LANDED_TRANSACTION_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = first_new_transactions(stream).writeStream.outputMode("update").foreachBatch(_process(spark, target, with_monthly)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _start_with_disk_state(spark, writer)


def emitted_transactions(spark: SparkSession, target: str) -> DataFrame:
    """Every row emitted so far: one per transaction id."""
    rows = versioned.read_all(spark, target, EMITTED)
    if rows is None:
        return spark.createDataFrame([], "transaction_id string, investor_id string, amfi_code bigint, "
                                         "transaction_type string, transaction_date date, amount double, "
                                         "kyc_status string, state string")
    return rows.drop(EMITTED)


def monthly_by_type(spark: SparkSession, target: str) -> DataFrame:
    """The latest monthly totals table, with amounts rounded to two places."""
    keys = versioned.committed_keys(spark, target, MONTHLY)
    schema = "year int, month int, transaction_type string, transaction_count bigint, total_amount double"
    if not keys:
        return spark.createDataFrame([], schema)
    latest = versioned.read_key(spark, target, MONTHLY, keys[-1])
    return latest.select("year", "month", "transaction_type", F.col("transaction_count").cast("bigint"),
                         F.when(F.col("amount_rest") == 0, round_half_away(F.col("amount_exact"), 2)).otherwise(
                             F.round(F.col("amount_exact").cast("double") + F.col("amount_rest"), 2)).alias("total_amount"))

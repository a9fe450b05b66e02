"""Each fund's latest NAV from daily feed files arriving as a stream.

Files are read by line, and large ones in pieces; a line's place is its
piece's start in the file and its rank there. Each batch's records are reduced
to one best row per fund (latest date, then greatest file name and last line)
and merged with the table left by earlier batches under the same rule. The
rule is idempotent, so a file landed twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from navwright.sources.feed import feed_nav_records, parse_nav_feed
from navwright.streaming import versioned

LATEST = "latest"
#: A feed file's name is the last part of its path, unless the caller says otherwise.
FEED_FILE_NAME = r"([^/]+)$"


def feed_lines(lines: DataFrame, file_name: str = FEED_FILE_NAME) -> DataFrame:
    """``file_name``, ``line_no`` (which only orders the lines of a file) and ``line`` of lines with ``_path`` and ``_start``."""
    return lines.select(F.regexp_extract("_path", file_name, 1).alias("file_name"),
                        F.struct("_start", F.monotonically_increasing_id().alias("_rank")).alias("line_no"),
                        F.col("value").alias("line"))


def best_per_fund(records: DataFrame) -> DataFrame:
    """Per fund: the latest date, its NAV from the greatest file name and then line number."""
    ordering = F.struct("date", "file_name", "line_no")
    best = records.groupBy("amfi_code").agg(F.max_by(F.struct("date", "nav", "file_name", "line_no"),
                                                      ordering).alias("_b"))
    return best.select("amfi_code", "_b.date", "_b.nav", "_b.file_name", "_b.line_no")


def _process(spark: SparkSession, target: str, file_name: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        records = feed_nav_records(parse_nav_feed(feed_lines(batch, file_name)))
        candidates = best_per_fund(records)
        previous = versioned.latest_below(spark, target, LATEST, batch_id)
        if previous is not None:
            candidates = candidates.unionByName(versioned.read_key(spark, target, LATEST, previous))
        versioned.write_key(best_per_fund(candidates), target, LATEST, batch_id)
    return handle


def start_feed_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      file_name: str = FEED_FILE_NAME) -> StreamingQuery:
    """Start reading feed text files under ``source`` (any depth) into the latest-NAV table ``target``.

    ``file_name`` is a pattern whose first group finds a feed file's name in its path.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(source).select("value", F.col("_metadata.file_path").alias("_path"),
                                         F.col("_metadata.file_block_start").alias("_start"))
    writer = stream.writeStream.foreachBatch(_process(spark, target, file_name)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_nav(spark: SparkSession, target: str) -> DataFrame:
    keys = versioned.committed_keys(spark, target, LATEST)
    if not keys:
        return spark.createDataFrame([], "amfi_code bigint, date date, nav double")
    return versioned.read_key(spark, target, LATEST, keys[-1]).select("amfi_code", "date", "nav")

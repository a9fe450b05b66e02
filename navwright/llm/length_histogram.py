"""Token counts of a corpus for every context limit, from the exact histogram of encoded lengths.

The corpus shrinks to one row per distinct length before anything is
shuffled. Sums over the shorter and the longer lengths then answer how many
tokens remain under any limit, how many documents fit, and every quantile.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navwright.llm.tables import read_corpus, small_batches, stored
from navwright.llm.tokens import Encoder, tokenizer_folder

#: Lengths are summed in blocks of this many, and blocks among themselves.
BLOCK = 512


def encoded_lengths(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``tokens`` (long) of every text of ``docs``; a null or empty text has 0."""
    folder = tokenizer_folder(folder)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(folder)
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(encoder.ids(t.as_py())) for t in batch.column(0)], pa.int64())], ["tokens"])

    return docs.select("text").mapInArrow(lengths, "tokens long")


def context_limits(lengths: DataFrame) -> DataFrame:
    """One row per distinct length of ``tokens``, read as a context limit.

    ``documents`` have exactly that length, ``fitting`` at most that length;
    ``quantile`` is the share that fits, so the smallest limit with a quantile
    of q or more is the q-quantile of lengths. ``fitting_tokens`` are the
    tokens of documents that fit, ``truncated_tokens`` those left when every
    longer document is cut at the limit, and ``total_tokens`` those of the
    corpus. For a limit L between two rows, ``fitting`` and ``fitting_tokens``
    are those of the row below, and the truncated total is ``fitting_tokens +
    L * (all documents - fitting)``. An empty table gives no row.
    """
    histogram = stored(lengths.groupBy("tokens").agg(F.count(F.lit(1)).alias("documents")).withColumn(
        "block", F.floor(F.col("tokens") / BLOCK)), "length-histogram")
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(F.expr("documents * tokens")).alias("t"))
    shorter, every = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    blocks = blocks.select(
        "block", F.coalesce(F.sum("d").over(shorter), F.lit(0)).alias("d0"),
        F.coalesce(F.sum("t").over(shorter), F.lit(0)).alias("t0"),
        F.sum("d").over(every).alias("all_documents"), F.sum("t").over(every).alias("total_tokens"))
    up_to = Window.partitionBy("block").orderBy("tokens")
    return histogram.join(blocks, "block").select(
        F.col("tokens").alias("context_limit"), "documents",
        (F.col("d0") + F.sum("documents").over(up_to)).alias("fitting"),
        (F.col("t0") + F.sum(F.expr("documents * tokens")).over(up_to)).alias("fitting_tokens"),
        "total_tokens", "all_documents",
    ).select(
        "context_limit", "documents", "fitting", (F.col("fitting") / F.col("all_documents")).alias("quantile"),
        "fitting_tokens",
        F.expr("fitting_tokens + context_limit * (all_documents - fitting)").alias("truncated_tokens"),
        "total_tokens")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Totals, quantiles and truncated totals of the documents for every context limit."""
    return context_limits(encoded_lengths(read_corpus(spark, root, "documents")))

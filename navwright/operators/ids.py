"""Dense surrogate keys 1..n in a sort order, without a global window.

A ``row_number()`` over an unpartitioned window moves the whole table into
one task. Instead the table is range-partitioned and sorted on the order
columns (one shuffle, spread over all tasks), tagged with
``monotonically_increasing_id`` (partition id in the upper bits, position in
the lower bits), and each partition's offset is the running count of the
partitions before it. The offsets table has one row per partition, a size
bounded by the partition count, so broadcasting it is safe at any scale. The
sorted table is checkpointed first so the ids never change when a lost task
is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navwright.session import checkpoint_root

_POSITION_BITS = 33


def with_dense_id(df: DataFrame, name: str, order: Sequence[str | Column]) -> DataFrame:
    """Add ``name`` numbering rows 1..n in ``order``; the order columns should be unique."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_df = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    checkpoint_root(df.sparkSession)
    sorted_df = sorted_df.checkpoint(eager=True)
    tagged = sorted_df.withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + position + 1)
    return out.drop("_mid", "_part", "_offset")

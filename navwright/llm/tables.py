"""Reading corpus tables, keeping intermediate tables on shared storage, and connected components."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.session import work_path

#: Sides of a join are broadcast up to this many rows of ids and counters, a few dozen megabytes.
BROADCAST_ROWS = 500_000


#: Where this package was imported from.
_HERE = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A corpus table. Python workers on this machine then also find the package where this process found it."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", _HERE)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared checkpoint folder, and read from there.

    A later loss of an executor costs a read of the file, not the work before it.
    """
    path = work_path(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a task holds few texts as Python objects at once."""
    for batch in batches:
        for row in range(0, batch.num_rows, rows):
            yield batch.slice(row, rows)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A broadcast hint for a stored table of narrow rows, given only after counting them."""
    return F.broadcast(df) if df.count() <= rows else df


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a fixed split into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for the undirected links ``a``, ``b``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones. Neighbour minima
    are aggregated before the shuffle, so a node with very many links costs no
    task more than its share. Links may repeat; a node without links is absent.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where(
            "a <> b").distinct()
        small_low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(small_low, "a")
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            small_low.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        edges = stored(small, "links")
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node").unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

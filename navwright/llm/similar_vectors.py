"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Rotations of the principal axes are learnt so that the signs of a rotated
vector form a balanced binary code. Pieces of the codes are the keys of many
hash tables, and vectors that meet in a table are compared by their exact
cosine. A pair is counted only in the first table where it meets, so counts of
links add up without listing any pair. Keys get longer with the number of
vectors, so that a table entry does not fill up, and the number of tables follows from
their length and the share of similar pairs that may be missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from navwright.llm.tables import components, read_corpus, stored

LEAST_COSINE = 0.93
#: The rotations are learnt from at most this many vectors; every vector is indexed.
LEARNT_ROWS = 20_000
#: Bits of a table's key: at least so many, and at most what the key's type holds.
KEY_BITS = (12, 31)
#: Chance that no table holds a pair whose cosine is just the least one looked for.
MISSED = 0.001
#: Vectors of one table entry that a task compares at once; larger entries are compared in blocks.
GROUP = 2000


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def key_size(vectors: int) -> int:
    """Bits of a key for the number of different ``vectors`` of the largest label: four times as many keys as vectors."""
    return min(max(math.ceil(math.log2(max(vectors, 1))) + 2, KEY_BITS[0]), KEY_BITS[1])


def table_count(bits: int, least: float) -> int:
    """Tables needed for keys of ``bits`` signs, each of which differs between vectors as often as their angle is wide."""
    together = (1 - math.acos(max(min(least, 1.0), -1.0)) / math.pi) ** bits
    return 1 if together >= 1 - MISSED else math.ceil(math.log(MISSED) / math.log1p(-together))


def learn_rotations(vectors: np.ndarray, columns: int, steps: int = 40) -> np.ndarray:
    """Projections whose signs lose as little as possible of the unit ``vectors``, ``columns`` of them.

    Without any vectors the rotations are random, but always the same.
    """
    size = vectors.shape[1]
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    projected, random, out = (vectors @ axes).astype(np.float32), np.random.default_rng(3), []
    for _ in range(math.ceil(columns / size)):
        turn, _ = np.linalg.qr(random.normal(size=(size, size)))
        for _ in range(steps if len(vectors) else 0):
            signs = np.where(projected @ turn.astype(np.float32) >= 0, np.float32(1), np.float32(-1))
            left, _, right = np.linalg.svd((signs.T @ projected).astype(np.float64))
            turn = (left @ right).T
        out.append(axes @ turn)
    return np.concatenate(out, 1)[:, :columns]


def _codes(vectors: np.ndarray, rotations: np.ndarray, bits: int) -> np.ndarray:
    """The keys of unit vectors, one for each table."""
    signs = (vectors @ rotations >= 0).reshape(len(vectors), -1, bits)
    return (signs @ (1 << np.arange(bits))).astype(np.int32)


def _usable(embeddings: DataFrame, number: str) -> DataFrame:
    """Labelled vectors of finite numbers that are not all zero, each as the bytes of its ``number`` values."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.asarray(v.values, number).tobytes() for v in batch.column(2)]
            yield batch.set_column(2, "vector", pa.array(rows, pa.binary()))

    return embeddings.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists(
        "embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector")).mapInArrow(
        packed, "vec_id long, label string, vector binary")


def _unpacked(rows: pa.Array, number: str) -> np.ndarray:
    """Binary values of one length as the rows of a matrix, without a copy."""
    ends = np.frombuffer(rows.buffers()[1], np.int32)[rows.offset:rows.offset + len(rows) + 1]
    return np.frombuffer(rows.buffers()[2], number, (ends[-1] - ends[0]) // np.dtype(number).itemsize, ends[0]).reshape(len(rows), -1)


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by ``block`` in batches that no block straddles, with the bounds of the blocks in each."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        block = rows.column("block").to_numpy()
        begins = np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1]) if len(block) else [0]
        yield rows.slice(0, begins[-1]), begins
        held = rows.slice(begins[-1])
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows])


def _join(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give all that the pairs ``i``, ``j`` connect the same, smallest ``label``; earlier connections stay."""
    while (label[i] != label[j]).any():
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, label[i], low)
        np.minimum.at(label, label[j], low)
        while (label != label[label]).any():
            label[:] = label[label]


def _compared(rows: pa.RecordBatch, bounds: np.ndarray, number: str, least: float) -> pa.RecordBatch:
    """Links within each block: their number for each vector, and enough of them to connect what they connect."""
    node, copies, chunk, across, table = (
        rows.column(c).to_numpy(zero_copy_only=False) for c in ("node", "copies", "chunk", "across", "table"))
    links, lowest = np.zeros(len(node), np.int64), node.copy()
    for a, b in zip(bounds[:-1], bounds[1:]):
        vectors = _unit(_unpacked(rows.column("vector").slice(a, b - a), number).astype(np.float64))
        label = np.arange(b - a)
        for k in range(0, b - a, 256):
            i, j = np.nonzero(vectors[k:k + 256] @ vectors.T >= least)
            i += k
            apart = chunk[a + i] != chunk[a + j] if across[a] else i != j
            i, j = i[apart], j[apart]
            if len(i):
                codes = _unpacked(rows.column("codes").slice(a, b - a), "<i4")[:, :table[a]]
                new = ~(codes[i] == codes[j]).any(1)
                i, j = i[new], j[new]
                np.add.at(links, a + i, copies[a + j])
                _join(label, i, j)
        lowest[a:b] = node[a:b][label]
    found = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (node, links, lowest)], ["node", "links", "least"])


def vector_links(embeddings: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links between vectors of the same label with a cosine of ``least`` or more.

    Returns for each row of ``embeddings`` (``vec_id``, ``embedding``,
    ``label``) its ``vec_id``, ``n_links``, ``component_id`` (the smallest id
    it is connected with, its own included) and ``kept``. Rows without a label
    or id, and vectors that are null, zero, or hold a null or a non-finite
    number, are linked with nothing; a row without an id is kept.
    """
    kind = embeddings.schema["embedding"].dataType
    number = "<f4" if isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType) else "<f8"
    usable = stored(_usable(embeddings, number), "vectors")
    unit = lambda vectors: _unit(np.stack([np.frombuffer(v, number) for v in vectors]).astype(np.float64))
    most = usable.groupBy("label").agg(F.approx_count_distinct("vector").alias("n")).agg(F.max("n")).first()[0]
    bits = key_size(most or 0)
    columns = bits * table_count(bits, least)
    sample = usable.orderBy(F.xxhash64("vec_id")).limit(LEARNT_ROWS).select("vector").toPandas()["vector"]
    learnt = {n: learn_rotations(unit(part), columns) for n, part in sample.groupby(sample.map(len))}

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rotations = dict(learnt)
        for batch in batches:
            for n, part in batch.groupby(batch["vector"].map(len)):
                vectors = unit(part["vector"])
                if n not in rotations:
                    rotations[n] = learn_rotations(vectors[:0], columns)
                codes = _codes(vectors, rotations[n], bits)
                yield part.assign(codes=[c.tobytes() for c in codes], keys=list(codes))

    same = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(same.select("node", "copies", "label", "vector").mapInPandas(
        coded, "node long, copies long, label string, vector binary, codes binary, keys array<int>"), "coded-vectors")
    entries = nodes.select("node", "label", F.length("vector").alias("size"), F.posexplode("keys").alias("table", "key")).select(
        "node", "table", F.xxhash64("label", "size", "table", "key").alias("entry"))
    sizes = entries.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn(
        "chunks", F.ceil(F.col("n") / GROUP).cast("int")).drop("n")
    chunked = entries.join(sizes, "entry").withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
    blocks = chunked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "node", "table", "chunk", (F.col("chunk") != F.col("other")).alias("own_across"),
        F.xxhash64("entry", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("block")).withColumnRenamed(
        "own_across", "across")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _whole_blocks(batches):
            yield _compared(rows, bounds, number, least)

    found = stored(blocks.join(nodes.drop("keys", "label"), "node").repartition("block").sortWithinPartitions(
        "block", "node").mapInArrow(compared, "node long, links long, least long"), "vector-links")
    joined = components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    per_class = same.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(
        joined, "node", "left").select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                       F.coalesce("component", "node").alias("component"))
    per_row = usable.join(per_class, ["label", "vector"]).groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).join(per_row, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return vector_links(read_corpus(spark, root, "embeddings"))

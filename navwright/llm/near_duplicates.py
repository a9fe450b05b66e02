"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Every hash function keeps both the smallest and the largest value over a
document's shingles, so a signature costs half the hash evaluations. Bands of
signature values bring candidates together; documents of one bucket are then
compared exactly, through an index of the shingles they share, and a bucket
gives back only enough links to connect what belongs together, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.llm.shingling import mix, shingle_hashes, shingle_sets, slices, word_hashes
from navwright.llm.tables import broadcast_if_small, components, read_corpus, small_batches, stored, unused_name

#: A pair at the least similarity of 0.8 shares one of 32 bands of 5 values except once in 300,000.
BANDS = 32
BAND_VALUES = 5
#: Buckets with more different documents than this are compared in parts.
GROUP = 1500

_FACTORS = np.random.default_rng(7).integers(0, 1 << 32, BANDS * BAND_VALUES // 2, dtype=np.uint32) | np.uint32(1)


def _signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Minima, then maxima, of every document's hashes under each function; no document may be empty."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((2, len(_FACTORS), len(offsets)), np.uint32)
    for k, factor in enumerate(_FACTORS):
        values = short * factor
        np.minimum.reduceat(values, offsets, out=out[0, k])
        np.maximum.reduceat(values, offsets, out=out[1, k])
    return out.reshape(2 * len(_FACTORS), -1).T


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, the size of its set of ``width``-word shingles, a 128-bit key of the set, and its band hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, BAND_VALUES + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in small_batches(batches):
            for row, end, data, bounds in slices(batch.column(1)):
                runs, offsets = shingle_hashes(*word_hashes(data, bounds), width)
                sets = [np.unique(runs[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                sizes = np.array([len(s) for s in sets])
                filled = np.flatnonzero(sizes)
                key, bands = np.zeros((2, len(sets)), np.uint64), np.zeros((len(sets), BANDS), np.uint64)
                if len(filled):
                    flat = np.concatenate(sets)
                    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])[filled]
                    key[0, filled] = np.add.reduceat(mix(flat), starts)
                    key[1, filled] = np.add.reduceat(mix(flat ^ np.uint64(0x5851F42D4C957F2D)), starts)
                    values = _signatures(flat, starts).reshape(len(filled), BANDS, BAND_VALUES).astype(np.uint64)
                    bands[filled] = mix((mix(values + np.uint64(1)) * weights).sum(2) + np.arange(BANDS, dtype=np.uint64))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]), pa.int32()),
                    pa.array(bands[filled].reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(sizes, pa.int64()), pa.array(key[0].view(np.int64)),
                     pa.array(key[1].view(np.int64)), lists], ["doc_id", "n_shingles", "key_a", "key_b", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>")


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest position that each set reaches through links of at least ``percent`` similarity."""
    label, sizes = np.arange(len(sets)), np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    member = np.repeat(np.arange(len(sets)), sizes)[np.argsort(ids, kind="stable")]
    ends = np.cumsum(np.bincount(ids))
    begins = ends - np.bincount(ids)
    at = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(len(sets) - 1):
        own = ids[at[i]:at[i + 1]]
        lengths = ends[own] - begins[own]
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        common = np.bincount(member[steps + np.repeat(begins[own], lengths)], minlength=len(sets))
        near = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes - common))
        joined = np.unique(label[near])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    return label


def _confirmed(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the near-duplicates in every group (``part``, ``node``)."""

    def links(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("node").sort_values("node", ignore_index=True)
        label = linked_groups([np.frombuffer(s, np.uint64) for s in part["shingles"]], percent)
        node = part["node"].to_numpy()
        rest = label != np.arange(len(label))
        return pd.DataFrame({"a": node[rest], "b": node[label[rest]]})

    return groups.join(sets, "node").groupBy("part").applyInPandas(links, "a long, b long")


def _parts_between(large: DataFrame, found: DataFrame) -> DataFrame:
    """Groups that bring together those members of large buckets that no link connects so far.

    Members of one component form parts of their own where there are many of
    them, and parts of the same component are not compared again.
    """
    labelled = large.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = labelled.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    chunked = labelled.join(sizes, ["bucket", "component"]).withColumn(
        "whole", F.when(F.col("size") > GROUP, F.col("component"))).withColumn(
        "chunk", F.when(F.col("whole").isNotNull(), F.xxhash64("component", F.pmod(
            F.xxhash64("node"), F.ceil(F.col("size") / GROUP)))).otherwise(
            F.pmod(F.xxhash64("component"), F.ceil(F.col("n") / GROUP)))).select("bucket", "node", "whole", "chunk")
    chunked = stored(chunked, "bucket-parts")
    one = chunked.select("bucket", "chunk", "whole").distinct()
    pairs = one.alias("l").join(one.alias("r"), "bucket").where(
        "l.chunk <= r.chunk and not (l.whole <=> r.whole and l.whole is not null)").select(
        "bucket", F.xxhash64("bucket", "l.chunk", "r.chunk").alias("part"),
        F.explode(F.array_distinct(F.array("l.chunk", "r.chunk"))).alias("chunk"))
    return chunked.join(pairs, ["bucket", "chunk"]).select("part", "node")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or in a chain.

    Returns for each row of ``docs`` (``doc_id``, ``text``) its ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id it is connected with, its
    own included) and ``kept`` (whether that is its own). Documents without
    words are linked with nothing; so are rows without an id, which are kept
    and have no component. Rows that repeat an id and text stay apart as rows
    of one document.
    """
    spark = docs.sparkSession
    drawn = stored(sketches(docs, width), "sketches")
    same = drawn.where("n_shingles > 0").groupBy("key_a", "key_b").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    entries = same.where("node is not null").select("node", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("node").alias("least"), F.expr("bit_xor(xxhash64(node))").alias("members"))
    buckets = stored(buckets.where("n > 1").groupBy("n", "least", "members").agg(
        F.min("bucket").alias("bucket")).drop("members"), "buckets")
    members = stored(entries.join(broadcast_if_small(buckets), "bucket"), "bucket-members")
    nodes = broadcast_if_small(stored(members.select("node").distinct(), "bucket-nodes"))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])

    sets = stored(docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(nodes, "node", "left_semi")
                  .mapInArrow(whole_sets, "node long, shingles binary"), "bucket-sets")
    parts = F.ceil(F.col("n") / GROUP)
    first = members.select(F.xxhash64("bucket", F.pmod(F.xxhash64("node"), parts)).alias("part"), "node").unionByName(
        members.where((F.col("n") > GROUP) & (F.col("node") == F.col("least"))).select(
            F.explode(F.transform(F.sequence(F.lit(0), parts - 1), lambda k: F.xxhash64("bucket", k))).alias("part"), "node"))
    links = stored(_confirmed(first, sets, percent), "links")
    found = stored(components(links), "components")
    large = members.where(F.col("n") > GROUP)
    if not large.isEmpty():
        more = _confirmed(_parts_between(large, found), sets, percent)
        found = stored(components(links.unionByName(more)), "components")
    classes = same.select("key_a", "key_b", "node").join(found, "node", "left").select(
        "key_a", "key_b", F.coalesce("component", "node").alias("component"))
    return drawn.join(classes, ["key_a", "key_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Of rows that repeat an id, one row with each different text stays. Rows without an id stay.
    """
    groups = near_duplicates(docs, width, percent).groupBy("doc_id").agg(
        F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("doc_id is not null and (not kept or n > 1)")
    marked_id = unused_name(docs, "marked_id")
    marked = stored(groups.select(F.col("doc_id").alias(marked_id), "kept"), "repeated-documents")
    same = docs["doc_id"].cast("long") == F.col(marked_id)
    rest, again = docs.join(broadcast_if_small(marked), same, "left_anti"), marked.where("kept")
    if again.isEmpty():
        return rest
    return rest.unionByName(docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all documents, on four-word shingles."""
    return near_duplicates(read_corpus(spark, root, "documents"), width=4)

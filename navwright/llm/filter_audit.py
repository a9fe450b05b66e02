"""How quality filters interact: what each one removes, repeats or spoils, in every order of applying them.

A document is removed by the first filter of an order that it fails. With
``mask[d, f]`` 0 where document d fails filter f and infinite elsewhere, and
``position[f, o]`` the step of filter f in order o, the step that removes d is
the min-plus product ``min over f of mask[d, f] + position[f, o]``. Documents
that fail the same filters share a row of the mask matrix, so the corpus is
first counted per part and set of failed filters, and all orders are then
answered from these counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.llm.tables import read_corpus, stored

#: The filters of :func:`failures`: few words, few distinct words, many capitals, markup signs, repeated text.
FILTERS = "ABCDE"
_SPACES = r"[\x20\x09-\x0D]+"
_COUNTS = ("kept", "removed", "redundant", "unique_fails")


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source, empty for null) and a boolean per filter, true where the document fails.

    A: fewer than 50 words. B: distinct words below 65 % of the words. C: more
    than 5 % of the characters are A-Z. D: a character of ``#$%&*|``. E: a row
    with a smaller ``doc_id`` has the same text. A null text counts as empty.
    Repeated rows of the smallest id all pass E; a row without an id comes after all others.
    Other columns of ``docs`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    coded = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text")).select(
        "doc_id", "part", F.sha2("text", 256).alias("digest"), F.length("text").alias("characters"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("capitals"), F.col("text").rlike("[#$%&*|]").alias("D"),
        F.array_remove(F.split("text", _SPACES), "").alias("words"),
    ).select("doc_id", "part", "digest", "characters", "capitals", "D", F.size("words").alias("words"),
             F.size(F.array_distinct("words")).alias("distinct_words")), "filter-failures")
    first = coded.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    return coded.join(
        first, coded["doc_id"].eqNullSafe(first["first_id"]) & (coded["digest"] == first["first_digest"]), "left",
    ).select("doc_id", "part", (F.col("words") < 50).alias("A"), F.expr("100L * distinct_words < 65L * words").alias("B"),
             F.expr("100L * capitals > 5L * characters").alias("C"), "D", F.col("first_digest").isNull().alias("E"))


def removal_steps(failed: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Min-plus product: the step removing each row of ``failed`` (sets x filters) in each order of ``position``.

    ``position`` (filters x orders) counts from 1; a row that fails nothing gets one step more than there are filters.
    """
    never = len(position) + 1
    mask = np.where(failed, 0, never)
    steps = np.full((len(failed), position.shape[1]), never)
    for f, places in enumerate(position):
        np.minimum(steps, mask[:, f, None] + places, out=steps)
    return steps


def interactions(failed: DataFrame, filters: Sequence[str], weights: Sequence[str] = ()) -> DataFrame:
    """One row per ``part``, order of ``filters`` and step, from a boolean column per filter.

    ``kept`` counts rows left after the step, ``removed`` those that it
    removes, ``redundant`` those failing its filter but removed before it,
    ``unique_fails`` those failing its filter only. ``<weight>_lost`` sums the
    column ``weight`` over removed rows. ``shapley`` is what the filter removes, summed over
    all orders. Null flags count as passed, null weights as 0; no rows give no rows.
    """
    bits = [F.when(F.col(f), F.lit(1 << k)).otherwise(F.lit(0)) for k, f in enumerate(filters)]
    sets = failed.groupBy("part", sum(bits[1:], bits[0]).alias("failed")).agg(F.array(
        F.count(F.lit(1)), *[F.coalesce(F.sum(F.col(w).cast("long")), F.lit(0)) for w in weights]).alias("sums"))
    orders = list(permutations(range(len(filters))))
    names = ["".join(filters[f] for f in order) for order in orders]

    def steps_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, count = len(filters), 1 << len(filters)
        fails = (np.arange(count)[:, None] >> np.arange(n)) & 1 == 1
        order = np.array(orders)
        removed_at = removal_steps(fails, np.argsort(order, axis=1).T + 1)[:, :, None]
        step = np.arange(1, n + 1)
        here = removed_at == step
        fails_here = fails[:, order]
        alone = fails_here & (fails.sum(axis=1) == 1)[:, None, None]
        scatter = [m.reshape(count, -1).astype(np.int64) for m in (removed_at > step, here, fails_here & (removed_at < step), alone)]
        for batch in batches:
            for part, rows in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums = np.zeros((1 + len(weights), count), np.int64)
                for row in rows:
                    sums[:, row["failed"]] = row["sums"]
                columns = [sums[0] @ m for m in scatter] + [s @ scatter[1] for s in sums[1:]]
                total = np.bincount(order.ravel(), columns[1], n).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * order.size, pa.string()), pa.array(np.repeat(names, n)),
                     pa.array(np.tile(step, len(order)), pa.int32()), *map(pa.array, columns), pa.array(total[order.ravel()])],
                    schema=pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
                                      *[(c, pa.int64()) for c in (*_COUNTS, *lost, "shapley")]]))

    lost = [f"{w}_lost" for w in weights]
    return sets.groupBy("part").agg(F.collect_list(F.struct("failed", "sums")).alias("sets")).mapInArrow(
        steps_of, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in (*_COUNTS, *lost, "shapley")))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The five filters over all documents per source, with the good and the toxic documents that each step loses."""
    labels = read_corpus(spark, root, "labels").groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failed = failures(read_corpus(spark, root, "documents"))
    return interactions(failed.join(labels, failed["doc_id"] == labels["labelled_id"], "left"), FILTERS, ["good", "toxic"])

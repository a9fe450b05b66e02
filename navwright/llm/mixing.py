"""Mixing sources to target weights with soft membership.

A document counts towards every source that it reads like. A table of word
frequencies by source, learnt from documents with a known source, gives each
document its posterior membership. Of all nonnegative rates for the documents
with which the tokens expected from every source match the targets, those
nearest to 1 are taken; Newton steps find them in a few passes. All of it is
DataFrame expressions; only sums by source and pair of sources pass through
the driver.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.llm.tables import read_corpus, stored, unused_name

#: The word table is learnt from about this many documents.
LEARNT_ROWS = 20_000
WORD_BUCKETS = 1024
#: Membership that a recorded source keeps; the text decides the rest.
TRUST = 0.9
#: A text counts as so many independent words of evidence at most.
EVIDENCE = 20
#: Sources meet their targets to within this share of them.
TOLERANCE = 1e-3
#: Weight of staying near a rate of 1 against meeting the targets; it decides only where not all can be met.
NEARNESS = 1e-6
#: Default targets are the sources' token shares raised to this power, which lifts small sources.
TEMPER = 0.7


def _words(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).where("word <> ''").select(
        *columns, F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS)).cast("int").alias("bucket"))


def word_table(docs: DataFrame) -> tuple[list[str], DataFrame]:
    """The sources, and for every word bucket its log-frequency in each of them relative to the whole."""
    share, named = 1_000_003, docs.where("source is not null and text is not null")
    sample = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) < math.ceil(
        share * min(1.0, LEARNT_ROWS / max(named.count(), 1))))
    counts = {(r["source"], r["bucket"]): r["n"] for r in _words(sample, "source").groupBy("source", "bucket").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    sources = sorted(r["source"] for r in named.select("source").distinct().collect())
    of_source, of_bucket = dict.fromkeys(sources, 0), dict.fromkeys(range(WORD_BUCKETS), 0)
    for (source, bucket), n in counts.items():
        of_source[source] += n
        of_bucket[bucket] += n
    every = sum(of_source.values()) + WORD_BUCKETS
    rows = [(b, [math.log((counts.get((s, b), 0) + 20 * (of_bucket[b] + 1) / every) / (of_source[s] + 20))
                 - math.log((of_bucket[b] + 1) / every) for s in sources]) for b in range(WORD_BUCKETS)]
    return sources, docs.sparkSession.createDataFrame(rows, "bucket int, evidence array<double>")


def memberships(docs: DataFrame, sources: list[str], table: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``tokens`` (words) and ``member``, the posterior membership in every source."""
    n = len(sources)
    keyed = docs.select("doc_id", "source", "text").withColumn("row", F.xxhash64("doc_id", "source", "text"))
    summed = _words(keyed, "row").join(F.broadcast(table), "bucket").groupBy("row").agg(
        F.count(F.lit(1)).alias("words"), *[F.sum(F.col("evidence")[k]).alias(f"e{k}") for k in range(n)])
    copies = keyed.groupBy("row").agg(F.count(F.lit(1)).alias("copies"), F.first("doc_id").alias("doc_id"),
                                      F.first("source").alias("source"))
    odds = F.array(*[F.coalesce(F.exp(F.expr(f"e{k} / words * least(words, {EVIDENCE})")), F.lit(1.0)) for k in range(n)])
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    own = F.array(*[(F.col("source") == s).cast("double") for s in sources])
    return copies.join(summed, "row", "left").withColumn("odds", odds).withColumn("total", total).select(
        "doc_id", "source", (F.coalesce("words", F.lit(0)) / F.col("copies")).cast("long").alias("tokens"),
        F.when(F.col("source").isNull(), F.transform("odds", lambda x: x / F.col("total"))).otherwise(F.zip_with(
            "odds", own, lambda x, o: (1 - TRUST) * x / F.col("total") + TRUST * o)).alias("member"), "copies")


def mixing_rates(docs: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """How often each document should be read for its sources to reach their target weights.

    ``targets`` gives a weight for each source, by default its tempered share
    of tokens; a source without a weight gets none, and one without documents
    is left out. The corpus keeps its size in tokens. Targets that no rates
    can meet together are approached as nearly as possible, with a warning in
    the log. Returns for every
    distinct row of ``docs`` (``doc_id``, ``source``, ``text``) its
    ``doc_id``, ``source``, ``tokens``, ``expected_source`` (where its
    membership is largest), ``rate``, and ``copies``, the rate rounded up or
    down by a hash of the id so that the totals hold. A null source is judged
    by the text alone; a text without words has the membership of any text.
    Without any source, every rate is 1.
    """
    sources, table = word_table(docs)
    if not sources:
        rate, found = "1D", docs.distinct().select(
            "doc_id", "source", F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")).cast("long").alias("tokens"),
            F.lit(None).cast("array<double>").alias("member"))
    else:
        found = stored(memberships(docs, sources, table), "memberships")
        rate = _fitted_rate(found, sources, targets)
    u = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    names = F.array(*map(F.lit, sources)) if sources else F.array(F.lit(None).cast("string"))
    return found.withColumn("rate", F.expr(rate)).select(
        "doc_id", "source", "tokens",
        F.get(names, (F.array_position("member", F.array_max("member")) - 1).cast("int")).alias("expected_source"),
        "rate", F.floor(F.col("rate") + u).cast("int").alias("copies"))


def _fitted_rate(found: DataFrame, sources: list[str], targets: dict[str, float] | None) -> str:
    """The fitted rate as an expression of ``member``.

    The rates nearest to 1 that meet the targets have the form max(0, 1 +
    member . lift) with one lift for each source. The lifts minimise a convex
    function whose slope is the sources' distance from their targets, plus
    ``NEARNESS`` times their own square, which keeps them finite where targets
    are out of reach. Each pass sums the function, its slope and its curvature.
    """
    n = len(sources)

    def expression(lift: np.ndarray) -> str:
        return f"greatest(0D, 1D + {' + '.join(f'member[{k}] * ({float(x)!r}D)' for k, x in enumerate(lift))})"

    def sums(lift: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Half the sum of squared rates, the tokens of every source and the products of memberships where rates are positive."""
        rated = found.where("tokens > 0").select("member", F.expr("tokens * copies").alias("t"), F.expr(expression(lift)).alias("rate"))
        rows = rated.where("rate > 0").select("member", "t", "rate", F.posexplode("member").alias("k", "own")).groupBy("k").agg(
            F.sum(F.expr("t * rate * rate * own")).alias("squares"), F.sum(F.expr("t * rate * own")).alias("tokens"),
            *[F.sum(F.expr(f"t * own * member[{j}]")).alias(f"p{j}") for j in range(n)]).collect()
        total, products = np.zeros(n), np.zeros((n, n))
        for r in rows:
            total[r["k"]], products[r["k"]] = r["tokens"], [r[f"p{j}"] for j in range(n)]
        return sum(r["squares"] for r in rows) / 2, total, products

    lift = np.zeros(n)
    squares, total, products = sums(lift)
    start = total
    weights = np.array([x ** TEMPER if targets is None else max(0.0, targets.get(s, 0.0)) if x else 0.0
                        for s, x in zip(sources, start)])
    if not weights.sum():
        return "1D"
    wanted = start.sum() * weights / weights.sum()
    near, scale = NEARNESS * start, np.where(wanted > 0, wanted, np.maximum(start, 1.0))
    while True:
        value = squares - wanted @ lift + near @ lift ** 2 / 2
        slope = total - wanted + near * lift
        if (abs(slope) < TOLERANCE / 10 * scale).all():
            break
        root = np.sqrt(np.where(start > 0, start, 1.0))
        curve = products / np.outer(root, root) + np.diag(np.where(start > 0, NEARNESS, 1.0))
        step, size = -np.linalg.solve(curve, slope / root) / root, 1.0
        while True:
            squares, total, products = sums(lift + size * step)
            moved = lift + size * step
            gain = value - (squares - wanted @ moved + near @ moved ** 2 / 2)
            if gain >= -1e-4 * size * (slope @ step) or size * abs(step).max() <= 1e-9 * (1 + abs(lift).max()):
                break
            size /= 2
        lift = moved
        if gain <= 1e-13 * abs(value):
            break
    missed = [s for s, a, b, c in zip(sources, total, wanted, scale) if abs(a - b) > TOLERANCE * c]
    if missed:
        logging.getLogger(__name__).warning("targets out of reach for %d sources, among them %s", len(missed), missed[:5])
    return expression(lift)


def mixed(docs: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with every row repeated or left out as its rate says; all columns stay."""
    rated_id, copies = unused_name(docs, "rated_id"), unused_name(docs, "rated_copies")
    rates = mixing_rates(docs, targets).groupBy(F.col("doc_id").alias(rated_id)).agg(F.max("copies").alias(copies))
    return docs.join(rates, docs["doc_id"].eqNullSafe(F.col(rated_id))).withColumn(
        copies, F.explode(F.array_repeat(F.lit(0), F.col(copies)))).select(*docs.columns)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Rates that bring the sources of all documents to their tempered shares."""
    return mixing_rates(read_corpus(spark, root, "documents"))

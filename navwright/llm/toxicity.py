"""Toxicity scores from weak supervision.

Words and word stems that stand out in labelled toxic documents become
voters. None is trusted: a generative label model, fitted by expectation
maximisation, estimates how often each voter speaks up in toxic and in clean
documents, how voters depend on each other, and how reliable the given labels
are. A linear classifier is then trained on the label model's posteriors and
scores every document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.llm.tables import id_remainder, read_corpus, small_batches

#: The label model and the classifier are fitted on at most this many labelled documents of each class.
LABELLED_ROWS = 6000
VOTERS = 300
FEATURES = 4000
THRESHOLD = 0.3
HELD_OUT = 2

#: General insults, the only voters where no usable labels exist.
INSULTS = ("asshole", "bastard", "bitch", "clown", "disgusting", "fool", "idiot", "imbecile", "jerk", "loser", "moron",
           "pathetic", "scum", "stupid", "trash", "worthless")

_WORD = re.compile(r"[^\W\d_]{3,}")


@dataclass(frozen=True)
class Classifier:
    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability of toxicity between 0 and 1; a null or empty text gets that of a text without any feature."""
        logit = self.intercept + sum(map(self.weights.__getitem__, features(text, self.weights.keys())))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def features(text: str | None, known=None) -> set[str]:
    """The distinct words of a text and the stems of longer ones, restricted to the ``known`` ones if given."""
    words = set(_WORD.findall((text or "").lower()))
    stems = {w[:4] + "*" for w in words if len(w) > 4} | {w[:6] + "*" for w in words if len(w) > 6}
    return words | stems if known is None else (words & known) | (stems & known)


def label_model(votes: np.ndarray, given: np.ndarray, share: float, steps: int = 10) -> np.ndarray:
    """Posterior probability of toxicity for each row of 0/1 ``votes``; ``given`` labels are one more voter.

    Each voter speaks up at its own rate in either class. Voters that do so
    together within a class are correlated and share their weight, so that a
    word, its stem and its usual companions count little more than one voter.
    """
    posterior = np.where(given, 0.95, 0.05)
    for _ in range(steps):
        toxic, clean = posterior.sum(), (1 - posterior).sum()
        rates = np.array([((1 - posterior) @ votes + 0.1) / (clean + 1), (posterior @ votes + 0.1) / (toxic + 1)])
        centred = votes - posterior[:, None] * rates[1] - (1 - posterior)[:, None] * rates[0]
        centred /= np.sqrt((centred ** 2).sum(0)) + 1e-9
        own = 1 / np.maximum(((centred.T @ centred) ** 2).sum(0), 1)
        spoken, silent = own * np.log(rates[1] / rates[0]), own * np.log((1 - rates[1]) / (1 - rates[0]))
        right = np.clip([((1 - posterior) @ ~given) / clean, (posterior @ given) / toxic], 0.6, 0.99)
        label = np.where(given, np.log(right[1] / (1 - right[0])), np.log((1 - right[1]) / right[0]))
        logit = votes @ (spoken - silent) + silent.sum() + label + np.log(share / (1 - share))
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def _linear_classifier(rows: list[list[int]], target: np.ndarray, n: int) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of feature numbers, by gradient steps scaled to each feature."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([k for r in rows for k in r], np.int64)
    scale = np.bincount(column, minlength=n) / 4 + 0.5
    weights, intercept = np.zeros(n), float(np.log(max(target.sum(), 1e-6) / max((1 - target).sum(), 1e-6)))
    for _ in range(1000):
        logit = intercept + np.bincount(row, weights[column], len(rows))
        wrong = target - 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        weights += 0.3 * (np.bincount(column, wrong[row], n) - 0.02 * weights) / scale
        intercept += wrong.mean()
    return weights, intercept


def _mined(sample: DataFrame, totals: dict[int, int]) -> list[str]:
    """The features that stand out in toxic documents of the ``sample``, strongest first."""

    def counts(toxic: int, known: set[str] | None) -> dict[str, int]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = Counter()
            for batch in small_batches(batches):
                for text in batch.column(0):
                    seen.update(features(text.as_py(), known))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                             ["feature", "n"])

        rows = sample.where(F.col("toxic") == toxic).select("text").mapInArrow(count, "feature string, n long")
        found = rows.groupBy("feature").agg(F.sum("n").alias("n")).where(F.col("n") >= (3 if toxic else 1)).toPandas()
        return dict(zip(found["feature"], found["n"].tolist()))

    bad = counts(1, None)
    good = counts(0, set(bad))
    strength = {f: math.sqrt(n) * math.log((n + 0.5) / (totals[1] + 1) * (totals[0] + 1) / (good.get(f, 0) + 0.5))
                for f, n in bad.items()}
    return sorted((f for f, x in strength.items() if x > 4), key=lambda f: (-strength[f], f))[:FEATURES]


def learn(docs: DataFrame, labels: DataFrame, usable: Column) -> Classifier:
    """Fit on documents with a 0/1 ``toxic`` label for which ``usable`` holds.

    The fit uses at most ``LABELLED_ROWS`` documents of each class, taken in
    the order of a hash of their ids; what is learnt is bounded, what is
    scored is not. Scores refer to the classes' shares among all usable
    labels, however many of each are taken. Without documents of both classes,
    general insults decide.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1)).groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max("toxic").alias("toxic"))
    labelled = {int(r["toxic"]): r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    taken = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("labelled_id")).limit(LABELLED_ROWS) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(
        F.broadcast(taken[0].unionByName(taken[1])), F.col("doc_id") == F.col("labelled_id")).select(
        "text", F.col("toxic").cast("int").alias("toxic")).repartition(64).persist()

    totals = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(totals) < 2:
        sample.unpersist()
        return Classifier(dict.fromkeys(INSULTS, 4.0), -4.0)
    names = {f: k for k, f in enumerate(_mined(sample, totals))}

    def fired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([sorted(names[f] for f in features(t, names.keys()))
                                            for t in batch.column(0).to_pylist()], pa.list_(pa.int32()))], ["toxic", "found"])

    rows = sample.mapInArrow(fired, "toxic int, found array<int>").collect()
    sample.unpersist()
    given, found = np.array([r["toxic"] == 1 for r in rows]), [r["found"] for r in rows]
    votes = np.zeros((len(rows), min(VOTERS, max(len(names), 1))))
    for k, r in enumerate(found):
        votes[k, [f for f in r if f < votes.shape[1]]] = 1
    posterior = label_model(votes, given, float(given.mean()))
    weights, intercept = _linear_classifier(found, posterior, max(len(names), 1))
    stands_for = np.where(given, *[max(1.0, labelled[k] / LABELLED_ROWS) for k in (1, 0)])
    return Classifier({f: float(weights[k]) for f, k in names.items()},
                      intercept + _log_odds(posterior, stands_for) - _log_odds(posterior, np.ones(len(rows))))


def _log_odds(posterior: np.ndarray, weight: np.ndarray) -> float:
    """Log-odds of toxicity among documents that each stand for ``weight`` documents."""
    return float(np.log(max(posterior @ weight, 1e-6) / max((1 - posterior) @ weight, 1e-6)))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, from its whole text alone."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([classifier.score(t.as_py()) for t in batch.column(1)], pa.float64())],
                ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scores, "doc_id long, score double")


def without_toxic(docs: DataFrame, classifier: Classifier, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``, with all their columns."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([classifier.score(t.as_py()) < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents, learning from three of four labelled folds."""
    docs, held_out = read_corpus(spark, root, "documents"), id_remainder(F.col("doc_id"), 4) == HELD_OUT
    classifier = learn(docs, read_corpus(spark, root, "labels"), ~held_out)
    return score(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

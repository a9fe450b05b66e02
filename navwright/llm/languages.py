"""The languages of a document and their shares, by mixture inference.

Every word has a likelihood in each language from its byte n-grams. Expectation
maximisation finds the shares of languages that explain a document's words
best, and a penalty on each further language decides which ones it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.llm.shingling import SEPARATORS, slices
from navwright.llm.tables import id_remainder, read_corpus, small_batches

#: The n-gram tables are fitted on at most this many documents of each language.
LEARNT_ROWS = 1500
BUCKETS = 1 << 16
UNKNOWN = "und"
#: Loss of log-likelihood, per logarithm of the number of words, that each further language must make good.
PENALTY = 3.0
HELD_OUT = 1


@dataclass(frozen=True)
class Languages:
    names: list[str]
    log_likelihood: np.ndarray


def _grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A bucket for the three bytes from each place on; a text ends in blanks."""
    ends = bounds[1:][np.diff(bounds) > 0]
    second, third = np.append(data[1:], 32).astype(np.uint32), np.append(data[2:], (32, 32))[:len(data)].astype(np.uint32)
    second[ends - 1] = third[ends - 1] = 32
    third[np.maximum(ends - 2, 0)] = 32
    mixed = (data.astype(np.uint32) << np.uint32(16) | second << np.uint32(8) | third) * np.uint32(2654435769)
    return mixed >> np.uint32(16)


def learn(docs: DataFrame, usable: Column) -> Languages:
    """N-gram tables of the languages named in ``lang`` by documents for which ``usable`` holds.

    At most ``LEARNT_ROWS`` documents of a language are read for its table,
    in the order of a hash of their ids.
    """
    named = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = named.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = 1_000_003
    sample = named.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(share)) * F.col("n") < LEARNT_ROWS * share).select("lang", "text").repartition(8, "lang")

    def count(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BUCKETS, np.int64)
        for _, _, data, bounds in slices(pc.utf8_lower(pa.array(part["text"], pa.large_string()))):
            total += np.bincount(_grams(data, bounds), minlength=BUCKETS) if len(data) else 0
        return pd.DataFrame({"lang": [part["lang"].iloc[0]], "counts": [total.tobytes()]})

    rows = sorted(sample.groupBy("lang").applyInPandas(count, "lang string, counts binary").collect())
    counts = np.array([np.frombuffer(r["counts"], np.int64) for r in rows]).reshape(len(rows), BUCKETS) + 0.1
    return Languages([r["lang"] for r in rows], np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def _shares(likelihood: np.ndarray, first: np.ndarray, share: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation of each document's ``share`` of languages; also its final log-likelihood."""
    words = np.diff(np.append(first, len(likelihood)))
    for step in range(steps + 1):
        joint = likelihood * np.repeat(share, words, axis=0)
        total = joint.sum(1)
        if step == steps:
            return share, np.add.reduceat(np.log(total), first)
        share = np.add.reduceat(joint / total[:, None], first) / words[:, None]
    raise AssertionError


def mixtures(data: np.ndarray, bounds: np.ndarray, languages: Languages) -> np.ndarray:
    """The share of each language in each text; all zero for a text without words.

    A text's set of languages grows by its next likeliest one for as long as that makes good its penalty.
    """
    out = np.zeros((len(bounds) - 1, len(languages.names)))
    if not len(data):
        return out
    begins = ~SEPARATORS[data]
    begins[1:] &= SEPARATORS[data[:-1]]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    begins[inner] = ~SEPARATORS[data[inner]]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, bounds)
    filled = np.flatnonzero(np.diff(first))
    if not len(filled):
        return out
    grams = _grams(data, bounds)
    logs = np.stack([np.add.reduceat(table[grams], starts) for table in languages.log_likelihood], 1)
    likelihood = np.exp(np.maximum(logs - logs.max(1, keepdims=True), -30)).astype(np.float64)
    first, n = first[:-1][filled], np.diff(first)[filled]
    share, _ = _shares(likelihood, first, np.full((len(filled), len(languages.names)), 1 / len(languages.names)), 6)
    order, best = np.argsort(-share, axis=1, kind="stable"), np.full(len(filled), -np.inf)
    gaining = np.ones(len(filled), bool)
    for size in range(1, len(languages.names) + 1):
        within = np.full_like(share, 1e-12)
        np.put_along_axis(within, order[:, :size], np.maximum(np.take_along_axis(share, order[:, :size], 1), 1e-3), 1)
        fitted, log = _shares(likelihood, first, within / within.sum(1, keepdims=True), 2 if size > 1 else 0)
        log = log - PENALTY * size * np.log(n + 1)
        gaining &= log > best
        if not gaining.any():
            break
        out[filled[gaining]], best[gaining] = fitted[gaining], log[gaining]
    return np.where(out < 1e-6, 0, out)


def predict(docs: DataFrame, languages: Languages) -> DataFrame:
    """``doc_id``, ``lang_pred`` (the language with the largest share), ``score`` (that share) and all ``languages``.

    A null text and a text without any letter are ``und`` with a score of 0,
    and so is everything if no language was learnt.
    """

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(1)
            for row, end, data, bounds in slices(pc.utf8_lower(texts)):
                names, scores, found = [], [], []
                shares = mixtures(data, bounds, languages) if languages.names else np.zeros((end - row, 1))
                for text, share in zip(texts.slice(row, end - row), shares):
                    k = int(share.argmax())
                    known = share[k] > 0 and any(map(str.isalpha, text.as_py() or ""))
                    names.append(languages.names[k] if known else UNKNOWN)
                    scores.append(min(1.0, float(share[k])) if known else 0.0)
                    found.append(",".join(f"{languages.names[j]}:{share[j]:.3f}" for j in np.argsort(-share, kind="stable")
                                          if share[j] > 0) if known else "")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(names), pa.array(scores, pa.float64()), pa.array(found)],
                    ["doc_id", "lang_pred", "score", "languages"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        guess, "doc_id long, lang_pred string, score double, languages string")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the languages of all documents, learning from two of three folds."""
    docs, held_out = read_corpus(spark, root, "documents"), id_remainder(F.col("doc_id"), 3) == HELD_OUT
    return predict(docs, learn(docs, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")

"""URL filter: host and path rules first, and a character language-model ratio for the URLs that no rule fits.

Two Markov models over the characters of host and path are counted from the
URLs that the rules accept and from those they reject. Each predicts a
character from the longest earlier context seen often enough, up to three
characters, mixed with the shorter ones. A URL's score is the mean
difference of its two log-likelihoods per character, and the score from which
a URL is accepted is calibrated on ruled URLs that were kept out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.llm.shingling import slices
from navwright.llm.tables import read_corpus

#: Rules ``host/path`` and their verdicts.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Characters told apart besides the text's ends; digits count as one, and so do all others.
LETTERS = "abcdefghijklmnopqrstuvwxyz./-_%~=+:@"
SYMBOLS = len(LETTERS) + 3
#: A context of three characters and the one after it. The model is a table of SYMBOLS ** GRAM (2.3 million) ratios.
GRAM = 4
#: One labelled URL in this many calibrates; the others are counted.
FOLDS = 4
#: Scores are counted in steps of this size for the calibration.
SCORE_STEP = 0.01

_SYMBOL_OF = np.full(256, SYMBOLS - 1, np.int64)
_SYMBOL_OF[[ord(c) for c in LETTERS]] = np.arange(1, len(LETTERS) + 1)
_SYMBOL_OF[ord("A"):ord("Z") + 1] = _SYMBOL_OF[ord("a"):ord("z") + 1]
_SYMBOL_OF[ord("0"):ord("9") + 1] = SYMBOLS - 2


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: up to ``/``, ``?``, ``#`` or the end with A-Z lower-cased, then up to ``?`` or ``#``.

    Both are empty for a null or a text without ``://``.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def with_rules(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, the longest ``rule`` that fits and its ``ruling``; null where none fits.

    A rule fits its host and all subdomains, if the path starts with the
    rule's. Meant for tens of rules, which become one expression. Other columns of ``pages`` are ignored.
    """
    host, path = host_and_path(F.col("url"))
    out = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule = ruling = F.lit(None).cast("string")
    for text, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = text.partition("/")
        fits = ((F.col("host") == name) | F.endswith("host", F.lit("." + name))) & F.startswith("path", F.lit(slash + start))
        rule, ruling = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(verdict)).otherwise(ruling)
    return out.select("*", rule.alias("rule"), ruling.alias("ruling"))


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of all character runs of length GRAM, ends included, and where each text's begin; never none for a text."""
    for row, end, data, bounds in slices(texts):
        count = end - row
        lengths, at = np.diff(bounds), np.arange(count)
        padded = np.zeros(len(data) + GRAM * count + GRAM, np.int64)
        padded[np.arange(len(data)) + np.repeat(GRAM * at + GRAM - 1, lengths)] = _SYMBOL_OF[data]
        codes = np.zeros(len(data) + GRAM * count, np.int64)
        for k in range(GRAM):
            codes = codes * SYMBOLS + padded[k:k + len(codes)]
        first = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
        yield codes[np.arange(len(data) + count) + np.repeat((GRAM - 1) * at, lengths + 1)], first


def log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each character after each context, from counts with one axis per character of a run.

    A context counts as much as it was seen, and the next shorter one as much
    as different characters followed it; an unseen context leaves all to the shorter one.
    """
    likely = np.full(SYMBOLS, 1 / SYMBOLS)
    for width in range(1, GRAM + 1):
        seen = counts.sum(axis=tuple(range(GRAM - width))) if width < GRAM else counts
        kinds = (seen > 0).sum(axis=-1, keepdims=True)
        total = seen.sum(axis=-1, keepdims=True) + kinds
        likely = np.where(total > 0, (seen + kinds * likely) / np.maximum(total, 1), likely)
    return np.log(likely)


@dataclass(frozen=True)
class UrlModel:
    """Differences of log-likelihoods by character run, accepted less rejected, and the least accepted score."""

    ratios: np.ndarray
    least: float = 0.0


def with_scores(ruled: DataFrame, model: UrlModel) -> DataFrame:
    """``ruled`` with ``score`` (double), the mean of the model's ratios over host and path and their end."""
    schema = ruled.withColumn("score", F.lit(0.0)).schema
    at, ratios = [ruled.columns.index(c) for c in ("host", "path")], model.ratios

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.add.reduceat(ratios[codes], first) / np.diff(np.append(first, len(codes)))
                      for codes, first in _grams(_joined(*(batch.column(k) for k in at)))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())], schema.names)

    return ruled.mapInArrow(score, schema)


def _joined(host: pa.Array, path: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(host.cast(pa.large_string()), path.cast(pa.large_string()), pa.scalar("", pa.large_string()))


def learn(ruled: DataFrame) -> UrlModel:
    """Both models and the threshold from all rows of :func:`with_rules` that have a ruling.

    The threshold is the score that wrongs the smallest shares of accepted and
    of rejected URLs, the one nearest 0 of equals. Without URLs of both kinds
    every ratio is 0, so that every URL is accepted.
    """
    fold = F.crc32(F.col("url").cast("binary")) % FOLDS
    known = ruled.where("ruling IS NOT NULL").select(
        "host", "path", (F.col("ruling") == "allow").cast("int").alias("accepted"), (fold == 0).alias("calibrates"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column(2).to_numpy(zero_copy_only=False)
            for kind in (0, 1):
                own = batch.filter(pa.array(kinds == kind))
                for codes, _ in _grams(_joined(own.column(0), own.column(1))):
                    grams, n = np.unique(codes, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(grams), kind, np.int32)), pa.array(grams), pa.array(n)], ["accepted", "gram", "n"])

    counted = known.where("NOT calibrates").mapInArrow(count, "accepted int, gram long, n long").groupBy(
        "accepted", "gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, SYMBOLS ** GRAM))
    counts[counted["accepted"], counted["gram"]] = counted["n"]
    if not counts.any(axis=1).all():
        return UrlModel(np.zeros(SYMBOLS ** GRAM, np.float32))
    rejected, accepted = (log_likelihoods(c.reshape([SYMBOLS] * GRAM)).ravel() for c in counts)
    model = UrlModel((accepted - rejected).astype(np.float32))
    steps = with_scores(known.where("calibrates"), model).groupBy(F.floor(F.col("score") / SCORE_STEP).alias("step")).agg(
        F.sum("accepted").alias("accepted"), F.sum(1 - F.col("accepted")).alias("rejected")).orderBy("step").toPandas()
    good, bad = steps["accepted"].to_numpy(float), steps["rejected"].to_numpy(float)
    if not (good.any() and bad.any()):
        return model
    wronged = np.append(0, good.cumsum()) / good.sum() + np.append(bad[::-1].cumsum()[::-1], 0) / bad.sum()
    step = steps["step"].to_numpy(float) * SCORE_STEP
    least = np.clip(0, np.append(-np.inf, step + SCORE_STEP), np.append(step, np.inf))[np.isclose(wronged, wronged.min())]
    return UrlModel(model.ratios, float(least[np.abs(least).argmin()]))


def judged(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score`` of every row.

    The rule decides where one fits, else the score. Repeated rows are judged alike; null URLs have an empty host and path.
    """
    ruled = with_rules(pages, rules)
    model = learn(ruled)
    verdict = F.coalesce("ruling", F.when(F.col("score") >= model.least, "allow").otherwise("block"))
    return with_scores(ruled.drop("url"), model).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """A verdict on the URL of every page."""
    return judged(read_corpus(spark, root, "pages"))

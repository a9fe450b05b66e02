"""Personal data in texts: certain patterns, and a semi-Markov conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, card numbers that pass the Luhn
check and international phone numbers. The random field scores whole
candidate spans (runs of words with digits or an at sign) by features of the
entire span and of the word before it, and dynamic programming over spans of
bounded length chooses boundaries and types together. It learns from the
patterns' own finds, and from secrets that are assigned to a telling name
(``token = "..."``). Each is also learnt with its most telling mark hidden, so
the field knows a phone number without its plus sign, an address written with
``(at)``, and a secret whatever stands before it. Secrets are found by the
random field alone.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.llm.tables import read_corpus, small_batches

#: The kinds that patterns find for certain, and one that only the random field finds.
CERTAIN = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN, "secret")
#: Words in the longest span that the random field considers.
LONGEST = 5
#: The random field is fitted on the candidates of at most this many documents.
LEARNT_ROWS = 4000
#: Log-odds that a span must have over its best reading without one.
MARGIN = 2.0

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SECRET = re.compile(
    r"(?i)\b(?:[a-z]+_)?(?:token|secret|password|key)[\"']?\x20?[:=]\x20?[\"']?([A-Za-z0-9_+/-]{16,}+)(?![^\s\"',;!])")
_MARK = re.compile(r"[0-9@]|[(\[]at[)\]]")
_MIXED = re.compile(r"[0-9][A-Za-z]|[A-Za-z][0-9]")
_SPACE = re.compile(r"\s")
_EDGE = "\"'<>[]{},;:!?#$%&*|="

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of every certain find, by kind and then start; matches that fail a check are dropped."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            out.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    for found in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in found.group().split(".")):
            out.append((1, *found.span()))
    for found in _CARD.finditer(text):
        digits = _digits(found.group()) if found.end() - found.start() <= 37 else ""
        if 13 <= len(digits) <= 19 and _luhn(digits):
            out.append((2, *found.span()))
    for found in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in found.group()) <= 15:
            out.append((3, *found.span()))
    return out


def _runs(text: str) -> Iterator[tuple[list[tuple[int, int]], str]]:
    """Runs of neighbouring words that hold a digit or an at sign, trimmed of quotes and commas, and the word before."""
    run, last, found = [], 0, _MARK.search(text)
    while found:
        start = found.start()
        while start > last and not text[start - 1].isspace():
            start -= 1
        stop = _SPACE.search(text, found.end())
        end = stop.start() if stop else len(text)
        if run and start - last > 1:
            yield run, _before(text, run[0][0])
            run = []
        run.append((start, end))
        last, found = end, _MARK.search(text, end)
    if run:
        yield run, _before(text, run[0][0])


def _before(text: str, start: int) -> str:
    """The last word with a letter within the 24 characters before ``start``."""
    words = re.findall(r"[^\W\d_]+", text[max(0, start - 24):start])
    return words[-1].lower() if words else ""


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and text[start] in _EDGE:
        start += 1
    while start < end and text[end - 1] in _EDGE + ".":
        end -= 1
    return start, end


#: Features of a span: shape of the whole (0-23), number of its digits (24-47), the word before it (48-79).
FEATURES = 80


def _features(span: str, words: int, before: str, hidden: bool = False) -> list[int]:
    digits = _digits(span)
    n, letters = len(digits), sum(map(str.isalpha, span))
    dots = span.count(".")
    shape = [0, words]
    shape += [6] if "@" in span[1:-1] and not hidden else []
    shape += [7] if span.startswith("+") and not hidden else []
    shape += [8 + min(dots, 4)]
    shape += [13] if letters else [14]
    shape += [15] if dots == 3 and not letters and all(p.isdecimal() and int(p[:4]) < 256 for p in span.split(".")) else []
    shape += [16] if 13 <= n <= 19 and not letters and _luhn(digits) else []
    shape += [17] if n and ("-" in span or " " in span or "(" in span) else []
    shape += [18] if re.search(r"[^0-9A-Za-z\x20().@+_%-]", span) else []
    shape += [19] if 9 <= n <= 15 and not letters else []
    if n and letters and re.fullmatch(r"[A-Za-z0-9_+/-]{16,}", span):
        shape += [20, 21 if len(re.findall(r"[0-9]+", span)) >= 4 else 22]
    return shape + [24 + min(n, 23), 48 + zlib.crc32(before.encode()) % 32]


def _spans_to(text: str, run: list[tuple[int, int]], before: str, j: int,
              hidden: int = 0) -> Iterator[tuple[int, int, int, int, list[int]]]:
    """(first word, end word, start, end, features) of every span of a run that ends before word ``j``.

    With ``hidden`` of 1 the features leave out the telling mark, with 2 also the word before.
    """
    for i in range(max(0, j - LONGEST), j):
        start, end = _trimmed(text, run[i][0], run[j - 1][1])
        previous = "" if hidden == 2 else before if i == 0 else "0"
        yield i, j, start, end, _features(text[start:end], j - i, previous, hidden > 0)


def _lattice(text: str, run: list[tuple[int, int]], before: str, hidden: int = 0) -> list[tuple[int, int, int, int, list[int]]]:
    """All spans of a run."""
    return [span for j in range(1, len(run) + 1) for span in _spans_to(text, run, before, j, hidden)]


def _chart(spans: list, scores: np.ndarray, n: int, total) -> list[float]:
    """Scores of all readings of the first k words, for every k; ``total`` joins alternatives."""
    at: list[list[float]] = [[0.0]] + [[] for _ in range(n)]
    for (i, j, *_), own in sorted(zip(spans, scores), key=lambda x: x[0][0]):
        if not isinstance(at[i], float):
            at[i] = total(at[i])
        at[j].extend(at[i] + s for s in own if s > -1e8)
    return [a if isinstance(a, float) else total(a) for a in at]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def _scores(spans: list, weights: np.ndarray) -> np.ndarray:
    """Score of every span as each kind and, for a single word, as nothing.

    Only four numbers up to 255 can be an IP address, only digits that pass the Luhn check a card.
    """
    features = [f for *_, f in spans]
    starts = np.cumsum([0, *map(len, features[:-1])])
    out = np.add.reduceat(weights.T[list(chain.from_iterable(features))], starts)
    out[[j - i > 1 for i, j, *_ in spans], len(KINDS)] = -1e9
    out[[15 not in f for f in features], KINDS.index("ip")] = -1e9
    out[[16 not in f for f in features], KINDS.index("card")] = -1e9
    return out


def fit(examples: list[tuple[list, dict[tuple[int, int], int]]], steps: int = 40, rate: float = 0.5) -> np.ndarray:
    """Weights by kind and feature that make the true readings of the ``examples`` likely."""
    weights, moment = np.zeros((len(KINDS) + 1, FEATURES)), np.full((len(KINDS) + 1, FEATURES), 1e-6)
    for _ in range(steps):
        gradient = -0.01 * weights
        for spans, truth in examples:
            n, scores = max(j for _, j, *_ in spans), _scores(spans, weights)
            ahead = _chart(spans, scores, n, _log_sum)
            turned = [(n - j, n - i) for i, j, *_ in spans]
            behind = _chart(turned, scores, n, _log_sum)
            covered = {w for i, j in truth for w in range(i, j)}
            for (i, j, _, _, f), own in zip(spans, scores):
                expected = np.exp(np.minimum(own + ahead[i] + behind[n - j] - ahead[n], 0))
                kind = truth.get((i, j), len(KINDS) if j - i == 1 and i not in covered else None)
                if kind is not None:
                    expected[kind] -= 1
                gradient[:, f] -= expected[:, None]
        moment += gradient ** 2
        weights += rate * gradient / np.sqrt(moment)
    return weights


def learn(docs: DataFrame, rows: int = LEARNT_ROWS, runs: int = 600, words: int = 12) -> np.ndarray:
    """Fit on a bounded sample: the ``runs`` most frequent of the candidates in at most ``rows`` documents.

    The documents are those with digits or at signs, in the order of a hash of
    their ids. Runs of more than ``words`` words are no examples; finding spans
    has no such bound. Without documents, nothing is ever found.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out = []
            for text in batch.column(0).to_pylist():
                known = {m.span(1): KINDS.index("secret") for m in _SECRET.finditer(text) if _MIXED.search(m[1])}
                known |= {(s, e): k for k, s, e in pattern_spans(text)}
                for run, before in _runs(text):
                    if len(run) <= words:
                        for hidden in (0, 1, 2):
                            spans = _lattice(text, run, before, hidden)
                            truth = [(i, j, known[s, e]) for i, j, s, e, _ in spans if (s, e) in known]
                            if not hidden or truth:
                                out.append(repr(([(i, j, 0, 0, f) for i, j, _, _, f in spans],
                                                 {(i, j): k for i, j, k in truth})))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["example"])

    import ast

    chosen = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id").orderBy(F.xxhash64("doc_id")).limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").select("text").mapInArrow(
        examples, "example string").groupBy("example").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), F.xxhash64("example")).limit(runs).collect()
    return fit([ast.literal_eval(r["example"]) for r in found]) if found else np.zeros((len(KINDS) + 1, FEATURES))


def likely_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The spans of the best reading of every run, however long."""
    out = []
    for run, before in _runs(text):
        best, chosen = array("d", [0.0]), []
        for j in range(1, len(run) + 1):
            spans = list(_spans_to(text, run, before, j))
            scores = _scores(spans, weights)
            scores[:, :len(KINDS)] -= MARGIN
            scores += np.array(best[spans[0][0]:])[:, None]
            k, kind = divmod(int(scores.argmax()), len(KINDS) + 1)
            best.append(scores[k, kind])
            chosen.append((spans[k][0], kind))
        at = len(run)
        while at:
            start, end = run[chosen[at - 1][0]][0], run[at - 1][1]
            at, kind = chosen[at - 1]
            start, end = _trimmed(text, start, end)
            if kind < len(KINDS) and start < end:
                out.append((kind, start, end))
    return out


def personal_spans(text: str | None, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The certain spans of a text, and these with the random field's further ones; none for a null."""
    if not text or not _MARK.search(text):
        return [], []
    certain = pattern_spans(text)
    further = [s for s in likely_spans(text, weights) if all(s[2] <= c[1] or c[2] <= s[1] for c in certain)]
    return certain, sorted(certain + further)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Spans of every row of ``docs``, as ``kind:start:end`` in characters with the end excluded.

    The counts and ``base_sha256`` are those of the certain patterns;
    ``spans`` also has what the random field adds. A null text has none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, digests, spans = [], [], []
            for text in batch.column(1):
                certain, every = personal_spans(text.as_py(), weights)
                counts.append([sum(k == kind for k, _, _ in certain) for kind in range(len(CERTAIN))])
                digests.append(hashlib.sha256(_written(certain).encode()).hexdigest())
                spans.append(_written(every))
            numbers = np.array(counts, np.int64).reshape(-1, len(CERTAIN)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, numbers), pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", *(f"n_{k}" for k in CERTAIN), "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets; other columns and nulls stay."""

    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            parts, last = [], 0
            for kind, start, end in sorted(personal_spans(text, weights)[1], key=lambda s: s[1:]):
                if end > last:
                    parts += [text[last:max(start, last)], f"<{KINDS[kind]}>"]
                    last = end
            out.append("".join(parts) + text[last:] if parts else text)
        return pa.array(out, pa.string())

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            k = batch.schema.get_field_index("text")
            yield batch.set_column(k, "text", mask(batch.column(k)))

    return docs.mapInArrow(masked, docs.schema)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in all documents."""
    docs = read_corpus(spark, root, "documents")
    return find_personal_data(docs, learn(docs))

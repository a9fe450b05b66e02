"""Packing documents into as few fixed-length token sequences as possible.

Only the histogram of piece lengths is optimised, and it has at most
``capacity`` entries whatever the corpus holds. A linear program over
configurations (sets of lengths that fit one sequence) is solved by
multiplicative weights: lengths lose weight as they are covered, and a knapsack
dynamic program finds the configurations of greatest weight. They are rounded
to whole sequences as they are chosen, the last few pieces are filled largest
first, and Spark then deals the pieces of every length to the places that the
configurations give them.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navwright.llm.tables import read_corpus, small_batches, stored
from navwright.llm.tokens import Encoder, tokenizer_folder

END_OF_DOCUMENT = 2
CAPACITY = 1024
#: Pieces of one length are numbered in groups of about this many.
GROUP = 50_000

_PIECES = "doc_id long, piece int, start long, length long, ids array<int>"


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, folder: str | None = None) -> DataFrame:
    """The ids of every document and an end mark, cut into pieces of at most ``capacity``.

    Only the first piece of a longer document is shorter than ``capacity``. A
    null or empty text is one piece holding the end mark. ``ids`` are the
    piece's own token ids.
    """
    folder = tokenizer_folder(folder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(folder)
        for batch in small_batches(batches):
            rows, every = [], array("I")
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(text.as_py())
                ids.append(END_OF_DOCUMENT)
                every.extend(ids)
                n = len(ids)
                start, end = 0, n % capacity or min(n, capacity)
                piece = 0
                while start < n:
                    rows.append((doc_id, piece, start, end - start))
                    start, end, piece = end, end + capacity, piece + 1
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
                ends = np.cumsum([0, *(r[3] for r in rows)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(every, np.int32)))
                yield pa.RecordBatch.from_arrays([*columns, ids], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES)


def _knapsack(sizes: np.ndarray, price: np.ndarray, capacity: int) -> tuple[np.ndarray, list[int]]:
    """Greatest price that fits every room up to ``capacity``, and the last of the ascending ``sizes`` taken for it (or -1)."""
    best, last = np.zeros(capacity + 1), [-1] * (capacity + 1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if fitting[room]:
            values = best[room - sizes[:fitting[room]]] + price[:fitting[room]]
            k = int(values.argmax())
            if values[k] > best[room]:
                best[room], last[room] = values[k], k
    return best, last


def configurations(histogram: dict[int, int], capacity: int = CAPACITY, step: float = 0.3, rate: float = 0.1,
                   slack: float = 0.01, long_first: float = 0.02) -> list[tuple[int, dict[int, int]]]:
    """(sequences, copies of each length in one of them) that together place exactly the pieces of ``histogram``.

    A length's price is its share of a sequence, the optimal price where
    sequences can be filled without waste, a little more (``long_first``) for
    long pieces, which are the harder ones to place late. Its weight falls by
    ``rate`` as the length is covered. Each round prices all configurations by
    one dynamic program and uses the best one around every length, if its
    price is within ``slack`` of the best of all; a round places at most the
    share ``step`` of a length's pieces, always in whole sequences. Of all
    points at which the rest could be filled largest first instead, the one
    that needs the fewest sequences counts, and the latest of equal ones. The
    last thousandth of the pieces is always filled so.
    """
    sizes = np.array(sorted(k for k, v in histogram.items() if v and k < capacity), np.int64)
    counts = np.array([histogram[int(k)] for k in sizes], np.int64)
    left, placed, used = counts.copy(), [], 0
    rest = _largest_first(sizes, left, capacity)
    fewest, chosen, looked = sum(times for times, _ in rest), (0, rest), left.sum()
    last_few = 0.001 * counts.sum()
    while left.sum() > last_few:
        for times, taken in _round(sizes, counts, left, capacity, step, rate, slack, long_first):
            placed.append((times, taken))
            used += times
        if left.sum() <= max(0.8 * looked, last_few):
            looked, rest = left.sum(), _largest_first(sizes, left, capacity)
            total = used + sum(times for times, _ in rest)
            if total <= fewest:
                fewest, chosen = total, (len(placed), rest)
    merged: dict[tuple[tuple[int, int], ...], int] = {}
    for times, taken in placed[:chosen[0]] + chosen[1]:
        key = tuple(sorted(taken.items()))
        merged[key] = merged.get(key, 0) + times
    full = [(histogram[capacity], {capacity: 1})] if histogram.get(capacity) else []
    return full + [(times, {int(sizes[k]): n for k, n in key}) for key, times in merged.items()]


def _round(sizes: np.ndarray, counts: np.ndarray, left: np.ndarray, capacity: int, step: float, rate: float,
           slack: float, long_first: float) -> Iterator[tuple[int, dict[int, int]]]:
    """Sequences placed at one set of prices, at least one; their pieces are taken from ``left``."""
    alive = np.flatnonzero(left)
    own = sizes[alive]
    price = own * (1 + long_first * own / capacity) * np.exp(rate * (left[alive] / counts[alive] - 1))
    best, last = _knapsack(own, price, capacity)
    around, most, first = price + best[capacity - own], np.maximum(left[alive] * step, 1).astype(np.int64), True
    for k in np.argsort(-around, kind="stable"):
        if around[k] < (1 - slack) * best[capacity]:
            break
        taken, room = {int(k): 1}, int(capacity - own[k])
        while room:
            if last[room] < 0:
                room -= 1
            else:
                taken[last[room]] = taken.get(last[room], 0) + 1
                room -= int(own[last[room]])
        times = min(int(most[i]) // n for i, n in taken.items())
        if first and times < 1:
            taken, times = {i: min(n, int(left[alive[i]])) for i, n in taken.items()}, 1
        first = False
        if times > 0:
            for i, n in taken.items():
                most[i] -= n * times
                left[alive[i]] -= n * times
            yield times, {int(alive[i]): n for i, n in taken.items()}


def _largest_first(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Sequences that each take the largest piece that still fits, until none of ``counts`` is left."""
    left, placed = counts.copy(), []
    while left.any():
        taken, room = {}, capacity
        fits = np.flatnonzero(left)
        while len(fits):
            k = int(fits[-1])
            taken[k] = int(min(room // sizes[k], left[k]))
            room -= taken[k] * int(sizes[k])
            fits = fits[:np.searchsorted(sizes[fits[:-1]], room, side="right")]
        times = min(int(left[k]) // n for k, n in taken.items())
        for k, n in taken.items():
            left[k] -= n * times
        placed.append((times, taken))
    return placed


def _places(solution: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first and end rank among pieces of that length, first sequence, offset) of every place."""
    rows, given, sequence = [], {}, 0
    for times, taken in solution:
        offset = 0
        for length, copies in taken.items():
            for _ in range(copies):
                first = given.get(length, 0)
                given[length] = first + times
                rows.append((length, first, first + times, sequence, offset))
                offset += length
        sequence += times
    return rows


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (a stored table with ``length`` of 1 to ``capacity``) with ``sequence_id`` and gapless ``offset``.

    No piece is left out and no sequence exceeds ``capacity``. Which of several
    pieces of one length takes which place is of no account; ``doc_id`` may be
    null or repeat. An empty table stays empty. A piece of full length is a
    sequence by itself, numbered below zero where it is read, without a shuffle.
    """
    spark, shorter = pieces.sparkSession, pieces.where(F.col("length") < capacity)
    alone = pieces.where(F.col("length") == capacity).select(
        *pieces.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    histogram = {r["length"]: r["n"] for r in shorter.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = spark.createDataFrame(
        _places(configurations(histogram, capacity)),
        "length long, first_rank long, end_rank long, first_sequence long, offset long")
    groups = spark.createDataFrame([(k, v // GROUP + 1) for k, v in histogram.items()], "length long, groups long")
    grouped = shorter.join(F.broadcast(groups), "length").withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "start"), "groups")).drop("groups")
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    held = grouped.groupBy("length", "group").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "group", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    dealt = held.join(F.broadcast(places), "length").where("first_rank < before + n and end_rank > before").drop("n")
    ranked = grouped.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "group").orderBy("doc_id", "start")) - 1)
    return ranked.join(dealt, ["length", "group"]).withColumn("rank", F.col("rank") + F.col("before")).where(
        "rank >= first_rank and rank < end_rank").select(
        *pieces.columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset").unionByName(alone)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, folder: str | None = None) -> DataFrame:
    """One row per piece of ``docs`` (``doc_id``, ``text``) with its token ids, its sequence and its place there.

    The ``ids`` of a sequence's pieces in the order of ``offset`` are the sequence.
    """
    return packed(stored(token_pieces(docs, capacity, folder), "pieces"), capacity)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32``, over the ids as little-endian unsigned 32-bit numbers, in place of ``ids``."""
    place = pieces.columns.index("ids")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(place)
            data, ends = np.asarray(ids.values).astype("<u4", copy=False), ids.offsets.to_pylist()
            sums = pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield batch.set_column(place, "ids_crc32", sums)

    columns = [f"`{f.name}` {f.dataType.simpleString()}" if f.name != "ids" else "ids_crc32 long" for f in pieces.schema]
    return pieces.mapInArrow(summed, ", ".join(columns))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, with a checksum for each piece's ids."""
    return with_checksums(pack_documents(read_corpus(spark, root, "documents")))

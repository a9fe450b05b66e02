"""The funds whose stock holdings overlap a fund's most, exactly, without looking at every pair.

Funds are put in blocks of similar ones. A first comparison within each block
gives every fund five partners to beat. An index from stocks to blocks, with the largest weight that any
fund of a block has in a stock, then bounds a fund's overlap with all funds of another block at once,
and only blocks that may still hold a better partner are compared. A
stock that every fund holds costs one row per fund and block in the index, not one per pair.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navwright.functions import exact_sum
from navwright.operators.ids import with_dense_id

#: Funds compared at once.
BLOCK = 256
#: Overlaps are rounded to four places, which may lift one by half of the last.
_ROUNDING = 1e-4
_PAIRS = "amfi_code long, other_amfi_code long, overlap_percent double, shared_stocks long"


def _by_stock(funds: list[dict]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Positions and weights of the funds holding each stock."""
    found: dict[str, tuple[list, list]] = defaultdict(lambda: ([], []))
    for k, fund in enumerate(funds):
        for h in fund["holdings"]:
            found[h["stock_name"]][0].append(k)
            found[h["stock_name"]][1].append(h["weight"])
    return {stock: (np.array(at), np.array(weights)) for stock, (at, weights) in found.items()}


def _best_partners(funds: list[dict], others: list[dict], most: int) -> Iterator[tuple]:
    """Each fund's ``most`` best partners among ``others``."""
    overlap, shared = np.zeros((len(funds), len(others))), np.zeros((len(funds), len(others)), np.int64)
    mine, theirs = _by_stock(funds), _by_stock(others)
    for stock in mine.keys() & theirs.keys():
        (rows, a), (columns, b) = mine[stock], theirs[stock]
        overlap[np.ix_(rows, columns)] += np.minimum(a[:, None], b)
        shared[np.ix_(rows, columns)] += 1
    overlap = np.floor(np.round(overlap / _ROUNDING, 5) + 0.5) / 10_000
    codes = np.array([o["amfi_code"] for o in others])
    for fund, sums, counts in zip(funds, overlap, shared):
        at = np.flatnonzero((counts > 0) & (codes != fund["amfi_code"]))
        for k in at[np.lexsort((codes[at], -sums[at]))][:most]:
            yield fund["amfi_code"], int(codes[k]), float(sums[k]), int(counts[k])


def _compared(pairs: DataFrame, most: int) -> DataFrame:
    """Best partners for rows of ``funds`` and ``others`` (arrays of funds) and ``wanted`` codes, null for all funds."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                funds, others, wanted = (c[row].as_py() for c in batch.columns)
                if wanted is not None:
                    funds = [f for f in funds if f["amfi_code"] in set(wanted)]
                found = list(zip(*_best_partners(funds, others, most))) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(found, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                    ["amfi_code", "other_amfi_code", "overlap_percent", "shared_stocks"])

    return pairs.select("funds", "others", "wanted").mapInArrow(compare, _PAIRS)


def most_overlapping(holdings: DataFrame, most: int = 5) -> DataFrame:
    """For each fund the ``most`` other funds with the largest overlap, ties by smaller code, numbered by ``position``.

    A fund's weight in a stock is the sum of its rows. The overlap of two funds adds up the smaller
    weight of every stock that both hold. Funds without a common stock are never partners.
    """
    weights = holdings.groupBy("amfi_code", "stock_name").agg(exact_sum(F.col("holding_percent")).alias("weight"))
    funds = weights.groupBy("amfi_code").agg(
        F.collect_list(F.struct("stock_name", "weight")).alias("holdings"),
        F.max_by("stock_name", F.struct("weight", "stock_name")).alias("largest"))
    funds = with_dense_id(funds, "place", ["largest", "amfi_code"]).select(
        F.floor((F.col("place") - 1) / BLOCK).alias("block"), "amfi_code", "holdings")
    blocks = funds.groupBy("block").agg(F.collect_list(F.struct("amfi_code", "holdings")).alias("funds")).checkpoint()

    within = _compared(blocks.select("funds", F.col("funds").alias("others"), F.lit(None).cast("array<long>").alias("wanted")), most)
    within = within.checkpoint()
    to_beat = within.groupBy("amfi_code").agg(
        F.when(F.count(F.lit(1)) >= most, F.min("overlap_percent")).otherwise(0.0).alias("to_beat"))
    held = blocks.select("block", F.explode("funds").alias("fund")).select(
        "block", "fund.amfi_code", F.explode("fund.holdings").alias("held")).select("block", "amfi_code", "held.stock_name", "held.weight")
    index = held.groupBy(F.col("block").alias("other_block"), "stock_name").agg(F.max("weight").alias("largest"))
    bounds = held.join(index, "stock_name").where("block <> other_block").groupBy("block", "amfi_code", "other_block").agg(
        F.sum(F.least("weight", "largest")).alias("at_most"))
    promising = bounds.join(to_beat, "amfi_code", "left").where(
        F.col("at_most") + _ROUNDING >= F.coalesce("to_beat", F.lit(0.0))).groupBy("block", "other_block").agg(
            F.collect_list("amfi_code").alias("wanted"))
    others = blocks.select(F.col("block").alias("other_block"), F.col("funds").alias("others"))
    across = _compared(promising.join(blocks, "block").join(others, "other_block"), most)
    best = Window.partitionBy("amfi_code").orderBy(F.col("overlap_percent").desc(), "other_amfi_code")
    return within.unionByName(across).withColumn("position", F.row_number().over(best)).where(F.col("position") <= most).select(
        "amfi_code", "position", "other_amfi_code", "overlap_percent", "shared_stocks")

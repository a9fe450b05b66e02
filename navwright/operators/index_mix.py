"""The mix of market indices that a fund's returns follow most closely."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navwright.operators.funds import TRADING_DAYS, canonical_name


def closest_mix(apart: np.ndarray) -> np.ndarray:
    """Weights, none negative and summing to 1, that make the variance of ``apart @ weights`` smallest.

    Column k of ``apart`` is the fund's return less that of index k. The answer
    is the point of least norm among all mixes of the centred columns. Up to
    its length, that is the nonnegative least-squares solution of "the
    mix is zero and its weights sum to 1", found by adding one index at a time.
    """
    centred = apart - apart.mean(0)
    gram = centred.T @ centred
    gram = gram / (np.trace(gram) / len(gram) or 1.0) + 1.0
    weights, used = np.zeros(len(gram)), np.zeros(len(gram), bool)
    least = np.inf
    while True:
        slope = 1.0 - gram @ weights
        cost = 1.0 - weights.sum() - weights @ slope
        best = int(np.argmax(np.where(used, -np.inf, slope)))
        if used.all() or slope[best] <= 1e-12 or cost >= least:
            return weights / weights.sum()
        least = cost
        used[best] = True
        while True:
            wanted = np.zeros(len(gram))
            wanted[used] = np.linalg.lstsq(gram[np.ix_(used, used)], np.ones(used.sum()), rcond=None)[0]
            over = used & (wanted <= 0)
            if not over.any():
                break
            part = np.min(weights[over] / (weights[over] - wanted[over] + 1e-300))
            weights = weights + part * (wanted - weights)
            used &= ~(over & (weights <= 1e-15))
            weights[~used] = 0.0
        weights = wanted


def _fitted(days: pd.DataFrame) -> pd.DataFrame:
    """One row with the mix of the fund whose NAVs and index levels ``days`` holds, or none if there are too few days."""
    days = days.sort_values("date")
    values = np.column_stack([days["nav"], np.stack(days["levels"])])
    changes = values[1:] / values[:-1] - 1
    if len(changes) < values.shape[1]:
        return pd.DataFrame(columns=["amfi_code", "returns", "tracking_error_percent", "weights"], dtype=object)
    apart = changes[:, :1] - changes[:, 1:]
    weights = closest_mix(apart)
    error = np.std(apart @ weights, ddof=1) * np.sqrt(TRADING_DAYS) * 100
    return pd.DataFrame({"amfi_code": days["amfi_code"].iloc[:1].to_numpy(), "returns": [len(changes)],
                         "tracking_error_percent": [error], "weights": [weights]})


def index_mix(observed: DataFrame, benchmarks: DataFrame, levels: DataFrame) -> DataFrame:
    """Per fund and index its weight in the closest mix, and whether the fund declares that index.

    ``levels`` has one row per index and day. Returns run between neighbouring
    days on which the fund and every index have a value. A fund needs more
    returns than there are indices. A group holds one fund's days, so its size is bounded by the calendar.
    """
    names = levels.agg(F.array_sort(F.collect_set("index")).alias("names"))
    board = levels.groupBy("date").agg(F.array_sort(F.collect_list(F.struct("index", "level"))).alias("all")).where(
        F.size("all") == F.size(names.scalar())).select("date", F.col("all.level").alias("levels"))
    mixes = observed.select("amfi_code", "date", "nav").join(board, "date").groupBy("amfi_code").applyInPandas(
        _fitted, "amfi_code long, returns long, tracking_error_percent double, weights array<double>")
    rows = mixes.select("*", F.posexplode("weights").alias("at", "weight")).withColumn("index_name", F.get(names.scalar(), F.col("at")))
    declared = benchmarks.select("amfi_code", canonical_name(F.col("benchmark")).alias("index_name")).distinct().withColumn(
        "declared", F.lit(True))
    return rows.join(declared, ["amfi_code", "index_name"], "left").select(
        "amfi_code", "index_name", "weight", "returns", "tracking_error_percent",
        F.coalesce("declared", F.lit(False)).alias("is_declared"))

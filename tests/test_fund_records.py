"""Index mixes, factsheets, label audits and NAV corrections on small made-up rows."""

import datetime as dt

import numpy as np
import pytest

from navwright.operators.factsheets import factsheets
from navwright.operators.index_mix import closest_mix, index_mix
from navwright.operators.labels import label_audit
from navwright.operators.settlement import correction_settlement

D, T = dt.date, dt.datetime


@pytest.mark.parametrize("seed", range(30))
def test_no_shift_of_weight_improves_the_closest_mix(seed):
    rng = np.random.default_rng(seed)
    count = int(rng.integers(1, 25))
    apart = rng.normal(size=(60, count)) * rng.choice([1e-5, 1e-3, 0.02], count) + rng.normal(size=(60, 1)) * 0.01
    if seed % 3 == 0:  # indices that move alike
        apart[:, count // 2] = apart[:, 0]
    weights = closest_mix(apart)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    spread = np.cov(apart, rowvar=False).reshape(count, count)
    slope, variance = spread @ weights, weights @ spread @ weights
    # The variance of the best mix is at least 2 * min(slope) - variance, since the variance is convex.
    assert variance - slope.min() <= 1e-4 * variance + 1e-13


def test_index_mix_finds_a_fund_made_of_two_indices(spark):
    rng = np.random.default_rng(1)
    moves = rng.normal(0, 0.01, (40, 3))
    levels = np.vstack([[100.0] * 3, 100 * np.cumprod(1 + moves, 0)])
    navs = np.concatenate([[10.0], 10 * np.cumprod(1 + moves @ [0.25, 0, 0.75])])
    day = [D(2024, 1, 1) + dt.timedelta(k) for k in range(41)]
    index = spark.createDataFrame([(n, d, float(v)) for d, row in zip(day, levels) for n, v in zip("abc", row)][:-1],
                                  "index string, date date, level double")
    observed = spark.createDataFrame([(1, d, float(v)) for d, v in zip(day, navs)] + [(2, d, 5.0) for d in day[:4]],
                                     "amfi_code long, date date, nav double")
    benchmarks = spark.createDataFrame([(1, "B"), (1, "C")], "amfi_code long, benchmark string")
    rows = {r["index_name"]: r for r in index_mix(observed, benchmarks, index).collect()}
    assert {(r["amfi_code"], r["returns"]) for r in rows.values()} == {(1, 39)}  # the last day lacks an index; fund 2 has too few days
    assert [rows[n]["weight"] for n in "abc"] == pytest.approx([0.25, 0, 0.75], abs=1e-6)
    assert [rows[n]["is_declared"] for n in "abc"] == [False, True, True]
    assert rows["a"]["tracking_error_percent"] == pytest.approx(0, abs=1e-6)
    assert index_mix(observed, benchmarks, index.where("false")).count() == 0


def test_factsheets(spark):
    frame = spark.createDataFrame
    funds = frame([(1, "One", "H", "Debt"), (2, "Two", "H", "Debt"), (3, "Three", None, None), (4, "Four", "H", "Debt"), (5, "Five", "H", "Debt")],
                  "amfi_code long, scheme_name string, fund_house string, scheme_category string")
    observed = frame([(1, D(2024, 1, 1), 5.0), (1, D(2024, 1, 2), 4.0)], "amfi_code long, date date, nav double")
    returns = frame([(1, 3.0, 9.0), (2, 3.0, None), (3, 8.0, None), (4, None, None), (5, 1.0, None)],
                    "amfi_code long, one_year_return_percent double, three_year_return_percent double")
    risk = frame([(1, 2.0, 20.0)], "amfi_code long, volatility_percent double, max_drawdown_percent double")
    performance = frame([(2, 0.5)], "amfi_code long, expense_ratio double")
    benchmarks = frame([(1, "b"), (1, "B")], "amfi_code long, benchmark string")
    holdings = frame([(1, f"s{k:02d}", "x" if k else "y", 1.0) for k in range(12)] + [(1, "s11", "x", 0.00005)],
                     "amfi_code long, stock_name string, sector string, holding_percent double")
    rows = {r["amfi_code"]: r for r in factsheets(funds, observed, returns, risk, performance, benchmarks, holdings).collect()}
    assert [(rows[k]["category_rank"], rows[k]["category_funds"]) for k in range(1, 6)] == [(1, 3), (1, 3), (None, None), (None, None), (3, 3)]
    one = rows[1]
    assert (one["nav_date"], one["nav"], one["max_drawdown_percent"], one["expense_ratio"], one["benchmarks"]) == (
        D(2024, 1, 2), 4.0, 20.0, None, ["B", "b"])
    assert [tuple(h) for h in one["top_holdings"]] == [("s11", 1.0001)] + [(f"s{k:02d}", 1.0) for k in range(9)]
    assert [tuple(s) for s in one["sectors"]] == [("x", 11.0001), ("y", 1.0)]
    assert rows[3]["benchmarks"] == rows[3]["top_holdings"] == rows[3]["sectors"] == [] and rows[3]["nav"] is None


def test_label_audit(spark):
    # Invented fund names.
    rows = [(1, "growth ALPHA", "Alpha Fund - Growth"), (2, "Alpha", "Beta Fund - Growth"), (3, "beta-growth beta", None),
            (4, "Gamma", "Alpha Fund Growth Direct"), (5, " - ", "Delta"), (6, None, "Delta"), (7, "Growth", "Étoile growth 2"), (8, "ÉTOILE (2)", "Delta")]
    funds = spark.createDataFrame(rows, "amfi_code long, scheme_label string, scheme_name string")
    got = {r["amfi_code"]: (r["label_is_right"], r["fitting_funds"], r["named_amfi_code"], r["named_scheme_name"]) for r in label_audit(funds).collect()}
    assert got == {1: (True, 2, 1, rows[0][2]), 2: (False, 2, 1, rows[0][2]), 3: (False, 1, 2, rows[1][2]), 4: (False, 0, None, None),
                   7: (True, 4, 7, rows[6][2]), 8: (False, 1, 7, rows[6][2])}


def test_corrections_are_settled_by_kind_of_transaction(spark):
    landed = [("2024-01-01", "10", 1), ("2024-01-03", "10", 1), ("2024-01-03", "8", 5), ("2024-01-04", "5", 1), ("2024-01-04", "6", 2),
              ("2024-01-04", "5", 3), ("2024-01-06", "4", 1), ("2024-01-06", "junk", 9), ("2024-01-06", "5", 7)]
    nav = spark.createDataFrame([(1, d, v, T(2024, 2, day)) for d, v, day in landed],
                                "scheme_code long, date string, nav string, landed_at timestamp")
    bought = spark.createDataFrame([
        ("a", "SIP", D(2024, 1, 2)), ("b", "Lumpsum", D(2024, 1, 3)), ("c", "Redemption", D(2024, 1, 3)), ("d", "SIP", D(2024, 1, 5)),
        ("e", "SIP", D(2025, 1, 1)), ("f", "SIP", D(2023, 1, 1))], "transaction_id string, transaction_type string, transaction_date date")
    transactions = bought.selectExpr("*", "'i' investor_id", "1L amfi_code", "40D amount")
    for history in (nav, nav.union(nav)):
        got = {r["transaction_id"]: (r["nav_date"], r["units_owed"], r["value_owed"]) for r in correction_settlement(transactions, history).collect()}
        assert got == {"b": (D(2024, 1, 3), 1.0, 5.0), "c": (D(2024, 1, 3), -1.0, -5.0), "e": (D(2024, 1, 6), -2.0, -10.0)}

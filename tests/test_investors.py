"""Investors' gains, positions and returns against a plain queue of purchases and hand-worked rates."""

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from navwright.operators import investors
from navwright.plans import investors as jobs
from navwright.plans.analytics import transaction_nav_asof
from navwright.plans.cleaning import clean_nav_history, clean_transactions

PRICED = ("transaction_id string, investor_id string, amfi_code long, transaction_type string, transaction_date date, "
          "amount double, nav double, units double")


def queue_results(rows):
    """Gains by redemption and positions, each purchase leaving the queue when it is used up; rows as in PRICED."""
    gains, positions = {}, {}
    by_position = defaultdict(list)
    for r in rows:
        by_position[r[1], r[2]].append(r)
    for key, own in by_position.items():
        lots, realised, unmatched = deque(), 0.0, Decimal(0)
        priced = [r for r in own if r[6] is not None]
        for tid, _, _, kind, day, _, nav, units in sorted(priced, key=lambda r: (r[4], r[3] == "Redemption", r[0])):
            units = Decimal(repr(units)).quantize(Decimal("0.001"), ROUND_HALF_UP)
            if kind != "Redemption":
                lots.append([units, nav])
                continue
            wanted, cost = units, 0.0
            while wanted and lots:
                taken = min(wanted, lots[0][0])
                cost, wanted = cost + float(taken) * lots[0][1], wanted - taken
                lots[0][0] -= taken
                if not lots[0][0]:
                    lots.popleft()
            matched = float(units - wanted)
            gains[tid] = (*key, day, float(units), matched, cost, matched * nav, matched * nav - cost)
            realised, unmatched = realised + matched * nav - cost, unmatched + wanted
        positions[key] = (float(sum(u for u, _ in lots)), sum(float(u) * n for u, n in lots), realised, float(unmatched), len(own) - len(priced))
    return gains, positions


def assert_equal_queue(lots, latest, rows):
    gains, positions = queue_results(rows)
    got = {r[0]: tuple(r)[1:] for r in investors.realised_gains(lots).collect()}
    assert got.keys() == gains.keys()
    for tid, want in gains.items():
        assert got[tid][:5] == want[:5] and got[tid][5:] == pytest.approx(want[5:], rel=1e-9, abs=1e-6)
    held = {(r[0], r[1]): tuple(r)[2:7] for r in investors.positions(lots, latest).collect()}
    assert held.keys() == positions.keys()
    for key, want in positions.items():
        assert held[key] == pytest.approx(want, rel=1e-9, abs=1e-5)


def test_random_trades_match_a_queue(spark):
    chance, rows = random.Random(6), []
    for k in range(1500):
        kind = chance.choice(("SIP", "Lumpsum", "Redemption", "Redemption"))
        nav = chance.choice((None, 10.0, 12.5, 9.9999, 0.37))
        amount = chance.choice((100.0, 50.0, 0.001, 99.95, 1e9))
        rows.append((f"T{k:05d}", chance.choice(("A", "a", "B")), chance.choice((1, 2, 3)), kind,
                     dt.date(2024, 1, 1) + dt.timedelta(chance.randrange(40)), amount, nav, nav and amount / nav))
    priced = spark.createDataFrame(rows, PRICED)
    latest = spark.createDataFrame([(1, dt.date(2024, 3, 1), 20.0)], "amfi_code long, nav_date date, nav double")
    lots = investors.matched_lots(priced).cache()
    assert_equal_queue(lots, latest, rows)
    for r in investors.positions(lots, latest).collect():
        if r["amfi_code"] == 1:
            assert r["current_value"] == r["units"] * 20 and r["unrealised_gain"] == r["current_value"] - r["cost"]
        else:
            assert (r["nav"], r["current_value"], r["unrealised_gain"]) == (None, None, None)
    lots.unpersist()


def test_units_never_bought_stay_unmatched(spark):
    day = dt.date(2024, 1, 1)
    rows = [("1", "A", 1, "Redemption", day, 50.0, 10.0, 5.0), ("2", "A", 1, "SIP", day + dt.timedelta(1), 30.0, 10.0, 3.0),
            ("4", "A", 1, "Redemption", day + dt.timedelta(2), 40.0, 20.0, 2.0), ("3", "A", 1, "Lumpsum", day + dt.timedelta(2), 20.0, 20.0, 1.0)]
    got = {r["transaction_id"]: r for r in investors.realised_gains(investors.matched_lots(spark.createDataFrame(rows, PRICED))).collect()}
    assert (got["1"]["matched_units"], got["1"]["cost"], got["1"]["proceeds"]) == (0, 0, 0)
    assert (got["4"]["matched_units"], got["4"]["cost"], got["4"]["realised_gain"]) == (2, 20, 20)


def test_jobs_match_a_queue_over_landed_tables(spark, odd_root):
    navs = {r["transaction_id"]: (r["nav"], r["units"]) for r in transaction_nav_asof(spark, odd_root).collect()}
    rows = [(r["transaction_id"], r["investor_id"], r["amfi_code"], r["transaction_type"], r["transaction_date"], r["amount"],
             *navs[r["transaction_id"]]) for r in clean_transactions(spark, odd_root).collect()]
    gains, positions = queue_results(rows)
    got = {r[0]: tuple(r)[1:] for r in jobs.realised_gains_fifo(spark, odd_root).collect()}
    assert got.keys() == gains.keys() and all(got[k] == pytest.approx(gains[k]) for k in gains)
    last = clean_nav_history(spark, odd_root).groupBy("amfi_code").agg(F.max_by(F.struct("date", "nav"), "date").alias("l")).collect()
    last = {r["amfi_code"]: tuple(r["l"]) for r in last}
    statement = jobs.investor_portfolio_statement(spark, odd_root).collect()
    assert {(r[0], r[1]) for r in statement} == positions.keys()
    for r in statement:
        assert tuple(r)[2:7] == pytest.approx(positions[r[0], r[1]], abs=1e-6)
        assert (r["nav_date"], r["nav"]) == last.get(r["amfi_code"], (None, None))
    returns = {r["investor_id"]: r for r in jobs.investor_money_weighted_return(spark, odd_root).collect()}
    assert returns.keys() == {r[1] for r in rows if r[6] is not None}
    for who, r in returns.items():
        assert r["valuation_date"] == max([d for d, _ in last.values()] + [x[4] for x in rows if x[1] == who and x[6] is not None])
        assert r["final_value"] == pytest.approx(sum(s["current_value"] or 0 for s in statement if s["investor_id"] == who))


def test_value_moves_by_payments_and_the_market(spark):
    D = dt.date
    rows = [("1", "A", 1, "SIP", D(2024, 1, 10), 100.0, 10.0, 10.0), ("2", "B", 1, "Lumpsum", D(2024, 1, 20), 40.0, 20.0, 2.0),
            ("3", "A", 1, "Redemption", D(2024, 3, 5), 80.0, 20.0, 4.0), ("4", "C", 1, "Redemption", D(2024, 3, 5), 80.0, 20.0, 4.0),
            ("5", "C", 2, "SIP", D(2024, 3, 5), 80.0, None, None)]
    navs = [(1, D(2024, 1, 10), 10.0), (1, D(2024, 1, 31), 20.0), (1, D(2024, 2, 29), 15.0), (1, D(2024, 3, 31), 20.0), (1, D(2024, 4, 2), 30.0)]
    got = investors.fund_value_movement(investors.matched_lots(spark.createDataFrame(rows, PRICED)),
                                        spark.createDataFrame(navs, "amfi_code long, date date, nav double")).orderBy("month").collect()
    assert [tuple(r) for r in got] == [
        (1, D(2024, 1, 1), 12.0, 0.0, 140.0, 0.0, 100.0, 240.0), (1, D(2024, 2, 1), 12.0, 240.0, 0.0, 0.0, -60.0, 180.0),
        (1, D(2024, 3, 1), 8.0, 180.0, 0.0, 80.0, 60.0, 160.0), (1, D(2024, 4, 1), 8.0, 160.0, 0.0, 0.0, 80.0, 240.0)]


def test_fund_value_without_recent_navs_and_inputs_read_once(spark):
    """Made-up fund whose history ends before its first trade: its last NAV still values the units."""
    D = dt.date
    rows = [("1", "A", 1, "SIP", D(2024, 3, 5), 80.0, 10.0, 8.0), ("2", "A", 1, "SIP", D(2024, 5, 5), 20.0, 10.0, 2.0)]
    navs = spark.createDataFrame([(1, D(2024, 1, 10), 10.0), (2, D(2024, 1, 10), 5.0)], "amfi_code long, date date, nav double")
    got = investors.fund_value_movement(investors.matched_lots(spark.createDataFrame(rows, PRICED)), navs)
    assert [(r["month"], r["units"], r["closing_value"]) for r in got.orderBy("month").collect()] == [
        (D(2024, 3, 1), 8.0, 80.0), (D(2024, 4, 1), 8.0, 80.0), (D(2024, 5, 1), 10.0, 100.0)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 2


def test_last_values_are_those_of_the_statement(spark, odd_root):
    held = {}
    for r in jobs.investor_portfolio_statement(spark, odd_root).collect():
        held[r["amfi_code"]] = held.get(r["amfi_code"], 0.0) + (r["current_value"] or 0.0)
    last = {}
    for r in jobs.fund_value_movement(spark, odd_root).orderBy("month").collect():
        last[r["amfi_code"]] = r["closing_value"]
    assert last and all(value == pytest.approx(held[code]) for code, value in last.items())


YEAR = 365
RATES = [
    ("one year", [(0, -100), (YEAR, 110)], 0.10), ("a loss", [(0, -100), (YEAR, 60)], -0.40),
    ("two rates, 10 and 20 percent", [(0, -100), (YEAR, 230), (2 * YEAR, -132)], 0.10),
    ("two rates, -5 and 20 percent", [(0, -100), (YEAR, 215), (2 * YEAR, -114)], -0.05),
    ("no rate", [(0, 1), (YEAR, -1), (2 * YEAR, 1)], None), ("one flow", [(3, -5)], None), ("zeros do not count", [(0, -5), (9, 0)], None),
    ("all lost", [(0, -5), (9, -1)], None), ("break even", [(0, -100), (20, 40), (90, 60)], 0.0),
    ("three rates, 0, 100 and 200 percent", [(0, -1), (YEAR, 6), (2 * YEAR, -11), (3 * YEAR, 6)], 0.0),
]


@pytest.mark.parametrize("case, flows, rate", RATES, ids=[c[0] for c in RATES])
def test_hand_worked_rates(case, flows, rate):
    days, amounts = (np.array(x, float) for x in zip(*flows))
    for scale in (1, 1e-6, 3e9):
        got = investors.yearly_rate(days, amounts * scale)
        assert got is None if rate is None else got == pytest.approx(rate, abs=1e-9)


def test_rates_of_random_flows_are_the_nearest_roots():
    chance = np.random.default_rng(11)
    for _ in range(300):
        days = np.sort(chance.choice(2000, chance.integers(2, 12), replace=False)).astype(float)
        flows = np.round(chance.normal(size=len(days)) * 1000)
        got = investors.yearly_rate(days, flows)
        grid = np.expm1(np.concatenate([-np.geomspace(1e-6, 4, 4000)[::-1], np.geomspace(1e-6, 4, 4000)]))
        values = np.sign(((1 + grid[:, None]) ** (-(days - days[0]) / 365)) @ flows)
        crossings = np.maximum(np.abs(grid[:-1]), np.abs(grid[1:]))[values[:-1] * values[1:] < 0]
        if len(crossings):
            assert got is not None and abs(got) <= crossings.min() + 1e-6
        if got is not None and abs(got) < 50:
            worth = (1 + got) ** (-(days - days[0]) / 365) * flows
            assert abs(worth.sum()) < 1e-7 * np.abs(worth).sum()

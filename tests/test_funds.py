"""Fund studies on small made-up rows, against plain Python and hand-worked results."""

import datetime as dt
import random
import statistics

import pytest

from navwright.operators import funds, overlap, quality
from navwright.operators.timeseries import clean_nav_history, daily_nav
from navwright.plans import reports, star
from navwright.plans.funds import fund_risk_profile

D, T = dt.date, dt.datetime


def series(spark, navs, code=1):
    return spark.createDataFrame([(code, D(2024, 1, 1) + dt.timedelta(k), float(v)) for k, v in enumerate(navs)],
                                 "amfi_code long, date date, nav double")


def test_risk_profile_takes_the_earliest_of_equal_falls_and_peaks(spark):
    row = funds.risk_profile(series(spark, [10, 20, 20, 10, 20, 10, 30])).first()
    assert (row["returns"], row["max_drawdown_percent"]) == (6, 50.0)
    assert (row["peak_date"], row["trough_date"]) == (D(2024, 1, 2), D(2024, 1, 4))
    changes = [1, 0, -0.5, 1, -0.5, 2]
    assert row["volatility_percent"] == pytest.approx(statistics.stdev(changes) * 252 ** 0.5 * 100)


def test_risk_profile_of_a_fund_that_never_falls(spark):
    rows = {r["amfi_code"]: r for r in funds.risk_profile(series(spark, [5]).union(series(spark, [1, 2], 2))).collect()}
    assert tuple(rows[1])[1:] == (0, None, 0.0, None, None)
    assert tuple(rows[2])[1:] == (1, None, 0.0, None, None)


def test_index_tracking_matches_plain_python(spark):
    rng = random.Random(5)
    navs, levels = [[100 + rng.random() * 9 for _ in range(30)] for _ in range(2)]
    landed = [(" Nifty  50 " if k % 2 else "NIFTY 50", f"2024-01-{k + 1:02d}", str(v), T(2024, 3, 1))
              for k, v in enumerate(levels) if k != 7]
    landed += [("nifty 50", "2024-01-03", "1", T(2024, 4, 1)), ("nifty 50", "junk", "5", T(2024, 1, 1))]
    index = funds.clean_index_levels(spark.createDataFrame(
        landed, "index_name string, date string, close_level string, landed_at timestamp"))
    benchmarks = spark.createDataFrame([(1, "Nifty 50"), (1, "Other"), (9, "Nifty 50")], "amfi_code long, benchmark string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in funds.index_tracking(series(spark, navs), benchmarks, index).collect()}
    both = [(a, b) for k, (a, b) in enumerate(zip(navs, levels)) if k != 7]
    fund, market = [[y[k] / x[k] - 1 for x, y in zip(both, both[1:])] for k in (0, 1)]
    assert got[1, "Nifty 50"] == (28, *map(pytest.approx, (
        statistics.covariance(fund, market) / statistics.variance(market), statistics.correlation(fund, market),
        statistics.stdev([a - b for a, b in zip(fund, market)]) * 252 ** 0.5 * 100)))
    assert got[1, "Other"] == got[9, "Nifty 50"] == (0, None, None, None)


def test_index_without_movement_has_no_beta(spark):
    index = series(spark, [7, 7, 7]).selectExpr("'x' index", "date", "nav level")
    benchmarks = spark.createDataFrame([(1, "X")], "amfi_code long, benchmark string")
    row = funds.index_tracking(series(spark, [1, 2, 3]), benchmarks, index).first()
    assert row["returns"] == 2 and row["beta"] is None and row["correlation"] is None
    assert row["tracking_error_percent"] > 0


def test_fund_versions_close_at_the_next_change(spark):
    texts = ("scheme_label", "fund_house", "scheme_type", "scheme_category", "scheme_name", "isin_growth",
             "isin_div_reinvestment", "risk_grade")
    rows = [("1.0", *[v] * 7, None, T(2024, 1, day)) for v, day in (("a", 1), ("a", 2), ("b", 3), ("b", 3), ("a", 4))]
    df = spark.createDataFrame([*rows, ("junk", *["z"] * 8, T(2024, 1, 1))],
                               "scheme_code string, " + ", ".join(f"{c} string" for c in texts) + ", landed_at timestamp")
    got = [(r["fund_house"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["is_current"])
           for r in funds.fund_versions(df).orderBy("valid_from").collect()]
    assert got == [("a", 1, 3, False), ("b", 3, 4, False), ("a", 4, None, True)]


def test_assets_per_folio_skips_missing_months(spark):
    aum = spark.createDataFrame([("H", D(2024, 1, 1), 1.0), ("H", D(2024, 1, 1), 2.0), ("H", D(2024, 2, 1), 9.0),
                                 ("H", D(2024, 3, 1), 6.0)], "fund_house string, month date, aum_crore double")
    folios = spark.createDataFrame([(1, "H", D(2024, 1, 1), 10), (1, "H", D(2024, 1, 1), 20), (2, "H", D(2024, 1, 1), 10),
                                    (1, "H", D(2024, 3, 1), 30), (1, None, D(2024, 3, 1), 30)],
                                   "amfi_code long, fund_house string, month date, folio_count long")
    got = [tuple(r)[2:] for r in funds.assets_per_folio(aum, folios).orderBy("month").collect()]
    assert got == [(3.0, 30, 1e6, None, None), (6.0, 30, 2e6, 1e6, 100.0)]


def test_name_variants_ignore_case_and_spacing_only(spark):
    names = spark.createDataFrame([("A  b",), ("a B",), ("a B",), ("a-b",), (None,)], "name string")
    assert {tuple(r) for r in funds.name_variants(names, "v").collect()} == {("A  b", "a b", 1), ("a B", "a b", 2)}


def test_preview_shows_whole_rows_in_landing_order(spark):
    df = spark.createDataFrame([(f" {k}", k, T(2024, 1, 9 - k)) for k in range(7)], "a string, b long, landed_at timestamp")
    rows = quality.preview_cells(df).collect()
    assert len(rows) == 15
    for position in range(1, 6):
        cells = {r["column_name"]: r["value"] for r in rows if r["position"] == position}
        assert (cells["a"], cells["b"]) == (f" {7 - position}", str(7 - position))


def test_daily_nav_equals_the_full_history_and_reads_less(spark, odd_root):
    inputs = star.CleanInputs(spark, odd_root)
    raw = inputs.raw("nav_rows")
    columns = ["amfi_code", "date", "nav", "nav_filled_flag"]
    slim, full = daily_nav(raw).select(columns), clean_nav_history(raw).select(columns)
    assert sorted(map(tuple, slim.collect())) == sorted(map(tuple, full.collect()))
    for job in (star.fact_nav, reports.monthly_average_nav, fund_risk_profile):
        plan = job(spark, odd_root)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "ReadSchema" in line and "nav:string" in line]
        assert scans and not any("fund_house" in line for line in scans)
    assert reports.latest_nav_per_fund(spark, odd_root)._jdf.queryExecution().executedPlan().toString().count("Generate") == 0


def test_overlaps_match_all_pairs_when_every_fund_holds_one_stock(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK", 8)
    chance, weights = random.Random(9), {}
    for code in range(1, 90):
        group = code % 6
        weights[code] = {"Common": chance.choice((1.0, 2.5)), **{f"S{group}-{k}": chance.choice((3.0, 7.25, 12.125)) for k in range(chance.randrange(6))}}
    weights[90] = {"Alone": 9.0}
    rows = [(c, stock, w / 2) for c, own in weights.items() for stock, w in own.items() for _ in range(2)]
    want = set()
    for a, mine in weights.items():
        pairs = [(-sum(min(w, theirs[s]) for s, w in mine.items() if s in theirs), b, len(mine.keys() & theirs.keys()))
                 for b, theirs in weights.items() if b != a and mine.keys() & theirs.keys()]
        want |= {(a, k, b, -total, shared) for k, (total, b, shared) in enumerate(sorted(pairs)[:5], 1)}
    got = overlap.most_overlapping(spark.createDataFrame(rows, "amfi_code long, stock_name string, holding_percent double"))
    assert {tuple(r) for r in got.collect()} == {(a, k, b, round(t, 4), s) for a, k, b, t, s in want}

"""Reports on small hand-written star tables: ties, nulls, namesakes and the AUM fan-out."""

import datetime as dt
import random

import pytest

from navwright.operators import reports
from navwright.operators.analytics import amount_quantiles_by_type
from navwright.operators.star import fact_aum

D = dt.date


@pytest.fixture(scope="module")
def funds(spark):
    return spark.createDataFrame([(1, "Alpha", "H"), (2, "Alpha", "H"), (3, "Beta", "G"), (4, None, None), (5, "Gamma", "h"), (6, "Delta", "G")],
                                 "amfi_code long, scheme_name string, fund_house string")


@pytest.fixture(scope="module")
def performance(spark):
    rows = [(1, 7.5, 0.99, 10.0, 0), (2, 7.5, 1.0, 2000.0, 1), (3, None, None, None, 0), (4, 9.0, 0.2, -150.0, 1), (5, -3.0, 0.2, 5.0, 0),
            (6, 1.0, 2.0, 1.0, 0), (9, 99.0, 0.1, 5000.0, 1)]
    return spark.createDataFrame(rows, "amfi_code long, one_year_return_percent double, expense_ratio double, total_return_percent double, return_anomaly_flag int")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_average_nav_merges_namesakes_and_rounds_half_up(spark, funds):
    navs = spark.createDataFrame([(1, 20240131, 10.0), (2, 20240102, 10.01), (1, 20240201, 3.0), (3, 20240101, 1.005), (4, 20240101, 2.0), (9, 20240101, 8.0)],
                                 "amfi_code long, date_key int, nav double")
    assert rows(reports.monthly_average_nav(navs, funds)) == [
        (None, 2024, 1, 2.0), ("Alpha", 2024, 1, 10.01), ("Alpha", 2024, 2, 3.0), ("Beta", 2024, 1, 1.01)]


def test_latest_nav_is_each_funds_own(spark, funds):
    navs = spark.createDataFrame([(1, 20240102, 5.0), (1, 20231231, 9.0), (2, 20220101, 7.0), (3, 20240301, 1.0), (9, 20240301, 1.0)],
                                 "amfi_code long, date_key int, nav double")
    got = rows(reports.latest_nav_per_fund(navs, funds))
    assert sorted(got) == [("Alpha", 5.0, D(2024, 1, 2)), ("Alpha", 7.0, D(2022, 1, 1)), ("Beta", 1.0, D(2024, 3, 1))] and got[-1][0] == "Beta"


def test_house_totals_count_a_house_once_per_fund(spark, funds):
    aum = spark.createDataFrame([("H", 100.25, D(2024, 1, 1)), ("H", 50.0, D(2024, 2, 1)), ("G", 10.0, D(2024, 1, 1)), ("Nobody", 1e6, D(2024, 1, 1))],
                                "fund_house string, aum_crore double, month date")
    assert rows(reports.aum_by_fund_house(fact_aum(aum, funds), funds)) == [("H", 300.5), ("G", 20.0)]
    assert rows(reports.aum_by_fund_house(fact_aum(aum, funds, equal_split=True), funds)) == [("H", 150.25), ("G", 10.0)]


def test_cheap_funds_lie_strictly_below_the_limit(performance, funds):
    assert rows(reports.low_expense_funds(performance, funds)) == [(None, None, 0.2), ("Gamma", "h", 0.2), ("Alpha", "H", 0.99)]


def test_top_returns_break_ties_by_code_and_put_nulls_last(performance, funds):
    assert rows(reports.top_funds_by_return(performance, funds)) == [(None, 9.0), ("Alpha", 7.5), ("Alpha", 7.5), ("Delta", 1.0), ("Gamma", -3.0)]
    assert rows(reports.top_funds_by_return(performance, funds, k=9))[-1] == ("Beta", None)


def test_anomalous_returns(performance, funds):
    assert sorted(rows(reports.return_anomaly_funds(performance, funds)), key=str) == [("Alpha", 2000.0, 1), (None, -150.0, 1)]


def test_quantiles_lie_within_a_hundredth_of_their_rank(spark):
    chance = random.Random(2)
    amounts = {kind: sorted(chance.lognormvariate(8, 2) for _ in range(4000)) for kind in ("SIP", "Redemption")}
    df = spark.createDataFrame([(k, a) for k, own in amounts.items() for a in own], "transaction_type string, amount double")
    for kind, *found in rows(amount_quantiles_by_type(df)):
        values = [v for v in found if isinstance(v, float)]
        assert len(values) == 3
        for value, share in zip(values, (0.5, 0.9, 0.99)):
            assert abs(sum(a <= value for a in amounts[kind]) / 4000 - share) <= 0.01

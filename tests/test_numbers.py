"""Sums, means and percent changes keep every digit and never abort; expected values are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from navwright.functions import exact_sum, rounded_mean, rounded_percent_change, rounded_sum
from navwright.operators import reports


@pytest.mark.parametrize("values, total, rounded", [
    ([1e25, None], 1e25, 1e25),
    ([0.0000004], 0.0000004, 0.0),
    ([0.1234567, 0.1], 0.2234567, 0.22),
    ([1.0, 0.005], 1.005, 1.01),
    ([-1.0, -0.005], -1.005, -1.01),
    ([None], None, None),
])
def test_sums(spark, values, total, rounded):
    row = spark.createDataFrame([(v,) for v in values], "x double").agg(exact_sum(F.col("x")), rounded_sum(F.col("x"))).first()
    assert tuple(row) == (total, rounded)


def test_mean_rounds_ties_away_from_zero(spark):
    frame = spark.createDataFrame([(1.0,), (1.01,)], "x double")
    assert frame.agg(rounded_mean(F.col("x"))).first()[0] == 1.01
    assert spark.createDataFrame([(1e25,), (3e25,)], "x double").agg(rounded_mean(F.col("x"))).first()[0] == 2e25


@pytest.mark.parametrize("new, old, change", [
    (2e9, 1e9, 100.0), (0.0000008, 0.0000004, 100.0), (431.545, 100.0, 331.55), (1.0, 0.0, None), (None, 1.0, None),
    (1.0, None, None), (1e25, 1e24, 900.0), (-50.0, -100.0, -50.0),
])
def test_percent_change(spark, new, old, change):
    frame = spark.createDataFrame([(new, old)], "new double, old double")
    assert frame.select(rounded_percent_change(F.col("new"), F.col("old"))).first()[0] == change


def test_transactions_by_state_with_a_null_state_and_a_tie_in_the_last_place(spark):
    facts = spark.createDataFrame([("Goa", 1.0), ("Goa", 0.005), (None, 1e25)], "state string, amount double")
    assert [tuple(r) for r in reports.transactions_by_state(facts).collect()] == [(None, 1, 1e25), ("Goa", 2, 1.01)]


def test_top_funds_keeps_five_rows_of_namesakes(spark):
    funds = spark.createDataFrame([(k, "Same name" if k < 3 else None, "House") for k in range(7)],
                                  "amfi_code long, scheme_name string, fund_house string")
    facts = spark.createDataFrame([(k, 20240131, 10.0 if k < 4 else 5.0) for k in range(7)],
                                  "amfi_code long, month_date_key int, aum_crore double")
    rows = [tuple(r) for r in reports.top_funds_by_aum(facts, funds).collect()]
    assert rows == [("Same name", "House", 10.0)] * 3 + [(None, "House", 10.0), (None, "House", 5.0)]

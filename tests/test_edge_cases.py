"""Edge cases on small hand-built rows: text, numbers, keep-first, mappings, gap fill, returns, star and checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from navwright.functions import NULL_TOKENS, STRIPPED_NULL_TOKENS, normalize_value, rounded_percent_change, strip_outer, to_key, to_number
from navwright.functions.text import WHITESPACE
from navwright.operators import analytics, cleaners, quality, star
from navwright.operators.dedup import keep_first
from navwright.operators.ids import with_dense_id
from navwright.operators.timeseries import clean_nav_history, derive_scheme_performance, period_growth
from navwright.sources.feed import parse_nav_feed
from navwright.sources.payloads import parse_fund_master_payloads, parse_nav_history, parse_scheme_list

D = dt.date
T = dt.datetime


def values(df, col):
    """One column of ``df`` as a list, by name or by position."""
    if isinstance(col, int):
        return [r[col] for r in df.collect()]
    return [r[0] for r in df.select(col).collect()]


def test_normalize_tokens_and_whitespace(spark):
    rows = [("\t Axis  Fund 　",), (" None ",), (" NA ",), ("   ",), ("NA",), ("#N/A N/A",), (None,), ("nan",)]
    df = spark.createDataFrame(rows, "v string")
    assert values(df.select(normalize_value(F.col("v"))), 0) == ["Axis  Fund", None, "NA", "", None, None, None, None]


def test_numbers_and_keys(spark):
    df = spark.createDataFrame([("1e3",), ("1,000",), ("NaN",), ("-12.5",), ("N.A.",), ("+.5",), ("1d",)], "v string")
    assert values(df.select(to_number(F.col("v"))), 0) == [1000.0, None, None, -12.5, None, 0.5, None]
    keys = spark.createDataFrame([("12.7",), ("-12.7",), ("100101.0",), ("junk",)], "v string")
    assert values(keys.select(to_key(F.col("v"))), 0) == [12, -12, 100101, None]


def test_keep_first_skips_invalid_first_row(spark):
    # Made-up transactions: the earliest row of T1 has a bad amount, so the second one wins.
    rows = [
        ("T1", "I1", "100101", "BUY", "2024-01-05", "oops", "Verified", "Goa", T(2024, 1, 6)),
        ("T1", "I1", "100101", "BUY", "2024-01-05", "500", "verified", "Goa", T(2024, 1, 7)),
        ("T1", "I1", "100101", "BUY", "2024-01-05", "900", "Verified", "Goa", T(2024, 1, 8)),
        ("T2", "I2", "100102", " lump sum ", "2024-01-06", "10", None, None, T(2024, 1, 6)),
        ("T3", "I3", "100102", "SWITCH", "2024-01-06", "10", "Verified", None, T(2024, 1, 6)),
    ]
    raw = spark.createDataFrame(rows, "transaction_id string, investor_id string, scheme_code string, "
                                      "transaction_type string, transaction_date string, amount string, "
                                      "kyc_status string, state string, landed_at timestamp")
    out = {r["transaction_id"]: r for r in cleaners.clean_transactions(raw).collect()}
    assert set(out) == {"T1", "T2"}
    assert out["T1"]["amount"] == 500.0 and out["T1"]["kyc_status"] == "Pending"
    assert out["T2"]["transaction_type"] == "Lumpsum" and out["T2"]["kyc_status"] == "Pending"


def test_risk_grade_and_flags(spark):
    cats = spark.createDataFrame([("Equity and Debt",), ("Hybrid",), (None,), ("DEBT - Liquid",)], "c string")
    assert values(cats.select(cleaners.risk_grade(F.col("c"))), 0) == [
        "Very High", "Not Available", "Not Available", "Low to Moderate"]
    r = spark.createDataFrame([(-100.0,), (1000.0,), (1000.01,), (None,)], "v double")
    assert values(r.select(cleaners.return_anomaly(F.col("v"))), 0) == [False, False, True, False]
    e = spark.createDataFrame([(0.1,), (2.5,), (2.51,), (None,)], "v double")
    assert values(e.select(cleaners.expense_anomaly(F.col("v"))), 0) == [False, False, True, True]


NAV_SCHEMA = ("scheme_code long, scheme_label string, scheme_name string, fund_house string, scheme_type string, "
              "scheme_category string, date string, nav string, landed_at timestamp")


def nav_rows(spark, rows):
    return spark.createDataFrame(rows, NAV_SCHEMA)


def test_gap_fill_weekend_and_backward_name(spark):
    t0 = T(2024, 1, 1)
    rows = [
        (1, "L", None, "H", "Open", "Equity", "2024-01-05", "10", t0),   # Friday, name missing
        (1, "L", "Fund A", "H", "Open", "Equity", "2024-01-08", "0", t0),  # Monday, invalid NAV
        (1, "L", "Fund A", "H", "Open", "Equity", "2024-01-09 00:00:00", "12", t0),
        (1, "L", "Fund A", "H", "Open", "Equity", "2024-01-09", "11", T(2024, 2, 1)),  # later revision loses
        (2, None, "Solo", None, None, None, "2024-03-01", "5", t0),
    ]
    out = clean_nav_history(nav_rows(spark, rows)).orderBy("amfi_code", "date").collect()
    fund1 = [r for r in out if r["amfi_code"] == 1]
    assert [r["date"] for r in fund1] == [D(2024, 1, d) for d in range(5, 10)]
    assert [r["nav"] for r in fund1] == [10.0, 10.0, 10.0, 10.0, 12.0]
    assert [r["nav_filled_flag"] for r in fund1] == [False, True, True, True, False]
    assert all(r["scheme_name"] == "Fund A" for r in fund1)
    fund2 = [r for r in out if r["amfi_code"] == 2]
    assert len(fund2) == 1 and fund2[0]["nav_filled_flag"] is False


def test_returns_cases(spark):
    t0 = T(2024, 1, 1)
    rows = [
        (1, None, None, None, None, None, "2024-01-01", "10", t0),
        (2, None, None, None, None, None, "2023-07-01", "10", t0),
        (2, None, None, None, None, None, "2024-01-01", "12", t0),
        (3, None, None, None, None, None, "2022-01-03", "10", t0),
        (3, None, None, None, None, None, "2024-01-03", "20", t0),
        (4, None, None, None, None, None, "2023-02-27", "10", t0),
        (4, None, None, None, None, None, "2023-03-01", "11", t0),
        (4, None, None, None, None, None, "2024-02-29", "12", t0),
        (5, None, None, None, None, None, "2023-01-01", "0", t0),
        (5, None, None, None, None, None, "2024-01-01", "5", t0),
    ]
    funds = spark.createDataFrame([(i,) for i in range(1, 6)], "amfi_code long")
    out = {r["amfi_code"]: r for r in derive_scheme_performance(nav_rows(spark, rows), funds).collect()}
    assert 1 not in out
    assert out[2]["one_year_return_percent"] == out[2]["three_year_return_percent"] == out[2][
        "total_return_percent"] == 20.0
    assert out[3]["one_year_return_percent"] is None and out[3]["total_return_percent"] == 100.0
    # Cutoff 2023-02-28 falls in a gap: the base is the next row, 2023-03-01.
    assert out[4]["one_year_return_percent"] == pytest.approx(9.09)
    assert out[5]["total_return_percent"] is None


def test_percent_change_rounds_exact_ties_away_from_zero(spark):
    df = spark.createDataFrame([(43.1545, 10.0), (10.0, 43.1545), (-1.0, 2.0), (3.0, 0.0)], "n double, o double")
    got = values(df.select(rounded_percent_change(F.col("n"), F.col("o"))), 0)
    assert got == [331.55, -76.83, -150.0, None]


def test_period_growth_skips_missing_years(spark):
    totals = spark.createDataFrame([("2023", 100.0), ("2025", 150.0)], "year string, total double")
    out = period_growth(totals, "year", "total", "previous", "growth").orderBy("year").collect()
    assert out[0]["previous"] is None and out[1]["previous"] == 100.0 and out[1]["growth"] == 50.0


def test_aum_fan_out_and_equal_split(spark):
    funds = spark.createDataFrame([(1, "H1"), (2, "H1"), (3, "H3")], "amfi_code long, fund_house string")
    aum = spark.createDataFrame([("H1", 100.0, D(2024, 1, 1)), ("H2", 50.0, D(2024, 1, 1))],
                                "fund_house string, aum_crore double, month date")
    whole = star.fact_aum(aum, funds)
    split = star.fact_aum(aum, funds, equal_split=True)
    assert sorted(values(whole, "aum_crore")) == [100.0, 100.0]
    assert sorted(values(split, "aum_crore")) == [50.0, 50.0]
    assert sorted(values(whole, "aum_id")) == [1, 2]


def test_dense_ids_are_one_to_n_in_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k")).repartition(7)
    out = with_dense_id(df, "rid", ["k"]).collect()
    assert sorted((r["k"], r["rid"]) for r in out) == [(k, k + 1) for k in range(500)]


def test_quality_report_counts_and_duplicates(spark):
    rows = [(1, None, "Fund", None, None, None, "2024-01-01", "10", T(2024, 1, 1)),
            (1, None, "Fund", None, None, None, "2024-01-02", None, T(2024, 1, 1)),
            (1, None, "Fund", None, None, None, None, "11", T(2024, 1, 1))]
    rep = analytics.nav_quality_report(nav_rows(spark, rows)).first()
    assert (rep["total_records"], rep["missing_nav"], rep["missing_date"]) == (2, 1, 1)
    dup = spark.createDataFrame([("a", None)] * 3 + [("b", 1)], "x string, y int")
    assert quality.duplicate_rows(dup).first()["duplicate_rows"] == 2


ALIKE = [("a", "bc", None), ("ab", "c", None), ("", None, 1), (None, "", 1), ("-", None, 1), (None, "-", 1), ("a", "bc", None)]


def test_duplicates_are_grouped_by_short_keys_that_keep_different_rows_apart(spark):
    counted = quality.duplicate_rows(spark.createDataFrame(ALIKE, "x string, y string, z int"))
    assert tuple(counted.first()) == (7, 1)
    assert "sha2" in counted._jdf.queryExecution().optimizedPlan().toString()


def test_findings_count_rows_and_duplicates_in_one_pass(spark):
    df = spark.createDataFrame(ALIKE, "x string, y string, z int")
    found = quality.quality_findings(spark, {"t": df}, {})
    assert {r["check"]: r["value"] for r in found.where("check <> 'missing_values'").collect()} == {
        "rows": 7, "columns": 3, "duplicate_rows": 1}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("sha2") == 1


def test_conflicting_versions_are_told_apart_by_short_keys(spark):
    rows = [("T1", *r[:2], T(2024, 1, 1 + i)) for i, r in enumerate(ALIKE)] + [("T2", "a", None, T(2024, 1, 1))] * 2
    got = analytics.transaction_id_conflicts(spark.createDataFrame(rows, "transaction_id string, x string, y string, landed_at timestamp"))
    assert [tuple(r) for r in got.collect()] == [("T1", 6, 7, T(2024, 1, 1), T(2024, 1, 7))]
    assert "sha2" in got._jdf.queryExecution().optimizedPlan().toString()


def test_key_coverage_and_constraints(spark):
    master = spark.createDataFrame([("1", T(2024, 1, 1)), ("2", T(2024, 1, 1))], "scheme_code string, landed_at timestamp")
    hist = spark.createDataFrame([(2,), (3,)], "scheme_code long")
    sides = {r["amfi_code"]: r["side"] for r in quality.key_coverage(master, hist).collect()}
    assert sides == {1: "missing_from_history", 3: "extra_in_history"}
    perf = spark.createDataFrame([(1, 1, 3.0), (2, 2, None)], "performance_id long, amfi_code long, expense_ratio double")
    dims = {
        "dim_fund": spark.createDataFrame([(1,), (2,)], "amfi_code long"),
        "fact_performance": perf,
    }
    report = {(r["table_name"], r["rule"]): r["violations"] for r in quality.check_constraints(dims).collect()}
    assert report[("fact_performance", "check:expense_ratio")] == 1
    assert report[("fact_performance", "fk:amfi_code")] == 0


def test_feed_lines(spark):
    # Made-up feed lines: header, blank, title, a five-field line and two records.
    lines = [("f.txt", 1, "Scheme Code;ISIN Payout or Growth;ISIN Reinvestment;Scheme Name;NAV;Date"),
             ("f.txt", 2, ""), ("f.txt", 3, "Open-ended Scheme(Equity)"), ("f.txt", 4, "1;a;b;c;12.5"),
             ("f.txt", 5, " 100101 ;INZ1;-;Fund ; 12.5000\t;31-Dec-2025"), ("f.txt", 6, "100102;INZ2;-;Fund B;N.A.;")]
    out = parse_nav_feed(spark.createDataFrame(lines, "file_name string, line_no long, line string")).orderBy(
        "line_no").collect()
    assert [r["line_no"] for r in out] == [5, 6]
    assert out[0]["scheme_code"] == "100101" and out[0]["isin_div_reinvestment"] == "-"
    assert out[0]["net_asset_value"] == 12.5 and out[0]["date"] == D(2025, 12, 31)
    assert out[1]["net_asset_value"] is None and out[1]["date"] is None


def test_payloads(spark):
    # Made-up service responses: a good one, an empty data array, truncated JSON and one without meta.
    bodies = [
        '{"meta": {"scheme_name": "Fund A", "fund_house": "H"}, "data": [{"date": "02-01-2024", "nav": "10.5"},'
        ' {"date": "31-02-2024", "nav": "N.A."}], "status": "SUCCESS"}',
        '{"meta": {"scheme_name": "Fund B"}, "data": []}',
        '{"meta": {"scheme_name": "Fund C"}, "data": [{"date": "02-01-2024", "nav": "1',
        '{"data": [{"date": "03-01-2024", "nav": 7.25}]}',
    ]
    rows = [(T(2024, 1, 3), i, f"L{i}", b) for i, b in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, "fetched_at timestamp, scheme_code long, scheme_label string, body string")
    hist = parse_nav_history(payloads).orderBy("scheme_code", F.col("date").asc_nulls_last()).collect()
    assert [(r["scheme_code"], r["date"], r["nav"]) for r in hist] == [
        (0, D(2024, 1, 2), 10.5), (0, None, None), (3, D(2024, 1, 3), 7.25)]
    master = parse_fund_master_payloads(payloads).orderBy("scheme_code").collect()
    assert [r["scheme_code"] for r in master] == [0, 3] and master[1]["scheme_name"] is None
    lists = spark.createDataFrame([('[{"schemeCode": 1, "schemeName": "A"}, {"schemeCode": 2}]',),
                                   ('{"schemeCode": 3}',)], "body string")
    assert sorted(tuple(r) for r in parse_scheme_list(lists).collect()) == [(1, "A"), (2, None)]


def test_asof_pricing_matches_brute_force(spark):
    t0 = T(2024, 1, 1)
    rows = [(1, None, None, None, None, None, "2024-01-02", "10", t0),
            (1, None, None, None, None, None, "2024-01-05", "12", t0)]
    history = clean_nav_history(nav_rows(spark, rows))
    txns = spark.createDataFrame(
        [("A", 1, D(2024, 1, 1), 100.0), ("B", 1, D(2024, 1, 3), 100.0), ("C", 1, D(2024, 1, 9), 120.0),
         ("D", 9, D(2024, 1, 3), 5.0)],
        "transaction_id string, amfi_code long, transaction_date date, amount double")
    got = {r["transaction_id"]: (r["nav_date"], r["nav"], r["units"])
           for r in analytics.price_at_or_before(txns, history).collect()}
    hist = [(r["date"], r["nav"]) for r in history.collect()]
    for tid, code, day, amount in [tuple(r) for r in txns.collect()]:
        candidates = [h for h in hist if code == 1 and h[0] <= day]
        want = max(candidates) if candidates else (None, None)
        assert got[tid][:2] == want
    assert got["C"][2] == 10.0


def test_keep_first_tie_on_landing_time_uses_row_order(spark):
    df = spark.createDataFrame([("k", T(2024, 1, 1), "b"), ("k", T(2024, 1, 1), "a"), ("k", T(2024, 1, 1), None)],
                               "k string, landed_at timestamp, v string")
    out = keep_first(df, ["k"], [F.col("landed_at"), F.col("v").asc_nulls_last()]).collect()
    assert out[0]["v"] == "a"


def test_write_by_key_orders_each_key_newest_first(spark):
    import glob
    import tempfile

    import pyarrow.parquet as pq

    from navwright.sources.sinks import read_by_key_summary, write_by_key

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/by_fund"
    # Fund 1 holds most rows, so its range spans several tasks.
    rows = [(1, D(2020, 1, 1) + dt.timedelta(days=i)) for i in range(3000)] + [(2, D(2021, 5, 1)), (2, D(2021, 5, 3))]
    df = spark.createDataFrame(rows, "amfi_code long, date date").repartition(5)
    write_by_key(df, out, "amfi_code", "date")
    files = sorted(glob.glob(f"{out}/amfi_code=1/*.parquet"))
    dates = [d for f in files for d in pq.read_table(f).column("date").to_pylist()]
    assert dates == sorted(dates, reverse=True) and len(dates) == 3000
    summary = {r["amfi_code"]: tuple(r)[1:] for r in read_by_key_summary(spark, out, "amfi_code", "date").collect()}
    assert summary[2] == (2, D(2021, 5, 3), D(2021, 5, 1))


def test_csv_reader_tokens_quotes_and_headers(spark):
    import tempfile

    from navwright.sources.tables import load_datasets, read_csv_dataset

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/house_aum.csv", "w") as fh:
        fh.write('month,fund_house,aum_crore\n2024-01,"Axis ""Prime"" Fund",#N/A\n2024-02, Axis ,NA\n')
    df = read_csv_dataset(spark, f"{folder}/house_aum.csv")
    rows = [tuple(r) for r in df.select("fund_house", "aum_crore", "month").collect()]
    assert rows == [('Axis "Prime" Fund', None, "2024-01"), (" Axis ", None, "2024-02")]
    status = {r.dataset: r.status for r in load_datasets(spark, folder, ("house_aum", "sip_monthly"), fmt="csv")}
    assert status == {"house_aum": "loaded", "sip_monthly": "missing"}


def test_conform_columns_renames_and_adds(spark):
    df = spark.createDataFrame([("1", "x")], "scheme_code string, name string")
    out = cleaners.conform_columns(df, {"scheme_code": "amfi_code", "absent": "other"}, {"state": "string"})
    assert out.columns == ["amfi_code", "name", "state"] and out.first()["state"] is None


def test_source_order_and_preview(spark):
    import tempfile

    from navwright.operators.quality import preview
    from navwright.sources.tables import with_source_order

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(i,) for i in range(20)], "v int").coalesce(1).write.parquet(f"{folder}/t")
    ordered = with_source_order(spark.read.parquet(f"{folder}/t")).orderBy("_source_order")
    assert [r["v"] for r in ordered.collect()] == list(range(20))
    assert preview(ordered).count() == 5


def test_date_formats_first_match(spark):
    from navwright.functions import to_date_formats

    df = spark.createDataFrame([("2024-03-05",), ("05-03-2024",), ("05-Mar-2024",), ("junk",)], "v string")
    got = values(df.select(to_date_formats(F.col("v"), ["yyyy-MM-dd", "dd-MM-yyyy", "dd-MMM-yyyy"])), 0)
    assert got == [D(2024, 3, 5)] * 3 + [None]


def test_nav_gap_runs_counts_filled_days(spark):
    t0 = T(2024, 1, 1)
    rows = [(1, None, None, None, None, None, d, "10", t0) for d in ("2024-01-05", "2024-01-08", "2024-01-20")]
    history = clean_nav_history(nav_rows(spark, rows))
    runs = [tuple(r) for r in analytics.nav_gap_runs(history).collect()]
    # Friday to Monday leaves two filled days (too short); Monday to the 20th leaves eleven.
    assert runs == [(1, D(2024, 1, 9), D(2024, 1, 19), 11)]


def test_only_texts_with_an_end_to_strip_are_trimmed(spark):
    spaces = [*WHITESPACE, " \t", "  "]
    inner = ["", "x", "a b", "~", "!", "nan", "None", "NA", "é", "\u007f", "\x01", "a b"]
    texts = [a + t + b for t in inner for a in ("", *spaces) for b in ("", *spaces)]
    c = F.col("c")
    rows = spark.createDataFrame([(t,) for t in texts], "c string").select(c, strip_outer(c), normalize_value(c)).collect()
    for text, stripped, value in rows:
        want = text.strip(WHITESPACE)
        assert stripped == want, repr(text)
        assert value == (None if text in NULL_TOKENS or want in STRIPPED_NULL_TOKENS else want), repr(text)
    assert "CASE WHEN" in str(strip_outer(c))

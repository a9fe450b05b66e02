"""Cleaning of CSV files, outcomes of landed rows and the manifest of fund outputs."""

import csv
import glob
import gzip

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from navwright.operators.outcomes import CLEANERS, RULES, judged_rows, outcome_counts, rejected_rows
from navwright.plans.ingest import nav_output_manifest, parse_nav_history
from navwright.plans.landed_files import clean_csv_files, quarantine_rejected_rows
from navwright.plans.pipeline import clean_and_load_star
from navwright.sources.tables import EXPECTED_COLUMNS, read_table, read_written_csv

FILES = {  # made-up rows by column name; other columns stay empty
    "scheme_master": [{"scheme_code": "7.0", "scheme_name": 'A "big", wide\nfund'}, {"scheme_code": "7", "scheme_name": "A"}],
    "nav_rows": [{"scheme_code": "7", "date": "2024-01-02", "nav": "9"}, {"scheme_code": "7", "date": "2024-01-02", "nav": "8"},
                 {"scheme_code": "7", "date": "2024-01-04", "nav": "1"}],
    "house_aum": [{"fund_house": "H", "aum_crore": "5", "month": "2024-01"}] * 2, "sip_monthly": [], "category_flows": [], "folio_counts": [],
    "scheme_returns": [{"scheme_code": "7", "expense_ratio": "2"}, {"scheme_code": "7", "expense_ratio": "1"}],
    "investor_txns": [
        {"transaction_id": "T", "investor_id": "I\r\nJ", "scheme_code": "7", "transaction_type": "sip", "transaction_date": "2024-01-01", "amount": a}
        for a in ("0", "30", "20")],
    "portfolio_holdings": [], "index_benchmarks": [{"scheme_code": "7", "benchmark": "B,C"}],
}


def write_files(folder, files):
    for name, rows in files.items():
        columns = [c for c in reversed(EXPECTED_COLUMNS[name]) if c != "landed_at"]
        with open(folder / f"{name}.csv", "w", newline="") as f:
            writer = csv.DictWriter(f, columns, restval="", lineterminator="\n")
            writer.writeheader()
            writer.writerows(rows)


def test_the_first_row_of_a_csv_file_wins(spark, tmp_path):
    write_files(tmp_path, FILES)
    out = f"{tmp_path}/out"
    got = {r["dataset"]: tuple(r)[1:] for r in clean_csv_files(spark, str(tmp_path), out).collect()}
    assert got == {"scheme_master": (2, 1, None), "nav_rows": (3, 3, 19.0), "house_aum": (2, 1, 5.0), "sip_monthly": (0, 0, None),
                   "category_flows": (0, 0, None), "folio_counts": (0, 0, None), "scheme_returns": (2, 1, 2.0),
                   "investor_txns": (3, 1, 30.0), "portfolio_holdings": (0, 0, None), "index_benchmarks": (1, 1, None)}
    funds = read_written_csv(spark, f"{out}/scheme_master", "amfi_code long, scheme_label string, fund_house string, scheme_type string, "
                             "scheme_category string, scheme_name string, isin_growth string, isin_div_reinvestment string, risk_grade string")
    assert funds.first()["scheme_name"] == 'A "big", wide\nfund'
    trades = read_written_csv(spark, f"{out}/investor_txns", "transaction_id string, investor_id string, amfi_code long")
    assert trades.first()["investor_id"] == "I\r\nJ"


def test_cleaned_csv_is_gzipped_and_keeps_its_header(spark, tmp_path):
    write_files(tmp_path, FILES)
    clean_csv_files(spark, str(tmp_path), f"{tmp_path}/out")
    for name in FILES:
        files = glob.glob(f"{tmp_path}/out/{name}/part-*")
        assert files and all(f.endswith(".csv.gz") for f in files), name
    with gzip.open(glob.glob(f"{tmp_path}/out/house_aum/part-*")[0], "rt") as f:
        assert f.readline() == "fund_house,aum_crore,month\n"


def test_a_missing_csv_file_is_an_error(spark, tmp_path):
    write_files(tmp_path, {k: v for k, v in FILES.items() if k != "sip_monthly"})
    with pytest.raises(AnalysisException):
        clean_csv_files(spark, str(tmp_path), f"{tmp_path}/out")


def test_every_landed_row_has_an_outcome(spark, odd_root, tmp_path):
    counts = {name: {} for name in RULES}
    for r in quarantine_rejected_rows(spark, odd_root, str(tmp_path)).collect():
        counts[r["dataset"]][r["outcome"]] = r["rows"]
    for name, clean in CLEANERS.items():
        raw = read_table(spark, odd_root, name)
        cleaned = clean(raw)
        kept = cleaned.where("NOT nav_filled_flag") if name == "nav_rows" else cleaned
        assert sum(counts[name].values()) == raw.count() and counts[name].get("kept", 0) == kept.count(), name
        rejected = spark.read.parquet(f"{tmp_path}/{name}")
        assert rejected.columns == [*raw.columns, "outcome"]
        by_reason = {r["outcome"]: r["count"] for r in rejected.groupBy("outcome").count().collect()}
        assert by_reason == {k: n for k, n in counts[name].items() if k not in ("kept", "repeat")}


def test_the_first_bad_column_rejects_a_row(spark):
    rows = [("T1", None, "x", "sip", "2024-01-01", "5"), ("T2", "I", "7", "gift", "bad", "5"), ("T3", "I", "7", "SIP", "2024-01-01", " -5 "),
            ("T4", "I", "7", "SIP", "2024-01-01", "5"), ("T4", "I", "7", "SIP", "2024-01-01", "6"), ("T4", "I", "7", "SIP", "2024-01-01", "0")]
    raw = spark.createDataFrame(rows, "transaction_id string, investor_id string, scheme_code string, transaction_type string, "
                                      "transaction_date string, amount string")
    judged = judged_rows(raw, RULES["investor_txns"])
    assert {tuple(r) for r in outcome_counts(judged).collect()} == {
        ("investor_id", 1), ("transaction_type", 1), ("amount", 2), ("kept", 1), ("repeat", 1)}
    assert (" -5 ", "amount") in {(r["amount"], r["outcome"]) for r in rejected_rows(judged).collect()}


def test_each_output_of_the_manifest_holds_one_fund(spark, odd_root, tmp_path):
    history = parse_nav_history(spark, odd_root)
    want = {r[0]: tuple(r)[1:] for r in history.groupBy("scheme_code").agg(F.count(F.lit(1)), F.min("date"), F.max("date")).collect()}
    for _ in range(2):
        manifest = nav_output_manifest(spark, odd_root, str(tmp_path)).collect()
    assert {r["scheme_code"]: (r["records_written"], r["oldest_date"], r["newest_date"]) for r in manifest} == want
    assert len({r["output_path"] for r in manifest}) == len(manifest)
    one = manifest[0]
    back = [r["date"] for r in spark.read.parquet(one["output_path"]).coalesce(1).collect()]
    dates = [d for d in back if d is not None]
    assert len(back) == one["records_written"] and dates == sorted(dates, reverse=True) and back[:len(dates)] == dates


def test_a_strict_load_stops_before_the_star_is_written(spark, odd_root, tmp_path):
    with pytest.raises(ValueError, match="nothing loaded"):
        clean_and_load_star(spark, odd_root, str(tmp_path), strict=True)
    assert (tmp_path / "reports" / "constraint_violations").exists() and not (tmp_path / "star").exists()

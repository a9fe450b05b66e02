"""Streams and the incremental merge on small landed folders: stop, restart and repeat give the batch answer."""

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from navwright.operators import cleaners
from navwright.operators.reports import monthly_transactions_by_type
from navwright.operators.timeseries import clean_nav_history
from navwright.plans.incremental import merge_landed_nav, read_history
from navwright.streaming import feed, payloads, transactions, versioned
from support import canon_rows

T = dt.datetime
TXN_SCHEMA = ("transaction_id string, investor_id string, scheme_code string, transaction_type string, "
              "transaction_date string, amount string, kyc_status string, state string, landed_at timestamp")

# Made-up transactions landing in three files: a late correction of T1 must not replace its first valid row,
# T2's first row is invalid, T4 lands two years after its date.
TXN_FILES = [
    [("T1", "I1", "100101", "SIP", "2024-01-05", "100", "Verified", "Goa", T(2024, 1, 6)),
     ("T2", "I2", "100101", "BUY", "2024-01-05", "N.A.", "Verified", "Goa", T(2024, 1, 6)),
     ("T3", "I3", "100102", "SELL", "2024-02-01", "50.5", "Pending", None, T(2024, 2, 2))],
    [("T1", "I1", "100101", "SIP", "2024-01-05", "999", "Verified", "Goa", T(2024, 3, 1)),
     ("T2", "I2", "100101", "BUY", "2024-01-05", "75", "Verified", "Goa", T(2024, 3, 1)),
     ("T2", "I2", "100101", "BUY", "2024-01-05", "75", "Verified", "Goa", T(2024, 3, 1))],
    [("T4", "I4", "100103", "redeem", "2022-01-10", "20", None, "Kerala", T(2024, 4, 1)),
     ("T5", "I5", "100103", "SWITCH", "2024-04-01", "20", None, "Kerala", T(2024, 4, 1))],
]


def land(spark, rows_per_file, schema, folder):
    for i, rows in enumerate(rows_per_file):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part_{i:03d}")


def test_transaction_stream_restart_equals_batch(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, tgt, cp = f"{run}/landing", f"{run}/target", f"{run}/cp"
    land(spark, TXN_FILES[:1], TXN_SCHEMA, src)
    transactions.start_transaction_stream(spark, src, tgt, cp, with_monthly=True,
                                          max_files_per_trigger=1).awaitTermination()
    land(spark, TXN_FILES[1:], TXN_SCHEMA, f"{src}/later")
    transactions.start_transaction_stream(spark, src, tgt, cp, with_monthly=True,
                                          max_files_per_trigger=1).awaitTermination()
    raw = spark.createDataFrame([r for f in TXN_FILES for r in f], TXN_SCHEMA)
    batch = cleaners.clean_transactions(raw)
    streamed = transactions.emitted_transactions(spark, tgt)
    assert canon_rows(streamed.collect()) == canon_rows(batch.collect())
    by_id = {r["transaction_id"]: r["amount"] for r in streamed.collect()}
    assert by_id == {"T1": 100.0, "T2": 75.0, "T3": 50.5, "T4": 20.0}
    from navwright.operators.star import fact_transactions
    want = monthly_transactions_by_type(fact_transactions(batch))
    assert canon_rows(transactions.monthly_by_type(spark, tgt).collect()) == canon_rows(want.collect())


def test_transaction_stream_keeps_its_ids_on_disk_and_the_session_as_it_was(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(spark, TXN_FILES[:1], TXN_SCHEMA, f"{run}/landing")
    earlier = dict(spark.conf.getAll)
    transactions.start_transaction_stream(spark, f"{run}/landing", f"{run}/t", f"{run}/cp").awaitTermination()
    assert dict(spark.conf.getAll) == earlier
    kept = glob.glob(f"{run}/cp/state/**", recursive=True)
    assert any(f.endswith((".changelog", ".zip")) for f in kept) and not any(f.endswith(".delta") for f in kept)


def test_transaction_stream_does_not_look_up_ids_to_count_them(spark):
    run = tempfile.mkdtemp()
    land(spark, TXN_FILES, TXN_SCHEMA, f"{run}/landing")
    query = transactions.start_transaction_stream(spark, f"{run}/landing", f"{run}/t", f"{run}/cp")
    query.awaitTermination()
    state = [o for p in query.recentProgress for o in p["stateOperators"]]
    assert sum(o["numRowsUpdated"] for o in state) == 4 and all(o["numRowsTotal"] <= 0 for o in state)


def test_transaction_stream_types_each_value_once(spark):
    """A filter on validity would be moved below the typed columns and read every amount and date a second time."""
    landed = spark.createDataFrame(TXN_FILES[0], TXN_SCHEMA)
    plan = transactions.first_new_transactions(landed)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("RLIKE" in f or "amount" in f for f in filters)


def test_payload_upsert_newest_fetch_wins(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "fetched_at timestamp, scheme_code long, scheme_label string, body string"
    body = '{{"meta": {{}}, "data": [{}]}}'
    first = [(T(2024, 1, 5), 1, "L", body.format('{"date": "04-01-2024", "nav": "10"}, {"date": "03-01-2024", "nav": "9"}'))]
    second = [(T(2024, 1, 10), 1, "L", body.format('{"date": "04-01-2024", "nav": "10.5"}')),
              (T(2024, 1, 10), 2, "M", "{not json")]
    land(spark, [first, second], schema, f"{run}/landing")
    payloads.start_payload_stream(spark, f"{run}/landing", f"{run}/t", f"{run}/cp",
                                  max_files_per_trigger=1).awaitTermination()
    got = {(r["amfi_code"], r["date"]): r["nav"] for r in payloads.nav_table(spark, f"{run}/t").collect()}
    assert got == {(1, dt.date(2024, 1, 4)): 10.5, (1, dt.date(2024, 1, 3)): 9.0}


def test_feed_stream_latest_ignores_repeated_files(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up feed files, the second one landed twice.
    files = {"navall_20260101_00.txt": ["Scheme Code;a;b;Name;NAV;Date", "", "100101;X;-;Fund;10.0;01-Jan-2026"],
             "navall_20260102_00.txt": ["100101;X;-;Fund;11.0;02-Jan-2026", "100102;Y;-;Fund B;N.A.;02-Jan-2026"]}
    for copy in ("one", "two"):
        for name, lines in files.items():
            if copy == "two" and name.endswith("01_00.txt"):
                continue
            spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(
                f"{run}/landing/{copy}/{name}")
    feed.start_feed_stream(spark, f"{run}/landing", f"{run}/t", f"{run}/cp").awaitTermination()
    got = [tuple(r) for r in feed.latest_nav(spark, f"{run}/t").collect()]
    assert got == [(100101, dt.date(2026, 1, 2), 11.0)]


@pytest.mark.parametrize("pattern, path", [(feed.FEED_FILE_NAME, "{name}"), ("name=([^/]+)/", "name={name}/part-0.txt")])
def test_the_last_line_of_the_greatest_file_gives_the_nav(spark, tmp_path, pattern, path):
    day = "02-Jan-2026"
    files = {f"navall_20260102_0{k}.txt": [f"1;X;-;A;{k}.5;{day}", f"2;X;-;B;{k}.0;{day}", f"1;X;-;A;{k}.25;{day}"] for k in (2, 0, 3, 1)}
    files["navall_20260102_04.txt"] = [f"3;X;-;C;7;{day}"] * 3000 + [f"3;X;-;C;9;{day}"]
    for name, lines in files.items():
        file = tmp_path / "landing" / path.format(name=name)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        feed.start_feed_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/t", f"{tmp_path}/cp", max_files_per_trigger=2,
                               file_name=pattern).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r["amfi_code"]: r["nav"] for r in feed.latest_nav(spark, f"{tmp_path}/t").collect()} == {1: 3.25, 2: 3.0, 3: 9.0}


def test_huge_amounts_stay_in_the_monthly_totals(spark, tmp_path):
    files = [[("A", "I", "1", "SIP", "2024-01-05", amount, None, None, T(2024, 1, 6))] for amount in ("1e21",)]
    files.append([(k, "I", "1", "SIP", "2024-01-09", "2.5", None, None, T(2024, 1, 9)) for k in ("B", "C")])
    land(spark, files, TXN_SCHEMA, f"{tmp_path}/landing")
    transactions.start_transaction_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/t", f"{tmp_path}/cp", with_monthly=True,
                                          max_files_per_trigger=1).awaitTermination()
    row = transactions.monthly_by_type(spark, f"{tmp_path}/t").first()
    assert (row["transaction_count"], row["total_amount"]) == (3, 1e21)


def test_a_half_written_version_changes_nothing(spark, tmp_path):
    table, jan, feb = str(tmp_path), dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    rows = spark.createDataFrame([(jan, 1), (dt.date(2024, 2, 9), 2)], "date date, v int")
    versioned.publish_months(rows, table, 0, [jan, feb])
    files = sorted(tmp_path.glob("months=0/**/*.parquet"))
    new = spark.createDataFrame([(dt.date(2024, 2, 9), 3)], "date date, v int")
    new.withColumn("month", F.trunc("date", "month")).write.partitionBy("month").parquet(f"{table}/months=1")  # stopped here
    assert {r["v"] for r in versioned.read_months(spark, table, 1).collect()} == {1, 2}
    versioned.publish_months(new, table, 1, [feb])
    assert {r["v"] for r in versioned.read_months(spark, table, 1).collect()} == {1, 3}
    assert {r["v"] for r in versioned.read_months(spark, table, 0).collect()} == {1, 2}
    assert files == sorted(tmp_path.glob("months=0/**/*.parquet"))


def test_incremental_merge_equals_full_clean(spark):
    schema = ("scheme_code long, scheme_label string, scheme_name string, fund_house string, scheme_type string, "
              "scheme_category string, date string, nav string, landed_at timestamp")
    rows = [
        (1, "L", None, "H", "O", "Equity", "2024-01-03", "10", T(2024, 1, 3)),
        (1, "L", None, "H", "O", "Equity", "2024-01-08", "12", T(2024, 1, 8)),
        (1, "L", "Fund", "H", "O", "Equity", "2024-01-05", "11", T(2024, 2, 1)),   # late: replaces a filled day
        (1, "L", "Fund", "H", "O", "Equity", "2024-01-03", "99", T(2024, 2, 1)),   # revision: the first stays
        (1, "L", "Fund", "H", "O", "Equity", "2024-01-01", "9", T(2024, 3, 1)),    # extends the range back
        (2, None, "Other", None, None, None, "2024-01-10", "5", T(2024, 3, 1)),
    ]
    raw = spark.createDataFrame(rows, schema)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history"
    for cut in (T(2024, 1, 5), T(2024, 2, 15), None):
        merge_landed_nav(spark, raw, target, up_to=cut)
    runs = len(glob.glob(f"{target}/history/months=*"))
    merge_landed_nav(spark, raw, target)
    assert len(glob.glob(f"{target}/history/months=*")) == runs == 3
    merged = read_history(spark, target)
    assert canon_rows(merged.collect()) == canon_rows(clean_nav_history(raw).collect())
    assert merged.where(F.col("amfi_code") == 1).count() == 8
    later = raw.limit(1).select(*[F.lit(v).cast(raw.schema[c].dataType).alias(c) for c, v in zip(raw.columns, (
        2, None, "Other", None, None, None, "2024-02-03", "6", T(2024, 4, 1)))])
    merge_landed_nav(spark, raw.union(later), target)
    assert canon_rows(read_history(spark, target).collect()) == canon_rows(clean_nav_history(raw.union(later)).collect())
    merge_landed_nav(spark, raw.union(later).union(later.withColumn("date", F.lit("2024-02-04")).withColumn(
        "landed_at", F.lit(T(2024, 5, 1)))), target)
    assert glob.glob(f"{target}/history/months=5/month=*") == [f"{target}/history/months=5/month=2024-02-01"]

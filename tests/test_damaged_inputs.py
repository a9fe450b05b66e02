"""Quality jobs report damaged or incomplete datasets and still return every other row."""

import os
import shutil

from pyspark.sql import functions as F

from navwright.plans import quality


def _damaged(spark, small_root, folder) -> str:
    root = str(folder)
    for name in ("house_aum", "sip_monthly", "nav_rows"):
        shutil.copy(f"{small_root}/{name}.parquet", root)
    spark.read.parquet(f"{small_root}/scheme_master.parquet").drop("scheme_code").write.parquet(f"{root}/scheme_master.parquet")
    spark.read.parquet(f"{small_root}/folio_counts.parquet").repartition(2).write.parquet(f"{root}/folio_counts.parquet")
    part = sorted(f for f in os.listdir(f"{root}/folio_counts.parquet") if f.startswith("part-"))[1]
    with open(f"{root}/folio_counts.parquet/{part}", "wb") as out:
        out.write(b"deliberately damaged for this test")
    crc = f"{root}/folio_counts.parquet/.{part}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    return root


def test_one_damaged_part_leaves_the_other_datasets(spark, small_root, tmp_path):
    status = {r["dataset"]: (r["status"], r["rows"]) for r in quality.load_dataset_status(
        spark, _damaged(spark, small_root, tmp_path)).collect()}
    assert status["folio_counts"] == ("error", None)
    assert status["investor_txns"] == ("missing", None)
    assert status["house_aum"][0] == "loaded" and status["house_aum"][1] > 0


def test_master_without_its_key_is_a_finding(spark, small_root, tmp_path):
    root = _damaged(spark, small_root, tmp_path)
    shutil.rmtree(f"{root}/folio_counts.parquet")
    found = quality.profile_raw_datasets(spark, root).where(F.col("check") == "expected_column").collect()
    assert {r["column"]: r["value"] for r in found}["scheme_code"] == 0


def test_two_runs_stay_readable(spark, small_root):
    first = quality.profile_raw_datasets(spark, small_root)
    rows = first.count()
    quality.profile_raw_datasets(spark, small_root)
    assert first.count() == rows


def test_investor_estimates_lie_within_a_twentieth(spark, small_root):
    from navwright.plans import analytics

    both = analytics.approx_distinct_investors_per_fund_month(spark, small_root).join(
        analytics.distinct_investors_per_fund_month(spark, small_root), ["amfi_code", "month"])
    wrong = both.where(F.abs(F.col("investors_estimate") - F.col("investors")) > 0.05 * F.col("investors"))
    assert both.count() > 100 and wrong.count() == 0

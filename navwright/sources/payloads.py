"""Landed JSON payloads of a NAV service and of scheme lists.

A NAV payload body looks like ``{"meta": {...}, "data": [{"date": "dd-MM-yyyy",
"nav": "text"}], "status": ...}``. Bodies are parsed with a declared schema
(``from_json``), so a truncated or malformed body yields nulls instead of
failing the job, and every leaf is read as text: a number landed where text
was expected keeps its JSON spelling. A payload is usable when its body
parses and its ``data`` array is non-empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navwright.functions import to_day_month_year, to_number

META_FIELDS = ("fund_house", "scheme_type", "scheme_category", "scheme_code", "scheme_name", "isin_growth",
               "isin_div_reinvestment")

NAV_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("meta", T.StructType([T.StructField(f, T.StringType()) for f in META_FIELDS])),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("date", T.StringType()),
        T.StructField("nav", T.StringType()),
    ]))),
    T.StructField("status", T.StringType()),
])

# Columns of a landed payload table.
PAYLOAD_TABLE_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("scheme_code", T.LongType()),
    T.StructField("scheme_label", T.StringType()),
    T.StructField("body", T.StringType()),
])

SCHEME_LIST_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("schemeCode", T.LongType()),
    T.StructField("schemeName", T.StringType()),
]))


def usable_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows whose body parses with a non-empty ``data`` array, with the parsed body as ``_p``."""
    parsed = payloads.withColumn("_p", F.from_json(F.col("body"), NAV_PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"}))
    return parsed.where(F.size(F.col("_p.data")) > 0)


def parse_nav_history(payloads: DataFrame) -> DataFrame:
    """One row per data element of every usable payload; bad dates and NAVs become null and stay."""
    usable = usable_payloads(payloads)
    rows = usable.select("scheme_code", "scheme_label", "fetched_at", F.col("_p.meta").alias("_meta"),
                         F.explode(F.col("_p.data")).alias("_obs"))
    return rows.select(
        "scheme_code", "scheme_label",
        F.col("_meta.scheme_name").alias("scheme_name"),
        F.col("_meta.fund_house").alias("fund_house"),
        F.col("_meta.scheme_type").alias("scheme_type"),
        F.col("_meta.scheme_category").alias("scheme_category"),
        to_day_month_year(F.col("_obs.date")).alias("date"),
        to_number(F.col("_obs.nav")).alias("nav"),
        "fetched_at",
    )


def parse_fund_master_payloads(payloads: DataFrame) -> DataFrame:
    """One fund-master row per usable payload from its metadata; absent keys are null."""
    usable = usable_payloads(payloads)
    return usable.select(
        "scheme_code", "scheme_label",
        *[F.col(f"_p.meta.{f}").alias(f) for f in ("fund_house", "scheme_type", "scheme_category", "scheme_name",
                                                   "isin_growth", "isin_div_reinvestment")],
        "fetched_at",
    )


def parse_scheme_list(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Scheme-list payloads (JSON arrays of ``{schemeCode, schemeName}``) to one row per element.

    A body that is not a JSON array of objects gives no rows.
    """
    is_array = F.regexp_like(F.col(body), F.lit(r"^\s*\["))
    parsed = payloads.where(is_array).select(F.explode(F.from_json(F.col(body), SCHEME_LIST_SCHEMA)).alias("_e"))
    return parsed.where(F.col("_e").isNotNull()).select(
        F.col("_e.schemeCode").alias("scheme_code"), F.col("_e.schemeName").alias("scheme_name"))


def fetch_summary(history: DataFrame) -> DataFrame:
    """Per fund with a usable payload: metadata of its latest payload and what was fetched.

    ``records_fetched`` counts every parsed row (nulls and repeats included);
    ``latest_nav`` is the NAV on the latest valid date from the latest payload
    holding that date. One grouped pass.
    """
    meta = F.struct("scheme_label", F.col("scheme_name").alias("api_scheme_name"), "fund_house", "scheme_type",
                    "scheme_category")
    agg = history.groupBy("scheme_code").agg(
        F.max_by(meta, F.col("fetched_at")).alias("_meta"),
        F.count(F.lit(1)).alias("records_fetched"),
        F.max("date").alias("latest_date"),
        F.max_by("nav", F.when(F.col("date").isNotNull(), F.struct("date", "fetched_at"))).alias("latest_nav"),
    )
    return agg.select("scheme_code", "_meta.*", "records_fetched", "latest_date", "latest_nav")

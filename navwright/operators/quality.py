"""Data-quality checks that return DataFrames instead of printing.

Each check is one aggregation per dataset (all columns at once), unioned
into one result, so a profile of ten datasets is one Spark job rather than
one job per column. Star constraints are counted per table in a single pass
plus one anti-join per foreign key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navwright.functions import PLAIN_NUMBER, normalize_value, to_iso_date, to_month
from navwright.operators.cleaners import KYC_STATUSES, STANDARD_TYPES, code_of, normalize_text
from navwright.operators.dedup import content_keys


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def type_name(dt: T.DataType) -> str:
    """Stored type name: ``string``, ``bigint``, ``timestamp`` and so on."""
    name = dt.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """The first rows of a dataset, by landing time where it has one."""
    return (df.orderBy("landed_at") if "landed_at" in df.columns else df).limit(rows)


def preview_cells(df: DataFrame, rows: int = 5) -> DataFrame:
    """``position``, ``column_name`` and ``value`` (as text, times in UTC) of every cell of the first rows."""
    texts = {c: F.to_utc_timestamp(F.col(f"`{c}`"), F.current_timezone()) if kind == "timestamp" else F.col(f"`{c}`")
             for c, kind in df.dtypes}
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), text.cast("string").alias("value"))
                      for c, text in texts.items()])
    landed = F.col("landed_at") if "landed_at" in df.columns else F.lit(0)
    first = preview(df, rows).agg(F.sort_array(F.collect_list(F.struct(landed.alias("landed"), cells.alias("cells")))).alias("rows"))
    return first.select(F.posexplode("rows")).select((F.col("pos") + 1).alias("position"), F.inline("col.cells"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: rows, and rows beyond the first among rows equal in every column (nulls equal)."""
    groups = df.groupBy(*content_keys(df, df.columns)).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").cast("bigint").alias("rows"),
                      F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows")).select(
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        F.coalesce("duplicate_rows", F.lit(0).cast("bigint")).alias("duplicate_rows"))


def duplicate_rows_report(datasets: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in datasets.items():
        parts.append(duplicate_rows(df).select(
            F.lit(name).alias("dataset"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"),
            "duplicate_rows", (F.col("rows") - F.col("duplicate_rows")).alias("distinct_rows")))
    return _union(parts)


def _is_number_text(c: Column) -> Column:
    return c.rlike(PLAIN_NUMBER)


def _is_date_text(c: Column) -> Column:
    return to_iso_date(c).isNotNull() | to_month(c).isNotNull()


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column: stored type, nulls after normalising, values reading as numbers or as dates."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            v = normalize_value(c)
            nulls, numbers, dates = v.isNull(), v.isNotNull() & _is_number_text(v), v.isNotNull() & _is_date_text(v)
        elif isinstance(f.dataType, T.NumericType):
            nulls, numbers, dates = c.isNull(), c.isNotNull(), F.lit(False)
        elif isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            nulls, numbers, dates = c.isNull(), F.lit(False), c.isNotNull()
        else:
            nulls, numbers, dates = c.isNull(), F.lit(False), F.lit(False)
        aggs.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(type_name(f.dataType)).alias("data_type"),
            F.count_if(nulls).alias("null_count"), F.count_if(numbers).alias("numeric_count"),
            F.count_if(dates).alias("date_count")))
    one = df.agg(F.array(*aggs).alias("_cols"))
    return one.select(F.lit(name).alias("dataset"), F.inline("_cols"))


def column_profiles(datasets: Mapping[str, DataFrame]) -> DataFrame:
    return _union([column_profile(n, d) for n, d in datasets.items()])


def missing_values(name: str, df: DataFrame) -> DataFrame:
    """Per column, values the text rule makes null (plain nulls for non-text columns)."""
    prof = column_profile(name, df)
    return prof.select("dataset", "column_name", "null_count")


def domain_columns(df: DataFrame) -> list[str]:
    fixed = [c for c in ("fund_house", "scheme_type", "scheme_category") if c in df.columns]
    return fixed + [c for c in df.columns if "risk" in c and c not in fixed]


def column_domains(master: DataFrame) -> DataFrame:
    """Distinct non-null values, with their row counts, of house, type, category and risk columns."""
    cols = domain_columns(master)
    norm = normalize_text(master.select(*cols))
    long = norm.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("_kv"))
    return long.select("_kv.*").where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"))


MASTER_KEY_COLUMNS = ("scheme_code", "fund_house", "scheme_type", "scheme_category")
CHECK_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("severity", T.StringType()),
])


def check_columns(spark: SparkSession, present: Mapping[str, list[str] | None],
                  expected: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """One row per dataset and expected column, from schemas only (no data is read)."""
    rows = []
    for dataset, cols in expected.items():
        have = set(present.get(dataset) or [])
        for c in cols:
            ok = c in have
            if ok:
                severity = "info"
            elif dataset == "scheme_master" and c == "risk_grade":
                severity = "note"
            else:
                severity = "anomaly"
            rows.append((dataset, c, ok, severity))
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def key_coverage(master: DataFrame, nav_rows: DataFrame) -> DataFrame:
    """Codes on one side only: master codes missing from history, and history codes not in the master."""
    norm = normalize_text(master.select("scheme_code"))
    m = norm.select(code_of(norm).alias("amfi_code")).where(F.col("amfi_code").isNotNull()).distinct()
    h = nav_rows.select(code_of(nav_rows).alias("amfi_code")).where(F.col("amfi_code").isNotNull()).distinct()
    both = m.withColumn("_m", F.lit(True)).join(h.withColumn("_h", F.lit(True)), "amfi_code", "full_outer")
    return both.where(F.col("_m").isNull() | F.col("_h").isNull()).select(
        "amfi_code", F.when(F.col("_h").isNull(), F.lit("missing_from_history")).otherwise(
            F.lit("extra_in_history")).alias("side"))


PRIMARY_KEYS = {
    "dim_fund": "amfi_code",
    "dim_date": "date_key",
    "fact_transactions": "transaction_id",
    "fact_nav": "nav_id",
    "fact_performance": "performance_id",
    "fact_aum": "aum_id",
}
FOREIGN_KEYS = {
    "fact_nav": (("amfi_code", "dim_fund", "amfi_code"), ("date_key", "dim_date", "date_key")),
    "fact_transactions": (("amfi_code", "dim_fund", "amfi_code"), ("transaction_date_key", "dim_date", "date_key")),
    "fact_performance": (("amfi_code", "dim_fund", "amfi_code"),),
    "fact_aum": (("amfi_code", "dim_fund", "amfi_code"), ("month_date_key", "dim_date", "date_key")),
}
NOT_NULL = {
    "dim_date": ("full_date",),
    "fact_nav": ("amfi_code", "date_key", "nav"),
    "fact_transactions": ("amfi_code",),
    "fact_performance": ("amfi_code",),
    "fact_aum": ("amfi_code", "month_date_key"),
}


def _value_checks(table: str) -> dict[str, Column]:
    """Value checks per table; a null passes."""
    if table == "fact_nav":
        return {"nav": ~(F.col("nav") > 0)}
    if table == "fact_transactions":
        return {"transaction_type": ~F.col("transaction_type").isin(*STANDARD_TYPES),
                "amount": ~(F.col("amount") > 0),
                "kyc_status": ~F.col("kyc_status").isin(*KYC_STATUSES)}
    if table == "fact_performance":
        return {"expense_ratio": ~F.col("expense_ratio").between(0.1, 2.5)}
    if table == "fact_aum":
        return {"aum_crore": ~(F.col("aum_crore") > 0)}
    return {}


def check_constraints(star: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rule, violations) for keys, references, not-null rules and value checks."""
    parts = []
    for table, df in star.items():
        counts = [F.struct(F.lit("pk").alias("rule"),
                           (F.count(F.lit(1)) - F.count_distinct(PRIMARY_KEYS[table])).alias("violations"))]
        counts += [F.struct(F.lit(f"not_null:{c}").alias("rule"), F.count_if(F.col(c).isNull()).alias("violations"))
                   for c in NOT_NULL.get(table, ())]
        counts += [F.struct(F.lit(f"check:{c}").alias("rule"), F.count_if(F.coalesce(bad, F.lit(False))).alias(
            "violations")) for c, bad in _value_checks(table).items()]
        parts.append(df.agg(F.array(*counts).alias("_r")).select(F.lit(table).alias("table_name"), F.inline("_r")))
        for column, ref_table, ref_column in FOREIGN_KEYS.get(table, ()):
            ref = star[ref_table].select(F.col(ref_column).alias(column)).distinct()
            values = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
            orphans = values.join(ref, column, "left_anti")
            parts.append(orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit(f"fk:{column}").alias("rule"), "violations"))
    return _union(parts).select("table_name", "rule", F.col("violations").cast("bigint"))


FINDING_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("value", T.LongType()),
])


def _severity() -> Column:
    check, value = F.col("check"), F.col("value")
    return (F.when(check.isin("rows", "columns") & (value == 0), F.lit("anomaly"))
            .when(check.isin("duplicate_rows", "missing_values") & (value > 0), F.lit("anomaly"))
            .when((check == "expected_column") & (value == 0), F.lit("anomaly"))
            .when((check == "missing_from_history") & (value > 0), F.lit("fail"))
            .when((check == "risk_columns") & (value == 0), F.lit("note"))
            .when(check == "load_status", F.lit("fail"))
            .otherwise(F.lit("info")))


def quality_findings(spark: SparkSession, loaded: Mapping[str, DataFrame], not_loaded: Mapping[str, str]) -> DataFrame:
    """One report of findings (dataset, check, column, value, severity) over all datasets."""
    parts = []
    for name, df in loaded.items():
        counts = [F.struct(F.lit(c).alias("check"), F.lit(None).cast("string").alias("column"), F.col(c).alias("value"))
                  for c in ("rows", "duplicate_rows")]
        parts.append(duplicate_rows(df).select(F.lit(name).alias("dataset"), F.inline(F.array(*counts))))
        parts.append(spark.createDataFrame([(name, "columns", None, len(df.columns))], FINDING_SCHEMA))
        parts.append(missing_values(name, df).select(
            "dataset", F.lit("missing_values").alias("check"), F.col("column_name").alias("column"),
            F.col("null_count").alias("value")))
    for name, status in not_loaded.items():
        parts.append(spark.createDataFrame([(name, "load_status", status, 0)], FINDING_SCHEMA))
    master = loaded.get("scheme_master")
    if master is not None:
        rows = [("scheme_master", "expected_column", c, int(c in master.columns)) for c in MASTER_KEY_COLUMNS]
        rows.append(("scheme_master", "risk_columns", None, sum("risk" in c for c in master.columns)))
        parts.append(spark.createDataFrame(rows, FINDING_SCHEMA))
        if "nav_rows" in loaded and all("scheme_code" in df.columns for df in (master, loaded["nav_rows"])):
            sides = key_coverage(master, loaded["nav_rows"]).groupBy("side").count()
            for side, dataset in (("missing_from_history", "scheme_master"), ("extra_in_history", "nav_rows")):
                parts.append(sides.where(F.col("side") == side).agg(F.sum("count").alias("value")).select(
                    F.lit(dataset).alias("dataset"), F.lit(side).alias("check"),
                    F.lit(None).cast("string").alias("column"),
                    F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value")))
    findings = _union([p.select("dataset", "check", "column", F.col("value").cast("bigint")) for p in parts])
    return findings.withColumn("severity", _severity())

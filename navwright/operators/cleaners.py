"""The ten dataset cleaners.

Each cleaner takes the landed DataFrame and returns the cleaned one. All
follow the same steps: normalise text, coerce types, drop rows that fail the
required and positive rules, then deduplicate. Validation always comes
before deduplication, so the first *valid* row of a key wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navwright.functions import (
    normalize_value,
    to_iso_date,
    to_key,
    to_month,
    to_number,
)
from navwright.operators.dedup import distinct_rows, keep_first, row_order

# Landed transaction-type spellings, upper-cased, and the standard type each maps to.
TRANSACTION_TYPES = {
    "BUY": "Lumpsum",
    "PURCHASE": "Lumpsum",
    "LUMPSUM": "Lumpsum",
    "LUMP SUM": "Lumpsum",
    "SIP": "SIP",
    "SELL": "Redemption",
    "REDEEM": "Redemption",
    "REDEMPTION": "Redemption",
}
STANDARD_TYPES = ("SIP", "Lumpsum", "Redemption")
KYC_STATUSES = ("Verified", "Pending", "Rejected")
DEFAULT_KYC = "Pending"


def normalize_text(df: DataFrame) -> DataFrame:
    """Apply the null-token and outer-whitespace rule to every text column; other columns pass."""
    return df.select(*[
        normalize_value(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def conform_columns(df: DataFrame, renames: dict[str, str] | None = None,
                    optional: dict[str, str] | None = None) -> DataFrame:
    """Rename columns that are present and add absent optional ones as typed nulls.

    ``optional`` maps a column name to its Spark type name. A rename of an
    absent column is a no-op.
    """
    present = {old: new for old, new in (renames or {}).items() if old in df.columns}
    out = df.withColumnsRenamed(present) if present else df
    for name, dtype in (optional or {}).items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(dtype))
    return out


def code_of(df: DataFrame, column: str = "scheme_code") -> Column:
    """A scheme code as bigint, whether landed as text or as a number."""
    numeric = not isinstance(df.schema[column].dataType, T.StringType)
    return to_key(F.col(column), numeric_input=numeric)


def standard_transaction_type(c: Column) -> Column:
    """Upper-cased spelling mapped to SIP, Lumpsum or Redemption, else null."""
    upper = F.upper(c)
    out = None
    for standard in STANDARD_TYPES:
        spellings = [k for k, v in TRANSACTION_TYPES.items() if v == standard]
        cond = upper.isin(*spellings)
        out = F.when(cond, F.lit(standard)) if out is None else out.when(cond, F.lit(standard))
    return out


def restrict_kyc(c: Column) -> Column:
    """KYC status kept when exactly Verified, Pending or Rejected, else Pending (null included)."""
    return F.when(c.isin(*KYC_STATUSES), c).otherwise(F.lit(DEFAULT_KYC))


def risk_grade(category: Column) -> Column:
    """Risk implied by a category: equity first, then debt, else Not Available."""
    lowered = F.lower(category)
    return (
        F.when(lowered.contains("equity"), F.lit("Very High"))
        .when(lowered.contains("debt"), F.lit("Low to Moderate"))
        .otherwise(F.lit("Not Available"))
    )


def return_anomaly(total_return: Column) -> Column:
    """Total return below -100 or above 1000; false when null."""
    return F.coalesce((total_return < -100) | (total_return > 1000), F.lit(False))


def expense_anomaly(expense_ratio: Column) -> Column:
    """Expense ratio outside [0.1, 2.5] inclusive; true when null."""
    return F.coalesce(~expense_ratio.between(0.1, 2.5), F.lit(True))


def clean_fund_master(raw: DataFrame) -> DataFrame:
    """One row per scheme code: the first landed row, ties to the smallest row.

    ``risk_grade`` is derived from the category only when the column is absent.
    """
    df = normalize_text(raw)
    if "risk_grade" not in df.columns:
        df = df.withColumn("risk_grade", risk_grade(F.col("scheme_category")))
    df = df.withColumn("amfi_code", code_of(df)).where(F.col("amfi_code").isNotNull())
    order = row_order(df, ["landed_at"], exclude=["amfi_code"])
    df = keep_first(df, ["amfi_code"], order)
    return df.select("amfi_code", "scheme_label", "fund_house", "scheme_type", "scheme_category", "scheme_name",
                     "isin_growth", "isin_div_reinvestment", "risk_grade")


def valid_nav_rows(raw: DataFrame) -> DataFrame:
    """NAV rows normalised and typed: date cut to its day, NAV as double; no row dropped."""
    df = normalize_text(raw)
    return df.select(
        code_of(df).alias("amfi_code"),
        *[c for c in ("scheme_label", "scheme_name", "fund_house", "scheme_type", "scheme_category") if c in df.columns],
        to_iso_date(F.col("date")).alias("date"),
        to_number(F.col("nav")).alias("nav"),
        *[c for c in ("landed_at",) if c in df.columns],
    )


def clean_aum(raw: DataFrame) -> DataFrame:
    df = normalize_text(raw)
    df = df.select("fund_house", to_number(F.col("aum_crore")).alias("aum_crore"),
                   to_month(F.col("month")).alias("month"))
    df = df.na.drop(subset=["fund_house", "aum_crore", "month"]).where(F.col("aum_crore") > 0)
    return distinct_rows(df)


def clean_monthly_sip(raw: DataFrame) -> DataFrame:
    df = normalize_text(raw)
    df = df.select(to_month(F.col("month")).alias("month"),
                   to_number(F.col("sip_contribution_crore")).alias("sip_contribution_crore"),
                   to_number(F.col("sip_accounts_lakh")).alias("sip_accounts_lakh"))
    df = df.na.drop().where((F.col("sip_contribution_crore") > 0) & (F.col("sip_accounts_lakh") > 0))
    return distinct_rows(df)


def clean_category_inflows(raw: DataFrame) -> DataFrame:
    """Null and negative flows stay; the reported net is not recomputed."""
    df = normalize_text(raw)
    df = df.select("scheme_category", to_month(F.col("month")).alias("month"),
                   *[to_number(F.col(c)).alias(c) for c in
                     ("gross_inflow_crore", "gross_outflow_crore", "net_inflow_crore")])
    return distinct_rows(df.na.drop(subset=["scheme_category", "month"]))


def clean_folio_count(raw: DataFrame) -> DataFrame:
    df = normalize_text(raw)
    df = df.select(code_of(df).alias("amfi_code"), "scheme_name", "fund_house",
                   to_number(F.col("folio_count")).try_cast("bigint").alias("folio_count"),
                   to_month(F.col("month")).alias("month"))
    df = df.na.drop(subset=["amfi_code", "folio_count", "month"]).where(F.col("folio_count") > 0)
    return distinct_rows(df)


PERFORMANCE_MEASURES = ("latest_nav", "first_nav", "one_year_return_percent", "three_year_return_percent",
                        "total_return_percent", "expense_ratio")


def clean_scheme_performance(raw: DataFrame) -> DataFrame:
    """One row per fund with two anomaly flags; flagged rows stay.

    A missing ``expense_ratio`` column is read as null, so its flag is true.
    """
    df = conform_columns(normalize_text(raw), optional={"expense_ratio": "string"})
    df = df.withColumn("amfi_code", code_of(df)).where(F.col("amfi_code").isNotNull())
    order = row_order(df, ["landed_at"], exclude=["amfi_code"])
    df = keep_first(df, ["amfi_code"], order)
    df = df.select("amfi_code", *[to_number(F.col(c)).alias(c) for c in PERFORMANCE_MEASURES])
    return df.withColumns({
        "return_anomaly_flag": return_anomaly(F.col("total_return_percent")),
        "expense_ratio_anomaly_flag": expense_anomaly(F.col("expense_ratio")),
    })


def standardize_transactions(raw: DataFrame) -> DataFrame:
    """Transactions typed and standardised, with a ``_valid`` flag, before deduplication.

    Keeps ``landed_at`` and the normalised landed columns used for ordering.
    Missing ``kyc_status`` or ``state`` columns are read as null.
    """
    df = conform_columns(normalize_text(raw), optional={"kyc_status": "string", "state": "string"})
    typed = df.select(
        "*",
        code_of(df).alias("_code"),
        standard_transaction_type(F.col("transaction_type")).alias("_type"),
        to_iso_date(F.col("transaction_date")).alias("_date"),
        to_number(F.col("amount")).alias("_amount"),
    )
    valid = (F.col("transaction_id").isNotNull() & F.col("investor_id").isNotNull() & F.col("_code").isNotNull()
             & F.col("_type").isNotNull() & F.col("_date").isNotNull() & F.coalesce(F.col("_amount") > 0, F.lit(False)))
    return typed.withColumn("_valid", valid)


def transaction_order() -> list[Column]:
    """Landing time. Rows with one id and landing time are copies, so no other column is needed to tell them apart."""
    return [F.col("landed_at").asc_nulls_last()]


def shape_transactions(typed: DataFrame, *also: str) -> DataFrame:
    """The columns of cleaned transactions, and ``also`` others."""
    return typed.select(
        "transaction_id", "investor_id", F.col("_code").alias("amfi_code"),
        F.col("_type").alias("transaction_type"), F.col("_date").alias("transaction_date"),
        F.col("_amount").alias("amount"), restrict_kyc(F.col("kyc_status")).alias("kyc_status"), "state", *also)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """One row per transaction id: its first valid row by landing time.

    Codes unknown to the fund master stay; ``state`` is not validated.
    """
    typed = standardize_transactions(raw)
    first = keep_first(typed, ["transaction_id"], transaction_order(), valid="_valid")
    return shape_transactions(first)


def clean_holdings(raw: DataFrame) -> DataFrame:
    """No upper bound on weights; a stock may repeat within a fund."""
    df = normalize_text(raw)
    df = df.select(code_of(df).alias("amfi_code"), "scheme_name", "stock_name", "sector",
                   to_number(F.col("holding_percent")).alias("holding_percent"))
    df = df.na.drop(subset=["amfi_code", "holding_percent", "stock_name", "sector"]).where(
        F.col("holding_percent") > 0)
    return distinct_rows(df)


def clean_benchmark(raw: DataFrame) -> DataFrame:
    """One row per fund and benchmark; null returns stay."""
    df = normalize_text(raw)
    df = df.withColumn("amfi_code", code_of(df)).na.drop(subset=["amfi_code", "benchmark"])
    order = row_order(df, ["landed_at"], exclude=["amfi_code"])
    df = keep_first(df, ["amfi_code", "benchmark"], order)
    return df.select("amfi_code", "scheme_name", "benchmark",
                     to_number(F.col("benchmark_return_1y_percent")).alias("benchmark_return_1y_percent"),
                     to_number(F.col("benchmark_return_3y_percent")).alias("benchmark_return_3y_percent"))

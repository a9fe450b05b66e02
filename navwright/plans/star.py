"""Star-schema jobs: dimensions and facts built from the landed tables.

``build_star`` assembles all six tables lazily from one set of cleaned
inputs. Reports do not read surrogate ids, so ``with_ids=False`` skips the
sort that numbers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.functions import date_key
from navwright.operators import cleaners, star
from navwright.operators.timeseries import clean_nav_history, daily_nav, history_bounds
from navwright.plans import sqltext as q
from navwright.session import checkpoint_root
from navwright.sources.tables import read_table


class CleanInputs:
    """The cleaned datasets of one root, built lazily and once each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def use(self, **frames: DataFrame) -> "CleanInputs":
        """Take already cleaned datasets (for example re-read staging tables) instead of rebuilding them."""
        self._cache.update(frames)
        return self

    def _get(self, name: str, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def funds(self) -> DataFrame:
        return self._get("funds", lambda: cleaners.clean_fund_master(self.raw("scheme_master")))

    @property
    def nav(self) -> DataFrame:
        return self._get("nav", lambda: clean_nav_history(self.raw("nav_rows")))

    @property
    def daily_nav(self) -> DataFrame:
        """The NAV history without scheme metadata; taken from the full one where that was given."""
        return self._cache["nav"] if "nav" in self._cache else self._get(
            "daily_nav", lambda: daily_nav(self.raw("nav_rows")))

    @property
    def nav_bounds(self) -> DataFrame | None:
        """Each fund's first and last NAV day from the landed rows; None where only the history itself was given."""
        return self._cache["nav_bounds"] if "nav_bounds" in self._cache else None if "nav" in self._cache else history_bounds(self.raw("nav_rows"))

    @property
    def aum(self) -> DataFrame:
        return self._get("aum", lambda: cleaners.clean_aum(self.raw("house_aum")))

    @property
    def sip(self) -> DataFrame:
        return self._get("sip", lambda: cleaners.clean_monthly_sip(self.raw("sip_monthly")))

    @property
    def flows(self) -> DataFrame:
        return self._get("flows", lambda: cleaners.clean_category_inflows(self.raw("category_flows")))

    @property
    def folios(self) -> DataFrame:
        return self._get("folios", lambda: cleaners.clean_folio_count(self.raw("folio_counts")))

    @property
    def performance(self) -> DataFrame:
        return self._get("performance", lambda: cleaners.clean_scheme_performance(self.raw("scheme_returns")))

    @property
    def transactions(self) -> DataFrame:
        return self._get("transactions", lambda: cleaners.clean_transactions(self.raw("investor_txns")))

    @property
    def holdings(self) -> DataFrame:
        return self._get("holdings", lambda: cleaners.clean_holdings(self.raw("portfolio_holdings")))

    @property
    def benchmarks(self) -> DataFrame:
        return self._get("benchmarks", lambda: cleaners.clean_benchmark(self.raw("index_benchmarks")))


def fact_nav_rows(nav: DataFrame) -> DataFrame:
    """The NAV fact's columns without the surrogate id."""
    return nav.select("amfi_code", date_key(F.col("date")).alias("date_key"), "nav",
                      F.col("nav_filled_flag").cast("int").alias("nav_filled_flag"))


def fact_aum_rows(aum: DataFrame, funds: DataFrame) -> DataFrame:
    """The AUM fact's columns without the surrogate id."""
    houses = funds.select("amfi_code", "fund_house").where(F.col("fund_house").isNotNull())
    return aum.join(houses, "fund_house").select("amfi_code", date_key(F.col("month")).alias("month_date_key"),
                                                 "aum_crore")


def fact_performance_rows(performance: DataFrame) -> DataFrame:
    return performance.select(
        "amfi_code", "latest_nav", "first_nav", "one_year_return_percent", "three_year_return_percent",
        "total_return_percent", "expense_ratio",
        F.col("return_anomaly_flag").cast("int").alias("return_anomaly_flag"),
        F.col("expense_ratio_anomaly_flag").cast("int").alias("expense_ratio_anomaly_flag"))


def build_star(inputs: CleanInputs, with_ids: bool = True) -> dict[str, DataFrame]:
    """The six star tables over one set of cleaned inputs."""
    if with_ids:
        nav_fact = star.fact_nav(inputs.daily_nav, inputs.nav_bounds)
        perf_fact = star.fact_performance(inputs.performance)
        aum_fact = star.fact_aum(inputs.aum, inputs.funds)
    else:
        nav_fact = fact_nav_rows(inputs.daily_nav)
        perf_fact = fact_performance_rows(inputs.performance)
        aum_fact = fact_aum_rows(inputs.aum, inputs.funds)
    return {
        "dim_fund": star.dim_fund(inputs.funds),
        "dim_date": star.dim_date(inputs.daily_nav, inputs.transactions, inputs.aum),
        "fact_nav": nav_fact,
        "fact_transactions": star.fact_transactions(inputs.transactions),
        "fact_performance": perf_fact,
        "fact_aum": aum_fact,
    }


def star_to_check(inputs: CleanInputs) -> dict[str, DataFrame]:
    """The six star tables over already written cleaned inputs, to be checked before any of them is written.

    The facts are projections of the written inputs, so reading them again for
    each rule costs a scan. Only the date dimension, which all of them refer
    to, and the span of each fund's history are kept.
    """
    checkpoint_root(inputs.spark)
    spans = inputs.nav.groupBy("amfi_code").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    tables = build_star(inputs.use(nav_bounds=spans.checkpoint()))
    return tables | {"dim_date": tables["dim_date"].checkpoint()}


def dim_fund(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_fund(CleanInputs(spark, root).funds)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    inputs = CleanInputs(spark, root)
    return star.dim_date(inputs.daily_nav, inputs.transactions, inputs.aum)


def fact_nav(spark: SparkSession, root: str) -> DataFrame:
    inputs = CleanInputs(spark, root)
    return star.fact_nav(inputs.daily_nav, inputs.nav_bounds)


def fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    return star.fact_transactions(CleanInputs(spark, root).transactions)


def fact_performance(spark: SparkSession, root: str) -> DataFrame:
    return star.fact_performance(CleanInputs(spark, root).performance)


def fact_aum(spark: SparkSession, root: str) -> DataFrame:
    inputs = CleanInputs(spark, root)
    return star.fact_aum(inputs.aum, inputs.funds)


def fact_aum_equal_split(spark: SparkSession, root: str) -> DataFrame:
    inputs = CleanInputs(spark, root)
    return star.fact_aum(inputs.aum, inputs.funds, equal_split=True)


DIM_FUND_SQL = q.with_ctes(q.CLEAN_FUND_MASTER_CTE) + (
    " SELECT amfi_code, scheme_label, scheme_name, fund_house, scheme_type, scheme_category, risk_grade,"
    " isin_growth, isin_div_reinvestment FROM clean_fund_master")
DIM_DATE_SQL = q.with_ctes(q.CLEAN_NAV_HISTORY_CTE, q.CLEAN_TRANSACTIONS_CTE, q.CLEAN_AUM_CTE,
                           q.DIM_DATE_CTE) + " SELECT * FROM dim_date"
FACT_NAV_SQL = q.with_ctes(q.CLEAN_NAV_HISTORY_CTE, q.FACT_NAV_CTE) + " SELECT * FROM fact_nav"
FACT_TRANSACTIONS_SQL = q.with_ctes(q.CLEAN_TRANSACTIONS_CTE, q.FACT_TRANSACTIONS_CTE) + (
    " SELECT * FROM fact_transactions")
FACT_PERFORMANCE_SQL = q.with_ctes(q.CLEAN_SCHEME_PERFORMANCE_CTE, q.FACT_PERFORMANCE_CTE) + (
    " SELECT * FROM fact_performance")
FACT_AUM_SQL = q.with_ctes(q.CLEAN_FUND_MASTER_CTE, q.CLEAN_AUM_CTE, q.FACT_AUM_CTE) + " SELECT * FROM fact_aum"
FACT_AUM_EQUAL_SPLIT_SQL = q.with_ctes(q.CLEAN_FUND_MASTER_CTE, q.CLEAN_AUM_CTE) + """,
split AS (
  SELECT f.amfi_code, """ + q.date_key("a.month") + """ AS month_date_key,
         a.aum_crore / h.funds AS aum_crore
  FROM clean_aum a JOIN clean_fund_master f ON a.fund_house = f.fund_house
  JOIN (SELECT fund_house, count(*) AS funds FROM clean_fund_master GROUP BY fund_house) h
    ON a.fund_house = h.fund_house)
SELECT row_number() OVER (ORDER BY amfi_code, month_date_key, aum_crore) AS aum_id, amfi_code, month_date_key,
       aum_crore FROM split"""

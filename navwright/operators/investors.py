"""What investors gained: redemptions matched to their oldest purchases, positions, and money-weighted returns.

An investor's purchases in a fund lie end to end on one axis of units bought,
and the redemptions that found units lie on the same axis from its start.
Every stretch between two neighbouring ends then belongs to one purchase and
at most one redemption, so matching oldest first is a sort with running sums,
and its cost grows with the number of transactions. Units are held in thousandths as decimals and
add up exactly; costs add positive amounts only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navwright.functions import exact_sum
from navwright.operators.timeseries import valid_nav_rows

#: Units of one transaction, in thousandths; larger ones count as unpriced.
UNITS = "decimal(35,3)"
_POSITION = ("investor_id", "amfi_code")


def matched_lots(priced: DataFrame) -> DataFrame:
    """One row per transaction and stretch of units: ``lot_units`` bought at ``lot_nav`` and sold by ``redemption_id``.

    ``priced`` holds cleaned transactions with ``nav`` and ``units``, null
    where there is no price. Per investor and fund they run by date, purchases
    before redemptions, then by id. ``redemption_id`` is null for units still held. The row of a redemption carries
    its own id and, in ``matched_units``, what it found; units beyond those
    held then are never matched. A row without a price has no units.
    """
    units = F.coalesce(F.round("units", 3).try_cast(UNITS), F.lit(0).cast(UNITS))
    is_priced = F.col("units").try_cast(UNITS).isNotNull()
    sells = is_priced & (F.col("transaction_type") == "Redemption")
    rows = priced.select(
        *_POSITION, "transaction_id", "transaction_date", "amount", is_priced.alias("is_priced"), sells.alias("sells"),
        F.when(is_priced, F.col("nav")).alias("nav"), units.alias("units"))
    in_time = Window.partitionBy(*_POSITION).orderBy("transaction_date", "sells", "transaction_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"bought": F.sum(F.when(~F.col("sells"), F.col("units")).otherwise(0)).over(in_time),
                             "sold": F.sum(F.when(F.col("sells"), F.col("units")).otherwise(0)).over(in_time)})
    missing = F.max(F.greatest(F.expr("sold - bought"), F.lit(0))).over(in_time)
    rows = rows.withColumn("missing", missing)
    before = F.lag("missing", 1, 0).over(Window.partitionBy(*_POSITION).orderBy("transaction_date", "sells", "transaction_id"))
    rows = rows.withColumn("matched_units", F.when(F.col("sells"), F.col("units") - (F.col("missing") - before))).withColumn(
        "end", F.when(F.col("sells"), F.expr("sold - missing")).otherwise(F.col("bought")))

    backwards = Window.partitionBy(*_POSITION).orderBy(*[F.col(c).desc() for c in (
        "end", "sells", "transaction_date", "transaction_id")])
    so_far = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        *_POSITION, "transaction_id", "transaction_date", "amount", "is_priced", "sells", "nav", "units", "matched_units",
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).alias("lot_units"),
        F.last(F.when(~F.col("sells"), F.col("nav")), True).over(so_far).alias("lot_nav"),
        F.last(F.when(F.col("sells"), F.col("transaction_id")), True).over(so_far).alias("redemption_id"))


def realised_gains(lots: DataFrame) -> DataFrame:
    """Cost, proceeds and gain of every redemption with a price; zeros where it found no units."""
    own = F.col("transaction_id") == F.col("redemption_id")
    def of_redemption(c: str):
        return F.max(F.when(own, F.col(c)))
    return lots.where("redemption_id IS NOT NULL").groupBy(*_POSITION, "redemption_id").agg(
        of_redemption("transaction_date").alias("transaction_date"), of_redemption("nav").alias("nav"),
        of_redemption("units").cast("double").alias("units"), of_redemption("matched_units").cast("double").alias("matched_units"),
        F.coalesce(F.sum(F.col("lot_units").cast("double") * F.col("lot_nav")), F.lit(0.0)).alias("cost"),
    ).select(F.col("redemption_id").alias("transaction_id"), *_POSITION, "transaction_date", "units", "matched_units", "cost",
             (F.col("matched_units") * F.col("nav")).alias("proceeds"),
             (F.col("matched_units") * F.col("nav") - F.col("cost")).alias("realised_gain"))


def latest_navs(raw_nav: DataFrame) -> DataFrame:
    """``nav_date`` and ``nav`` of each fund's last day in the cleaned history, from its landed rows."""
    rows = valid_nav_rows(raw_nav.select("scheme_code", "date", "nav", "landed_at")).where(
        F.col("amfi_code").isNotNull() & F.col("date").isNotNull() & (F.col("nav") > 0))
    newest = F.struct(-F.unix_date("date"), "landed_at", "nav")
    return rows.groupBy("amfi_code").agg(F.min_by(F.struct("date", "nav"), newest).alias("last")).select(
        "amfi_code", F.col("last.date").alias("nav_date"), "last.nav")


def positions(lots: DataFrame, latest: DataFrame) -> DataFrame:
    """Units, cost, value and gains per investor and fund; value and date are null for a fund without history."""
    held = F.col("redemption_id").isNull()
    cost = F.col("lot_units").cast("double") * F.col("lot_nav")
    sold_at = F.col("matched_units").cast("double") * F.col("nav")
    sums = lots.groupBy(*_POSITION).agg(
        F.sum(F.when(held, F.col("lot_units")).otherwise(0)).cast("double").alias("units"),
        F.coalesce(F.sum(F.when(held, cost)), F.lit(0.0)).alias("cost"),
        (F.coalesce(F.sum(sold_at), F.lit(0.0)) - F.coalesce(F.sum(F.when(~held, cost)), F.lit(0.0))).alias("realised_gain"),
        F.coalesce(F.sum(F.when(F.col("sells"), F.col("units") - F.col("matched_units"))), F.lit(0)).cast("double").alias(
            "unmatched_units"),
        F.count_if(~F.col("is_priced")).alias("unpriced_transactions"))
    value = F.col("units") * F.col("nav")
    return sums.join(latest, "amfi_code", "left").select(
        *_POSITION, "units", "cost", "realised_gain", "unmatched_units", "unpriced_transactions", "nav_date", "nav",
        value.alias("current_value"), (value - F.col("cost")).alias("unrealised_gain"))


def _first_root(weights: np.ndarray, years: np.ndarray) -> float | None:
    """The smallest s >= 0 where the sum of ``weights * exp(-years * s)`` is 0; ``years`` starts at 0 and grows.

    Intervals are left out when the positive and the negative terms, each of
    which only falls, cannot meet in them, and halved until the sum is monotone. No root is missed.
    """
    gain, loss = np.maximum(weights, 0), np.maximum(-weights, 0)
    end = max(0.0, float(np.log(np.abs(weights[1:]).sum() / abs(weights[0])) / years[1])) + 1e-9
    left = [(0.0, end)]
    while left:
        a, b = left.pop()
        at_a, at_b = np.exp(-years * a), np.exp(-years * b)
        if gain @ at_b > loss @ at_a or gain @ at_a < loss @ at_b:
            continue
        if (gain * years) @ at_b >= (loss * years) @ at_a or (gain * years) @ at_a <= (loss * years) @ at_b:
            sign = np.sign(weights @ at_a)
            if sign * (weights @ at_b) > 0:
                continue
            while sign and b - a > 1e-14 * max(1.0, a):
                middle = (a + b) / 2
                if middle in (a, b):
                    break
                a, b = (middle, b) if sign * (weights @ np.exp(-years * middle)) > 0 else (a, middle)
            return a
        if b - a < 1e-11:
            return a
        left += [((a + b) / 2, b), (a, (a + b) / 2)]
    return None


def yearly_rate(days: np.ndarray, flows: np.ndarray) -> float | None:
    """The yearly rate nearest 0 at which dated flows are worth nothing; None if there is none or fewer than two flows.

    ``days`` are distinct and ascending. Flows of 0 are ignored, as are rates too large for a double.
    """
    days, flows = days[flows != 0], flows[flows != 0]
    if len(flows) < 2 or (flows > 0).all() or (flows < 0).all():
        return None
    years, weights = (days - days[0]) / 365, flows / np.abs(flows).max()
    rise, fall = _first_root(weights, years), _first_root(weights[::-1], (years[-1] - years)[::-1])
    rates = [np.expm1(s) for s in (rise, None if fall is None else -fall) if s is not None and s < 709]
    return float(min(rates, key=abs)) if rates else None


def money_weighted_returns(lots: DataFrame, latest: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Yearly return in percent per investor with a priced transaction, over all funds.

    Purchases are paid in, the proceeds of matched units paid out, and the
    positions' value is paid out on ``last_day`` or on the investor's last
    transaction if that is later. An investor has at most one flow per calendar day.
    """
    paid = F.when(F.col("sells"), F.col("matched_units").cast("double") * F.col("nav")).otherwise(-F.col("amount"))
    trades = lots.where("is_priced").select("investor_id", F.col("transaction_date").alias("date"), paid.alias("flow"))
    values = positions(lots, latest).select("investor_id", F.col("current_value").alias("value"))
    flows = trades.unionByName(values, allowMissingColumns=True).groupBy("investor_id", "date").agg(
        exact_sum(F.col("flow")).alias("flow"), exact_sum(F.col("value")).alias("value"))
    investors = flows.groupBy("investor_id").agg(
        F.greatest(F.max("date"), F.lit(last_day)).alias("valuation_date"), F.sum("value").alias("final_value"),
        F.sort_array(F.collect_list(F.when(F.col("date").isNotNull(), F.struct(F.unix_date("date").alias("day"), "flow")))).alias("flows"),
    ).where(F.size("flows") > 0)

    def rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for ends, value, own in zip(batch.column(1).cast(pa.int32()).to_pylist(), *(c.to_pylist() for c in batch.columns[2:])):
                by_day = {f["day"]: f["flow"] for f in own}
                by_day[ends] = by_day.get(ends, 0.0) + (value or 0.0)
                rate = yearly_rate(np.array(list(by_day), float), np.array(list(by_day.values())))
                found.append(None if rate is None else 100 * rate)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.float64())], names)

    names = ["investor_id", "valuation_date", "final_value", "rate"]
    return investors.mapInArrow(rates, "investor_id string, valuation_date date, final_value double, rate double").select(
        *names[:3], F.round("rate", 2).alias("annual_return_percent"))


def fund_value_movement(lots: DataFrame, nav_history: DataFrame) -> DataFrame:
    """Per fund and calendar month: what investors paid in and took out, the market's part, and the value they hold.

    Months run without gaps from a fund's first priced transaction to its last one or its last NAV, whichever is later.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    bought, sold = F.when(~F.col("sells"), F.col("units")), F.col("matched_units")
    trades = lots.where("is_priced").groupBy("amfi_code", month).agg(
        (F.coalesce(F.sum(bought), F.lit(0)) - F.coalesce(F.sum(sold), F.lit(0))).alias("moved"),
        exact_sum(F.when(~F.col("sells"), F.col("amount"))).alias("money_in"),
        exact_sum(sold.cast("double") * F.col("nav")).alias("money_out"))
    navs = nav_history.groupBy("amfi_code", F.trunc("date", "month").alias("month")).agg(F.max_by("nav", "date").alias("nav"))
    # Each side is read once: the months known of a fund run on to its next known one.
    known = trades.unionByName(navs, allowMissingColumns=True).groupBy("amfi_code", "month").agg(
        *[F.max(c).alias(c) for c in ("moved", "money_in", "money_out", "nav")])
    of_fund = Window.partitionBy("amfi_code")
    until = F.coalesce(F.add_months(F.lead("month").over(of_fund.orderBy("month")), -1), F.col("month"))
    months = known.withColumns({"until": until, "first": F.min(F.when(F.col("moved").isNotNull(), F.col("month"))).over(of_fund)}).where(
        "first IS NOT NULL").select("*", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("day"))
    so_far = of_fund.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = months.select(
        "amfi_code", F.col("day").alias("month"), F.coalesce(F.sum(F.when(F.expr("day = month"), F.col("moved"))).over(so_far).cast("double"), F.lit(0.0)).alias("units"),
        *[F.coalesce(F.when(F.expr("day = month"), F.col(c)), F.lit(0.0)).alias(c) for c in ("money_in", "money_out")],
        F.last("nav", True).over(so_far).alias("nav"), "first").where("month >= first")
    held = held.withColumn("closing_value", F.col("units") * F.col("nav"))
    held = held.withColumn("opening_value", F.lag("closing_value", 1, 0.0).over(Window.partitionBy("amfi_code").orderBy("month")))
    return held.select("amfi_code", "month", "units", "opening_value", "money_in", "money_out",
                       F.expr("closing_value - opening_value - money_in + money_out").alias("market_gain"), "closing_value")


def sip_cohort_retention(transactions: DataFrame) -> DataFrame:
    """How many of the investors whose first SIP fell in a month pay again in each later one, and how much."""
    paid = transactions.where("transaction_type = 'SIP'").groupBy(
        "investor_id", F.trunc("transaction_date", "month").alias("month")).agg(exact_sum(F.col("amount")).alias("paid"))
    paid = paid.withColumn("cohort_month", F.min("month").over(Window.partitionBy("investor_id")))
    cohorts = paid.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_investors"), exact_sum(F.col("paid")).alias("amount"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_investors"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_investors", everyone).select(
        "cohort_month", "months_since", "cohort_investors", "active_investors",
        (F.col("active_investors") * 100 / F.col("cohort_investors")).alias("retention_percent"), "amount")

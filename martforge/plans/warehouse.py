"""Warehouse stage: order fact, payment totals, daily mart and customer dimension.

Amounts stay in decimals. Revenue and exposures in the mart add up amounts of mixed
currencies in ``total_revenue_raw``, count cancelled orders, and do not cap payments at
the order amount: the mart reports what the sources say, and ``total_revenue_usd`` is the
comparable figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.dates import month_key
from martforge.functions.money import convert_currency, high_risk_amount, unpaid_amount, zero_if_null
from martforge.operators.history import current_versions, point_in_time_join
from martforge.schemas import RATE, TOTAL

FACT_COLUMNS = [
    "order_id", "customer_id", "order_date", "amount", "currency", "status",
    "segment", "kyc_status", "risk_score", "fx_rate", "amount_usd", "order_month",
]
MART_COLUMNS = [
    "report_date", "total_revenue_raw", "total_revenue_usd", "paid_exposure",
    "unpaid_exposure", "high_risk_unpaid_amounts", "top_segment_by_revenue",
]
DIM_COLUMNS = ["customer_id", "name", "email", "country", "signup_date", "segment", "risk_score", "kyc_status"]
BASE_CURRENCY = "USD"
NO_SEGMENT = "N/A"
HIGH_RISK_CUTOFF = 80


def in_usd(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """``orders`` with the USD-based rate of the order's day and currency (1.0000 when absent) as
    ``fx_rate``, and the converted amount as ``amount_usd``."""
    usd = rates.where(F.col("base_currency") == BASE_CURRENCY).select(
        F.col("rate_date").alias("__rate_date"),
        F.col("quote_currency").alias("__quote"),
        F.col("fx_rate").alias("__rate"),
    )
    cond = (F.to_date(F.col("order_date")) == F.col("__rate_date")) & (F.col("currency") == F.col("__quote"))
    rate = F.coalesce(F.col("__rate"), F.lit(1).cast(RATE)).cast(RATE)
    return orders.join(usd, cond, "left").select(
        *orders.columns, rate.alias("fx_rate"), convert_currency(F.col("amount"), rate).alias("amount_usd")
    )


def enriched_orders(orders: DataFrame, profiles: DataFrame, rates: DataFrame) -> DataFrame:
    """Each order with the profile version valid at its day (midnight), the day's USD-based
    rate for its currency (1.0000 when absent) and its USD amount.
    """
    with_profile = point_in_time_join(
        orders.select("order_id", "customer_id", "order_date", "amount", "currency", "status"),
        profiles,
        key="customer_id",
        at="order_date",
        start="effective_from",
        end="effective_to",
        columns=["segment", "kyc_status", "risk_score"],
    )
    return in_usd(with_profile, rates).withColumn("order_month", month_key("order_date")).select(*FACT_COLUMNS)


def for_month_folders(fact: DataFrame) -> DataFrame:
    """Lay the fact out for a write partitioned by ``order_month``.

    Range partitioning on (month, order id) gives tasks of even size that each hold one
    month or a slice of one, so every month folder gets a few large files and a busy
    month is split over several tasks instead of landing on one.
    """
    return fact.repartitionByRange("order_month", "order_id")


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order with a payment line: summed amount (null if all null), last non-null payment
    day, and the number of lines (null amounts and exact repeats count)."""
    return payments.groupBy("order_id").agg(
        F.sum("paid_amount").cast("decimal(28,2)").alias("total_paid_amount"),
        F.max("payment_date").alias("last_payment_date"),
        F.count(F.lit(1)).cast("long").alias("payment_count"),
    )


def with_totals(orders: DataFrame, totals: DataFrame | None) -> DataFrame:
    """``orders`` with what was paid for each; ``totals`` is None if they have it already."""
    return orders if totals is None else orders.join(totals, "order_id", "left")


def with_exposure(fact: DataFrame, totals: DataFrame | None) -> DataFrame:
    """Fact rows with ``paid`` (0 when unpaid), ``unpaid`` and ``high_risk`` amounts.

    The totals are aggregated before the join, so a duplicated fact row never repeats a
    payment and a payment never repeats an order amount.
    """
    paid = zero_if_null(F.col("total_paid_amount"))
    joined = with_totals(fact, totals and totals.select("order_id", "total_paid_amount"))
    return (
        joined.withColumn("paid", paid)
        .withColumn("unpaid", unpaid_amount(F.col("amount"), F.col("paid")))
        .withColumn("high_risk", high_risk_amount(F.col("unpaid"), F.col("risk_score"), HIGH_RISK_CUTOFF))
    )


def _total(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(TOTAL)


def top_label(label: str, measure: str) -> F.Column:
    """Aggregate: the non-null ``label`` with the largest ``measure`` (null counts as 0), ties
    to the smallest label in binary order; null when the group has no label."""
    value = F.coalesce(F.col(measure), F.lit(0))
    key = F.when(F.col(label).isNotNull(), F.struct((-value).alias("neg"), F.col(label).alias("label")))
    return F.min_by(F.col(label), key)


def daily_mart(fact: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per order day: raw and USD revenue, paid, unpaid and high-risk unpaid exposure
    (all-null sums are 0), and the segment with the most USD revenue (ties to the smallest
    label, ``N/A`` when the day has no segment).

    One pass: sums per (day, segment) are rolled up to days, and the top segment is picked
    from the same small per-segment rows, so the fact is scanned and joined once.
    """
    rows = with_exposure(fact, totals).withColumn("report_date", F.to_date("order_date"))
    per_segment = rows.groupBy("report_date", "segment").agg(
        F.sum("amount").alias("raw"),
        F.sum("amount_usd").alias("usd"),
        F.sum("paid").alias("paid"),
        F.sum("unpaid").alias("unpaid"),
        F.sum("high_risk").alias("high"),
    )
    top = top_label("segment", "usd")
    day = per_segment.groupBy("report_date").agg(
        _total("raw").alias("total_revenue_raw"),
        _total("usd").alias("total_revenue_usd"),
        _total("paid").alias("paid_exposure"),
        _total("unpaid").alias("unpaid_exposure"),
        _total("high").alias("high_risk_unpaid_amounts"),
        top.alias("__top"),
    )
    return day.select(
        *MART_COLUMNS[:-1], F.coalesce(F.col("__top"), F.lit(NO_SEGMENT)).alias("top_segment_by_revenue")
    )


def customer_dimension(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each customer with every current version (``is_current`` true); none gives one row of nulls."""
    current = current_versions(profiles).select("customer_id", "segment", "risk_score", "kyc_status")
    return customers.join(current, "customer_id", "left").select(*DIM_COLUMNS)

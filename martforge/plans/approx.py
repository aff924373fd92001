"""One-pass approximate statistics for figures that are costly to compute exactly at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.dates import month_key
from martforge.schemas import MONEY

# HLL sketch size: 2^14 registers keeps the relative standard error near 0.8%.
HLL_LG_K = 14
# Estimates under this are replaced by exact counts; it leaves room for the error at 100.
EXACT_BELOW = 120
# percentile_approx accuracy: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10000


def daily_distinct_customers(orders: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct customers per day and per month.

    Day sketches are built once (partial aggregation keeps one sketch per day per task) and
    the month figures merge the day sketches, so the orders are scanned once and no
    customer set is ever gathered. Periods estimated at fewer than ``EXACT_BELOW`` customers are
    counted again exactly.
    """
    by_day = orders.groupBy(F.to_date("order_date").alias("__day")).agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("__sketch"), F.count(F.lit(1)).alias("__orders")
    )
    days = by_day.select(
        F.lit("day").alias("grain"),
        F.date_format("__day", "yyyy-MM-dd").alias("period"),
        F.hll_sketch_estimate("__sketch").cast("long").alias("customers"),
        F.col("__orders").cast("long").alias("orders"),
    )
    months = by_day.groupBy(month_key("__day").alias("period")).agg(
        F.hll_union_agg("__sketch").alias("__sketch"), F.sum("__orders").alias("__orders")
    ).select(
        F.lit("month").alias("grain"),
        "period",
        F.hll_sketch_estimate("__sketch").cast("long").alias("customers"),
        F.col("__orders").cast("long").alias("orders"),
    )
    found = days.unionByName(months)
    few = found.where(F.col("customers") < EXACT_BELOW).select("grain", "period")
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), F.date_format("order_date", "yyyy-MM-dd").alias("period")),
        F.struct(F.lit("month").alias("grain"), month_key(F.to_date("order_date")).alias("period")),
    )
    seen = orders.select("customer_id", F.explode(periods).alias("p")).select("p.*", "customer_id").join(few, ["grain", "period"])
    exact = seen.distinct().groupBy("grain", "period").agg(F.count("customer_id").alias("__exact"))
    found = found.join(exact, ["grain", "period"], "left")
    return found.select("grain", "period", F.coalesce("__exact", "customers").alias("customers"), "orders")


def amount_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of the order amount per currency (values present in the group)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per = orders.where(F.col("amount").isNotNull()).groupBy("currency").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), q.alias("__q")
    )
    return per.select(
        "currency", "orders", *[F.col("__q")[i].cast(MONEY).alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def top_skus(lines: DataFrame, k: int = 100, floor_fraction: float = 0.001) -> DataFrame:
    """The ``k`` most frequent SKUs by line count.

    Counts are exact: a partial (map-side) count per SKU shrinks every task's output to one
    row per SKU it saw, which bounds the shuffle by the SKU catalogue rather than the line
    volume. SKUs under ``floor_fraction`` of all lines are never listed. The top-k keeps
    ``k`` rows per task and merges them, without sorting the catalogue globally.
    """
    counts = lines.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("est_lines"))
    total = lines.where(F.col("sku").isNotNull()).select(F.count(F.lit(1))).scalar()
    eligible = counts.where(F.col("est_lines") >= total * F.lit(floor_fraction))
    return eligible.orderBy(F.col("est_lines").desc(), F.col("sku").asc()).limit(k).select(
        "sku", F.col("est_lines").cast("long")
    )

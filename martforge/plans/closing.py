"""Monthly closing: revenue as it was reported, with later changes booked in the latest month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import month_key
from martforge.plans.pipeline import published_runs
from martforge.schemas import TOTAL
from martforge.sources.store import TableStore

REVENUE, OPEN_FROM = "closed_revenue", "open_from"


def _live_months(spark: SparkSession, root: str) -> DataFrame:
    mart = published_runs(spark, root).read("warehouse/mart_daily_metrics")
    return mart.groupBy(month_key("report_date").alias("month")).agg(F.sum("total_revenue_usd").cast(TOTAL).alias("live_revenue_usd"))


def close_months(spark: SparkSession, root: str) -> None:
    """Store the revenue of every month before the latest one of the mart published under ``root``.

    What an earlier closing has stored stays as it is, whatever has been loaded since.
    """
    store = TableStore(spark, f"{root}/closing")
    live = _live_months(spark, root)
    latest = live.agg(F.max("month").alias("month"))
    revenue = live.where(F.col("month") < latest.select("month").scalar())
    if store.exists(REVENUE):
        open_from = store.read(OPEN_FROM)
        revenue = store.read(REVENUE).union(revenue.where(F.col("month") >= open_from.select("month").scalar()))
        latest = latest.union(open_from).agg(F.max("month").alias("month"))
    store.write({REVENUE: revenue, OPEN_FROM: latest})


def booked_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per month of the mart, revenue as it is now and as it is booked.

    A closed month keeps the revenue it was closed with, 0 if it had none; the latest month takes up
    what has changed in all closed ones, so that both totals agree.
    """
    store = TableStore(spark, f"{root}/closing")
    live = _live_months(spark, root)
    closed = F.col("month") < store.read(OPEN_FROM).select("month").scalar()
    at_closing = F.coalesce("at_closing", F.lit(0)).cast(TOTAL)
    months = live.join(store.read(REVENUE).select("month", F.col("live_revenue_usd").alias("at_closing")), "month", "left")
    months = months.select("month", closed.alias("closed"), "live_revenue_usd", at_closing.alias("at_closing"))
    change = F.when(F.col("closed"), F.col("live_revenue_usd") - F.col("at_closing")).otherwise(0).cast(TOTAL)
    months = months.withColumn("change_usd", change)
    changes = months.select(F.sum("change_usd")).scalar()
    is_latest = F.col("month") == live.select(F.max("month")).scalar()
    booked = F.when(F.col("closed"), F.col("at_closing")).when(is_latest, F.col("live_revenue_usd") + changes).otherwise(F.col("live_revenue_usd"))
    return months.select("month", "closed", "live_revenue_usd", "change_usd", booked.cast(TOTAL).alias("booked_revenue_usd"))

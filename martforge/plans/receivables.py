"""What customers owe at the end of each day, from orders and payments as they come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.money import convert_currency, zero_if_null
from martforge.schemas import TOTAL


def daily_receivables(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """``report_date, open_orders, outstanding_usd`` for every day from the first order on.

    ``orders`` has one row per order, with its rate to USD. An order owes its amount less what was paid
    by then, never less than 0. Only the days on which that changes are worked out for an order; the
    changes of all orders are added up by day and then carried on, so the work grows with orders and
    payments and not with days.
    """
    owed = orders.where("amount > 0").select("order_id", F.to_date("order_date").alias("order_day"), "amount", "fx_rate")
    paid = payments.groupBy("order_id", "payment_date").agg(F.sum("paid_amount").alias("paid"))
    # Each order's payments, one for a day at most, stay beside it; a null among them opens the order.
    paid = paid.groupBy("order_id").agg(F.collect_list(F.struct("payment_date", "paid")).alias("payments"))
    opening = F.array(F.struct(F.lit(None).cast("date").alias("payment_date"), F.lit(0).cast("decimal(28,2)").alias("paid")))
    every = F.concat(opening, F.coalesce("payments", F.array().cast(paid.schema["payments"].dataType)))
    events = owed.join(paid, "order_id", "left").select(*owed.columns, F.inline(every))
    # A payment without a date, or before its order, counts from the order's day.
    events = events.withColumn("report_date", F.greatest(F.coalesce("payment_date", "order_day"), "order_day"))

    # Rows of one day see the same sum, so that only the first of them changes anything.
    by_day = Window.partitionBy("order_id").orderBy("report_date")
    rest = F.col("amount") - zero_if_null(F.sum("paid").over(by_day))
    events = events.withColumn("debt", F.when(rest > 0, rest).otherwise(F.lit(0)))
    events = events.withColumns({"usd": zero_if_null(convert_currency("debt", "fx_rate")), "open": (F.col("debt") > 0).cast("long")})
    change = lambda c: (F.col(c) - F.coalesce(F.lag(c).over(by_day), F.lit(0))).alias(c)
    changes = events.select("report_date", change("usd"), change("open")).groupBy("report_date").agg(
        F.sum("usd").cast(TOTAL).alias("usd"), F.sum("open").alias("open")
    )
    # From here on there is one row for each calendar day.
    whole = changes.agg(F.min("report_date").alias("first"), F.max("report_date").alias("last"))
    days = whole.select(F.explode(F.sequence("first", "last")).alias("report_date")).join(changes, "report_date", "left")
    so_far = Window.orderBy("report_date")
    return days.select(
        "report_date",
        F.coalesce(F.sum("open").over(so_far), F.lit(0)).cast("long").alias("open_orders"),
        F.coalesce(F.sum("usd").over(so_far), F.lit(0)).cast(TOTAL).alias("outstanding_usd"),
    )

"""What a load loses: delivered rows that reach no conformed table, and values that arrive there as null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.dates import PAYMENT_DATE_LAYOUTS, parse_mixed_date
from martforge.functions.money import parse_amount
from martforge.plans.cleaning import CUSTOMER_COLUMNS
from martforge.plans.warehouse import in_usd
from martforge.schemas import MONEY


def _first_true(reasons: dict[str, Column]) -> Column:
    return F.coalesce(*(F.when(test, name) for name, test in reasons.items()))


def _is_repeat(key: str) -> Column:
    return F.row_number().over(Window.partitionBy(key).orderBy("_seq")) > 1


def _report(rows: DataFrame, entity: str, values: dict[str, Column]) -> DataFrame:
    """Rows with a reason, and loaded ones with the names of the ``values`` that are lost."""
    lost = F.array_compact(F.array(*(F.when(F.col("reason").isNull() & test, name) for name, test in values.items())).cast("array<string>"))
    out = rows.select(F.lit(entity).alias("entity"), "_seq", "reason", lost.alias("lost"))
    return out.where(F.col("reason").isNotNull() | (F.size("lost") > 0))


def customer_losses(master: DataFrame) -> DataFrame:
    """Customer rows that are blank, have no id, or repeat an earlier row's id."""
    blank = F.coalesce(*CUSTOMER_COLUMNS).isNull()
    # Rows without an id stay out of the window: however many there are, they don't meet in one task.
    unnamed = master.where("customer_id IS NULL").select("_seq", _first_true({"blank": blank, "no_id": F.lit(True)}).alias("reason"))
    named = master.where("customer_id IS NOT NULL").select("_seq", F.when(_is_repeat("customer_id"), "repeat").alias("reason"))
    return _report(unnamed.union(named), "customer", {})


def order_losses(feed: DataFrame, customers: DataFrame, rates: DataFrame) -> DataFrame:
    """Order rows that a load drops, and loaded orders without their amount or its USD value.

    ``customers`` are the conformed ones, ``rates`` the repaired grid.
    """
    rows = feed.select(
        "_seq", "order_id", "customer_id", "currency", parse_mixed_date("order_date").alias("order_date"),
        F.col("amount").isNotNull().alias("priced"), F.col("amount").try_cast(MONEY).alias("amount"),
    )
    lacks = {"no_id": F.col("order_id").isNull(), "no_customer": F.col("customer_id").isNull(), "bad_date": F.col("order_date").isNull()}
    rows = rows.withColumn("lacks", _first_true(lacks))
    unusable = rows.where("lacks IS NOT NULL").select("_seq", F.col("lacks").alias("reason"))
    usable = rows.where("lacks IS NULL").withColumn("repeat", _is_repeat("order_id"))
    known = customers.select(F.col("customer_id").alias("known"))
    usable = usable.join(known, F.col("customer_id") == F.col("known"), "left")
    usable = usable.withColumn("reason", _first_true({"repeat": F.col("repeat"), "unknown_customer": F.col("known").isNull()}))
    lost = {
        "amount": F.col("priced") & F.col("amount").isNull(),
        "amount_usd": F.col("amount").isNotNull() & F.col("amount_usd").isNull(),
    }
    return _report(unusable, "order", {}).union(_report(in_usd(usable, rates), "order", lost))


def payment_losses(sheet: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment lines without a conformed order, and loaded ones whose date or amount can't be read."""
    unnamed = sheet.where("order_id IS NULL").select("_seq", F.lit("no_id").alias("reason"))
    known = orders.select(F.col("order_id").alias("known"))
    named = sheet.join(known, F.col("order_id") == F.col("known"), "left").where("order_id IS NOT NULL")
    lost = {
        "payment_date": F.col("payment_date").isNotNull() & parse_mixed_date("payment_date", PAYMENT_DATE_LAYOUTS).isNull(),
        "paid_amount": F.col("paid_amount").isNotNull() & parse_amount("paid_amount").isNull(),
    }
    named = named.withColumn("reason", F.when(F.col("known").isNull(), "unknown_order"))
    return _report(unnamed, "payment", {}).union(_report(named, "payment", lost))

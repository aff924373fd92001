"""Orders that several steps read are found once."""

from datetime import date, datetime
from decimal import Decimal

from martforge.jobs import reports
from martforge.plans.receivables import daily_receivables
from martforge.plans.stages import Stages


def test_stored_orders_are_the_conformed_ones(spark):
    feed = [("a", "x", "2024-01-02", 2), ("a", "y", "2024-01-01", 1), ("b", "nobody", "2024-01-01", 3), ("b", "x", "2024-01-01", 4), ("c", "x", "no day", 5)]
    orders = spark.createDataFrame(feed, "order_id string, customer_id string, order_date string, _seq long").selectExpr(
        "*", "1.5D AS amount", "'EUR' AS currency", "'paid' AS status", "CAST(NULL AS array<struct<sku: string>>) AS items"
    )
    customers = spark.createDataFrame([("x", 1), ("y", 2)], "customer_id string, _seq long").selectExpr(
        "*", "'n' AS name", "'e' AS email", "'DE' AS country", "'2024-01-01' AS signup_date"
    )
    lazy, stored = (Stages({"order_feed": orders, "customer_master": customers}) for _ in range(2))
    stored.store_orders()
    assert stored.conform_orders.collect() == lazy.conform_orders.drop("items").collect() != []
    assert "Window" not in stored.conform_orders._jdf.queryExecution().executedPlan().toString()


def test_receivables_read_the_orders_stored(spark, data_dir):
    plan = reports.daily_receivables(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" not in plan


def test_debt_changes_once_on_a_day_with_several_payments(spark):
    orders = spark.createDataFrame([("a", datetime(2024, 1, 2), Decimal(10), Decimal(2))], "order_id string, order_date timestamp_ntz, amount decimal(18,2), fx_rate decimal(12,4)")
    paid = [("a", None, 1), ("a", date(2024, 1, 1), 2), ("a", date(2024, 1, 2), None), ("a", date(2024, 1, 4), 3), ("a", date(2024, 1, 4), 1), ("b", date(2024, 1, 9), 5)]
    payments = spark.createDataFrame(paid, "order_id string, payment_date date, paid_amount int").selectExpr("order_id", "payment_date", "CAST(paid_amount AS decimal(18,2)) AS paid_amount")
    assert [tuple(row) for row in daily_receivables(orders, payments).orderBy("report_date").collect()] == [
        (date(2024, 1, 2), 1, Decimal("3.50")), (date(2024, 1, 3), 1, Decimal("3.50")), (date(2024, 1, 4), 1, Decimal("1.50")),
    ]

"""Physical plans keep the work distributed, and the tables obey the load's laws."""

import re

import pytest
from pyspark.sql import functions as F

from martforge.jobs import reports
from martforge.jobs.common import stages


@pytest.fixture(scope="module")
def st(spark, data_dir):
    return stages(spark, f"{data_dir}/sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["orders_enriched_fact", "daily_metrics_mart", "dim_customers", "conform_orders"])
def test_no_nested_loops_python_or_global_windows(st, name):
    plan = _plan(getattr(st, name))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan
    # A window without partition keys would pull the whole table into one task.
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan)


def test_scans_read_only_needed_columns(st):
    plan = _plan(st.orders_enriched_fact)
    order_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_feed" in line]
    assert order_scans and all("items" not in line for line in order_scans)


def test_customer_revenue_needs_no_profiles(spark, data_dir, st):
    assert "profile_history" not in _plan(reports.top_customers_usd(spark, f"{data_dir}/sf0.01"))
    assert st.orders_in_usd.count() == st.conform_orders.count()


def test_mart_totals_equal_fact_totals(st):
    mart = st.daily_metrics_mart.agg(F.sum("total_revenue_usd")).first()[0]
    fact = st.orders_enriched_fact.agg(F.sum("amount_usd")).first()[0]
    assert mart == fact


def test_kept_plus_dropped_payments_equal_input(st):
    src = st.sources["payment_sheet"]
    assert st.clean_payments.count() + src.where(F.col("order_id").isNull()).count() == src.count()


def test_conformed_keys_are_unique(st):
    for df, key in ((st.conform_customers, "customer_id"), (st.conform_orders, "order_id"), (st.conform_payments, "payment_id")):
        assert df.where(F.col(key).isNull()).count() == 0
        assert df.groupBy(key).count().where("count > 1").count() == 0


def test_rate_grid_is_complete_and_filled(st):
    grid = st.repair_fx_rates
    days = grid.select("rate_date").distinct().count()
    series = grid.select("base_currency", "quote_currency").distinct().count()
    assert grid.count() == days * series
    filled = grid.groupBy("base_currency", "quote_currency").agg(
        F.count("fx_rate").alias("rated"), F.count(F.lit(1)).alias("rows"))
    assert filled.where((F.col("rated") > 0) & (F.col("rated") < F.col("rows"))).count() == 0


def test_repaired_history_has_no_overlaps(st):
    from pyspark.sql import Window

    w = Window.partitionBy("customer_id").orderBy(F.col("effective_from").asc_nulls_last(), "_seq")
    nxt = st.repair_profile_overlaps.withColumn("nxt", F.lead("effective_from").over(w))
    assert nxt.where(F.col("effective_to") > F.col("nxt")).count() == 0
    assert st.repair_profile_overlaps.count() == st.sources["profile_history"].count()


def test_order_rejects_reconcile(st):
    from martforge.plans.conforming import first_orders

    firsts = first_orders(st.clean_orders).count()
    rejected = st.rejected_orphans.where(F.col("entity") == "order").count()
    assert st.conform_orders.count() + rejected == firsts
    pay_rejected = st.rejected_orphans.where(F.col("entity") == "payment").count()
    assert st.conform_payments.count() + pay_rejected == st.clean_payments.count()

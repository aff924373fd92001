"""Updates, audits and reports of a published run."""

import uuid

import pytest
from pyspark.sql import functions as F

from martforge.jobs import reports
from martforge.jobs.common import stages
from martforge.plans import update as U
from martforge.plans.audit import audit_published_run
from martforge.plans.pipeline import published_runs, run_daily_load
from martforge.sources.store import TableStore, partition_folders
from martforge.sources.tables import source_tables
from martforge.sources.workspace import shared_folder

FACT = "warehouse/curated_orders_enriched"


@pytest.fixture(scope="module")
def base(spark):
    return f"{shared_folder(spark)}/published-tests/{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def whole(spark, data_dir, base):
    run_daily_load(spark, source_tables(spark, f"{data_dir}/sf0.001"), f"{base}/whole")
    return published_runs(spark, f"{base}/whole")


def _same(a, b) -> bool:
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_an_updated_warehouse_equals_one_built_from_all_rows(spark, data_dir, base, whole, monkeypatch):
    tables = source_tables(spark, f"{data_dir}/sf0.001")
    last = {name: rows.agg(F.percentile("_seq", F.lit(0.97))).first()[0] for name, rows in tables.items()}
    earlier = {name: rows.where(F.col("_seq") <= last[name]) for name, rows in tables.items()}
    later = {name: rows.where(F.col("_seq") > last[name]) for name, rows in tables.items()}
    # Profiles come with their customers; a third of those of known customers come late.
    known = earlier["customer_master"].select("customer_id").distinct()
    late = F.coalesce(F.col("known"), F.lit(False)) & (F.crc32("customer_id") % 3 != 0)
    marked = tables["profile_history"].join(known.withColumn("known", F.lit(True)), "customer_id", "left").checkpoint()
    earlier["profile_history"], later["profile_history"] = (marked.where(c).select(*tables["profile_history"].columns) for c in (late, ~late))

    root = f"{base}/updated"
    run_daily_load(spark, earlier, root)
    run = published_runs(spark, root)
    before, layers = run.current(), TableStore(spark, f"{root}/warehouse").current()

    with monkeypatch.context() as stopped:
        stopped.setattr(U.WarehouseUpdate, "publish", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            U.update_warehouse(spark, root, later)
    assert run.current() == before and TableStore(spark, f"{root}/warehouse").current() == layers

    old_mart = run.read("warehouse/mart_daily_metrics")
    mart = U.update_warehouse(spark, root, later).collect()
    changed = {r.report_date for r in mart if r.change != "same"}
    new_mart = whole.read("warehouse/mart_daily_metrics")
    assert changed == {r.report_date for r in new_mart.exceptAll(old_mart).collect()}
    for name in whole.current():
        ids = ["payment_id"] if name == "conformed/payments" else []
        assert _same(run.read(name).drop(*ids), whole.read(name).drop(*ids)), name
    assert audit_published_run(spark, root).count() == 0

    after = run.current()
    assert {r.change for r in U.update_warehouse(spark, root, later).collect()} == {"same"}
    assert run.current() == after


def test_months_without_a_changed_row_keep_their_files(spark, data_dir, base):
    tables, root = source_tables(spark, f"{data_dir}/sf0.001"), f"{base}/months"
    feed, conformed = tables["order_feed"], stages(spark, f"{data_dir}/sf0.001").conform_orders
    chosen = conformed.where("order_date between '2024-05-10' and '2024-05-20' and amount > 0").agg(F.min("order_id")).first()[0]
    order = feed.where(F.col("order_id") == chosen)
    run_daily_load(spark, tables | {"order_feed": feed.where(~F.col("order_id").eqNullSafe(chosen))}, root)
    run = published_runs(spark, root)
    before = set(partition_folders(spark, run.current()[FACT]))
    U.update_warehouse(spark, root, {"order_feed": order})
    gone = before - set(run.current()[FACT])
    assert [f.rpartition("=")[2] for f in gone] == ["2024_05"]


def test_an_audit_finds_each_planted_fault(spark, base, whole):
    root = f"{base}/whole"
    assert audit_published_run(spark, root).count() == 0
    totals, customers = whole.read("warehouse/curated_payments_aggregated"), whole.read("warehouse/dim_customers")
    lost, altered = (r.order_id for r in totals.orderBy("order_id").limit(2).collect())
    twice = customers.agg(F.min("customer_id")).first()[0]
    count = F.when(F.col("order_id") == altered, 99).otherwise(F.col("payment_count")).cast("long")
    store = TableStore(spark, f"{root}/damaged")
    staged = store.stage({
        "curated_payments_aggregated": totals.where(F.col("order_id") != lost).withColumn("payment_count", count),
        "dim_customers": customers.unionByName(customers.where(F.col("customer_id") == twice)),
    })
    good = {f"warehouse/{name}": whole.current()[f"warehouse/{name}"] for name in staged}
    whole.commit({f"warehouse/{name}": folder for name, folder in staged.items()})
    found = {tuple(r) for r in audit_published_run(spark, root).collect()}
    whole.commit(good)
    copies = customers.where(F.col("customer_id") == twice).count()
    assert found == {
        ("curated_payments_aggregated", lost, 1, 0), ("curated_payments_aggregated", altered, 1, 1), ("dim_customers", twice, 0, copies),
    }

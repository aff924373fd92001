"""Large tables stay where they are, and no task has to hold one of them whole."""

import uuid
from datetime import datetime

from pyspark.sql import functions as F

from martforge.operators.integrity import missing_parents, missing_refs
from martforge.plans import conforming as K
from martforge.plans import update as U
from martforge.sources.files import read_csv, write_csv
from martforge.sources.workspace import shared_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keys_are_checked_without_a_copy_of_the_parent_in_every_task(spark):
    parent = spark.range(5).select(F.col("id").cast("string").alias("order_id"))
    child = spark.createDataFrame([("1",), ("7",), ("7",), (None,)], "order_id string")
    missing = missing_refs(child, parent, "order_id")
    assert [tuple(row) for row in missing.collect()] == [("7",)]
    assert "Broadcast" not in _plan(missing)


def test_missing_parents_are_counted_without_a_copy_of_the_parent_in_every_task(spark):
    parent = spark.range(5).select(F.col("id").cast("string").alias("order_id"))
    child = spark.createDataFrame([("1",), ("7",), ("7",), (None,)], "order_id string")
    found = missing_parents(child, "payments", "order_id", parent, "order_id")
    assert [tuple(row) for row in found.collect()] == [("payments", "missing_parent", "7", 2)]
    assert "Broadcast" not in _plan(found)


def test_first_orders_are_found_without_moving_the_orders(spark):
    once = spark.createDataFrame([("a", "x", 3), ("a", "y", 1), ("b", "z", 2), ("a", "w", 4)], "order_id string, customer_id string, _seq long")
    firsts = K.first_stored_orders(once)
    assert sorted(row.customer_id for row in firsts.collect()) == ["y", "z"]
    assert "hashpartitioning" not in _plan(firsts)
    copied = K.first_stored_orders(once.union(once))
    assert sorted(row.customer_id for row in copied.collect()) == ["y", "z"]


def test_rows_are_looked_up_by_few_keys_without_moving_the_rows(spark):
    rows = spark.range(10**7)
    found = U._among(rows, rows.where("id % 4000000 = 0"), "id")
    assert sorted(row.id for row in found.collect()) == [0, 4000000, 8000000]
    assert "hashpartitioning" not in _plan(found)


def test_only_new_fact_rows_are_moved_to_their_months(spark):
    fact = spark.createDataFrame([("a", datetime(2024, 1, 5), "2024_01")], "order_id string, order_date timestamp_ntz, order_month string")
    root = _plan(U.with_new_rows(fact, fact.withColumn("order_id", F.lit("b")))).splitlines()[1]
    assert root.strip().removeprefix("+- ").startswith("Union")


def test_rows_of_files_are_numbered_without_moving_them(spark):
    folder = f"{shared_folder(spark)}/numbered-{uuid.uuid4().hex}"
    write_csv(spark.range(6).select(F.col("id").cast("string").alias("a")).repartition(3), folder)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = read_csv(spark, folder, spark.createDataFrame([], "a string, _seq long").schema)
        assert rows.select("_seq").distinct().count() == 6
        assert "SortMergeJoin" not in _plan(rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)

"""The snapshot store publishes whole layers at once and never exposes unpublished writes."""

import uuid

import pytest

from martforge.sources.store import TableStore
from martforge.sources.workspace import shared_folder


@pytest.fixture()
def store(spark):
    return TableStore(spark, f"{shared_folder(spark)}/store-tests/{uuid.uuid4().hex}")


def test_staged_tables_are_invisible_until_commit(spark, store):
    staged = store.stage({"a": spark.range(3), "b": spark.range(5)})
    assert not store.exists("a")
    store.commit(staged)
    assert store.read("a").count() == 3 and store.read("b").count() == 5
    assert store.written_rows == {"a": 3, "b": 5}


def test_rewrite_replaces_and_keeps_other_tables(spark, store):
    store.write({"a": spark.range(3), "b": spark.range(5)})
    store.write({"a": spark.range(7)})
    assert store.read("a").count() == 7 and store.read("b").count() == 5


def test_stopped_write_leaves_previous_version(spark, store):
    store.write({"a": spark.range(3)})
    store.stage({"a": spark.range(100)})  # written, never published: a stopped run
    assert store.read("a").count() == 3


def test_partitioned_snapshot_prunes_by_folder(spark, store):
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("m", F.when(F.col("id") < 5, "2020_01").otherwise("2020_02"))
    store.write({"t": df}, {"t": ["m"]})
    plan = store.read("t").where(F.col("m") == "2020_01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(m" in plan
    assert store.read("t").where(F.col("m") == "2020_01").count() == 5


def test_views_and_csv_export(spark, store):
    from pyspark.sql import functions as F

    from martforge.schemas import CUSTOMER_MASTER
    from martforge.sources.files import read_csv

    # Made-up customer rows for the test, with padding, a comma, a quote and an empty string.
    rows = [(" C1 ", "Ann, Jr.", 'say "hi"', "", None, 1), ("C2", "Bø", None, "NA", "2020-01-01", 2)]
    store.write({"customers": spark.createDataFrame(rows, CUSTOMER_MASTER).drop("_seq")})
    prefix = "t" + uuid.uuid4().hex[:6] + "_"
    assert store.register_views(prefix) == [prefix + "customers"]
    assert spark.sql(f"SELECT count(*) AS n FROM {prefix}customers").first().n == 2
    path = f"{store.root}/export-{uuid.uuid4().hex[:6]}"
    store.export_csv("customers", path)
    back = read_csv(spark, path, CUSTOMER_MASTER).drop("_seq")
    original = store.read("customers")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    assert back.where(F.col("country") == "NA").count() == 1

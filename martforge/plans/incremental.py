"""Refresh only the months of the order fact that a new batch of orders touches.

The fact is stored as one folder per ``order_month``. A refresh writes the rebuilt rows
of the touched months with Spark's dynamic partition overwrite, which replaces exactly
the month folders present in the written rows and leaves every other month's files as
they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.dedup import keep_first
from martforge.plans.warehouse import for_month_folders


def write_fact_months(fact: DataFrame, path: str) -> None:
    """Write a fact as month folders, replacing only the months present in ``fact``."""
    (
        for_month_folders(fact)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("order_month")
        .parquet(path)
    )


def touched_months(fact: DataFrame, clean_orders: DataFrame, new_from_seq: DataFrame) -> DataFrame:
    """Months of fact rows whose order's first row (lowest ``_seq`` per id) is new.

    ``new_from_seq`` is a one-column (``_seq``) table of the new batch's rows.
    """
    firsts = keep_first(clean_orders, ["order_id"]).select("order_id", "_seq")
    new_ids = firsts.join(new_from_seq.select("_seq"), "_seq", "left_semi").select("order_id")
    return fact.join(new_ids, "order_id", "left_semi").select("order_month").distinct()


def refresh_fact_months(fact: DataFrame, months: DataFrame, path: str) -> None:
    """Overwrite the month folders listed in ``months`` with ``fact``'s rows of those months."""
    write_fact_months(fact.join(months, "order_month", "left_semi"), path)


def read_fact_months(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("order_month", F.col("order_month").cast("string"))

"""Operators over a global load order without pulling the table into one partition.

Both work the same way: rows are cut into contiguous ``order`` ranges (buckets), each
bucket is handled by its own window task, and a small table with one row per bucket
carries what earlier buckets contribute (a row count, a running maximum). The number of
buckets is capped, so that table has a proven size bound and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BUCKETS = 65536
MIN_BUCKET_WIDTH = 1 << 16


def _bucketed(df: DataFrame, order: str, max_buckets: int, min_width: int, bounds_from: DataFrame | None) -> DataFrame:
    source = df if bounds_from is None else bounds_from
    lo = source.select(F.min(order)).scalar()
    hi = source.select(F.max(order)).scalar()
    width = F.greatest(F.lit(min_width).cast("long"), F.ceil((hi - lo + 1) / F.lit(max_buckets)).cast("long"))
    return df.withColumn("__bucket", F.floor((F.col(order) - lo) / width).cast("long"))


def dense_ids(
    df: DataFrame,
    order: str,
    name: str,
    max_buckets: int = MAX_BUCKETS,
    min_width: int = MIN_BUCKET_WIDTH,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Number the rows 1..n in ascending ``order`` (unique, non-null).

    Each row's id is the rank inside its bucket plus the count of rows in earlier buckets.
    The bucket sizes are read off the numbered rows (largest rank per bucket), so both
    uses share one shuffle and the input is computed once. ``bounds_from`` may supply the
    ``order`` range from a cheaper superset of the rows. The ids depend only on ``order``,
    so a rerun assigns the same ids.
    """
    b = _bucketed(df, order, max_buckets, min_width, bounds_from)
    inner = Window.partitionBy("__bucket").orderBy(order)
    numbered = b.withColumn("__rank", F.row_number().over(inner))
    counts = numbered.groupBy("__bucket").agg(F.max("__rank").alias("__n"))
    prior = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__bucket", F.coalesce(F.sum("__n").over(prior), F.lit(0)).alias("__offset"))
    out = numbered.join(F.broadcast(offsets), "__bucket").withColumn(
        name, (F.col("__offset") + F.col("__rank")).cast("long")
    )
    return out.drop("__bucket", "__rank", "__offset")


def running_max_before(
    df: DataFrame,
    order: str,
    value: str,
    name: str,
    max_buckets: int = MAX_BUCKETS,
    min_width: int = MIN_BUCKET_WIDTH,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``name`` = the largest ``value`` among rows with a lower ``order`` (null for the first).

    Bucket maxima are taken from the same windowed rows, so the input is shuffled once."""
    b = _bucketed(df, order, max_buckets, min_width, bounds_from)
    inner = Window.partitionBy("__bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("__local", F.max(value).over(inner))
    maxima = local.groupBy("__bucket").agg(F.max(value).alias("__bmax"))
    prior = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.select("__bucket", F.max("__bmax").over(prior).alias("__carry"))
    out = local.join(F.broadcast(carried), "__bucket").withColumn(
        name, F.greatest(F.col("__local"), F.col("__carry"))
    )
    return out.drop("__bucket", "__local", "__carry")

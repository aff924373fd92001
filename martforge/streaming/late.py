"""Orders per day of a stream, with the rows that came too late to count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.operators.ordered import running_max_before
from martforge.plans.cleaning import cleaned_orders
from martforge.streaming.log import EpochLog
from martforge.streaming.runner import drain

ROWS = T.StructType(
    [
        T.StructField("order_day", T.DateType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("late", T.BooleanType()),
        T.StructField("n", T.LongType()),
    ]
)
NEWEST = T.StructType([T.StructField("newest", T.DateType())])


def late_order_counts_with_drops(spark: SparkSession, stream: DataFrame, root: str, allowance: int = 365) -> DataFrame:
    """``order_day, orders, dropped_rows`` of every day that lies more than ``allowance`` days before the newest one.

    A row is late, and not counted, if its day is more than ``allowance`` days before the newest day on
    the rows loaded before it. That is decided row by row in load order, so where the stream is cut into
    batches changes nothing. What each batch adds is committed once; a stream that stopped goes on from there.
    """
    log = EpochLog(spark, root)

    def handle(batch: DataFrame, epoch: int) -> None:
        if log.is_committed("orders", epoch):
            return
        orders = cleaned_orders(batch).select("_seq", "order_id", F.to_date("order_date").alias("order_day"))
        earlier = log.read("newest", NEWEST).select(F.max("newest")).scalar()
        rows = running_max_before(orders, "_seq", "order_day", "newest", bounds_from=batch)
        late = F.col("order_day") < F.date_sub(F.greatest("newest", earlier), allowance)
        rows = rows.groupBy("order_day", "order_id", F.coalesce(late, F.lit(False)).alias("late")).agg(F.count(F.lit(1)).alias("n"))
        log.commit("orders", epoch, {"rows": rows, "newest": orders.agg(F.max("order_day").alias("newest"))})

    drain(stream, f"{root}/_checkpoint", handle)
    newest = log.read("newest", NEWEST).select(F.max("newest")).scalar()
    closed = log.read("rows", ROWS).where(F.col("order_day") < F.date_sub(newest, allowance))
    # An order counts once a day, however many batches bring it.
    orders = closed.groupBy("order_day", "order_id").agg(
        F.bool_or(~F.col("late")).alias("counted"), F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("dropped")
    )
    return orders.groupBy("order_day").agg(F.count_if("counted").alias("orders"), F.sum("dropped").alias("dropped_rows"))

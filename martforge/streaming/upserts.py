"""Keyed tables kept current from streams: customers, payment totals, profile history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.operators.dedup import keep_first
from martforge.operators.integrity import keep_valid_refs
from martforge.operators.quality import drop_blank_rows
from martforge.plans import cleaning as C
from martforge.plans.warehouse import payment_totals
from martforge.schemas import CUSTOMER_MASTER, PROFILE_HISTORY
from martforge.functions.dates import PAYMENT_DATE_LAYOUTS, parse_mixed_date
from martforge.functions.money import parse_amount
from martforge.streaming.log import EpochLog
from martforge.streaming.runner import drain

TOTALS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("total_paid_amount", T.DecimalType(28, 2)),
        T.StructField("last_payment_date", T.DateType()),
        T.StructField("payment_count", T.LongType()),
    ]
)


def upsert_customers(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Merge customer master lines into a table keyed by customer_id: blank lines skipped,
    new ids inserted, known ids keep their values (inserts only). Returns the table."""
    log = EpochLog(spark, root)

    def handle(batch: DataFrame, epoch: int) -> None:
        if log.is_committed("customers", epoch):
            return
        firsts = keep_first(drop_blank_rows(batch, C.CUSTOMER_COLUMNS), ["customer_id"])
        known = log.read("customers", CUSTOMER_MASTER).select(F.col("customer_id").alias("__known"))
        new = firsts.join(known, firsts["customer_id"].eqNullSafe(known["__known"]), "left_anti")
        log.commit("customers", epoch, {"customers": new.select(*C.CUSTOMER_COLUMNS, "_seq")})

    drain(stream, f"{root}/_checkpoint", handle)
    return log.read("customers", CUSTOMER_MASTER)


def upsert_payment_totals(spark: SparkSession, stream: DataFrame, orders: DataFrame, root: str) -> DataFrame:
    """Per-order payment totals kept by Structured Streaming state.

    Lines of conformed orders are aggregated by order_id in the state store (sum, latest
    day, count); each batch emits the totals of the orders it touched, and the sink
    upserts them by order_id. Returns the totals table.
    """
    log = EpochLog(spark, root)
    orders = orders.select("order_id").checkpoint()
    lines = C.cleaned_payments(stream)
    kept, _ = keep_valid_refs(lines, orders, "order_id", "order_id")
    typed = kept.select(
        "order_id",
        parse_mixed_date("payment_date", PAYMENT_DATE_LAYOUTS).alias("payment_date"),
        parse_amount("paid_amount").alias("paid_amount"),
    )
    totals = payment_totals(typed)

    def handle(batch: DataFrame, epoch: int) -> None:
        log.commit("totals", epoch, {"totals": batch.select(*[f.name for f in TOTALS.fields])})

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log.read_latest("totals", TOTALS, ["order_id"])


def upsert_profile_versions(spark: SparkSession, stream: DataFrame, master: DataFrame, root: str) -> dict[str, DataFrame]:
    """Merge profile versions into the type-2 history, repairing as versions arrive.

    A batch appends its versions and recomputes the full history of every customer it
    touches (country reconciliation, then overlap cuts against the neighbours), replacing
    those customers' rows and quarantine rows. Returns the history and both quarantines.
    """
    log = EpochLog(spark, root)
    master = master.checkpoint()
    history_schema = PROFILE_HISTORY
    keys = T.StructType([T.StructField("customer_id", T.StringType())])

    def handle(batch: DataFrame, epoch: int) -> None:
        if log.is_committed("profiles", epoch):
            return
        seen = log.read("versions", history_schema)
        touched = batch.select("customer_id").distinct()
        current = seen.join(touched, seen["customer_id"].eqNullSafe(touched["customer_id"]), "left_semi").unionByName(batch)
        flagged = C.country_flags(current, master)
        overlap = C.overlap_flags(C.reconciled_profiles(flagged))
        log.commit(
            "profiles",
            epoch,
            {
                "versions": batch.select(*[f.name for f in history_schema.fields]),
                "history": C.repaired_profiles(overlap),
                "mismatches": C.country_mismatches(flagged),
                "overlaps": C.overlap_quarantine(overlap),
                "customers": touched,
            },
        )

    drain(stream, f"{root}/_checkpoint", handle)
    mismatch_schema = T.StructType(history_schema.fields + [T.StructField("issue", T.StringType())])
    overlap_schema = T.StructType(
        history_schema.fields + [T.StructField("next_effective_from", T.TimestampNTZType()), T.StructField("issue", T.StringType())]
    )
    return {
        "history": log.read_replaced("history", history_schema, "customers", ["customer_id"]),
        "mismatches": log.read_replaced("mismatches", mismatch_schema, "customers", ["customer_id"]),
        "overlaps": log.read_replaced("overlaps", overlap_schema, "customers", ["customer_id"]),
    }



"""Conforming stage: keyed, typed tables loaded parents first, with reference-key filters.

Orphan orders and payments are dropped and returned as rejects; a profile version of an
unknown customer is a violation that stops the load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.dates import PAYMENT_DATE_LAYOUTS, parse_mixed_date
from martforge.functions.money import parse_amount
from martforge.operators.dedup import dedup_if_keyed, keep_first, repeated_rows
from martforge.operators.integrity import (
    duplicate_keys,
    history_warnings,
    keep_valid_refs,
    missing_parents,
    null_keys,
    union_all,
    WARNING_KINDS,
)
from martforge.operators.ordered import dense_ids
from martforge.plans.cleaning import CUSTOMER_COLUMNS, ORDER_COLUMNS
from martforge.sources.workspace import SENT_KEYS, settled

PROFILE_OUT = [
    "profile_id", "customer_id", "segment", "kyc_status", "risk_score", "country_iso2",
    "effective_from", "effective_to", "is_current", "updated_at",
]
PAYMENT_OUT = ["payment_id", "order_id", "payment_date", "payment_method", "paid_amount"]


class IntegrityError(RuntimeError):
    """Raised when a load would break a primary, not-null or reference key."""


def conformed_customers(clean_customers: DataFrame) -> DataFrame:
    return clean_customers.where(F.col("customer_id").isNotNull()).select(*CUSTOMER_COLUMNS)


def first_orders(clean_orders: DataFrame) -> DataFrame:
    """The first row (lowest ``_seq``) of every order id."""
    return keep_first(clean_orders, ["order_id"])


def first_stored_orders(clean_orders: DataFrame) -> DataFrame:
    """The rows of ``first_orders`` for a stored table, in which few orders are repeated as a rule.

    The repeats are found from the ids and the load order alone and sent to the orders, which then
    needn't be moved. Very many repeats, or copies that share their ``_seq``, are left to ``first_orders``.
    """
    repeats = settled(repeated_rows(clean_orders, "order_id"))
    if repeats.count() > SENT_KEYS or not repeats.where("copy").isEmpty():
        return first_orders(clean_orders)
    return clean_orders.join(F.broadcast(repeats.select("_seq")), "_seq", "left_anti")


def orders_to_store(clean_orders: DataFrame, unknown: DataFrame) -> DataFrame:
    """The rows of ``conformed_orders`` for a stored table; ``unknown`` holds the customers that aren't known."""
    return first_stored_orders(clean_orders).join(unknown, "customer_id", "left_anti").select(*ORDER_COLUMNS)


def conformed_orders(clean_orders: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First row per order id, then only orders of known customers: (kept, rejected).

    Deduplication comes first, so an id whose first row names an unknown customer is
    dropped even if a later repeat names a known one.
    """
    firsts = first_orders(clean_orders)
    kept, rejected = keep_valid_refs(firsts, customers, "customer_id", "customer_id")
    return kept.select(*ORDER_COLUMNS), rejected


def rejected_orders(clean_orders: DataFrame, unknown: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """First rows per order id whose ``customer_id`` is in ``unknown``.

    Only ids that some row gives to an unknown customer can be among them, so only their rows are
    compared; ``keep`` stores these ids.
    """
    ids = keep(clean_orders.join(unknown, "customer_id", "left_semi").select("order_id").distinct())
    firsts = first_orders(clean_orders.select("order_id", "customer_id", "_seq").join(ids, "order_id", "left_semi"))
    return firsts.join(unknown, "customer_id", "left_semi")


def typed_payments(lines: DataFrame) -> DataFrame:
    """Payment lines with the date and amount parsed (day-first dates, thousands separators)."""
    return lines.select(
        "order_id",
        parse_mixed_date("payment_date", PAYMENT_DATE_LAYOUTS).alias("payment_date"),
        "payment_method",
        parse_amount("paid_amount").alias("paid_amount"),
        "_seq",
    )


def conformed_payments(clean_payments: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payments of surviving orders with parsed amount and date: (kept, rejected). Exact repeats stay."""
    # Payment lines have no id of their own, so this keeps exact repeats.
    lines = dedup_if_keyed(clean_payments, "payment_id")
    kept, rejected = keep_valid_refs(lines, orders, "order_id", "order_id")
    return typed_payments(kept), rejected


def numbered_payments(payments: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Adds a dense ``payment_id`` in load order, which only the stored table needs."""
    return dense_ids(payments, "_seq", "payment_id", bounds_from=clean_payments).select(*PAYMENT_OUT)


def conformed_profiles(repaired_profiles: DataFrame) -> DataFrame:
    """Every repaired version with a dense ``profile_id`` in load order."""
    return dense_ids(repaired_profiles, "_seq", "profile_id").select(*PROFILE_OUT)


def rejected_orphans(order_rejects: DataFrame, payment_rejects: DataFrame) -> DataFrame:
    """One row per dropped order or payment: entity, its ``_seq`` and the missing parent key."""
    orders = order_rejects.select(F.lit("order").alias("entity"), "_seq", F.col("customer_id").alias("ref_id"))
    payments = payment_rejects.select(F.lit("payment").alias("entity"), "_seq", F.col("order_id").alias("ref_id"))
    return orders.unionByName(payments)


def integrity_violations(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Key violations of the rows about to be loaded, plus history warnings, as one table."""
    checks = [
        duplicate_keys(customers, "customers", "customer_id"),
        null_keys(customers, "customers", "customer_id"),
        duplicate_keys(orders, "orders", "order_id"),
        null_keys(orders, "orders", "order_id", "customer_id"),
        missing_parents(orders, "orders", "customer_id", customers, "customer_id"),
        null_keys(payments, "payments", "order_id"),
        missing_parents(payments, "payments", "order_id", orders, "order_id"),
        null_keys(profiles, "customer_profile", "customer_id"),
        missing_parents(profiles, "customer_profile", "customer_id", customers, "customer_id"),
        history_warnings(profiles, "customer_profile", "customer_id", "effective_to", "is_current"),
    ]
    return union_all(checks).select("table_name", "kind", "key_value", F.col("rows").cast("long"))


def blocking(violations: DataFrame) -> DataFrame:
    return violations.where(~F.col("kind").isin(*WARNING_KINDS))


def raise_on_violations(violations: DataFrame, sample: int = 20) -> None:
    """Stop the load when any non-warning violation exists (a bounded sample is reported)."""
    bad = blocking(violations).limit(sample).collect()
    if bad:
        shown = ", ".join(f"{r.table_name}.{r.kind}={r.key_value!r} x{r.rows}" for r in bad)
        raise IntegrityError(f"load stopped on key violations: {shown}")

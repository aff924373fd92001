"""Customers who hold several accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.components import components
from martforge.plans.standards import standard_email


def link_customer_accounts(rows: DataFrame) -> DataFrame:
    """``customer_id, person_id, accounts``: accounts that share an email, directly or through others, are one person's.

    All ``rows (customer_id, email)`` of an id count. The person is named by its first customer_id in
    binary order. An id without a usable email is a person of its own; rows without an id are left out.
    """
    held = rows.where("customer_id IS NOT NULL").select("customer_id", standard_email("email").alias("email")).distinct()
    # One link for each account of an email, to the email's first account, instead of all pairs.
    first = held.where("email IS NOT NULL").groupBy("email").agg(F.min("customer_id").alias("first"))
    links = held.join(first, "email").select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    persons = held.select("customer_id").distinct().join(components(links).withColumnRenamed("node", "customer_id"), "customer_id", "left")
    persons = persons.select("customer_id", F.coalesce("root", "customer_id").alias("person_id"))
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return persons.join(sizes, "person_id").select("customer_id", "person_id", "accounts")

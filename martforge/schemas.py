"""Declared schemas of the five sources, their raw (text) layer, and the conformed tables.

Nothing is inferred: every reader passes one of these schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

ITEM = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)
ITEMS = T.ArrayType(ITEM)

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(12, 4)
TOTAL = T.DecimalType(38, 2)

SEQ = T.StructField("_seq", T.LongType())

CUSTOMER_MASTER = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("signup_date", T.StringType()),
        SEQ,
    ]
)

ORDER_FEED = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("items", ITEMS),
        SEQ,
    ]
)

PAYMENT_SHEET = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_date", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("paid_amount", T.StringType()),
        SEQ,
    ]
)

PROFILE_HISTORY = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("kyc_status", T.StringType()),
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("country_iso2", T.StringType()),
        T.StructField("effective_from", T.TimestampNTZType()),
        T.StructField("effective_to", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        SEQ,
    ]
)

FX_QUOTES = T.StructType(
    [
        T.StructField("rate_date", T.DateType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("quote_currency", T.StringType()),
        T.StructField("fx_rate", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        SEQ,
    ]
)

# Source table name -> declared schema.
SOURCES = {
    "customer_master": CUSTOMER_MASTER,
    "order_feed": ORDER_FEED,
    "payment_sheet": PAYMENT_SHEET,
    "profile_history": PROFILE_HISTORY,
    "fx_quotes": FX_QUOTES,
}

# Source table name -> name of its table in the raw layer.
RAW_NAMES = {
    "customer_master": "raw_customers",
    "order_feed": "raw_orders",
    "payment_sheet": "raw_payments",
    "profile_history": "raw_customer_profile",
    "fx_quotes": "raw_fx_rates_daily",
}


def data_columns(schema: T.StructType) -> list[str]:
    """Every column but the load order."""
    return [f.name for f in schema.fields if f.name != "_seq"]


def raw_schema(schema: T.StructType) -> T.StructType:
    """The raw layer keeps every data column as nullable text, plus ``_seq``."""
    return T.StructType(
        [T.StructField(n, T.StringType()) for n in data_columns(schema)] + [SEQ]
    )

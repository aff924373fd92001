"""Reports over the warehouse, the cleaned layers and the sources.

Each function takes DataFrames and returns one; the shapes follow the tables a data team
reads to check and use a daily load (reconciliations, rolling figures, quality reports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.dates import month_key
from martforge.functions.money import convert_currency, unpaid_amount, zero_if_null
from martforge.operators.ordered import running_max_before
from martforge.plans.warehouse import BASE_CURRENCY, HIGH_RISK_CUTOFF, with_exposure, with_totals
from martforge.schemas import MONEY, TOTAL


def _sum0(col: F.Column | str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(TOTAL)


# mart checks and rolling figures -------------------------------------------------------
def mart_reconciliation(mart: DataFrame, fact: DataFrame) -> DataFrame:
    """Per day in the mart or the fact: the mart's USD revenue against the fact's."""
    fact_days = fact.groupBy(F.to_date("order_date").alias("report_date")).agg(
        _sum0("amount_usd").alias("fact_revenue_usd")
    )
    mart_days = mart.select("report_date", F.col("total_revenue_usd").cast(TOTAL).alias("mart_revenue_usd"))
    both = mart_days.join(fact_days, "report_date", "full")
    return both.select(
        "report_date",
        "mart_revenue_usd",
        "fact_revenue_usd",
        (F.col("fact_revenue_usd").isNotNull() & F.col("mart_revenue_usd").isNull()).alias("mart_rows_missing"),
        (F.col("mart_revenue_usd") - F.col("fact_revenue_usd")).cast(TOTAL).alias("difference"),
    )


def mart_anomaly_flags(fact: DataFrame, rates: DataFrame, best: DataFrame, spikes: DataFrame) -> DataFrame:
    """Per order day, the fact rows and USD revenue that rest on no rate, on a repaired one, or on repeated rows.

    Rows are added up by day and currency before they meet the rates. A repaired rate is one in the
    grid that wasn't delivered for its day, or was delivered as a spike.
    """
    order = ["report_date", "currency", "order_id", "amount_usd"]
    orders = fact.withColumn("report_date", F.to_date("order_date")).groupBy(order).agg(F.count(F.lit(1)).cast("int").alias("n"))
    sums = orders.groupBy("report_date", "currency").agg(
        F.sum("n").alias("rows"),
        F.sum(F.col("n") - 1).alias("repeats"),
        _sum0(F.col("amount_usd") * F.col("n")).alias("usd"),
        _sum0(F.col("amount_usd") * (F.col("n") - 1)).alias("repeated"),
    )
    day_and_currency = [F.col("rate_date").alias("report_date"), F.col("quote_currency").alias("currency")]
    rated = lambda df: df.where((F.col("base_currency") == BASE_CURRENCY) & F.col("fx_rate").isNotNull()).select(*day_and_currency)
    delivered = rated(best).join(rated(spikes), ["report_date", "currency"], "left_anti").withColumn("delivered", F.lit(True))
    known = rated(rates).withColumn("rated", F.lit(True)).join(delivered, ["report_date", "currency"], "left")
    sums = sums.join(known, ["report_date", "currency"], "left")
    assumed = F.col("rated").isNull() & ~F.col("currency").eqNullSafe(F.lit(BASE_CURRENCY))
    repaired = F.col("rated") & F.col("delivered").isNull()
    total = lambda test, col: F.coalesce(F.sum(F.when(test, F.col(col))), F.lit(0))
    return sums.groupBy("report_date").agg(
        F.sum("rows").alias("fact_rows"),
        total(assumed, "rows").alias("assumed_rows"),
        total(assumed, "usd").cast(TOTAL).alias("assumed_usd"),
        total(repaired, "rows").alias("repaired_rows"),
        total(repaired, "usd").cast(TOTAL).alias("repaired_usd"),
        F.sum("repeats").alias("repeated_rows"),
        F.sum("repeated").cast(TOTAL).alias("repeated_usd"),
    )


def revenue_7day_rolling(mart: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day sums per mart day (days absent from the mart add nothing).

    A range frame over the day number; the mart has one row per day, so the window's single
    partition holds one row per calendar day.
    """
    day_no = F.datediff(F.col("report_date"), F.lit("1970-01-01")).cast("long")
    w = Window.orderBy("__day").rangeBetween(-6, 0)
    return (
        mart.withColumn("__day", day_no)
        .select(
            "report_date",
            F.sum("total_revenue_usd").over(w).cast(TOTAL).alias("revenue_usd_7d"),
            F.sum("unpaid_exposure").over(w).cast(TOTAL).alias("unpaid_7d"),
            F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
        )
    )


def month_over_month_revenue(mart: DataFrame) -> DataFrame:
    """Monthly USD revenue, the previous calendar month's, and the growth ratio."""
    monthly = mart.groupBy(F.trunc("report_date", "month").alias("__m")).agg(
        F.sum("total_revenue_usd").cast(TOTAL).alias("revenue_usd")
    )
    prev = monthly.select(
        F.add_months(F.col("__m"), 1).alias("__m"), F.col("revenue_usd").alias("prev_revenue_usd")
    )
    joined = monthly.join(prev, "__m", "left")
    growth = F.when(
        F.col("prev_revenue_usd").isNotNull() & (F.col("prev_revenue_usd") != 0),
        F.col("revenue_usd").cast("double") / F.col("prev_revenue_usd").cast("double") - 1,
    )
    return joined.select(
        month_key("__m").alias("month"), "revenue_usd", "prev_revenue_usd", growth.cast("double").alias("growth")
    )


def kyc_unpaid_exposure(fact: DataFrame, totals: DataFrame | None) -> DataFrame:
    rows = with_exposure(fact, totals)
    return rows.groupBy("order_month", "kyc_status").agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"),
        _sum0("unpaid").alias("unpaid"),
        F.coalesce(F.sum(F.when(F.col("risk_score") > HIGH_RISK_CUTOFF, F.col("unpaid"))), F.lit(0))
        .cast(TOTAL)
        .alias("high_risk_unpaid"),
    )


def monthly_segment_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_month", "segment").agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"), _sum0("amount_usd").alias("revenue_usd")
    )


def currency_daily_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.to_date("order_date").alias("report_date"), "currency").agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"),
        _sum0("amount").alias("amount"),
        _sum0("amount_usd").alias("amount_usd"),
        F.max("fx_rate").alias("fx_rate"),
    )


def monthly_fact_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_month").agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"), _sum0("amount_usd").alias("total_amount_usd")
    )


def customer_exposure(orders: DataFrame, totals: DataFrame | None, profiles: DataFrame) -> DataFrame:
    """Per customer: orders, USD revenue, unpaid amount and current risk. ``orders`` has one row per order."""
    orders = with_totals(orders, totals)
    unpaid = unpaid_amount(F.col("amount"), zero_if_null(F.col("total_paid_amount")))
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        _sum0("amount_usd").alias("revenue_usd"),
        F.coalesce(F.sum(unpaid), F.lit(0)).cast(TOTAL).alias("unpaid"),
    )
    risk = profiles.where(F.col("is_current")).groupBy("customer_id").agg(
        F.max("risk_score").alias("current_risk_score")
    )
    return per_customer.join(risk, "customer_id", "left").select(
        "customer_id", "orders", "revenue_usd", "unpaid", F.col("current_risk_score").cast("int")
    )


def top_customers_usd(orders: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the most USD revenue. The ranking sorts only the per-customer
    totals and keeps the first ``n`` per task before merging (a top-k, not a global sort)."""
    per_customer = orders.groupBy("customer_id").agg(
        _sum0("amount_usd").alias("revenue_usd"), F.count(F.lit(1)).cast("long").alias("orders")
    )
    top = per_customer.orderBy(F.col("revenue_usd").desc(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("revenue_usd").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "revenue_usd", "orders")


def order_payment_reconciliation(orders: DataFrame, totals: DataFrame) -> DataFrame:
    joined = orders.join(totals.select("order_id", "total_paid_amount"), "order_id", "left")
    paid = zero_if_null(F.col("total_paid_amount")).cast("decimal(28,2)")
    state = (
        F.when(F.col("amount").isNull(), "unknown")
        .when(F.col("paid") == 0, "unpaid")
        .when(F.col("paid") > F.col("amount"), "overpaid")
        .when(F.col("paid") == F.col("amount"), "paid")
        .otherwise("part_paid")
    )
    return (
        joined.withColumn("paid", paid)
        .select(
            "order_id",
            "amount",
            "paid",
            (F.col("amount") - F.col("paid")).cast("decimal(29,2)").alias("balance"),
            state.alias("state"),
        )
    )


def payment_overpay_report(orders: DataFrame, totals: DataFrame | None) -> DataFrame:
    """Per order month and currency: orders paid more than their amount, and the excess in USD.

    ``orders`` has one row per order with its rate; each excess is rounded before it is added up.
    """
    paid = F.col("total_paid_amount")
    over = with_totals(orders, totals).where((paid > F.col("amount")) & (paid != 0))
    return over.withColumn("excess", convert_currency(paid - F.col("amount"), "fx_rate")).groupBy(
        month_key("order_date").alias("order_month"), "currency"
    ).agg(F.count(F.lit(1)).cast("long").alias("overpaid_orders"), _sum0("excess").alias("excess_usd"))


def payment_delay_profile(orders: DataFrame, totals: DataFrame | None) -> DataFrame:
    joined = with_totals(orders, totals)
    delay = F.datediff(F.col("last_payment_date"), F.to_date("order_date"))
    return (
        joined.withColumn("__delay", delay)
        .groupBy(month_key("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("orders"),
            F.count("payment_count").cast("long").alias("paid_orders"),
            F.avg(F.col("__delay").cast("double")).alias("avg_delay_days"),
            F.max("__delay").cast("int").alias("max_delay_days"),
            F.count_if(F.col("__delay") < 0).cast("long").alias("early_paid_orders"),
        )
    )


def payment_method_mix(payments: DataFrame) -> DataFrame:
    return payments.groupBy(month_key("payment_date").alias("pay_month"), "payment_method").agg(
        F.count(F.lit(1)).cast("long").alias("lines"), _sum0("paid_amount").alias("paid")
    )


# orders and customers as delivered --------------------------------------------------------
def late_order_arrivals(clean_orders: DataFrame, days: int = 7) -> DataFrame:
    """Rows whose order day lies more than ``days`` behind the newest day loaded before them."""
    marked = running_max_before(clean_orders.select("_seq", "order_id", "order_date"), "_seq", "order_date", "high_water")
    late = marked.where(
        F.col("high_water").isNotNull() & (F.col("order_date") < F.col("high_water") - F.expr(f"interval {days} days"))
    )
    return late.select(
        "_seq", "order_id", "order_date", "high_water",
        F.datediff(F.col("high_water"), F.col("order_date")).cast("int").alias("days_late"),
    )


def _copies(df: DataFrame, key: str, version_cols: list[str], first_cols: dict[str, str], first_seq_name: str) -> DataFrame:
    """Keys on more than one row, with row count, distinct versions and the first row's values."""
    version = F.struct(*[F.col(c) for c in version_cols])
    first = F.min(F.struct(F.col("_seq").alias("s"), *[F.col(c).alias(c) for c in first_cols]))
    per_version = df.where(F.col(key).isNotNull()).groupBy(key, version.alias("__v")).agg(
        F.count(F.lit(1)).alias("__n"), first.alias("__first")
    )
    per_key = per_version.groupBy(key).agg(
        F.sum("__n").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("distinct_versions"),
        F.min("__first").alias("__first"),
    )
    out = per_key.where(F.col("copies") > 1)
    return out.select(
        key, "copies", "distinct_versions", F.col("__first.s").alias(first_seq_name),
        *[F.col(f"__first.{c}").alias(alias) for c, alias in first_cols.items()],
    )


def customer_conflicts(master: DataFrame) -> DataFrame:
    """Customer ids on several rows of the master (blank rows left out)."""
    rows = master.na.drop(how="all", subset=["customer_id", "name", "email", "country", "signup_date"])
    return _copies(rows, "customer_id", ["name", "email", "country", "signup_date"], {}, "kept_seq")


def duplicate_order_conflicts(clean_orders: DataFrame) -> DataFrame:
    """Order ids on several cleaned rows, whether the copies agree, and the row that is kept."""
    version_cols = ["customer_id", "order_date", "amount", "currency", "status", "items"]
    out = _copies(clean_orders, "order_id", version_cols, {"amount": "first_amount"}, "first_seq")
    return out.withColumn("first_amount", F.col("first_amount").cast(MONEY))


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per basket line, in list order (1-based ``line_no``)."""
    lines = orders.select("order_id", F.posexplode("items").alias("__pos", "__item"))
    price = F.col("__item.unit_price")
    # Every digit that a double has: up to 16 places below 10^11, and no more than 6 from there on.
    exact = [F.round(F.col("__item.qty").cast("decimal(10,0)") * price.try_cast(kind), 2).try_cast(MONEY) for kind in ("decimal(27,16)", "decimal(27,6)")]
    value = F.when(F.abs(price) < 1e11, exact[0]).otherwise(exact[1])
    return lines.select(
        "order_id",
        (F.col("__pos") + 1).cast("int").alias("line_no"),
        F.col("__item.sku").alias("sku"),
        F.col("__item.qty").alias("qty"),
        F.col("__item.unit_price").alias("unit_price"),
        value.alias("line_value"),
    )


def sku_sales(lines: DataFrame) -> DataFrame:
    """Per SKU: distinct orders, units and value. Distinct orders come from a per (sku, order)
    pre-aggregate, so no set of order ids is ever held for a SKU."""
    per_order = lines.where(F.col("sku").isNotNull()).groupBy("sku", "order_id").agg(
        F.sum("qty").alias("__units"), F.sum("line_value").alias("__value")
    )
    return per_order.groupBy("sku").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("__units").cast("long").alias("units"),
        _sum0("__value").alias("value"),
    )


# profile history -----------------------------------------------------------------------
def current_version_conflicts(profiles: DataFrame) -> DataFrame:
    per = profiles.groupBy("customer_id").agg(
        F.count_if(F.col("effective_to").isNull()).cast("long").alias("open_versions"),
        F.count_if(F.col("is_current")).cast("long").alias("current_versions"),
    )
    return per.where((F.col("open_versions") > 1) | (F.col("current_versions") > 1))


def segment_transitions(profiles: DataFrame) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy(F.col("effective_from").asc_nulls_last(), "_seq")
    with_prev = profiles.select(
        "customer_id", "effective_from", "segment", F.lag("segment").over(w).alias("from_segment"),
        F.row_number().over(w).alias("__n"),
    )
    moves = with_prev.where((F.col("__n") > 1) & ~F.col("from_segment").eqNullSafe(F.col("segment")))
    return moves.groupBy(
        month_key("effective_from").alias("month"), "from_segment", F.col("segment").alias("to_segment")
    ).agg(F.count(F.lit(1)).cast("long").alias("transitions"))


def profile_as_of_snapshot(profiles: DataFrame, at: str = "2024-07-01 00:00:00") -> DataFrame:
    instant = F.lit(at).cast("timestamp_ntz")
    valid = (F.col("effective_from") <= instant) & (F.col("effective_to").isNull() | (instant < F.col("effective_to")))
    return profiles.where(valid).select(
        "customer_id", "segment", "kyc_status", "risk_score", "effective_from", "effective_to", "_seq"
    )


# FX quality ---------------------------------------------------------------------------
def fx_monthly_rate_stats(rates: DataFrame) -> DataFrame:
    return rates.groupBy("base_currency", "quote_currency", month_key("rate_date").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        F.count_if(F.col("source") == "IMPUTED").cast("long").alias("imputed_days"),
        F.avg(F.col("fx_rate").cast("double")).alias("avg_rate"),
        F.min("fx_rate").alias("min_rate"),
        F.max("fx_rate").alias("max_rate"),
    )


def fx_coverage_report(quotes: DataFrame, best: DataFrame, spikes: DataFrame, repaired: DataFrame) -> DataFrame:
    series = ["base_currency", "quote_currency"]
    per_day = quotes.groupBy(*series, "rate_date").agg(
        F.count_if(F.col("source").isNull() | (F.col("source") != "API_SECONDARY")).alias("__other")
    )
    delivered = per_day.groupBy(*series).agg(
        F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"),
        F.count("rate_date").cast("long").alias("quoted_days"),
        F.count_if(F.col("rate_date").isNotNull() & (F.col("__other") == 0)).cast("long").alias("secondary_only_days"),
    )
    nulls = best.groupBy(*series).agg(F.count_if(F.col("fx_rate").isNull()).cast("long").alias("null_rate_days"))
    spiked = spikes.groupBy(*series).agg(F.count(F.lit(1)).cast("long").alias("spikes"))
    filled = repaired.groupBy(*series).agg(
        F.count_if(F.col("source") == "IMPUTED").cast("long").alias("imputed_days"),
        F.count_if(F.col("fx_rate").isNull()).cast("long").alias("unfilled_days"),
    )
    out = delivered
    for part in (nulls, spiked, filled):
        # Null-safe keys: a series whose currency is missing is still one series.
        renamed = part.select(*[F.col(c).alias(f"__{c}") for c in series], *[c for c in part.columns if c not in series])
        cond = [out[c].eqNullSafe(renamed[f"__{c}"]) for c in series]
        out = out.join(renamed, cond, "left").drop(*[f"__{c}" for c in series])
    return out.select(
        *series, "first_date", "last_date", "quoted_days", "secondary_only_days",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("null_rate_days", "spikes", "imputed_days", "unfilled_days")],
    )


# data faults the load accepts as delivered ---------------------------------------------------
def profile_gap_report(profiles: DataFrame) -> DataFrame:
    """Closed versions that end before the customer's next version starts (a gap in the history,
    left as delivered by the repair): one row per gap with its length in whole days."""
    w = Window.partitionBy("customer_id").orderBy(F.col("effective_from").asc_nulls_last(), "_seq")
    nxt = profiles.withColumn("next_effective_from", F.lead("effective_from").over(w))
    gaps = nxt.where(F.col("effective_to").isNotNull() & F.col("next_effective_from").isNotNull()
                     & (F.col("effective_to") < F.col("next_effective_from")))
    return gaps.select(
        "customer_id", "_seq", "effective_to", "next_effective_from",
        F.datediff(F.col("next_effective_from"), F.col("effective_to")).cast("int").alias("gap_days"),
    )


def overpaid_orders(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Per order month and currency: orders paid more than their amount, and the excess in the
    order's currency (the mart does not cap payments, so this is what it over-reports)."""
    joined = orders.join(totals.select("order_id", "total_paid_amount"), "order_id")
    over = joined.where(F.col("amount").isNotNull() & (F.col("total_paid_amount") > F.col("amount")))
    return over.groupBy(month_key("order_date").alias("order_month"), "currency").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum(F.col("total_paid_amount") - F.col("amount")).cast(TOTAL).alias("excess"),
    )

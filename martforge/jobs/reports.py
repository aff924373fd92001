"""Report jobs: reconciliations, rolling and monthly figures, quality and approximate reports.

Each takes ``(spark, source_dir)`` and returns a DataFrame built from the stages; reports
are read-only views of the load; only the list of losses is written, as a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.jobs.common import publish, stages
from martforge.operators.integrity import union_all
from martforge.plans import approx as A
from martforge.plans import losses as L
from martforge.plans import reports as R
from martforge.plans.baskets import bought_together as skus_in_same_orders
from martforge.plans.receivables import daily_receivables as receivables_by_day
from martforge.plans.standards import standardize_customers as with_standard_values


def mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-by-day check of the mart's USD revenue against the order fact."""
    st = stages(spark, source_dir)
    return R.mart_reconciliation(st.daily_metrics_mart, st.orders_enriched_fact)


def revenue_7day_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing seven-calendar-day USD revenue and unpaid exposure per mart day."""
    return R.revenue_7day_rolling(stages(spark, source_dir).daily_metrics_mart)


def month_over_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly USD revenue with the previous month's and the growth ratio."""
    return R.month_over_month_revenue(stages(spark, source_dir).daily_metrics_mart)


def kyc_unpaid_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpaid and high-risk unpaid exposure per order month and KYC status."""
    st = stages(spark, source_dir)
    return R.kyc_unpaid_exposure(st.orders_enriched_fact, st.payments_per_order)


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment lines and amount per payment month and method."""
    return R.payment_method_mix(stages(spark, source_dir).payment_lines)


def fx_monthly_rate_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean, low and high of every repaired rate series."""
    return R.fx_monthly_rate_stats(stages(spark, source_dir).fx_rates_daily)


def late_order_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders loaded more than a week behind the newest order day already loaded."""
    return R.late_order_arrivals(stages(spark, source_dir).clean_orders)


def payment_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: paid orders and the delay to the last payment."""
    st = stages(spark, source_dir)
    return R.payment_delay_profile(st.conform_orders, st.payments_per_order)


def segment_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly counts of segment changes between consecutive profile versions."""
    return R.segment_transitions(stages(spark, source_dir).repair_profile_overlaps)


def customer_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids delivered more than once, with copies and distinct versions."""
    return R.customer_conflicts(stages(spark, source_dir).sources["customer_master"])


def duplicate_order_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids delivered more than once, with copies, versions and the kept row."""
    return R.duplicate_order_conflicts(stages(spark, source_dir).clean_orders)


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: amount, paid, balance and payment state."""
    st = stages(spark, source_dir)
    return R.order_payment_reconciliation(st.conform_orders, st.payments_per_order)


def customer_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, USD revenue, unpaid exposure and current risk score."""
    st = stages(spark, source_dir)
    return R.customer_exposure(st.orders_in_usd, st.payments_per_order, st.profile_versions)


def monthly_segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD revenue and fact rows per order month and segment."""
    return R.monthly_segment_revenue(stages(spark, source_dir).orders_enriched_fact)


def currency_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and currency: rows, amount, USD amount and the rate applied."""
    return R.currency_daily_revenue(stages(spark, source_dir).orders_enriched_fact)


def fx_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rate series: span, delivered, secondary-only, spiked, imputed and unfilled days."""
    st = stages(spark, source_dir)
    return R.fx_coverage_report(
        st.sources["fx_quotes"], st.fx_best_quote_per_day, st.fx_spike_quarantine, st.fx_rates_daily
    )


def profile_as_of_snapshot(spark: SparkSession, source_dir: str, at: str = "2024-07-01 00:00:00") -> DataFrame:
    """Every profile version valid at the instant ``at``."""
    return R.profile_as_of_snapshot(stages(spark, source_dir).repair_profile_overlaps, at)


def top_customers_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 customers with the most USD revenue."""
    return R.top_customers_usd(stages(spark, source_dir).orders_in_usd)


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed order baskets, one row per line."""
    return R.order_lines(stages(spark, source_dir).conform_orders)


def sku_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per SKU: orders, units and value."""
    return R.sku_sales(R.order_lines(stages(spark, source_dir).conform_orders))


def approx_daily_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per day and per month."""
    return A.daily_distinct_customers(stages(spark, source_dir).conform_orders)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate order-amount quantiles per currency."""
    return A.amount_quantiles(stages(spark, source_dir).conform_orders)


def approx_top_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most frequently ordered SKUs."""
    return A.top_skus(R.order_lines(stages(spark, source_dir).conform_orders))


def profile_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps between consecutive profile versions, with their length in days."""
    return R.profile_gap_report(stages(spark, source_dir).repair_profile_overlaps)


def overpaid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders paid more than their amount, per order month and currency, with the excess."""
    st = stages(spark, source_dir)
    return R.overpaid_orders(st.conform_orders, st.payments_per_order)


def payment_overpay_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overpaid orders per order month and currency, with the excess in USD."""
    st = stages(spark, source_dir)
    return R.payment_overpay_report(st.orders_in_usd, st.payments_per_order)


def daily_receivables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open orders and what they owe in USD at the end of every day."""
    st = stages(spark, source_dir)
    st.store_orders()
    return receivables_by_day(st.orders_in_usd, st.payment_lines)


def standardize_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with standard names, emails, countries and dates, and what couldn't be read."""
    return with_standard_values(stages(spark, source_dir).conform_customers)


def mart_anomaly_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each day's USD revenue rests on assumed or repaired rates, or on repeated fact rows."""
    st = stages(spark, source_dir)
    return R.mart_anomaly_flags(st.orders_enriched_fact, st.fx_rates_daily, st.fx_best_quote_per_day, st.fx_spike_quarantine)


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten SKUs most often bought in the same order as each SKU."""
    return skus_in_same_orders(stages(spark, source_dir).conform_orders)


def load_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rows that a load drops or loads with a value missing, and why."""
    st = stages(spark, source_dir)
    losses = [
        L.customer_losses(st.sources["customer_master"]),
        L.order_losses(st.sources["order_feed"], st.conform_customers, st.fx_rates_daily),
        L.payment_losses(st.sources["payment_sheet"], st.conform_orders),
    ]
    return publish(spark, source_dir, "quarantine", {"load_losses": union_all(losses)})["load_losses"]

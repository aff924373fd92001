"""Jobs of the cleaning, conforming and warehouse stages, one per table.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds the five source tables,
builds its table from them, writes it when the table is part of the daily load (replacing
the previous version atomically), and returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.jobs.common import publish, read_fact, stages
from martforge.operators.integrity import duplicate_keys, missing_parents, null_keys
from martforge.plans import conforming as K
from martforge.plans import reports as R
from martforge.plans.warehouse import for_month_folders


# cleaned and quarantine ---------------------------------------------------------------------
def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer master without blank lines, the first loaded row per id."""
    st = stages(spark, source_dir)
    return publish(spark, source_dir, "cleaned", {"cleaned_customers": st.clean_customers})["cleaned_customers"]


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with parsed dates and decimal amounts; unusable rows dropped, repeats kept."""
    st = stages(spark, source_dir)
    return publish(spark, source_dir, "cleaned", {"cleaned_orders": st.clean_orders})["cleaned_orders"]


def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment lines with an order id, as delivered."""
    st = stages(spark, source_dir)
    return publish(spark, source_dir, "cleaned", {"cleaned_payments": st.clean_payments})["cleaned_payments"]


def fx_best_quote_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """One quote per day and currency pair, primary source first."""
    return stages(spark, source_dir).fx_best_quote_per_day


def fx_spike_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates more than 50% away from their trailing seven-row median."""
    st = stages(spark, source_dir)
    return publish(spark, source_dir, "quarantine", {"fx_rate_anomalies": st.fx_spike_quarantine})["fx_rate_anomalies"]


def repair_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete daily rate grid with spikes removed and gaps filled."""
    st = stages(spark, source_dir)
    return publish(spark, source_dir, "cleaned", {"cleaned_fx_rates_daily": st.fx_rates_daily})["cleaned_fx_rates_daily"]


def profile_country_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile versions whose country differs from the master's."""
    st = stages(spark, source_dir)
    name = "customer_profile_country_mismatches"
    return publish(spark, source_dir, "quarantine", {name: st.profile_country_mismatches})[name]


def reconcile_profile_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile versions with the master's country written over mismatches."""
    return stages(spark, source_dir).reconcile_profile_country


def profile_overlap_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions that end after the next version starts."""
    st = stages(spark, source_dir)
    name = "customer_profile_overlaps"
    return publish(spark, source_dir, "quarantine", {name: st.profile_overlap_quarantine})[name]


def repair_profile_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciled history with overlapping versions cut back."""
    st = stages(spark, source_dir)
    name = "cleaned_customer_profile"
    return publish(spark, source_dir, "cleaned", {name: st.repair_profile_overlaps})[name]


# conformed ------------------------------------------------------------------------------
def conform_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed customer table; a duplicate or null id fails the load."""
    st = stages(spark, source_dir)
    customers = st.conform_customers
    K.raise_on_violations(
        duplicate_keys(customers, "customers", "customer_id").unionByName(null_keys(customers, "customers", "customer_id"))
    )
    return publish(spark, source_dir, "conformed", {"customers": customers})["customers"]


def conform_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """First row per order id, kept only for known customers."""
    st = stages(spark, source_dir)
    return publish(spark, source_dir, "conformed", {"orders": st.conform_orders})["orders"]


def conform_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments of surviving orders with parsed values and a dense ``payment_id``."""
    st = stages(spark, source_dir)
    return publish(spark, source_dir, "conformed", {"payments": st.conform_payments})["payments"]


def conform_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile history with a dense ``profile_id``; an unknown customer fails the load."""
    st = stages(spark, source_dir)
    history = st.repair_profile_overlaps
    K.raise_on_violations(
        null_keys(history, "customer_profile", "customer_id").unionByName(
            missing_parents(history, "customer_profile", "customer_id", st.conform_customers, "customer_id")
        )
    )
    return publish(spark, source_dir, "conformed", {"customer_profile": st.conform_profiles})["customer_profile"]


def rejected_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and payments dropped by the reference-key filters."""
    st = stages(spark, source_dir)
    return publish(spark, source_dir, "quarantine", {"rejected_orphans": st.rejected_orphans})["rejected_orphans"]


def integrity_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key violations of the rows to be loaded, plus history warnings."""
    return stages(spark, source_dir).integrity_violations


def current_version_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with several open-ended or several current versions."""
    return R.current_version_conflicts(stages(spark, source_dir).repair_profile_overlaps)


# warehouse ------------------------------------------------------------------------------
def orders_enriched_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact with profile at order time, daily rate and USD amount, stored by month."""
    st = stages(spark, source_dir)
    name = "curated_orders_enriched"
    fact = for_month_folders(st.orders_enriched_fact)
    out = publish(spark, source_dir, "warehouse", {name: fact}, {name: ["order_month"]})[name]
    return read_fact(out)


def payments_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid amount, last payment day and payment lines per order."""
    st = stages(spark, source_dir)
    name = "curated_payments_aggregated"
    return publish(spark, source_dir, "warehouse", {name: st.payments_per_order})[name]


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with the segment, risk score and KYC status of their current profile."""
    st = stages(spark, source_dir)
    return publish(spark, source_dir, "warehouse", {"dim_customers": st.dim_customers})["dim_customers"]


def daily_metrics_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue, exposure and top segment."""
    st = stages(spark, source_dir)
    name = "mart_daily_metrics"
    return publish(spark, source_dir, "warehouse", {name: st.daily_metrics_mart})[name]


def monthly_fact_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact written as one folder per month and read back as one table, summarized by month."""
    fact = orders_enriched_fact(spark, source_dir)
    return R.monthly_fact_summary(fact)

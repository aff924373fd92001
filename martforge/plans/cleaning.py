"""Cleaning stage: quality rules, FX series repair and type-2 history repair.

Every function takes and returns DataFrames; nothing is read or written here.
Quarantines copy the offending rows with an ``issue`` code while the rows themselves are
repaired and kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.dates import ORDER_DATE_LAYOUTS, at_midnight, parse_mixed_date
from martforge.functions.series import is_spike
from martforge.operators.dedup import keep_first, keep_first_by_priority
from martforge.operators.history import flag_master_mismatch, next_start, overlaps
from martforge.operators.quality import drop_blank_rows, quarantine_rows, require_columns
from martforge.operators.timeseries import calendar_grid, fill_from_neighbours, rolling_median
from martforge.schemas import MONEY, RATE

CUSTOMER_COLUMNS = ["customer_id", "name", "email", "country", "signup_date"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "amount", "currency", "status", "items", "_seq"]
PAYMENT_COLUMNS = ["order_id", "payment_date", "payment_method", "paid_amount", "_seq"]
FX_KEY = ["rate_date", "base_currency", "quote_currency"]
FX_SERIES = ["base_currency", "quote_currency"]
FX_COLUMNS = ["rate_date", "base_currency", "quote_currency", "fx_rate", "source", "ingested_at"]
PROFILE_COLUMNS = [
    "customer_id", "segment", "kyc_status", "risk_score", "country_iso2",
    "effective_from", "effective_to", "is_current", "updated_at", "_seq",
]

FX_SPIKE = "FX_SPIKE"
INCONSISTENT_COUNTRY = "INCONSISTENT_COUNTRY"
OVERLAPPING_SCD2 = "OVERLAPPING_SCD2"
IMPUTED = "IMPUTED"


# customers, orders, payments ---------------------------------------------------------
def cleaned_customers(master: DataFrame) -> DataFrame:
    """Blank lines dropped; per customer_id (null ids forming one group) the lowest ``_seq`` row.

    Values pass unchanged, so ids differing in case or padding stay different customers.
    """
    rows = drop_blank_rows(master, CUSTOMER_COLUMNS)
    return keep_first(rows, ["customer_id"]).select(*CUSTOMER_COLUMNS, "_seq")


def cleaned_orders(feed: DataFrame, layouts=ORDER_DATE_LAYOUTS) -> DataFrame:
    """Order dates parsed from mixed layouts; rows lacking id, customer or a real date dropped.

    Repeats and null, zero or negative amounts stay; text is not trimmed.
    """
    typed = feed.select(
        "order_id",
        "customer_id",
        at_midnight(parse_mixed_date("order_date", layouts)).alias("order_date"),
        F.col("amount").try_cast(MONEY).alias("amount"),
        "currency",
        "status",
        "items",
        "_seq",
    )
    return require_columns(typed, ["order_id", "customer_id", "order_date"])


def cleaned_payments(sheet: DataFrame) -> DataFrame:
    """Payment lines without an order id dropped; everything else kept as delivered text."""
    return require_columns(sheet, ["order_id"]).select(*PAYMENT_COLUMNS)


# FX -----------------------------------------------------------------------------------
def best_fx_quotes(quotes: DataFrame) -> DataFrame:
    """One quote per day and pair: the source sorting first in binary order (nulls last), then
    the lowest ``_seq``. The rate becomes decimal(12,4); NaN counts as missing."""
    rate = F.when(F.isnan("fx_rate"), F.lit(None)).otherwise(F.col("fx_rate"))
    typed = quotes.withColumn("fx_rate", rate.try_cast(RATE))
    best = keep_first_by_priority(typed, FX_KEY, "source")
    return best.select(*FX_COLUMNS, "_seq")


def fx_with_spike_flags(best: DataFrame, rows: int = 7, threshold: float = 0.5) -> DataFrame:
    """Adds ``rolling_median`` (trailing ``rows``-row median per series) and ``__spike``."""
    with_median = rolling_median(best, FX_SERIES, "rate_date", "fx_rate", rows=rows)
    return with_median.withColumn("__spike", is_spike(F.col("fx_rate"), F.col("rolling_median"), threshold))


def fx_spikes(flagged: DataFrame) -> DataFrame:
    """Quarantine copy of the spikes, with the original rate and the median that flagged it."""
    return quarantine_rows(flagged.select(*FX_COLUMNS, "rolling_median", "__spike"), F.col("__spike"), FX_SPIKE).drop("__spike")


def repaired_fx_rates(flagged: DataFrame) -> DataFrame:
    """Complete day x series grid: spikes nulled, missing days added as ``IMPUTED``, then every
    null rate filled from the last earlier rate of its series or, failing that, the first later one."""
    observed = flagged.select(
        *FX_KEY,
        F.when(F.col("__spike"), F.lit(None).cast(RATE)).otherwise(F.col("fx_rate")).alias("fx_rate"),
        "source",
        "ingested_at",
        F.lit(True).alias("__present"),
    )
    grid = calendar_grid(observed, FX_SERIES, "rate_date")
    # The presence marker, not the source value, tells a missing day from a delivered row
    # whose source happens to be null.
    obs = observed.select(*[F.col(c).alias(f"__{c}") for c in FX_KEY], "fx_rate", "source", "ingested_at", "__present")
    # Null-safe on the series: a series whose currency is missing still keeps its own rows.
    cond = [grid["rate_date"] == obs["__rate_date"]] + [grid[c].eqNullSafe(obs[f"__{c}"]) for c in FX_SERIES]
    dense = grid.join(obs, cond, "left").select(
        *[grid[c] for c in FX_KEY],
        "fx_rate",
        F.when(F.col("__present").isNull(), F.lit(IMPUTED)).otherwise(F.col("source")).alias("source"),
        "ingested_at",
    )
    return fill_from_neighbours(dense, FX_SERIES, "rate_date", "fx_rate").select(*FX_COLUMNS)


# profiles -----------------------------------------------------------------------------
def country_flags(profiles: DataFrame, master: DataFrame) -> DataFrame:
    """Profiles with ``__master_value`` (the master's country) and ``__mismatch``."""
    return flag_master_mismatch(profiles, master, "customer_id", "country_iso2", "country")


def country_mismatches(flagged: DataFrame) -> DataFrame:
    return quarantine_rows(flagged.select(*PROFILE_COLUMNS, "__mismatch"), F.col("__mismatch"), INCONSISTENT_COUNTRY).drop("__mismatch")


def reconciled_profiles(flagged: DataFrame) -> DataFrame:
    """Every version; on mismatching ones the country becomes the master's text as held."""
    country = F.when(F.col("__mismatch"), F.col("__master_value")).otherwise(F.col("country_iso2"))
    return flagged.withColumn("country_iso2", country).select(*PROFILE_COLUMNS)


def overlap_flags(reconciled: DataFrame) -> DataFrame:
    """Adds ``next_effective_from`` and ``__overlap`` (end strictly after the next start)."""
    with_next = next_start(reconciled, "customer_id", "effective_from")
    return with_next.withColumn("__overlap", overlaps(F.col("effective_to"), F.col("next_effective_from")))


def overlap_quarantine(flagged: DataFrame) -> DataFrame:
    rows = flagged.select(*PROFILE_COLUMNS, "next_effective_from", "__overlap")
    return quarantine_rows(rows, F.col("__overlap"), OVERLAPPING_SCD2).drop("__overlap")


def repaired_profiles(flagged: DataFrame) -> DataFrame:
    """Overlapping versions cut back to the next start; gaps, open ends and flags untouched."""
    end = F.when(F.col("__overlap"), F.col("next_effective_from")).otherwise(F.col("effective_to"))
    return flagged.withColumn("effective_to", end).select(*PROFILE_COLUMNS)

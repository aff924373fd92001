"""The whole daily flow as lazily built, memoized DataFrames.

``Stages`` wires the cleaning, conforming and warehouse plans together. Each stage is
built on first use from the stages before it; a stage can also be pinned to an already
written table (``pin``) so later stages read it instead of recomputing it, which is how
the daily run cuts lineage between layers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from martforge.operators.integrity import missing_refs
from martforge.plans import cleaning as C
from martforge.plans import conforming as K
from martforge.plans import warehouse as W
from martforge.sources.workspace import settled, settled_keys


class Stages:
    def __init__(self, sources: dict[str, DataFrame], materialize: Callable[[DataFrame], DataFrame] | None = None):
        self.sources = dict(sources)
        self._cache: dict[str, object] = {}
        # Applied once to small tables that many later stages reuse (the rate grid).
        self._materialize = materialize or (lambda df: df)

    def pin(self, name: str, df: DataFrame) -> None:
        self._cache[name] = df

    def store_orders(self) -> None:
        """Find the conformed orders once, without moving them, for several later readers that need no items."""
        unknown = settled_keys(missing_refs(self.clean_orders, self.conform_customers, "customer_id"))
        self.pin("conform_orders", settled(K.orders_to_store(self.clean_orders, unknown).drop("items")))

    def _get(self, name: str, build: Callable[[], object]):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    # cleaned ---------------------------------------------------------------------------
    @property
    def clean_customers(self) -> DataFrame:
        return self._get("clean_customers", lambda: C.cleaned_customers(self.sources["customer_master"]))

    @property
    def clean_orders(self) -> DataFrame:
        return self._get("clean_orders", lambda: C.cleaned_orders(self.sources["order_feed"]))

    @property
    def clean_payments(self) -> DataFrame:
        return self._get("clean_payments", lambda: C.cleaned_payments(self.sources["payment_sheet"]))

    @property
    def fx_best_quote_per_day(self) -> DataFrame:
        return self._get("fx_best_quote_per_day", lambda: C.best_fx_quotes(self.sources["fx_quotes"]))

    @property
    def _fx_flagged(self) -> DataFrame:
        return self._get("_fx_flagged", lambda: C.fx_with_spike_flags(self.fx_best_quote_per_day))

    @property
    def fx_spike_quarantine(self) -> DataFrame:
        return self._get("fx_spike_quarantine", lambda: C.fx_spikes(self._fx_flagged))

    @property
    def repair_fx_rates(self) -> DataFrame:
        return self._get("repair_fx_rates", lambda: C.repaired_fx_rates(self._fx_flagged))

    @property
    def _country_flagged(self) -> DataFrame:
        return self._get(
            "_country_flagged",
            lambda: C.country_flags(self.sources["profile_history"], self.clean_customers),
        )

    @property
    def profile_country_mismatches(self) -> DataFrame:
        return self._get("profile_country_mismatches", lambda: C.country_mismatches(self._country_flagged))

    @property
    def reconcile_profile_country(self) -> DataFrame:
        return self._get("reconcile_profile_country", lambda: C.reconciled_profiles(self._country_flagged))

    @property
    def _overlap_flagged(self) -> DataFrame:
        return self._get("_overlap_flagged", lambda: C.overlap_flags(self.reconcile_profile_country))

    @property
    def profile_overlap_quarantine(self) -> DataFrame:
        return self._get("profile_overlap_quarantine", lambda: C.overlap_quarantine(self._overlap_flagged))

    @property
    def repair_profile_overlaps(self) -> DataFrame:
        return self._get("repair_profile_overlaps", lambda: C.repaired_profiles(self._overlap_flagged))

    # conformed -------------------------------------------------------------------------
    @property
    def conform_customers(self) -> DataFrame:
        return self._get("conform_customers", lambda: K.conformed_customers(self.clean_customers))

    @property
    def _orders_split(self) -> tuple[DataFrame, DataFrame]:
        return self._get("_orders_split", lambda: K.conformed_orders(self.clean_orders, self.conform_customers))

    @property
    def conform_orders(self) -> DataFrame:
        return self._get("conform_orders", lambda: self._orders_split[0])

    @property
    def _order_rejects(self) -> DataFrame:
        return self._get("_order_rejects", lambda: self._orders_split[1])

    @property
    def _payments_split(self) -> tuple[DataFrame, DataFrame]:
        return self._get("_payments_split", lambda: K.conformed_payments(self.clean_payments, self.conform_orders))

    @property
    def conform_payments(self) -> DataFrame:
        return self._get("conform_payments", lambda: K.numbered_payments(self._payments_split[0], self.clean_payments))

    @property
    def payment_lines(self) -> DataFrame:
        """Conformed payments for readers that need no ``payment_id``: the stored table if there is one."""
        return self._cache.get("conform_payments") or self._payments_split[0]

    @property
    def profile_versions(self) -> DataFrame:
        """Conformed profiles for readers that need no ``profile_id``: the stored table if there is one."""
        return self._cache.get("conform_profiles") or self.repair_profile_overlaps

    @property
    def _payment_rejects(self) -> DataFrame:
        return self._get("_payment_rejects", lambda: self._payments_split[1])

    @property
    def conform_profiles(self) -> DataFrame:
        return self._get("conform_profiles", lambda: K.conformed_profiles(self.repair_profile_overlaps))

    @property
    def fx_rates_daily(self) -> DataFrame:
        return self._get("fx_rates_daily", lambda: self._materialize(self.repair_fx_rates))

    @property
    def rejected_orphans(self) -> DataFrame:
        return self._get(
            "rejected_orphans",
            lambda: K.rejected_orphans(self._order_rejects, self._payment_rejects),
        )

    @property
    def integrity_violations(self) -> DataFrame:
        return self._get(
            "integrity_violations",
            lambda: K.integrity_violations(
                self.conform_customers, self.conform_orders, self.conform_payments, self.repair_profile_overlaps
            ),
        )

    # warehouse -------------------------------------------------------------------------
    @property
    def orders_enriched_fact(self) -> DataFrame:
        return self._get(
            "orders_enriched_fact",
            lambda: W.enriched_orders(
                self.conform_orders,
                self.repair_profile_overlaps,
                self.fx_rates_daily,
            ),
        )

    @property
    def orders_in_usd(self) -> DataFrame:
        """Orders, each once, with their USD amount: revenue that needs no profile."""
        return self._get("orders_in_usd", lambda: W.in_usd(self.conform_orders, self.fx_rates_daily))

    @property
    def payments_per_order(self) -> DataFrame:
        return self._get("payments_per_order", lambda: W.payment_totals(self.payment_lines))

    @property
    def daily_metrics_mart(self) -> DataFrame:
        return self._get(
            "daily_metrics_mart", lambda: W.daily_mart(self.orders_enriched_fact, self.payments_per_order)
        )

    @property
    def dim_customers(self) -> DataFrame:
        return self._get(
            "dim_customers", lambda: W.customer_dimension(self.conform_customers, self.profile_versions)
        )

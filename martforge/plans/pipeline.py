"""The daily load as one Spark application: raw -> cleaned + quarantine -> conformed -> warehouse.

Each layer is written in one atomic commit and read back before the next layer starts,
which cuts lineage at every layer boundary: later stages scan compact Parquet instead of
replaying the whole plan, and an executor lost late in the run only recomputes from the
last written layer. Row counts of every written table go to an audit table. A run that was
stopped is taken up after its last complete layer when it is started again over the same rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.compare import differing_parts
from martforge.operators.integrity import missing_refs
from martforge.plans import conforming as K
from martforge.plans import warehouse as W
from martforge.plans.progress import load_progress, rules_digest, save_progress
from martforge.plans.stages import Stages
from martforge.schemas import RAW_NAMES, SOURCES
from martforge.sources.store import TableStore, read_folders, stored
from martforge.sources.tables import empty_frame, from_raw_text, to_raw_text
from martforge.sources.workspace import ensure_checkpoint_dir, layer_store, settled_keys

STAGE_ORDER = ("raw", "cleaned", "quarantine", "conformed", "warehouse")
FACT_TABLE = "curated_orders_enriched"


class RunStopped(RuntimeError):
    """Raised when a run is asked to stop after a stage (used to exercise restarts)."""


#: Written tables, and the stage that later stages read them as.
CLEANED = {
    "cleaned_customers": "clean_customers",
    "cleaned_orders": "clean_orders",
    "cleaned_payments": "clean_payments",
    "cleaned_fx_rates_daily": "repair_fx_rates",
    "cleaned_customer_profile": "repair_profile_overlaps",
}
QUARANTINED = {
    "fx_rate_anomalies": "fx_spike_quarantine",
    "customer_profile_country_mismatches": "profile_country_mismatches",
    "customer_profile_overlaps": "profile_overlap_quarantine",
}
CONFORMED = {
    "customers": "conform_customers",
    "customer_profile": "conform_profiles",
    "orders": "conform_orders",
    "payments": "conform_payments",
    "fx_rates_daily": "fx_rates_daily",
}


def published_runs(spark: SparkSession, root: str) -> TableStore:
    """The newest complete run of a workspace: its tables of all layers, named ``layer/table``."""
    return TableStore(spark, f"{root}/runs")


def raw_tables(spark: SparkSession, sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every source as the text that the raw layer holds; an absent one is empty."""
    held = {name: sources.get(name) for name in SOURCES}
    return {
        RAW_NAMES[name]: to_raw_text(empty_frame(spark, SOURCES[name]) if df is None else df, SOURCES[name])
        for name, df in held.items()
    }


def count_table(spark: SparkSession, counts: list[tuple[str, str, int]]) -> DataFrame:
    """``stage, table_name, rows`` as a table of constants, which needs no Python on the executors."""
    rows = [F.struct(F.lit(stage), F.lit(name), F.lit(n).cast("long")) for stage, name, n in counts]
    table = F.array(*rows).cast("array<struct<stage: string, table_name: string, rows: bigint>>")
    return spark.range(1).select(F.inline(table))


@dataclass
class DailyRun:
    """State of one run over one workspace ``root``."""

    spark: SparkSession
    root: str
    counts: list[tuple[str, str, int]] = field(default_factory=list)
    #: Folders and schemas of what the run has written, by ``layer/table``.
    tables: dict[str, str | list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    stores: dict[str, TableStore] = field(default_factory=dict)

    def store(self, layer: str) -> TableStore:
        if layer not in self.stores:
            self.stores[layer] = layer_store(self.spark, self.root, layer)
        return self.stores[layer]

    def record(self, layer: str, staged: dict[str, str | list[str]]) -> None:
        """Remember staged tables as part of this run."""
        for name, folders in staged.items():
            self.tables[f"{layer}/{name}"] = folders
            self.schemas[f"{layer}/{name}"] = self.store(layer).schemas[name]

    def _commit(self, layer: str, staged: dict[str, str], counted: bool = True) -> dict[str, DataFrame]:
        store = self.store(layer)
        store.commit(staged)
        self.record(layer, staged)
        if counted:
            self.counts += [(layer, name, store.written_rows[name]) for name in staged]
        return {name: store.read_staged(name, path) for name, path in staged.items()}

    def publish(self) -> None:
        """Make this run the workspace's newest complete one: readers of all layers switch at once."""
        published_runs(self.spark, self.root).commit(self.tables, self.schemas)

    # stopped runs ----------------------------------------------------------------------
    def has(self, layer: str) -> bool:
        return any(name.startswith(f"{layer}/") for name in self.tables)

    def save(self) -> None:
        """Note the layers that are complete by now, for a run that takes this one up."""
        state = {"rules": rules_digest(), "tables": self.tables, "schemas": self.schemas, "counts": self.counts}
        save_progress(self.spark, self.root, state)

    def take_up(self, sources: dict[str, DataFrame]) -> None:
        """Start from the complete layers of the workspace's last run if it was stopped.

        They are used only if the rules are still the same and the raw layer holds exactly the rows of
        ``sources``, and are then published again, as another run may have replaced them since.
        """
        state = load_progress(self.spark, self.root)
        if state.get("rules") != rules_digest() or not all(stored(self.spark, path) for path in state["tables"].values()):
            return
        before = DailyRun(self.spark, self.root, [tuple(c) for c in state["counts"]], state["tables"], state["schemas"])
        raw = raw_tables(self.spark, sources)
        with ThreadPoolExecutor(max_workers=len(raw)) as pool:
            differing = pool.map(lambda name: differing_parts(raw[name], before.read(f"raw/{name}"), "_seq"), raw)
            if any(differing):
                return
        self.counts, self.tables, self.schemas = before.counts, before.tables, before.schemas
        for layer in STAGE_ORDER:
            held = {name.partition("/")[2]: name for name in self.tables if name.startswith(f"{layer}/")}
            if held:
                self.store(layer).commit({t: self.tables[n] for t, n in held.items()}, {t: self.schemas[n] for t, n in held.items()})

    def read(self, name: str) -> DataFrame:
        """A table that this run has written, named ``layer/table``."""
        return read_folders(self.spark, self.tables[name], TableStore.schema_of(self.schemas[name]))

    def stages(self) -> Stages:
        """The flow up to here, reading the layers that this run has written."""
        st = Stages({name: from_raw_text(self.read(f"raw/{RAW_NAMES[name]}"), schema) for name, schema in SOURCES.items()})
        for layer, names in (("cleaned", CLEANED), ("quarantine", QUARANTINED), ("conformed", CONFORMED)):
            for table, stage in names.items():
                if f"{layer}/{table}" in self.tables:
                    st.pin(stage, self.read(f"{layer}/{table}"))
        return st

    # stages ----------------------------------------------------------------------------
    def ingest(self, sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Land every source as text in the raw layer; an absent source lands empty."""
        raw = self._commit("raw", self.store("raw").stage(raw_tables(self.spark, sources)))
        return {name: from_raw_text(raw[RAW_NAMES[name]], schema) for name, schema in SOURCES.items()}

    def stage_cleaned(self, st: Stages) -> tuple[dict[str, str], dict[str, str]]:
        """Write the five cleaned and three quarantine tables, unpublished.

        The customer master is written first because the profile repair reads it; the
        profile flags feed three outputs, so they are checkpointed once instead of being
        recomputed per output. The other seven tables of both layers are then written
        together.
        """
        cleaned, quarantine = self.store("cleaned"), self.store("quarantine")
        staged = cleaned.stage({"cleaned_customers": st.clean_customers})
        st.pin("clean_customers", cleaned.read_staged("cleaned_customers", staged["cleaned_customers"]))
        st.pin("_country_flagged", st._country_flagged.checkpoint())
        st.pin("_overlap_flagged", st._overlap_flagged.checkpoint())
        with ThreadPoolExecutor(max_workers=2) as pool:
            others = {table: getattr(st, stage) for table, stage in CLEANED.items() if table not in staged}
            cleaned_job = pool.submit(cleaned.stage, others)
            quarantine_job = pool.submit(quarantine.stage, {table: getattr(st, stage) for table, stage in QUARANTINED.items()})
            return staged | cleaned_job.result(), quarantine_job.result()

    def clean(self, typed_raw: dict[str, DataFrame]) -> Stages:
        """Publish the five cleaned and three quarantine tables; later stages read what was written."""
        cleaned, quarantined = self.stage_cleaned(Stages(typed_raw))
        nxt = Stages(typed_raw)
        for layer, staged, names in (("cleaned", cleaned, CLEANED), ("quarantine", quarantined, QUARANTINED)):
            for table, df in self._commit(layer, staged).items():
                nxt.pin(names[table], df)
        return nxt

    def conform(self, st: Stages) -> Stages:
        """Load the five conformed tables in one commit, or none.

        The tables are staged (written but unpublished), orders before the payments that
        are filtered by them, and the key checks run on what was written; only a clean
        check publishes them, so a failed load leaves the previous conformed layer in place.
        """
        store = self.store("conformed")
        # Keys without a parent are few as a rule. Stored first, they can be sent to the orders and
        # payments, which then needn't be moved to be told from orphans.
        no_customer = settled_keys(missing_refs(st.clean_orders, st.conform_customers, "customer_id"))
        st.pin("conform_orders", K.orders_to_store(st.clean_orders, no_customer))
        staged = store.stage({table: getattr(st, stage) for table, stage in CONFORMED.items() if table != "payments"})
        st.pin("conform_orders", store.read_staged("orders", staged["orders"]))
        no_order = settled_keys(missing_refs(st.clean_payments, st.conform_orders, "order_id"))
        lines = K.typed_payments(st.clean_payments.join(no_order, "order_id", "left_anti"))
        staged |= store.stage({"payments": K.numbered_payments(lines, st.clean_payments)})
        loaded = {name: store.read_staged(name, path) for name, path in staged.items()}
        K.raise_on_violations(
            K.integrity_violations(loaded["customers"], loaded["orders"], loaded["payments"], loaded["customer_profile"])
        )
        self._commit("conformed", staged)
        rejects = K.rejected_orphans(
            K.rejected_orders(st.clean_orders, no_customer, settled_keys),
            st.clean_payments.join(no_order, "order_id", "left_semi"),
        )
        self._commit("quarantine", self.store("quarantine").stage({"rejected_orphans": rejects}), counted=False)
        nxt = Stages(st.sources)
        nxt.pin("repair_profile_overlaps", st.repair_profile_overlaps)
        nxt.pin("clean_orders", st.clean_orders)
        for table, stage in CONFORMED.items():
            nxt.pin(stage, loaded[table])
        return nxt

    def build(self, st: Stages) -> dict[str, DataFrame]:
        """Fact by month, payment totals, mart and dimension, published in one commit.

        The fact and the payment totals are staged first and read back from their
        snapshots, so the mart scans the written tables instead of recomputing the joins
        and the aggregation behind them.
        """
        store = self.store("warehouse")
        staged = store.stage(
            {FACT_TABLE: W.for_month_folders(st.orders_enriched_fact), "curated_payments_aggregated": st.payments_per_order},
            {FACT_TABLE: ["order_month"]},
        )
        st.pin("orders_enriched_fact", store.read_staged(FACT_TABLE, staged[FACT_TABLE]))
        st.pin("payments_per_order", store.read_staged("curated_payments_aggregated", staged["curated_payments_aggregated"]))
        staged |= store.stage({"mart_daily_metrics": st.daily_metrics_mart, "dim_customers": st.dim_customers})
        return self._commit("warehouse", staged)

    def audit(self) -> DataFrame:
        df = count_table(self.spark, self.counts)
        return self._commit("audit", self.store("audit").stage({"stage_audit_counts": df}), counted=False)["stage_audit_counts"]


def run_daily_load(
    spark: SparkSession, sources: dict[str, DataFrame], root: str, stop_after: str | None = None
) -> tuple[DataFrame, DailyRun]:
    """Run every stage over ``sources`` into the workspace ``root``; return the mart.

    ``stop_after`` names a stage after which the run raises ``RunStopped``, leaving the
    layers written so far. The next run over the same sources goes on from there, as it does
    after a run that failed; over other sources, or after a complete run, it does everything.
    """
    ensure_checkpoint_dir(spark)
    run = DailyRun(spark, root)
    run.take_up(sources)
    steps = {
        "raw": lambda: run.ingest(sources),
        "cleaned": lambda: run.clean(run.stages().sources),
        "conformed": lambda: run.conform(run.stages()),
    }
    for layer, step in steps.items():
        if not run.has(layer):
            step()
            run.save()
        if stop_after == layer or (stop_after, layer) == ("quarantine", "cleaned"):
            raise RunStopped(stop_after)
    wh = run.build(run.stages())
    run.audit()
    run.publish()
    save_progress(spark, root, {})
    return wh["mart_daily_metrics"], run


def layer_counts(run: DailyRun, stage: str) -> DataFrame:
    return count_table(run.spark, [row for row in run.counts if row[0] == stage]).drop("stage")

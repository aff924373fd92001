"""Bring a published warehouse up to date with a new delivery, without building it again.

New rows are followed to what they can change. Tables with a row for each customer, profile or rate are
made anew. Orders and payments, which are by far the most, are only added to; the fact is compared for
the orders that a new row, profile or rate can touch, and only months with a changed row are rewritten.

Rows count as later than the stored ones, so the first row of a stored order stays its first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.compare import difference
from martforge.operators.integrity import duplicate_keys, missing_parents, null_keys, union_all
from martforge.plans import cleaning as C
from martforge.plans import conforming as K
from martforge.plans import warehouse as W
from martforge.plans.pipeline import FACT_TABLE, STAGE_ORDER, DailyRun, published_runs
from martforge.plans.stages import Stages
from martforge.schemas import RAW_NAMES, SOURCES
from martforge.sources.store import partition_folders, read_folders
from martforge.sources.tables import from_raw_text, to_raw_text
from martforge.sources.workspace import ensure_checkpoint_dir, settled, settled_keys

TOTALS, MART, DIMENSION = "curated_payments_aggregated", "mart_daily_metrics", "dim_customers"
_PROFILE = ["customer_id", "segment", "kyc_status", "risk_score", "effective_from", "effective_to"]
_RATE = ["rate_date", "quote_currency", "fx_rate"]


def _among(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """``rows`` whose key is in ``few``; the small table is the one that gets moved."""
    return rows.join(settled_keys(few.select(key)), key, "left_semi")


def _without(few: DataFrame, many: DataFrame, key: str) -> DataFrame:
    """``few`` rows whose key isn't in ``many``, found without moving the large table."""
    return few.join(_among(many.select(key), few, key), key, "left_anti")


def with_new_rows(kept: DataFrame, new: DataFrame) -> DataFrame:
    """Fact rows for month folders. Stored ones lie together by month already; only ``new`` ones are moved."""
    return kept.unionByName(W.for_month_folders(new))


class WarehouseUpdate:
    """One delivery on its way into the newest published run of a workspace."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_checkpoint_dir(spark)
        self.spark, self.published = spark, published_runs(spark, root)
        self.old = self.published.read_all()
        self.run = DailyRun(spark, root, tables=self.published.current(), schemas=self.published.current_schemas())

    def now(self, name: str) -> DataFrame:
        """A table as it will be published."""
        return read_folders(self.spark, self.run.tables[name], self.published.schema_of(self.run.schemas[name]))

    def write(self, layer: str, tables: dict[str, DataFrame]) -> None:
        """Replace tables."""
        self.run.record(layer, self.run.store(layer).stage(tables))

    def add(self, layer: str, staged: dict[str, str]) -> None:
        """Keep the stored rows of tables and add the staged ones."""
        for name, folder in staged.items():
            held = self.run.tables[f"{layer}/{name}"]
            self.run.tables[f"{layer}/{name}"] = [*([held] if isinstance(held, str) else held), folder]

    # steps ---------------------------------------------------------------------------------
    def land(self, delivery: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Add the delivered rows that aren't stored yet to the raw layer, and return them."""
        store, tables = self.run.store("raw"), {}
        for name, schema in SOURCES.items():
            if name in delivery:
                tables[RAW_NAMES[name]] = to_raw_text(_without(delivery[name], self.old[f"raw/{RAW_NAMES[name]}"], "_seq"), schema)
        staged = store.stage(tables)
        self.add("raw", staged)
        read = lambda name, schema: from_raw_text(store.read_staged(RAW_NAMES[name], staged[RAW_NAMES[name]]), schema)
        return {name: read(name, schema) for name, schema in SOURCES.items() if name in delivery}

    def clean(self, new: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
        """Customers, profiles and rates anew; new orders and payments cleaned and added."""
        sources = {name: from_raw_text(self.now(f"raw/{RAW_NAMES[name]}"), schema) for name, schema in SOURCES.items()}
        st = Stages(sources)
        none = {name: sources[name].limit(0) for name in ("order_feed", "payment_sheet")}
        st.pin("clean_orders", C.cleaned_orders((none | new)["order_feed"]))
        st.pin("clean_payments", C.cleaned_payments((none | new)["payment_sheet"]))
        cleaned, quarantined = self.run.stage_cleaned(st)
        parts = {name: cleaned.pop(name) for name in ("cleaned_orders", "cleaned_payments")}
        self.run.record("cleaned", cleaned)
        self.run.record("quarantine", quarantined)
        self.add("cleaned", parts)
        return tuple(self.run.store("cleaned").read_staged(name, folder) for name, folder in parts.items())

    def conform(self, new_orders: DataFrame, new_payments: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Orders and payments that enter: new ones, and old ones whose customer is known only now."""
        customers = K.conformed_customers(self.now("cleaned/cleaned_customers"))
        profiles, rates = self.now("cleaned/cleaned_customer_profile"), self.now("cleaned/cleaned_fx_rates_daily")
        K.raise_on_violations(
            union_all([
                duplicate_keys(customers, "customers", "customer_id"),
                null_keys(profiles, "customer_profile", "customer_id"),
                missing_parents(profiles, "customer_profile", "customer_id", customers, "customer_id"),
            ])
        )
        self.write("conformed", {"customers": customers, "customer_profile": K.conformed_profiles(profiles), "fx_rates_daily": rates})

        orders, all_orders = self.old["conformed/orders"], self.now("cleaned/cleaned_orders")
        arrived = customers.join(self.old["conformed/customers"], "customer_id", "left_anti")
        ids = new_orders.select("order_id").union(_among(all_orders, arrived, "customer_id").select("order_id"))
        firsts = settled(_without(settled(K.first_orders(_among(all_orders, ids, "order_id"))), orders, "order_id"))
        entering = firsts.join(_among(customers, firsts, "customer_id"), "customer_id", "left_semi").select(*C.ORDER_COLUMNS)
        store = self.run.store("conformed")
        staged = store.stage({"orders": entering})
        entering = store.read_staged("orders", staged["orders"])

        stored_orders = _among(orders.select("order_id"), new_payments, "order_id")
        lines = settled(_among(self.now("cleaned/cleaned_payments"), entering, "order_id").unionByName(
            new_payments.join(stored_orders, "order_id", "left_semi")
        ))
        # Stored payments keep their ids; new ones are numbered after them.
        last = self.old["conformed/payments"].agg(F.coalesce(F.max("payment_id"), F.lit(0))).first()[0]
        numbered = K.numbered_payments(K.typed_payments(lines), lines).withColumn("payment_id", F.col("payment_id") + last)
        staged |= store.stage({"payments": numbered})
        self.add("conformed", staged)

        rejects = K.rejected_orphans(
            firsts.join(entering, "_seq", "left_anti"), new_payments.join(lines, "_seq", "left_anti")
        ).unionByName(self.old["quarantine/rejected_orphans"]).distinct()
        entered = entering.select(F.lit("order").alias("entity"), "_seq").unionByName(lines.select(F.lit("payment").alias("entity"), "_seq"))
        self.write("quarantine", {"rejected_orphans": rejects.join(entered, ["entity", "_seq"], "left_anti")})
        return entering, store.read_staged("payments", staged["payments"])

    def touched_orders(self, entering: DataFrame) -> DataFrame:
        """Orders whose fact rows may change: entering ones, and those with another profile or rate."""
        profiles = difference(self.old["conformed/customer_profile"], self.now("conformed/customer_profile"), _PROFILE)
        profiles = settled_keys(profiles.select("customer_id", F.lit(True).alias("__profile")))
        usd = lambda rates: rates.where(F.col("base_currency") == W.BASE_CURRENCY)
        rates = difference(usd(self.old["conformed/fx_rates_daily"]), usd(self.now("conformed/fx_rates_daily")), _RATE)
        rates = settled_keys(rates.select("rate_date", "quote_currency", F.lit(True).alias("__rate")))
        columns = W.FACT_COLUMNS[:6]
        same_rate = (F.to_date("order_date") == F.col("rate_date")) & (F.col("currency") == F.col("quote_currency"))
        stored = self.old["conformed/orders"].select(*columns).join(profiles, "customer_id", "left").join(rates, same_rate, "left")
        return settled(stored.where("__profile or __rate").select(*columns).unionByName(entering.select(*columns)))

    def build(self, entering: DataFrame, payments: DataFrame) -> None:
        """The four warehouse tables, with everything that stays the same copied or left where it is."""
        store, old_fact = self.run.store("warehouse"), self.old[f"warehouse/{FACT_TABLE}"]
        touched = self.touched_orders(entering)
        profiles, rates = self.now("conformed/customer_profile"), self.now("conformed/fx_rates_daily")
        fact_rows, ids = settled(W.enriched_orders(touched, profiles, rates)), settled_keys(touched.select("order_id"))
        changed = settled(difference(old_fact.join(ids, "order_id", "left_semi"), fact_rows, W.FACT_COLUMNS))
        months = [row.order_month for row in changed.select("order_month").distinct().collect()]
        if months:
            in_months = F.col("order_month").isin(months)
            kept = old_fact.where(in_months).join(ids, "order_id", "left_anti").select(*W.FACT_COLUMNS)
            fact = with_new_rows(kept, fact_rows.where(in_months))
            staged = store.stage({FACT_TABLE: fact}, {FACT_TABLE: ["order_month"]})
            names = {f"order_month={month}" for month in months}
            untouched = [f for f in partition_folders(self.spark, self.run.tables[f"warehouse/{FACT_TABLE}"]) if f.rpartition("/")[2] not in names]
            self.run.tables[f"warehouse/{FACT_TABLE}"] = untouched + partition_folders(self.spark, staged[FACT_TABLE])

        paid = settled(W.payment_totals(payments))
        old_totals = self.old[f"warehouse/{TOTALS}"]
        merged = _among(old_totals, paid, "order_id").unionByName(paid).groupBy("order_id").agg(
            F.sum("total_paid_amount").cast("decimal(28,2)").alias("total_paid_amount"),
            F.max("last_payment_date").alias("last_payment_date"),
            F.sum("payment_count").alias("payment_count"),
        )
        self.write("warehouse", {
            TOTALS: old_totals.join(settled_keys(paid.select("order_id")), "order_id", "left_anti").unionByName(merged),
            DIMENSION: W.customer_dimension(self.now("conformed/customers"), profiles),
        })

        days = changed.select("order_date").union(_among(self.now("conformed/orders"), paid, "order_id").select("order_date"))
        days = settled_keys(days.select(F.to_date("order_date").alias("report_date")))
        months = [row.month for row in days.select(F.date_format("report_date", "yyyy_MM").alias("month")).distinct().collect()]
        rows = self.now(f"warehouse/{FACT_TABLE}").where(F.col("order_month").isin(months) if months else F.lit(False))
        rows = rows.join(days, F.to_date("order_date") == F.col("report_date"), "left_semi")
        mart = self.old[f"warehouse/{MART}"].join(days, "report_date", "left_anti")
        self.write("warehouse", {MART: mart.unionByName(W.daily_mart(rows, self.now(f"warehouse/{TOTALS}")))})

    def publish(self) -> None:
        """Switch readers of the run to the new tables at once, then those of each layer."""
        names = [(layer, name.partition("/")[2]) for layer in STAGE_ORDER for name in self.run.tables if name.startswith(f"{layer}/")]
        self.run.counts = [(layer, name, self.now(f"{layer}/{name}").count()) for layer, name in names if name != "rejected_orphans"]
        self.run.audit()
        self.run.publish()
        self.switch_layers()

    def switch_layers(self) -> None:
        """Let the layers show the published run; also after a stop between the two steps."""
        for layer in STAGE_ORDER:
            held = {name.partition("/")[2]: folders for name, folders in self.published.current().items() if name.startswith(f"{layer}/")}
            store = self.run.store(layer)
            if store.current() != held:
                schemas = self.published.current_schemas()
                store.commit(held, {name: schemas[f"{layer}/{name}"] for name in held})


def with_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """The mart ``after`` an update, each day marked ``new``, ``changed`` or ``same``."""
    values = F.struct(*W.MART_COLUMNS[1:])
    old = before.select("report_date", values.alias("__before"))
    change = F.when(F.col("__before").isNull(), "new").when(F.col("__before").eqNullSafe(values), "same").otherwise("changed")
    return after.join(old, "report_date", "left").select(*W.MART_COLUMNS, change.alias("change"))


def update_warehouse(spark: SparkSession, root: str, delivery: dict[str, DataFrame]) -> DataFrame:
    """Load ``delivery`` (source name to rows) into the published run in ``root``.

    Returns the daily mart with ``change``: how each day compares with the mart before. Rows that are
    stored already, by ``_seq``, are left out, so a delivery can be loaded again after a stop or by
    mistake. Until the last step nothing changes for readers.
    """
    update = WarehouseUpdate(spark, root)
    before = update.old[f"warehouse/{MART}"]
    new = update.land(delivery)
    if not any(update.run.store("raw").written_rows.values()):
        update.switch_layers()
        return with_change(before, before)
    update.build(*update.conform(*update.clean(new)))
    update.publish()
    return with_change(before, update.now(f"warehouse/{MART}"))

"""Check the stored warehouse of a published run against the conformed tables it was built from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.compare import differing_keys
from martforge.plans.pipeline import CONFORMED, published_runs
from martforge.plans.stages import Stages

#: Warehouse tables with the stage that builds each, and the column that names its rows.
AUDITED = {
    "curated_orders_enriched": ("orders_enriched_fact", "order_id"),
    "curated_payments_aggregated": ("payments_per_order", "order_id"),
    "mart_daily_metrics": ("daily_metrics_mart", "report_date"),
    "dim_customers": ("dim_customers", "customer_id"),
}


def audit_published_run(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, key_value, missing_rows, extra_rows`` for every key whose stored rows are wrong.

    The tables are built again from the run's conformed tables and compared by checksums of parts; only
    parts that differ are compared row by row. An intact run gives no rows. Sources aren't read.
    """
    published = published_runs(spark, root)
    st = Stages({})
    for table, stage in CONFORMED.items():
        st.pin(stage, published.read(f"conformed/{table}"))
    st.pin("repair_profile_overlaps", st.conform_profiles)
    found = []
    for table, (stage, key) in AUDITED.items():
        expected = getattr(st, stage)
        wrong = differing_keys(expected, published.read(f"warehouse/{table}").select(*expected.columns), key)
        found.append(wrong.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "missing_rows", "extra_rows"))
    return reduce(DataFrame.unionByName, found)

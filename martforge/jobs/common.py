"""Shared plumbing of the runnable jobs: sources in, committed tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.stages import Stages
from martforge.sources.tables import source_tables
from martforge.sources.workspace import ensure_checkpoint_dir, layer_store, workspace

QUERY_SPACE = "queries"


def stages(spark: SparkSession, source_dir: str, skip: tuple[str, ...] = ()) -> Stages:
    """Stages over the five sources in ``source_dir`` (names in ``skip`` read as absent).

    The repaired rate grid is small and feeds every fact query, so when first needed it is
    checkpointed to the shared folder once and its size is measured before it is broadcast.
    """
    ensure_checkpoint_dir(spark)
    return Stages(source_tables(spark, source_dir, skip), materialize=lambda df: df.checkpoint())


def publish(
    spark: SparkSession,
    source_dir: str,
    layer: str,
    tables: dict[str, DataFrame],
    partition_by: dict[str, list[str]] | None = None,
    space: str = QUERY_SPACE,
) -> dict[str, DataFrame]:
    """Write ``tables`` into ``layer`` in one commit and return them read back."""
    store = layer_store(spark, workspace(spark, source_dir, space), layer)
    store.write(tables, partition_by)
    return {name: store.read(name) for name in tables}


def read_fact(df: DataFrame) -> DataFrame:
    """A fact read back from month folders: the month is a string partition column."""
    return df.withColumn("order_month", F.col("order_month").cast("string"))

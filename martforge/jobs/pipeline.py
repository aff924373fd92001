"""Jobs of the daily load: each layer, the whole run, its audit, and a restart.

All of them run over one workspace per source folder (``<spark.checkpoint.dir>/martforge/
daily/...``); every write is a new snapshot published atomically, so reruns and restarts
replace what a reader sees in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.plans.pipeline import DailyRun, RunStopped, layer_counts, run_daily_load
from martforge.sources.tables import source_tables
from martforge.sources.workspace import ensure_checkpoint_dir, workspace

DAILY_SPACE = "daily"


def _run(spark: SparkSession, source_dir: str) -> DailyRun:
    ensure_checkpoint_dir(spark)
    return DailyRun(spark, workspace(spark, source_dir, DAILY_SPACE))


def ingest_raw_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the five sources as text tables with their load order; row count per raw table."""
    run = _run(spark, source_dir)
    run.ingest(source_tables(spark, source_dir))
    return layer_counts(run, "raw")


def clean_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw layer through every cleaning rule; row count per cleaned and quarantine table."""
    run = _run(spark, source_dir)
    run.clean(run.ingest(source_tables(spark, source_dir)))
    return layer_counts(run, "cleaned").unionByName(layer_counts(run, "quarantine"))


def conform_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned layer into keyed conformed tables, all five or none; row count per table."""
    run = _run(spark, source_dir)
    run.conform(run.clean(run.ingest(source_tables(spark, source_dir))))
    return layer_counts(run, "conformed")


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed layer into the star schema; row count per warehouse table."""
    run = _run(spark, source_dir)
    run.build(run.conform(run.clean(run.ingest(source_tables(spark, source_dir)))))
    return layer_counts(run, "warehouse")


def daily_load_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole daily run from the five sources to the warehouse; returns the daily mart."""
    mart, _ = run_daily_load(spark, source_tables(spark, source_dir), workspace(spark, source_dir, DAILY_SPACE))
    return mart


def stage_audit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every table a daily run writes, by stage."""
    _, run = run_daily_load(spark, source_tables(spark, source_dir), workspace(spark, source_dir, DAILY_SPACE))
    return run.store("audit").read("stage_audit_counts")


def rerun_after_stop(spark: SparkSession, source_dir: str, stop_after: str = "conformed") -> DataFrame:
    """A run stopped after ``stop_after``, then run again: the result of one clean run.

    The second run checks that its sources are those of the first, and goes on after the last complete layer.
    """
    root = workspace(spark, source_dir, DAILY_SPACE)
    try:
        run_daily_load(spark, source_tables(spark, source_dir), root, stop_after=stop_after)
    except RunStopped:
        pass
    mart, _ = run_daily_load(spark, source_tables(spark, source_dir), root)
    return mart

"""A run stopped part-way and run again publishes exactly what one uninterrupted run does."""

import uuid

import pytest

from martforge.plans import pipeline
from martforge.plans.pipeline import RunStopped, run_daily_load
from martforge.schemas import CUSTOMER_MASTER, ORDER_FEED
from martforge.sources.store import TableStore
from martforge.sources.tables import source_tables
from martforge.sources.workspace import shared_folder

LAYERS = ("raw", "cleaned", "quarantine", "conformed", "warehouse")


def _tables(spark, root):
    out = {}
    for layer in LAYERS:
        store = TableStore(spark, f"{root}/{layer}")
        for name in store.current():
            out[(layer, name)] = store.read(name)
    return out


def test_stopped_then_rerun_equals_one_run(spark, data_dir):
    def sources():
        return source_tables(spark, f"{data_dir}/sf0.001")

    base = f"{shared_folder(spark)}/restart-tests/{uuid.uuid4().hex[:8]}"
    run_daily_load(spark, sources(), f"{base}/once")
    with pytest.raises(RunStopped):
        run_daily_load(spark, sources(), f"{base}/stopped", stop_after="cleaned")
    run_daily_load(spark, sources(), f"{base}/stopped")
    run_daily_load(spark, sources(), f"{base}/stopped")
    once, again = _tables(spark, f"{base}/once"), _tables(spark, f"{base}/stopped")
    assert set(once) == set(again)
    for key, df in once.items():
        other = again[key]
        assert df.exceptAll(other).count() == 0 and other.exceptAll(df).count() == 0, key


def _small_sources(spark, amount):
    return {
        "customer_master": spark.createDataFrame([("C1", "Ann", None, "DE", None, 0)], CUSTOMER_MASTER),
        "order_feed": spark.createDataFrame([("O1", "C1", "2024-01-05", amount, "USD", None, [], 0)], ORDER_FEED),
    }


def _folders(spark, root):
    return {layer: TableStore(spark, f"{root}/{layer}").current() for layer in ("raw", "cleaned", "conformed")}


def test_a_stopped_run_goes_on_after_its_last_complete_layer(spark):
    root = f"{shared_folder(spark)}/restart-tests/{uuid.uuid4().hex[:8]}"
    with pytest.raises(RunStopped):
        run_daily_load(spark, _small_sources(spark, 10.0), root, stop_after="conformed")
    stopped = _folders(spark, root)
    mart, run = run_daily_load(spark, _small_sources(spark, 10.0), root)
    assert _folders(spark, root) == stopped
    assert [int(row.total_revenue_usd) for row in mart.collect()] == [10]
    assert {layer for layer, _, _ in run.counts} == set(LAYERS)
    # A complete run is over: the next one does everything.
    with pytest.raises(RunStopped):
        run_daily_load(spark, _small_sources(spark, 10.0), root, stop_after="raw")
    assert _folders(spark, root)["raw"] != stopped["raw"]


def test_layers_of_other_rows_or_rules_are_not_taken_up(spark, monkeypatch):
    root = f"{shared_folder(spark)}/restart-tests/{uuid.uuid4().hex[:8]}"

    def raw_after(amount):
        with pytest.raises(RunStopped):
            run_daily_load(spark, _small_sources(spark, amount), root, stop_after="raw")
        return TableStore(spark, f"{root}/raw").current()

    first, again, other = raw_after(10.0), raw_after(10.0), raw_after(20.0)
    assert first == again != other
    monkeypatch.setattr(pipeline, "rules_digest", lambda: "changed")
    assert raw_after(20.0) != other

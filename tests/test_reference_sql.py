"""Every query with reference SQL returns exactly what DuckDB computes from the same tables."""

import decimal
import math

import duckdb
import pytest

from martforge.jobs import batch, pipeline, reports
from martforge.plans.reference_sql import available, reference_sql

SOURCES = ["customer_master", "order_feed", "payment_sheet", "profile_history", "fx_quotes"]
# Jobs whose result is another query's table.
SAME_AS = {"daily_load_run": "daily_metrics_mart", "rerun_after_stop": "daily_metrics_mart"}


def _job(name):
    for module in (batch, reports, pipeline):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


CASES = [n for n in available() if _job(n)] + list(SAME_AS)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.0001"))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    folder = f"{data_dir}/sf0.01"
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_dir, duck, name):
    df = _job(name)(spark, f"{data_dir}/sf0.01")
    rel = duck.sql(reference_sql(SAME_AS.get(name, name)))
    assert df.columns == rel.columns
    assert _rows(df.collect()) == _rows(rel.fetchall())

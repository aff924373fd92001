"""Goods bought together are counted where the baskets are, in full."""

from martforge.plans import baskets as B


def test_baskets_are_moved_and_not_their_pairs(spark, monkeypatch):
    # Few pairs a task, so that SKUs are dealt into several groups and counts are added up several times.
    monkeypatch.setattr(B, "TASK_PAIRS", 5)
    goods = {"1": ["b", "a", "b", None], "2": ["a", "b", "c"], "3": ["c"], "4": ["a", "é", "Z"], "5": None}
    rows = [(order, skus and [(sku,) for sku in skus]) for order, skus in goods.items()]
    found = B.bought_together(spark.createDataFrame(rows, "order_id string, items array<struct<sku: string>>"), keep=2)
    assert sorted(tuple(row) for row in found.collect()) == [
        ("Z", 1, "a", 1, 1.0), ("Z", 2, "é", 1, 1.0),
        ("a", 1, "b", 2, 2 / 3), ("a", 2, "Z", 1, 1 / 3),
        ("b", 1, "a", 2, 1.0), ("b", 2, "c", 1, 0.5),
        ("c", 1, "a", 1, 0.5), ("c", 2, "b", 1, 0.5),
        ("é", 1, "Z", 1, 1.0), ("é", 2, "a", 1, 1.0),
    ]
    assert "hashpartitioning(sku" not in found._jdf.queryExecution().executedPlan().toString()


def test_no_baskets_give_no_pairs(spark):
    none = spark.createDataFrame([("1", None)], "order_id string, items array<struct<sku: string>>")
    assert B.bought_together(none).collect() == []

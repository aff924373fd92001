"""Bucketed operators against brute force, with several buckets forced by a small width."""

import random

from pyspark.sql import functions as F

from martforge.operators.ordered import dense_ids, running_max_before


def _seqs(n, seed):
    rng = random.Random(seed)
    seqs, cur = [], rng.randint(-50, 50)
    for _ in range(n):
        cur += rng.randint(1, 9)
        seqs.append(cur)
    rng.shuffle(seqs)
    return seqs, rng


def test_dense_ids_match_ranks(spark):
    seqs, _ = _seqs(500, 1)
    df = spark.createDataFrame([(s,) for s in seqs], "_seq long")
    got = {r._seq: r.pid for r in dense_ids(df, "_seq", "pid", max_buckets=7, min_width=16).collect()}
    want = {s: i + 1 for i, s in enumerate(sorted(seqs))}
    assert got == want


def test_running_max_before_matches_scan(spark):
    seqs, rng = _seqs(400, 2)
    vals = [rng.choice([None, rng.randint(0, 1000)]) for _ in seqs]
    df = spark.createDataFrame(list(zip(seqs, vals)), "_seq long, v long")
    got = {r._seq: r.hw for r in running_max_before(df, "_seq", "v", "hw", max_buckets=9, min_width=8).collect()}
    best, want = None, {}
    for s, v in sorted(zip(seqs, vals)):
        want[s] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == want


def test_keep_first_plans_a_partial_limit(spark):
    from martforge.operators.dedup import keep_first

    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("_seq"))
    plan = keep_first(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan

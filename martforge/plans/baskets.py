"""Which goods are bought in the same order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.ordered import dense_ids
from martforge.sources.workspace import settled

#: Pairs that one task counts, on average, and most that it holds before it adds them up.
TASK_PAIRS = 8_000_000


def numbered_skus(lines: DataFrame) -> DataFrame:
    """Each SKU with a ``number`` from 0 that follows the SKUs' binary order."""
    ordered = lines.select("sku").distinct().repartitionByRange("sku").sortWithinPartitions("sku")
    held = settled(ordered.withColumn("place", F.monotonically_increasing_id()))
    return settled(dense_ids(held, "place", "number").select("sku", (F.col("number") - 1).cast("int").alias("number")))


def _added_up(pairs: list[np.ndarray], orders: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, with the sum of its orders."""
    every, number = np.concatenate(pairs), np.concatenate(orders)
    place = np.argsort(every)
    every, number = every[place], number[place]
    first = np.flatnonzero(np.diff(every, prepend=-1))
    return every[first], np.add.reduceat(number, first) if len(first) else number


def pair_ranks(groups: int, keep: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: the ``keep`` most frequent partners of every SKU of the baskets' groups."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, orders, held = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
        for batch in batches:
            sizes = batch["basket"].value_lengths().to_numpy()
            skus = batch["basket"].flatten().to_numpy().astype(np.int64)
            own = np.flatnonzero(skus % groups == np.repeat(batch["group"].to_numpy(), sizes))
            # Each SKU of the group stands beside every member of its basket.
            members, start = np.repeat(sizes, sizes)[own], np.repeat(np.cumsum(sizes) - sizes, sizes)[own]
            within = np.arange(members.sum()) - np.repeat(np.cumsum(members) - members, members)
            sku, other = np.repeat(skus[own], members), skus[np.repeat(start, members) + within]
            pairs.append((sku << 32 | other)[sku != other])
            orders.append(np.ones(len(pairs[-1]), np.int64))
            held += len(pairs[-1])
            if held > TASK_PAIRS:
                pairs, orders = ([x] for x in _added_up(pairs, orders))
                held = 0
        pair, count = _added_up(pairs, orders)
        place = np.lexsort((pair, -count, pair >> 32))
        sku = pair[place] >> 32
        starts = np.flatnonzero(np.diff(sku, prepend=-1))
        ranks = np.arange(len(sku)) - np.repeat(starts, np.diff(starts, append=len(sku))) + 1
        best = ranks <= keep
        place = place[best]
        columns = {"number": sku[best], "rank": ranks[best].astype(np.int32), "other": pair[place] & 0xFFFFFFFF, "orders": count[place]}
        yield pa.RecordBatch.from_pydict(columns)

    return rank


def bought_together(orders: DataFrame, keep: int = 10) -> DataFrame:
    """Per SKU the ``keep`` others that most orders have beside it, ties in binary order of the other SKU.

    ``orders`` has one row per order. SKUs are dealt into groups, and a basket is sent to each group that it
    has a SKU of. There all pairs of the group's SKUs are made, counted and ranked, so that baskets are
    moved and not their pairs, of which a long basket has very many. ``share`` is the part of the SKU's own
    orders that also have the other.
    """
    lines = settled(orders.select("order_id", F.explode("items.sku").alias("sku")).where(F.col("sku").isNotNull()))
    skus = numbered_skus(lines)
    baskets = settled(lines.join(skus, "sku").groupBy("order_id").agg(F.collect_set("number").alias("basket")).select("basket"))
    sales = baskets.select(F.explode("basket").alias("number")).groupBy("number").agg(F.count(F.lit(1)).alias("all_orders"))

    size = F.size("basket").cast("long")
    pairs = baskets.agg(F.sum(size * (size - 1))).first()[0] or 0
    groups = 1 + pairs // TASK_PAIRS
    group = F.explode(F.array_distinct(F.transform("basket", lambda number: (number % groups).cast("int"))))
    sent = baskets.where(size > 1).select("basket", group.alias("group")).repartitionById(groups, "group")
    ranked = sent.mapInArrow(pair_ranks(groups, keep), "number long, rank int, other long, orders long")

    other_skus = skus.select(F.col("number").alias("other"), F.col("sku").alias("other_sku"))
    return ranked.join(sales, "number").join(skus, "number").join(other_skus, "other").select(
        "sku", "rank", "other_sku", "orders", (F.col("orders") / F.col("all_orders")).alias("share")
    )

"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.storage import stored


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Tie each node's neighbours (the larger ones, or the smaller ones) to its least neighbour."""
    both = links.union(links.select(F.col("b"), F.col("a"))) if large else links
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    tied = both.join(least, "a")
    out = tied.where("b > a") if large else tied.select("a", "b", "least").union(least.select("a", "a", "least"))
    return out.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; the root is the component's least node.

    Alternates two star contractions until the links stop changing, which takes a number of steps
    that grows with the logarithm of the longest chain. An empty table gives an empty result.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    now = state(links)
    while now[0]:
        links = stored(_stars(_stars(links, large=True), large=False))
        before, now = now, state(links)
        if before == now:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )

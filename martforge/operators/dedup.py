"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__keep_rank"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = ("_seq",)) -> DataFrame:
    """Keep, per key, the first whole row in ``order`` (default: lowest ``_seq``).

    Null keys form one group. Spark plans this as a partial top-1 before the shuffle
    (``WindowGroupLimit``), so a hot key costs one row per input split, not its whole
    volume, on the exchange.
    """
    ordering = [F.col(o) if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def repeated_rows(df: DataFrame, key: str, order: str = "_seq") -> DataFrame:
    """``order`` of every row that isn't the first of its ``key``, and as ``copy`` whether the row
    before it has the same. Only these two columns are moved."""
    of_key = Window.partitionBy(key).orderBy(order)
    copy = F.col(order).eqNullSafe(F.lag(order).over(of_key))
    ranked = df.select(key, order).withColumns({_RN: F.row_number().over(of_key), "copy": copy})
    return ranked.where(F.col(_RN) > 1).select(order, "copy")


def keep_first_by_priority(
    df: DataFrame, keys: Sequence[str], priority: str, order: str = "_seq"
) -> DataFrame:
    """Keep, per key, the row whose ``priority`` sorts first (binary order, nulls last),
    then the lowest ``order``."""
    return keep_first(df, keys, [F.col(priority).asc_nulls_last(), F.col(order).asc()])


def dedup_if_keyed(df: DataFrame, key: str, order: Sequence[Column | str] = ("_seq",)) -> DataFrame:
    """Keep the first row per ``key`` when the table has that column; otherwise return it as is
    (payment lines carry no id, so their exact repeats are kept)."""
    return keep_first(df, [key], order) if key in df.columns else df

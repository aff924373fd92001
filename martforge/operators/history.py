"""Type-2 (versioned) history: country reconciliation, overlap repair and point-in-time joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.quality import mismatches

_MASTER = "__master_value"


def current_versions(history: DataFrame, flag: str = "is_current") -> DataFrame:
    """Versions marked current by their flag (an open end alone does not make one current)."""
    return history.where(F.col(flag))


def attach_master_value(history: DataFrame, master: DataFrame, key: str, master_col: str) -> DataFrame:
    """Left-join the master's ``master_col`` onto every version (the master has one row per key)."""
    lookup = master.where(F.col(key).isNotNull()).select(F.col(key), F.col(master_col).alias(_MASTER))
    return history.join(lookup, key, "left")


def flag_master_mismatch(history: DataFrame, master: DataFrame, key: str, col: str, master_col: str) -> DataFrame:
    """Adds ``__master_value`` and a boolean ``__mismatch`` (master present and different)."""
    joined = attach_master_value(history, master, key, master_col)
    return joined.withColumn("__mismatch", mismatches(F.col(col), F.col(_MASTER)))


def next_start(df: DataFrame, key: str, start: str, tiebreak: str = "_seq", name: str = "next_effective_from") -> DataFrame:
    """Start of the key's following version (versions ordered by start, nulls last, then ``tiebreak``)."""
    w = Window.partitionBy(key).orderBy(F.col(start).asc_nulls_last(), F.col(tiebreak))
    return df.withColumn(name, F.lead(F.col(start)).over(w))


def overlaps(end: Column, following_start: Column) -> Column:
    """A closed version overlaps when it ends after the next one starts; touching is fine."""
    return F.coalesce(end > following_start, F.lit(False))


def valid_at(at: Column, start: Column, end: Column) -> Column:
    """Half-open validity: ``start <= at < end``, a null end being open."""
    return (start <= at) & (end.isNull() | (at < end))


def point_in_time_join(
    facts: DataFrame, history: DataFrame, key: str, at: str, start: str, end: str, columns: list[str]
) -> DataFrame:
    """Left as-of join: each fact row joins every version of its key valid at ``at``;
    a fact with none gets one row with null ``columns``.

    Facts and versions meet by key, with the validity test as a residual. A key that holds a large
    share of the facts is split by adaptive execution, which repeats its few versions for each part.
    """
    h = history.select(
        F.col(key).alias("__h_key"),
        F.col(start).alias("__h_start"),
        F.col(end).alias("__h_end"),
        *[F.col(c).alias(f"__h_{c}") for c in columns],
    ).where(F.col("__h_key").isNotNull() & F.col("__h_start").isNotNull())
    joined = facts.join(h, (facts[key] == h["__h_key"]) & valid_at(facts[at], h["__h_start"], h["__h_end"]), "left")
    return joined.select([F.col(c) for c in facts.columns] + [F.col(f"__h_{c}").alias(c) for c in columns])

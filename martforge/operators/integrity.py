"""Reference-key filters and key constraint checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ("table_name", "kind", "key_value", "rows")
WARNING_KINDS = ("open_versions", "current_versions")


def keep_valid_refs(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``child`` into rows whose ``child_key`` exists in the parent and the rest.

    Both sides are semi/anti joins: a parent key matching many parent rows never multiplies
    a child row. Null child keys are rejected.
    """
    keys = parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull())
    cond = F.col(child_key) == F.col("__pk")
    kept = child.join(keys, cond, "left_semi")
    rejected = child.join(keys, cond, "left_anti")
    return kept, rejected


def missing_refs(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Each value of ``key`` in ``child`` that the parent lacks, once.

    Both sides are sorted and merged: a parent such as the orders is small in its compressed files, but
    not as a table that every task holds.
    """
    return child.select(key).distinct().join(parent.select(key).hint("merge"), key, "left_anti").where(F.col(key).isNotNull())


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("kind"),
                F.col(key).alias("key_value"), F.col("rows"))
    )


def null_keys(df: DataFrame, table: str, *keys: str) -> DataFrame:
    """One row counting the rows with a null in any of ``keys`` (none when there are none)."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.where(any_null)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 0)
        .select(F.lit(table).alias("table_name"), F.lit("null_key").alias("kind"),
                F.lit(None).cast("string").alias("key_value"), F.col("rows"))
    )


def missing_parents(child: DataFrame, table: str, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Each key of ``child`` that the parent lacks, with its rows. As in ``missing_refs``, both sides are merged."""
    keys = parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull())
    counts = child.where(F.col(child_key).isNotNull()).groupBy(child_key).agg(F.count(F.lit(1)).alias("rows"))
    return (
        counts.join(keys.hint("merge"), F.col(child_key) == F.col("__pk"), "left_anti")
        .select(F.lit(table).alias("table_name"), F.lit("missing_parent").alias("kind"),
                F.col(child_key).alias("key_value"), F.col("rows"))
    )


def history_warnings(history: DataFrame, table: str, key: str, end: str, current: str) -> DataFrame:
    """Keys with more than one open-ended or more than one current version."""
    per_key = history.groupBy(key).agg(
        F.count_if(F.col(end).isNull()).alias("open_versions"),
        F.count_if(F.col(current)).alias("current_versions"),
    )
    out = []
    for kind in WARNING_KINDS:
        out.append(
            per_key.where(F.col(kind) > 1).select(
                F.lit(table).alias("table_name"), F.lit(kind).alias("kind"),
                F.col(key).alias("key_value"), F.col(kind).cast("long").alias("rows"),
            )
        )
    return out[0].unionByName(out[1])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

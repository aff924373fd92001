"""Row-level quality rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_blank_rows(df: DataFrame, data_cols: Sequence[str]) -> DataFrame:
    """Drop rows whose data columns are all null (the load order column is left out)."""
    return df.na.drop(how="all", subset=list(data_cols))


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.na.drop(how="any", subset=list(cols))


def mismatches(value: Column, master: Column) -> Column:
    """True when the master value exists and the value differs (a null value differs)."""
    return master.isNotNull() & ~value.eqNullSafe(master)


def quarantine_rows(df: DataFrame, flag: Column, issue: str) -> DataFrame:
    """Copy of the flagged rows, with an ``issue`` code."""
    return df.where(flag).withColumn("issue", F.lit(issue))

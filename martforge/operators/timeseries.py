"""Daily rate series: trailing medians, spike masks, complete calendars and gap filling.

A series is one ``(base_currency, quote_currency)`` pair; windows are partitioned by it,
so the work spreads over as many tasks as there are series and never mixes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_median(
    df: DataFrame, keys: Sequence[str], order: str, value: str, rows: int = 7, name: str = "rolling_median"
) -> DataFrame:
    """Exact median (mean of the two middle values when even) of the non-null ``value`` over
    the current row and the ``rows - 1`` rows before it; null when all are null.

    The frame counts rows, not days, and includes the row itself.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last()).rowsBetween(-(rows - 1), 0)
    return df.withColumn(name, F.percentile(F.col(value).cast("double"), F.lit(0.5)).over(w))


def calendar_grid(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Every day from the earliest to the latest ``date_col`` over all rows, for every series.

    The two bounds are scalar subqueries, so no join is needed to attach them; the output
    has exactly days x series rows.
    """
    lo = df.select(F.min(date_col)).scalar()
    hi = df.select(F.max(date_col)).scalar()
    series = df.select(*keys).distinct()
    return series.select(*keys, F.explode(F.sequence(lo, hi)).alias(date_col))


def fill_from_neighbours(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Fill null ``value`` with the last non-null earlier value of its series, or, before the
    first one, with the series' first non-null value. A series with no value stays null.

    Both windows share one partitioning and sort; the whole-partition frame is computed
    once per series rather than once per row.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last())
    before = F.last(F.col(value), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first(F.col(value), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumn(value, F.coalesce(before, first))

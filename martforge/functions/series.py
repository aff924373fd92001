"""Tests on rate series."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_spike(value: Column, baseline: Column, threshold: float = 0.5) -> Column:
    """True when the value strays more than ``threshold`` (strictly) from a positive baseline,
    or differs from a zero baseline. Nulls are never spikes."""
    # Decimals and no division, so that a deviation of exactly the threshold stays one.
    v, b = (c.cast("decimal(28,5)") for c in (value, baseline))
    positive = (b > 0) & (F.abs(v - b) > b * F.lit(Decimal(str(threshold))))
    from_zero = (b == 0) & (v != 0)
    return F.coalesce(v.isNotNull() & b.isNotNull() & (positive | from_zero), F.lit(False))

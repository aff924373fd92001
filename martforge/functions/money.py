"""Money arithmetic, kept in decimals end to end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.schemas import MONEY


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_amount(col: Column | str) -> Column:
    """Decimal text with optional thousands separators (``7,100.25``) -> decimal(18,2); bad text -> null."""
    return F.regexp_replace(F.trim(_c(col)), ",", "").try_cast(MONEY)


def convert_currency(amount: Column | str, rate: Column | str) -> Column:
    """Amount in the quote currency -> USD: divide by the rate, round half away from zero to cents.

    A null amount or a zero rate gives null, and so does an amount or result with more digits than money has.
    """
    # Wider amounts would leave the quotient too few places to round it only once.
    return F.round(F.try_divide(_c(amount).try_cast(MONEY), _c(rate)), 2).try_cast(MONEY)


def unpaid_amount(amount: Column | str, paid: Column | str) -> Column:
    """Amount less paid, floored at zero; a null amount stays null."""
    diff = _c(amount) - _c(paid)
    return F.when(diff < 0, F.lit(0)).otherwise(diff)


def high_risk_amount(unpaid: Column | str, score: Column | str, cutoff: int = 80) -> Column:
    """The unpaid amount when the risk score is above ``cutoff``, else 0 (a null score gives 0)."""
    return F.when(_c(score) > cutoff, _c(unpaid)).otherwise(F.lit(0))


def zero_if_null(col: Column | str) -> Column:
    return F.coalesce(_c(col), F.lit(0))

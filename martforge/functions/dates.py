"""Date parsing for sources that mix layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order dates: year-first layouts, then month-first, then day-first (first real day wins).
ORDER_DATE_LAYOUTS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "MM-dd-yyyy", "dd/MM/yyyy", "dd-MM-yyyy")

# Payment dates: year-first layouts, then day-first, then month-first.
PAYMENT_DATE_LAYOUTS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy", "dd-MM-yyyy", "MM/dd/yyyy", "MM-dd-yyyy")


def _shape(layout: str) -> str:
    """Regular expression of the text a layout can parse (digits and separators only)."""
    return "^" + layout.replace("yyyy", r"\d{4}").replace("MM", r"\d{2}").replace("dd", r"\d{2}") + "$"


_NUMERIC = {"yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "MM-dd-yyyy", "dd/MM/yyyy", "dd-MM-yyyy"}


def _day(y: Column, m: Column, d: Column) -> Column:
    """The calendar day y-m-d, or null when it does not exist (no exception is raised)."""
    return F.to_date(F.try_make_timestamp_ntz(y.cast("int"), m.cast("int"), d.cast("int"), F.lit(0), F.lit(0), F.lit(0)))


def _parse_numeric(text: Column, layouts: Sequence[str]) -> Column:
    """Fast path for all-numeric layouts: fields are cut by position and the day is built
    arithmetically, so an impossible date costs no failed parse."""
    branches = []
    for layout in layouts:
        if layout.startswith("yyyy"):
            day = _day(F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2))
        elif layout.startswith("MM"):
            day = _day(F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2))
        else:
            day = _day(F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
        branches.append(F.when(text.rlike(_shape(layout)), day))
    return F.coalesce(*branches)


def parse_mixed_date(col: Column | str, layouts: Sequence[str] = ORDER_DATE_LAYOUTS) -> Column:
    """Trimmed text -> date, using the first layout that yields a real calendar day.

    Parsing is strict, so ``31/02/2024`` or ``2025-99-99`` give null rather than a rolled
    over day; empty text and null give null. A layout is only tried on text of its shape.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    if set(layouts) <= _NUMERIC:
        return _parse_numeric(text, layouts)
    return F.coalesce(*[F.when(text.rlike(_shape(layout)), F.try_to_date(text, layout)) for layout in layouts])


MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def parse_month_name_date(col: str) -> Column:
    """Text such as ``05-Jan-2024``, the month in any case, -> date; null for any other text or day."""
    text = F.lower(F.trim(col))
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.substring(text, 4, 3))
    return F.when(text.rlike(r"^\d{2}-[a-z]{3}-\d{4}$"), _day(F.substring(text, 8, 4), month, F.substring(text, 1, 2)))


def day_first_layouts(layouts: Sequence[str] = ORDER_DATE_LAYOUTS) -> tuple[str, ...]:
    """The same layouts with day-first tried before month-first."""
    year_first = [l for l in layouts if l.startswith("yyyy")]
    day_first = [l for l in layouts if l.startswith("dd")]
    month_first = [l for l in layouts if l.startswith("MM")]
    return tuple(year_first + day_first + month_first)


def at_midnight(day: Column) -> Column:
    """A date as a zone-less timestamp at 00:00."""
    return day.cast("timestamp_ntz")


def month_key(col: Column | str) -> Column:
    """``yyyy_MM`` label of a date or timestamp."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy_MM")

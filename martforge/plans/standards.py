"""One spelling for each value of the customer master, and a list of what couldn't be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.dates import parse_mixed_date, parse_month_name_date

#: Spellings of each country code, without dots and in lower case.
COUNTRIES = {
    "US": ("us", "usa", "united states"),
    "IN": ("in", "ind", "india"),
    "GB": ("gb", "uk", "united kingdom"),
    "ES": ("es", "spain"),
    "FR": ("fr", "france"),
    "DE": ("de", "germany", "deutschland"),
}
SIGNUP_LAYOUTS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM-dd-yyyy", "dd/MM/yyyy")


def standard_name(col: str) -> Column:
    """Single spaces between words; empty text is null."""
    return F.nullif(F.regexp_replace(F.trim(col), " +", " "), F.lit(""))


def standard_email(col: str) -> Column:
    """Lower case; null unless there is text on both sides of one ``@``."""
    email = F.lower(F.trim(col))
    return F.when(email.rlike("(?s)^[^@]+@[^@]+$"), email)


def standard_country(col: str) -> Column:
    """The ISO code of a known spelling, else null."""
    spelling = F.lower(F.replace(F.trim(col), F.lit("."), F.lit("")))
    return F.coalesce(*(F.when(spelling.isin(*names), code) for code, names in COUNTRIES.items()))


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Customers with standard values; ``unread`` names the columns whose text couldn't be read."""
    made = {
        "email": standard_email("email"),
        "country": standard_country("country"),
        "signup_date": F.coalesce(parse_month_name_date("signup_date"), parse_mixed_date("signup_date", SIGNUP_LAYOUTS)),
    }
    unread = F.array_compact(F.array(*(F.when(F.col(c).isNotNull() & value.isNull(), c) for c, value in made.items())))
    return customers.select("customer_id", standard_name("name").alias("name"), *(v.alias(c) for c, v in made.items()), unread.alias("unread"))

"""Order MinHash fingerprints: which rare word runs a text holds, and in which order.

All steps are column expressions. A run of ``K`` words is numbered by how often it came before, so
repeats count. Each of ``2 * TUPLES`` hash ranges contributes its least run; the runs of two ranges
form a tuple in the order of the text, so that moving passages changes it as well as editing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 3
TUPLES = 64
_PLACE_BITS = 28
_PLACE = (1 << _PLACE_BITS) - 1
#: Hash bits that pick one of the ranges; the top bit is the sign and is left out.
_RANGE_SHIFT = 63 - (2 * TUPLES).bit_length() + 1
_BLANKS = " \t\n\x0b\x0c\r"


def _range_of(x: Column) -> Column:
    return F.shiftright(x, _RANGE_SHIFT)


def with_fingerprint(df: DataFrame, text_column: str, name: str) -> DataFrame:
    """Adds ``name``, an array of numbers, to every row.

    Equal texts have equal fingerprints. A text that is null or holds no word has an empty one, and a
    short text has fewer than ``TUPLES`` numbers.
    """
    words, runs, sorted_runs, starts, least = (f"_{name}_{x}" for x in ("words", "runs", "sorted", "starts", "least"))
    text = F.btrim(F.coalesce(text_column, F.lit("")), F.lit(_BLANKS))
    df = df.withColumn(words, F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, r"[\x20\x09-\x0D]+")))
    # At the end of the text runs are shorter, so even a single word makes one.
    df = df.withColumn(runs, F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, K)))))
    placed = F.transform(runs, lambda h, i: h.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long")))
    df = df.withColumn(sorted_runs, F.sort_array(placed)).drop(words)

    def differs(x: Column, i: Column) -> Column:
        return (i == 0) | (F.shiftright(x, _PLACE_BITS) != F.shiftright(F.get(sorted_runs, i - 1), _PLACE_BITS))

    indexes = F.transform(sorted_runs, lambda x, i: F.when(differs(x, i), i))
    df = df.withColumn(starts, F.array_compact(indexes))

    def numbered(i: Column, first: Column) -> Column:
        place = F.get(sorted_runs, i).bitwiseAND(F.lit(_PLACE))
        mixed = F.xxhash64(F.get(runs, place.cast("int")), i - first)
        return mixed.bitwiseAND(F.lit((1 << 63) - 1 - _PLACE)).bitwiseOR(place)

    def occurrences(first: Column, r: Column) -> Column:
        last = F.coalesce(F.get(starts, r + 1), F.size(sorted_runs)) - 1
        return F.transform(F.sequence(first, last), lambda i: numbered(i, first))

    hashed = F.sort_array(F.flatten(F.transform(starts, occurrences)))
    df = df.withColumn(least, hashed).drop(starts, sorted_runs)
    firsts = F.filter(least, lambda x, i: (i == 0) | (_range_of(x) != _range_of(F.get(least, i - 1))))
    df = df.withColumn(starts, firsts).drop(least)

    def run_at(x: Column) -> Column:
        return F.get(runs, x.bitwiseAND(F.lit(_PLACE)).cast("int"))

    def tuple_of(x: Column, i: Column) -> Column:
        after, before = F.get(starts, i + 1), F.get(starts, i - 1)
        pair = F.shiftright(_range_of(x), 1)
        paired = F.coalesce(F.shiftright(_range_of(after), 1) == pair, F.lit(False))
        second = (i > 0) & F.coalesce(F.shiftright(_range_of(before), 1) == pair, F.lit(False))
        in_order = x.bitwiseAND(F.lit(_PLACE)) < after.bitwiseAND(F.lit(_PLACE))
        both = F.when(in_order, F.xxhash64(run_at(x), run_at(after))).otherwise(F.xxhash64(run_at(after), run_at(x)))
        value = F.when(paired, both).otherwise(F.xxhash64(run_at(x)))
        return F.when(~second, F.pmod(value, F.lit(1 << 26)) * TUPLES + pair)

    return df.withColumn(name, F.array_compact(F.transform(starts, tuple_of))).drop(starts, runs)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as eight hexadecimal digits for each number."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Share of tuples that two fingerprints have in common; two empty ones are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)

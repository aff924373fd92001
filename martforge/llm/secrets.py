"""Secrets in texts: known credential forms, and strings that look drawn at random.

Two first-order character models, one of random strings and one of ordinary identifiers, are
compared by their log-likelihood ratio on every long unbroken string.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Every access key, hex string and random string lies within one of these runs.
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

ALPHABETS = {
    "hexadecimal": string.digits + "abcdef",
    "base32": string.ascii_uppercase + "234567",
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
}
_SYMBOLS = {c: i + 1 for i, c in enumerate(string.ascii_letters + string.digits + "+/_=-")}
#: Length from which a string is scored, and log odds it must show if there are no samples to tell.
LEAST_LENGTH = 20
LEAST_LOG_ODDS = 20.0
#: Few long strings are secrets, so an ordinary one taken for random weighs as much as so many missed ones.
FALSE_ALARM = 10
#: Documents whose words serve as samples of ordinary identifiers.
SAMPLE_DOCUMENTS = 2000
#: Weight of a character's own frequency where it hasn't been seen after another one.
_PRIOR = 10.0


def random_samples(n: int = 20_000, seed: int = 7) -> list[str]:
    """Labelled examples of random strings: keys of usual lengths over the usual alphabets."""
    rng = np.random.default_rng(seed)
    letters = [np.array(list(x)) for x in ALPHABETS.values()]
    return ["".join(rng.choice(letters[i % len(letters)], rng.integers(20, 65))) for i in range(n)]


def _composed(words: list[str], n: int, seed: int = 5) -> list[str]:
    """Ordinary long strings made of ``words``: paths, dated slugs, versions, constants and numbered names."""
    rng = np.random.default_rng(seed)
    made = []
    for i, picks in enumerate(rng.integers(0, len(words), (n, 5)) if words else ()):
        a, b, c, d, e = (words[k].lower() for k in picks)
        year, month, day, number = rng.integers(1990, 2040), rng.integers(1, 13), rng.integers(1, 32), int(10 ** rng.uniform(0, 6))
        made.append((
            f"{a}/{b}/{year}/{month:02}/{day:02}/{c}",
            f"{year}-{month:02}-{day:02}-{a}-{b}-{c}",
            f"{a}-{b}-{c}-{number}",
            f"{a}_{b}_v{number % 30}_{day}_{month}",
            f"{a.title()}{b.title()}{c.title()}{number}",
            f"{a}/{b}-{c}/{d}_{e}",
            f"{a.upper()}_{b.upper()}_{c.upper()}_{number % 100}",
            f"{a}{b.title()}{c.title()}{d.title()}",
            f"{a}_{year}{month:02}{day:02}_{number:06}",
            f"{a}={b}+{c}={number}",
        )[i % 10])
    return made


def _is_built_of(run: str, words: set[str]) -> bool:
    """Whether a long string is made of known words and of numbers with up to eight digits."""
    parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+", run)
    return all(len(x) <= 8 if x.isdigit() else x.lower() in words for x in parts)


def _transitions(samples: list[str]) -> np.ndarray:
    """Log probability of each character after each other one; 0 is the start."""
    size = len(_SYMBOLS) + 1
    codes = np.array([_SYMBOLS.get(c, 0) for c in "\n" + "\n".join(samples)], np.int64)
    pairs = np.bincount(codes[:-1] * size + codes[1:], minlength=size * size).reshape(size, size)
    alone = np.bincount(codes, minlength=size) + 0.5
    smoothed = pairs + _PRIOR * alone / alone.sum()
    return np.log(smoothed / smoothed.sum(1, keepdims=True))


class RandomStringModel:
    """Log-likelihood ratio of "random string" against "ordinary identifier"."""

    def __init__(self, random: list[str], ordinary: list[str]):
        """Every fifth sample is held out; the least log odds are those that tell these apart best."""
        fitted = ([x for i, x in enumerate(samples) if i % 5] for samples in (random, ordinary))
        self.ratio = np.subtract(*map(_transitions, fitted))
        drawn, usual = (np.sort([self.log_odds(x) for x in samples[::5] if len(x) >= LEAST_LENGTH]) for samples in (random, ordinary))
        self.least = LEAST_LOG_ODDS
        if len(drawn) and len(usual):
            odds = np.unique(np.concatenate([drawn, usual]))
            between = (odds[1:] + odds[:-1]) / 2
            missed, alarms = np.searchsorted(drawn, between) / len(drawn), 1 - np.searchsorted(usual, between) / len(usual)
            self.least = float(between[np.argmin(missed + FALSE_ALARM * alarms)]) if len(between) else LEAST_LOG_ODDS

    def log_odds(self, text: str) -> float:
        codes = np.array([0, *map(_SYMBOLS.__getitem__, text)])
        return float(self.ratio[codes[:-1], codes[1:]].sum())

    def is_secret(self, text: str) -> bool:
        """Random strings have letters and many different characters; numbers and rulers don't."""
        return len(set(text)) >= 8 and any(c.isalpha() for c in text) and self.log_odds(text) >= self.least


def find_secrets(text: str, model: RandomStringModel) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret, in order; kinds index ``KINDS``."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in _LONG.finditer(text):
        for kind, pattern in ((1, _ACCESS), (2, _HEX)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text, run.start(), run.end())]
        if model.is_secret(run[0]):
            found.append((run.start(), 3, run.end()))
    return sorted(found)


def _named(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(model: RandomStringModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(x.as_py() or "", model) for x in batch.column(1)]
            counts = [pa.array([sum(s[1] == k for s in x) for x in found], pa.int64()) for k in range(len(KINDS))]
            base = [hashlib.sha256(_named([s for s in x if s[1] < 3]).encode()).hexdigest() for x in found]
            columns = [batch.column(0), *counts, pa.array(base, pa.string()), pa.array(map(_named, found), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return run


def ordinary_samples(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", documents: int = SAMPLE_DOCUMENTS
) -> list[str]:
    """Labelled examples of ordinary identifiers, from at most ``documents`` texts.

    They are the texts' words, the long strings that are built of such words and numbers, and more
    long strings composed of the words, for forms that these texts happen to lack.
    """
    ids = docs.select(F.col(id_column).alias("id")).where("id is not null").orderBy(F.xxhash64("id"), "id").limit(documents)
    chosen = [row.id for row in ids.collect()]
    rows = docs.where(F.col(id_column).isin(chosen)).select(F.col(text_column).alias("text")).limit(documents).collect() if chosen else []
    words, runs = [], []
    for text in sorted(row.text or "" for row in rows):
        words += re.findall(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{2,19}(?![A-Za-z0-9+/_=-])", text)
        runs += _LONG.findall(text)
    known = {x.lower() for x in words}
    return words + [x for x in runs if _is_built_of(x, known)] + _composed(words, min(len(words), 50_000))


def scan_secrets(docs: DataFrame, model: RandomStringModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the number of secrets of each kind and their spans.

    Spans are ``kind:start:end`` in code points, the end exclusive, in order of start. Kinds are
    ``assign`` (a value given to a password, token or key), ``access`` (an access key id), ``hex`` and
    ``random`` (a long string that the model takes for a random one). ``base_sha256`` digests the
    spans of the first three. A null text is empty and has none.
    """
    picked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    schema = f"id {picked.schema['id'].dataType.simpleString()}, {counts}, base_sha256 string, spans string"
    return picked.mapInArrow(_scan(model), schema).withColumnRenamed("id", id_column)

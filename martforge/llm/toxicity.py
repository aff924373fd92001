"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary texts.

Both models back off from word pairs to words, and from words to continuation counts that they
share. Every word and pair keeps its counts, however rare; discounts estimated from how many occur once
and twice take off what such counts don't prove. What remains of a pair of models is a table of
log-likelihood ratios.

Most words of a toxic text are ordinary ones. Its likelihood is therefore that of a mixture, in which
a share of the words comes from the toxic model, and is compared over all words of the text. The share
is the one that tells the fitted texts apart best when each half is judged by the other half's models.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.storage import stored
from martforge.llm.words import Words, mix, words_of

#: Most labelled rows that the models are fitted on.
SAMPLE_ROWS = 12_000
#: Shares of a toxic text's words that may come from the toxic model; 1 is the plain difference of both models.
SHARES = (1.0, 0.3, 0.1, 0.03, 0.01, 0.004, 0.001)
#: What may be taken off the number of texts that hold a word pair. Passages that several texts share make
#: their pairs look typical of a class; the more there are of them, the more has to go.
DISCOUNTS = (1.0, 2.0, 5.0, 10.0)
PREDICT_FROM = 0.7
#: Labelled texts fall into two halves, each with ordinary and toxic ones.
GROUPS = ("first_ordinary", "first_toxic", "second_ordinary", "second_toxic")
#: Room for the texts of one group in a 64-bit count of all; it bounds the sample.
GROUP_BITS = 15
#: Groups that a model is fitted on: the first half, the second half, or all.
HALVES = ((0, 1), (2, 3), (0, 1, 2, 3))
PARTS = range(len(HALVES))


def _before(words: Words) -> np.ndarray:
    """The key of the word before each word; 0 at a text's start."""
    before = np.concatenate([np.zeros(1, np.uint64), words.key])[: len(words.key)]
    before[words.first[:-1][words.counts > 0]] = 0
    return before


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + word)


@dataclass
class _Table:
    """A number for each key, found by binary search; 0 for a key without one."""

    keys: np.ndarray
    values: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self.find(keys)[0]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.values[at], 0.0), known


def _count_expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each group a word, or a word after another one, occurs; words have no ``before``.

    ``texts`` holds the four counts side by side, so that they are added up as one number.
    """
    for batch in batches:
        for words in words_of(batch.column("text"), lower=True, bare=True):
            group = batch.column("group")[words.rows].to_numpy()
            for before in (None, _before(words)):
                key = words.key if before is None else _pair(before, words.key)
                order = np.lexsort((words.text, key))
                k, text = key[order], words.text[order]
                new = np.ones(len(k), bool)
                new[1:] = (k[1:] != k[:-1]) | (text[1:] != text[:-1])
                k, at, of = k[new], order[new], group[text[new]]
                start = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]])[: len(k)])
                texts = np.add.reduceat(np.int64(1) << GROUP_BITS * of.astype(np.int64), start) if len(start) else np.zeros(0, np.int64)
                held = pa.nulls(len(start), pa.int64()) if before is None else pa.array(before[at[start]].view(np.int64))
                yield pa.RecordBatch.from_arrays([held, pa.array(words.key[at[start]].view(np.int64)), pa.array(texts)], ["before", "word", "texts"])


def _by_class(df: DataFrame) -> DataFrame:
    """Adds ``n<part><class>``, the texts of each part's toxic (1) and ordinary (0) groups."""
    of = [F.shiftright("texts", GROUP_BITS * g).bitwiseAND(F.lit((1 << GROUP_BITS) - 1)) for g in range(len(GROUPS))]
    return df.withColumns({f"n{p}{c}": sum(of[g] for g in HALVES[p] if g % 2 == c) for p in PARTS for c in (0, 1)}).drop("texts")


def _discounts(df: DataFrame) -> dict[str, float]:
    """For each part and class, what to take off a count: the share of once-seen expressions among those
    seen once or twice, the latter weighing double."""
    of = [f"{p}{c}" for p in PARTS for c in (0, 1)]
    row = df.agg(*(F.count_if(F.col(f"n{x}") == k).alias(f"{k}_{x}") for x in of for k in (1, 2))).first()
    return {x: row[f"1_{x}"] / max(row[f"1_{x}"] + 2 * row[f"2_{x}"], 1) for x in of}


@dataclass
class _Ratios:
    """Log-likelihood ratios, toxic against ordinary, for each part; NaN where a part doesn't know the key."""

    words: pa.Table
    histories: pa.Table
    pairs: pa.Table
    unseen: list[float]


_OF = [f"{p}{c}" for p in PARTS for c in (0, 1)]


def _known(p: int, name: str = "n") -> Column:
    return F.col(f"{name}{p}0") + F.col(f"{name}{p}1") > 0


def _ratios(df: DataFrame, keys: list[str], chance: Callable, name: str = "n") -> pa.Table:
    """One number for each row and part; nothing else reaches the driver."""
    log = lambda p: F.when(_known(p, name), F.log(chance(f"{p}1") / chance(f"{p}0"))).otherwise(float("nan"))
    return df.select(*keys, *(log(p).cast("float").alias(f"r{p}") for p in PARTS)).toArrow()


class Expressions:
    """Counts of all words and word pairs of the labelled texts, in how many texts of each class they are."""

    def __init__(self, texts: DataFrame):
        counted = texts.mapInArrow(_count_expressions, "before long, word long, texts long")
        counts = _by_class(stored(counted.groupBy("before", "word").agg(F.sum("texts").alias("texts"))))
        words, self.pairs = counts.where("before is null"), counts.where("before is not null")
        less = _discounts(words)
        kept = {x: F.greatest(F.col(f"n{x}") - less[x], F.lit(0.0)) for x in _OF}
        follows = self.pairs.groupBy("word").agg(*(F.count_if(_known(p)).alias(f"follows{p}") for p in PARTS))
        words = stored(words.join(follows, "word"))
        sums = {f"n{x}": F.sum(f"n{x}") for x in _OF} | {f"kept{x}": F.sum(kept[x]) for x in _OF} | {f"follows{p}": F.sum(f"follows{p}") for p in PARTS}
        sums = words.agg(*(F.coalesce(v, F.lit(0)).alias(k) for k, v in sums.items())).first()
        self.backoff = {x: max(1 - sums[f"kept{x}"] / max(sums[f"n{x}"], 1), 1e-6) for x in _OF}
        # Both classes back off to the same distribution: how many different words a word follows.
        shared = {p: F.col(f"follows{p}") / max(sums[f"follows{p}"], 1) for p in PARTS}
        chance = {x: kept[x] / max(sums[f"n{x}"], 1) + self.backoff[x] * shared[int(x[0])] for x in _OF}
        self.words = stored(words.select("word", *(f"n{x}" for x in _OF), *(chance[x].alias(f"chance{x}") for x in _OF)))

        taken = {f"taken{i}_{x}": F.sum(self._kept(d, x)) for i, d in enumerate(DISCOUNTS) for x in _OF}
        history = self.pairs.groupBy("before").agg(*(F.sum(f"n{x}").alias(f"seen{x}") for x in _OF), *(v.alias(k) for k, v in taken.items()))
        self.history = stored(history)

    @staticmethod
    def _kept(discount: float, x: str) -> Column:
        return F.greatest(F.col(f"n{x}") - discount, F.lit(0.0))

    def ratios(self, at: int) -> _Ratios:
        """The class models' ratios with ``DISCOUNTS[at]`` taken off every pair's count."""
        kept = {x: self._kept(DISCOUNTS[at], x) for x in _OF}
        rest = {x: (F.col(f"seen{x}") - F.col(f"taken{at}_{x}") + 1) / (F.col(f"seen{x}") + 1) for x in _OF}
        history = self.history.select("before", *(f"seen{x}" for x in _OF), *(rest[x].alias(f"rest{x}") for x in _OF))
        # A pair of which nothing is left has the probability of its word times the rest, which needs no entry.
        left = self.pairs.where(F.greatest(*kept.values()) > 0).join(history, "before")
        left = left.join(self.words.select("word", *(f"chance{x}" for x in _OF)), "word")
        return _Ratios(
            _ratios(self.words, ["word"], lambda x: F.col(f"chance{x}")),
            _ratios(history, ["before"], lambda x: F.col(f"rest{x}"), "seen"),
            _ratios(left, ["before", "word"], lambda x: kept[x] / (F.col(f"seen{x}") + 1) + F.col(f"rest{x}") * F.col(f"chance{x}")),
            [float(np.log(self.backoff[f"{p}1"] / self.backoff[f"{p}0"])) for p in PARTS],
        )


def _table(ratios: pa.Table, part: int) -> _Table:
    values = ratios.column(f"r{part}").to_numpy()
    held = ~np.isnan(values)
    keys = [ratios.column(c).to_numpy()[held].view(np.uint64) for c in ratios.column_names if c in ("before", "word")]
    keys, values = _pair(*keys) if len(keys) == 2 else keys[0], values[held]
    order = np.argsort(keys)
    return _Table(keys[order], values[order])


class ClassRatio:
    """Log-likelihood ratio, toxic against ordinary, of each word of a text given the word before."""

    def __init__(self, known: _Ratios, part: int):
        """Fitted on the texts of ``HALVES[part]``."""
        self.word, self.history, self.pair = (_table(t, part) for t in (known.words, known.histories, known.pairs))
        self.unseen = known.unseen[part]

    def of(self, words: Words) -> np.ndarray:
        before = _before(words)
        ratio, known = self.word.find(words.key)
        pair, paired = self.pair.find(_pair(before, words.key))
        return np.where(paired, pair, np.where(known, ratio, self.unseen) + self.history.of(before))

    def compare(self, column: pa.Array, shares: tuple[float, ...]) -> np.ndarray:
        """Per share and text, the log-likelihood ratio of the mixture, as a mean over all words; 0 without any."""
        found = [np.zeros((len(shares), 0))]
        for words in words_of(column, lower=True, bare=True):
            odds = np.expm1(np.minimum(self.of(words), 50))
            sums = [np.bincount(words.text, weights=np.log1p(share * odds), minlength=len(words.counts)) for share in shares]
            found.append(np.stack(sums) / np.maximum(words.counts, 1))
        return np.concatenate(found, 1)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Slope and intercept of a lightly regularised logistic fit by Newton's method, and its log loss."""
    scale = (float(x.std()) if len(x) else 0.0) or 1.0
    design, weights = np.stack([x / scale, np.ones(len(x))], 1), np.zeros(2)
    ridge = np.array([0.01, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.diag(ridge), design.T @ (y - p) - ridge * weights)
        weights += np.clip(step, -2, 2)
    away = np.where(y > 0, -1, 1) * (design @ weights)
    return float(weights[0]) / scale, float(weights[1]), float(np.logaddexp(0, away).mean()) if len(x) else 0.0


@dataclass
class ToxicityModel:
    """Turns a text's log-likelihood ratio into a probability."""

    ratio: ClassRatio
    share: float
    slope: float
    intercept: float

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.ratio.compare(column, (self.share,))[0] + self.intercept, -30, 30)))


def _compare_held_out(ratios) -> Callable:
    """Each text's ratios by the model that was fitted on the other half, and whether it is toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column("group").to_numpy()
            first, second = (r.compare(batch.column("text"), SHARES) for r in ratios.value)
            found = [pa.array(x) for x in np.where(group < 2, second, first)]
            yield pa.RecordBatch.from_arrays([*found, pa.array(group % 2)], [*(f"r{i}" for i in range(len(SHARES))), "toxic"])

    return run


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample_rows: int = SAMPLE_ROWS
) -> ToxicityModel:
    """A model from the texts that ``labels (id_column, toxic)`` marks; at most ``sample_rows`` labels are used.

    Copies of a text count once, with the label of the least id. Missing labels are ignored, and a null
    text is empty. Without any rows all texts score the same. The probability is calibrated on either
    half of the texts with a model fitted on the other half, which also chooses the mixture's share.
    """
    if sample_rows >= 1 << GROUP_BITS:
        raise ValueError(f"sample_rows must be below {1 << GROUP_BITS}")
    chosen = labels.where(F.col("toxic").isNotNull() & F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), "toxic")
    chosen = stored(chosen.orderBy(F.xxhash64("id"), "id", "toxic").limit(sample_rows))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).join(chosen, "id")
    label = F.min_by("toxic", F.struct("id", "toxic")).cast("int")
    texts = texts.groupBy("text").agg(label.alias("toxic"))
    texts = stored(texts.select("text", (F.crc32("text") % 2 * 2 + F.col("toxic")).cast("int").alias("group")))

    known = Expressions(texts)
    names = [f"r{i}" for i in range(len(SHARES))]
    best = None
    for at in range(len(DISCOUNTS)):
        ratios = known.ratios(at)
        halves = docs.sparkSession.sparkContext.broadcast((ClassRatio(ratios, 0), ClassRatio(ratios, 1)))
        held_out = texts.mapInArrow(_compare_held_out(halves), ", ".join(f"{n} double" for n in names) + ", toxic int")
        held_out = held_out.orderBy("toxic", *names).toPandas()
        halves.destroy()  # before the next discount's tables come
        for name, share in zip(names, SHARES):
            slope, intercept, loss = _logistic(held_out[name].to_numpy(), held_out.toxic.to_numpy(float))
            if best is None or loss < best[0]:
                best = loss, ToxicityModel(ClassRatio(ratios, 2), share, slope, intercept)
    return best[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``score`` (0 to 1) and ``predicted`` (1 from ``PREDICT_FROM``) for every row.

    A null or empty text gets the score of a text that tells nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score(batch.column(1))
            columns = [batch.column(0), pa.array(score), pa.array((score >= PREDICT_FROM).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "score", "predicted"])

    picked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {picked.schema['id'].dataType.simpleString()}, score double, predicted int"
    return picked.mapInArrow(run, schema).withColumnRenamed("id", id_column)

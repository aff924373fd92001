"""Log probabilities of whole texts, by word counts of the corpus and by a small neural model.

Every word of the corpus is in the vocabulary. The neural model gives the probability of a word's class,
and the class shares it among its words by their counts. The most frequent words have classes of their
own; all others are classed by their endings, which tell languages and kinds of words apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.bilinear import EDGE, Bilinear, Training, contexts
from martforge.llm.storage import stored
from martforge.llm.words import Words, endings, words_of

#: Classes of words that share an ending; their symbols follow ``EDGE``.
ENDINGS = 509
#: Words with a class of their own: so many times the root of all distinct words, for the model's tables
#: are square, and at most what keeps such a table under 32 MB.
OWN_BY_ROOT, MOST_OWN = 4, 2000
#: Words whose counts every task holds. The others' counts are joined.
COMMON_WORDS = 200_000
#: Distinct words a task gathers before it passes their counts on.
HELD_WORDS = 1_000_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, ending, n)``: how often each word occurs, summed over as many texts as fit in memory."""

    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        key, ending, n = map(np.concatenate, zip(*parts))
        keys, first, at = np.unique(key, return_index=True, return_inverse=True)
        return keys, ending[first], np.bincount(at, weights=n, minlength=len(keys)).astype(np.int64)

    def rows(keys: np.ndarray, ending: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ending), pa.array(n)], ["key", "ending", "n"])

    parts, held = [], 0
    for batch in batches:
        for words in words_of(batch.column(0), lower=True):
            parts.append(merged([(words.key, endings(words, ENDINGS), np.ones(len(words.key), np.int64))]))
            held += len(parts[-1][0])
            if held > 2 * HELD_WORDS:
                parts = [merged(parts)]
                held = len(parts[0][0])
                if held > HELD_WORDS:
                    yield rows(*parts[0])
                    parts, held = [], 0
    if parts:
        yield rows(*merged(parts))


@dataclass
class Vocabulary:
    """Counts of the most frequent words, by key, and the class of each that has one of its own (else 0).

    ``shared`` has for each ending the tokens and the kinds of the words that are classed by it.
    """

    key: np.ndarray
    count: np.ndarray
    own: np.ndarray
    shared: np.ndarray
    tokens: int
    kinds: int
    texts: int

    @property
    def frequency(self) -> np.ndarray:
        """Share of each symbol among all training tokens; none is 0."""
        named = self.own > 0
        own = np.bincount(self.own[named], weights=self.count[named], minlength=ENDINGS + 1)[ENDINGS + 1 :]
        n = np.concatenate([[self.texts], self.shared[0], own]) + 1
        return n / n.sum()

    @property
    def class_total(self) -> np.ndarray:
        """Per ending, the counts of its words, each raised by one, and one unseen word."""
        return self.shared.sum(0) + 1.0

    def read(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Of each word: its count, or -1 if the word isn't among the frequent ones, and its symbol."""
        symbol = endings(words, ENDINGS) + 1
        if not len(self.key):
            return np.full(len(words.key), -1), symbol
        at = np.minimum(np.searchsorted(self.key, words.key), len(self.key) - 1)
        known = self.key[at] == words.key
        return np.where(known, self.count[at], -1), np.where(known & (self.own[at] > 0), self.own[at], symbol)


def _with_ends(symbols: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, each followed by the end, and where each text starts."""
    starts = words.first[:-1] + np.arange(len(words.counts))
    return np.insert(symbols, words.first[1:], EDGE), starts


def _vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    sizes = counts.groupBy(F.floor(F.log2("n") * 4).alias("size")).agg(F.min("n").alias("n"), F.count(F.lit(1)).alias("kinds"))
    least, held = None, 0
    for row in sizes.orderBy(F.desc("size")).collect():  # at most a few hundred sizes
        held += row.kinds
        if held > COMMON_WORDS:
            break
        least = row.n
    top = counts.where(F.col("n") >= least).toPandas() if least else counts.limit(0).toPandas()
    top = top.sort_values(["n", "key"], ascending=[False, True])
    named = np.arange(len(top)) < min(OWN_BY_ROOT * kinds**0.5, MOST_OWN)
    shared = np.zeros((2, ENDINGS), np.int64)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).collect():  # one for each ending
        shared[:, row.ending] = row.n, row.kinds
    np.subtract.at(shared, (0, top.ending[named]), top.n[named])
    np.subtract.at(shared, (1, top.ending[named]), 1)
    own = np.where(named, np.arange(len(top)) + ENDINGS + 1, 0)
    key = top.key.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(key)
    return Vocabulary(key[order], top.n.to_numpy(np.int64)[order], own[order], shared, tokens + texts, kinds + (texts > 0), texts)


def _train(vocabulary, start: Bilinear) -> Callable:
    """Each task trains a copy of the model on all its texts and returns the parameters' rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        frequency = known.frequency
        model = Bilinear(start.one.copy(), start.two.copy(), start.word.copy())
        state, trained = Training(model, frequency, seed=11), 0
        for batch in batches:
            for words in words_of(batch.column(0), lower=True):
                symbols, starts = _with_ends(known.read(words)[1], words)
                model.train(symbols, starts, frequency, state)
                trained += len(symbols)
        if trained:
            rows = np.concatenate([model.one, model.two, model.word]).astype(np.float64) * trained
            lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
            columns = [pa.array(np.arange(len(rows))), lists, pa.array(np.full(len(rows), trained))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "vector", "trained"])

    return run


def fit_bilinear(texts: DataFrame, vocabulary: Vocabulary) -> Bilinear:
    """The mean of the models that the tasks train on their own texts, weighted by tokens."""
    start = Bilinear.start(vocabulary.frequency)
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    rows = texts.mapInArrow(_train(shared, start), "row long, vector array<double>, trained long")
    width = start.one.shape[1]
    sums = rows.groupBy("row").agg(F.sum("trained").alias("n"), *(F.sum(F.col("vector")[i]).alias(f"v{i}") for i in range(width)))
    mean = sums.orderBy("row").toPandas()
    if not len(mean):
        return start
    values = (mean.iloc[:, 2:].to_numpy() / mean[["n"]].to_numpy()).astype(np.float32)
    return Bilinear(*np.split(values, 3))


def _score(vocabulary, tables) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (a, b, z) = vocabulary.value, tables.value
        class_total = np.log10(known.class_total)
        for batch in batches:
            for words in words_of(batch.column("text"), lower=True):
                count, symbol = known.read(words)
                symbols, starts = _with_ends(symbol, words)
                i, j = contexts(symbols, starts)
                model = np.add.reduceat((a[i, symbols] + b[j, symbols] - z[i, j]).astype(np.float64), starts) / np.log(10)
                logs, common, text = np.log10(np.maximum(count, 0) + 1.0), count >= 0, words.text
                classed = symbol <= ENDINGS
                within = np.where(classed, logs - class_total[np.where(classed, symbol - 1, 0)], 0.0)
                n = len(words.counts)
                other = words.key[~common].view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.bincount(text[~common], minlength=n))]).astype(np.int32)
                made = {
                    "n_tokens": words.counts + 1,
                    "n_common": np.bincount(text[common], minlength=n),
                    "log_counts": np.bincount(text[common], weights=logs[common], minlength=n).astype(np.float64),
                    "model": model + np.bincount(text, weights=within, minlength=n),
                    "others": pa.ListArray.from_arrays(pa.array(ends), pa.array(other)),
                }
                own = {c: batch.column(c)[words.rows] for c in ("id", "training")}
                yield pa.RecordBatch.from_pydict(own | made)

    return run


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores every text with what the rows marked by ``training`` teach.

    Words are lower-cased and each text ends in one end token. ``base_score`` sums the log10 of
    ``(count + 1) / (tokens + kinds + 1)``. ``score`` is the neural model's log10 probability of the
    text: of each word's class, and of the word within its class.
    Returns ``id_column, held_out, n_tokens, n_known, train_tokens, base_score, score``. A null text is
    empty, a null mark means held out, and without training rows all counts are 0.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    taught = docs.where("training").select("text")
    counts = stored(taught.mapInArrow(_count_words, "key long, ending long, n long").groupBy("key").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))
    known = _vocabulary(counts, taught.count())
    vocabulary = spark.sparkContext.broadcast(known)
    tables = spark.sparkContext.broadcast(fit_bilinear(taught, known).tables())

    kind = docs.schema["id"].dataType.simpleString()
    fields = "n_tokens long, n_common long, log_counts double, model double, others array<long>"
    scored = docs.mapInArrow(_score(vocabulary, tables), f"id {kind}, training boolean, {fields}")
    scored = stored(scored.withColumn("at", F.monotonically_increasing_id()))
    rare = scored.select("at", F.explode("others").alias("key")).join(counts, "key")
    rare = rare.groupBy("at").agg(F.count(F.lit(1)).alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    found, logs = F.coalesce("found", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    end = float(np.log10(known.texts + 1))
    return scored.join(rare, "at", "left").select(
        F.col("id").alias(id_column),
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        (F.col("n_common") + found + int(known.texts > 0)).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + logs + end - F.col("n_tokens") * float(np.log10(known.tokens + known.kinds + 1))).alias("base_score"),
        (F.col("model") + logs).alias("score"),
    )

"""Whitening of embeddings: projections on the main axes of their covariance, each with variance one.

Vectors are read as whole numbers, ``floor(1024 * entry) + 100000``, so that sums and deviations are
exact in any order. Tasks add up sums and products of their own rows; only tables of the vectors'
length, never the vectors, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.eigen import WIDE, eigenvectors

UNITS, SHIFT = 1024, 100_000
COMPONENTS = 8
_LONG = float(2**63)


def whole_vectors(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Ids and whole-number vectors of the usable rows: those with entries, all of them finite."""
    batch = batch.filter(batch.column(1).is_valid())
    vectors = batch.column(1)
    lengths = np.diff(vectors.offsets.to_numpy())
    entries = vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy()
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
    ends = np.cumsum(lengths)
    usable = (lengths > 0) & (bad[ends] == bad[ends - lengths])
    width = lengths[usable].max(initial=0)
    if (lengths[usable] != width).any():
        raise ValueError(f"vectors have different lengths: {sorted(set(lengths[usable].tolist()))[:5]}")
    held = entries[np.repeat(usable, lengths)].reshape(usable.sum(), width)
    return batch.column(0).filter(pa.array(usable)), np.floor(UNITS * held).astype(np.int64) + SHIFT


def _summed(rows: DataFrame, key: str) -> dict:
    """The sum of ``values`` arrays of long numbers for each ``key``, one row for every task and key."""

    def add(table: pa.Table) -> pa.Table:
        values = table.column("values").to_pylist()
        if len({len(v) for v in values}) > 1:
            raise ValueError("vectors have different lengths")
        total = [sum(x) for x in zip(*values)]  # Python's numbers don't overflow
        texts = pa.array([[str(x) for x in total]], pa.list_(pa.string()))
        return pa.table({key: table.column(key)[:1], "values": texts})

    found = rows.groupBy(key).applyInArrow(add, f"{key} int, values array<string>").collect()
    return {row[key]: [int(x) for x in row["values"]] for row in found}


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Row 0: the number of vectors, then their sums."""
    total = None
    for batch in batches:
        _, x = whole_vectors(batch)
        if len(x):
            own = np.concatenate([[len(x)], x.sum(0)])
            total = own if total is None else total + own
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([total.tolist()], pa.list_(pa.int64()))], ["row", "values"])


def _products(middle: np.ndarray) -> Callable:
    """Per dimension: sums of products with every dimension, both taken from ``middle``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(middle), len(middle)), np.int64)
        for batch in batches:
            _, x = whole_vectors(batch)
            if not len(x):
                continue
            away = x - middle
            # 64-bit floats hold these products exactly while they stay below 2^53.
            exact = float(np.abs(away).max()) ** 2 * len(x) < 2**53
            total += (away.T.astype(float) @ away.astype(float)).astype(np.int64) if exact else away.T @ away
        columns = [pa.array(np.arange(len(middle)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["row", "values"])

    return run


@dataclass
class Whitening:
    """Main axes of a set of vectors, by falling variance along them."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        """What turns a centred vector into its whitened values; an axis without variance gives 0."""
        spread = np.sqrt(np.maximum(self.variances, 0))
        return self.axes / np.where(spread > 0, spread, np.inf)

    def apply(self, x: np.ndarray) -> np.ndarray:
        middle = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((x - middle) - rest) @ self.scale

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sums of ``(n * x - sums) ** 2``; null beyond 64 bits."""
        middle, rest = (np.array(v, np.int64) for v in zip(*(divmod(s, self.n) for s in self.sums)))
        away = x - middle
        if ((np.abs(away).astype(float) + 1) ** 2).sum(1).max(initial=0) * float(self.n) ** 2 < _LONG:
            away = self.n * away - rest
            return (away * away).sum(1).tolist()
        exact = [sum((self.n * int(a) - int(r)) ** 2 for a, r in zip(row, rest)) for row in away]
        return [v if v < 2**63 else None for v in exact]


def _picked(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    return vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))


def fit_whitening(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The first ``components`` main axes of all usable vectors; None if there is no such vector."""
    picked = _picked(vectors, id_column, vector_column)
    sums = _summed(picked.mapInArrow(_sums, "row int, values array<long>"), "row").get(0)
    if not sums:
        return None
    n, *sums = sums
    # Centred on the nearest whole number first; what is left is at most a half and is taken off exactly.
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    products = _summed(picked.mapInArrow(_products(middle), "row int, values array<long>"), "row")
    rest = np.array([WIDE(s - n * int(m)) / n for s, m in zip(sums, middle)])
    covariance = np.array([[WIDE(v) / n for v in products[i]] for i in range(len(sums))]) - np.outer(rest, rest)
    values, axes = eigenvectors(covariance)
    total = float(np.trace(covariance)) or 1.0
    return Whitening(n, sums, axes[:, :components], values[:components], values[:components] / total)


def _moments(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(model.value.variances)
        total = np.zeros((width + 1, width))
        for batch in batches:
            white = model.value.apply(whole_vectors(batch)[1].reshape(-1, len(model.value.sums)))
            total += np.concatenate([[white.sum(0)], white.T @ white])
        yield pa.RecordBatch.from_arrays([pa.array(total.ravel()), pa.array(np.arange(total.size))], ["value", "at"])

    return run


def identity_error(vectors: DataFrame, model) -> float:
    """Largest entry by which the covariance of the whitened values differs from the identity."""
    width, n = len(model.value.variances), model.value.n
    sums = vectors.mapInArrow(_moments(model), "value double, at long").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at")
    mean, products = np.split(np.array([row.value for row in sums.collect()]).reshape(-1, width) / n, [1])
    held = model.value.variances > 0
    return float(np.abs(products - mean.T @ mean - np.eye(width))[np.ix_(held, held)].max(initial=0))


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and main axis, numbered from 1 by falling variance.

    Rows whose vector is null, empty, or holds a null or non-finite entry are left out. Returns
    ``id_column, component, n, deviation, whitened, explained, identity_error``: the number of vectors,
    the row's exact squared distance from ``n`` times the mean (null beyond 64 bits), its value on the
    axis, the axis' share of all variance, and how far the covariance of all values is from the identity.
    An axis without variance has only zeros. Vectors of different lengths are an error.
    """
    spark, picked = vectors.sparkSession, _picked(vectors, id_column, vector_column)
    schema = f"id {picked.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double"
    fitted = fit_whitening(vectors, id_column, vector_column, components)
    if fitted is None:
        return spark.createDataFrame([], schema + ", identity_error double").withColumnRenamed("id", id_column)
    model = spark.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        width = len(known.variances)
        for batch in batches:
            ids, x = whole_vectors(batch)
            if not len(ids):
                continue
            deviation = pa.array(known.deviations(x), pa.int64())
            rows = pa.array(np.repeat(np.arange(len(ids)), width))
            per_axis = lambda v: pa.array(np.tile(v, len(ids)))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(rows), per_axis(np.arange(1, width + 1, dtype=np.int32)), pa.array(np.full(len(rows), known.n)),
                    deviation.take(rows), pa.array(known.apply(x).ravel()), per_axis(known.explained),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained"],
            )

    out = picked.mapInArrow(run, schema).withColumn("identity_error", F.lit(identity_error(picked, model)))
    return out.withColumnRenamed("id", id_column)

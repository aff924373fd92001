"""Documents whose word shingles overlap, found by a PartEnum similarity join.

Every linked pair shares a signature, so only sets in one signature's bucket are compared. A bucket
is first tied together through one of its members; what that leaves apart is compared in blocks,
with a bound on the difference that needs no element lists. All links are checked on whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm.graph import components
from martforge.llm.signatures import PartEnum
from martforge.llm.storage import stored
from martforge.llm.words import mix, shingles, words_of

#: Cells of the count vector that bounds how much two sets differ.
SKETCH = 512
#: Most sets of a bucket that one task compares with as many others.
BLOCK = 2048
#: Sets of a block that are compared with the other block at once.
STRIP = 256


def _sets(column: pa.Array, size: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk of texts: its rows, and the distinct shingles with their text and the set sizes."""
    for words in words_of(column, lower=True):
        key, at = shingles(words, size)
        text = words.text[at]
        order = np.lexsort((key, text))
        key, text = key[order], text[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
        key, text = key[new], text[new]
        yield words.rows, key, text, np.bincount(text, minlength=len(words.first) - 1)


def _set_keys(key: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit key per set, the same for equal sets."""
    sums = np.zeros(len(sizes), np.uint64)
    np.add.at(sums, text, mix(key))
    return mix(sums + sizes.astype(np.uint64)).view(np.int64)


def _describe(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, key, text, sizes in _sets(batch.column(1), size):
                cell = text * SKETCH + (key >> np.uint64(40)).astype(np.int64) % SKETCH
                counts = np.minimum(np.bincount(cell, minlength=len(sizes) * SKETCH), 255).astype(np.uint8)
                sketch = pa.array([x.tobytes() for x in counts.reshape(-1, SKETCH)], pa.binary())
                keys = pa.array(_set_keys(key, text, sizes), mask=sizes == 0)
                ids = batch.column(0)[rows]
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), keys, sketch], ["id", "n_shingles", "set", "sketch"])

    return run


def _signatures(size: int, scheme: PartEnum) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies in one task send their signatures once
        for batch in batches:
            for _, key, text, sizes in _sets(batch.column(0), size):
                sets = _set_keys(key, text, sizes)
                new = np.array([x not in seen and not seen.add(x) for x in sets.tolist()], bool)
                held = new[text]
                signature, owner = scheme.signatures(key[held], text[held], np.where(new, sizes, 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signature.view(np.int64)), pa.array(sets[owner])], ["bucket", "set"]
                )

    return run


def _elements(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, key, text, sizes in _sets(batch.column(0), size):
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(key.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(_set_keys(key, text, sizes)), lists], ["set", "elements"])

    return run


def _apart_by(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A lower bound of the number of elements that only one of two sets has."""
    return np.abs(a.astype(np.int16) - b.astype(np.int16)).sum(-1, dtype=np.int64)


def _all_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``_apart_by`` for every row of ``a`` with every row of ``b``.

    What two count vectors share is added up level by level: at each one, a matrix product counts the
    cells that reach it in both.
    """
    shared = np.zeros((len(a), len(b)), np.float32)
    for level in range(1, int(min(a.max(initial=0), b.max(initial=0))) + 1):
        in_a, in_b = a >= level, b >= level
        cells = np.flatnonzero(in_a.any(0) & in_b.any(0))
        shared += in_a[:, cells].astype(np.float32) @ in_b[:, cells].astype(np.float32).T
    return a.sum(1, dtype=np.int64)[:, None] + b.sum(1, dtype=np.int64) - 2 * shared.astype(np.int64)


def _may_link(apart: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """False where ``apart`` proves that two sets are less similar than ``percent``."""
    return apart * (100 + percent) <= (100 - percent) * (size_a + size_b)


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SKETCH)


def _close_pairs(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(n).to_numpy() for n in ("n_a", "n_b")]
            apart = _apart_by(_vectors(batch.column("sketch_a")), _vectors(batch.column("sketch_b")))
            keep = _may_link(apart, *sizes, percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _block_pairs(percent: int, closest: bool) -> Callable:
    """Pairs of one bucket's two blocks that lie in different components and may be linked.

    With ``closest`` only the most promising pair of any two components is returned.
    """

    def run(group: tuple, table: pa.Table) -> pa.Table:
        key, root, n, side = (table.column(c).to_numpy() for c in ("set", "root", "n_shingles", "side"))
        sketch = _vectors(table.column("sketch"))
        one, two = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
        found = [np.zeros((3, 0), np.int64)]
        for at in range(0, len(one), STRIP):
            i = one[at : at + STRIP, None]
            apart = _all_apart(sketch[i[:, 0]], sketch[two])
            near = _may_link(apart, n[i], n[two], percent) & (root[i] != root[two]) & ((side[two] > 0) | (key[two] > key[i]))
            row, column = np.nonzero(near)
            found.append(np.stack([i[row, 0], two[column], apart[row, column]]))
        a, b, apart = np.concatenate(found, 1)
        if closest:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            order = np.lexsort((apart, high, low))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)
            a, b = a[order[new]], b[order[new]]
        return pa.table({"bucket": np.full(len(a), group[0].as_py()), "a": key[a], "b": key[b]})

    return run


_PAIR = "a long, b long"


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole sets reach the similarity."""
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    needed = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    # One document of each set; the ids alone are few enough to reach the texts without moving them.
    texts = docs.join(stored(sets.join(needed, "set").select("id")), "id", "left_semi").select("text")
    elements = stored(texts.mapInArrow(_elements(size), "set long, elements array<long>").dropDuplicates(["set"]))
    for side in ("a", "b"):
        pairs = pairs.join(elements.select(F.col("set").alias(side), F.col("elements").alias(f"in_{side}")), side)
    shared = F.size(F.array_intersect("in_a", "in_b"))
    union = F.size("in_a") + F.size("in_b") - shared
    return pairs.where(100 * shared >= percent * union).select("a", "b")


def _apart(buckets: DataFrame, sets: DataFrame, roots: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs within a bucket that are not tied together yet and may be linked, with the bucket."""
    placed = buckets.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"))
    mixed = mixed.where("low <> high and n > 2").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    member = placed.join(mixed, "bucket").join(sets.select("set", "n_shingles", "sketch"), "set")
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    member = member.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    member = member.select(
        "bucket", "set", "root", "n_shingles", "sketch",
        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
    )
    return member.groupBy("bucket", "i", "j").applyInArrow(_block_pairs(percent, closest), f"bucket long, {_PAIR}")


def _buckets(signed: DataFrame) -> DataFrame:
    """``(bucket, set, hub)`` of signatures that several sets share; equal buckets are kept once."""
    whole = Window.partitionBy("bucket")
    shared = signed.select("bucket", "set", F.min("set").over(whole).alias("hub"), F.max("set").over(whole).alias("last"))
    shared = stored(shared.where("hub <> last").select("bucket", "set", "hub").distinct())
    content = shared.groupBy("bucket").agg(F.sum(F.xxhash64("set").cast("decimal(20,0)")).alias("content"), F.min("hub").alias("hub"))
    return shared.join(content.groupBy("content", "hub").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket")


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 4, percent: int = 85
) -> DataFrame:
    """One row per document: ``id_column``, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct runs of ``words`` lower-cased words; a shorter text is one
    run. Two documents are linked when their sets' Jaccard similarity is at least ``percent`` / 100,
    and ``component_id`` is the least id that links lead to. Texts that are null or hold no word have
    an empty set and stand alone. Repeated rows are repeated in the result. Ids are whole numbers.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType.fromDDL("id long, n_shingles long, set long, sketch binary")
    described = stored(docs.mapInArrow(_describe(words), schema))
    sets = stored(described.where("set is not null").groupBy("set").agg(*(F.min_by(c, "id").alias(c) for c in ("id", "n_shingles", "sketch"))))

    signed = docs.select("text").mapInArrow(_signatures(words, PartEnum(percent)), "bucket long, set long")
    buckets = stored(_buckets(signed))
    hubs = buckets.where("set <> hub").select(F.col("set").alias("a"), F.col("hub").alias("b")).distinct()
    for side in ("a", "b"):
        named = sets.select(F.col("set").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
        hubs = hubs.join(named, side)
    links = stored(_links(hubs.mapInArrow(_close_pairs(percent), _PAIR), sets, docs, words, percent))
    # Joining the nearest components first leaves few pairs for the last, complete comparison. Buckets
    # where nothing may be linked the first time have nothing to link later, when more is tied together.
    for closest in (True, False):
        roots = components(links)
        pairs = stored(_apart(buckets, sets, roots, percent, closest))
        buckets = buckets.join(pairs.select("bucket").distinct(), "bucket", "left_semi")
        links = links.union(stored(_links(pairs, sets, docs, words, percent)))
    roots = components(links)

    placed = described.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return placed.join(least, "root", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("least", "id").alias("component_id")
    )

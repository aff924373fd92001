"""Best-fit packing of tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.storage import stored
from martforge.llm.tokens import ByteLevelEncoder

SEQUENCE = 2048
END_ID = 0
#: Pieces that one task packs; waste from the last, unfilled sequences is a few in this many.
GROUP = 100_000
_PIECES = "id {}, text_crc32 long, piece int, start long, length long, ids_crc32 long"


def _pieces(encoder, capacity: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, made = [], []
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                ids, of = np.append(encoder.value.encode(text), np.uint32(END_ID)).astype("<u4"), zlib.crc32(text.encode())
                count = -(-len(ids) // capacity)
                ends = len(ids) - capacity * np.arange(count - 1, -1, -1)
                starts = np.concatenate([[0], ends[:-1]])
                rows += [row] * count
                made += [(of, k, s, e - s, zlib.crc32(ids[s:e])) for k, (s, e) in enumerate(zip(starts.tolist(), ends.tolist()))]
            columns = [pa.array(x) for x in zip(*made)] if made else [pa.array([], pa.int64())] * 5
            columns[1] = columns[1].cast(pa.int32())
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *columns], ["id", "text_crc32", "piece", "start", "length", "ids_crc32"])

    return run


def place(lengths: np.ndarray, capacity: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item by the sum-of-squares rule, longest items first.

    An item goes where the sum, over all gap sizes, of the squared number of open bins with that gap
    becomes smallest; a new bin is opened when no open one has room.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    used = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        held = np.flatnonzero(count[size:])
        if len(held):
            after = count[held]
            after[held == 0] = -1  # a full bin has no gap and isn't counted
            gap = size + int(held[np.argmin(after - count[size + held])])
            chosen = open_bins[gap].pop()
            count[gap] -= 1
        else:
            chosen, gap, used = used, capacity, used + 1
        bins[item], offsets[item] = chosen, capacity - gap
        if gap > size:
            open_bins[gap - size].append(chosen)
            count[gap - size] += 1
    return bins, offsets


def _pack(capacity: int) -> Callable:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = place(table.column("length").to_numpy(), capacity)
        table = table.drop_columns("part")
        return table.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins)).append_column("offset", pa.array(offsets))

    return run


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = SEQUENCE
) -> DataFrame:
    """Where each piece of each document lies in sequences of at most ``capacity`` tokens.

    A document is its token ids and an end id; a null text is empty, so it is the end id alone. Only
    a document longer than a sequence is cut, into full pieces after a first one that may be shorter.
    Returns ``id_column, text_crc32, piece, start, length, ids_crc32, sequence_id, offset``. Repeated
    rows are packed as often as they occur; where an id has several texts, ``text_crc32``, taken over a
    text's UTF-8 bytes, tells whose piece it is.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(ByteLevelEncoder.from_file(tokenizer_file))
    picked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = _PIECES.format(picked.schema["id"].dataType.simpleString())
    pieces = stored(picked.mapInArrow(_pieces(encoder, capacity), schema))
    parts = -(-pieces.count() // GROUP) or 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(parts)))
    packed = pieces.groupBy("part").applyInArrow(_pack(capacity), f"{schema}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_column)


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

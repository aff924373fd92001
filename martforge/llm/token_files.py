"""Token ids in Arrow files: equal-length sequences and masks, read in place from a memory map.

The corpus is written in ascending id order. Each file is an Arrow stream with an index of its batches;
every row has two fixed-size lists, the ids of one sequence and a mask that is false where the file's
last sequence is filled up. A second small file beside it tells where each document starts.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.packing import END_ID, SEQUENCE
from martforge.llm.storage import stored
from martforge.llm.tokens import ByteLevelEncoder
from martforge.sources.workspace import shared_folder

#: Sequences in a record batch, and in a file before the next document starts a new one.
BATCH_SEQUENCES = 256
FILE_SEQUENCES = 16_384
_MANIFEST = "part int, number int, path string, sequences long, documents long, tokens long"


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _index_path(path: str) -> str:
    return path.removesuffix(".arrow") + ".documents.arrow"


@dataclass
class _Writer:
    """Writes one file, a record batch at a time."""

    path: str
    length: int
    ids_type: np.dtype
    names: list = field(default_factory=list)
    starts: list[int] = field(default_factory=list)
    tokens: int = 0
    sequences: int = 0

    def __post_init__(self):
        ids = pa.list_(pa.from_numpy_dtype(self.ids_type), self.length)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), self.length))])
        self.filesystem, self.inner = _place(self.path)
        self.sink = self.filesystem.open_output_stream(self.inner)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.block, self.held = np.zeros(BATCH_SEQUENCES * self.length, self.ids_type), 0

    def add(self, name, ids: np.ndarray) -> None:
        self.names.append(name)
        self.starts.append(self.tokens)
        self.tokens += len(ids)
        while len(ids):
            part = ids[: len(self.block) - self.held]
            self.block[self.held : self.held + len(part)] = part
            self.held, ids = self.held + len(part), ids[len(part) :]
            if self.held == len(self.block):
                self.flush()

    def flush(self) -> None:
        rows = -(-self.held // self.length)
        ids = self.block[: rows * self.length].copy()
        ids[self.held :] = 0
        mask = np.arange(len(ids)) < self.held
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.sequences, self.held = self.sequences + rows, 0

    def close(self, kind: pa.DataType) -> None:
        if self.held:
            self.flush()
        self.writer.close()
        self.sink.close()
        index = pa.table({"id": pa.array(self.names, kind), "start": pa.array(self.starts, pa.int64())})
        with self.filesystem.open_output_stream(_index_path(self.inner)) as sink, pa.ipc.new_file(sink, index.schema) as writer:
            writer.write_table(index)


def _write(encoder, folder: str, length: int, file_sequences: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, writer = TaskContext.get().partitionId(), 0, None
        ids_type = np.dtype("<u2" if encoder.value.largest_id < 1 << 16 else "<u4")

        def closed() -> pa.RecordBatch:
            writer.close(kind)
            values = [part, number, writer.path, writer.sequences, len(writer.names), writer.tokens]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, (pa.int32(), pa.int32(), pa.string(), *[pa.int64()] * 3))],
                ["part", "number", "path", "sequences", "documents", "tokens"],
            )

        for batch in batches:
            kind = batch.schema.field(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer and writer.sequences >= file_sequences:
                    yield closed()
                    number, writer = number + 1, None
                # A task that is run again writes new files; only those of the run that counts get listed.
                writer = writer or _Writer(f"{folder}/{part:06}-{number:05}-{uuid.uuid4().hex}.arrow", length, ids_type)
                writer.add(name, np.append(encoder.value.encode(text.as_py() or ""), np.uint32(END_ID)))
        if writer:
            yield closed()

    return run


def write_token_files(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
    length: int = SEQUENCE, file_sequences: int = FILE_SEQUENCES, folder: str | None = None,
) -> DataFrame:
    """Writes the ids of all texts, each followed by the end id, and returns the list of files.

    Documents follow each other by ``id_column``, nulls first and repeated ids by text, and never go on
    in another file. A null text is empty. The list has ``path, sequences, documents, tokens`` and
    ``start``, the ids in all files before; it is empty for an empty table. ``folder`` must be open to
    all executors; by default it is a new one in the shared folder.
    """
    spark = docs.sparkSession
    folder = folder or f"{shared_folder(spark)}/corpus/{uuid.uuid4().hex}"
    filesystem, inner = _place(folder)
    filesystem.create_dir(inner, recursive=True)
    encoder = spark.sparkContext.broadcast(ByteLevelEncoder.from_file(tokenizer_file))
    picked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ordered = picked.repartitionByRange("id").sortWithinPartitions("id", "text")
    files = stored(ordered.mapInArrow(_write(encoder, folder, length, file_sequences), _MANIFEST))
    before = F.sum("tokens").over(Window.orderBy("part", "number")) - F.col("tokens")  # one row per file
    return files.select("path", "sequences", "documents", "tokens", before.alias("start"))


class TokenFile:
    """Random access to one file; from a local path nothing is copied."""

    def __init__(self, path: str):
        filesystem, inner = _place(path)
        local = isinstance(filesystem, fs.LocalFileSystem)
        self._reader = pa.ipc.open_file(pa.memory_map(inner) if local else filesystem.open_input_file(inner))
        with filesystem.open_input_file(_index_path(inner)) as source:
            self.documents = pa.ipc.open_file(source).read_all()

    def batches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and masks of consecutive sequences, one row for each."""
        for i in range(self._reader.num_record_batches):
            yield self._arrays(self._reader.get_batch(i))

    def sequence(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        ids, mask = self._arrays(self._reader.get_batch(at // BATCH_SEQUENCES).slice(at % BATCH_SEQUENCES, 1))
        return ids[0], mask[0]

    @staticmethod
    def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, mask = (batch.column(c).flatten().to_numpy(zero_copy_only=c == "ids") for c in ("ids", "mask"))
        return ids.reshape(len(batch), -1), mask.reshape(len(batch), -1)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            file = TokenFile(path)
            starts = file.documents.column("start").to_numpy()
            ends, sums, at, first = np.append(starts[1:], np.iinfo(np.int64).max), [0] * len(starts), 0, 0
            for ids, mask in file.batches():
                ids = ids[mask].astype("<u4")
                last = int(np.searchsorted(starts, at + len(ids)))
                for k in range(first, last):
                    sums[k] = zlib.crc32(ids[max(starts[k] - at, 0) : ends[k] - at], sums[k])
                at += len(ids)
                first = last - (ends[last - 1] > at)
            ends[-1:] = at
            yield pa.RecordBatch.from_arrays(
                [file.documents.column("id").combine_chunks(), pa.array(starts + before), pa.array(ends - starts), pa.array(sums, pa.int64())],
                ["id", "start", "n_tokens", "ids_crc32"],
            )


def read_documents(files: DataFrame, id_type: str = "long", id_column: str = "doc_id") -> DataFrame:
    """What the files of ``write_token_files`` hold of each document: ``id_column, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken over the ids as
    little-endian unsigned 32-bit numbers, whatever their size in the file.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = files.select("path", "start").repartition(tasks)
    return spread.mapInArrow(_read, f"id {id_type}, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_column)

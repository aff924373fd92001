"""Texts as independent zstandard frames, which can be cut without unpacking the whole text.

Next to its frames a text keeps how many lines and code points end before each of them. A cut after a
given line unpacks the one frame in which it falls; all other frames are copied as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 16
FRAMED = "frames array<binary>, lines array<long>, chars array<long>"
_SCHEMA = [("frames", pa.list_(pa.binary())), ("lines", pa.list_(pa.int64())), ("chars", pa.list_(pa.int64()))]


def code_points(data: bytes) -> int:
    """Code points of UTF-8 bytes: all bytes but those that continue one."""
    return len(data) - int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) == 0x80))


def _chunks(data: bytes, size: int) -> Iterator[bytes]:
    """``data`` in pieces of about ``size`` bytes that end between code points."""
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[start:end]
        start = end


@dataclass
class Framed:
    """One text: its frames, and the line ends and code points before each frame and in all."""

    frames: list[bytes]
    lines: list[int]
    chars: list[int]

    @classmethod
    def pack(cls, data: bytes, size: int = FRAME_BYTES) -> Framed:
        pack = zstandard.ZstdCompressor().compress
        out = cls([], [0], [0])
        for chunk in _chunks(data, size):
            out.frames.append(pack(chunk))
            out.lines.append(out.lines[-1] + chunk.count(b"\n"))
            out.chars.append(out.chars[-1] + code_points(chunk))
        return out

    def after_line(self, line: int) -> tuple[int, bytes, bytes, int]:
        """The cut after ``line`` line ends: its frame, what that frame holds before and after the cut,
        and the code points before the cut. Beyond the last line end it is the end of the text."""
        if line <= 0:
            return 0, b"", b"", 0
        if line > self.lines[-1]:
            return len(self.frames), b"", b"", self.chars[-1]
        at = int(np.searchsorted(self.lines, line)) - 1
        data = unpack(self.frames[at])
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
        end = int(ends[line - self.lines[at] - 1]) + 1
        return at, data[:end], data[end:], self.chars[at] + code_points(data[:end])

    def between(self, a: tuple, b: tuple) -> list[bytes]:
        """Frames of the text from cut ``a`` to the later cut ``b``; only cut frames are packed anew."""
        if a[0] == b[0]:
            part = b[1][len(a[1]) :]
            return [zstandard.compress(part)] if part else []
        first = self.frames[a[0]] if not a[1] else zstandard.compress(a[2]) if a[2] else None
        whole = self.frames[a[0] + 1 : b[0]]
        last = zstandard.compress(b[1]) if b[1] else None
        return [x for x in (first, *whole, last) if x is not None]


def unpack(frame: bytes) -> bytes:
    return zstandard.decompress(frame)


def frame_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", marks: tuple[str, ...] = (), frame_bytes: int = FRAME_BYTES
) -> DataFrame:
    """``id_column, frames, lines, chars, marked`` for every row; ``marked`` tells whether a text has any of ``marks``.

    A null text is empty and has no frames. Repeated rows are repeated in the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Framed.pack(x.as_buffer().to_pybytes() if x.is_valid else b"", frame_bytes) for x in batch.column("text")]
            columns = [pa.array([getattr(t, name) for t in texts], kind) for name, kind in _SCHEMA]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns, batch.column("marked")], ["id", "frames", "lines", "chars", "marked"])

    marked: Column = F.lit(False)
    for mark in marks:
        marked = marked | F.coalesce(F.contains(F.col(text_column), F.lit(mark)), F.lit(False))
    picked = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), marked.alias("marked"))
    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(run, f"id {kind}, {FRAMED}, marked boolean").withColumnRenamed("id", id_column)

"""Fill-in-the-middle training texts: the lines of a text in an order that leaves a gap to fill.

A text is cut after two lines. Its prefix, middle and suffix are put in one of two orders, each part
behind a mark of its own. Texts come and go as compressed frames, so that only the frames with a cut
are unpacked for it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.frames import Framed, frame_texts, unpack
from martforge.llm.storage import stored

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = tuple(x.decode() for x in (PREFIX, SUFFIX, MIDDLE))
_PARTS = re.compile(b"(<[PSM]>)")
_MADE = "n long, form string, prefix_chars long, middle_chars long, output array<binary>"


def _draws(seed: int, name) -> list[int]:
    """Four numbers that depend only on the seed and the document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: Framed, draws: list[int], plain: bool, rate: int, suffix_first: int) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text."""
    # What stands behind the last line end is a line too.
    n = 0
    if text.frames:
        n = text.lines[-1] + (not unpack(text.frames[-1]).endswith(b"\n"))
    if not n or plain or draws[2] % 100 >= rate:
        return n, "plain", None, None, text.frames
    low, high = sorted(x % (n + 1) for x in draws[:2])
    start, end = text.after_line(0), (len(text.frames), b"", b"", text.chars[-1])
    a, b = (end if k == n else text.after_line(k) for k in (low, high))
    prefix, middle, suffix = text.between(start, a), text.between(a, b), text.between(b, end)
    parts = [(PREFIX, prefix), (SUFFIX, suffix)]
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    if form == "spm":
        parts.reverse()
    output = [x for mark, frames in [*parts, (MIDDLE, middle)] for x in (zstandard.compress(mark), *frames)]
    return n, form, a[3], b[3] - a[3], output


def restored(output: bytes, form: str) -> bytes:
    """The original text, from a training text and its form."""
    if form == "plain":
        return output
    _, *parts = _PARTS.split(output)
    held = dict(zip(parts[::2], parts[1::2]))
    return held[PREFIX] + held[MIDDLE] + held[SUFFIX]


def fill_in_middle(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 7, rate: int = 100, suffix_first: int = 50
) -> DataFrame:
    """One training text per row: ``id_column, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the lines. ``output`` holds zstandard frames that give the training text one after the
    other. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) for
    ``suffix_first`` percent of the texts, or ``plain``, where the text stays as it is: when it is null
    or empty, when it holds one of ``MARKS``, and beyond ``rate`` percent. Cuts and forms depend only on
    ``seed`` and the id, so repeated rows and reruns give the same result. The frames of the texts are
    stored in the shared folder.
    """
    framed = stored(frame_texts(docs, id_column, text_column, MARKS).withColumnRenamed(id_column, "id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("id", "frames", "lines", "chars", "marked")))
            made = [rearrange(Framed(*text), _draws(seed, name), marked, rate, suffix_first) for name, *text, marked in rows]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*made) if made else [[]] * 5, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = framed.schema["id"].dataType.simpleString()
    return framed.mapInArrow(run, f"id {kind}, {_MADE}").withColumnRenamed("id", id_column)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made, whole = [], []
        for frames, form in zip(batch.column("output").to_pylist(), batch.column("form").to_pylist()):
            digest, pieces = hashlib.sha256(), []
            for frame in frames:
                pieces.append(unpack(frame))
                digest.update(pieces[-1])
            made.append(digest.hexdigest())
            whole.append(hashlib.sha256(restored(b"".join(pieces), form)).hexdigest())
        kept = batch.drop_columns("output")
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(made, pa.string()), pa.array(whole, pa.string())], [*kept.schema.names, "output_sha256", "restored_sha256"]
        )


def digest_outputs(made: DataFrame) -> DataFrame:
    """The result of ``fill_in_middle`` with digests of the training text and of the text restored from it
    (``output_sha256``, ``restored_sha256``) in place of the text."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in made.schema if f.name != "output")
    return made.mapInArrow(_digests, f"{fields}, output_sha256 string, restored_sha256 string")

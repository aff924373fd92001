"""Readers of delivered files: CSV, JSON (arrays or lines) and workbooks, with load order.

Load order (``_seq``) follows file name order, then position inside the file. It is
derived where the rows are read: each file split is identified by ``_metadata`` (file
path and block start), and rows are numbered inside their split by the scan itself. The
numbered rows are stored before anything else is done with them, because a second scan may
cut the files into other splits. A small table with one row per split then gives every split
its place; no row is shuffled to number it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.sources.workspace import settled

SPLIT_SHIFT = 1 << 33  # rows per split stay far below 2^33
# Stand-in for a quoted empty field while parsing CSV; an unquoted empty field is null.
EMPTY_TEXT = "\u0000empty\u0000"


def _tag(df: DataFrame) -> DataFrame:
    """Keep the split identity of every row of a file scan (call before any other transform)."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
    )


def with_load_order(tagged: DataFrame, name: str = "_seq") -> DataFrame:
    """Add ``name``: unique, increasing with file path, then block, then row within the block.

    ``tagged`` comes from ``_tag`` (possibly a union of several tagged scans). The files are
    read once, here.
    """
    pos = settled(tagged.withColumn("__pos", F.monotonically_increasing_id()))
    splits = pos.groupBy("__file", "__block").agg(F.min("__pos").alias("__first"))
    ranked = splits.select(
        "__file", "__block", "__first",
        F.row_number().over(Window.orderBy("__file", "__block")).alias("__split"),
    )
    out = pos.join(F.broadcast(ranked), ["__file", "__block"])
    seq = F.col("__split").cast("long") * F.lit(SPLIT_SHIFT) + (F.col("__pos") - F.col("__first"))
    return out.withColumn(name, seq).drop("__file", "__block", "__pos", "__first", "__split")


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """UTF-8 CSV with a header and double-quoted fields (quotes doubled, line breaks allowed).

    Padding and Unicode are kept; only an empty field is null, so text such as ``NA`` stays
    text and a quoted empty field (``""``) is an empty string. Files are read whole (quoted
    line breaks), so each file is one task.
    """
    data_schema = T.StructType([f for f in schema.fields if f.name != "_seq"])
    df = (
        spark.read.schema(data_schema)
        .option("header", True)
        .option("emptyValue", EMPTY_TEXT)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(paths)
    )
    restored = [
        F.when(F.col(f.name) == EMPTY_TEXT, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in data_schema.fields
    ]
    return with_load_order(_tag(df.select(*restored, "_metadata"))).select(*[f.name for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """CSV that ``read_csv`` reads back unchanged (no trimming, quotes doubled, null empty)."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def _uri(path: str) -> str:
    if path.startswith("file:/") and not path.startswith("file:///"):
        return "file:///" + path[len("file:"):].lstrip("/")
    if path.startswith("s3a://"):
        return "s3://" + path[len("s3a://"):]
    return path


def _sniff_batches(batches):
    """mapInPandas body: whether each file's first non-blank byte opens a JSON array."""
    import pandas as pd
    from pyarrow import fs as pafs

    for pdf in batches:
        flags = []
        for path in pdf["path"]:
            filesystem, inner = pafs.FileSystem.from_uri(_uri(path))
            with filesystem.open_input_stream(inner) as stream:
                head = b""
                while True:
                    chunk = stream.read(4096)
                    if not chunk:
                        break
                    head = chunk.lstrip(b" \t\r\n\xef\xbb\xbf")
                    if head:
                        break
            flags.append(head[:1] == b"[")
        yield pd.DataFrame({"path": pdf["path"], "is_array": flags})


def json_layouts(spark: SparkSession, paths: str | Sequence[str]) -> tuple[list[str], list[str]]:
    """Split JSON files into whole-file arrays and JSON Lines by their first non-blank byte.

    Only the file list goes to the driver (as it does for any file scan); each file's
    first bytes are read on the executors.
    """
    listing = spark.read.format("binaryFile").load(paths).select("path")
    flags = listing.mapInPandas(_sniff_batches, "path string, is_array boolean").collect()
    arrays = sorted(r.path for r in flags if r.is_array)
    lines = sorted(r.path for r in flags if not r.is_array)
    return arrays, lines


def read_json(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """JSON files that hold either one array of records or one record per line.

    The layout is detected per file: arrays are read whole (``multiLine``), so a task must have
    room for the rows of one such file; lines are split like any text file. A missing key or JSON
    null is null.
    """
    data_schema = T.StructType([f for f in schema.fields if f.name != "_seq"])
    arrays, lines = json_layouts(spark, paths)
    parts = []
    if arrays:
        parts.append(_tag(spark.read.schema(data_schema).option("multiLine", True).option("mode", "FAILFAST").json(arrays)))
    if lines:
        parts.append(_tag(spark.read.schema(data_schema).option("mode", "FAILFAST").json(lines)))
    if not parts:
        return spark.createDataFrame([], schema)
    tagged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return with_load_order(tagged).select(*[f.name for f in schema.fields])

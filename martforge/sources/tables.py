"""Readers of the five source tables as delivered (Parquet), with declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.schemas import ITEMS, SOURCES


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.range(0).select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_optional(spark: SparkSession, paths: list[str], schema: T.StructType, reader) -> DataFrame:
    """Read the first path that exists with ``reader(path)``; an absent source is an empty table."""
    for path in paths:
        try:
            return conform_to(reader(path), schema)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                continue
            raise
    return empty_frame(spark, schema)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table, ``<source_dir>/<name>.parquet``, with its declared schema."""
    schema = SOURCES[name]
    return read_optional(
        spark, [f"{source_dir.rstrip('/')}/{name}.parquet"], schema, spark.read.parquet
    )


def source_tables(spark: SparkSession, source_dir: str, skip: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """All five sources; names in ``skip`` are treated as absent."""
    out = {}
    for name, schema in SOURCES.items():
        out[name] = empty_frame(spark, schema) if name in skip else read_source(spark, source_dir, name)
    return out


def to_raw_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Render a typed source as the raw layer: every data column as text, ``_seq`` kept.

    Arrays become JSON text, timestamps ``yyyy-MM-dd HH:mm:ss``, dates ``yyyy-MM-dd``,
    booleans ``true``/``false``. Only a missing value is null.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name == "_seq":
            cols.append(c.cast("bigint").alias("_seq"))
        elif isinstance(f.dataType, T.ArrayType):
            cols.append(F.to_json(c).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(cols)


def from_raw_text(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Read a raw-layer table back into the declared source types."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.from_json(c, ITEMS).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.to_date(c, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(cols)

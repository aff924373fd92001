"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martforge.sources.workspace import shared_folder


def new_folder(spark: SparkSession) -> str:
    """A folder name under ``spark.checkpoint.dir`` that nothing uses yet."""
    return f"{shared_folder(spark)}/corpus/{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of computing ``df`` again, also after an executor is lost,
    and Spark knows the true size when it plans their joins. Row numbers belong in ``df``: a scan of
    the files may be split anew each time, and would number the rows differently.
    """
    folder = folder or new_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

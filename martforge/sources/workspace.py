"""Where a run keeps its layers: a folder under the cluster's shared checkpoint folder.

The folder comes from the session (``spark.checkpoint.dir``), never from a machine-local
temporary folder, so every executor and a restarted driver see the same tables.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.store import TableStore

LAYERS = ("raw", "cleaned", "quarantine", "conformed", "warehouse", "audit")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder of this application.

    In order: ``spark.checkpoint.dir``; the folder given to ``setCheckpointDir`` (Spark adds a
    per-application sub-folder, which is left out); a folder under the session's table
    warehouse (``spark.sql.warehouse.dir``).
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            folder = current.rstrip("/").rsplit("/", 1)[0]
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if warehouse:
            folder = warehouse.rstrip("/") + "/martforge-work"
    if not folder:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder in the shared folder and read back, so that what depends on
    how its input was split, such as row numbers, stays as it is."""
    folder = f"{shared_folder(df.sparkSession)}/martforge/settled/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: Most keys that are sent to every executor.
SENT_KEYS = 3_000_000


def settled_keys(keys: DataFrame) -> DataFrame:
    """The distinct rows of ``keys``, stored once and ready to be looked up from a large table.

    Their number is known then. Unless there are very many, they are sent to the rows of the large
    table, which stay where they are; a plan that only estimates it would move both.
    """
    held = settled(keys.distinct())
    return F.broadcast(held) if held.count() <= SENT_KEYS else held


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder as well."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def workspace(spark: SparkSession, source_dir: str, name: str = "daily") -> str:
    """A stable folder for the layers built from ``source_dir``."""
    base = os.path.basename(source_dir.rstrip("/")) or "source"
    tag = re.sub(r"[^A-Za-z0-9._-]", "_", base)
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{shared_folder(spark)}/martforge/{name}/{tag}-{digest}"


def layer_store(spark: SparkSession, root: str, layer: str) -> TableStore:
    return TableStore(spark, f"{root}/{layer}")

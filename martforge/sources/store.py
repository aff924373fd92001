"""Layered table store with atomic, all-or-nothing commits.

Each layer (raw, cleaned, quarantine, conformed, warehouse, ...) is a folder::

    <root>/<layer>/<table>/_snapshots/<run_id>/part-*.parquet   data of one write
    <root>/<layer>/_commits/<n>.json                           {"tables": {table: folders}, "schemas": ...}

A table is one folder, or a list of them where a later load added rows or replaced months. A write puts every table of the call into fresh snapshot folders and then publishes
them together by creating the next commit file, which is created only if absent.
Readers resolve a table through the newest commit, so they see either the previous
version or the new one, never a half-written folder, and a run stopped part-way
leaves nothing a reader can see. Snapshots sit under ``_snapshots`` so a plain
``spark.read.parquet`` of the table folder does not pick up old versions.
Old snapshots are left in place for readers still holding them; expiring them is a
housekeeping task outside this job.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
SNAPSHOTS = "_snapshots"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def stored(spark: SparkSession, folders: str | list[str]) -> bool:
    """Whether all ``folders`` still exist."""
    found = (_fs(spark, folder) for folder in ([folders] if isinstance(folders, str) else folders))
    return all(fs.exists(path) for fs, path in found)


def _base(folder: str) -> str:
    """The folder above a partition folder (``.../key=value``); empty for any other folder."""
    above, _, last = folder.rpartition("/")
    return above if "=" in last else ""


def read_folders(spark: SparkSession, folders: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """The rows of all ``folders`` as one table; partition folders keep their partition column."""
    groups: dict[str, list[str]] = {}
    for folder in [folders] if isinstance(folders, str) else folders:
        groups.setdefault(_base(folder), []).append(folder)
    reader = lambda: spark.read if schema is None else spark.read.schema(schema)
    frames = [(reader().option("basePath", base) if base else reader()).parquet(*held) for base, held in groups.items()]
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, frames)


def partition_folders(spark: SparkSession, folders: str | list[str]) -> list[str]:
    """The partition folders that make up a partitioned table."""
    out = []
    for folder in [folders] if isinstance(folders, str) else folders:
        if _base(folder):
            out.append(folder)
        else:
            fs, path = _fs(spark, folder)
            names = [status.getPath().getName() for status in fs.listStatus(path)]
            out += [f"{folder}/{name}" for name in sorted(names) if "=" in name]
    return out


def _new_run_id() -> str:
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Reads and atomically replaces the tables of one layer folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Rows written per table by the last stage()/write(), counted during the write.
        self.written_rows: dict[str, int] = {}
        # Their schemas, so that a table without rows can be read too.
        self.schemas: dict[str, dict] = {}

    # commits -------------------------------------------------------------------------
    def _commit_numbers(self) -> list[int]:
        fs, path = _fs(self.spark, f"{self.root}/{COMMITS}")
        if not fs.exists(path):
            return []
        numbers = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                numbers.append(int(name[:-5]))
        return sorted(numbers)

    def _read_commit(self, number: int) -> dict:
        jvm = self.spark.sparkContext._jvm
        fs, path = _fs(self.spark, f"{self.root}/{COMMITS}/{number:020d}.json")
        stream = fs.open(path)
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def _newest(self) -> dict:
        numbers = self._commit_numbers()
        return self._read_commit(numbers[-1]) if numbers else {"tables": {}}

    def current(self) -> dict[str, str | list[str]]:
        """Table name -> snapshot folder or folders of the newest commit."""
        return self._newest()["tables"]

    def current_schemas(self) -> dict[str, dict]:
        return self._newest().get("schemas", {})

    @staticmethod
    def schema_of(stored: dict | None) -> T.StructType | None:
        return stored and T.StructType.fromJson(stored)

    def _publish(self, tables: dict[str, str | list[str]], schemas: dict[str, dict]) -> None:
        numbers = self._commit_numbers()
        newest = self._read_commit(numbers[-1]) if numbers else {"tables": {}}
        number = (numbers[-1] + 1) if numbers else 1
        body = json.dumps(
            {
                "tables": newest["tables"] | tables,
                "schemas": newest.get("schemas", {}) | {name: schemas[name] for name in tables if name in schemas},
                "committed_at": _new_run_id(),
            },
            sort_keys=True,
        )
        fs, path = _fs(self.spark, f"{self.root}/{COMMITS}/{number:020d}.json")
        # create(overwrite=False) fails if another writer took this number first.
        out = fs.create(path, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()

    # writes --------------------------------------------------------------------------
    def stage(
        self,
        tables: dict[str, DataFrame],
        partition_by: dict[str, list[str]] | None = None,
    ) -> dict[str, str]:
        """Write every table to a new, unpublished snapshot folder; return the folders.

        The tables of one call are independent, so they are written as concurrent Spark
        jobs: small tables then share the cluster instead of leaving it idle in turn.
        """
        partition_by = partition_by or {}
        run_id = _new_run_id()

        def write_one(name: str) -> tuple[str, str, int]:
            path = f"{self.root}/{name}/{SNAPSHOTS}/{run_id}"
            counter = Observation(f"rows_{name}_{run_id}")
            writer = tables[name].observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format("parquet").option("compression", "zstd")
            if partition_by.get(name):
                writer = writer.partitionBy(*partition_by[name])
            writer.save(path)
            return name, path, int(counter.get["rows"])

        with ThreadPoolExecutor(max_workers=max(1, min(len(tables), 8))) as pool:
            results = list(pool.map(write_one, list(tables)))
        written = {}
        for name, path, rows in results:
            written[name] = path
            self.written_rows[name] = rows
            self.schemas[name] = tables[name].schema.jsonValue()
        return written

    def commit(self, snapshots: dict[str, str | list[str]], schemas: dict[str, dict] | None = None) -> None:
        """Publish staged snapshots together: readers switch to all of them at once."""
        self._publish(snapshots, schemas or self.schemas)

    def write(
        self,
        tables: dict[str, DataFrame],
        partition_by: dict[str, list[str]] | None = None,
    ) -> dict[str, str]:
        """Write every table to a new snapshot, then publish them all in one commit."""
        written = self.stage(tables, partition_by)
        self.commit(written)
        return written

    # reads ---------------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        newest = self._newest()
        if name not in newest["tables"]:
            raise KeyError(f"table {name!r} has not been committed under {self.root}")
        return read_folders(self.spark, newest["tables"][name], self.schema_of(newest.get("schemas", {}).get(name)))

    def read_all(self, prefix: str = "") -> dict[str, DataFrame]:
        """All tables of one commit whose names start with ``prefix``, by the rest of the name."""
        newest = self._newest()
        schemas = newest.get("schemas", {})
        return {
            name.removeprefix(prefix): read_folders(self.spark, folders, self.schema_of(schemas.get(name)))
            for name, folders in newest["tables"].items() if name.startswith(prefix)
        }

    def read_staged(self, name: str, folders: str | list[str]) -> DataFrame:
        """A table that this store has written, published or not."""
        return read_folders(self.spark, folders, self.schema_of(self.schemas[name]))

    def exists(self, name: str) -> bool:
        return name in self.current()

    # views and exports -----------------------------------------------------------------
    def register_views(self, prefix: str = "") -> list[str]:
        """Register every committed table as a temporary view (``prefix + name``) so the layer
        can be queried with ``spark.sql``; a month-partitioned table reads as one view."""
        names = []
        for name in sorted(self.current()):
            self.read(name).createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names

    def export_csv(self, name: str, path: str) -> None:
        """Copy a committed table to ``path`` as CSV with a header (text kept as is)."""
        from martforge.sources.files import write_csv

        write_csv(self.read(name), path)

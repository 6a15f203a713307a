"""A layered warehouse of Parquet tables with atomic whole-table replacement.

Layout under the warehouse root::

    <root>/<layer>/<table>/version-<stamp>/           one folder per write
    <root>/<layer>/<table>/version-<stamp>.schema.json column order of that write
    <root>/<layer>/<table>/version-<stamp>.committed   written last

A write goes to a fresh version folder. Once Spark's write has returned, a marker file beside
the folder commits it: readers take the newest version that has one. A write that fails half-way never gets the marker (its
partial folder is removed in the same run), so the previous version stays the readable
one. A job stopped mid-write leaves only an unmarked folder, and a rerun simply writes a
new version. Spark's own ``mode("overwrite")`` deletes the old files before writing, which
is why it is not used here.

Each committed table can also be queried by name as ``<layer>.<table>``: a view in the session
catalog, over a table of its own for every version. A replacement points the view at the new
version in one step, so a reader finds the old version or the new one at any moment, and a stop
in between leaves the old one. A scratch warehouse can leave the catalog alone.

Replaced versions stay until :meth:`Warehouse.drop_replaced` removes those older than a given
age, so that queries which began before a replacement can finish. A process only ever removes
versions that it wrote itself; :meth:`Warehouse.left_behind` lists what stopped runs left.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

VERSION_PREFIX = "version-"
COMMIT_SUFFIX = ".committed"

_WRITTEN: set[str] = set()
"""Version folders that this process wrote and hasn't removed."""


@dataclass(frozen=True)
class WrittenTable:
    """Outcome of one committed write."""

    layer: str
    name: str
    path: str
    row_count: int


class Warehouse:
    """Layer tables stored as versioned Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, in_catalog: bool = True):
        self.spark = spark
        self.in_catalog = in_catalog
        self.root = root.rstrip("/")

    # ------------------------------------------------------------------ file system
    def _path(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def _exists(self, path: str) -> bool:
        fs, jpath = self._path(path)
        return bool(fs.exists(jpath))

    def _mkdirs(self, path: str) -> None:
        fs, jpath = self._path(path)
        fs.mkdirs(jpath)

    def _write_text(self, path: str, text: str) -> None:
        fs, jpath = self._path(path)
        stream = fs.create(jpath, True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def _read_text(self, path: str) -> str:
        fs, jpath = self._path(path)
        stream = fs.open(jpath)
        reader = self.spark._jvm.java.io.BufferedReader(
            self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        try:
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            reader.close()

    def _delete_own(self, path: str) -> None:
        """Remove a version folder that this process created in the current run."""
        fs, jpath = self._path(path)
        if fs.exists(jpath):
            fs.delete(jpath, True)

    # ------------------------------------------------------------------ layout
    def layer_dir(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def create_layer(self, layer: str) -> None:
        """Create the layer folder and catalog database if absent."""
        self._mkdirs(self.layer_dir(layer))
        if not self.in_catalog:
            return
        location = self.layer_dir(layer).replace("'", "\\'")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{location}'")

    def _version_names(self, layer: str, name: str) -> list[str]:
        """Version folder names of a table, committed or not, newest first."""
        table = self.table_dir(layer, name)
        if not self._exists(table):
            return []
        fs, jpath = self._path(table)
        return sorted(
            (
                status.getPath().getName()
                for status in fs.listStatus(jpath)
                if status.isDirectory()
                and status.getPath().getName().startswith(VERSION_PREFIX)
            ),
            reverse=True,
        )

    def _committed(self, layer: str, name: str, version: str) -> bool:
        return self._exists(f"{self.table_dir(layer, name)}/{version}{COMMIT_SUFFIX}")

    def versions(self, layer: str, name: str) -> list[str]:
        """Committed version folders of a table, newest first."""
        return [v for v in self._version_names(layer, name) if self._committed(layer, name, v)]

    def current_path(self, layer: str, name: str) -> str | None:
        """The newest committed version folder, or None when the table has none."""
        for version in self._version_names(layer, name):
            if self._committed(layer, name, version):
                return f"{self.table_dir(layer, name)}/{version}"
        return None

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    # ------------------------------------------------------------------ read / write
    def read(self, layer: str, name: str) -> DataFrame:
        """The newest committed version of a table, columns in their written order."""
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {layer}.{name}")
        schema_file = f"{path}.schema.json"
        if self._exists(schema_file):
            schema = StructType.fromJson(json.loads(self._read_text(schema_file)))
            return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
        return self.spark.read.parquet(path)

    def replace(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> WrittenTable:
        """Write ``df`` as the new version of ``layer.name`` and commit it atomically.

        The row count is taken with ``DataFrame.observe`` during the write itself, so no
        second pass over the data is needed to log it.
        """
        self.create_layer(layer)
        table = self.table_dir(layer, name)
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{table}/{VERSION_PREFIX}{stamp}"
        layout = json.loads(df.schema.json())
        layout["partitionBy"] = list(partition_by)
        self._write_text(f"{path}.schema.json", json.dumps(layout))
        observation = Observation(f"rows_{layer}_{name}")
        writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode(
            "errorifexists"
        ).option("compression", "zstd")  # ids are long hex texts, which Spark's default leaves at full length
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.parquet(path)
        except BaseException:
            self._delete_own(path)
            raise
        rows = int(observation.get["rows"])
        self._write_text(f"{path}{COMMIT_SUFFIX}", str(rows))
        _WRITTEN.add(path)
        self.register(layer, name, path)
        log.info("wrote %s.%s: %d rows to %s", layer, name, rows, path)
        return WrittenTable(layer, name, path, rows)

    @contextmanager
    def temporary(self) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
        """A function that writes a DataFrame under a name and reads it back, for rows that several
        queries need. What it wrote is removed when the context ends."""
        folder = f"{self.root}-temporary-{uuid.uuid4().hex}"

        def keep(name: str, df: DataFrame) -> DataFrame:
            df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
            return self.spark.read.schema(df.schema).parquet(f"{folder}/{name}")

        try:
            yield keep
        finally:
            self._delete_own(folder)

    def drop_older(self, layer: str, name: str, keep: int = 1) -> int:
        """Remove the versions of a table that this process wrote, except the newest ``keep``
        versions of all. Versions of other processes stay, since readers may still use them."""
        old = [f"{self.table_dir(layer, name)}/{v}" for v in self.versions(layer, name)[max(1, keep) :]]
        return self._remove(layer, name, old)

    def drop_replaced(self, layer: str, name: str, keep_seconds: float) -> int:
        """Remove the versions of a table that this process wrote and that were replaced at least
        ``keep_seconds`` ago. Queries that began before a replacement have that long to finish."""
        table, versions = self.table_dir(layer, name), self.versions(layer, name)
        now, old = time.time(), []
        for newer, version in zip(versions, versions[1:], strict=False):
            fs, marker = self._path(f"{table}/{newer}{COMMIT_SUFFIX}")
            if now - fs.getFileStatus(marker).getModificationTime() / 1000 >= keep_seconds:
                old.append(f"{table}/{version}")
        return self._remove(layer, name, old)

    def _remove(self, layer: str, name: str, paths: Sequence[str]) -> int:
        own = [path for path in paths if path in _WRITTEN]
        for path in own:
            if self.in_catalog:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._version_table(layer, name, path)}")
            for part in (f"{path}{COMMIT_SUFFIX}", path, f"{path}.schema.json"):
                self._delete_own(part)
            _WRITTEN.discard(path)
        return len(own)

    def stored_versions(self, layer: str, name: str) -> int:
        """How many versions of a table are in storage, whole or partial, with the current one."""
        return len(self._version_names(layer, name))

    def left_behind(self, layer: str, name: str) -> list[str]:
        """Folders of writes that never committed and are older than the current version. A write
        of another process that is still going on can be among them."""
        names, current = self._version_names(layer, name), self.current_path(layer, name)
        open_ = [f"{self.table_dir(layer, name)}/{v}" for v in names if not self._committed(layer, name, v)]
        return [path for path in open_ if current is not None and path < current]

    # ------------------------------------------------------------------ catalog
    @staticmethod
    def _version_table(layer: str, name: str, path: str) -> str:
        stamp = path.rstrip("/").rsplit(VERSION_PREFIX, 1)[-1].replace("-", "_")
        return f"`{layer}_versions`.`{name}_{stamp}`"

    def _described(self, table: str) -> dict[str, str]:
        """A catalog entry's description by field; empty without the entry."""
        if not self.spark.catalog.tableExists(table.replace("`", "")):
            return {}
        return {row[0]: row[1] for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}

    def _register_version(self, layer: str, name: str, path: str) -> str:
        """The catalog table of one version, created if need be. Versions never change."""
        table = self._version_table(layer, name, path)
        if self.spark.catalog.tableExists(table.replace("`", "")):
            return table
        location, schema_file = path.replace("'", "\\'"), f"{path}.schema.json"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}_versions` LOCATION '{self.layer_dir(layer)}'")
        if not self._exists(schema_file):
            self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
            return table
        layout = json.loads(self._read_text(schema_file))
        schema, partitions = StructType.fromJson(layout), layout.get("partitionBy", [])
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        clause = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet{clause} LOCATION '{location}'")
        if partitions:
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        return table

    def register(self, layer: str, name: str, path: str | None = None) -> None:
        """Let ``layer.name`` read a committed version (by default the current one). Readers never
        find the name missing, and a failure on the way leaves it as it was."""
        path = path or self.current_path(layer, name)
        if path is None or not self.in_catalog:
            return
        self.create_layer(layer)
        version, view = self._register_version(layer, name, path), f"`{layer}`.`{name}`"
        names = StructType.fromJson(json.loads(self._read_text(f"{path}.schema.json"))).names if self._exists(f"{path}.schema.json") else ["*"]
        query = f"SELECT {', '.join(n if n == '*' else f'`{n}`' for n in names)} FROM {version}"
        known = self._described(view)
        if known.get("Type") == "VIEW":
            if known["View Text"] != query:
                self.spark.sql(f"ALTER VIEW {view} AS {query}")
            return
        if known:  # a plain table of that name, which a view can't replace in place
            self.spark.sql(f"DROP TABLE {view}")
        self.spark.sql(f"CREATE VIEW {view} AS {query}")

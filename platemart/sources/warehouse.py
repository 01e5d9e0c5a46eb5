"""Parquet tables with atomic, manifest-based commits.

Plain Parquet cannot be updated in place or overwritten while it is being read. Jobs therefore write to new folders
and then commit by publishing one small manifest that lists the folders of every table::

    <root>/data/<table>-<random>/part-*.parquet
    <root>/manifests/0000000007.json

Readers use the latest manifest. A job that stops before committing has no visible effect, however many
tables it has written, and appends never rewrite existing rows. A warehouse supports a single writer at a
time. A commit based on a stale version is rejected, but this check is best-effort and not a lock: where a
rename overwrites its target, as on local disks and object stores, two simultaneous commits can both succeed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, when
from pyspark.sql.types import DataType, StructType

from platemart.model import Table
from platemart.operators.columns import conform_to_schema
from platemart.sources.files import Folder, escape_glob

_DATA, _MANIFESTS = "data/", "manifests/"


class Snapshot:
    """A view of the warehouse tables at one manifest version.

    ``added_columns`` holds the names and types of columns added through schema evolution. ``progress`` holds
    checkpoint metadata that jobs commit together with their data, such as a stream's last batch.
    """

    def __init__(self, spark: SparkSession, root: Folder):
        self.spark = spark
        self.root = root
        latest_name = root.last_name(f"{_MANIFESTS}*.json")
        manifest = (
            json.loads(root.read(_MANIFESTS + latest_name)) if latest_name else {}
        )
        self.version: int = manifest.get("version", 0)
        self.folders: dict[str, list[str]] = manifest.get("folders", {})
        self.added_columns: dict[str, dict[str, str]] = manifest.get(
            "added_columns", {}
        )
        self.progress: dict[str, Any] = manifest.get("progress", {})

    def schema(self, table: Table) -> StructType:
        """Return the table's declared schema, followed by any columns added in this warehouse."""
        added_types = {
            name: DataType.fromDDL(ddl)
            for name, ddl in self.added_columns.get(table.name, {}).items()
        }
        return Table(table.name, {**table.types, **added_types}).schema

    def read(self, table: Table) -> DataFrame:
        """Read the table, filling missing columns with null. The result is empty if the table has no files."""
        return self._read_folders(self.folders.get(table.name, []), self.schema(table))

    def read_undeclared(self, table_name: str) -> DataFrame:
        """Read an undeclared table, inferring the schema from its files."""
        return self.spark.read.parquet(*map(escape_glob, self.locations(table_name)))

    def locations(self, table_name: str) -> list[str]:
        """Return the paths of the table's Parquet data."""
        return [self._locate(folder) for folder in self.folders.get(table_name, [])]

    def has_written(self, table: Table) -> bool:
        """Return whether this warehouse wrote or truncated the table; false if it is missing or only attached."""
        folders = self.folders.get(table.name)
        return folders is not None and (
            not folders or any(folder.startswith(_DATA) for folder in folders)
        )

    def _read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return conform_to_schema(self.spark.range(0).drop("id").limit(0), schema)
        return self.spark.read.schema(schema).parquet(
            *(escape_glob(self._locate(folder)) for folder in folders)
        )

    def _locate(self, folder: str) -> str:
        """Resolve a folder's path. Managed folders are relative to the root so that the warehouse can be moved."""
        return self.root.child(folder) if folder.startswith(_DATA) else folder


class Change(Snapshot):
    """A transaction whose writes are visible only to this object until they are committed.

    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: Folder):
        super().__init__(spark, root)
        self._published = self._content()

    def append(
        self, table: Table, rows: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to the table and return them as stored, with the ``keep`` columns after the declared ones."""
        rows = conform_to_schema(rows, self.schema(table), keep)
        folder = _new_folder(table.name)
        rows.write.parquet(self._locate(folder))
        return self._add_folders(table, [folder], rows.schema)

    def replace(
        self, table: Table, rows: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace the table, like :meth:`append`. The rows may be computed from the table itself."""
        self.truncate(table)
        return self.append(table, rows, keep)

    def route(
        self, rows: DataFrame, conditions: Mapping[Table, Column]
    ) -> dict[Table, DataFrame]:
        """In one pass, append each row to the first table whose condition it meets. Return the new rows by table."""
        destination = coalesce(
            *(when(condition, table.name) for table, condition in conditions.items())
        )
        folder = _new_folder("routed")
        routed_df = rows.withColumn("table", destination).filter(isnotnull("table"))
        routed_df.write.partitionBy("table").parquet(self._locate(folder))
        partition_paths = {
            table: f"{folder}/table={table.name}" for table in conditions
        }
        return {
            table: self._add_folders(
                table, [path] if self.root.count(path) else [], self.schema(table)
            )
            for table, path in partition_paths.items()
        }

    def attach(
        self, table: Table, locations: Sequence[str], schema: StructType
    ) -> None:
        """Register external Parquet data with the given schema as the table. The data is read in place, never modified."""
        self.folders[table.name] = [
            Folder(self.spark, location).uri for location in locations
        ]
        for field in schema:
            self.add_column(table, field.name, field.dataType)

    def add_column(self, table: Table, name: str, data_type: DataType) -> None:
        """Add a column if it does not exist. It is null for existing rows, and no files are rewritten."""
        existing_types = {
            field.name.lower(): field.dataType for field in self.schema(table)
        }
        if name.lower() not in existing_types:
            self.added_columns.setdefault(table.name, {})[
                name
            ] = data_type.simpleString()
        elif existing_types[name.lower()] != data_type:
            raise ValueError(f"{table.name} has a column {name} of another type.")

    def truncate(self, table: Table) -> None:
        """Truncate the table. Its files are retained for active readers."""
        self.folders[table.name] = []

    def has_news(self) -> bool:
        """Return whether there are uncommitted changes."""
        return self._content() != self._published

    def publish(self) -> None:
        """Commit pending changes, if any, by publishing a new manifest."""
        if self.has_news():
            manifest = json.dumps(
                {"version": self.version + 1, **self._content()}, indent=1
            )
            self.root.publish(
                f"{_MANIFESTS}{self.version + 1:010d}.json", manifest.encode()
            )
            self.version, self._published = self.version + 1, self._content()

    def _content(self) -> dict[str, Any]:
        return deepcopy(
            {
                "folders": self.folders,
                "added_columns": self.added_columns,
                "progress": self.progress,
            }
        )

    def _add_folders(
        self, table: Table, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        self.folders.setdefault(table.name, []).extend(folders)
        return self._read_folders(folders, schema)


class Warehouse:
    """A collection of tables stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def snapshot(self) -> Snapshot:
        """Return the current snapshot of all tables, isolated from later commits."""
        return Snapshot(self.spark, self.root)

    def read(self, table: Table) -> DataFrame:
        """Read a table from the current snapshot."""
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Open a transaction that commits when the block exits without an error."""
        change = Change(self.spark, self.root)
        yield change
        change.publish()

    def unused_paths(self) -> list[str]:
        """List old manifests and data orphaned by overwrites or aborted jobs. Safe to delete while no job is running."""
        referenced_folders = [
            folder for folders in self.snapshot().folders.values() for folder in folders
        ]
        referenced_names = {
            folder.removeprefix(_DATA).split("/")[0] for folder in referenced_folders
        }
        orphaned_data = [
            _DATA + name
            for name in self.root.names(f"{_DATA}*")
            if name not in referenced_names
        ]
        old_manifests = [
            _MANIFESTS + name for name in self.root.names(f"{_MANIFESTS}*.json")[:-1]
        ]
        return [self.root.child(path) for path in orphaned_data + old_manifests]


def _new_folder(prefix: str) -> str:
    return f"{_DATA}{prefix}-{uuid.uuid4().hex}"

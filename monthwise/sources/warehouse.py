"""Parquet tables with atomic multi-table commits.

Parquet has no cross-table transactions, and overwriting a folder exposes partial writes. Each run therefore writes
to new folders and then commits by creating one small manifest that lists the folders of each table:

    <root>/data/<table>/<unique name>/   immutable Parquet files
    <root>/releases/0000000007.json      the manifests; the highest number is current

A run that fails before committing leaves only orphaned folders, which `compaction` detects.
Only one job may write to a warehouse at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.schemas import to_ddl, require_schema
from monthwise.sources.files import Folder
from monthwise.sources.scratch import PARQUET_OPTIONS, scratch_folder


class UncommittedWrite(NamedTuple):
    """Data that is staged in the warehouse but not yet part of any table."""

    path: str
    rows: DataFrame


class Warehouse:
    """A folder of tables that are published atomically.

    If `root` is omitted, a temporary warehouse is created in scratch storage for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = Folder(
            spark, scratch_folder(spark, "warehouse") if root is None else root
        )
        self._releases = Folder(spark, self.root.child("releases"))
        self._last_seen = 0

    def current(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published."""
        return Release(self, self._latest_manifest())

    def history(self) -> list[Release]:
        """Return all releases, oldest first."""
        versions = range(1, self.current().number + 1)
        return [
            Release(self, json.loads(self._releases.read_text(_manifest_name(version))))
            for version in versions
        ]

    def draft(self) -> Draft:
        """Start the next release from the current one."""
        manifest = self._latest_manifest()
        return Draft(self, {**manifest, "number": manifest["number"] + 1})

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest release. For consistent reads across tables, call `current()` once instead."""
        return self.current().read(table)

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite one table, commit, and read it back."""
        draft = self.draft()
        draft.replace(table, df)
        return draft.commit().read(table)

    def write(
        self, table: str, df: DataFrame, partition_by: Iterable[str] = ()
    ) -> UncommittedWrite:
        """Stage `df` for `table` without making it visible to readers. It can be added to a draft later."""
        path = self.root.claim(f"data/{table}")
        df.write.options(**PARQUET_OPTIONS).parquet(
            self.root.child(path), partitionBy=list(partition_by)
        )
        return UncommittedWrite(
            path, self.spark.read.schema(df.schema).parquet(self.root.child(path))
        )

    def add_release(self, manifest: dict) -> Release:
        """Commit a manifest as the current release. Raises `FileExistsError` if another run has used its number."""
        text = json.dumps(manifest, indent=1)
        self._releases.create_text(_manifest_name(manifest["number"]), text)
        return Release(self, json.loads(text))

    def _latest_manifest(self) -> dict:
        """Load the latest manifest. The folder is listed once; later calls only probe for newer versions."""
        version = self._last_seen or int(
            (self._releases.last_name("*.json") or "0").removesuffix(".json")
        )
        while self._releases.has(_manifest_name(version + 1)):
            version += 1
        if not version:
            return {"number": 0, "notes": {}, "tables": {}}
        self._last_seen = version
        return json.loads(self._releases.read_text(_manifest_name(version)))


class Release:
    """A snapshot of a warehouse's tables as of one commit. Later commits do not change what it returns.

    A table consists of named partitions (`parts`), such as one per load, snapshot date or bucket of companies.
    `notes` holds metadata for the next run, such as the last batch of a stream.
    """

    def __init__(self, warehouse: Warehouse, manifest: dict) -> None:
        self.spark = warehouse.spark
        self.number: int = manifest["number"]
        self.notes: dict = manifest["notes"]
        self._warehouse = warehouse
        self._tables: dict[str, dict] = manifest["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def folders(self, table: str) -> dict[str, str]:
        """Return the URI of each partition of a table, for tools that read Parquet directly."""
        if table not in self:
            raise KeyError(
                f"{table} has not been published to {self._warehouse.root.uri}"
            )
        return {
            part: self._warehouse.root.child(path)
            for part, path in self._tables[table]["parts"].items()
        }

    def is_appended(self, table: str) -> bool:
        """Return whether the table is append-only, with partitions named by release: `7`, or `3..7` once compacted."""
        return self._tables[table].get("appended", False)

    def read(self, table: str, parts: Iterable[object] | None = None) -> DataFrame:
        """Read a table, or only the given partitions and any that they were compacted with."""
        folders = self.folders(table)
        metadata = self._tables[table]
        names = None if parts is None else set(map(str, parts))
        selected = [
            part
            for part in sorted(folders)
            if names is None or not names.isdisjoint(_expand_partition_names(part))
        ]
        df = self.spark.read.schema(to_ddl(metadata["layout"])).parquet(
            *map(folders.get, selected)
        )
        constants = metadata.get("constants", {}).items()
        return df.withColumns(
            {
                name: F.lit(value).cast(metadata["layout"][name])
                for name, value in constants
            }
        )

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for table in self._tables:
            self.read(table).createOrReplaceTempView(table)


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until `commit`."""

    def replace(self, table: str, *parts: DataFrame | UncommittedWrite) -> DataFrame:
        """Overwrite the whole table with `parts`, usually just one, and read the rows back."""
        self._tables.pop(table, None)
        return reduce(
            DataFrame.union,
            (self.put(table, f"base-{i}", data) for i, data in enumerate(parts)),
        )

    def append(self, table: str, data: DataFrame | UncommittedWrite) -> DataFrame:
        """Append `data` to the table as this release's partition, named by the release number."""
        appended_df = self.put(table, self.number, data)
        self._tables[table]["appended"] = True
        return appended_df

    def put(
        self, table: str, part: object, data: DataFrame | UncommittedWrite
    ) -> DataFrame:
        """Add or overwrite one partition with `data` and read the rows back."""
        staged = (
            data
            if isinstance(data, UncommittedWrite)
            else self._warehouse.write(table, data)
        )
        self._parts(table, staged.rows)[str(part)] = staged.path
        return staged.rows

    def put_many(
        self, table: str, parts: Iterable[int], df: DataFrame, partition_expr: Column
    ) -> None:
        """Drop the partitions in `parts` and write `df` partitioned by `partition_expr`, in one job.

        There is no shuffle. A task writes one file per table partition in its input, so it should span only a few.
        """
        part_paths = self._parts(table, df)
        keyed_df = df.withColumn("part", partition_expr)
        path = self._warehouse.write(table, keyed_df, ["part"]).path
        for part in map(str, parts):
            part_paths.pop(part, None)
        part_paths.update(
            {
                name.removeprefix("part="): f"{path}/{name}"
                for name in self._warehouse.root.entries(path)
            }
        )

    def merge(self, table: str, parts: Sequence[str], n_files: int) -> None:
        """Compact a partition, or consecutive partitions of an append-only table, into one with `n_files` files."""
        df = self.spark.read.schema(self.read(table, []).schema).parquet(
            *map(self.folders(table).get, parts)
        )
        path = self._warehouse.write(table, df.coalesce(n_files)).path
        part_paths = self._tables[table]["parts"]
        for part in parts:
            del part_paths[part]
        part_paths[
            "..".join(
                dict.fromkeys([parts[0].split("..")[0], parts[-1].split("..")[-1]])
            )
        ] = path

    def set_constant(self, table: str, column: str, value: object) -> None:
        """Set a column to a constant that is applied at read time, so changing it rewrites no files."""
        self._tables[table].setdefault("constants", {})[column] = str(value)

    def commit(self) -> Release:
        """Atomically publish all changes in the draft."""
        return self._warehouse.add_release(
            {"number": self.number, "notes": self.notes, "tables": self._tables}
        )

    def _parts(self, table: str, df: DataFrame) -> dict[str, str]:
        metadata = self._tables.setdefault(
            table, {"layout": dict(df.dtypes), "parts": {}}
        )
        require_schema(df, metadata["layout"])
        return metadata["parts"]


def _expand_partition_names(part: str) -> list[str]:
    first, is_merged, last = part.partition("..")
    return [part, *map(str, range(int(first), int(last) + 1) if is_merged else ())]


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"

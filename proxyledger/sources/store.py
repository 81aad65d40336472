"""Partitioned Parquet tables with atomic multi-table commits.

A load writes to eight tables, and Parquet has no transactions. A run therefore never modifies existing
files: Spark writes its rows to new folders, `<table>/run_id=<run>/<partition>`, and the run commits by
writing one small manifest that lists the folders it added and dropped. A run that fails before committing
is invisible to readers, and when two runs overlap, only the first to commit succeeds.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import cache
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from proxyledger.frames import create_local_dataframe
from proxyledger.schemas import Table
from proxyledger.sources.filesystem import (
    NO_SIDECAR_FILE_OPTIONS,
    Location,
    OwnedFolder,
)
from proxyledger.sources.layout import (
    size_based_file_packing,
    driver_side_listing,
    rebalance_for_write,
)

VERSIONS_FOLDER = "_versions"
# Every Nth manifest lists all folders, so a new reader does not have to replay earlier versions.
FULL_LIST_EVERY = 64

_WILDCARDS = set("*?[]{}\\")
_PARSERS = {"bigint": int, "int": int, "date": date.fromisoformat, "string": str}

Partition = tuple[Any, ...]


class PartitionFolder(NamedTuple):
    """The files that one run wrote to one partition of a table."""

    path: str
    run_id: str
    partition: Partition


class ConcurrentRunError(RuntimeError):
    """Raised when another run committed first. None of this run's changes are visible, so it is safe to retry."""


class RowCountError(RuntimeError):
    """Raised when a copy's row count does not match its source. The copy is not used."""


class TableStore:
    """The tables under one location as of the latest commit, plus the uncommitted changes of the active run."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        if _WILDCARDS & set(str(location)):
            raise ValueError(f"a store's location cannot hold wildcards: {location}")
        self.spark = spark
        self.root = Location(spark, location)
        self.run_id: str | None = None
        self._made: dict[tuple[Table, str], tuple[OwnedFolder, list[str]]] = {}
        self._forget()
        self.refresh()

    def refresh(self) -> Self:
        """Load the latest committed state, reading only new manifests. Called at the start of every run."""
        latest_version = max(self._versions(), default=0)
        new_manifests = []
        for version in range(latest_version, self.version, -1):
            new_manifests.append(json.loads(self._version_file(version).read_text()))
            if "folders" in new_manifests[-1]:
                self._forget()
                self._full_version = version
                break
        for manifest in reversed(new_manifests):
            self.properties |= manifest["properties"]
            for name, paths in manifest.get("dropped", {}).items():
                self._unlist(name, paths)
            for name, paths in manifest.get("folders", manifest.get("added")).items():
                self._list(name, paths)
        self.version = latest_version
        return self

    def folders(
        self,
        table: Table,
        partitions: Collection[Partition] | None = None,
        run_id: str | None = None,
    ) -> list[PartitionFolder]:
        """Return a table's active folders, optionally filtered by partition or run."""
        return [
            PartitionFolder(
                run_folder + subpath,
                run_folder.removeprefix("run_id="),
                _parse_partition(table, subpath),
            )
            for subpath, run_folders in self._runs.get(table.name, {}).items()
            if partitions is None or _parse_partition(table, subpath) in partitions
            for run_folder in (
                run_folders
                if run_id is None
                else run_folders.keys() & {f"run_id={run_id}"}
            )
        ]

    def partitions(self, table: Table) -> set[Partition]:
        """Return the values of a table's non-empty partitions without reading any data."""
        return {
            _parse_partition(table, subpath)
            for subpath in self._runs.get(table.name, {})
        }

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. Other partitions are pruned before file listing."""
        return self.scan(table, self.folders(table, partitions)).selectExpr(
            *table.columns
        )

    def read_run(self, table: Table, run_id: str) -> DataFrame:
        """Read the rows that one run wrote to a table."""
        return self.scan(table, self.folders(table, run_id=run_id)).selectExpr(
            *table.columns
        )

    def scan(
        self, table: Table, folders: Iterable[PartitionFolder] | None = None
    ) -> DataFrame:
        """Read a table, or only the given folders, including `run_id` and the partition columns."""
        column_types = {**table.types, "run_id": "string", **table.folder_types}
        ddl = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
        base_path = f"{self.root.path}/{table.name}"
        paths = [
            f"{base_path}/{folder.path}"
            for folder in (self.folders(table) if folders is None else folders)
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], ddl)
        with driver_side_listing(self.spark):
            return (
                self.spark.read.schema(ddl)
                .option("basePath", base_path)
                .parquet(*paths)
            )

    @contextmanager
    def run(self) -> Iterator[str]:
        """Atomically commit the changes made inside the block on exit. A nested block joins the outer run."""
        if self.run_id:
            yield self.run_id
            return
        self.refresh()
        old_properties = copy.deepcopy(self.properties)
        self.run_id = f"{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        self._added: dict[str, list[str]] = {}
        self._dropped: dict[str, list[str]] = {}
        try:
            with size_based_file_packing(self.spark):
                yield self.run_id
            self._publish(
                {
                    name: value
                    for name, value in self.properties.items()
                    if value != old_properties.get(name)
                }
            )
            self._remove_transient_folders()
        except BaseException:
            self._forget()
            self.refresh()
            raise
        finally:
            self.run_id = None

    def append(
        self, table: Table, df: DataFrame, shuffle: bool = True, rows_per_file: int = 0
    ) -> set[Partition]:
        """Append rows to a table and return the partitions written. Call at most once per table per run.

        Without `shuffle`, each task writes its own rows, to files of at most `rows_per_file` rows.
        """
        run_folder = f"run_id={self._open_run()}"
        partition_cols = list(table.folder_types)
        casts = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in (table.types | table.folder_types).items()
        ]
        df = df.selectExpr(*casts)
        if shuffle:
            df = rebalance_for_write(df, partition_cols)
        if table.file_order:
            df = df.sortWithinPartitions(*partition_cols, *table.file_order)
        target = OwnedFolder(self.root / table.name, run_folder)
        writer = df.write.mode("append").options(
            maxRecordsPerFile=rows_per_file, **NO_SIDECAR_FILE_OPTIONS
        )
        writer.partitionBy(partition_cols).parquet(target.path)
        written_paths = (self.root / table.name).glob(
            "/".join([run_folder, *(f"{col}=*" for col in partition_cols)])
        )
        self._made[table, self.run_id] = target, written_paths
        self._added[table.name] = written_paths
        self._list(table.name, written_paths)
        return {_parse_partition(table, _split_path(path)[1]) for path in written_paths}

    def drop(self, table: Table, partitions: Collection[Partition]) -> None:
        """Drop partitions from a table. Their files remain in storage until `retired_paths` are deleted."""
        self._open_run()
        paths = {folder.path for folder in self.folders(table, partitions)}
        added_paths = self._added.get(table.name, [])
        self._unlist(table.name, paths)
        self._dropped.setdefault(table.name, []).extend(
            sorted(paths.difference(added_paths))
        )
        self._added[table.name] = [path for path in added_paths if path not in paths]

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `df`."""
        self.drop(table, self.partitions(table) if partitions is None else partitions)
        self.append(table, df)

    def retired_paths(self) -> list[str]:
        """Return the paths of obsolete manifests and of folders dropped, replaced or orphaned by aborted runs.

        Their storage can be reclaimed. They are listed rather than deleted, because a report that started
        earlier may still be reading them.
        """
        retired = [
            self._version_file(version).path
            for version in self._versions()
            if version < self._full_version
        ]
        paths_by_run: dict[str, set[str]] = {}
        for name, paths in self._full_list().items():
            for path in paths:
                paths_by_run.setdefault(f"{name}/{_split_path(path)[0]}", set()).add(
                    path
                )
        for run_path in self.root.glob("*/run_id=*"):
            name, run_folder = run_path.split("/")
            active_paths = paths_by_run.get(run_path)
            if active_paths:
                stored_paths = (self.root / name).glob(
                    run_folder + "/*=*" * min(active_paths).count("/")
                )
                retired += [
                    f"{self.root.path}/{name}/{path}"
                    for path in stored_paths
                    if path not in active_paths
                ]
            elif run_folder < f"run_id={self.version + 1:08d}":
                retired.append(f"{self.root.path}/{run_path}")
        return retired

    def remove_own_retired(self) -> None:
        """Delete inactive folders written by this instance. The caller must ensure that no reader still needs them."""
        for (table, run_id), (owned_folder, written_paths) in self._made.items():
            active_paths = {
                folder.path for folder in self.folders(table, run_id=run_id)
            }
            for path in set(written_paths) - active_paths:
                owned_folder.remove_part(_split_path(path)[1].lstrip("/"))

    def _forget(self) -> None:
        self.version = self._full_version = 0
        self.properties: dict[str, Any] = {}
        # Table name -> partition subpath -> run folders containing that partition (a dict used as an ordered set).
        self._runs: dict[str, dict[str, dict[str, None]]] = {}

    def _list(self, name: str, paths: Iterable[str]) -> None:
        partitions = self._runs.setdefault(name, {})
        for run_folder, subpath in map(_split_path, paths):
            partitions.setdefault(subpath, {})[run_folder] = None

    def _unlist(self, name: str, paths: Iterable[str]) -> None:
        for run_folder, subpath in map(_split_path, paths):
            del self._runs[name][subpath][run_folder]
            if not self._runs[name][subpath]:
                del self._runs[name][subpath]

    def _full_list(self) -> dict[str, list[str]]:
        return {
            name: [
                run_folder + subpath
                for subpath, run_folders in partitions.items()
                for run_folder in run_folders
            ]
            for name, partitions in self._runs.items()
        }

    def _versions(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in (self.root / VERSIONS_FOLDER).glob("*.json")
        ]

    def _version_file(self, version: int) -> Location:
        return self.root / f"{VERSIONS_FOLDER}/{version:08d}.json"

    def _open_run(self) -> str:
        if not self.run_id:
            raise RuntimeError("tables can only be changed inside `with store.run():`")
        return self.run_id

    def _remove_transient_folders(self) -> None:
        """Delete data that this run both wrote and dropped, such as staged rows. It was never visible to readers."""
        for table, run_id in list(self._made):
            if run_id == self.run_id and not self._added[table.name]:
                self._made.pop((table, run_id))[0].remove()

    def _publish(self, changed_properties: dict[str, Any]) -> None:
        if not (
            changed_properties
            or any(self._added.values())
            or any(self._dropped.values())
        ):
            return
        is_full_manifest = self.version % FULL_LIST_EVERY == 0
        if is_full_manifest:
            manifest = {"properties": self.properties, "folders": self._full_list()}
        else:
            manifest = {
                "properties": changed_properties,
                "added": self._added,
                "dropped": self._dropped,
            }
        conflict_error = ConcurrentRunError(f"another run has changed {self.root.path}")
        # A concurrent run's manifest may already have been cleaned up, so its absence does not rule out a conflict.
        if max(self._versions(), default=0) != self.version:
            raise conflict_error
        try:
            self._version_file(self.version + 1).create_text(json.dumps(manifest))
        except FileExistsError as error:
            raise conflict_error from error
        self.version += 1
        if is_full_manifest:
            self._full_version = self.version


def _split_path(path: str) -> tuple[str, str]:
    """Split a path into its run folder and partition subpath. The subpath is empty or starts with a slash."""
    run_folder, slash, subpath = path.partition("/")
    return run_folder, slash + subpath


@cache
def _parse_partition(table: Table, below: str) -> Partition:
    values = [segment.split("=", 1)[1] for segment in below.split("/")[1:]]
    return tuple(
        _PARSERS[dtype](value)
        for dtype, value in zip(table.folder_types.values(), values, strict=True)
    )

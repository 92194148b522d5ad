"""Parquet tables with atomic multi-table commits.

Plain Parquet supports neither upserts nor publishing six tables atomically. Each write therefore
goes to a new folder, and a small JSON commit file lists the folders that make up each table.
Readers use the latest commit and never see a partial load. A failed write leaves only an
unreferenced folder. Nothing is overwritten or deleted. A warehouse supports a single writer: a
concurrent writer fails on commit.
"""

from __future__ import annotations

import json
import math
import posixpath
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.operators.frames import conform_to_schema, empty_frame, union_all
from tillstar.operators.lookup import lookup_join
from tillstar.schema import Columns, to_ddl
from tillstar.scratch import NO_SUCCESS_FILE, create_scratch_folder
from tillstar.session import run_concurrently
from tillstar.sources import files

SMALL_FOLDER_BYTES = 2**30
MAX_SMALL_FOLDERS = 16
"""Small folders are compacted into one when this many share the same compaction level."""

MAX_FOLDERS_TO_MERGE = 64
"""Folder count that triggers a full compaction of a merge-on-read table."""

MAX_KEYS_IN_FILTER = 1000
"""Maximum number of lookup keys pushed down to the Parquet scan for data skipping."""


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a warehouse table.

    Attributes:
        name: Table name, used in commits and for the table's parent folder.
        columns: Table schema; rows are cast to it on write.
        merge: Combines rows from multiple appends, for example by keeping the latest row per
            key. It must give the same result when applied incrementally and in any order.
            If omitted, all appended rows are kept.
        partition_by: Partition columns.
        sort_by: Columns to sort by during compaction, to enable data skipping.
    """

    name: str
    columns: Columns
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


class Warehouse:
    """A snapshot of the latest commit under `root`, plus this instance's uncommitted changes.

    `properties` is a JSON-serialisable dictionary that is committed together with the tables.
    Pass `known_version` to search forward from that version instead of listing all commits.
    """

    def __init__(self, spark: SparkSession, root: str, known_version: int = 0):
        self.spark = spark
        self.root = root
        while known_version and files.exists(
            spark, self._commit_path(known_version + 1)
        ):
            known_version += 1
        commit_glob = posixpath.join(root, "commits", "*.json")
        latest_path = (
            self._commit_path(known_version)
            if known_version
            else files.find_last_match(spark, commit_glob)
        )
        commit = json.loads(files.read_text(spark, latest_path)) if latest_path else {}
        self.version: int = commit.get("version", 0)
        self.properties: dict[str, Any] = commit.get("properties", {})
        self._tables: dict[str, dict] = commit.get("tables", {})

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtering to the keys in `matching` before merging."""
        folders = self._folders(table)
        df = self._scan(table, folders)
        if matching is not None and folders:
            (key,), key_rows = matching.columns, matching.take(MAX_KEYS_IN_FILTER + 1)
            if len(key_rows) <= MAX_KEYS_IN_FILTER:
                df = df.filter(col(key).isin([value for (value,) in key_rows]))
            else:
                df = lookup_join(df, {key: matching}, "left_semi")
        return table.merge(df) if table.merge and len(folders) > 1 else df

    def paths(self, table: Table) -> list[str]:
        """Return the paths of the table's Parquet folders."""
        return [self._locate(folder) for folder in self._folders(table)]

    def create(self, *tables: Table) -> None:
        """Create empty tables with their declared schemas, replacing any existing ones."""
        for table in tables:
            self._set_folders(table, [])

    def ensure(self, *tables: Table) -> None:
        """Create the tables if they do not exist."""
        self.create(*[table for table in tables if table not in self])

    def adopt(self, table: Table, paths: Iterable[str]) -> None:
        """Register existing Parquet data as the table, without copying or modifying it."""
        root_prefix = files.qualify_path(self.spark, self.root) + "/"
        folder_paths = [
            files.qualify_path(self.spark, path).removeprefix(root_prefix)
            for path in paths
        ]
        self._set_folders(table, [{"path": path} for path in folder_paths])

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`, which may be derived from the table itself."""
        self._set_folders(table, [self._write(table, rows)])

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Replace several tables, writing them concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, *item) for item in dfs_by_table.items()]
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows, which must be pre-merged if the table defines `merge`.

        For tables without `merge`, large folders and those added by `adopt` are never rewritten.
        """
        folders = [*self._folders(table), self._write(table, rows)]
        for level in count():
            small_folders = [
                f for f in folders if f.get("bytes", math.inf) < SMALL_FOLDER_BYTES
            ]
            candidates = [
                folder for folder in small_folders if folder.get("level", 0) == level
            ]
            if len(candidates) < MAX_SMALL_FOLDERS:
                break
            compacted = {**self._gather(table, candidates), "level": level + 1}
            folders = [
                *(folder for folder in folders if folder not in candidates),
                compacted,
            ]
        self._set_folders(table, folders)
        if table.merge and len(folders) >= MAX_FOLDERS_TO_MERGE:
            self.compact(table)

    def compact(self, table: Table) -> None:
        """Rewrite the table as a single folder to avoid merging on read."""
        if len(folders := self._folders(table)) > 1:
            level = max(folder.get("level", 0) for folder in folders) + 1
            self._set_folders(table, [{**self._gather(table, folders), "level": level}])

    def commit(self, **notes: Any) -> None:
        """Commit all changes atomically. `notes` is commit metadata, readable through `log`."""
        commit = {
            "version": self.version + 1,
            "notes": notes,
            "properties": self.properties,
            "tables": self._tables,
        }
        files.write_text_atomically(
            self.spark, self._commit_path(self.version + 1), json.dumps(commit)
        )
        self.version += 1

    def commit_alone(self, table: Table, rows: DataFrame) -> None:
        """Replace one table with `rows` and commit it, leaving all other changes pending."""
        snapshot = Warehouse(self.spark, self.root, self.version)
        snapshot.replace(table, rows)
        snapshot.commit()
        self._set_folders(table, snapshot._folders(table))
        # Advance by one version only, so the next commit still detects a concurrent writer.
        self.version += 1

    def log(self, notes: Columns) -> DataFrame:
        """Return one row per commit, with its `version` and the metadata columns in `notes`."""
        reader = self.spark.read.schema(
            f"version bigint, notes struct<{to_ddl(notes)}>"
        )
        return reader.json(posixpath.join(self.root, "commits")).select(
            "version", "notes.*"
        )

    def superseded_folders(self) -> list[str]:
        """List folders from earlier commits and failed writes that this commit does not reference.

        They are safe to delete once no reader uses an earlier commit and no other warehouse
        references them through `adopt`. Folders of an in-progress load are excluded.
        """
        referenced_paths = {
            folder["path"]
            for table in self._tables.values()
            for folder in table["folders"]
        }
        return [
            posixpath.join(self.root, table, name)
            for table in self._tables
            for name in files.list_names(self.spark, posixpath.join(self.root, table))
            if f"{table}/{name}" not in referenced_paths
            and (version := name.partition("-")[0]).isdigit()
            and int(version) <= self.version
        ]

    def _commit_path(self, version: int) -> str:
        return posixpath.join(self.root, "commits", f"{version:012d}.json")

    def _folders(self, table: Table) -> list[dict]:
        if table not in self:
            raise LookupError(f"{self.root} holds no table {table.name}")
        return self._tables[table.name]["folders"]

    def _set_folders(self, table: Table, folders: list[dict]) -> None:
        self._tables[table.name] = {"schema": to_ddl(table.columns), "folders": folders}

    def _locate(self, folder: dict) -> str:
        """Resolve a folder's path against the root, unless it has a file system scheme."""
        path = folder["path"]
        return path if ":" in path else posixpath.join(self.root, path)

    def _write(self, table: Table, rows: DataFrame) -> dict:
        relative_path = f"{table.name}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        path = posixpath.join(self.root, relative_path)
        writer = conform_to_schema(rows, table.columns).write.options(**NO_SUCCESS_FILE)
        writer.partitionBy(*table.partition_by).parquet(path)
        return {"path": relative_path, "bytes": files.size_in_bytes(self.spark, path)}

    def _gather(self, table: Table, folders: list[dict]) -> dict:
        df = self._scan(table, folders)
        df = table.merge(df) if table.merge else df
        if table.sort_by:
            return self._write(table, df.orderBy(*table.sort_by))
        return self._write(table, df if table.merge else df.hint("rebalance"))

    def _scan(self, table: Table, folders: list[dict]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, table.columns)
        paths = [self._locate(folder) for folder in folders]
        reader = self.spark.read.schema(to_ddl(table.columns))
        if table.partition_by:
            return union_all(reader.parquet(path) for path in paths)
        return reader.parquet(*paths)


def open_target(spark: SparkSession, target: str | None) -> Warehouse:
    """Open the warehouse at `target`, or a temporary one in scratch if no target is given."""
    return Warehouse(spark, target or create_scratch_folder(spark, "target"))


def save(rows: DataFrame, table: Table, target: str | None) -> DataFrame:
    """Replace the table's contents with `rows`, commit, and read the table back."""
    warehouse = open_target(rows.sparkSession, target)
    warehouse.replace(table, rows)
    warehouse.commit()
    return warehouse.read(table)

"""Parquet tables with atomic commits.

Data is always written to a new folder. A small versioned JSON commit file then lists the folders of each table,
so a job that fails partway leaves the previous state intact and can safely be rerun.
"""

import json
import threading
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from urllib.parse import quote, unquote, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stallbook.functions.sql import literal
from stallbook.storage.folders import Folder, NewFolder
from stallbook.storage.scratch import new_scratch_path

UNPARTITIONED = ""
_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Change:
    """A staged write that is invisible to readers until it is committed.

    `folders` maps each partition to its data folder. `replaces` lists the partitions to overwrite: empty for
    an append, and `None` for a full overwrite. `merges` lists the existing folders that this change compacts.
    """

    table: str
    schema: StructType
    folders: dict[str, str]
    replaces: Collection[str] | None
    merges: Collection[str] = ()

    def only(self, partition: str) -> "Change":
        """Return an append containing only this change's data for `partition`."""
        folders = {
            name: folder for name, folder in self.folders.items() if name == partition
        }
        return Change(self.table, self.schema, folders, replaces=())


class Store:
    """A set of tables under one root folder, or under a scratch folder if none is given.

    A store supports one writing job at a time; a concurrent writer fails on commit.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "store")).rstrip("/")
        self._log = Folder(spark, f"{self.root}/commits")
        self._lock = threading.Lock()
        self._written: dict[str, NewFolder] = {}
        self._superseded: set[str] = set()
        latest_version = _find_latest_version(self._log)
        empty_state = {"version": 0, "tables": {}, "properties": {}}
        self._state = (
            json.loads(self._log.read_text(_commit_file_name(latest_version)))
            if latest_version
            else empty_state
        )

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def tables(self) -> list[str]:
        """The names of the committed tables."""
        return sorted(self._state["tables"])

    @property
    def properties(self) -> dict:
        """Metadata that jobs committed along with their data, such as the time of the last run."""
        return self._state["properties"]

    @property
    def version(self) -> int:
        """The version of the latest commit."""
        return self._state["version"]

    def read(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        after_version: int = 0,
    ) -> DataFrame:
        """Read committed rows, optionally filtered by partition or commit version. New columns are null in older rows."""
        entry = self._state["tables"][table]
        return self._scan(
            StructType.fromJson(entry["schema"]),
            _get_partition_folders(entry, partitions, after_version),
        )

    def read_labelled(self, table: str, partition_column: str) -> DataFrame:
        """Read committed rows with their partition value in `partition_column`, which supports partition pruning."""
        entry = self._state["tables"][table]
        schema = StructType(
            [
                *StructType.fromJson(entry["schema"]),
                StructField(_PARTITION_COLUMN, StringType()),
            ]
        )
        writes = groupby(sorted(_get_partition_folders(entry)), _get_write_location)
        scans = [
            self._scan(schema, list(folders), basePath=f"{self.root}/{location}")
            for location, folders in writes
        ]
        df = reduce(DataFrame.union, scans or [self._scan(schema, ())])
        return df.withColumn(partition_column, F.url_decode(_PARTITION_COLUMN)).drop(
            _PARTITION_COLUMN
        )

    def has_grown(self, table: str, after_version: int) -> bool:
        """Return whether `table` has data committed after `after_version`."""
        return bool(
            _get_partition_folders(
                self._state["tables"][table], after_version=after_version
            )
        )

    def preview(self, change: Change) -> DataFrame:
        """Read the rows of a change, whether or not it has been committed."""
        return self._scan(change.schema, change.folders.values())

    def preview_whole(
        self, change: Change, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the target table as it would be after committing `change`."""
        entry = _apply_change(
            change, self._state["tables"].get(change.table), self.version + 1
        )
        return self._scan(
            StructType.fromJson(entry["schema"]),
            _get_partition_folders(entry, partitions),
        )

    def stored_bytes(self, change: Change) -> int:
        """Return the total size of the change's files in bytes."""
        return self._size(set(map(_get_write_location, change.folders.values())))

    def stage(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        replaces: Collection[str] | None = None,
        is_balanced: bool = False,
    ) -> Change:
        """Write `df` for a later commit, optionally partitioned by a SQL expression that yields non-empty strings.

        Set `is_balanced` if the Spark partitions of `df` are already well sized. This skips the rebalance shuffle,
        and each task writes one file per table partition.
        """
        table_dir = f"tables/{quote(table, safe='')}"
        target = NewFolder(self.spark, f"{self.root}/{table_dir}")
        location = f"{table_dir}/{target.name}"
        self._written[location] = target
        if partition_by is None:
            df.write.parquet(target.path)
            return Change(table, df.schema, {UNPARTITIONED: location}, replaces)
        keyed_df = df.withColumn(_PARTITION_COLUMN, F.url_encode(F.expr(partition_by)))
        # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        balanced_df = (
            keyed_df if is_balanced else keyed_df.hint("rebalance", _PARTITION_COLUMN)
        )
        balanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(target.path)
        folders = {
            unquote_plus(unquote(name.partition("=")[2])): f"{location}/{name}"
            for name in target.names()
        }
        return Change(table, df.schema, folders, replaces)

    def commit(
        self, *changes: Change, drop: Collection[str] = (), **properties: object
    ) -> None:
        """Atomically commit `changes` and `properties`. Tables in `drop` are dropped before the changes apply."""
        with self._lock:
            tables = {
                name: entry
                for name, entry in self._state["tables"].items()
                if name not in drop
            }
            version = self.version + 1
            for change in changes:
                tables[change.table] = _apply_change(
                    change, tables.get(change.table), version
                )
            state = {
                "version": version,
                "tables": tables,
                "properties": self.properties | properties,
            }
            self._log.create_text(_commit_file_name(version), json.dumps(state))
            # A long-running writer deletes its own superseded output, one commit later to protect active readers.
            for location in self._superseded & self._written.keys():
                self._written.pop(location).remove()
            self._superseded = _get_referenced_locations(
                self._state
            ) - _get_referenced_locations(state)
            self._state = state

    def replace(self, table: str, df: DataFrame, **properties: object) -> DataFrame:
        """Overwrite `table` with `df` and return the committed table."""
        self.commit(self.stage(table, df), **properties)
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to `table`, adding any new columns to its schema."""
        self.commit(self.stage(table, df, replaces=()))

    def compact(
        self, tables: Collection[str], max_folders: int = 32, max_bytes: int = 2**30
    ) -> None:
        """Compact the latest `max_folders` folders of each partition into one, if they total at most `max_bytes`.

        Calling this after appends makes the folder count scale with data size rather than commit count. Compacted
        rows take the latest version among them, so reading with `after_version` may repeat rows but never skips any.
        """
        changes = []
        for table in filter(self.__contains__, tables):
            entry = self._state["tables"][table]
            for partition in dict(entry["folders"]):
                latest_folders = _get_partition_folders(entry, [partition])[
                    -max_folders:
                ]
                if (
                    len(latest_folders) == max_folders
                    and self._size(latest_folders) <= max_bytes
                ):
                    df = self._scan(
                        StructType.fromJson(entry["schema"]), latest_folders
                    ).hint("rebalance")
                    partition_by = (
                        None if partition == UNPARTITIONED else literal(partition)
                    )
                    changes.append(
                        replace(
                            self.stage(table, df, partition_by, replaces=()),
                            merges=latest_folders,
                        )
                    )
        if changes:
            self.commit(*changes)

    def _size(self, folders: Collection[str]) -> int:
        return sum(
            Folder(self.spark, f"{self.root}/{folder}").size() for folder in folders
        )

    def _scan(
        self, schema: StructType, folders: Collection[str], **options: str
    ) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).where("false")
        reader = self.spark.read.schema(schema).options(**options)
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders))


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _find_latest_version(commit_log: Folder) -> int:
    """Find the latest commit version by exponential search, which relies on versions having no gaps."""
    bound = 1
    while _commit_file_name(bound) in commit_log:
        bound *= 2
    return bisect_left(
        range(1, bound),
        True,
        bound // 2,
        key=lambda version: _commit_file_name(version) not in commit_log,
    )


def _apply_change(change: Change, entry: dict | None, version: int) -> dict:
    fields, folders, versions = [], [], {}
    if entry and change.replaces is not None:
        fields, versions = StructType.fromJson(entry["schema"]).fields, entry.get(
            "versions", {}
        )
        folders = [
            (name, folder)
            for name, folder in entry["folders"]
            if name not in change.replaces
        ]
    if change.merges:
        folders = [
            (name, folder) for name, folder in folders if folder not in change.merges
        ]
        version = max(
            versions.get(_get_write_location(folder), 1) for folder in change.merges
        )
    existing_columns = {field.name for field in fields}
    fields += [field for field in change.schema if field.name not in existing_columns]
    folders += change.folders.items()
    versions = {
        _get_write_location(folder): versions.get(_get_write_location(folder), version)
        for _, folder in folders
    }
    return {
        "schema": StructType(fields).jsonValue(),
        "folders": folders,
        "versions": versions,
    }


def _get_partition_folders(
    entry: dict, partitions: Collection[str] | None = None, after_version: int = 0
) -> list[str]:
    folders = (
        folder
        for name, folder in entry["folders"]
        if partitions is None or name in partitions
    )
    return [
        folder
        for folder in folders
        if entry.get("versions", {}).get(_get_write_location(folder), 1) > after_version
    ]


def _get_write_location(folder: str) -> str:
    """Return the base path of the write that produced a partition folder."""
    return folder.partition(f"/{_PARTITION_COLUMN}=")[0]


def _get_referenced_locations(state: dict) -> set[str]:
    return {
        _get_write_location(folder)
        for entry in state["tables"].values()
        for folder in _get_partition_folders(entry)
    }

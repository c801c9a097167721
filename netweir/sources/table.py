"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place deletes the old files before the new ones are committed, and cannot read the data it
replaces. Instead, every write goes to a new folder, and a small JSON manifest then lists the active folders:

    <table>/write=<start time>-<id>-<kind>/<date column>=2025-03-20/part-....parquet
    <table>/_versions/000000000007.json

A job that fails before committing leaves the table unchanged, and readers get snapshot isolation. Folders that a
newer version no longer references stay on disk; `Table.obsolete` lists them for external cleanup.

Aggregate tables also support incremental updates. Each batch's increments get their own folder and are merged on read.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime
from functools import partial
from itertools import chain
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from netweir.functions.times import column_as_timestamp, utc_date
from netweir.schemas import DATE, TEXT, columns
from netweir.session import run_concurrently
from netweir.sources.files import Folder, build_parquet_writer
from netweir.timerange import ALL_TIME, TimeRange, to_utc

CommitMarkers = Mapping[str, int]

_MAX_COMMIT_ATTEMPTS = 20
# Write types, used as the suffix of a write folder's name.
_APPEND = "append"
_REWRITE = "rewrite"
_INCREMENT = "increment"


class WriteConflictError(RuntimeError):
    """A concurrent job committed a conflicting write first. Nothing was committed, so the job is safe to retry."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).select(F.inline(F.lit(None).cast(ArrayType(schema)))).limit(0)


def dates_of(rows: DataFrame, time_column: str) -> set[date]:
    """Return the distinct UTC dates in a column. Dates have low cardinality, so they are safe to collect."""
    return {
        day
        for (day,) in rows.select(utc_date(column_as_timestamp(rows, time_column)))
        .distinct()
        .collect()
    }


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, storage layout and retention policy."""

    name: str
    schema: StructType
    sorted_by: tuple[str, ...]
    time_column: str | None = None
    # The partition column, which holds the UTC date of `time_column`. If unset, the table is unpartitioned.
    date_column: str | None = None
    retention_days: int | None = None
    # The column used for retention, if different from `time_column`.
    expires_by: str | None = None
    # For aggregate tables keyed by `sorted_by`, the merge function per measure. Other columns take the latest value.
    merged_by: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table, or a subset of its partitions, as of one commit.

    `marks` are counters committed atomically with the data, such as the ID of the last batch a stream processed.
    """

    table: Table
    number: int = 0
    folders: tuple[str, ...] = ()
    marks: CommitMarkers = field(default_factory=dict)

    @property
    def dates(self) -> list[date]:
        """The partition date of each folder. Requires a partitioned table."""
        return [
            date.fromisoformat(folder.rpartition("=")[2]) for folder in self.folders
        ]

    @property
    def increments(self) -> list[str]:
        """The increment folders written by `Table.add`."""
        return [folder for folder in self.folders if f"-{_INCREMENT}" in folder]

    @property
    def unmerged_dates(self) -> set[date]:
        """The dates that need merging on read because a key may have partial aggregates in several folders."""
        multi_folder_dates = (
            {day for day, count in Counter(self.dates).items() if count > 1}
            if self.increments
            else set()
        )
        return multi_folder_dates.intersection(self.only(self.increments).dates)

    def includes(self, marks: CommitMarkers | None) -> bool:
        """Return whether a write with these commit markers, or later ones, has already been committed."""
        return bool(marks) and all(
            name in self.marks and self.marks[name] >= value
            for name, value in marks.items()
        )

    def only(self, folders: Iterable[str]) -> TableVersion:
        return replace(self, folders=tuple(folders))

    def on(self, dates: Collection[date]) -> TableVersion:
        """Prune the snapshot to the given partition dates."""
        return self.only(
            folder for folder, day in zip(self.folders, self.dates) if day in dates
        )

    def during(self, time_range: TimeRange) -> TableVersion:
        """Prune the snapshot to the partitions that overlap `time_range`."""
        return (
            self.on(set(filter(time_range.touches, self.dates)))
            if self.table.spec.date_column
            else self
        )

    def touched_by(self, rows: DataFrame) -> TableVersion:
        """Prune the snapshot to the partition dates present in `rows`."""
        return (
            self.on(dates_of(rows, self.table.spec.time_column))
            if self.folders
            else self
        )

    def holding(self, find_matches: Callable[[DataFrame], DataFrame]) -> TableVersion:
        """Prune a partitioned snapshot to the folders where `find_matches`, a filter or join, returns a row."""
        if not self.folders:
            return self
        partition_column = self.table.spec.date_column
        matches = (
            find_matches(self._files())
            .select("write", partition_column)
            .distinct()
            .collect()
        )
        return self.only(
            f"write={write_id}/{partition_column}={day}" for write_id, day in matches
        )

    def scan(self) -> DataFrame:
        """Return all rows, including the partition column so that ad hoc SQL can use partition pruning."""
        if not (unmerged_dates := self.unmerged_dates):
            return self._files().drop("write")
        spec = self.table.spec
        other_columns = [
            name
            for name in spec.schema.names
            if name not in (*spec.sorted_by, *spec.merged_by)
        ]
        measures = [merge(name).alias(name) for name, merge in spec.merged_by.items()]
        latest_values = [
            F.max(F.struct("write", *other_columns))[name].alias(name)
            for name in other_columns
        ]
        merged_df = (
            self.on(unmerged_dates)
            ._files()
            .groupBy(*spec.sorted_by, spec.date_column)
            .agg(*measures, *latest_values)
        )
        return self.on(set(self.dates) - unmerged_dates).scan().unionByName(merged_df)

    def read(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Return the rows in `time_range`. Other partitions are pruned before file listing."""
        spec = self.table.spec
        df = self.during(time_range).scan().select(*spec.schema.names)
        return (
            df
            if time_range == ALL_TIME
            else df.filter(time_range.holds(column_as_timestamp(df, spec.time_column)))
        )

    def _files(self) -> DataFrame:
        spark = self.table.spark
        spec = self.table.spec
        path = self.table.path
        schema = columns(
            spec.schema,
            write=TEXT,
            **({spec.date_column: DATE} if spec.date_column else {}),
        )
        if not self.folders:
            return empty_dataframe(spark, schema)
        reader = spark.read.schema(schema).option("basePath", path)
        return reader.parquet(*(f"{path}/{folder}" for folder in self.folders))


class Table:
    """The table defined by `spec` and stored under `root`. It reads as empty until the first commit."""

    def __init__(self, spark: SparkSession, root: Folder, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = root.subfolder(spec.name)
        self.path = self._folder.path

    def current(self) -> TableVersion:
        return self._version(self._folder.last_name("_versions/*.json"))

    def read(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        return self.current().read(time_range)

    def append(
        self,
        rows: DataFrame,
        marks: CommitMarkers | None = None,
        in_time_order: bool = True,
    ) -> None:
        """Append rows. Passing `marks` makes the call idempotent, even if a retry runs concurrently with it.

        Rows that arrive roughly `in_time_order` need no shuffle, since each task then writes only a few dates.
        """
        if not self.current().includes(marks):
            self._commit(
                TableVersion(self),
                self._write(rows, _APPEND, not in_time_order),
                marks,
                once=True,
            )

    def add(self, increments: DataFrame, marks: CommitMarkers) -> None:
        """Append increments, one row per key, to an aggregate table without reading it. Idempotent like `append`.

        The tasks that aggregated the increments write them directly. Repartitioning by date is left to compaction.
        """
        if not self.current().includes(marks):
            self._commit(
                TableVersion(self),
                self._write(increments, _INCREMENT, regroup=False),
                marks,
                once=True,
            )

    def replace(
        self,
        base: TableVersion,
        *dfs: DataFrame,
        marks: CommitMarkers | None = None,
        regroup: bool = True,
    ) -> None:
        """Atomically replace the folders of `base` with `dfs`. Rows appended since `base` was read are kept.

        Raises `WriteConflictError` if a concurrent job has rewritten the same dates, even if there was nothing to
        remove. Each DataFrame is written to its own folders so that it can later be replaced independently.

        `regroup` rebalances the rows by date, which minimizes the file count but costs a shuffle. Without it, each
        task writes a file for every date that it holds.
        """
        written_folders = run_concurrently(
            self.spark, (partial(self._write, df, _REWRITE, regroup) for df in dfs)
        )
        self._commit(base, chain(*written_folders), marks)

    def obsolete(self, unused_since: datetime) -> list[str]:
        """Return the paths that are safe to delete because no job started after `unused_since` can need them."""
        manifests = self._folder.names("_versions")
        before_cutoff = [
            name
            for name in manifests
            if self._folder.modified_at(f"_versions/{name}") < to_utc(unused_since)
        ]
        superseded = before_cutoff[:-1]
        referenced = {
            folder
            for name in set(manifests).difference(superseded)
            for folder in self._version(name).folders
        }
        unused = [f"_versions/{name}" for name in superseded]
        for write_dir in self._folder.names():
            if write_dir.startswith("write=") and write_dir < _write_prefix(
                unused_since
            ):
                folders = self._folders_of(write_dir)
                unused += (
                    [write_dir]
                    if referenced.isdisjoint(folders)
                    else [name for name in folders if name not in referenced]
                )
        return [f"{self.path}/{name}" for name in unused]

    def _commit(
        self,
        base: TableVersion,
        written_folders: Iterable[str],
        marks: CommitMarkers | None,
        once: bool = False,
    ) -> None:
        """Commit the next version with optimistic concurrency, retrying on top of any version that commits first.

        With `once`, the write is a blind append: it skips conflict detection and is a no-op if `marks` are committed.
        """
        added = set(written_folders)
        removed = set(base.folders)
        for _ in range(_MAX_COMMIT_ATTEMPTS):
            current = self.current()
            if once and current.includes(marks):
                return
            if (
                not once
                and current.number != base.number
                and self._overtaken(base, current, added)
            ):
                raise WriteConflictError(
                    f"{self.path} was rewritten after version {base.number} was read"
                )
            folders = sorted(added.union(current.folders) - removed)
            manifest = {"folders": folders, "marks": {**current.marks, **(marks or {})}}
            with suppress(FileExistsError):
                self._folder.publish_text(
                    f"_versions/{current.number + 1:012}.json",
                    json.dumps(manifest, indent=1),
                )
                return
        raise WriteConflictError(
            f"other jobs kept taking the next version of {self.path}"
        )

    def _overtaken(
        self, base: TableVersion, current: TableVersion, added: set[str]
    ) -> bool:
        """Return whether a concurrent job removed folders of `base` or rewrote a partition this commit modifies."""
        base_folders = self._version(
            f"{base.number:012}.json" if base.number else None
        ).folders
        modified_partitions = {
            folder.partition("/")[2] for folder in added.union(base.folders)
        }
        concurrent_writes = (
            folder.partition("/")
            for folder in set(current.folders).difference(base_folders)
        )
        rewritten = any(
            write_dir.endswith(_REWRITE) and partition in modified_partitions
            for write_dir, _, partition in concurrent_writes
        )
        return rewritten or not set(base.folders).issubset(current.folders)

    def _version(self, file_name: str | None) -> TableVersion:
        if file_name is None:
            return TableVersion(self)
        manifest = json.loads(self._folder.read_text(f"_versions/{file_name}"))
        return TableVersion(
            self,
            int(file_name.removesuffix(".json")),
            tuple(manifest["folders"]),
            manifest["marks"],
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        spec = self.spec
        rows = rows.select(*spec.schema.names).to(spec.schema)
        if not spec.date_column:
            return rows
        return rows.withColumn(
            spec.date_column, utc_date(column_as_timestamp(rows, spec.time_column))
        )

    def _write(
        self, rows: DataFrame, write_type: str, regroup: bool = True
    ) -> list[str]:
        started_at = datetime.now(UTC)
        write_dir = (
            f"{_write_prefix(started_at)}-{started_at:%f}{uuid4().hex}-{write_type}"
        )
        rows = self._laid_out(rows)
        partition_columns = [self.spec.date_column] if self.spec.date_column else []
        if regroup and partition_columns:
            # Unlike repartitioning, rebalancing splits skewed dates across tasks and coalesces small ones.
            rows = rows.hint("rebalance", *partition_columns)
        sorted_df = rows.sortWithinPartitions(*partition_columns, *self.spec.sorted_by)
        build_parquet_writer(sorted_df).partitionBy(*partition_columns).parquet(
            f"{self.path}/{write_dir}"
        )
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.spec.date_column:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self._folder.names(write_dir)
            if name.startswith(self.spec.date_column)
        ]


def _write_prefix(started_at: datetime) -> str:
    """Return a prefix that sorts chronologically, since object stores have no reliable folder modification time."""
    return f"write={to_utc(started_at):%Y%m%dT%H%M%SZ}"

"""Upserts, compaction and retention. Each operation is atomic per table and safe to rerun."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from netweir.operators.frames import filter_time_window
from netweir.operators.versions import latest_version
from netweir.session import run_concurrently
from netweir.sources.store import TABLES, Store
from netweir.sources.table import Table, TableVersion
from netweir.timerange import DAY, EPOCH, SECOND, TimeRange, epoch_seconds, round_down

_EXPIRED_BEFORE = "expired_before"


def upsert(
    table: Table,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    version: Sequence[str] = ("updated_at",),
) -> None:
    """Merge `updates_df` into the table, keeping the latest row per key."""
    current = table.current()
    table.replace(
        current,
        latest_version(current.read().unionByName(updates_df), key_columns, version),
    )


def compact(
    table: Table, key_columns: Sequence[str], version: Sequence[str] = ("updated_at",)
) -> None:
    """Deduplicate a table written by appends, such as the inventory or a rollup, keeping the latest row per key."""
    current = table.current()
    if current.folders:
        table.replace(current, latest_version(current.read(), key_columns, version))


def compact_small_writes(table: Table, tolerated: int = 8) -> None:
    """Compact each date partition, or the whole table if unpartitioned, that has more than `tolerated` appends."""
    fragmented = table.current()
    if table.spec.date_column:
        fragmented = fragmented.on(
            {
                day
                for day, count in Counter(fragmented.dates).items()
                if count > tolerated
            }
        )
    if len(fragmented.folders) > tolerated:
        table.replace(fragmented, fragmented.read())


def compact_increments(table: Table) -> None:
    """Compact date partitions that have incremental writes so they no longer require merge-on-read."""
    current = table.current()
    if unmerged_dates := current.unmerged_dates:
        table.replace(current.on(unmerged_dates), current.on(unmerged_dates).read())


def retention_range(as_of: datetime, days: int) -> TimeRange:
    """Return the range of timestamps less than `days` days old at `as_of`, at one-second precision."""
    return TimeRange(start=round_down(as_of - days * DAY, SECOND) + SECOND)


def expire(table: Table, as_of: datetime, days: int | None = None) -> bool:
    """Remove rows at least `days` days old at `as_of`, at one-second precision. Return True if any were removed.

    Fully expired date partitions are dropped without a scan. Only the boundary partition is rewritten, with no shuffle.
    """
    current = table.current()
    if not current.folders:
        return False
    retained_range = retention_range(
        as_of, table.spec.retention_days if days is None else days
    )
    expired_range = TimeRange(end=retained_range.start)
    if column := table.spec.expires_by:
        affected = current.holding(
            lambda df: filter_time_window(df, expired_range, column)
        )
        retained_df = filter_time_window(affected.read(), retained_range, column)
        has_expired = bool(affected.folders)
    else:
        affected = current.during(expired_range)
        retained_df = affected.read(retained_range)
        has_expired = affected.folders and (
            affected != affected.during(retained_range)
            or not affected.read(expired_range).isEmpty()
        )
    if not has_expired:
        return False
    cutoff_seconds = max(
        epoch_seconds(retained_range.start), affected.marks.get(_EXPIRED_BEFORE, 0)
    )
    table.replace(
        affected, retained_df, marks={_EXPIRED_BEFORE: cutoff_seconds}, regroup=False
    )
    return True


def apply_retention(store: Store, as_of: datetime) -> dict[str, bool]:
    """Expire rows in every table that has a retention period and return, per table, whether any were removed."""
    names = [name for name, spec in TABLES.items() if spec.retention_days]
    return dict(
        zip(
            names,
            run_concurrently(
                store.spark,
                (partial(expire, store.table(name), as_of) for name in names),
            ),
        )
    )


def stored_paths(store: Store) -> set[str]:
    """Return the folders referenced by current table versions. Any that a job drops from this set await deletion."""
    return {
        f"{table.path}/{folder}"
        for table in map(store.table, TABLES)
        for folder in table.current().folders
    }


def expired_before(version: TableVersion) -> datetime | None:
    """Return the cutoff before which `expire` removed rows from this table, or None if it never has."""
    return (
        EPOCH + version.marks[_EXPIRED_BEFORE] * SECOND
        if _EXPIRED_BEFORE in version.marks
        else None
    )

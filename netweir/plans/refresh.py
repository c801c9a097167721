"""Refresh the stored rollups by recomputing buckets from raw flows.

Rollups are retained longer than raw flows, so buckets whose flows have fully or partially expired are never modified.
"""

import operator
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from netweir.functions.times import timestamp_lit
from netweir.operators.frames import filter_time_window
from netweir.operators.health import rollup_summary
from netweir.operators.labels import Directory
from netweir.operators.rollups import (
    CONVERSATIONS,
    DAILY,
    FIVE_MINUTES,
    GRAINS,
    HOURLY,
    Grain,
    label_rollup,
    rollup,
    sibling_rollups,
)
from netweir.plans.maintenance import expire, retention_range
from netweir.plans.snapshot import Snapshot, StoreSnapshot
from netweir.session import run_concurrently
from netweir.sources.store import Store
from netweir.timerange import ALL_TIME, DAY, HOUR, TimeRange, round_down, round_up


def refresh_rollups(
    source: Snapshot,
    store: Store,
    hours: int = 36,
    hourly_days: int = 14,
    daily_days: int = 60,
    skip_daily: bool = False,
) -> None:
    """Overwrite the buckets in each rollup's lookback window to pick up late-arriving flows and renamed devices.

    Only flows received and inventory updated up to `source.as_of` are read, so the refresh is idempotent.
    A rollup that has never been written is built in full.
    """
    lookbacks = {
        FIVE_MINUTES: hours * HOUR,
        CONVERSATIONS: hours * HOUR,
        HOURLY: hourly_days * DAY,
    }
    if not skip_daily:
        lookbacks[DAILY] = daily_days * DAY
    as_of_range = TimeRange.through(source.as_of)
    directory = Directory(
        filter_time_window(source.inventory, as_of_range, "updated_at")
    )
    buckets = {
        grain: TimeRange(round_down(source.as_of - lookback, grain.width))
        for grain, lookback in lookbacks.items()
    }
    buckets |= {
        grain: ALL_TIME
        for grain in lookbacks
        if not store.table(grain.table).current().number
    }
    _recompute(source, store, directory, buckets, as_of_range)


def refresh_after_expiry(
    store: Store, as_of: datetime, retention_days: int | None = None, **lookbacks
) -> None:
    """Expire stored flows, then run `refresh_rollups` on the remaining flows, excluding the expired time range."""
    flows_table = store.table("flows")
    days = flows_table.spec.retention_days if retention_days is None else retention_days
    expire(flows_table, as_of, days)
    source = StoreSnapshot(store, as_of)
    source.complete_from = (
        retention_range(as_of, days) & TimeRange(start=source.complete_from)
    ).start
    refresh_rollups(source, store, **lookbacks)


def rebuild_rollups(source: Snapshot, store: Store) -> None:
    """Recompute all four rollups from all available flows, for example after an import."""
    _recompute(source, store, source.devices, dict.fromkeys(GRAINS, ALL_TIME), ALL_TIME)


def append_conversations(
    source: Snapshot, store: Store, since: datetime | None = None
) -> None:
    """Append a new version of the conversation buckets from `since` onward, for append-only stores.

    To get the latest version of each key, read the table through `conversation_view` or compact it.
    """
    recent_range = TimeRange(start=since)
    as_of_range = TimeRange.through(source.as_of)
    directory = Directory(
        filter_time_window(source.inventory, as_of_range, "updated_at")
    )
    rollup_df = rollup(
        source.flows(recent_range & as_of_range),
        CONVERSATIONS,
        recent_range & CONVERSATIONS.buckets_as_of(source.as_of),
    )
    df = label_rollup(rollup_df, CONVERSATIONS, directory).withColumn(
        "updated_at", timestamp_lit(source.as_of)
    )
    store.table(CONVERSATIONS.table).append(df, in_time_order=False)


def stored_rollup_summary(
    store: Store | StoreSnapshot, *group_by: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the `rollup_summary` of the four stored rollups.

    If `as_of` is given, also group by `is_current`, which flags the buckets visible at that time.
    """

    def read_rollup(grain: Grain) -> DataFrame:
        df = store.table(grain.table).read()
        return (
            df.withColumn(
                "is_current", grain.buckets_as_of(as_of).holds(df.bucket_start)
            )
            if as_of
            else df
        )

    return rollup_summary(
        {grain.name: read_rollup(grain) for grain in GRAINS},
        *group_by,
        *(["is_current"] if as_of else []),
    )


def _recompute(
    source: Snapshot,
    store: Store,
    directory: Directory,
    buckets: Mapping[Grain, TimeRange],
    received: TimeRange,
) -> None:
    """Recompute and overwrite the given buckets of each rollup. All rollups share a single shuffle of the flows."""
    if cutoff := source.complete_from:
        buckets = {
            grain: time_range & TimeRange(start=round_up(cutoff, grain.width))
            for grain, time_range in buckets.items()
        }
    stale = {
        grain: store.table(grain.table).current().during(time_range)
        for grain, time_range in buckets.items()
    }

    def prepare_write(grain: Grain, rollup_df: DataFrame) -> Callable[[], None]:
        df = label_rollup(rollup_df, grain, directory).withColumn(
            "updated_at", timestamp_lit(source.as_of)
        )
        if start := buckets[grain].start:
            # Date partitions are overwritten in full, so preserve the first partition's buckets before `start`.
            df = df.unionByName(stale[grain].read(TimeRange(end=start)))
        # Skip repartitioning: the aggregates are evenly distributed, and labels would make a second shuffle larger.
        return partial(
            store.table(grain.table).replace, stale[grain], df, regroup=False
        )

    flows = source.flows(reduce(operator.or_, buckets.values()) & received)
    visible_buckets = {
        grain: time_range & grain.buckets_as_of(source.as_of)
        for grain, time_range in buckets.items()
    }
    rollups = sibling_rollups(
        flows,
        visible_buckets,
        spread_if_received=buckets[FIVE_MINUTES] | buckets[CONVERSATIONS],
    )
    # Label first so the directory is initialized once and shared. Otherwise each writer thread would build its own.
    writes = [prepare_write(grain, rollup_df) for grain, rollup_df in rollups.items()]
    run_concurrently(store.spark, writes)

"""Incrementally maintain the four rollups by adding each batch to its time buckets.

A batch's cost depends on its own size, because its aggregates are stored as increments and merged on read. Five-minute
buckets are populated only once processing time reaches them, so a flow that extends into the future is buffered in
`flows_ahead` until its remaining slices are due.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.times import timestamp_lit
from netweir.operators.labels import Directory
from netweir.operators.rollups import (
    GRAINS,
    SPREAD_GRAINS,
    Grain,
    bucketed,
    merge_rollup_rows,
    label_rollup,
)
from netweir.operators.slices import add_flow_interval
from netweir.schemas import FUTURE_FLOWS
from netweir.session import run_concurrently
from netweir.sources.store import Store
from netweir.sources.table import CommitMarkers, TableVersion
from netweir.streaming.batches import for_each_batch, with_heartbeat
from netweir.timerange import EPOCH, SECOND, TimeRange, epoch_seconds, now, to_utc

_SLICED_UNTIL_MARKER = "sliced_until"


def stream_rollups(
    flows: DataFrame,
    store: Store,
    every: str | None = None,
    clock: Callable[[], datetime] = now,
    read_inventory: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Add incoming flows to the stored rollups. The inventory, by default the store's, is reloaded for each batch.

    All state lives in the tables, so there is no watermark and late or future-dated records are never dropped.
    """
    read_inventory = read_inventory or store.table("device_inventory").read

    def process_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        pending = store.table("flows_ahead").current()
        as_of = to_utc(clock())
        if pending.includes(marks):
            return
        if not batch_df.isEmpty():
            _add_batch(
                batch_df,
                pending,
                store,
                Directory(read_inventory()),
                as_of,
                marks,
                GRAINS,
            )
        elif as_of >= _get_sliced_until(pending) and not pending.read().isEmpty():
            _add_batch(
                batch_df,
                pending,
                store,
                Directory(read_inventory()),
                as_of,
                marks,
                SPREAD_GRAINS,
            )

    return for_each_batch(
        with_heartbeat(flows.select(*FUTURE_FLOWS.names)),
        store.checkpoint("rollups"),
        process_batch,
        every,
    )


def _add_batch(
    flows: DataFrame,
    pending: TableVersion,
    store: Store,
    directory: Directory,
    as_of: datetime,
    marks: CommitMarkers,
    grains: Sequence[Grain],
) -> None:
    """Add a batch to each rollup. Per-table high-water marks keep retries idempotent even with a later `as_of`."""

    def update_rollup(grain: Grain) -> None:
        table = store.table(grain.table)
        current = table.current()
        if current.includes(marks):
            return
        if grain.spread:
            due_range = grain.buckets_as_of(as_of).whole_buckets(grain.width)
            sliced_until = _get_sliced_until(current)
            bucket_range = TimeRange(due_range.start, max(due_range.end, sliced_until))
            df = bucketed(flows, grain, bucket_range).union(
                bucketed(
                    pending.read(), grain, bucket_range & TimeRange(start=sliced_until)
                )
            )
            table_marks = {
                **marks,
                _SLICED_UNTIL_MARKER: epoch_seconds(bucket_range.end),
            }
        else:
            df, table_marks = bucketed(flows, grain), marks
        table.add(
            label_rollup(merge_rollup_rows(df, grain), grain, directory).withColumn(
                "updated_at", timestamp_lit(as_of)
            ),
            table_marks,
        )

    run_concurrently(store.spark, (partial(update_rollup, grain) for grain in grains))
    min_sliced_until = min(
        _get_sliced_until(store.table(grain.table).current()) for grain in SPREAD_GRAINS
    )
    remaining_flows = add_flow_interval(pending.read().unionByName(flows)).filter(
        F.col("span_end") > timestamp_lit(min_sliced_until)
    )
    pending.table.replace(
        pending,
        remaining_flows,
        marks={**marks, _SLICED_UNTIL_MARKER: epoch_seconds(min_sliced_until)},
    )


def _get_sliced_until(version: TableVersion) -> datetime:
    """Return the table's high-water mark: the start of the first bucket not yet populated from earlier flows."""
    return EPOCH + version.marks.get(_SLICED_UNTIL_MARKER, 0) * SECOND

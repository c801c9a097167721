"""Streaming detection of exporter outages."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from netweir.operators.sessions import exporter_activity, exporter_silences
from netweir.sources.store import Store
from netweir.sources.table import CommitMarkers
from netweir.streaming.batches import for_each_batch, with_heartbeat
from netweir.timerange import now


def stream_exporter_outages(
    flows: DataFrame,
    store: Store,
    every: str | None = None,
    clock: Callable[[], datetime] = now,
) -> StreamingQuery:
    """Keep `exporter_silences` up to date. A late record splits or removes the outage it falls into.

    Outages are recomputed at every trigger, even without new data, so an outage of all exporters is also detected.
    A future-dated record takes effect once `clock` reaches its timestamp.

    The state is one row per contiguous activity interval, so it grows with outage count rather than traffic volume.
    Merging a batch into the intervals is idempotent.
    """
    activity_table = store.table("exporter_activity")
    outages_table = store.table("exporter_silences")

    def process_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        as_of = clock()
        snapshot = activity_table.current()
        if not batch_df.isEmpty():
            activity_table.replace(
                snapshot, exporter_activity(batch_df, snapshot.read()), marks=marks
            )
        outages_table.replace(
            outages_table.current(), exporter_silences(activity_table.read(), as_of)
        )

    return for_each_batch(
        with_heartbeat(flows),
        store.checkpoint("exporter_silences"),
        process_batch,
        every,
    )

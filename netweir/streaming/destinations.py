"""Alerts for external services that a device has not contacted in the previous 14 days.

The state is each conversation's first-seen and last-seen time per day. More data can invalidate an alert but never
restore one, so a batch only has to add alerts for its own hours and retract the later alerts that it invalidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.traffic import is_outbound
from netweir.operators.frames import CONVERSATION_KEY
from netweir.operators.novelty import HISTORY_WINDOW
from netweir.operators.rollups import DAILY, HOURLY, rollup
from netweir.sources.scratch import materialize
from netweir.sources.store import Store
from netweir.sources.table import CommitMarkers, dates_of
from netweir.streaming.batches import for_each_batch
from netweir.timerange import DAY, MICROSECOND


def stream_new_destinations(
    flows: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Keep `destination_alerts` up to date. Late records update an alert's totals or retract it."""

    def process_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        update_alerts(batch_df, store, marks)

    return for_each_batch(
        flows.filter(is_outbound()),
        store.checkpoint("destination_alerts"),
        process_batch,
        every,
    )


def update_alerts(
    outbound_flows: DataFrame, store: Store, marks: CommitMarkers
) -> None:
    """Update the state and alerts from outbound flows. Stored rows are rewritten only to retract an alert.

    Most conversations match activity from the same or previous day. Older partitions are read only for the rest.
    """
    history_table = store.table("contact_days")
    alerts_table = store.table("destination_alerts")
    hourly_df = materialize(rollup(outbound_flows, HOURLY))
    if not (dates := dates_of(hourly_df, "bucket_start")):
        return
    history_table.add(rollup(outbound_flows, DAILY), marks)

    later_alerts = alerts_table.current().on(
        {
            day + offset * DAY
            for day in dates
            for offset in range(HISTORY_WINDOW.days + 1)
        }
    )
    affected = later_alerts.touched_by(
        _join_prior_activity(later_alerts.read(), hourly_df, "left_semi")
    )
    if affected.folders:
        alerts_table.replace(
            affected, _join_prior_activity(affected.read(), hourly_df, "left_anti")
        )

    recent_dates, history_dates = (
        {day - offset * DAY for day in dates for offset in range(lookback + 1)}
        for lookback in (1, HISTORY_WINDOW.days)
    )
    new_df = hourly_df
    for state in (
        history_table.current().on(recent_dates),
        history_table.current().on(history_dates - recent_dates),
    ):
        if state.folders and not new_df.isEmpty():
            new_df = materialize(
                _join_prior_activity(
                    new_df,
                    state.read().join(new_df, list(CONVERSATION_KEY), "left_semi"),
                    "left_anti",
                )
            )
    alerts_table.add(new_df, marks)


def _join_prior_activity(
    hourly_df: DataFrame, activity_df: DataFrame, how: str
) -> DataFrame:
    """Join hourly rows to the same conversation's hourly or daily activity in the preceding 14 days."""
    join_key = F.struct(*CONVERSATION_KEY)
    start_micros = F.unix_micros("bucket_start")
    history_df = activity_df.select(join_key, "first_seen", "last_seen").toDF(
        "contact", "first", "last"
    )
    in_lookback = (F.unix_micros("first") < start_micros) & (
        F.unix_micros("last") >= start_micros - HISTORY_WINDOW // MICROSECOND
    )
    return hourly_df.join(history_df, (join_key == F.col("contact")) & in_lookback, how)

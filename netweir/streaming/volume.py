"""Streaming volume alerts that compare incoming traffic with nightly baselines.

The state is each device's hourly byte count and the nightly baselines. Both are stored tables bounded by retention.
Within the retention period, a late record is counted and evaluated against the baselines for its event date.
"""

from collections.abc import Callable, Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.times import hour_of_day, timestamp_lit
from netweir.functions.traffic import from_inside
from netweir.operators.baselines import (
    MIN_ANOMALY_BYTES,
    hourly_baseline,
    is_volume_anomaly,
)
from netweir.operators.rollups import HOURLY, bucketed, source_totals
from netweir.plans.maintenance import upsert
from netweir.schemas import VOLUME_ALERTS
from netweir.sources.scratch import materialize
from netweir.sources.store import Store
from netweir.sources.table import CommitMarkers, TableVersion, dates_of
from netweir.streaming.batches import for_each_batch
from netweir.timerange import TimeRange, start_of_day, now, to_utc

_ALERT_KEY = ["src_addr", "bucket_start"]


def learn_baselines(
    read_history: Callable[[], DataFrame], store: Store, day: date
) -> None:
    """Compute and store baselines from the hourly rollup before `day`, once per day so that restarts reuse them."""
    table = store.table("nightly_baselines")
    marks = {"learned_for_day": day.toordinal()}
    if not table.current().includes(marks):
        baselines_df = hourly_baseline(
            read_history(), start_of_day(day)
        ).withColumnRenamed("buckets", "baseline_buckets")
        table.append(
            baselines_df.withColumn("valid_from", timestamp_lit(start_of_day(day))),
            marks,
        )


def stream_volume_alerts(
    flows: DataFrame,
    store: Store,
    every: str | None = None,
    clock: Callable[[], datetime] = now,
    read_history: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Upsert each anomalous device-hour, with its running total, into `volume_alerts`.

    Each day's first batch computes new baselines from `read_history`, by default the store's hourly rollup. An hour
    is evaluated against the latest baselines valid at its start, so hours before the first baseline date are ignored.
    """
    read_history = read_history or store.table(HOURLY.table).read
    hourly_table = store.table("device_hours")

    def process_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        today = to_utc(clock()).date()
        learn_baselines(read_history, store, today)
        baselines = store.table("nightly_baselines").current()
        monitored_range = TimeRange(start=start_of_day(min([today, *baselines.dates])))
        batch_totals = materialize(
            source_totals(bucketed(batch_df, HOURLY, monitored_range)).select(
                *_ALERT_KEY, "bytes"
            )
        )
        if not (dates := dates_of(batch_totals, "bucket_start")):
            return
        hourly_table.add(batch_totals, marks)
        updated_totals = (
            hourly_table.current()
            .on(dates)
            .read()
            .join(batch_totals, _ALERT_KEY, "left_semi")
        )
        alerts_df = materialize(
            _find_volume_anomalies(updated_totals, baselines, dates)
        )
        if not alerts_df.isEmpty():
            # Totals increase monotonically, so the largest is the latest and retries are idempotent.
            upsert(
                store.table("volume_alerts"), alerts_df, _ALERT_KEY, version=["bytes"]
            )

    return for_each_batch(
        flows.filter(from_inside()),
        store.checkpoint("volume_alerts"),
        process_batch,
        every,
    )


def _find_volume_anomalies(
    totals: DataFrame, baselines: TableVersion, dates: Collection[date]
) -> DataFrame:
    """Return the anomalous device-hours on `dates`, each joined to the baseline in effect at the time."""
    baseline_dates = {
        max(
            (
                baseline_date
                for baseline_date in baselines.dates
                if baseline_date <= day
            ),
            default=day,
        )
        for day in dates
    }
    baseline_starts = F.array(
        *(
            timestamp_lit(start_of_day(baseline_date))
            for baseline_date in sorted(baseline_dates)
        )
    )
    valid_from = F.array_max(
        F.filter(baseline_starts, lambda start: start <= F.col("bucket_start"))
    )
    join_columns = {
        "hour_of_day": hour_of_day("bucket_start"),
        "valid_from": valid_from,
    }
    candidates_df = totals.filter(F.col("bytes") > MIN_ANOMALY_BYTES).withColumns(
        join_columns
    )
    joined_df = (
        baselines.on(baseline_dates)
        .read()
        .join(candidates_df, ["src_addr", *join_columns])
    )
    return joined_df.filter(is_volume_anomaly()).select(*VOLUME_ALERTS.names)

"""Monitoring checks that compare current and historical traffic. Each reads only the snapshot range it needs."""

from pyspark.sql import DataFrame

from netweir.operators import baselines, health, novelty
from netweir.operators.rollups import DAILY, FIVE_MINUTES, HOURLY, ROLLUP_LABELS
from netweir.plans.snapshot import Snapshot
from netweir.timerange import TimeRange


def pipeline_health(snapshot: Snapshot) -> DataFrame:
    """Summarize recent record counts, active exporters and ingest lag."""
    return health.pipeline_health(
        snapshot.flows(TimeRange.after(snapshot.as_of - health.LAG_WINDOW)),
        snapshot.as_of,
    )


def hourly_baseline(snapshot: Snapshot) -> DataFrame:
    """Return baseline traffic per device and hour of day, with device labels."""
    baseline = baselines.hourly_baseline(snapshot.traffic(HOURLY), snapshot.as_of)
    return snapshot.devices.label(baseline, after="hour_of_day", src=ROLLUP_LABELS)


def daily_baseline(snapshot: Snapshot) -> DataFrame:
    """Return baseline daily traffic per device, with device labels."""
    baseline = baselines.daily_baseline(snapshot.traffic(DAILY), snapshot.as_of)
    return snapshot.devices.label(baseline, after="src_addr", src=ROLLUP_LABELS)


def baseline_coverage(
    snapshot: Snapshot, min_buckets: int = baselines.MIN_BASELINE_BUCKETS
) -> DataFrame:
    """Summarize how much history is available for the hourly baselines."""
    return baselines.baseline_coverage(
        baselines.hourly_baseline(snapshot.traffic(HOURLY), snapshot.as_of), min_buckets
    )


def current_vs_baseline(snapshot: Snapshot) -> DataFrame:
    """Compare each device's current-hour traffic with its baseline and add device labels."""
    comparison = baselines.current_vs_baseline(
        snapshot.traffic_at_hour(snapshot.as_of.hour), snapshot.as_of
    )
    return snapshot.devices.label(comparison, after="src_addr", src=ROLLUP_LABELS)


def new_ports(snapshot: Snapshot) -> DataFrame:
    """Return ports used in the last hour but not in the preceding 14 days, with device names."""
    return snapshot.devices.label(
        novelty.new_ports(*_recent_and_history(snapshot)),
        after="dst_port",
        src=["name"],
    )


def new_external_destinations(snapshot: Snapshot) -> DataFrame:
    """Return external services contacted in the last hour but not in the preceding 14 days, with device names."""
    destinations = novelty.new_external_destinations(*_recent_and_history(snapshot))
    return snapshot.devices.label(
        destinations, after="dst_port", src=["name"], dst=["name"]
    )


def _recent_and_history(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    return (
        snapshot.traffic(FIVE_MINUTES, novelty.recent_buckets(snapshot.as_of)),
        snapshot.traffic(HOURLY, novelty.history_buckets(snapshot.as_of)),
    )

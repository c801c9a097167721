"""Queries for per-device traffic baselines and anomaly detection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from netweir.operators import baselines
from netweir.operators.frames import CONVERSATION_KEY
from netweir.operators.novelty import top_novelties
from netweir.operators.rollups import HOURLY
from netweir.plans import watch
from netweir.queries.inputs import AS_OF, create_landing_snapshot

_RECENT_COLUMNS = ("recent_bytes", "recent_flows")


def hourly_baseline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return baseline traffic per internal device and hour of day."""
    return watch.hourly_baseline(create_landing_snapshot(spark, data_dir, as_of))


def daily_baseline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return baseline daily traffic per internal device."""
    return watch.daily_baseline(create_landing_snapshot(spark, data_dir, as_of))


def baseline_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize whether the hourly baselines have enough history to be reliable."""
    return watch.baseline_coverage(create_landing_snapshot(spark, data_dir, as_of))


def current_vs_baseline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each internal device's current-hour traffic with its baseline for that hour of day."""
    return watch.current_vs_baseline(create_landing_snapshot(spark, data_dir, as_of))


def baseline_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 25 devices by the ratio of current-hour bytes to their own 95th percentile."""
    ranked = baselines.rank_devices_against_baseline(
        current_vs_baseline(spark, data_dir, as_of), limit=25
    )
    return ranked.select(
        "src_addr",
        "rank_no",
        "src_name",
        "bytes",
        "baseline_buckets",
        "p95_bytes",
        "ratio_to_p95",
    )


def volume_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return devices whose bytes sent in the current hour far exceed a baseline with sufficient history."""
    anomalies = baselines.volume_anomalies(current_vs_baseline(spark, data_dir, as_of))
    return anomalies.select(
        "src_addr",
        "rank_no",
        "src_name",
        "bytes",
        "flows",
        "baseline_buckets",
        "avg_bytes",
        "p95_bytes",
    )


def volume_anomaly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that the volume anomaly rule would have raised over the full history."""
    return baselines.backtest_volume_anomalies(
        create_landing_snapshot(spark, data_dir).traffic(HOURLY)
    )


def new_ports(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return destination ports that a device used in the last hour but not in the preceding 14 days."""
    return watch.new_ports(create_landing_snapshot(spark, data_dir, as_of))


def new_external_destinations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return external services that a device contacted in the last hour but not in the preceding 14 days."""
    return watch.new_external_destinations(
        create_landing_snapshot(spark, data_dir, as_of)
    )


def top_new_ports(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 10 significant new ports by bytes."""
    ranked = top_novelties(
        new_ports(spark, data_dir, as_of), limit=10, significant_only=True
    )
    return ranked.select(
        "src_addr", "proto", "dst_port", "rank_no", "src_name", *_RECENT_COLUMNS
    )


def top_new_destinations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 10 significant new external services by bytes."""
    ranked = top_novelties(
        new_external_destinations(spark, data_dir, as_of),
        limit=10,
        significant_only=True,
    )
    return ranked.select(
        *CONVERSATION_KEY, "rank_no", "src_name", "dst_name", *_RECENT_COLUMNS
    )

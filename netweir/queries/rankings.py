"""Top-N traffic rankings by endpoint, conversation and port."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from netweir.operators import toplists
from netweir.operators.frames import MEASURES, union_with_label, with_readable_sizes
from netweir.operators.health import HEALTH_WINDOW
from netweir.operators.novelty import recent_buckets
from netweir.operators.rollups import FIVE_MINUTES
from netweir.queries.inputs import AS_OF, read_landing_table, create_landing_snapshot
from netweir.timerange import DAY, HOUR, TimeRange


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sources by bytes sent."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return with_readable_sizes(toplists.top_talkers(snapshot.flows(), snapshot.devices))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 destinations by bytes received, with their owners."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return toplists.top_destinations(snapshot.flows(), snapshot.directory)


def top_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unidirectional conversations by bytes."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return toplists.top_conversations(snapshot.flows(), snapshot.directory)


def top_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 destination ports by bytes, with distinct source and destination counts."""
    return toplists.top_ports(read_landing_table(spark, data_dir, "flows"))


def large_outbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 transfers from internal devices to external hosts by bytes."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return toplists.large_outbound(snapshot.flows(), snapshot.directory)


def nonstandard_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 outbound conversations on nonstandard ports by bytes."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return toplists.nonstandard_ports(snapshot.flows(), snapshot.directory)


def ssh_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 SSH connections by bytes."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return toplists.ssh_activity(snapshot.flows(), snapshot.directory)


def top_internal_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 internal devices by bytes sent, with device type and vendor."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return toplists.top_internal_sources(snapshot.flows(), snapshot.devices)


def top_internal_sources_1h(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return `top_internal_sources` for flows received in the last hour, with human-readable sizes."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return with_readable_sizes(
        toplists.top_internal_sources(
            snapshot.flows(TimeRange(start=as_of - HOUR)), snapshot.devices
        )
    )


def high_flow_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 internal devices by flow count."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return toplists.high_flow_sources(snapshot.flows(), snapshot.devices)


def quic_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 internal devices by QUIC bytes sent."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return toplists.quic_by_device(snapshot.flows(), snapshot.devices)


def recent_top_devices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 10 internal devices by bytes sent in the last hour, prorating flows over their duration."""
    snapshot = create_landing_snapshot(spark, data_dir, as_of)
    return toplists.recent_top_devices(
        snapshot.traffic(FIVE_MINUTES, recent_buckets(as_of)), snapshot.devices
    )


def live_endpoints_15m(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return traffic totals for every source and destination seen in the last 15 minutes."""
    snapshot = create_landing_snapshot(spark, data_dir)
    recent_flows = snapshot.flows(TimeRange.after(as_of - HEALTH_WINDOW))
    src_totals, dst_totals = (
        toplists.endpoint_totals(recent_flows, snapshot.devices, side).toDF(
            "addr", "name", *MEASURES
        )
        for side in ("src", "dst")
    )
    return union_with_label("side", {"source": src_totals, "destination": dst_totals})


def newest_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 flow records, with source and destination names."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return toplists.recent_flows(snapshot.flows(), snapshot.directory)


def active_devices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every internal device that sent traffic in the last day, ranked by bytes."""
    return toplists.active_devices(
        create_landing_snapshot(spark, data_dir).flows(TimeRange(start=as_of - DAY))
    )


def device_external_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 external destinations by bytes for each internal device."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return toplists.device_external_destinations(snapshot.flows(), snapshot.directory)


def device_top_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 conversations by bytes for each internal device, in either direction."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return toplists.device_top_conversations(snapshot.flows(), snapshot.directory)

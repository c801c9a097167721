"""Build the datasets for the five dashboards.

Each job computes its panels from a single snapshot, writes them as JSON Lines to `<path>/<panel>` and returns
DataFrames that read the output. Rendering is left to downstream consumers. The time range is not cached: scanning
a few columns and date partitions per panel is cheaper than populating a cache.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweir.operators import health, mixes, series, toplists
from netweir.operators.baselines import rank_devices_against_baseline
from netweir.operators.frames import device_scope, with_readable_sizes
from netweir.operators.inventory import inventory_current
from netweir.operators.novelty import top_novelties
from netweir.operators.rollups import CONVERSATIONS, SPREAD_GRAINS, Grain
from netweir.plans import watch
from netweir.plans.snapshot import Snapshot
from netweir.session import cached, run_concurrently
from netweir.sources.exports import result_export
from netweir.timerange import HOUR, TimeRange

Panels = dict[str, DataFrame]


def overview_dashboard(snapshot: Snapshot, window: TimeRange, path: str) -> Panels:
    """Publish traffic volumes, top endpoints and top conversations for `window`."""
    flows = snapshot.flows(window)
    directory = snapshot.directory
    panels = {
        "throughput_series": series.throughput_series(
            snapshot.traffic(CONVERSATIONS, window)
        ),
        "collector_series": series.collector_series(flows),
        "top_talkers": toplists.top_talkers(flows, directory, 10, prefer_owner=True),
        "top_destinations": toplists.top_destinations(flows, directory, 10),
        "top_ports": toplists.top_ports(flows, 20),
        "top_internal_sources": toplists.top_internal_sources(flows, directory, 20),
        "top_conversations": toplists.top_conversations(flows, directory, 25),
        "large_outbound": toplists.large_outbound(flows, directory, 25),
        "nonstandard_ports": toplists.nonstandard_ports(flows, directory, 25),
        "ssh_activity": toplists.ssh_activity(
            flows, directory, 25, merge_protocols=True
        ),
        "newest_flows": toplists.recent_flows(flows, directory, 50),
        "inventory_current": inventory_current(snapshot.inventory),
    }
    return publish(panels, path)


def security_dashboard(snapshot: Snapshot, window: TimeRange, path: str) -> Panels:
    """Publish potentially suspicious traffic in `window`, plus new or above-baseline activity at `snapshot.as_of`."""
    flows = snapshot.flows(window)
    directory = snapshot.directory
    panels = {
        "current_vs_baseline": rank_devices_against_baseline(
            watch.current_vs_baseline(snapshot), 25
        ),
        "new_external_destinations": top_novelties(
            watch.new_external_destinations(snapshot), 50
        ),
        "new_ports": top_novelties(watch.new_ports(snapshot), 50),
        "large_outbound": toplists.large_outbound(flows, directory, 50),
        "nonstandard_ports": toplists.nonstandard_ports(flows, directory, 50),
        "ssh_activity": toplists.ssh_activity(flows, directory, 50),
        "high_flow_sources": toplists.high_flow_sources(flows, snapshot.devices, 25),
        "quic_by_device": toplists.quic_by_device(flows, snapshot.devices, 25),
    }
    return publish(panels, path)


def device_dashboard(
    snapshot: Snapshot, window: TimeRange, path: str, device: str
) -> Panels:
    """Publish the drill-down panels for a single device address."""
    flows = device_scope(snapshot.flows(window), device)
    directory = snapshot.directory
    rollups = (
        device_scope(snapshot.traffic(grain, window), device, grain.ends)
        for grain in SPREAD_GRAINS
    )
    filter_by_src = partial(device_scope, device=device, ends=("src",))
    panels = {
        "device_throughput_series": series.device_throughput_series(*rollups).filter(
            F.col("device_addr") == device
        ),
        "collector_series": series.collector_series(flows),
        "current_vs_baseline": filter_by_src(watch.current_vs_baseline(snapshot)),
        "device_external_destinations": toplists.device_external_destinations(
            filter_by_src(flows), directory, 25
        ),
        "top_conversations": toplists.top_conversations(flows, directory, 25),
        "top_ports": toplists.top_ports(filter_by_src(flows), 20),
        "new_external_destinations": top_novelties(
            filter_by_src(watch.new_external_destinations(snapshot)), 25
        ),
        "ssh_activity": toplists.ssh_activity(flows, directory, 25),
    }
    return publish(panels, path)


def health_dashboard(snapshot: Snapshot, window: TimeRange, path: str) -> Panels:
    """Publish freshness metrics for flows, exporters, inventory and rollups. `status` is a single-row summary."""
    as_of = snapshot.as_of
    ingest = watch.pipeline_health(snapshot)
    inventory = (
        health.inventory_health(inventory_current(snapshot.inventory), as_of)
        .select(F.struct("*"))
        .scalar()
    )
    status = ingest.withColumn("inventory", inventory).select(
        *ingest.columns, "inventory.*"
    )
    raw_size = health.table_counts(
        {"flows": snapshot.flows()}, {"flows": "received_at"}
    )
    with cached(snapshot.rollup_summary()) as summary:
        rollup_sizes = summary.select(
            F.concat(F.lit("rollup_"), "grain"), "row_count", "last_bucket", "bytes"
        )
        panels = {
            "status": status,
            "collector_series": series.collector_series(snapshot.flows(window)),
            "throughput_series": series.throughput_series(
                snapshot.traffic(CONVERSATIONS, window)
            ),
            "rollup_freshness": health.rollup_freshness(summary, as_of),
            "table_counts": raw_size.union(rollup_sizes),
        }
        return publish(panels, path)


def wallboard_dashboard(snapshot: Snapshot, window: TimeRange, path: str) -> Panels:
    """Publish rates, the throughput trend and traffic breakdowns from the two five-minute rollups.

    `status` holds the KPIs and freshness of the latest bucket.
    """
    snapshot = snapshot.with_rollups(
        dict.fromkeys(SPREAD_GRAINS, window | TimeRange(start=snapshot.as_of - HOUR))
    )
    five_minute, conversations = (
        snapshot.rollup(grain, window) for grain in SPREAD_GRAINS
    )
    latest_rollups = (_read_latest_rows(snapshot, grain) for grain in SPREAD_GRAINS)
    panels = {
        "status": health.latest_bucket_kpis(*latest_rollups, snapshot.as_of),
        "ingest": watch.pipeline_health(snapshot).select(
            "ingest_lag_seconds", "exporter_count"
        ),
        "throughput_series": series.throughput_series(conversations),
        "top_rates": mixes.top_rates(five_minute, snapshot.devices),
        "direction_mix": mixes.direction_mix(five_minute),
        "protocol_service_mix": mixes.protocol_service_mix(conversations),
    }
    return publish(panels, path)


def publish(panels: Panels, path: str) -> Panels:
    """Write all panels concurrently and read them back. Adds human-readable sizes and sorts series by time."""

    def write_panel(name: str) -> DataFrame:
        df = with_readable_sizes(panels[name])
        return result_export(
            df.orderBy("bucket_start") if name.endswith("_series") else df,
            f"{path}/{name}",
        )

    spark = next(iter(panels.values())).sparkSession
    return dict(
        zip(
            panels,
            run_concurrently(spark, (partial(write_panel, name) for name in panels)),
        )
    )


def _read_latest_rows(snapshot: Snapshot, grain: Grain) -> DataFrame:
    """Return rollup rows that include the latest bucket. Scans beyond the last hour only if the pipeline stalled."""
    last_hour = snapshot.traffic(grain, TimeRange(start=snapshot.as_of - HOUR))
    return snapshot.traffic(grain) if last_hour.isEmpty() else last_hour

"""Registration of the store's tables and derived views for ad hoc SQL."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from netweir.functions.times import timestamp_lit
from netweir.operators.dns import correlate_dns, with_destination_label
from netweir.operators.frames import device_scope, filter_time_window
from netweir.operators.health import HEALTH_WINDOW, table_counts
from netweir.operators.inventory import inventory_current
from netweir.operators.labels import (
    DEVICE_LABELS,
    enrich_with_inventory,
    enrich_ownership,
)
from netweir.operators.ownership import ownership_current
from netweir.operators.rollups import (
    CONVERSATIONS,
    DIRECTED_GRAINS,
    GRAINS,
    conversation_view,
    device_rollup,
)
from netweir.operators.toplists import endpoint_totals
from netweir.plans import watch
from netweir.plans.snapshot import StoreSnapshot
from netweir.sources.store import Store
from netweir.timerange import ALL_TIME, HOUR, TimeRange, round_down

# Tables and views covered by deployment checks, mapped to the column used to measure freshness.
CHECKED_OBJECTS = {
    "flows": "received_at",
    "dns_events": "event_time",
    "inventory_current": "latest_updated_at",
    "ownership_current": "latest_updated_at",
    **{grain.table: "bucket_start" for grain in GRAINS},
}


def register_views(
    store: Store,
    as_of: datetime,
    received: TimeRange = ALL_TIME,
    source: str | None = None,
) -> list[str]:
    """Register every table and view as a temporary view, and return their names. No data is changed.

    A table that was never written is empty. The views read a snapshot of the store; call again to refresh them.
    `received` and a `source` address filter `flows` and its three labelled views. They also limit which DNS events
    are read, which a filter on `flows_with_dns` cannot do.
    """
    snapshot = StoreSnapshot(store, as_of)
    tables = {
        name: version.scan()
        for name, version in snapshot.versions.items()
        if name != "flows"
    }
    flows = filter_time_window(
        snapshot.versions["flows"].during(received).scan(), received
    )
    if source is not None:
        flows = device_scope(flows, source, ends=("src",))
    with_dns = correlate_dns(
        flows, snapshot.dns_events, received=received, source=source
    )
    current_hour = timestamp_lit(round_down(snapshot.as_of, HOUR)).alias("bucket_start")
    devices = snapshot.devices
    directory = snapshot.directory
    recent_flows = snapshot.flows(TimeRange.after(snapshot.as_of - HEALTH_WINDOW))
    views = {
        "flows": flows,
        **tables,
        "inventory_current": inventory_current(snapshot.inventory),
        "ownership_current": ownership_current(snapshot.ownership),
        "flows_with_devices": enrich_with_inventory(flows, devices),
        "flows_with_owners": enrich_ownership(flows, directory, DEVICE_LABELS),
        "flows_with_dns": with_destination_label(
            enrich_ownership(with_dns, directory, DEVICE_LABELS)
        ),
        **{
            f"device_rollup_{grain.name}": device_rollup(
                snapshot.rollup(grain), devices
            )
            for grain in DIRECTED_GRAINS
        },
        "conversation_view": conversation_view(
            snapshot.versions[CONVERSATIONS.table].read()
        ),
        "top_talkers_15m": endpoint_totals(recent_flows, devices, "src").orderBy(
            "bytes", ascending=False
        ),
        "top_destinations_15m": endpoint_totals(recent_flows, devices, "dst").orderBy(
            "bytes", ascending=False
        ),
        "hourly_baseline": watch.hourly_baseline(snapshot),
        "daily_baseline": watch.daily_baseline(snapshot),
        "current_vs_baseline": watch.current_vs_baseline(snapshot).select(
            current_hour, "*"
        ),
        "new_ports": watch.new_ports(snapshot),
        "new_external_destinations": watch.new_external_destinations(snapshot),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def deployment_checks(spark: SparkSession) -> DataFrame:
    """Return the row count, latest timestamp and traffic bytes of each registered view in `CHECKED_OBJECTS`."""
    return table_counts(
        {name: spark.table(name) for name in CHECKED_OBJECTS}, CHECKED_OBJECTS
    )

"""Streaming queries that replay landing tables in several batches, restarting the stream after each batch."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netweir.operators.frames import CONVERSATION_KEY
from netweir.operators.health import aggregate_bucket_totals
from netweir.operators.rollups import GRAINS, HOURLY
from netweir.queries.inputs import (
    AS_OF,
    read_landing_table,
    create_scratch_store,
    create_landing_snapshot,
)
from netweir.streaming import (
    destinations,
    dns,
    ingest,
    inventory,
    outages,
    rollups,
    volume,
)
from netweir.streaming.replay import replay
from netweir.timerange import TimeRange, start_of_day, to_utc

_HOURLY_INPUT_COLUMNS = ("received_at", *CONVERSATION_KEY, "bytes", "packets")


def stream_flow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all collector messages into the flow table and return the table."""
    store = create_scratch_store(spark)
    messages = read_landing_table(spark, data_dir, "flow_messages")
    replay(
        lambda stream: ingest.stream_ingest(stream, store),
        [(messages, F.col("message_id"))],
    )
    return store.table("flows").read()


def stream_rollups(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream all flows into the four rollups and return their row counts and totals per bucket."""
    snapshot = create_landing_snapshot(spark, data_dir)
    store = create_scratch_store(spark)
    _replay_flows(
        snapshot.flows().select(
            *_HOURLY_INPUT_COLUMNS, "flow_start", "flow_end", "src_port"
        ),
        lambda stream: rollups.stream_rollups(
            stream,
            store,
            clock=lambda: as_of,
            read_inventory=lambda: snapshot.inventory,
        ),
    )
    return aggregate_bucket_totals(
        {grain.name: store.table(grain.table).read() for grain in GRAINS}
    )


def stream_inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all inventory versions from an out-of-order stream and return the current device table."""
    store = create_scratch_store(spark)
    versions = read_landing_table(spark, data_dir, "device_inventory")
    replay(
        lambda stream: inventory.stream_inventory_upsert(stream, store),
        [(versions, F.hash("ip", "updated_at"))],
    )
    return store.table("current_devices").read()


def stream_dns_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flows and DNS events together in arrival order and return every flow with its DNS name."""
    store = create_scratch_store(spark)
    replay(
        lambda flows, events: dns.stream_dns_labels(flows, events, store),
        [
            (
                read_landing_table(spark, data_dir, "flows"),
                F.unix_seconds("received_at"),
            ),
            (
                read_landing_table(spark, data_dir, "dns_events"),
                F.unix_seconds(F.coalesce("ingested_at", "event_time")),
            ),
        ],
    )
    return store.table("labelled_flows").read()


def stream_exporter_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream all flows and return the periods in which an exporter sent nothing for over 15 minutes."""
    store = create_scratch_store(spark)
    _replay_flows(
        read_landing_table(spark, data_dir, "flows").select(
            "sampler_address", "received_at"
        ),
        lambda stream: outages.stream_exporter_outages(
            stream, store, clock=lambda: as_of
        ),
    )
    return store.table("exporter_silences").read()


def stream_new_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly alerts for devices that contacted an external service they had not used for 14 days."""
    store = create_scratch_store(spark)
    flows = read_landing_table(spark, data_dir, "flows").select(*_HOURLY_INPUT_COLUMNS)
    _replay_flows(
        flows, lambda stream: destinations.stream_new_destinations(stream, store)
    )
    return store.table("destination_alerts").read()


def stream_volume_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream today's flows and return volume alerts against baselines computed from all earlier days."""
    snapshot = create_landing_snapshot(spark, data_dir)
    store = create_scratch_store(spark)
    today = to_utc(as_of).date()
    volume.learn_baselines(lambda: snapshot.traffic(HOURLY), store, today)
    flows = snapshot.flows(TimeRange(start=start_of_day(today))).select(
        *_HOURLY_INPUT_COLUMNS
    )
    _replay_flows(
        flows,
        lambda stream: volume.stream_volume_alerts(stream, store, clock=lambda: as_of),
    )
    return store.table("volume_alerts").read()


def _replay_flows(
    flows: DataFrame, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    replay(start_query, [(flows, F.unix_seconds("received_at"))])

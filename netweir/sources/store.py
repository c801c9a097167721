"""Table specs and access for the store, which holds the tables the jobs maintain under one root directory."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netweir import schemas
from netweir.sources.files import Folder
from netweir.sources.table import Table, TableSpec

INVENTORY_KEY = ("ip", "mac", "source")
OWNERSHIP_KEY = ("ip",)
_CONTACT_KEY = ("src_addr", "dst_addr", "proto", "dst_port")
_ROLLUP_KEY = ("bucket_start", *_CONTACT_KEY)
_CONVERSATION_KEY = (
    "bucket_start",
    "endpoint_a_addr",
    "endpoint_b_addr",
    "proto",
    "service_port",
)
_FLOW_SORT_KEY = ("received_at", "src_addr", "dst_addr", "dst_port")
_FLOW_START_SORT_KEY = ("flow_start",)
_DNS_SORT_KEY = ("client_ip", "answer_ip", "event_time", "normalized_query_name")

# Each pair is a time column and the date partition column derived from it.
_PARTITION_BY_RECEIVED_DATE = ("received_at", "received_date")
_PARTITION_BY_START_DATE = ("flow_start", "start_date")
_PARTITION_BY_EVENT_DATE = ("event_time", "event_date")
_PARTITION_BY_BUCKET_DATE = ("bucket_start", "bucket_date")
_PARTITION_BY_VALID_DATE = ("valid_from", "valid_date")

_MERGE_AGGREGATES = {
    "bytes": F.sum,
    "packets": F.sum,
    "flows": F.sum,
    "first_seen": F.min,
    "last_seen": F.max,
}


def _aggregate_table_spec(
    name: str,
    schema: StructType,
    key_columns: tuple[str, ...],
    retention_days: int | None = None,
) -> TableSpec:
    aggregates = {
        column: agg_func
        for column, agg_func in _MERGE_AGGREGATES.items()
        if column in schema.names
    }
    return TableSpec(
        name,
        schema,
        key_columns,
        *_PARTITION_BY_BUCKET_DATE,
        retention_days=retention_days,
        merged_by=aggregates,
    )


_CORE_TABLES = (
    TableSpec(
        "flows",
        schemas.FLOWS,
        _FLOW_SORT_KEY,
        *_PARTITION_BY_RECEIVED_DATE,
        retention_days=7,
    ),
    TableSpec(
        "dns_events",
        schemas.DNS_EVENTS,
        _DNS_SORT_KEY,
        *_PARTITION_BY_EVENT_DATE,
        retention_days=30,
    ),
    TableSpec(
        "device_inventory", schemas.DEVICE_INVENTORY, INVENTORY_KEY, "updated_at"
    ),
    TableSpec(
        "ip_ownership",
        schemas.IP_OWNERSHIP,
        OWNERSHIP_KEY,
        "updated_at",
        retention_days=30,
    ),
    _aggregate_table_spec("rollup_5m", schemas.ROLLUP, _ROLLUP_KEY, retention_days=30),
    _aggregate_table_spec(
        "conversation_5m",
        schemas.CONVERSATION_ROLLUP,
        _CONVERSATION_KEY,
        retention_days=30,
    ),
    _aggregate_table_spec("rollup_1h", schemas.ROLLUP, _ROLLUP_KEY, retention_days=180),
    _aggregate_table_spec(
        "rollup_1d", schemas.DAILY_ROLLUP, _ROLLUP_KEY, retention_days=365
    ),
    TableSpec("flow_rejects", schemas.FLOW_REJECTS, ("message_id",)),
    TableSpec(
        "failed_listings",
        schemas.FAILED_LISTINGS,
        ("polled_at", "site_id", "kind"),
        "polled_at",
    ),
    TableSpec(
        "flows_counted_once",
        schemas.DEDUPLICATED_FLOWS,
        _FLOW_SORT_KEY,
        *_PARTITION_BY_RECEIVED_DATE,
        retention_days=7,
    ),
    TableSpec(
        "daily_reports", schemas.DAILY_REPORTS, ("zone", "report_date"), "report_date"
    ),
)
_STREAM_TABLES = (
    TableSpec("current_devices", schemas.CURRENT_DEVICES, ("ip",)),
    TableSpec(
        "dns_answers",
        schemas.DNS_ANSWERS,
        ("src_addr", "dst_addr"),
        *_PARTITION_BY_EVENT_DATE,
        retention_days=30,
    ),
    TableSpec(
        "labelled_flows",
        schemas.LABELLED_FLOWS,
        _FLOW_START_SORT_KEY,
        *_PARTITION_BY_START_DATE,
        retention_days=7,
        expires_by="received_at",
    ),
    TableSpec("flows_ahead", schemas.FUTURE_FLOWS, _FLOW_START_SORT_KEY),
    TableSpec(
        "exporter_activity",
        schemas.EXPORTER_ACTIVITY,
        ("sampler_address", "span_start"),
    ),
    TableSpec(
        "exporter_silences",
        schemas.EXPORTER_SILENCES,
        ("sampler_address", "silent_from"),
    ),
    _aggregate_table_spec(
        "contact_days",
        schemas.CONTACT_DAYS,
        (*_CONTACT_KEY, "bucket_start"),
        retention_days=30,
    ),
    _aggregate_table_spec(
        "destination_alerts",
        schemas.DESTINATION_ALERTS,
        (*_CONTACT_KEY, "bucket_start"),
    ),
    TableSpec(
        "nightly_baselines",
        schemas.NIGHTLY_BASELINES,
        ("src_addr",),
        *_PARTITION_BY_VALID_DATE,
        retention_days=30,
    ),
    _aggregate_table_spec(
        "device_hours",
        schemas.DEVICE_HOURS,
        ("bucket_start", "src_addr"),
        retention_days=30,
    ),
    TableSpec(
        "volume_alerts",
        schemas.VOLUME_ALERTS,
        ("src_addr", "bucket_start"),
        "bucket_start",
    ),
)

TABLES = {spec.name: spec for spec in _CORE_TABLES + _STREAM_TABLES}
# Maps each table with versioned rows to its record key, which is also its sort key.
VERSIONED_TABLES = {
    name: spec.sorted_by
    for name, spec in TABLES.items()
    if "updated_at" in spec.schema.names
}


class Store:
    """A collection of tables under a root directory on shared storage. Tables are created on first write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path

    def table(self, name: str) -> Table:
        return Table(self.spark, self._root, TABLES[name])

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.path}/_checkpoints/{stream_name}"

"""Queries for loading and exporting flows and DNS events."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from netweir.operators.decode import decode_flow_messages, get_rejected_messages
from netweir.plans.ingest import (
    deduplicate_stored_flows,
    export_flows,
    ingest_messages,
    load_dns_log,
)
from netweir.queries.inputs import (
    AS_OF,
    read_landing_table,
    scratch_output_path,
    create_scratch_store,
)
from netweir.timerange import DAY

log = logging.getLogger(__name__)


def flow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest collector messages into an empty store, quarantining invalid ones, and return the flow table."""
    store = create_scratch_store(spark)
    ingest_messages(read_landing_table(spark, data_dir, "flow_messages"), store)
    return store.table("flows").read()


def flow_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that cannot be decoded as flows, with their rejection reasons."""
    return get_rejected_messages(
        decode_flow_messages(read_landing_table(spark, data_dir, "flow_messages"))
    )


def dns_event_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the DNS log from the landing zone into an empty store and return the DNS table."""
    store = create_scratch_store(spark)
    load_dns_log(read_landing_table(spark, data_dir, "dns_events"), store, as_of)
    return store.table("dns_events").read()


def flow_range_export(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the last seven days of stored flows as JSON Lines and read the export back."""
    store = create_scratch_store(spark)
    store.table("flows").append(read_landing_table(spark, data_dir, "flows"))
    return export_flows(
        store, as_of - 7 * DAY, as_of, scratch_output_path(spark, "flows")
    )


def flows_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flows that were redelivered or reported by multiple exporters, and return the stored result."""
    store = create_scratch_store(spark)
    log.info(
        "%s",
        deduplicate_stored_flows(read_landing_table(spark, data_dir, "flows"), store),
    )
    return store.table("flows_counted_once").read()

"""DNS enrichment: labels each flow's destination using the client's most recent matching lookup."""

import operator
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.functions.text import first_non_empty, normalize_domain, null_to_empty
from netweir.functions.times import floor_time, timestamp_lit, utc_date
from netweir.functions.traffic import is_outbound
from netweir.operators.asof import as_of_join
from netweir.operators.frames import filter_time_window, aggregate_traffic
from netweir.operators.labels import Directory
from netweir.schemas import DNS_EVENTS
from netweir.timerange import ALL_TIME, EPOCH, HOUR, SECOND, MICROSECOND, TimeRange

# Maximum age of a DNS answer that can match a flow. Clients cache answers beyond their TTL, so the TTL is not used.
DNS_TOLERANCE = HOUR
_MILLISECOND = timedelta(milliseconds=1)


def normalize_dns_log(raw_log: DataFrame, as_of: datetime) -> DataFrame:
    """Convert each raw DNS log row to the `DNS_EVENTS` schema, normalising the query name and filling nulls."""
    derived_columns = {
        "event_time": floor_time("event_time", _MILLISECOND),
        "normalized_query_name": normalize_domain("query_name"),
        "answer_type": F.coalesce("answer_type", "query_type"),
        "ingested_at": floor_time(
            F.coalesce("ingested_at", timestamp_lit(as_of)), SECOND
        ),
    }
    return (
        raw_log.withColumns(derived_columns)
        .select(*DNS_EVENTS.names)
        .fillna("")
        .fillna(0)
    )


def dns_answers(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return lookups that resolved to an address, with `src_addr` and `dst_addr` as the join keys for flows."""
    return events.filter(F.col("answer_ip") != "").select(
        F.col("client_ip").alias("src_addr"),
        F.col("answer_ip").alias("dst_addr"),
        "event_time",
        *(null_to_empty(name).alias(name) for name in ("query_name", *extra_columns)),
    )


def join_dns_answers(
    flows: DataFrame, answers: DataFrame, tolerance: timedelta = DNS_TOLERANCE
) -> DataFrame:
    """Add `match`: the latest DNS answer for the flow's source and destination as of `flow_start`."""
    return as_of_join(
        flows, answers, ("src_addr", "dst_addr"), "flow_start", "event_time", tolerance
    )


def correlate_dns(
    flows: DataFrame,
    events: DataFrame,
    tolerance: timedelta = DNS_TOLERANCE,
    received: TimeRange = ALL_TIME,
    source: str | None = None,
) -> DataFrame:
    """Add `dst_dns_*` columns from each flow's DNS match. Unmatched flows get null time and age, and empty strings.

    Pass `received` or `source` instead of filtering the result: the output is the same, but the filters are applied
    to both input scans. A `received` range requires an extra pass over those flows to find their start time bounds.
    """
    if source is not None:
        flows = flows.filter(F.col("src_addr") == source)
        events = events.filter(F.col("client_ip") == source)
    if received != ALL_TIME:
        flows = filter_time_window(flows, received)
        events = events.filter(_build_event_time_filter(flows, tolerance))
    match = F.col("match")
    return join_dns_answers(
        flows, dns_answers(events, "source", "resolver"), tolerance
    ).select(
        *flows.columns,
        null_to_empty(match["query_name"]).alias("dst_dns_query_name"),
        null_to_empty(normalize_domain(match["query_name"])).alias(
            "dst_dns_normalized_query_name"
        ),
        match["event_time"].alias("dst_dns_event_time"),
        (F.unix_seconds("flow_start") - F.unix_seconds(match["event_time"])).alias(
            "dst_dns_age_seconds"
        ),
        null_to_empty(match["source"]).alias("dst_dns_source"),
        null_to_empty(match["resolver"]).alias("dst_dns_resolver"),
    )


def with_destination_label(flows: DataFrame) -> DataFrame:
    """Add the best available destination name and its label source. Requires DNS and ownership columns."""
    query_name = F.col("dst_dns_query_name")
    best_name = first_non_empty(
        query_name, F.col("dst_reverse_dns"), F.col("dst_org_or_name")
    )
    return flows.withColumns(
        {
            "dst_label_source": _label_source(query_name != ""),
            "dst_dns_or_org_name": best_name,
        }
    )


def traffic_by_domain(flows: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate flows, bytes and distinct hosts by queried domain. Unmatched flows are grouped under ''."""
    matched = join_dns_answers(flows, dns_answers(events))
    enriched = matched.withColumn(
        "domain", null_to_empty(normalize_domain("match.query_name"))
    )
    return enriched.groupBy("domain").agg(
        F.count("*").alias("flows"),
        F.sum("bytes").alias("bytes"),
        F.count_distinct("src_addr").alias("sources"),
        F.count_distinct("dst_addr").alias("destinations"),
    )


def label_coverage_daily(
    flows: DataFrame, events: DataFrame, directory: Directory
) -> DataFrame:
    """Aggregate outbound flows and bytes by day and destination label source."""
    matched = join_dns_answers(
        flows.filter(is_outbound()), dns_answers(events).filter(is_outbound())
    )
    dimensions = {
        "received_date": utc_date("received_at"),
        "looked_up": null_to_empty("match.query_name") != "",
    }
    destinations = aggregate_traffic(
        matched.withColumns(dimensions), *dimensions, "dst_addr"
    )
    labelled = directory.label(destinations, dst=["reverse_dns", "as_name"])
    classified = labelled.withColumn("label_source", _label_source(F.col("looked_up")))
    group_keys = ("received_date", "label_source")
    return aggregate_traffic(classified, *group_keys).select(
        *group_keys, "flows", "bytes"
    )


def _build_event_time_filter(flows: DataFrame, tolerance: timedelta) -> Column:
    """Build an `event_time` filter for these flows. Bounds are per year, so a 1970 start time does not widen them."""
    start_us = F.unix_micros("flow_start")
    yearly_bounds = (
        flows.groupBy(F.year("flow_start"))
        .agg(F.min(start_us), F.max(start_us))
        .collect()
    )
    ranges = (
        TimeRange.closed(
            EPOCH + min_us * MICROSECOND - tolerance, EPOCH + max_us * MICROSECOND
        )
        for _, min_us, max_us in yearly_bounds
    )
    return reduce(
        operator.or_,
        (time_range.holds(F.col("event_time")) for time_range in ranges),
        F.lit(False),
    )


def _label_source(has_dns_match: Column) -> Column:
    return (
        F.when(has_dns_match, "dns-query")
        .when(F.col("dst_reverse_dns") != "", "ptr")
        .when(F.col("dst_as_name") != "", "asn-org")
        .otherwise("raw-ip")
    )

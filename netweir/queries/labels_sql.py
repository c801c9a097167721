"""DuckDB reference SQL for the labelling queries."""

from netweir.queries.ingestion_sql import domain
from netweir.queries.shared_sql import (
    FLOW_COLUMNS,
    device,
    name,
    org_or_name,
    owner,
    seconds,
    statement,
)


def _device_labels(end: str) -> str:
    labels = (
        f"{device(label, f'{end}_addr')} AS {end}_{label}"
        for label in ("mac", "vendor", "device_type", "network")
    )
    return f"{name(f'{end}_addr')} AS {end}_name, {', '.join(labels)}"


def _owner_labels(end: str) -> str:
    address_column = f"{end}_addr"
    labels = ("asn", "as_name", "bgp_prefix", "country_code", "reverse_dns")
    owner_columns = ", ".join(
        f"{owner(label, address_column)} AS {end}_{label}" for label in labels
    )
    return f"{name(address_column)} AS {end}_name, {owner_columns}, {org_or_name(address_column)} AS {end}_org_or_name"


_LATEST_MATCHES = """
    SELECT flow.*, event_time, coalesce(query_name, '') AS query_name, coalesce(source, '') AS dns_source,
        coalesce(resolver, '') AS resolver
    FROM flow ASOF LEFT JOIN (
        SELECT * FROM lookup WHERE answer_ip <> '' QUALIFY row_number() OVER (
            PARTITION BY client_ip, answer_ip, event_time
            ORDER BY query_name DESC, coalesce(source, '') DESC, coalesce(resolver, '') DESC) = 1)
        ON src_addr = client_ip AND dst_addr = answer_ip AND flow_start >= event_time"""
FRESH_MATCHES = f"""
    SELECT * REPLACE (if(fresh, event_time, NULL) AS event_time, if(fresh, query_name, '') AS query_name,
        if(fresh, dns_source, '') AS dns_source, if(fresh, resolver, '') AS resolver)
    FROM (SELECT *, event_time + INTERVAL 1 HOUR >= flow_start AS fresh FROM ({_LATEST_MATCHES}))"""
_LABEL_SOURCE = f"""CASE WHEN query_name <> '' THEN 'dns-query' WHEN {owner("reverse_dns", "dst_addr")} <> '' THEN 'ptr'
    WHEN {owner("as_name", "dst_addr")} <> '' THEN 'asn-org' ELSE 'raw-ip' END"""

FLOWS_WITH_DEVICES_SQL = statement(
    f"SELECT {FLOW_COLUMNS}, {_device_labels('src')}, {_device_labels('dst')} FROM flow"
)

FLOWS_WITH_OWNERS_SQL = statement(
    f"SELECT {FLOW_COLUMNS}, {_owner_labels('src')}, {_owner_labels('dst')} FROM flow"
)

FLOWS_WITH_DNS_SQL = statement(f"""
    SELECT {FLOW_COLUMNS}, query_name AS dst_dns_query_name, {domain("query_name")} AS dst_dns_normalized_query_name,
        event_time AS dst_dns_event_time, {seconds("flow_start")} - {seconds("event_time")} AS dst_dns_age_seconds,
        dns_source AS dst_dns_source, resolver AS dst_dns_resolver, label_source AS dst_label_source,
        CASE label_source WHEN 'dns-query' THEN query_name WHEN 'ptr' THEN {owner("reverse_dns", "dst_addr")}
            ELSE {org_or_name("dst_addr")} END AS dst_dns_or_org_name
    FROM (SELECT *, {_LABEL_SOURCE} AS label_source FROM ({FRESH_MATCHES}))""")

TRAFFIC_BY_DOMAIN_SQL = statement(f"""
    SELECT {domain("query_name")} AS domain, count(*) AS flows, sum(bytes)::BIGINT AS bytes,
        count(DISTINCT src_addr) AS sources, count(DISTINCT dst_addr) AS destinations
    FROM ({FRESH_MATCHES}) GROUP BY ALL""")

LABEL_COVERAGE_DAILY_SQL = statement(
    f"""
    SELECT received_at::DATE AS received_date, label_source, count(*) AS flows, sum(bytes)::BIGINT AS bytes
    FROM (SELECT *, {_LABEL_SOURCE} AS label_source FROM ({FRESH_MATCHES}) WHERE outbound) GROUP BY ALL"""
)

OUTBOUND_BY_OWNER_SQL = statement(f"""
    SELECT site_id, dst_asn, dst_country_code, sum(bytes)::BIGINT AS bytes, count(*) AS flows,
        count(DISTINCT src_addr) AS devices, count(DISTINCT dst_addr) AS destinations
    FROM (SELECT *, {device("site_id", "src_addr")} AS site_id, {owner("asn", "dst_addr")} AS dst_asn,
              {owner("country_code", "dst_addr")} AS dst_country_code FROM flow WHERE outbound)
    GROUP BY ALL""")

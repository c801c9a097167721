"""DuckDB reference SQL for the ranking queries. The helpers also build the dashboards' filtered rankings."""

from netweir.queries.shared_sql import (
    CONVERSATION,
    NOW,
    TOTALS,
    device,
    name,
    org_or_name,
    owner,
    ranked,
    format_size,
    statement,
)

NONSTANDARD = "outbound AND dst_port NOT IN (80, 443, 53, 123, 22)"
SSH = "22 IN (src_port, dst_port)"
QUIC = "proto = 'UDP' AND 443 IN (src_port, dst_port)"
SSH_KEY = "src_addr, dst_addr, proto, src_port, dst_port"

_NAME_COLUMNS = (
    f"{org_or_name('src_addr')} AS src_name, {org_or_name('dst_addr')} AS dst_name"
)
_OWNER_COLUMNS = ", ".join(
    f"{owner(label, 'dst_addr')} AS dst_{label}"
    for label in ("asn", "as_name", "country_code", "reverse_dns")
)


def top_totals(
    key: str, predicate: str, limit: int | None, by: str = "bytes", source: str = "flow"
) -> str:
    return ranked(
        f"SELECT {key}, {TOTALS} FROM {source} WHERE {predicate} GROUP BY ALL",
        f"{by} DESC, {key}",
        limit,
    )


def top_pairs(predicate: str, limit: int, key: str = CONVERSATION) -> str:
    return f"SELECT {key}, rank_no, {_NAME_COLUMNS}, {_OWNER_COLUMNS}, bytes, packets, flows FROM ({top_totals(key, predicate, limit)})"


def top_sources(
    predicate: str, limit: int, *labels: str, by: str = "bytes", source: str = "flow"
) -> str:
    label_columns = "".join(
        f"{device(label, 'src_addr')} AS src_{label}, " for label in labels
    )
    return f"""SELECT src_addr, rank_no, {name("src_addr")} AS src_name, {label_columns} bytes, packets, flows
        FROM ({top_totals("src_addr", predicate, limit, by, source)})"""


def _without_packets(query: str) -> str:
    return statement(f"SELECT * EXCLUDE (packets) FROM ({query})")


def _with_readable_size(query: str) -> str:
    return statement(
        f"SELECT *, {format_size('bytes')} AS bytes_readable FROM ({query})"
    )


TOP_TALKERS_SQL = _with_readable_size(top_sources("true", 10, "device_type"))

TOP_DESTINATIONS_SQL = statement(f"""
    SELECT dst_addr, rank_no, {org_or_name("dst_addr")} AS dst_name,
        {device("device_type", "dst_addr")} AS dst_device_type, {_OWNER_COLUMNS}, bytes, packets, flows
    FROM ({top_totals("dst_addr", "true", 10)})""")

TOP_CONVERSATIONS_SQL = statement(top_pairs("true", 10))

_PORTS = f"""SELECT proto, dst_port, {TOTALS}, count(DISTINCT src_addr) AS sources,
    count(DISTINCT dst_addr) AS destinations FROM flow GROUP BY ALL"""
TOP_PORTS_SQL = statement(f"""
    SELECT proto, dst_port, rank_no, bytes, packets, flows, sources, destinations
    FROM ({ranked(_PORTS, "bytes DESC, proto, dst_port", 10)})""")

LARGE_OUTBOUND_SQL = statement(top_pairs("outbound", 10))

NONSTANDARD_PORTS_SQL = _without_packets(top_pairs(NONSTANDARD, 10))

SSH_ACTIVITY_SQL = _without_packets(top_pairs(SSH, 10, SSH_KEY))

TOP_INTERNAL_SOURCES_SQL = statement(
    top_sources("from_inside", 20, "device_type", "vendor")
)

TOP_INTERNAL_SOURCES_1H_SQL = _with_readable_size(
    top_sources(
        f"from_inside AND received_at >= {NOW} - INTERVAL 1 HOUR",
        20,
        "device_type",
        "vendor",
    )
)

HIGH_FLOW_SOURCES_SQL = statement(top_sources("from_inside", 25, by="flows"))

QUIC_BY_DEVICE_SQL = _without_packets(top_sources(f"from_inside AND {QUIC}", 25))

LAST_HOUR_DEVICES = top_sources(
    f"from_inside AND bucket_start >= {NOW} - INTERVAL 1 HOUR", 10, source="slice"
)
RECENT_TOP_DEVICES_SQL = statement(LAST_HOUR_DEVICES)

LIVE_ENDPOINTS_15M_SQL = statement(f"""
    WITH live AS (FROM flow WHERE received_at > {NOW} - INTERVAL 15 MINUTE)
    SELECT side, addr, {name("addr")} AS name, bytes, packets, flows FROM (
        SELECT 'source' AS side, src_addr AS addr, {TOTALS} FROM live GROUP BY ALL
        UNION ALL SELECT 'destination', dst_addr, {TOTALS} FROM live GROUP BY ALL)""")

NEWEST_FLOWS_ORDER = f"received_at DESC, {SSH_KEY}, bytes, packets"
NEWEST_FLOWS_SQL = statement(f"""
    SELECT rank_no, received_at, {org_or_name("src_addr")} AS src_name, src_addr,
        {org_or_name("dst_addr")} AS dst_name, dst_addr, proto, src_port, dst_port, bytes, packets
    FROM ({ranked("FROM flow", NEWEST_FLOWS_ORDER, 50)})""")

ACTIVE_DEVICES_SQL = statement(
    f"""
    SELECT src_addr, rank_no, bytes
    FROM ({top_totals("src_addr", f"from_inside AND received_at >= {NOW} - INTERVAL 24 HOUR", None)})"""
)

_OUTBOUND_TOTALS = (
    f"SELECT {CONVERSATION}, {TOTALS} FROM flow WHERE outbound GROUP BY ALL"
)
DEVICE_EXTERNAL_DESTINATIONS_SQL = statement(
    f"""
    SELECT {CONVERSATION}, rank_no, {org_or_name("dst_addr")} AS dst_name, bytes, packets, flows
    FROM ({ranked(_OUTBOUND_TOTALS, f"bytes DESC, {CONVERSATION}", 25, per="src_addr")})"""
)


def per_device(relation: str) -> str:
    return f"""SELECT src_addr AS device_addr, * FROM {relation} WHERE from_inside
        UNION ALL SELECT dst_addr, * FROM {relation} WHERE to_inside AND dst_addr <> src_addr"""


_DEVICE_CONVERSATION_TOTALS = f"SELECT device_addr, {CONVERSATION}, {TOTALS} FROM ({per_device('flow')}) GROUP BY ALL"
DEVICE_TOP_CONVERSATIONS_SQL = statement(
    f"""
    SELECT device_addr, rank_no, src_addr, {org_or_name("src_addr")} AS src_name, dst_addr,
        {org_or_name("dst_addr")} AS dst_name, proto, dst_port, bytes, packets, flows
    FROM ({ranked(_DEVICE_CONVERSATION_TOTALS, f"bytes DESC, {CONVERSATION}", 25, per="device_addr")})"""
)

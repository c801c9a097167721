"""DuckDB reference SQL for the ingestion queries."""

from netweir.queries.shared_sql import EPOCH, FLOW_COLUMNS, NOW, statement

_FIELD_LIMITS = {
    **dict.fromkeys(
        ("time_received_ns", "time_flow_start_ns", "time_flow_end_ns"), 2**63 - 1
    ),
    **dict.fromkeys(("src_port", "dst_port"), 65535),
    **dict.fromkeys(("bytes", "packets"), 2**63 - 1),
    **dict.fromkeys(("in_if", "out_if", "tcp_flags"), 2**32 - 1),
}
_FIELD_CHECKS = ", ".join(
    f"""CASE WHEN json_type(doc, '$.{field}') <> 'NULL' AND NOT coalesce(
        json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT')
        AND try_cast(doc ->> '$.{field}' AS HUGEINT) BETWEEN 0 AND {limit}, false) THEN '{field}' END"""
    for field, limit in _FIELD_LIMITS.items()
)
_VALIDATED_MESSAGES = rf"""
    SELECT *, coalesce({_FIELD_CHECKS}) AS bad_field,
        CASE WHEN regexp_full_match(coalesce(payload, ''), '\s*') THEN 'empty'
             WHEN doc IS NULL THEN 'not_object' WHEN bad_field IS NOT NULL THEN 'bad_number' END AS reason
    FROM (SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS doc
          FROM flow_messages)"""


def _json_number(field: str) -> str:
    return f"coalesce(try_cast(doc ->> '$.{field}' AS BIGINT), 0)"


def _json_string(field: str) -> str:
    return f"coalesce(doc ->> '$.{field}', '') AS {field}"


FLOW_INGEST_SQL = f"""
    SELECT make_timestamp({_json_number("time_received_ns")} // 1000) AS received_at,
        make_timestamp({_json_number("time_flow_start_ns")} // 1000) AS flow_start,
        make_timestamp({_json_number("time_flow_end_ns")} // 1000) AS flow_end,
        {_json_string("sampler_address")}, {_json_string("src_addr")}, {_json_string("dst_addr")}, {_json_string("proto")},
        {_json_number("src_port")}::INT AS src_port, {_json_number("dst_port")}::INT AS dst_port,
        {_json_number("bytes")} AS bytes, {_json_number("packets")} AS packets, {_json_number("in_if")} AS in_if,
        {_json_number("out_if")} AS out_if, {_json_number("tcp_flags")} AS tcp_flags, {_json_string("next_hop")}
    FROM ({_VALIDATED_MESSAGES}) WHERE reason IS NULL"""

FLOW_REJECTS_SQL = f"SELECT message_id, reason, bad_field, payload FROM ({_VALIDATED_MESSAGES}) WHERE reason IS NOT NULL"


def domain(column: str) -> str:
    return f"translate(trim({column}, '.'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


DNS_EVENT_LOAD_SQL = statement(f"""
    SELECT date_trunc('millisecond', event_time) AS event_time, client_ip, query_name,
        {domain("query_name")} AS normalized_query_name, coalesce(query_type, '') AS query_type,
        coalesce(response_code, '') AS response_code, coalesce(answer_ip, '') AS answer_ip,
        coalesce(answer_type, query_type, '') AS answer_type, coalesce(ttl, 0) AS ttl,
        coalesce(resolver, '') AS resolver, coalesce(source, '') AS source,
        coalesce(ingest_batch_id, '') AS ingest_batch_id, coalesce(raw_event, '') AS raw_event,
        date_trunc('second', coalesce(ingested_at, {NOW})) AS ingested_at
    FROM lookup""")

FLOW_RANGE_EXPORT_SQL = statement(
    f"SELECT {FLOW_COLUMNS} FROM flow WHERE received_at >= {NOW} - INTERVAL 7 DAY AND received_at < {NOW}"
)

FLOWS_COUNTED_ONCE_SQL = statement(f"""
    SELECT {FLOW_COLUMNS}, count(*) OVER record AS copies, count(DISTINCT sampler_address) OVER record AS exporters
    FROM flow
    WINDOW record AS (PARTITION BY flow_start, flow_end, src_addr, dst_addr, proto, src_port, dst_port, bytes, packets,
        if(flow_start = {EPOCH} AND flow_end = {EPOCH}, received_at, NULL))
    QUALIFY row_number() OVER (record ORDER BY {FLOW_COLUMNS}) = 1""")

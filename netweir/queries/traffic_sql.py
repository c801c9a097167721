"""DuckDB reference SQL for the network-wide traffic queries."""

from netweir.queries.rankings_sql import NONSTANDARD, QUIC, SSH, per_device
from netweir.queries.shared_sql import (
    EPOCH,
    NOW,
    divide_half_even,
    name,
    ranked,
    format_size,
    seconds,
    statement,
)

LAST_WEEK = f"received_at >= {NOW} - INTERVAL 7 DAY AND received_at < {NOW}"
_DIRECTION_EXPR = "['OTHER', 'INBOUND', 'OUTBOUND', 'INTERNAL'][1 + 2 * from_inside::INT + to_inside::INT] AS direction"
_QUIC_RATE_EXPR = "sum(bytes) FILTER (proto = 'UDP' AND service_port = 443) * 8 / 300 AS quic_bits_per_sec"
_QUIC_FILTER = "proto = 'UDP' AND dst_port = 443"


def _byte_shares_sql(label_expr: str, predicate: str = "true") -> str:
    return f"""
    SELECT * EXCLUDE (everything), {divide_half_even("1000 * bytes::HUGEINT", "everything")} / 10 AS share_percent
    FROM (SELECT *, nullif(sum(bytes) OVER (), 0) AS everything
          FROM (SELECT {label_expr}, sum(bytes)::BIGINT AS bytes FROM slice WHERE {predicate} GROUP BY ALL))"""


def _traffic_mix_sql(dimension: str, label_expr: str, predicate: str) -> str:
    top_n_sql = ranked(
        _byte_shares_sql(f"{label_expr} AS label", predicate), "bytes DESC, label", 6
    )
    return f"SELECT '{dimension}' AS mix, label, rank_no, bytes, share_percent FROM ({top_n_sql})"


def _top_rates_sql(dimension: str, label_expr: str) -> str:
    totals_sql = f"SELECT label, sum(bytes) AS bytes FROM (SELECT {label_expr} AS label, bytes FROM slice) GROUP BY ALL"
    top_n_sql = ranked(totals_sql, "bytes DESC, label", 8)
    return f"SELECT '{dimension}' AS board, label, rank_no, bytes * 8 / 300 AS bits_per_sec FROM ({top_n_sql})"


FLOW_OVERVIEW_SQL = statement(f"""
    SELECT *, 604800::BIGINT AS duration_seconds,
        {divide_half_even("total_bytes::HUGEINT * 800", "604800")} / 100 AS avg_bits_per_sec,
        {divide_half_even("total_packets::HUGEINT * 100", "604800")} / 100 AS avg_packets_per_sec,
        {format_size("total_bytes")} AS total_bytes_readable,
        {format_size("avg_bits_per_sec", 1000, "bps Kbps Mbps Gbps Tbps")} AS avg_bits_per_sec_readable
    FROM (
        SELECT count(*) AS flows, count(DISTINCT src_addr) AS unique_sources,
            count(DISTINCT dst_addr) AS unique_destinations, count(DISTINCT sampler_address) AS exporters,
            coalesce(sum(bytes), 0)::BIGINT AS total_bytes, coalesce(sum(packets), 0)::BIGINT AS total_packets,
            coalesce(min(received_at), {EPOCH}) AS first_seen, coalesce(max(received_at), {EPOCH}) AS last_seen,
            count(*) FILTER ({_QUIC_FILTER}) AS udp443_flows,
            coalesce(sum(bytes) FILTER ({_QUIC_FILTER}), 0)::BIGINT AS udp443_bytes,
            count(*) FILTER ({SSH}) AS ssh_flows, coalesce(sum(bytes) FILTER ({SSH}), 0)::BIGINT AS ssh_bytes
        FROM flow WHERE {LAST_WEEK})""")

INGEST_STATE = f"""
    SELECT {NOW} AS checked_at, count(*) AS recent_rows, count(DISTINCT sampler_address) AS exporter_count,
        coalesce(max(received_at), {EPOCH}) AS latest_flow_received_at,
        (SELECT {seconds(NOW)} - coalesce({seconds("max(received_at)")}, 0) FROM flow
         WHERE received_at > {NOW} - INTERVAL 1 DAY) AS ingest_lag_seconds
    FROM flow WHERE received_at > {NOW} - INTERVAL 15 MINUTE"""
INGEST_HEALTH_SQL = statement(INGEST_STATE)

THROUGHPUT = f"""
    SELECT bucket_start, sum(bytes)::BIGINT AS bytes, sum(bytes) * 8 / 300 AS bits_per_sec,
        sum(packets) / 300 AS packets_per_sec, {_QUIC_RATE_EXPR}
    FROM slice GROUP BY ALL"""
THROUGHPUT_SERIES_SQL = statement(THROUGHPUT)

DEVICE_THROUGHPUT = f"""
    SELECT device_addr, bucket_start, sum(bytes)::BIGINT AS bytes, sum(bytes) * 8 / 300 AS bits_per_sec,
        sum(bytes) FILTER (device_addr = src_addr) * 8 / 300 AS sent_bits_per_sec, {_QUIC_RATE_EXPR}
    FROM ({per_device("slice")}) GROUP BY ALL"""
DEVICE_THROUGHPUT_SERIES_SQL = statement(DEVICE_THROUGHPUT)


def collector_buckets_sql(predicate: str) -> str:
    return f"""SELECT time_bucket(INTERVAL 30 SECOND, received_at) AS bucket_start, count(*) / 30 AS flows_per_sec,
        count(DISTINCT sampler_address) AS exporters FROM flow WHERE {predicate} GROUP BY ALL"""


COLLECTOR_SERIES_SQL = statement(collector_buckets_sql("true"))

TOP_RATES_SQL = statement(
    f"""{_top_rates_sql("source", name("src_addr"))} UNION ALL {_top_rates_sql("service", "proto || '/' || dst_port")}"""
)

DIRECTION_MIX_SQL = statement(_byte_shares_sql(_DIRECTION_EXPR))

PROTOCOL_SERVICE_MIX_SQL = statement(
    f"""
    {_traffic_mix_sql("protocol", "proto", "true")}
    UNION ALL {_traffic_mix_sql("service", "proto || '/' || service_port", "service_port > 0")}"""
)

TRAFFIC_CLASSES_DAILY_SQL = statement(f"""
    SELECT received_at::DATE AS received_date, {_DIRECTION_EXPR}, count(*) AS flows, sum(bytes)::BIGINT AS bytes,
        sum(if({SSH}, bytes, 0))::BIGINT AS ssh_bytes, sum(if({QUIC}, bytes, 0))::BIGINT AS quic_bytes,
        sum(if({NONSTANDARD}, bytes, 0))::BIGINT AS nonstandard_bytes
    FROM flow GROUP BY ALL""")

INTERFACE_LOAD_DAILY_SQL = statement(f"""
    WITH busy AS (
        SELECT sampler_address, if(direction = 'in', in_if, out_if) AS if_index, direction,
            bucket_start::DATE AS bucket_date, bucket_start, sum(bytes) AS size
        FROM slice, (VALUES ('in'), ('out')) ways(direction) GROUP BY ALL),
    counted AS (
        SELECT bucket_start::DATE AS bucket_date, bucket_start
        FROM generate_series(date_trunc('day', {NOW} - INTERVAL 30 DAY), {NOW}, INTERVAL 5 MINUTE) buckets(bucket_start)
        WHERE bucket_start > {NOW} - INTERVAL 30 DAY),
    rates AS (
        SELECT *, coalesce(size, 0) * 8 / 300 AS rate
        FROM (SELECT DISTINCT sampler_address, if_index, direction, bucket_date FROM busy)
        NATURAL JOIN counted NATURAL LEFT JOIN busy)
    SELECT sampler_address, if_index, direction, bucket_date, sum(size)::BIGINT AS bytes, avg(rate) AS avg_bits_per_sec,
        quantile_cont(rate, 0.95) AS p95_bits_per_sec, max(rate) AS max_bits_per_sec
    FROM rates GROUP BY ALL""")

"""DuckDB reference SQL for the discovery queries that have an exact expected result."""

from netweir.queries.shared_sql import owner, statement

_SESSION_KEY = "sampler_address, src_addr, dst_addr, proto, src_port, dst_port"

LONG_FLOW_SESSIONS_SQL = statement(f"""
    SELECT {_SESSION_KEY}, session_start, max(span_end) AS session_end, count(*) AS records, sum(bytes)::BIGINT AS bytes,
        sum(packets)::BIGINT AS packets
    FROM (
        SELECT *, max(if(reach + INTERVAL 1 SECOND >= span_start, NULL, span_start))
            OVER (PARTITION BY {_SESSION_KEY} ORDER BY span_start) AS session_start
        FROM (SELECT *, max(span_end) OVER (
            PARTITION BY {_SESSION_KEY} ORDER BY span_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
            FROM span))
    GROUP BY ALL HAVING max(span_end) >= session_start + INTERVAL 300 SECOND""")

SERVICE_HOST_GROUPS_SQL = statement(
    """
    WITH RECURSIVE inside AS (FROM flow WHERE from_inside AND to_inside AND src_addr <> dst_addr),
    link AS (SELECT proto, service_port, src_addr AS addr, dst_addr AS peer FROM inside
             UNION SELECT proto, service_port, dst_addr, src_addr FROM inside),
    reach AS (
        SELECT proto, service_port, addr, addr AS origin FROM link GROUP BY ALL HAVING addr < min(peer)
        UNION SELECT proto, service_port, peer, origin FROM reach JOIN link USING (proto, service_port, addr))
    SELECT *, count(*) OVER (PARTITION BY proto, service_port, group_id) AS group_size
    FROM (SELECT proto, service_port, addr, min(origin) AS group_id FROM reach GROUP BY ALL)"""
)

# A shortest path never revisits a host, so the host count bounds the recursion depth.
SSH_EXPOSURE_CHAINS_SQL = statement(
    """
    WITH RECURSIVE hop AS (FROM span WHERE proto = 'TCP' AND dst_port = 22 AND to_inside),
    chain AS (
        SELECT dst_addr AS addr, 1 AS hops, span_start AS arrival FROM hop WHERE NOT from_inside
        UNION SELECT dst_addr, hops + 1, span_start FROM chain JOIN hop ON src_addr = addr AND span_start >= arrival
            WHERE hops < (SELECT count(DISTINCT dst_addr) FROM hop))
    SELECT addr, min(hops) AS min_hops, min(arrival) AS earliest_at FROM chain GROUP BY addr"""
)

APPROX_HEAVY_CONVERSATIONS_SQL = statement("""
    SELECT *, sum(estimated_bytes) OVER ()::BIGINT AS total_bytes
    FROM (SELECT src_addr, dst_addr, sum(bytes)::BIGINT AS estimated_bytes FROM flow GROUP BY ALL)
    QUALIFY total_bytes > 0 AND estimated_bytes::HUGEINT * 10000 >= total_bytes""")

INBOUND_PROBES_SQL = statement(f"""
    WITH attempts AS (
        SELECT *, NOT EXISTS (
            FROM flow reply
            WHERE reply.proto = 'TCP' AND reply.src_addr = call.dst_addr AND reply.dst_addr = call.src_addr
                AND reply.src_port = call.dst_port AND reply.dst_port = call.src_port
                AND abs(epoch_us(reply.flow_start) - epoch_us(call.flow_start)) <= 60000000) AS ignored
        FROM flow call WHERE proto = 'TCP' AND to_inside AND NOT from_inside AND tcp_flags & 18 = 2),
    sources AS (
        SELECT src_addr, count(*) AS attempts, count(*) FILTER (ignored) AS unanswered,
            count(DISTINCT dst_addr) FILTER (ignored) AS targets, count(DISTINCT dst_port) FILTER (ignored) AS ports,
            min(received_at) FILTER (ignored) AS first_seen, max(received_at) FILTER (ignored) AS last_seen
        FROM attempts GROUP BY src_addr HAVING unanswered > 0)
    SELECT src_addr, {owner("asn", "src_addr")} AS asn, {owner("as_name", "src_addr")} AS as_name,
        {owner("country_code", "src_addr")} AS country_code, * EXCLUDE (src_addr)
    FROM sources""")

"""DuckDB reference SQL for the report and dashboard queries."""

from netweir.queries.baselines_sql import (
    ANOMALIES,
    BY_RATIO,
    COMPARED,
    top_new_destinations_sql,
    top_new_ports_sql,
)
from netweir.queries.rankings_sql import (
    LAST_HOUR_DEVICES,
    NEWEST_FLOWS_ORDER,
    NONSTANDARD,
    QUIC,
    SSH,
    SSH_KEY,
    top_pairs,
    top_sources,
    top_totals,
)
from netweir.queries.shared_sql import (
    CONVERSATION,
    EPOCH,
    NOW,
    ranked,
    seconds,
    statement,
)
from netweir.queries.traffic_sql import (
    DEVICE_THROUGHPUT,
    INGEST_STATE,
    LAST_WEEK,
    THROUGHPUT,
    collector_buckets_sql,
)

_QUARTER_HOUR = f"BETWEEN {NOW} - INTERVAL 15 MINUTE AND {NOW}"
_SIX_HOURS = f"BETWEEN {NOW} - INTERVAL 6 HOUR AND {NOW}"
_LIVE = f"received_at {_QUARTER_HOUR}"
_RANGE = f"received_at {_SIX_HOURS}"
_DEVICE = "'10.0.0.10'"
_SENT = f"{_RANGE} AND src_addr = {_DEVICE}"
_INVOLVED = f"{_RANGE} AND {_DEVICE} IN (src_addr, dst_addr)"


def _union_with_label(label: str, **queries: str) -> str:
    return " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS {label}, * FROM ({query})"
        for name, query in queries.items()
    )


def _rename_recent_columns(query: str) -> str:
    return (
        f"SELECT * RENAME (recent_bytes AS bytes, recent_flows AS flows) FROM ({query})"
    )


def _panel_sizes(**panels: str) -> str:
    def summarize_panel(panel: str, query: str) -> str:
        total_bytes = (
            "NULL"
            if panel in ("collector_series", "inventory_current")
            else "coalesce(sum(bytes), 0)"
        )
        return f"SELECT count(*) AS row_count, {total_bytes}::BIGINT AS bytes FROM ({query})"

    return statement(
        _union_with_label(
            "panel",
            **{panel: summarize_panel(panel, query) for panel, query in panels.items()},
        )
    )


# Flow report findings, excluding the free-text message column.
FLOW_FINDINGS_SQL = statement(
    f"""
    WITH findings (finding, rank_no, severity, points, amount) AS (
        SELECT 'no_flows', 1, 'warning', 20, NULL::BIGINT WHERE NOT EXISTS (FROM flow WHERE {LAST_WEEK})
        UNION ALL SELECT 'ingestion_stale', 1, 'warning', 25, NULL
            WHERE NOT EXISTS (FROM flow WHERE received_at >= {NOW} - INTERVAL 300 SECOND)
        UNION ALL SELECT 'no_exporter', 1, 'critical', 40, NULL
            WHERE NOT EXISTS (FROM flow WHERE received_at > {NOW} - INTERVAL 15 MINUTE)
        UNION ALL SELECT 'large_outbound_transfer', rank_no, 'info', 5, bytes
            FROM ({top_totals(CONVERSATION, f"{LAST_WEEK} AND outbound", 5)}) WHERE bytes > 524288000
        UNION ALL SELECT 'udp443_majority', 1, 'note', 0,
                sum(if(proto = 'UDP' AND dst_port = 443, bytes, 0))::BIGINT AS quic
            FROM flow WHERE {LAST_WEEK} HAVING 2 * quic > sum(bytes)
        UNION ALL SELECT 'nonstandard_ports', 1, 'note', 0, count(*)
            FROM ({top_totals(CONVERSATION, f"{LAST_WEEK} AND {NONSTANDARD}", 10)}) HAVING count(*) > 0
        UNION ALL SELECT 'ssh_activity', 1, 'note', 0, count(*)
            FROM ({top_totals(SSH_KEY, f"{LAST_WEEK} AND {SSH}", 10)}) HAVING count(*) > 0)
    FROM findings
    UNION ALL SELECT 'risk_score', 1, 'total', least(coalesce(sum(points), 0), 100)::INT, NULL FROM findings"""
)

_ZONE = "'America/New_York'"


def _local_midnight(day: str) -> str:
    return f"timezone('UTC', timezone({_ZONE}, ({day})::TIMESTAMP))"


def _format_local_time(timestamp: str) -> str:
    local_time = f"timezone({_ZONE}, timezone('UTC', {timestamp}))"
    return f"strftime({local_time}, '%Y-%m-%dT%H:%M:%S') || printf('%+03d:00', date_diff('hour', {timestamp}, {local_time}))"


DAILY_REPORT_ARCHIVE_SQL = statement(f"""
    WITH dated AS (
        SELECT *, timezone({_ZONE}, timezone('UTC', received_at))::DATE AS report_date
        FROM flow WHERE received_at < {NOW}),
    days AS (
        SELECT report_date, {_local_midnight("report_date")} AS since_utc,
            least({_local_midnight("report_date + 1")}, {NOW}) AS until_utc, count(*) AS flows,
            sum(bytes)::BIGINT AS total_bytes, sum(if(proto = 'UDP' AND dst_port = 443, bytes, 0)) AS quic,
            max(received_at) AS newest
        FROM dated GROUP BY report_date),
    talkers AS (
        SELECT DISTINCT ON (report_date) report_date, src_addr AS top_talker
        FROM dated GROUP BY report_date, src_addr ORDER BY report_date, sum(bytes) DESC, src_addr),
    uploads AS (
        SELECT report_date, least(count(*), 5) AS scored
        FROM (SELECT report_date FROM dated WHERE outbound GROUP BY 1, {CONVERSATION} HAVING sum(bytes) > 524288000)
        GROUP BY report_date)
    SELECT report_date, since_utc, until_utc, {_format_local_time("since_utc")} AS since_local,
        {_format_local_time("until_utc")} AS until_local, date_diff('second', since_utc, until_utc) AS duration_seconds,
        flows, total_bytes, 100 * quic / nullif(total_bytes, 0) AS udp443_percent, top_talker,
        (25 * (newest < until_utc - INTERVAL 300 SECOND)::INT + 40 * (newest <= until_utc - INTERVAL 15 MINUTE)::INT
            + 5 * coalesce(scored, 0))::INT AS risk_score
    FROM days NATURAL JOIN talkers NATURAL LEFT JOIN uploads""")

_BASELINE_LISTS = _union_with_label(
    "section",
    current_vs_baseline=ranked(COMPARED, BY_RATIO, 10),
    volume_anomalies=ranked(ANOMALIES, "bytes DESC, src_addr", 10),
    new_ports=_rename_recent_columns(top_new_ports_sql("significant", 10)),
    new_external_destinations=_rename_recent_columns(
        top_new_destinations_sql("significant", 10)
    ),
    recent_top_devices=LAST_HOUR_DEVICES,
)
BASELINE_REPORT_SQL = statement(f"""
    WITH lists AS (
        SELECT section, rank_no, src_addr, src_name, dst_addr, proto, dst_port, bytes, flows FROM ({_BASELINE_LISTS}))
    FROM lists UNION ALL BY NAME
    SELECT 'risk_score' AS section, 1 AS rank_no, (
        least(20, 20 * count(*) FILTER (lists.section = 'volume_anomalies'))
        + least(20, 3 * count(*) FILTER (lists.section = 'new_external_destinations'))
        + least(15, 2 * count(*) FILTER (lists.section = 'new_ports')))::INT AS points
    FROM lists""")

OVERVIEW_DASHBOARD_SQL = _panel_sizes(
    throughput_series=f"FROM ({THROUGHPUT}) WHERE bucket_start {_QUARTER_HOUR}",
    collector_series=collector_buckets_sql(_LIVE),
    top_talkers=top_totals("src_addr", _LIVE, 10),
    top_destinations=top_totals("dst_addr", _LIVE, 10),
    top_ports=top_totals("proto, dst_port", _LIVE, 20),
    top_internal_sources=top_totals("src_addr", f"{_LIVE} AND from_inside", 20),
    top_conversations=top_totals(CONVERSATION, _LIVE, 25),
    large_outbound=top_totals(CONVERSATION, f"{_LIVE} AND outbound", 25),
    nonstandard_ports=top_totals(CONVERSATION, f"{_LIVE} AND {NONSTANDARD}", 25),
    ssh_activity=top_totals(
        "src_addr, dst_addr, src_port, dst_port", f"{_LIVE} AND {SSH}", 25
    ),
    newest_flows=ranked(f"FROM flow WHERE {_LIVE}", NEWEST_FLOWS_ORDER, 50),
    inventory_current="FROM device",
)

DEVICE_DASHBOARD_SQL = _panel_sizes(
    device_throughput_series=f"FROM ({DEVICE_THROUGHPUT}) WHERE device_addr = {_DEVICE} AND bucket_start {_SIX_HOURS}",
    collector_series=collector_buckets_sql(_INVOLVED),
    current_vs_baseline=f"FROM ({COMPARED}) WHERE src_addr = {_DEVICE}",
    device_external_destinations=top_totals(CONVERSATION, f"{_SENT} AND outbound", 25),
    top_conversations=top_totals(CONVERSATION, _INVOLVED, 25),
    top_ports=top_totals("proto, dst_port", _SENT, 20),
    new_external_destinations=_rename_recent_columns(
        top_new_destinations_sql(f"src_addr = {_DEVICE}", 25)
    ),
    ssh_activity=top_totals(SSH_KEY, f"{_INVOLVED} AND {SSH}", 25),
)

_SECURITY_LISTS = _union_with_label(
    "panel",
    current_vs_baseline=ranked(COMPARED, BY_RATIO, 25),
    new_external_destinations=_rename_recent_columns(
        top_new_destinations_sql("true", 50)
    ),
    new_ports=_rename_recent_columns(top_new_ports_sql("true", 50)),
    large_outbound=top_pairs(f"{_RANGE} AND outbound", 50),
    nonstandard_ports=top_pairs(f"{_RANGE} AND {NONSTANDARD}", 50),
    ssh_activity=top_pairs(f"{_RANGE} AND {SSH}", 50, SSH_KEY),
    high_flow_sources=top_sources(f"{_RANGE} AND from_inside", 25, by="flows"),
    quic_by_device=top_sources(f"{_RANGE} AND from_inside AND {QUIC}", 25),
)
SECURITY_DASHBOARD_SQL = statement(f"""
    SELECT panel, rank_no, src_addr, src_name, dst_addr, dst_name, proto, src_port, dst_port, bytes, flows
    FROM ({_SECURITY_LISTS})""")

HEALTH_DASHBOARD_SQL = statement(f"""
    SELECT *, (SELECT count(*) FROM device) AS devices,
        (SELECT {seconds(NOW)} - coalesce({seconds("max(updated_at)")}, 0) FROM device) AS inventory_age_seconds
    FROM ({INGEST_STATE})""")

WALLBOARD_DASHBOARD_SQL = statement(f"""
    SELECT coalesce(max(bucket_start), {EPOCH}) AS latest_bucket, coalesce(sum(bytes), 0) * 8 / 300 AS bits_per_sec,
        coalesce(sum(packets), 0) / 300 AS packets_per_sec, count(*) AS flows,
        {seconds(NOW)} - {seconds("latest_bucket")} AS rollup_age_seconds,
        (rollup_age_seconds <= 900)::INT AS health_state
    FROM (FROM slice QUALIFY rank() OVER (ORDER BY bucket_start DESC) = 1)""")

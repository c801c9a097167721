"""DuckDB reference SQL for the baseline queries."""

from netweir.queries.shared_sql import (
    CONVERSATION,
    NOW,
    TOTALS,
    device,
    name,
    ranked,
    statement,
)

_THIS_HOUR = f"date_trunc('hour', {NOW})"
_LABELS = f"{name('src_addr')} AS src_name, {device('device_type', 'src_addr')} AS src_device_type"
_STATISTICS = """avg(bytes) AS avg_bytes, stddev_pop(bytes) AS stddev_bytes, median(bytes) AS p50_bytes,
    quantile_cont(bytes, 0.95) AS p95_bytes, max(bytes) AS max_bytes, avg(flows) AS avg_flows,
    quantile_cont(flows, 0.95) AS p95_flows"""
_ANOMALOUS = "baseline_buckets >= 3 AND bytes > 2 * p95_bytes AND bytes > 3 * avg_bytes AND bytes > 100000000"


def _device_totals(unit: str) -> str:
    return f"""SELECT src_addr, date_trunc('{unit}', received_at) AS bucket_start, {TOTALS}
        FROM flow WHERE from_inside GROUP BY ALL"""


def volume_alerts(history_condition: str) -> str:
    """Build SQL for anomalous device-hours `h`, baselined on same-hour totals `past` matching `history_condition`."""
    return f"""
    WITH hours AS ({_device_totals("hour")})
    SELECT * FROM (
        SELECT h.src_addr, h.bucket_start, h.bytes, count(*) AS baseline_buckets, avg(past.bytes) AS avg_bytes,
            quantile_cont(past.bytes, 0.95) AS p95_bytes
        FROM hours h JOIN hours past ON past.src_addr = h.src_addr AND hour(past.bucket_start) = hour(h.bucket_start)
        WHERE {history_condition} GROUP BY ALL)
    WHERE {_ANOMALOUS}"""


def _new_keys_sql(key: str, scope: str, labels: str) -> str:
    return f"""
    SELECT {key}, {labels}, recent_bytes, recent_flows, recent_bytes > 1048576 OR recent_flows >= 10 AS significant
    FROM (SELECT {key}, sum(bytes)::BIGINT AS recent_bytes, count(*) AS recent_flows FROM slice
          WHERE {scope} AND bucket_start >= {NOW} - INTERVAL 1 HOUR GROUP BY ALL)
    ANTI JOIN (FROM flow WHERE received_at >= TIMESTAMP '2025-03-06 15:00' AND received_at < {_THIS_HOUR})
        USING ({key})"""


_HOURLY = f"""
    SELECT src_addr, hour(bucket_start)::INT AS hour_of_day, count(*) AS buckets, {_STATISTICS}
    FROM ({_device_totals("hour")}) WHERE bucket_start < {_THIS_HOUR} GROUP BY ALL"""
COMPARED = f"""
    SELECT src_addr, {_LABELS}, bytes, packets, flows, coalesce(buckets, 0) AS baseline_buckets,
        coalesce(b.avg_bytes, 0) AS avg_bytes, coalesce(b.p95_bytes, 0) AS p95_bytes,
        coalesce(b.max_bytes, 0) AS max_bytes, (bytes - b.avg_bytes) / nullif(stddev_bytes, 0) AS z_bytes,
        bytes / nullif(b.avg_bytes, 0) AS ratio_to_avg, bytes / nullif(b.p95_bytes, 0) AS ratio_to_p95
    FROM ({_device_totals("hour")}) LEFT JOIN (FROM ({_HOURLY}) WHERE hour_of_day = hour({NOW})) b USING (src_addr)
    WHERE bucket_start = {_THIS_HOUR}"""
BY_RATIO = "coalesce(ratio_to_p95, 0) DESC, bytes DESC, src_addr"
ANOMALIES = f"FROM ({COMPARED}) WHERE {_ANOMALOUS}"
UNSEEN_PORTS = _new_keys_sql(
    "src_addr, proto, dst_port", "from_inside", f"{name('src_addr')} AS src_name"
)
UNSEEN_DESTINATIONS = _new_keys_sql(
    CONVERSATION,
    "outbound",
    f"{name('src_addr')} AS src_name, {name('dst_addr')} AS dst_name",
)


def top_new_ports_sql(condition: str, limit: int) -> str:
    return ranked(
        f"FROM ({UNSEEN_PORTS}) WHERE {condition}",
        "recent_bytes DESC, src_addr, proto, dst_port",
        limit,
    )


def top_new_destinations_sql(condition: str, limit: int) -> str:
    return ranked(
        f"FROM ({UNSEEN_DESTINATIONS}) WHERE {condition}",
        f"recent_bytes DESC, {CONVERSATION}",
        limit,
    )


HOURLY_BASELINE_SQL = statement(
    f"SELECT src_addr, hour_of_day, {_LABELS}, * EXCLUDE (src_addr, hour_of_day) FROM ({_HOURLY})"
)

DAILY_BASELINE_SQL = statement(f"""
    SELECT src_addr, {_LABELS}, * EXCLUDE (src_addr)
    FROM (SELECT src_addr, count(*) AS days, {_STATISTICS} FROM ({_device_totals("day")})
          WHERE bucket_start < {NOW}::DATE GROUP BY ALL)""")

BASELINE_COVERAGE_SQL = statement(f"""
    SELECT count(*) AS hourly_baseline_rows, count(*) FILTER (buckets >= 3) AS mature_hourly_baseline_rows,
        coalesce(min(buckets), 0) AS min_buckets, coalesce(max(buckets), 0) AS max_buckets, avg(buckets) AS avg_buckets
    FROM ({_HOURLY})""")

CURRENT_VS_BASELINE_SQL = statement(COMPARED)

BASELINE_RANKING_SQL = statement(f"""
    SELECT src_addr, rank_no, src_name, bytes, baseline_buckets, p95_bytes, ratio_to_p95
    FROM ({ranked(COMPARED, BY_RATIO, 25)})""")

VOLUME_ANOMALIES_SQL = statement(f"""
    SELECT src_addr, rank_no, src_name, bytes, flows, baseline_buckets, avg_bytes, p95_bytes
    FROM ({ranked(ANOMALIES, "bytes DESC, src_addr", None)})""")

VOLUME_ANOMALY_BACKTEST_SQL = statement(
    volume_alerts("past.bucket_start < h.bucket_start")
)

NEW_PORTS_SQL = statement(UNSEEN_PORTS)

NEW_EXTERNAL_DESTINATIONS_SQL = statement(UNSEEN_DESTINATIONS)

TOP_NEW_PORTS_SQL = statement(f"""
    SELECT src_addr, proto, dst_port, rank_no, src_name, recent_bytes, recent_flows
    FROM ({top_new_ports_sql("significant", 10)})""")

TOP_NEW_DESTINATIONS_SQL = statement(f"""
    SELECT {CONVERSATION}, rank_no, src_name, dst_name, recent_bytes, recent_flows
    FROM ({top_new_destinations_sql("significant", 10)})""")

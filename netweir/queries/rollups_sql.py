"""DuckDB reference SQL for the rollup queries."""

from netweir.queries.shared_sql import (
    CONVERSATION,
    EPOCH,
    NOW,
    TOTALS,
    device,
    name,
    latest_devices,
    seconds,
    slices,
    statement,
)

GRAINS = ("5m", "conversation_5m", "1h", "1d")
DIRECTED_GRAINS = ("5m", "1h", "1d")


def rollup(grain: str, flows: str = "flow", sliced: str = "slice") -> str:
    """Build the query for one unlabelled rollup. Daily buckets are timestamps at midnight."""
    if grain in ("1h", "1d"):
        bucket = f"date_trunc('{'hour' if grain == '1h' else 'day'}', received_at)::TIMESTAMP AS bucket_start"
        time_bounds = "min(received_at) AS first_seen, max(received_at) AS last_seen"
        return f"SELECT {bucket}, {CONVERSATION}, {TOTALS}, {time_bounds} FROM {flows} GROUP BY ALL"
    endpoint_pair = "least(src_addr, dst_addr) AS endpoint_a_addr, greatest(src_addr, dst_addr) AS endpoint_b_addr"
    key = CONVERSATION if grain == "5m" else f"{endpoint_pair}, proto, service_port"
    time_bounds = "min(span_start) AS first_seen, max(span_end) AS last_seen"
    return f"SELECT bucket_start, {key}, {TOTALS}, {time_bounds} FROM {sliced} GROUP BY ALL"


def per_grain(select_list: str, grains: tuple[str, ...] = GRAINS) -> str:
    """Build a query that applies the same aggregation to each rollup and unions the results with a `grain` column."""
    return " UNION ALL ".join(
        f"SELECT '{grain}' AS grain, * FROM (SELECT {select_list} FROM ({rollup(grain)}) GROUP BY ALL)"
        for grain in grains
    )


def _endpoint_columns(side: str) -> str:
    address = f"{side}_addr"
    return f"{address}, {name(address)} AS {side}_name, {device('device_type', address)} AS {side}_device_type"


_VALUE_COLUMNS = "bytes, packets, flows, first_seen, last_seen"
_DIRECTED_COLUMNS = f"{_endpoint_columns('src')}, {_endpoint_columns('dst')}, proto, dst_port, {_VALUE_COLUMNS}"
_SIZE_AGGREGATES = "count(*) AS row_count, coalesce(sum(bytes), 0)::BIGINT AS bytes"


def _conversation_run(run_at: str, since: str) -> str:
    received_spans = f"(FROM span WHERE received_at BETWEEN {since} AND {run_at})"
    return f"""(
    WITH device AS ({latest_devices(f"device_version WHERE ip <> '' AND updated_at <= {run_at}")})
    SELECT bucket_start, {_endpoint_columns("endpoint_a")}, {_endpoint_columns("endpoint_b")}, proto, service_port, {_VALUE_COLUMNS}
    FROM ({rollup("conversation_5m", sliced=f"({slices(received_spans, run_at)})")}) WHERE bucket_start >= {since})"""


FLOW_SLICES_SQL = statement(
    f"SELECT bucket_start, {CONVERSATION}, src_port, span_start, span_end, bytes, packets FROM slice"
)

ROLLUP_5M_SQL = statement(
    f"SELECT bucket_start, {_DIRECTED_COLUMNS} FROM ({rollup('5m')})"
)

CONVERSATION_5M_SQL = statement(f"""
    SELECT bucket_start, {_endpoint_columns("endpoint_a")}, {_endpoint_columns("endpoint_b")}, proto, service_port, {_VALUE_COLUMNS}
    FROM ({rollup("conversation_5m")})""")

CONVERSATION_VIEW_SQL = statement(
    f"""
    WITH earlier AS {_conversation_run(f"({NOW} - INTERVAL 1 DAY)", "TIMESTAMP '-infinity'")},
    later AS {_conversation_run(NOW, f"time_bucket(INTERVAL 5 MINUTE, {NOW} - INTERVAL 36 HOUR)")}
    FROM later UNION ALL
    FROM earlier ANTI JOIN later USING (bucket_start, endpoint_a_addr, endpoint_b_addr, proto, service_port)"""
)

ROLLUP_1H_SQL = statement(
    f"SELECT bucket_start, {_DIRECTED_COLUMNS} FROM ({rollup('1h')})"
)

ROLLUP_1D_SQL = statement(
    f"SELECT bucket_start::DATE AS bucket_start, {_DIRECTED_COLUMNS} FROM ({rollup('1d')})"
)

_SOURCE_TOTAL_COLUMNS = (
    "bucket_start, src_addr, sum(COLUMNS('^(bytes|packets|flows)$'))::BIGINT"
)
DEVICE_ROLLUPS_SQL = statement(
    f"""
    SELECT grain, bucket_start, {_endpoint_columns("src")}, bytes, packets, flows FROM ({per_grain(_SOURCE_TOTAL_COLUMNS, DIRECTED_GRAINS)})"""
)

ROLLUP_SUMMARY_SQL = statement(
    f"""
    SELECT grain, row_count, first_bucket, last_bucket, bytes
    FROM ({per_grain(f"{_SIZE_AGGREGATES}, min(bucket_start) AS first_bucket, max(bucket_start) AS last_bucket")})"""
)

ROLLUP_FRESHNESS_SQL = statement(
    f"""
    SELECT *, {seconds(NOW)} - {seconds("latest_bucket")} AS age_seconds
    FROM ({per_grain(f"{_SIZE_AGGREGATES}, coalesce(max(bucket_start), {EPOCH}) AS latest_bucket", DIRECTED_GRAINS)})"""
)

ROLLUP_RECONCILIATION_SQL = statement(f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM span),
    sliced AS (SELECT id, sum(bytes) AS counted FROM ({slices("numbered")}) GROUP BY id)
    SELECT *, sliced_bytes + lost_bytes - bytes AS drift_bytes FROM (
        SELECT received_at::DATE AS received_date, count(*) AS flows, sum(bytes)::BIGINT AS bytes,
            sum(coalesce(counted, 0))::BIGINT AS sliced_bytes, count(*) - count(counted) AS lost_flows,
            sum(if(counted IS NULL, bytes, 0))::BIGINT AS lost_bytes
        FROM numbered LEFT JOIN sliced USING (id) GROUP BY ALL)""")

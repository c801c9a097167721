"""DuckDB reference SQL for the results of store setup and maintenance."""

from netweir.queries.ingestion_sql import FLOW_INGEST_SQL
from netweir.queries.inventory_sql import SYNCED_INVENTORY
from netweir.queries.ownership_sql import synced_ownership
from netweir.queries.rollups_sql import rollup
from netweir.queries.shared_sql import (
    FLOW_COLUMNS,
    NOW,
    is_internal,
    latest_devices,
    slices,
    statement,
)

_CUTOFFS = {
    "5m": f"time_bucket(INTERVAL 5 MINUTE, {NOW} - INTERVAL 36 HOUR)",
    "conversation_5m": f"time_bucket(INTERVAL 5 MINUTE, {NOW} - INTERVAL 36 HOUR)",
    "1h": f"date_trunc('hour', {NOW} - INTERVAL 14 DAY)",
    "1d": f"date_trunc('day', {NOW} - INTERVAL 60 DAY)",
}
_CUTOFFS_AFTER_EXPIRY = {
    **_CUTOFFS,
    "1h": f"date_trunc('hour', {NOW} - INTERVAL 167 HOUR)",
    "1d": f"date_trunc('day', {NOW} - INTERVAL 6 DAY)",
}


def _rollup_run_sql(
    grain: str, run_at: str, flow_filter: str, bucket_filter: str
) -> str:
    input_sql = f"(FROM span WHERE received_at <= {run_at} AND {flow_filter})"
    return f"""
    SELECT '{grain}' AS grain, bucket_start, {run_at} AS updated_at, bytes, packets, flows
    FROM ({rollup(grain, input_sql, f"({slices(input_sql, run_at)})")}) WHERE {bucket_filter}"""


def _refreshed_rollups_sql(cutoffs: dict[str, str]) -> str:
    """Return SQL for the rollup rows after a full build a day ago and an incremental refresh from `cutoffs` now."""
    return " UNION ALL ".join(
        _rollup_run_sql(grain, *run_args)
        for grain, cutoff in cutoffs.items()
        for run_args in (
            (f"({NOW} - INTERVAL 1 DAY)", "true", f"bucket_start < {cutoff}"),
            (NOW, f"received_at >= {cutoff}", f"bucket_start >= {cutoff}"),
        )
    )


def _retention_counts_sql(
    table_name: str, relation: str, time_column: str, retention_days: int
) -> str:
    return f"""SELECT '{table_name}' AS table_name, {time_column}::DATE AS row_date, count(*) AS rows_before,
        count(*) FILTER (date_trunc('second', {time_column}) + INTERVAL {retention_days} DAY > {NOW}) AS rows_kept
        FROM {relation} GROUP BY ALL"""


def _table_stats_sql(
    table_name: str, relation: str, time_column: str, has_bytes: bool = False
) -> str:
    bytes_expr = "coalesce(sum(bytes), 0)" if has_bytes else "NULL"
    return f"""SELECT '{table_name}' AS object_name, count(*) AS row_count, max({time_column}) AS newest, {bytes_expr}::BIGINT AS bytes
        FROM {relation}"""


def _union_all_sql(*queries: str) -> str:
    return statement(" UNION ALL ".join(queries))


ROLLUP_REFRESH_SQL = statement(f"""
    SELECT grain, updated_at, count(*) AS row_count, min(bucket_start) AS first_bucket,
        max(bucket_start) AS last_bucket, sum(bytes)::BIGINT AS bytes
    FROM ({_refreshed_rollups_sql(_CUTOFFS)}) GROUP BY ALL""")

REFRESH_AFTER_EXPIRY_SQL = statement(f"""
    SELECT grain, bucket_start, updated_at, count(*) AS row_count, sum(COLUMNS('^(bytes|packets|flows)$'))::BIGINT
    FROM (
        {_refreshed_rollups_sql(_CUTOFFS_AFTER_EXPIRY)}
        UNION ALL SELECT 'raw', date_trunc('day', received_at), NULL, bytes, packets, 1
        FROM flow WHERE date_trunc('second', received_at) > {NOW} - INTERVAL 7 DAY)
    GROUP BY ALL""")

RETENTION_SWEEP_SQL = _union_all_sql(
    _retention_counts_sql("flows", "flow", "received_at", 7),
    _retention_counts_sql("dns_events", "lookup", "event_time", 30),
    _retention_counts_sql("ip_ownership", "owner_version", "updated_at", 30),
)

_FACT_TABLE_STATS = (
    _table_stats_sql("flows", "flow", "received_at", has_bytes=True),
    _table_stats_sql("dns_events", "lookup", "event_time"),
)

CATALOG_SETUP_SQL = _union_all_sql(
    *_FACT_TABLE_STATS,
    _table_stats_sql("inventory_current", "device", "updated_at"),
    _table_stats_sql("ownership_current", "owner", "updated_at"),
    _table_stats_sql(
        "conversation_5m",
        f"({rollup('conversation_5m')})",
        "bucket_start",
        has_bytes=True,
    ),
    *(
        _table_stats_sql(
            f"rollup_{grain}", f"({rollup(grain)})", "bucket_start", has_bytes=True
        )
        for grain in ("5m", "1h", "1d")
    ),
)

TABLE_COUNTS_SQL = _union_all_sql(
    *_FACT_TABLE_STATS,
    _table_stats_sql("device_inventory", "device_version", "updated_at"),
    _table_stats_sql("ip_ownership", "owner_version", "updated_at"),
)

SCHEDULED_CYCLE_SQL = statement(f"""
    WITH stored AS (SELECT {FLOW_COLUMNS} FROM flow UNION ALL {FLOW_INGEST_SQL}),
    owned AS (SELECT ip FROM ({synced_ownership("stored")}) WHERE asn <> 0),
    named AS ({latest_devices(f"({SYNCED_INVENTORY})")})
    SELECT src_addr, received_at::DATE AS received_date, coalesce(nullif(named.name, ''), src_addr) AS src_name,
        sum(bytes)::BIGINT AS bytes, count(*) AS flows, sum(if(owned.ip IS NULL, 0, bytes))::BIGINT AS owned_bytes
    FROM stored LEFT JOIN named ON named.ip = src_addr LEFT JOIN owned ON owned.ip = dst_addr
    WHERE {is_internal("src_addr")} GROUP BY ALL""")

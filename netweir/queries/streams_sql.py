"""DuckDB reference SQL for the final output of each stream, written as batch queries over the full tables."""

from netweir.queries.baselines_sql import volume_alerts
from netweir.queries.ingestion_sql import FLOW_INGEST_SQL
from netweir.queries.inventory_sql import INVENTORY_CURRENT_SQL
from netweir.queries.labels_sql import FRESH_MATCHES
from netweir.queries.rollups_sql import per_grain
from netweir.queries.shared_sql import (
    CONVERSATION,
    FLOW_COLUMNS,
    NOW,
    seconds,
    statement,
)

STREAM_FLOW_INGEST_SQL = FLOW_INGEST_SQL

STREAM_ROLLUPS_SQL = statement(
    per_grain(
        "bucket_start, count(*) AS row_count, sum(COLUMNS('^(bytes|packets|flows)$'))::BIGINT"
    )
)

STREAM_INVENTORY_UPSERT_SQL = INVENTORY_CURRENT_SQL

STREAM_DNS_LABELS_SQL = statement(
    f"SELECT {FLOW_COLUMNS}, query_name AS dst_dns_query_name, event_time AS dst_dns_event_time FROM ({FRESH_MATCHES})"
)

STREAM_EXPORTER_OUTAGES_SQL = statement(f"""
    SELECT *, {seconds(f"coalesce(resumed_at, {NOW})")} - {seconds("silent_from")} AS silent_seconds
    FROM (SELECT sampler_address, received_at AS silent_from,
              lead(received_at) OVER (PARTITION BY sampler_address ORDER BY received_at) AS resumed_at
          FROM flow WHERE received_at <= {NOW})
    WHERE coalesce(resumed_at, {NOW}) > silent_from + INTERVAL 900 SECOND""")

STREAM_NEW_DESTINATIONS_SQL = statement(
    f"""
    SELECT * FROM (
        SELECT {CONVERSATION}, date_trunc('hour', received_at) AS bucket_start, min(received_at) AS first_seen,
            sum(bytes)::BIGINT AS bytes, count(*) AS flows
        FROM flow WHERE outbound GROUP BY ALL) h
    WHERE NOT EXISTS (
        FROM flow f WHERE f.src_addr = h.src_addr AND f.dst_addr = h.dst_addr AND f.proto = h.proto
            AND f.dst_port = h.dst_port
            AND f.received_at >= h.bucket_start - INTERVAL 14 DAY AND f.received_at < h.bucket_start)"""
)

STREAM_VOLUME_ALERTS_SQL = statement(
    volume_alerts(f"past.bucket_start < {NOW}::DATE AND h.bucket_start >= {NOW}::DATE")
)

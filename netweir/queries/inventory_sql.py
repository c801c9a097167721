"""DuckDB reference SQL for the inventory queries."""

from netweir.queries.shared_sql import (
    EPOCH,
    latest_devices,
    to_naive_timestamp,
    statement,
)

_ATTRIBUTES = (
    "mac, name, hostname, vendor, device_type, network, site_id, site_name, source"
)
_PAGES = f"""
    SELECT * REPLACE ({to_naive_timestamp("polled_at")}), try_cast(body AS JSON) AS doc,
        coalesce(http_status = 200 AND json_type(doc) = 'OBJECT', false) AS usable
    FROM inventory_pages"""


def _entries(kind: str) -> str:
    return f"""SELECT * FROM (
        SELECT page_id, polled_at, api_mode, site_id, unnest(items) AS entry,
            generate_subscripts(items, 1)::INT - 1 AS entry_no
        FROM (SELECT *, json_extract(doc, '$.data[*]') AS items FROM ({_PAGES}) WHERE usable AND kind = '{kind}'))
        WHERE json_type(entry) = 'OBJECT'"""


def _coalesce_fields(keys: str, default: str = "''") -> str:
    field_exprs = (
        f"""CASE WHEN (entry -> '$.{key}')::TEXT NOT IN ('null', '""', '[]', '{{}}') THEN entry ->> '$.{key}' END"""
        for key in keys.split()
    )
    return f"coalesce({', '.join(field_exprs)}, {default})"


def _with_last_seen(subquery: str) -> str:
    timestamp_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
    return rf"""SELECT * REPLACE (coalesce(date_trunc('second', CASE
        WHEN regexp_full_match(last_seen, '\d{{1,14}}') THEN make_timestamp(
            try_cast(last_seen AS BIGINT) * if(try_cast(last_seen AS BIGINT) > 10000000000, 1000, 1000000))
        WHEN regexp_full_match(last_seen, '\d{{4}}-\d\d-\d\d|{timestamp_pattern}') THEN try_cast(last_seen AS TIMESTAMP)
        WHEN regexp_full_match(last_seen, '{timestamp_pattern}(Z|[+-]\d\d(:?\d\d)?)')
            THEN make_timestamp(epoch_us(try_cast(last_seen AS TIMESTAMPTZ))) END), {EPOCH}) AS last_seen)
        FROM ({subquery})"""


INVENTORY_SITES_SQL = f"""
    SELECT id AS site_id, coalesce(nullif(title, ''), id) AS site_name
    FROM (
        SELECT *,
            if(api_mode = 'cloud', {_coalesce_fields("id internalReference name")}, {_coalesce_fields("id siteId name meta.name")}) AS id,
            if(api_mode = 'cloud', {_coalesce_fields("name internalReference")}, {_coalesce_fields("name meta.name meta.desc")}) AS title
        FROM ({_entries("sites")}))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, page_id DESC, entry_no DESC) = 1"""

INVENTORY_CLIENT_ROWS_SQL = _with_last_seen(f"""
    SELECT page_id, entry_no, polled_at,
        {_coalesce_fields("ipAddress ip lastIp fixedIp networkAddress")} AS ip, {_coalesce_fields("macAddress mac id")} AS mac,
        {_coalesce_fields("name displayName hostname hostName clientName userName", "nullif(mac, ''), ip")} AS name,
        {_coalesce_fields("hostname hostName")} AS hostname, {_coalesce_fields("vendor manufacturer oui")} AS vendor,
        {_coalesce_fields("type deviceType osName", "'client'")} AS device_type,
        {_coalesce_fields("network networkName vlan ssid")} AS network, coalesce(site_id, '') AS site_id,
        'unifi-client' AS source, {_coalesce_fields("lastSeen last_seen lastConnectionTime lastActivity")} AS last_seen
    FROM ({_entries("clients")})""")

INVENTORY_EQUIPMENT_ROWS_SQL = _with_last_seen(f"""
    SELECT page_id, entry_no, polled_at, {_coalesce_fields("ipAddress ip lastIp")} AS ip, {_coalesce_fields("macAddress mac id")} AS mac,
        {_coalesce_fields("name displayName model", "nullif(mac, ''), ip")} AS name, {_coalesce_fields("hostname hostName")} AS hostname,
        'Ubiquiti' AS vendor, {_coalesce_fields("type model", "'unifi-device'")} AS device_type,
        {_coalesce_fields("network networkName")} AS network, coalesce(site_id, '') AS site_id,
        'unifi-device' AS source, {_coalesce_fields("lastSeen last_seen lastConnectionTime")} AS last_seen
    FROM ({_entries("devices")})""")

INVENTORY_FAILURES_SQL = f"""
    SELECT polled_at, site_id, kind, count(*) AS failed_pages,
        first(CASE WHEN http_status IS NULL THEN 'no reply' WHEN http_status = 200 THEN 'unreadable body'
                   ELSE 'HTTP ' || http_status END ORDER BY page_id) AS reason
    FROM ({_PAGES}) WHERE NOT usable GROUP BY ALL"""

CURRENT_INVENTORY = f"""
    SELECT ip, {_ATTRIBUTES}, (SELECT max(v.last_seen) FROM device_version v WHERE v.ip = device.ip) AS last_seen,
        updated_at AS latest_updated_at
    FROM device"""
INVENTORY_CURRENT_SQL = statement(CURRENT_INVENTORY)

KNOWN_DEVICES_SQL = statement(
    f"SELECT ip, name AS device, device_type, vendor, network, source, last_seen FROM ({CURRENT_INVENTORY})"
)

UNKNOWN_DEVICES_SQL = statement(
    """
    SELECT src_addr, sum(bytes)::BIGINT AS bytes, count(*) AS flows, count(DISTINCT dst_addr) AS destinations,
        min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM flow WHERE from_inside AND src_addr NOT IN (SELECT ip FROM device_version) GROUP BY ALL"""
)

SYNCED_INVENTORY = f"""
    WITH whole AS (
        SELECT page_id FROM ({_PAGES}) QUALIFY bool_and(usable) OVER (PARTITION BY polled_at, site_id, kind)),
    polled AS (
        SELECT entry.*, coalesce(site.site_name, entry.site_id) AS site_name, polled_at AS updated_at
        FROM ({INVENTORY_CLIENT_ROWS_SQL} UNION ALL {INVENTORY_EQUIPMENT_ROWS_SQL}) entry
        LEFT JOIN ({INVENTORY_SITES_SQL}) site ON site.site_id = entry.site_id
        WHERE page_id IN (FROM whole) AND (ip <> '' OR mac <> '')),
    merged AS (SELECT ip, {_ATTRIBUTES}, last_seen, updated_at FROM (FROM device_version UNION ALL BY NAME FROM polled))
    {latest_devices("merged", "ip, mac, source")}"""
INVENTORY_SYNC_SQL = statement(SYNCED_INVENTORY)

INVENTORY_COMPACTION_SQL = statement(
    """
    SELECT * FROM device_version v
    QUALIFY row_number() OVER (PARTITION BY ip, mac, source ORDER BY updated_at DESC, v DESC) = 1"""
)

_WITHIN_VALIDITY_PERIOD = (
    "received_at >= valid_from AND (valid_to IS NULL OR received_at < valid_to)"
)
ADDRESS_HOLDER_HISTORY_SQL = statement(
    f"""
    WITH runs AS (
        SELECT *, row_number() OVER (PARTITION BY ip ORDER BY updated_at)
            - row_number() OVER (PARTITION BY ip, mac ORDER BY updated_at) AS run
        FROM ({latest_devices("device_version WHERE ip <> ''", "ip, updated_at")})),
    tenures AS (
        SELECT ip, min(updated_at) AS valid_from,
            lead(min(updated_at)) OVER (PARTITION BY ip ORDER BY min(updated_at)) AS valid_to,
            mac, arg_max(name, updated_at) AS name, arg_max(device_type, updated_at) AS device_type
        FROM runs GROUP BY ip, mac, run),
    sent AS (
        SELECT tenures.*, coalesce(sum(bytes), 0)::BIGINT AS sent_bytes, count(bytes) AS sent_flows
        FROM tenures LEFT JOIN flow ON src_addr = ip AND {_WITHIN_VALIDITY_PERIOD} GROUP BY ALL)
    SELECT sent.*, coalesce(sum(bytes), 0)::BIGINT AS received_bytes, count(bytes) AS received_flows
    FROM sent LEFT JOIN flow ON dst_addr = ip AND {_WITHIN_VALIDITY_PERIOD} GROUP BY ALL"""
)

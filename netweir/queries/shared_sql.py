"""SQL fragments shared by the DuckDB reference queries.

The reference queries favour clarity and use different logic from the Spark code, so they provide an independent check.
They read views named after the landing tables and return all times as timezone-naive UTC timestamps.
"""

NOW = "TIMESTAMP '2025-03-20 14:42:30'"
EPOCH = "TIMESTAMP '1970-01-01'"
CONVERSATION = "src_addr, dst_addr, proto, dst_port"
FLOW_COLUMNS = """received_at, flow_start, flow_end, sampler_address, src_addr, dst_addr, proto, src_port, dst_port,
    bytes, packets, in_if, out_if, tcp_flags, next_hop"""
TOTALS = (
    "sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets, count(*) AS flows"
)


def is_internal(address: str) -> str:
    return rf"regexp_matches({address}, '^(10|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\.')"


def to_naive_timestamp(column: str) -> str:
    return f"make_timestamp(epoch_us({column})) AS {column}"


def seconds(timestamp: str) -> str:
    return f"(epoch_us({timestamp}) // 1000000)"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Build an integer division expression that rounds half to even."""
    quotient = f"(({numerator}) // ({denominator}))"
    twice_remainder = f"2 * (({numerator}) % ({denominator}))"
    return f"""({quotient} + CASE WHEN {twice_remainder} = ({denominator}) THEN {quotient} % 2
        ELSE ({twice_remainder} > ({denominator}))::INT END)::BIGINT"""


def format_size(value: str, base: int = 1024, units: str = "B KiB MiB GiB TiB") -> str:
    def build_when_clause(power: int, unit: str) -> str:
        hundredths = divide_half_even(
            f"round(({value}) * 100)::HUGEINT", str(base**power)
        )
        return f"WHEN {value} >= {base**power if power else 0} THEN printf('%.2f {unit}', {hundredths} / 100)"

    return f"CASE {' '.join(build_when_clause(*unit) for unit in reversed(list(enumerate(units.split()))))} END"


def device(label: str, address: str) -> str:
    return f"coalesce((SELECT d.{label} FROM device d WHERE d.ip = {address}), '')"


def owner(label: str, address: str) -> str:
    return f"coalesce((SELECT o.{label} FROM owner o WHERE o.ip = {address}), {0 if label == 'asn' else repr('')})"


def name(address: str) -> str:
    return f"coalesce(nullif({device('name', address)}, ''), {address})"


def org_or_name(address: str) -> str:
    return f"coalesce(nullif({owner('as_name', address)}, ''), {name(address)})"


def ranked(query: str, order_by: str, limit: int | None, per: str = "") -> str:
    """Build a query that adds `rank_no` and keeps the top `limit` rows, optionally partitioned by `per`."""
    window = f"{f'PARTITION BY {per}' if per else ''} ORDER BY {order_by}"
    ranked_query = (
        f"SELECT *, row_number() OVER ({window})::INT AS rank_no FROM ({query})"
    )
    return (
        ranked_query if limit is None else f"{ranked_query} QUALIFY rank_no <= {limit}"
    )


def slices(spans: str = "span", as_of: str = NOW) -> str:
    """Build a query with one prorated row per span and five-minute bucket in the 30 days up to `as_of`."""
    return f"""
    SELECT * EXCLUDE (s, e, b, overlap) REPLACE (
            {divide_half_even("bytes::HUGEINT * overlap", "e - s")} AS bytes,
            {divide_half_even("packets::HUGEINT * overlap", "e - s")} AS packets),
        make_timestamp(b * 1000000) AS bucket_start
    FROM (
        SELECT *, least(e, b + 300) - greatest(s, b) AS overlap
        FROM (
            SELECT *, unnest(range(greatest(s, {seconds(as_of)} - 31 * 86400) // 300 * 300,
                                   least(e, {seconds(as_of)} + 1), 300)) AS b
            FROM (SELECT *, {seconds("span_start")} AS s, {seconds("span_end")} AS e FROM {spans})))
    WHERE overlap > 0 AND b > {seconds(as_of)} - 30 * 86400"""


def latest_devices(versions: str, key: str = "ip") -> str:
    return f"""SELECT * FROM {versions} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC,
        (ip, mac, name, hostname, vendor, device_type, network, site_id, site_name, source, last_seen) DESC) = 1"""


def latest_owners(versions: str) -> str:
    return f"""SELECT * FROM {versions} QUALIFY row_number() OVER (PARTITION BY ip ORDER BY updated_at DESC,
        (asn, as_name, bgp_prefix, country_code, registry, allocated, reverse_dns, source) DESC) = 1"""


_RELATIONS = {
    "flow": f"""SELECT * REPLACE ({to_naive_timestamp("received_at")}, {to_naive_timestamp("flow_start")}, {to_naive_timestamp("flow_end")}),
        least(src_port, dst_port) AS service_port, {is_internal("src_addr")} AS from_inside,
        {is_internal("dst_addr")} AS to_inside, from_inside AND NOT to_inside AS outbound FROM flows""",
    "span": """SELECT *, if(flow_end > flow_start, flow_start, received_at) AS span_start,
        if(flow_end > flow_start, flow_end, received_at + INTERVAL 1 SECOND) AS span_end FROM flow""",
    "slice": slices(),
    "device_version": f"SELECT * REPLACE ({to_naive_timestamp('last_seen')}, {to_naive_timestamp('updated_at')}) FROM device_inventory",
    "device": latest_devices("device_version WHERE ip <> ''"),
    "owner_version": f"SELECT * REPLACE ({to_naive_timestamp('updated_at')}) FROM ip_ownership",
    "owner": latest_owners("owner_version"),
    "lookup": f"SELECT * REPLACE ({to_naive_timestamp('event_time')}, {to_naive_timestamp('ingested_at')}) FROM dns_events",
}


def statement(body: str) -> str:
    """Wrap `body` in a complete statement that defines the shared CTEs in `_RELATIONS`."""
    ctes = ",\n".join(
        f"{relation} AS ({definition})" for relation, definition in _RELATIONS.items()
    )
    return f"WITH {ctes}\nSELECT * FROM ({body})"

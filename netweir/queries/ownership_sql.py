"""DuckDB reference SQL for the ownership queries."""

from ipaddress import ip_network

from netweir.functions import addresses
from netweir.queries.shared_sql import NOW, latest_owners, ranked, statement

_OWNER_COLUMNS = "asn, as_name, bgp_prefix, country_code, registry, allocated"
_IPV4_PATTERN = r"((25[0-5]|(2[0-4]|1\d|[1-9]|)\d)\.){3}(25[0-5]|(2[0-4]|1\d|[1-9]|)\d)"


def _strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def _split_fields(expr: str) -> str:
    return f"[{_strip_whitespace('part')} FOR part IN string_split({expr}, '|')]"


def _parse_asn(expr: str) -> str:
    return rf"coalesce(if(regexp_full_match({expr}, '\d+'), try_cast({expr} AS UINTEGER), 0), 0)::BIGINT"


def _parse_first_txt_answers(table: str, key: str) -> str:
    return f"""
    SELECT {key}, {_split_fields('''replace(if(t LIKE '"%"', t[2:-2], t), '" "', '')''')} AS f
    FROM (SELECT *, {_strip_whitespace("txt")} AS t FROM {table}) WHERE t <> ''
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY answer_no, txt) = 1"""


def _ipv4_bits(address: str) -> str:
    return f"array_to_string([lpad(bin(try_cast(part AS INT)), 8, '0') FOR part IN string_split({address}, '.')], '')"


def _ipv6_bits(groups: str) -> str:
    group_bits = "lpad(bin(try_cast('0x' || g AS INT)), 16, '0')"
    return f"""coalesce(array_to_string([if(g LIKE '%.%', {_ipv4_bits("g")}, {group_bits})
        FOR g IN string_split({groups}, ':') IF g <> ''], ''), '')"""


def _in_cidr_blocks(blocks: tuple[str, ...]) -> str:
    prefixes = (
        f"{block.network_address:b}"[: block.prefixlen]
        for block in map(ip_network, blocks)
    )
    return f"regexp_matches(bits, '^({'|'.join(prefixes)})')"


def _address_bytes(flows: str) -> str:
    endpoints = f"SELECT src_addr AS addr, bytes FROM {flows} UNION ALL SELECT dst_addr, bytes FROM {flows}"
    return f"SELECT addr, sum(bytes)::BIGINT AS bytes FROM ({endpoints}) GROUP BY addr"


def _classify_addresses(query: str) -> str:
    group_pattern = "[0-9a-fA-F]{1,4}"
    suffix_pattern = f"({group_pattern}:)*({group_pattern}|{_IPV4_PATTERN})"
    return f"""
    SELECT *, CASE ip_version
        WHEN 4 THEN {_in_cidr_blocks(addresses.IPV4_EXCEPTIONS)} OR NOT {_in_cidr_blocks(addresses.IPV4_RESERVED)}
        WHEN 6 THEN {_in_cidr_blocks(addresses.IPV6_EXCEPTIONS)}
            OR ({_in_cidr_blocks(addresses.IPV6_ROUTABLE)} AND NOT {_in_cidr_blocks(addresses.IPV6_RESERVED)})
        ELSE false END AS is_public
    FROM (
        SELECT *, rpad(head, (128 - length(tail))::INT, '0') || tail AS bits, CASE
            WHEN regexp_full_match(addr, '{_IPV4_PATTERN}') THEN 4
            WHEN regexp_full_match(addr, '{suffix_pattern}') AND length(head) = 128 THEN 6
            WHEN regexp_full_match(addr, '({group_pattern}(:{group_pattern})*)?::({suffix_pattern})?') AND length(head || tail) < 128 THEN 6
            END AS ip_version
        FROM (SELECT *, {_ipv6_bits("split_part(addr, '::', 1)")} AS head,
                        {_ipv6_bits("split_part(addr, '::', 2)")} AS tail FROM ({query})))"""


WHOIS_BULK_PARSE_SQL = f"""
    SELECT f[2] AS ip, {_parse_asn("f[1]")} AS asn, f[7] AS as_name, f[3] AS bgp_prefix, f[4] AS country_code,
        f[5] AS registry, f[6] AS allocated
    FROM (SELECT line_no, {_split_fields("line")} AS f FROM whois_lines WHERE line NOT ILIKE 'as%')
    WHERE len(f) >= 7 QUALIFY line_no = max(line_no) OVER (PARTITION BY f[2])"""

_FIRST_WORD = r"regexp_extract(f[1], '^\S*')"
ORIGIN_TXT_PARSE_SQL = f"""
    SELECT ip, o.asn, coalesce(n.f[5], n.f[-1], '') AS as_name, coalesce(o.f[2], '') AS bgp_prefix,
        coalesce(o.f[3], '') AS country_code, coalesce(o.f[4], '') AS registry, coalesce(o.f[5], '') AS allocated
    FROM (SELECT *, {_parse_asn(_FIRST_WORD)} AS asn FROM ({_parse_first_txt_answers("origin_txt", "ip")})) o
    LEFT JOIN ({_parse_first_txt_answers("asn_name_txt", "asn")}) n ON n.asn = o.asn AND n.asn <> 0
    WHERE regexp_full_match(ip, '{_IPV4_PATTERN}')"""

OWNERSHIP_CURRENT_SQL = statement(
    "SELECT * RENAME (updated_at AS latest_updated_at) FROM owner"
)

OWNERSHIP_COVERAGE_SQL = statement("""
    SELECT count(*) AS enriched_ips, count(DISTINCT asn) AS asns, count(nullif(reverse_dns, '')) AS ptr_records
    FROM owner""")

PUBLIC_ENDPOINTS_SQL = statement(
    f"SELECT addr, ip_version, is_public FROM ({_classify_addresses(_address_bytes('flow'))})"
)


def _candidates(flows: str) -> str:
    recent_flows = f"(FROM {flows} WHERE received_at >= {NOW} - INTERVAL 24 HOUR)"
    top_addresses = _classify_addresses(
        f"{_address_bytes(recent_flows)} ORDER BY bytes DESC, addr LIMIT 1500"
    )
    public_addresses = ranked(
        f"SELECT addr AS ip, bytes FROM ({top_addresses}) WHERE is_public",
        "bytes DESC, ip",
        500,
    )
    return f"SELECT ip, rank_no, bytes FROM ({public_addresses})"


ENRICHMENT_CANDIDATES_SQL = statement(_candidates("flow"))

OWNER_BY_PREFIX_SQL = statement(
    rf"""
    SELECT addr, bgp_prefix, asn, bytes
    FROM (SELECT *, {_ipv4_bits("addr")} AS bits FROM ({_address_bytes("flow")})
          WHERE regexp_full_match(addr, '{_IPV4_PATTERN}') AND addr NOT IN (SELECT ip FROM owner))
    JOIN (SELECT *, left({_ipv4_bits("split_part(bgp_prefix, '/', 1)")},
                         try_cast(split_part(bgp_prefix, '/', 2) AS INT)) AS leading_bits
          FROM owner WHERE asn <> 0 AND regexp_full_match(bgp_prefix, '{_IPV4_PATTERN}/(\d|[12]\d|3[012])'))
        ON starts_with(bits, leading_bits)
    QUALIFY row_number() OVER (
        PARTITION BY addr ORDER BY length(leading_bits) DESC, updated_at DESC, asn DESC, bgp_prefix DESC) = 1"""
)


def synced_ownership(flows: str) -> str:
    return rf"""
    WITH bulk AS (FROM ({WHOIS_BULK_PARSE_SQL}) WHERE asn <> 0),
    answer AS (FROM bulk UNION ALL FROM ({ORIGIN_TXT_PARSE_SQL}) WHERE ip NOT IN (SELECT ip FROM bulk)),
    fresh AS (
        SELECT ip, coalesce(asn, 0) AS asn,
            regexp_replace(coalesce(COLUMNS(* EXCLUDE (ip, asn)), ''), '[\t\r\n]', ' ', 'g'),
            if(coalesce(asn, 0) = 0, 'ptr-only', 'team-cymru-dns+ptr') AS source, {NOW} AS updated_at
        FROM (SELECT ip, {_OWNER_COLUMNS}, rtrim(name, '.') AS reverse_dns
              FROM ({_candidates(flows)}) LEFT JOIN answer USING (ip) LEFT JOIN ptr_answers USING (ip)))
    {latest_owners("(FROM owner_version UNION ALL FROM fresh)")}"""


OWNERSHIP_SYNC_SQL = statement(synced_ownership("flow"))

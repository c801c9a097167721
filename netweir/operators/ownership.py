"""Resolve ownership of external IP addresses: select lookup candidates, then parse and merge the responses."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.functions.addresses import (
    IPV4_PATTERN,
    ip_version,
    ipv4_to_long,
    is_ipv4,
    is_public,
)
from netweir.functions.text import is_blank, null_to_empty, strip
from netweir.functions.times import timestamp_lit
from netweir.operators.frames import sum_bytes_by_address
from netweir.operators.lookups import Lookup
from netweir.operators.ranking import descending_order, top
from netweir.operators.versions import latest_version
from netweir.schemas import IP_OWNERSHIP

# The pipe-separated fields of a bulk whois line and of an origin TXT answer.
WHOIS_FIELDS = (
    "asn",
    "ip",
    "bgp_prefix",
    "country_code",
    "registry",
    "allocated",
    "as_name",
)
ORIGIN_FIELDS = ("asn", "bgp_prefix", "country_code", "registry", "allocated")
AS_NAME_FIELD_NO = 5
# The values of the ownership table's `source` column.
SOURCE_WITH_ASN = "team-cymru-dns+ptr"
SOURCE_WITHOUT_ASN = "ptr-only"

LARGEST_ASN = 2**32 - 1
# The highest-traffic addresses are mostly internal, so over-fetch by this factor before filtering to public ones.
SHORTLIST_FACTOR = 3
_OWNER_STRING_COLUMNS = (
    "as_name",
    "bgp_prefix",
    "country_code",
    "registry",
    "allocated",
)
_IPV4_BITS = 32


def ownership_current(ownership: DataFrame) -> DataFrame:
    """Return the latest ownership record for each address, even if it is blank and an older one is populated."""
    return latest_version(ownership, ["ip"]).withColumnRenamed(
        "updated_at", "latest_updated_at"
    )


def ownership_coverage(latest_ownership: DataFrame) -> DataFrame:
    """Return a single row with counts of enriched addresses, distinct ASNs and PTR records."""
    return latest_ownership.agg(
        F.count("*").alias("enriched_ips"),
        F.count_distinct("asn").alias("asns"),
        F.count_if(F.col("reverse_dns") != "").alias("ptr_records"),
    )


def public_endpoints(flows: DataFrame) -> DataFrame:
    """Return each distinct address string in `flows` with `ip_version` and `is_public`, evaluated once per address."""
    addr = F.col("addr")
    return sum_bytes_by_address(flows).select(
        addr, ip_version(addr).alias("ip_version"), is_public(addr).alias("is_public")
    )


def enrichment_candidates(flows: DataFrame, limit: int = 500) -> DataFrame:
    """Return public addresses from a shortlist ranked by bytes, capped at `limit` to respect lookup service quotas."""
    order_by = descending_order("bytes", "ip")
    shortlist = (
        sum_bytes_by_address(flows)
        .withColumnRenamed("addr", "ip")
        .orderBy(*order_by)
        .limit(SHORTLIST_FACTOR * limit)
    )
    return top(shortlist.filter(is_public(F.col("ip"))), order_by, limit).select(
        "ip", "rank_no", "bytes"
    )


def parse_bulk_whois(lines: DataFrame) -> DataFrame:
    """Parse bulk whois output, skipping headers and truncated lines and keeping the last record for each address."""
    fields = F.split("line", r"\|")
    valid_lines = lines.filter(
        ~F.col("line").rlike(r"\A[Aa][Ss]") & (F.size(fields) >= len(WHOIS_FIELDS))
    )
    records = valid_lines.select("line_no", *_extract_fields(fields, WHOIS_FIELDS))
    return latest_version(records, ["ip"], ["line_no"]).select(
        "ip", _parse_asn(F.col("asn")).alias("asn"), *_OWNER_STRING_COLUMNS
    )


def parse_asn_txt(origin_txt: DataFrame, asn_name_txt: DataFrame) -> DataFrame:
    """Parse DNS TXT answers into one ownership row per IPv4 address, using the first ASN if several are listed."""
    fields = F.col("fields")
    origins = _parse_first_txt_answers(origin_txt.filter(is_ipv4(F.col("ip"))), "ip")
    origins = origins.select("ip", *_extract_fields(fields, ORIGIN_FIELDS))
    origins = origins.withColumn(
        "asn", _parse_asn(F.regexp_extract("asn", r"(?U)\A\S*", 0))
    )
    as_name = strip(
        F.element_at(fields, F.least(F.size(fields), F.lit(AS_NAME_FIELD_NO)))
    )
    name_records = _parse_first_txt_answers(
        asn_name_txt.filter(F.col("asn") != 0), "asn"
    )
    as_name_lookup = Lookup(
        name_records.select(F.col("asn").alias("number"), as_name.alias("name"))
    )
    joined = as_name_lookup.join(
        origins, F.col("asn") == F.col("number"), "left", salt=["ip"]
    )
    return joined.withColumn("as_name", null_to_empty("name")).select(
        "ip", "asn", *_OWNER_STRING_COLUMNS
    )


def resolve_owners(
    candidates: DataFrame,
    whois_records: DataFrame,
    txt_records: DataFrame,
    ptr_records: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build a new ownership version per candidate, preferring whois with a non-zero ASN, then TXT, then blanks."""

    def to_owner_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select("ip", F.struct("asn", *_OWNER_STRING_COLUMNS).alias(name))

    def to_single_line(text: Column) -> Column:
        return F.translate(null_to_empty(text), "\t\r\n", "   ")

    joined = (
        candidates.select("ip")
        .join(
            to_owner_struct(whois_records.filter(F.col("asn") != 0), "bulk"),
            "ip",
            "left",
        )
        .join(to_owner_struct(txt_records, "txt"), "ip", "left")
        .join(ptr_records, "ip", "left")
    )
    owner = F.coalesce("bulk", "txt")
    resolved_columns = {
        "asn": F.coalesce(owner["asn"], F.lit(0)),
        **{name: to_single_line(owner[name]) for name in _OWNER_STRING_COLUMNS},
        "reverse_dns": to_single_line(F.rtrim("name", F.lit("."))),
        "source": F.when(owner["asn"] != 0, SOURCE_WITH_ASN).otherwise(
            SOURCE_WITHOUT_ASN
        ),
        "updated_at": timestamp_lit(as_of),
    }
    return joined.withColumns(resolved_columns).select(*IP_OWNERSHIP.names)


def owner_by_prefix(flows: DataFrame, ownership: DataFrame) -> DataFrame:
    """Return the longest prefix match and its ASN for each IPv4 address in `flows` that has no ownership record.

    An address belongs to exactly one CIDR block per prefix length, so this uses an equi-join instead of a range join.
    """
    cidr_pattern = rf"\A({IPV4_PATTERN})/(3[0-2]|[12]?[0-9])\z"
    network = ipv4_to_long(F.regexp_extract("bgp_prefix", cidr_pattern, 1))
    prefixes = ownership_current(ownership).filter(
        (F.col("asn") != 0) & F.col("bgp_prefix").rlike(cidr_pattern)
    )
    prefixes = prefixes.withColumn(
        "length", F.regexp_extract("bgp_prefix", cidr_pattern, 2).try_cast("int")
    )
    owner = F.struct("length", "latest_updated_at", "asn", "bgp_prefix")
    blocks = prefixes.groupBy(
        _prefix_join_key(network, F.col("length")).alias("block")
    ).agg(F.max(owner).alias("claim"))

    unresolved = sum_bytes_by_address(flows).join(
        ownership.select(F.col("ip").alias("addr")).distinct(), "addr", "left_anti"
    )
    join_keys = F.transform(
        F.sequence(F.lit(0), F.lit(_IPV4_BITS)),
        lambda length: _prefix_join_key(F.col("number"), length),
    )
    candidates = unresolved.withColumn(
        "number", ipv4_to_long(F.col("addr"))
    ).withColumn("probe", F.explode(join_keys))
    matches = Lookup(blocks).join(
        candidates, F.col("probe") == F.col("block"), salt=["addr"]
    )
    longest_matches = matches.groupBy("addr", "bytes").agg(
        F.max("claim").alias("claim")
    )
    return longest_matches.select("addr", "claim.bgp_prefix", "claim.asn", "bytes")


def _prefix_join_key(ip_long: Column, prefix_length: Column) -> Column:
    """Return the first `prefix_length` address bits, with a leading sentinel bit to keep keys unique across lengths."""
    return F.call_function(
        "shiftright", ip_long + 2**_IPV4_BITS, _IPV4_BITS - prefix_length
    )


def _parse_first_txt_answers(answers: DataFrame, key: str) -> DataFrame:
    """Parse the first non-blank TXT answer for each key into `fields`, concatenating its quoted fragments."""
    first_answers = (
        answers.filter(~is_blank("txt"))
        .groupBy(key)
        .agg(F.min(F.struct("answer_no", "txt"))["txt"].alias("txt"))
    )
    unquoted = F.regexp_replace(strip("txt"), r'(?s)\A"(.*)"\z', "$1")
    return first_answers.select(
        key, F.split(F.replace(unquoted, F.lit('" "')), r"\|").alias("fields")
    )


def _extract_fields(fields: Column, names: tuple[str, ...]) -> list[Column]:
    return [
        strip(null_to_empty(F.get(fields, position))).alias(name)
        for position, name in enumerate(names)
    ]


def _parse_asn(text: Column) -> Column:
    """Parse a plain decimal ASN, returning 0 (unknown) for invalid or out-of-range input."""
    asn = text.try_cast("long")
    return F.when(text.rlike(r"\A[0-9]+\z") & (asn <= LARGEST_ASN), asn).otherwise(0)

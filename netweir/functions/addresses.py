"""Validate, parse and classify IP address strings, which may be malformed or non-canonical."""

from collections.abc import Iterable
from ipaddress import ip_network

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_HEXTET = "[0-9a-f]{1,4}"
_OPTIONAL_HEXTETS = f"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"

# Special-purpose CIDR blocks: the routable ranges, the reserved ranges within them, and the
# public exceptions within the reserved ranges.
IPV4_ROUTABLE = ("0.0.0.0/0",)
IPV4_RESERVED = (
    "0.0.0.0/8",
    "10.0.0.0/8",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "172.16.0.0/12",
    "192.0.0.0/24",
    "192.0.2.0/24",
    "192.168.0.0/16",
    "198.18.0.0/15",
    "198.51.100.0/24",
    "203.0.113.0/24",
    "224.0.0.0/4",
    "240.0.0.0/4",
)
IPV4_EXCEPTIONS = ("192.0.0.9/32", "192.0.0.10/32")
IPV6_ROUTABLE = ("2000::/3", "fec0::/10")
IPV6_RESERVED = ("2001::/23", "2001:db8::/32", "2002::/16")
IPV6_EXCEPTIONS = (
    "2001:1::1/128",
    "2001:1::2/128",
    "2001:3::/32",
    "2001:4:112::/48",
    "2001:20::/28",
    "2001:30::/28",
)


def is_internal(address: Column, loose: bool = False) -> Column:
    """Check whether a string has a private IPv4 prefix: 10., 192.168. or 172.16. through 172.31.

    `loose` also matches the prefix 172.2, a common shorthand in hand-written filters that includes public
    networks such as 172.217.0.0/16. Use it only to reproduce the results of those filters.
    """
    # Check the cheap prefix first so that most addresses skip the regex.
    in_172_block = address.startswith("172.") & address.rlike(
        r"\A172\.(?:1[6-9]|2[0-9]|3[01])\."
    )
    strict_match = (
        address.startswith("10.") | address.startswith("192.168.") | in_172_block
    )
    return strict_match | address.startswith("172.2") if loose else strict_match


def is_ipv4(address: Column) -> Column:
    """Check whether a string is a dotted-decimal IPv4 address without leading zeros or padding."""
    return address.rlike(rf"\A{IPV4_PATTERN}\z")


def ipv4_to_long(address: Column) -> Column:
    """Convert an IPv4 address to its 32-bit integer value, or null if invalid."""
    octets = F.split(address, r"\.")
    return F.when(
        is_ipv4(address),
        sum(F.get(octets, i).try_cast("long") * 256 ** (3 - i) for i in range(4)),
    )


def ipv4_to_hex(address: Column) -> Column:
    """Convert an IPv4 address to 8 lowercase hex digits, or null if invalid."""
    return F.lpad(F.lower(F.hex(ipv4_to_long(address))), 8, "0")


def ipv6_to_hex(address: Column) -> Column:
    """Convert an IPv6 address in any notation to 32 lowercase hex digits, or null if invalid."""
    ipv4_suffix_hex = F.regexp_replace(
        ipv4_to_hex(F.substring_index(address, ":", -1)), r"\A.{4}", "$0:"
    )
    prefix = F.regexp_replace(address, r":[^:]*\z", ":")
    hex_address = F.lower(F.coalesce(F.concat(prefix, ipv4_suffix_hex), address))
    # The single-element array binds the expression to a lambda variable, so it is evaluated once, not per reference.
    return F.when(
        address.contains(":"), F.transform(F.array(hex_address), _expand_hextets)[0]
    )


def _expand_hextets(text: Column) -> Column:
    omitted_count = 8 - F.regexp_count(text, F.lit("[^:]+"))
    is_full_form = text.rlike(rf"\A{_HEXTET}(?::{_HEXTET}){{7}}\z")
    is_compressed = text.rlike(rf"\A{_OPTIONAL_HEXTETS}::{_OPTIONAL_HEXTETS}\z") & (
        omitted_count > 0
    )
    padded = F.regexp_replace(
        F.regexp_replace(text, "[^:]+", "000$0"), "[^:]*([^:]{4})", "$1"
    )
    expanded = F.replace(padded, F.lit("::"), F.repeat(F.lit("0000"), omitted_count))
    return F.when(is_full_form | is_compressed, F.replace(expanded, F.lit(":")))


def ip_version(address: Column) -> Column:
    """Return the IP version (4 or 6), or null if the address is invalid."""
    return F.when(is_ipv4(address), 4).when(ipv6_to_hex(address).isNotNull(), 6)


def is_public(address: Column) -> Column:
    """Check whether an address is valid and can have a registered owner. Not the inverse of `is_internal`."""
    return F.coalesce(
        ipv4_to_hex(address).rlike(
            _build_public_ip_pattern(IPV4_ROUTABLE, IPV4_RESERVED, IPV4_EXCEPTIONS)
        ),
        ipv6_to_hex(address).rlike(
            _build_public_ip_pattern(IPV6_ROUTABLE, IPV6_RESERVED, IPV6_EXCEPTIONS)
        ),
        F.lit(False),
    )


def _build_public_ip_pattern(
    routable: Iterable[str], reserved: Iterable[str], exceptions: Iterable[str]
) -> str:
    return rf"\A(?:{_build_hex_prefix_pattern(exceptions)}|(?!{_build_hex_prefix_pattern(reserved)})(?:{_build_hex_prefix_pattern(routable)}))"


def _build_hex_prefix_pattern(cidrs: Iterable[str]) -> str:
    """Build a regex alternation matching the hex prefixes of the addresses in `cidrs`."""
    return "|".join(
        subnet.network_address.packed.hex()[: subnet.prefixlen // 4]
        for network in map(ip_network, cidrs)
        for subnet in network.subnets(prefixlen_diff=-network.prefixlen % 4)
    )

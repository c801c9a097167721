import ipaddress
import random
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netweir.functions import addresses
from netweir.functions.numbers import prorate, readable_bps, readable_bytes
from netweir.functions.payloads import loose_timestamp
from netweir.functions.text import normalize_domain, strip
from netweir.timerange import HOUR, MINUTE, TimeRange, to_utc
from tests.comparing import collect_sorted_rows
from tests.rows import LONG_AGO, NOW, at


def evaluate(spark, column_fn, inputs) -> dict:
    df = spark.createDataFrame(pa.table({"value": list(inputs)}))
    return dict(
        collect_sorted_rows(
            df.select("value", column_fn(F.col("value")).alias("result"))
        )
    )


def test_is_internal_matches_by_string_prefix(spark):
    internal = ["10.0.0.1", "10.", "172.16.0.1", "172.31.0.1", "192.168.1.1"]
    loose_only = ["172.217.0.10", "172.2.0.1"]
    all_ips = [
        *internal,
        *loose_only,
        "172.15.0.1",
        "172.32.0.1",
        "172.160.0.1",
        " 10.0.0.1",
        "fd00::1",
        "",
    ]
    assert evaluate(spark, addresses.is_internal, all_ips) == {
        ip: ip in internal for ip in all_ips
    }
    loose_results = evaluate(
        spark, lambda col: addresses.is_internal(col, loose=True), all_ips
    )
    assert loose_results == {ip: ip in internal + loose_only for ip in all_ips}


def parse_ip_or_none(text: str):
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


def test_ip_parsing_matches_standard_library(spark):
    rng = random.Random(1)
    groups = ["0", "1", "2001", "dB8", "00ff"] * 5 + [
        "",
        "",
        "",
        "12345",
        "g",
        "1.2.3.4",
        "1.2.3.04",
        "1\n",
    ]
    inputs = {":".join(rng.choices(groups, k=rng.randint(1, 10))) for _ in range(6000)}
    inputs |= {
        ".".join(rng.choices(["0", "9", "255", "256", "01", ""], k=rng.randint(3, 5)))
        for _ in range(500)
    }
    inputs |= {
        "::",
        "::1",
        "1::",
        "1:2:3:4:5:6:7::",
        "::1.2.3.4",
        "1:2:3:4:5:6:1.2.3.4",
        "1:2:3:4:5:6::1.2.3.4",
        "١.1.1.1",
    }

    hex_by_ip = evaluate(
        spark,
        lambda col: F.coalesce(addresses.ipv4_to_hex(col), addresses.ipv6_to_hex(col)),
        inputs,
    )
    assert hex_by_ip == {
        ip: parse_ip_or_none(ip) and parse_ip_or_none(ip).packed.hex() for ip in inputs
    }
    assert evaluate(spark, addresses.ip_version, inputs) == {
        ip: parse_ip_or_none(ip) and parse_ip_or_none(ip).version for ip in inputs
    }


def test_is_public_at_cidr_block_boundaries(spark):
    routable = addresses.IPV4_ROUTABLE + addresses.IPV6_ROUTABLE
    reserved = addresses.IPV4_RESERVED + addresses.IPV6_RESERVED
    exceptions = addresses.IPV4_EXCEPTIONS + addresses.IPV6_EXCEPTIONS

    def in_blocks(address, blocks) -> bool:
        return any(address in ipaddress.ip_network(block) for block in blocks)

    boundary_ips = [
        type(block[0])(ip_int % 2**block.max_prefixlen)
        for block in map(ipaddress.ip_network, routable + reserved + exceptions)
        for ip_int in (
            int(block[0]) - 1,
            int(block[0]),
            int(block[-1]),
            int(block[-1]) + 1,
        )
    ]
    expected = {
        str(ip): in_blocks(ip, exceptions)
        or (in_blocks(ip, routable) and not in_blocks(ip, reserved))
        for ip in boundary_ips
    }
    expected |= dict.fromkeys(
        ["100.64.0.13", "172.32.0.1", "192.0.0.9", "3D00::A", "fec0::5", "2001:20::9"],
        True,
    )
    expected |= dict.fromkeys(
        [
            "127.0.0.1",
            "203.0.113.5",
            "fd00::1",
            "::ffff:100.64.0.1",
            "1.2.3.256",
            "junk",
            "",
        ],
        False,
    )
    assert evaluate(spark, addresses.is_public, expected) == expected


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2**63 - 1), st.integers(0, 300), st.integers(300, 2 * 10**9)
        ),
        min_size=30,
    )
)
def test_prorate_is_exact_and_rounds_half_even(spark, cases):
    cases += [
        (5, 1, 2),
        (7, 1, 2),
        (1, 1, 2),
        (2**63 - 1, 1, 2),
        (2**63 - 1, 300, 300),
        (3, 2, 5),
    ]
    df = spark.createDataFrame(
        pa.table(list(zip(*cases)), names=["amount", "part", "whole"])
    )
    for amount, part, whole, share in collect_sorted_rows(
        df.select("*", prorate(*map(F.col, df.columns)).alias("share"))
    ):
        assert share == round(Fraction(amount * part, whole))


def test_formats_human_readable_sizes_and_rates(spark):
    sizes = {
        0: "0.00 B",
        1023: "1023.00 B",
        1024: "1.00 KiB",
        1152: "1.12 KiB",
        1408: "1.38 KiB",
        2**20 - 1: "1024.00 KiB",
        2**20: "1.00 MiB",
        2**51: "2048.00 TiB",
    }
    assert evaluate(spark, readable_bytes, sizes) == sizes
    rates = {
        999.99: "999.99 bps",
        1015.0: "1.02 Kbps",
        1_500_000.0: "1.50 Mbps",
        2e12: "2.00 Tbps",
    }
    assert evaluate(spark, readable_bps, rates) == rates


def test_normalize_domain_trims_dots_and_lowercases_only_ascii(spark):
    cases = {
        "..WWW.Example.COM.": "www.example.com",
        "ÉCOLE.Example": "École.example",
        "...": "",
        " A. ": " a. ",
    }
    assert evaluate(spark, normalize_domain, cases) == cases


def test_strip_trims_unicode_whitespace(spark):
    cases = {" \t\r\na b 　": "a b", "\t": "", "é": "é"}
    assert evaluate(spark, strip, cases) == cases


def test_loose_timestamp_parses_iso_and_epoch_formats_and_defaults_invalid_input(spark):
    cases = {
        "2025-03-20": at("00:00"),
        "2025-03-20 10:11": at("10:11"),
        "2025-03-20T10:11:12.999Z": at("10:11:12"),
        "2025-03-20T10:11:12+05:30": at("04:41:12"),
        "2025-03-20 10:11:12-0500": at("15:11:12"),
        "1742465472": at("10:11:12"),
        "1742465472999": at("10:11:12"),
        "10000000000": datetime(2286, 11, 20, 17, 46, 40),
        "10000000001": datetime(1970, 4, 26, 17, 46, 40),
        **dict.fromkeys(
            [
                "",
                "0",
                "never",
                "-5",
                "1.5",
                "2025-03",
                "2025-02-30",
                "2025-03-20T25:00",
                "9" * 18,
                "9" * 30,
            ],
            LONG_AGO,
        ),
    }
    assert evaluate(spark, loose_timestamp, cases) == cases


def test_time_range_requires_start_before_end():
    with pytest.raises(ValueError, match="start before"):
        TimeRange.between(NOW, NOW)


def test_time_range_treats_naive_datetimes_as_utc_and_expands_to_bucket_boundaries():
    non_utc_now = to_utc(NOW).astimezone(timezone(timedelta(hours=-5)))
    assert TimeRange(start=non_utc_now) == TimeRange(start=NOW)
    assert TimeRange.closed(NOW - HOUR, NOW).whole_buckets(5 * MINUTE) == TimeRange(
        at("13:45"), at("14:45")
    )
    assert TimeRange.closed(at("13:00"), at("14:00")).whole_buckets(HOUR) == TimeRange(
        at("13:00"), at("15:00")
    )
    assert not TimeRange(end=at("00:00")).touches(NOW.date())
    assert TimeRange.through(at("00:00")).touches(NOW.date())

"""Check top-N lists, time series and traffic breakdowns against hand-calculated results on small inputs."""

from datetime import date

import pytest

from netweir.operators import toplists
from netweir.queries.index import all_queries
from netweir.timerange import DAY, MICROSECOND
from tests.comparing import collect_sorted_rows
from tests.rows import (
    LONG_AGO,
    NOW,
    at,
    device,
    flow,
    write_landing_tables,
    lookup,
    owner,
    make_snapshot,
)

A, B, C = "10.0.0.1", "172.31.0.2", "192.168.0.3"
X, Y = "100.64.0.1", "172.32.0.1"
TODAY = date(2025, 3, 20)
YESTERDAY = date(2025, 3, 19)
FLOWS = [
    *[flow(at("14:00:00"), src_addr=A, dst_addr=X, bytes=300)] * 2,
    flow(
        at("14:00:29.999999"),
        src_addr=B,
        dst_addr=X,
        proto="tcp",
        bytes=600,
        sampler_address="",
    ),
    flow(at("14:00:30"), src_addr=A, dst_addr=Y, proto="UDP", bytes=1500),
    flow(
        at("14:05:00"),
        src_addr=X,
        dst_addr=A,
        proto="UDP",
        src_port=443,
        dst_port=50000,
        bytes=300,
    ),
    # Exactly one day old, with no ports and the same source and destination.
    flow(
        NOW - DAY,
        src_addr=C,
        dst_addr=C,
        proto="ICMP",
        src_port=0,
        dst_port=0,
        bytes=600,
    ),
    flow(
        NOW - DAY - MICROSECOND,
        src_addr=B,
        dst_addr=Y,
        proto="udp",
        src_port=22,
        dst_port=444,
        bytes=2400,
    ),
]
EARLIER = at("14:40", 19)

# Maps each query name to the columns to compare and all expected rows.
EXPECTED = {
    "top_destinations": (
        "rank_no dst_addr dst_name bytes flows",
        [
            (1, Y, "WHY-AS", 3900, 2),
            (2, X, X, 1200, 3),
            (3, C, C, 600, 1),
            (4, A, "laptop", 300, 1),
        ],
    ),
    "top_ports": (
        "rank_no proto dst_port bytes sources",
        [
            (1, "udp", 444, 2400, 1),
            (2, "UDP", 443, 1500, 1),
            (3, "ICMP", 0, 600, 1),
            (4, "TCP", 443, 600, 1),
        ]
        + [(5, "tcp", 443, 600, 1), (6, "UDP", 50000, 300, 1)],
    ),
    "top_internal_sources": (
        "rank_no src_name bytes",
        [(1, B, 3000), (2, "laptop", 2100), (3, C, 600)],
    ),
    "high_flow_sources": ("rank_no src_addr flows", [(1, A, 3), (2, B, 2), (3, C, 1)]),
    "quic_by_device": ("src_addr bytes flows", [(A, 1500, 1)]),
    "newest_flows": (
        "rank_no bytes",
        list(enumerate([300, 1500, 600, 300, 300, 600, 2400], start=1)),
    ),
    "active_devices": (
        "rank_no src_addr bytes",
        [(1, A, 2100), (2, B, 600), (3, C, 600)],
    ),
    "device_external_destinations": (
        "src_addr rank_no dst_addr bytes",
        [(A, 1, Y, 1500), (A, 2, X, 600), (B, 1, Y, 2400), (B, 2, X, 600)],
    ),
    "throughput_series": (
        "bucket_start bits_per_sec quic_bits_per_sec",
        [(EARLIER, 80.0, None), (at("14:00"), 72.0, 40.0), (at("14:05"), 8.0, 8.0)],
    ),
    "device_throughput_series": (
        "device_addr bucket_start bits_per_sec sent_bits_per_sec quic_bits_per_sec",
        [
            (A, at("14:00"), 56.0, 56.0, 40.0),
            (A, at("14:05"), 8.0, None, 8.0),
            (B, EARLIER, 64.0, 64.0, None),
        ]
        + [(B, at("14:00"), 16.0, 16.0, None), (C, EARLIER, 16.0, 16.0, None)],
    ),
    "collector_series": (
        "bucket_start flows_per_sec exporters",
        [
            (at("14:42", 19), 1 / 30, 1),
            (at("14:42:30", 19), 1 / 30, 1),
            (at("14:00"), 3 / 30, 2),
        ]
        + [(at("14:00:30"), 1 / 30, 1), (at("14:05"), 1 / 30, 1)],
    ),
    "top_rates": (
        "board label bits_per_sec",
        [
            ("service", "ICMP/0", 16.0),
            ("service", "TCP/443", 16.0),
            ("service", "UDP/443", 40.0),
        ]
        + [
            ("service", "UDP/50000", 8.0),
            ("service", "tcp/443", 16.0),
            ("service", "udp/444", 64.0),
        ]
        + [
            ("source", X, 8.0),
            ("source", B, 80.0),
            ("source", C, 16.0),
            ("source", "laptop", 56.0),
        ],
    ),
    "direction_mix": (
        "direction share_percent",
        [("INBOUND", 5.0), ("INTERNAL", 10.0), ("OUTBOUND", 85.0)],
    ),
    "protocol_service_mix": (
        "mix rank_no label share_percent",
        [
            ("protocol", 1, "udp", 40.0),
            ("protocol", 2, "UDP", 30.0),
            ("protocol", 3, "ICMP", 10.0),
        ]
        + [
            ("protocol", 4, "TCP", 10.0),
            ("protocol", 5, "tcp", 10.0),
            ("service", 1, "udp/22", 44.4),
        ]
        + [
            ("service", 2, "UDP/443", 33.3),
            ("service", 3, "TCP/443", 11.1),
            ("service", 4, "tcp/443", 11.1),
        ],
    ),
    "traffic_classes_daily": (
        "received_date direction flows ssh_bytes quic_bytes nonstandard_bytes",
        [(YESTERDAY, "INTERNAL", 1, 0, 0, 0), (YESTERDAY, "OUTBOUND", 1, 2400, 0, 2400)]
        + [(TODAY, "INBOUND", 1, 0, 300, 0), (TODAY, "OUTBOUND", 4, 0, 1500, 0)],
    ),
    "label_coverage_daily": (
        "received_date label_source flows bytes",
        [
            (YESTERDAY, "asn-org", 1, 2400),
            (TODAY, "asn-org", 1, 1500),
            (TODAY, "dns-query", 2, 600),
        ]
        + [(TODAY, "raw-ip", 1, 600)],
    ),
    "rollup_freshness": (
        "grain row_count bytes latest_bucket age_seconds",
        [
            ("1d", 6, 6000, at("00:00"), 52950),
            ("1h", 6, 6000, at("14:00"), 2550),
            ("5m", 6, 6000, at("14:05"), 2250),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    # The second DNS lookup precedes its flow by one hour plus about a millisecond.
    events = [
        lookup(at("13:00"), "x.example"),
        lookup(at("13:00:29.999"), "x.example", client_ip=B),
    ]
    dimension_tables = {
        "device_inventory": [device(A, name="laptop")],
        "ip_ownership": [owner(Y, asn=64500, as_name="WHY-AS")],
    }
    return str(
        write_landing_tables(
            tmp_path_factory.mktemp("boundaries"),
            flows=FLOWS,
            dns_events=events,
            **dimension_tables,
        )
    )


def answer(spark, folder, query_name: str, columns: str) -> list[tuple]:
    return collect_sorted_rows(
        all_queries()[query_name](spark, str(folder)), *columns.split()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_results(spark, folder, name):
    columns, expected = EXPECTED[name]
    assert answer(spark, folder, name, columns) == expected


def test_ties_at_limit_are_broken_lexicographically(spark, tmp_path):
    ports = toplists.top_ports(
        make_snapshot(spark, tmp_path, flows=FLOWS).flows(), limit=4
    )
    assert collect_sorted_rows(ports, "rank_no", "proto")[2:] == [
        (3, "ICMP"),
        (4, "TCP"),
    ]


def test_deduplication_falls_back_to_received_at_when_flow_times_are_missing(
    spark, tmp_path
):
    timestamps = {"flow_start": at("10:00"), "flow_end": at("10:01")}
    duplicates = [
        flow(at(time), sampler_address=exporter, **timestamps)
        for time, exporter in [("10:03", ""), ("10:02", "b")] * 2
    ]
    flows_without_times = [
        flow(at(time), flow_start=LONG_AGO, flow_end=LONG_AGO)
        for time in ("11:00", "11:00", "11:01")
    ]
    actual = answer(
        spark,
        write_landing_tables(tmp_path, flows=duplicates + flows_without_times),
        "flows_counted_once",
        "received_at copies exporters",
    )
    assert actual == [(at("10:02"), 4, 2), (at("11:00"), 2, 1), (at("11:01"), 1, 1)]


def test_reply_matches_attempts_up_to_one_minute_before_or_after(spark, tmp_path):
    starts = [
        at("09:59:30") - MICROSECOND,
        at("09:59:30"),
        at("10:00:00"),
        at("10:01:30"),
        at("10:01:30") + MICROSECOND,
    ]
    attempts = [flow(start, src_addr=X, dst_addr=A, tcp_flags=2) for start in starts]
    replies = [
        flow(at("10:00:30"), src_addr=A, dst_addr=X, src_port=443, dst_port=50000)
    ] * 2
    non_attempts = [
        flow(src_addr=X, dst_addr=A, tcp_flags=18),
        flow(src_addr=X, dst_addr=A, tcp_flags=2, proto="tcp"),
    ]
    write_landing_tables(tmp_path, flows=attempts + replies + non_attempts)
    actual = answer(
        spark,
        tmp_path,
        "inbound_probes",
        "src_addr attempts unanswered targets first_seen last_seen",
    )
    assert actual == [(X, 5, 2, 1, starts[0], starts[-1])]


def test_attributes_traffic_to_address_holder_as_of_received_at(spark, tmp_path):
    assignments = [
        ("aa", "one", "09:00"),
        ("aa", "", "10:00"),
        ("bb", "two", "11:00"),
        ("aa", "back", "12:00"),
    ]
    versions = [
        device(A, mac=mac, name=name, updated_at=at(time))
        for mac, name, time in assignments
    ]
    flows = [
        flow(at("08:59")),
        flow(at("11:00") - MICROSECOND),
        flow(at("11:00"), dst_addr=A),
    ]
    write_landing_tables(tmp_path, flows=flows, device_inventory=versions)
    assert answer(
        spark,
        tmp_path,
        "address_holder_history",
        "valid_from valid_to name sent_flows received_flows",
    ) == [
        (at("09:00"), at("11:00"), "", 1, 0),
        (at("11:00"), at("12:00"), "two", 1, 1),
        (at("12:00"), None, "back", 0, 0),
    ]


def test_interface_rates_include_idle_buckets(spark, tmp_path):
    # Nine of today's 177 buckets have traffic, so p95 interpolates a fifth of the way from zero to the lowest nonzero rate.
    write_landing_tables(
        tmp_path,
        flows=[flow(at(f"{hour:02}:00"), bytes=hour * 3000) for hour in range(1, 10)],
    )
    actual = answer(
        spark,
        tmp_path,
        "interface_load_daily",
        "avg_bits_per_sec p95_bits_per_sec max_bits_per_sec",
    )
    assert actual == [pytest.approx((3600 / 177, 16, 720))] * 2

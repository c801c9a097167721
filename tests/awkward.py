"""Small synthetic landing tables dominated by ties, duplicates, boundary values and malformed text."""

import random
from datetime import timedelta

from tests.rows import (
    LONG_AGO,
    NOW,
    at,
    device,
    flow,
    lookup,
    messages,
    owner,
    inventory_page,
    payload,
)

INTERNAL = [
    "10.0.0.10",
    "10.0.0.9",
    "10.0.0.5",
    "10.",
    "192.168.1.20",
    "172.16.0.1",
    "172.31.255.255",
]
OTHER = [
    *(
        "100.64.0.1",
        "100.64.0.200",
        "100.64.9.9",
        "172.200.0.1",
        "172.32.0.1",
        "192.0.0.9",
        "192.0.0.8",
    ),
    *(
        "",
        " 10.0.0.10",
        "junk",
        "01.2.3.4",
        "3d00::1",
        "3D00:0:0:0:0:0:0:1",
        "::ffff:100.64.0.1",
        "fe80::1",
    ),
]
NAMES = ["", "printer", "printer ", "Printer", "écran", "10.0.0.9"]
DOMAINS = [
    "",
    ".",
    "a.example",
    "A.Example.",
    ".b.example",
    "ÉCOLE.example",
    " spaced.example ",
]
MICROSECOND = timedelta(microseconds=1)
_BOUNDARY_TIMES = [
    *(
        NOW - timedelta(minutes=minutes)
        for minutes in (0, 5, 15, 60, 360, 24 * 60, 36 * 60)
    ),
    *(NOW - timedelta(days=days) for days in (7, 14, 30)),
    *(
        at(clock)
        for clock in ("00:00", "13:45", "14:00", "14:30", "14:40", "14:45", "15:00")
    ),
    *(
        at(clock, day)
        for clock, day in (("15:00", 6), ("14:00", 6), ("02:40", 19), ("00:00", 21))
    ),
]


def _random_time(rng: random.Random):
    if rng.random() < 0.3:
        return at("14:00", rng.randint(1, 19)) + timedelta(seconds=rng.randrange(3600))
    return (
        rng.choice(_BOUNDARY_TIMES)
        + rng.choice([0, 0, -1, 1, 999_999, -1_000_000, 1_000_000, -200_000_000])
        * MICROSECOND
    )


def _random_flow(rng: random.Random) -> dict:
    received_at = _random_time(rng)
    end = (
        received_at
        + rng.choice([0, 0, -500_000, -3 * 86_400_000_000, 240_000_000]) * MICROSECOND
    )
    duration_us = rng.choice(
        [
            0,
            -1_000_000,
            1,
            400_000,
            2_000_000,
            299_000_000,
            300_000_000,
            601_500_000,
            7_200_000_000,
        ]
    )
    return flow(
        received_at,
        flow_start=end - duration_us * MICROSECOND,
        flow_end=end,
        sampler_address=rng.choice(["10.255.0.1", "10.255.0.2", ""]),
        src_addr=rng.choice(INTERNAL * 5 + OTHER),
        dst_addr=rng.choice(INTERNAL * 2 + OTHER),
        proto=rng.choice(["TCP", "TCP", "UDP", "UDP", "tcp", "", "6"]),
        src_port=rng.choice([0, 22, 443, 50000, 50000, 65535]),
        dst_port=rng.choice([0, 22, 22, 53, 443, 443, 8080, 50000]),
        bytes=rng.choice([0, 1, 5, 7, 1000, 1000, 1152, 1_048_576, 1_048_577]),
        packets=rng.choice([0, 1, 3]),
    )


def _flows(rng: random.Random) -> list[dict]:
    flows = [_random_flow(rng) for _ in range(900)]
    baseline_flows = [
        flow(at("14:10", day), src_addr="10.7.7.7", bytes=333_333_333)
        for day in range(12, 20)
    ]
    spike_flows = [
        flow(at("14:20"), src_addr=source, bytes=6_000_000_000)
        for source in ("10.7.7.7", "10.0.0.10")
    ]
    return [
        *flows,
        *rng.choices(flows, k=150),
        *baseline_flows,
        *spike_flows,
        flow(at("09:00"), flow_start=LONG_AGO, bytes=10**11),
    ]


def _random_dns_events(rng: random.Random, flows: list[dict]) -> list[dict]:
    def make_dns_event(record: dict) -> dict:
        start = record["flow_start"].replace(
            microsecond=record["flow_start"].microsecond // 1000 * 1000
        )
        return lookup(
            start
            - timedelta(
                milliseconds=rng.choice([0, 0, -1, 30_000, 3_600_000, 3_600_001])
            ),
            rng.choice(DOMAINS),
            client_ip=record["src_addr"],
            answer_ip=rng.choice([record["dst_addr"]] * 6 + ["", None]),
            **{
                name: rng.choice([None, "", "A"])
                for name in ("query_type", "answer_type", "source", "resolver")
            },
            ttl=rng.choice([None, 0, 60]),
            ingested_at=rng.choice([None, _random_time(rng)]),
        )

    return [make_dns_event(record) for record in rng.choices(flows[:400], k=700)]


def _random_devices(rng: random.Random) -> list[dict]:
    string_columns = (
        "name",
        "hostname",
        "vendor",
        "device_type",
        "network",
        "site_id",
        "site_name",
        "raw_json",
    )
    return [
        device(
            rng.choice([*INTERNAL[:5], "", "100.64.0.1"]),
            mac=rng.choice(["", "aa", "AA"]),
            **{name: rng.choice(NAMES) for name in string_columns},
            last_seen=rng.choice([LONG_AGO, at("01:00"), at("02:00")]),
            updated_at=rng.choice([at("00:00", 1), at("00:00", 19), at("14:00")]),
        )
        for _ in range(60)
    ]


def _random_owners(rng: random.Random) -> list[dict]:
    prefixes = [
        "",
        "NA",
        "0.0.0.0/0",
        "100.64.0.0/10",
        "100.64.0.77/24",
        "100.64.0.0/24",
        "100.64.0.0/33",
        "3d00::/16",
    ]
    return [
        owner(
            rng.choice(
                [
                    "100.64.0.1",
                    "172.200.0.1",
                    "3d00::1",
                    "",
                    "10.0.0.9",
                    *(f"100.65.0.{n}" for n in range(9)),
                ]
            ),
            asn=rng.choice([0, 64500, 64501, 4_200_000_000]),
            bgp_prefix=rng.choice(prefixes),
            **{
                name: rng.choice(NAMES)
                for name in ("as_name", "country_code", "reverse_dns")
            },
            updated_at=NOW
            - timedelta(days=rng.choice([0, 1, 30]), seconds=rng.choice([0, -1])),
        )
        for _ in range(50)
    ]


def _random_inventory_pages(rng: random.Random) -> list[dict]:
    keys = "id ip ipAddress lastIp mac name hostname hostName model type vlan siteId internalReference".split()
    values = [None, "", [], {}, "[]", 0, 7, "aa", "10.0.0.10", *NAMES]
    timestamps = [
        None,
        0,
        "never",
        1742468216,
        1742463988640,
        "2025-03-20",
        "2025-03-20T18:36:08.750+05:30",
        "2024",
    ]

    def random_entry():
        fields = {key: rng.choice(values) for key in rng.sample(keys, 5)}
        record = {
            **fields,
            "lastSeen": rng.choice(timestamps),
            "meta": rng.choice([None, "x", {"desc": "Depot"}]),
        }
        return rng.choice([record] * 9 + [None, 3, '{"ip": "10.9.9.9"}', [record]])

    def random_error_overrides() -> dict:
        bodies = [
            None,
            '{"data": [{"ip"',
            "[]",
            '{"data": null}',
            '{"data": {"ip": "10.8.8.8"}}',
            '{"data": []} x',
        ]
        return rng.choice(
            [{}] * 24
            + [
                {"http_status": 503},
                {"http_status": None},
                *({"body": b} for b in bodies),
            ]
        )

    return [
        inventory_page(
            page_no,
            rng.choice(["sites", "clients", "devices"]),
            *(random_entry() for _ in range(5)),
            polled_at=rng.choice([at("13:55"), at("14:00")]),
            api_mode=rng.choice(["cloud", "local", "other"]),
            site_id=rng.choice([None, "aa", "7", "printer", "unlisted"]),
            **random_error_overrides(),
        )
        for page_no in range(70)
    ]


def _random_ownership_answers(rng: random.Random) -> dict[str, list[dict]]:
    asn_values = [
        "64500",
        "64501 64500",
        "0",
        "007",
        "NA",
        "1.10",
        "-1",
        "4294967295",
        "4294967296",
        "AS1",
        "",
    ]
    suffixes = [
        "",
        " | 100.64.0.0/10 | XA",
        " |\t100.64.0.0/24| XB | nic | 2001-01-01 | ONE\tAS ",
        "|||||| extra",
    ]

    def random_txt_record() -> str | None:
        text = rng.choice(asn_values) + rng.choice(suffixes)
        return rng.choice(
            [None, " ", text, f' "{text}" ', f'"{text[:2]}" "{text[2:]}"', f'"{text} x']
        )

    lines = (
        f"{rng.choice(['', ' '])}{rng.choice(asn_values)} | {rng.choice(OTHER)}{rng.choice(suffixes)}"
        for _ in range(40)
    )
    return {
        "whois_lines": [
            {"line_no": line_no, "line": line} for line_no, line in enumerate(lines)
        ],
        "origin_txt": [
            {
                "ip": rng.choice(OTHER),
                "answer_no": rng.randrange(2),
                "txt": random_txt_record(),
            }
            for _ in range(50)
        ],
        "asn_name_txt": [
            {"asn": asn, "answer_no": rng.randrange(2), "txt": random_txt_record()}
            for asn in [0, 7, 64500, 64501] * 3
        ],
        "ptr_answers": [
            {"ip": ip, "name": rng.choice([None, "", "Host.example..", "a\tb\r\n."])}
            for ip in OTHER[1:]
        ],
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    flows = _flows(rng)
    malformed_payloads = [
        None,
        " ",
        "{}",
        "[{}]",
        '{"bytes": 1',
        '{"bytes": -1}',
        '{"src_port": 65536, "bytes": 1.5}',
        "{} {}",
    ]
    return {
        "flows": flows,
        "flow_messages": messages(
            *malformed_payloads,
            *(payload(record) for record in rng.choices(flows[:900], k=60)),
        ),
        "dns_events": _random_dns_events(rng, flows),
        "device_inventory": _random_devices(rng),
        "ip_ownership": _random_owners(rng),
        "inventory_pages": _random_inventory_pages(rng),
        **_random_ownership_answers(rng),
    }

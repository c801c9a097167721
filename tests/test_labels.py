import random
from datetime import timedelta

import pytest

from netweir.operators.asof import as_of_join
from netweir.operators.dns import correlate_dns, with_destination_label, dns_answers
from netweir.operators.labels import Directory, enrich_with_inventory, enrich_ownership
from netweir.timerange import HOUR
from tests.comparing import collect_single_row, collect_sorted_rows
from tests.rows import (
    INSIDE,
    LONG_AGO,
    OUTSIDE,
    at,
    device,
    flow,
    make_df,
    lookup,
    owner,
)


def directory(spark, devices=(), owners=()) -> Directory:
    return Directory(
        make_df(spark, "device_inventory", list(devices)),
        make_df(spark, "ip_ownership", list(owners)),
    )


def test_inventory_enrichment_preserves_all_flows_and_falls_back_to_address(spark):
    ip_directory = directory(
        spark,
        [
            device(name="old"),
            device(vendor="Acme", updated_at=at("10:00")),
            device("", name="nobody"),
        ],
    )
    labelled_df = enrich_with_inventory(
        make_df(
            spark, "flows", [flow(), flow(), flow(src_addr="", dst_addr=" 10.0.0.1")]
        ),
        ip_directory,
    )
    assert collect_sorted_rows(
        labelled_df, "src_name", "src_vendor", "dst_name", "dst_vendor"
    ) == [
        ("", "", " 10.0.0.1", ""),
        *[(INSIDE, "Acme", OUTSIDE, "")] * 2,
    ]


def test_ownership_enrichment_uses_latest_record_even_if_blank(spark):
    owners = [
        owner(asn=64500, as_name="ONE-AS"),
        owner(INSIDE, asn=1, as_name="GONE"),
        owner(INSIDE, updated_at=at("10:00")),
    ]
    row = collect_single_row(
        enrich_ownership(
            make_df(spark, "flows", [flow()]),
            directory(spark, [device(name="laptop")], owners),
        )
    )
    assert (
        row["src_asn"],
        row["src_org_or_name"],
        row["dst_asn"],
        row["dst_org_or_name"],
    ) == (
        0,
        "laptop",
        64500,
        "ONE-AS",
    )


@pytest.mark.parametrize(
    "events, name, age",
    [
        ([lookup(at("11:59:30.900"), "WWW.Example.COM.")], "WWW.Example.COM.", 30),
        ([lookup(at("12:00"), "same-instant")], "same-instant", 0),
        ([lookup(at("11:00"), "one-hour")], "one-hour", 3600),
        (
            [lookup(at("12:00:00.001"), "later"), lookup(at("10:59:59.999"), "stale")],
            "",
            None,
        ),
        (
            [
                lookup(at("11:59"), "a", client_ip="10.0.0.2"),
                lookup(at("11:59"), "b", answer_ip="100.64.0.2"),
            ],
            "",
            None,
        ),
        (
            [
                lookup(at("11:30"), "z.example"),
                lookup(at("11:45"), "a.example"),
                lookup(at("11:45"), "b.example"),
            ],
            "b.example",
            900,
        ),
        (
            [lookup(at("11:30"), "expired", ttl=60, response_code="SERVFAIL")],
            "expired",
            1800,
        ),
    ],
)
def test_correlate_dns_uses_latest_answer_within_one_hour_before_flow_start(
    spark, events, name, age
):
    flows_df = make_df(spark, "flows", [flow(flow_start=at("12:00"))])
    row = collect_single_row(
        correlate_dns(flows_df, make_df(spark, "dns_events", events))
    )
    assert (row["dst_dns_query_name"], row["dst_dns_age_seconds"]) == (name, age)


def test_destination_label_follows_fallback_order(spark):
    owners = [
        *(
            owner(f"100.64.0.{n}", reverse_dns="ptr.example", as_name="ONE-AS")
            for n in (1, 2)
        ),
        owner("100.64.0.3", as_name="ONE-AS"),
    ]
    flows_df = make_df(
        spark,
        "flows",
        [
            flow(dst_addr=address)
            for address in ("", *(f"100.64.0.{n}" for n in range(1, 6)))
        ],
    )
    events_df = make_df(
        spark,
        "dns_events",
        [
            lookup(at("14:30"), "Raw.Example."),
            lookup(at("14:30"), "failed", answer_ip=""),
        ],
    )
    ip_directory = directory(spark, [device("100.64.0.4", name="gateway")], owners)
    labelled_df = with_destination_label(
        enrich_ownership(correlate_dns(flows_df, events_df), ip_directory)
    )
    assert collect_sorted_rows(
        labelled_df, "dst_addr", "dst_label_source", "dst_dns_or_org_name"
    ) == [
        ("", "raw-ip", ""),
        ("100.64.0.1", "dns-query", "Raw.Example."),
        ("100.64.0.2", "ptr", "ptr.example"),
        ("100.64.0.3", "asn-org", "ONE-AS"),
        ("100.64.0.4", "raw-ip", "gateway"),
        ("100.64.0.5", "raw-ip", "100.64.0.5"),
    ]


@pytest.mark.parametrize("rows_per_lane", [5, 10_000])
def test_as_of_join_matches_brute_force_with_and_without_salting(spark, rows_per_lane):
    rng = random.Random(2)

    def random_timestamp():
        return rng.choice([at("12:00"), LONG_AGO]) + timedelta(
            minutes=10 * rng.randint(-20, 20), microseconds=rng.choice([0, 0, 1])
        )

    flows = [
        flow(flow_start=random_timestamp(), src_addr=rng.choice("aaab"))
        for _ in range(400)
    ] + [flow(src_addr="a")] * 200
    events = [
        lookup(random_timestamp(), rng.choice("xyz"), client_ip=rng.choice("aaabc"))
        for _ in range(50)
    ]
    events += [lookup(at("14:30"), "hot", client_ip="a")] * 20
    rng.shuffle(flows)

    def find_latest_match(record: dict) -> tuple:
        start = record["flow_start"]
        candidates = (
            e
            for e in events
            if e["client_ip"] == record["src_addr"]
            and start - HOUR <= e["event_time"] <= start
        )
        return max(
            ((e["event_time"], e["query_name"]) for e in candidates),
            default=(None, None),
        )

    answers_df = dns_answers(make_df(spark, "dns_events", events))
    join_keys = ("src_addr", "dst_addr")
    joined_df = as_of_join(
        make_df(spark, "flows", flows),
        answers_df,
        join_keys,
        "flow_start",
        "event_time",
        HOUR,
        rows_per_lane,
    )
    expected = sorted(
        (record["src_addr"], record["flow_start"], *find_latest_match(record))
        for record in flows
    )
    assert (
        collect_sorted_rows(joined_df.select("src_addr", "flow_start", "match.*"))
        == expected
    )

import math
import random
from datetime import timedelta

import pytest

from netweir.operators.graphs import find_service_host_groups, find_ssh_exposure_chains
from netweir.operators.sessions import long_flow_sessions
from netweir.operators.sketches import (
    approx_device_fanout,
    approx_heavy_conversations,
    approx_service_percentiles,
)
from tests.comparing import collect_sorted_rows
from tests.rows import OUTSIDE, at, flow, make_df


def test_sessionization_merges_flows_with_gaps_up_to_one_second(spark):
    intervals = [
        ("10:00", "10:03"),
        ("10:03:01", "10:05"),
        ("10:05:01.000001", "10:09"),
        ("11:00", "11:30"),
        *[("11:01", "11:02")] * 2,
        ("11:20", "11:31"),
    ]
    flows = [flow(flow_start=at(start), flow_end=at(end)) for start, end in intervals]
    flows.append(
        flow(
            flow_start=at("10:05"),
            flow_end=at("10:06"),
            sampler_address="another exporter",
        )
    )
    assert collect_sorted_rows(
        long_flow_sessions(make_df(spark, "flows", flows)),
        "session_start",
        "session_end",
        "records",
    ) == [
        (at("10:00"), at("10:05"), 2),
        (at("11:00"), at("11:31"), 4),
    ]


@pytest.mark.parametrize("edges_per_chunk", [40, 10_000])
def test_host_groups_match_brute_force_on_paths_stars_and_self_loops(
    spark, edges_per_chunk
):
    rng = random.Random(4)
    edges = [(22, n, n + 1) for n in range(300)] + [(53, 0, n) for n in range(200)]
    edges += [(80, rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [
        (80, 999, 999)
    ]

    components = {}
    for port, src, dst in edges:
        if src != dst:
            merged = components.get((port, src), {src}) | components.get(
                (port, dst), {dst}
            )
            components.update({(port, host): merged for host in merged})
    expected = [
        (port, f"10.{host}", min(f"10.{n}" for n in members), len(members))
        for (port, host), members in components.items()
    ]

    flows = [
        flow(src_addr=f"10.{src}", dst_addr=f"10.{dst}", dst_port=port)
        for port, src, dst in edges
    ] + [flow()]
    result_df = find_service_host_groups(
        make_df(spark, "flows", flows), edges_per_chunk
    )
    assert collect_sorted_rows(
        result_df, "service_port", "addr", "group_id", "group_size"
    ) == sorted(expected)


def test_ssh_chains_respect_time_order_and_minimize_hops_and_arrival_independently(
    spark,
):
    hops = [
        (OUTSIDE, "10.a", "10:00"),
        ("10.a", "10.b", "10:00"),
        ("10.b", "10.a", "10:01"),
        ("10.b", "10.c", "10:02"),
        (OUTSIDE, "10.c", "12:00"),
        ("10.c", "10.d", "11:00"),
        ("10.a", "10.too-early", "09:59:59.999999"),
        ("10.unreached", "10.e", "13:00"),
    ]
    flows = [
        flow(at(time_str), src_addr=src, dst_addr=dst, dst_port=22)
        for src, dst, time_str in hops
    ]
    flows.append(
        flow(src_addr=OUTSIDE, dst_addr="10.not-tcp", dst_port=22, proto="tcp")
    )
    assert collect_sorted_rows(
        find_ssh_exposure_chains(make_df(spark, "flows", flows * 2))
    ) == [
        ("10.a", 1, at("10:00")),
        ("10.b", 2, at("10:00")),
        ("10.c", 1, at("10:02")),
        ("10.d", 4, at("11:00")),
    ]


@pytest.mark.parametrize("passes_per_pruning", [1, 4])
def test_ssh_chains_match_bfs_regardless_of_pruning_interval(spark, passes_per_pruning):
    rng = random.Random(3)
    hosts = [f"10.0.0.{n}" for n in range(25)]
    hops = [
        (src, dst, 3 * step)
        for step, (src, dst) in enumerate(zip([OUTSIDE, *hosts], hosts[:7]))
    ]
    hops += [
        (rng.choice([OUTSIDE, *hosts]), rng.choice(hosts), rng.randrange(10, 60))
        for _ in range(70)
    ]
    hops = {
        (src, dst, at("10:00") + timedelta(minutes=minute)) for src, dst, minute in hops
    }
    depths, frontier, depth = {}, {hop for hop in hops if hop[0] == OUTSIDE}, 1
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier = {
            hop
            for hop in hops - depths.keys()
            for _, host, ts in frontier
            if hop[0] == host and hop[2] >= ts
        }
        depth += 1
    arrivals_by_host = {
        host: [(n, ts) for (_, dst, ts), n in depths.items() if dst == host]
        for host in hosts
    }
    expected = sorted(
        (host, *map(min, zip(*arrivals)))
        for host, arrivals in arrivals_by_host.items()
        if arrivals
    )
    flows = [flow(ts, src_addr=src, dst_addr=dst, dst_port=22) for src, dst, ts in hops]
    assert (
        collect_sorted_rows(
            find_ssh_exposure_chains(make_df(spark, "flows", flows), passes_per_pruning)
        )
        == expected
    )


def test_fanout_estimates_are_within_tolerance_of_exact_counts(spark):
    rng = random.Random(5)
    scan_flows = [
        flow(
            at("12:00", rng.choice([1, 2, 7, 8, 20])),
            dst_addr=f"100.64.{rng.randrange(9000)}",
            dst_port=rng.randrange(500),
        )
        for _ in range(20_000)
    ]
    flows = [
        *scan_flows,
        flow(src_addr="10.0.0.2", dst_addr="", proto="", dst_port=0),
        flow(src_addr=OUTSIDE),
    ]
    estimates = collect_sorted_rows(
        approx_device_fanout(make_df(spark, "flows", flows))
    )
    assert len(estimates) == 6
    for src, day, host_count, service_count in estimates:
        window_flows = [
            f
            for f in flows
            if f["src_addr"] == src
            and day - timedelta(days=6) <= f["received_at"].date() <= day
        ]
        assert host_count == pytest.approx(
            len({f["dst_addr"] for f in window_flows}), rel=0.05
        )
        assert service_count == pytest.approx(
            len({(f["proto"], f["dst_port"]) for f in window_flows}), rel=0.05
        )


def test_percentile_estimates_are_within_rank_error_tolerance(spark):
    rng = random.Random(6)
    counts = {1: 1, 2: 2, 3: 7, 4: 100, 5: 30_000}
    sizes = {
        port: sorted(int(rng.lognormvariate(6, 3)) for _ in range(count))
        for port, count in counts.items()
    }
    flows = [
        flow(dst_port=port, bytes=size)
        for port, values in sizes.items()
        for size in values
    ]
    rng.shuffle(flows)
    for _, port, count, max_bytes, *estimates in collect_sorted_rows(
        approx_service_percentiles(make_df(spark, "flows", flows))
    ):
        assert (count, max_bytes) == (counts[port], sizes[port][-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in sizes[port][max(min_rank, 1) - 1 : max_rank]


def test_heavy_hitters_include_only_pairs_at_or_above_threshold(spark):
    sizes_by_dst = {
        "at the threshold": [60, 40],
        "just below": [99],
        "large": [899_801],
        **{str(n): [20] for n in range(5000)},
    }
    flows = [
        flow(dst_addr=dst, bytes=size)
        for dst, sizes in sizes_by_dst.items()
        for size in sizes
    ]
    heavy_hitters_df = approx_heavy_conversations(make_df(spark, "flows", flows))
    assert collect_sorted_rows(
        heavy_hitters_df, "dst_addr", "estimated_bytes", "total_bytes"
    ) == [
        ("at the threshold", 100, 10**6),
        ("large", 899_801, 10**6),
    ]
    assert approx_heavy_conversations(
        make_df(spark, "flows", [flow(bytes=0)])
    ).isEmpty()

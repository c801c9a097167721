import pytest

from netweir.operators import baselines
from netweir.operators.rollups import HOURLY, rollup
from netweir.plans import watch
from tests.comparing import collect_single_row, collect_sorted_rows
from tests.rows import NOW, at, flow, make_df, make_snapshot

MILLION = 1_000_000


def make_hourly_rollup(spark, *history: int, running: int):
    """Build one device's hourly rollup from its 14:00 volumes in MB on past days (`history`) and today (`running`)."""
    flows = [
        flow(at("14:10", day), bytes=size_mb * MILLION)
        for day, size_mb in enumerate(history, start=10)
    ]
    flows += [
        flow(bytes=running * MILLION),
        flow(at("13:59:59.999999"), bytes=10**12),
        flow(src_addr="100.64.0.9"),
    ]
    return rollup(make_df(spark, "flows", flows), HOURLY)


def test_hourly_baseline_excludes_current_hour(spark):
    row = collect_single_row(
        baselines.hourly_baseline(
            make_hourly_rollup(spark, 100, 200, 300, 400, running=1000), NOW
        ).filter("hour_of_day = 14")
    )
    stats_mb = [
        row[f"{stat}_bytes"] / MILLION
        for stat in ("avg", "stddev", "p50", "p95", "max")
    ]
    assert (row["buckets"], stats_mb) == (
        4,
        pytest.approx([250, 111.803399, 250, 385, 400]),
    )


def test_scores_current_hour_against_baseline(spark):
    row = collect_single_row(
        baselines.current_vs_baseline(
            make_hourly_rollup(spark, 100, 200, 300, 400, running=1000), NOW
        )
    )
    assert [row["z_bytes"], row["ratio_to_avg"], row["ratio_to_p95"]] == pytest.approx(
        [6.708204, 4, 2.597403]
    )


@pytest.mark.parametrize(
    "history, expected",
    [
        ([], (0, None, None)),
        ([0, 0], (2, None, None)),
        ([5], (1, None, 2.0)),
        ([1] * 7, (7, None, 10.0)),
    ],
)
def test_scores_are_null_without_positive_divisor(spark, history, expected):
    row = collect_single_row(
        baselines.current_vs_baseline(
            make_hourly_rollup(spark, *history, running=10), NOW
        )
    )
    assert (row["baseline_buckets"], row["z_bytes"], row["ratio_to_p95"]) == expected


@pytest.mark.parametrize(
    "history, running, alerts",
    [
        ([100, 200, 300, 400], 771, 1),
        ([100, 200, 300, 400], 770, 0),
        ([100, 100, 100], 301, 1),
        ([100, 100, 100], 300, 0),
        ([1, 1, 1], 101, 1),
        ([1, 1, 1], 100, 0),
        ([1, 1], 1000, 0),
    ],
)
def test_live_rule_and_backtest_use_same_thresholds(spark, history, running, alerts):
    rollup_df = make_hourly_rollup(spark, *history, running=running)
    assert (
        baselines.volume_anomalies(
            baselines.current_vs_baseline(rollup_df, NOW), limit=10
        ).count()
        == alerts
    )
    assert (
        collect_sorted_rows(
            baselines.backtest_volume_anomalies(rollup_df), "bucket_start"
        )
        == [(at("14:00"),)] * alerts
    )


def test_baseline_includes_earlier_anomalies(spark):
    alerts = baselines.backtest_volume_anomalies(
        make_hourly_rollup(spark, 10, 10, 10, 900, running=900)
    )
    assert collect_sorted_rows(alerts, "bucket_start", "baseline_buckets") == [
        (at("14:00", 13), 3)
    ]


def test_detects_new_ports_and_external_destinations(spark, tmp_path):
    flows = [
        flow(at("14:10"), dst_port=1, bytes=2**20 + 1),
        flow(at("13:50"), dst_port=2),
        *(
            flow(received_at, dst_port=3)
            for received_at in (at("14:10"), at("14:59:59.999999", 6))
        ),
        *(
            flow(received_at, dst_port=4)
            for received_at in (at("14:10"), at("15:00", 6))
        ),
        flow(at("14:10"), dst_port=4, dst_addr="100.64.0.2", bytes=2**20),
        flow(at("14:35"), dst_port=5, dst_addr="10.0.0.2", flow_start=at("13:00")),
    ]
    snapshot = make_snapshot(spark, tmp_path, flows=flows)
    assert collect_sorted_rows(
        watch.new_ports(snapshot), "dst_port", "recent_flows", "significant"
    ) == [
        (1, 1, True),
        (3, 1, False),
        (5, 10, True),
    ]
    assert collect_sorted_rows(
        watch.new_external_destinations(snapshot), "dst_addr", "dst_port", "significant"
    ) == [
        ("100.64.0.1", 1, True),
        ("100.64.0.1", 3, False),
        ("100.64.0.2", 4, False),
    ]

import pytest
from pyspark.sql import functions as F

from netweir.functions.times import timestamp_lit
from netweir.operators.rollups import (
    CONVERSATIONS,
    DAILY,
    FIVE_MINUTES,
    GRAINS,
    HOURLY,
    merge_rollup_rows,
    conversation_view,
    rollup,
)
from netweir.operators.slices import flow_slices, with_slice_totals
from tests.awkward import generate_edge_case_tables
from tests.comparing import (
    assert_results_equal,
    collect_single_row,
    collect_sorted_rows,
)
from tests.rows import LONG_AGO, NOW, at, flow, make_df

BUCKETS = FIVE_MINUTES.buckets_as_of(NOW)
EDGE_CASE_FLOWS = generate_edge_case_tables()["flows"]


def make_flow_spanning(start: str, end: str, num_bytes: int, **fields) -> dict:
    return flow(
        at("00:07:30"),
        flow_start=at(start),
        flow_end=at(end),
        bytes=num_bytes,
        **fields,
    )


@pytest.mark.parametrize(
    "record, expected",
    [
        (
            make_flow_spanning("00:02", "00:12", 6000),
            {"00:00": 1800, "00:05": 3000, "00:10": 1200},
        ),
        (make_flow_spanning("00:00", "00:05", 1000), {"00:00": 1000}),
        (make_flow_spanning("00:04:59", "00:05:01", 5), {"00:00": 2, "00:05": 2}),
        (make_flow_spanning("00:04:59", "00:05:01", 7), {"00:00": 4, "00:05": 4}),
        (make_flow_spanning("00:04:59", "00:05:01", 0), {"00:00": 0, "00:05": 0}),
        (make_flow_spanning("00:02", "00:01", 900), {"00:05": 900}),
        (make_flow_spanning("00:01:00.1", "00:01:00.9", 900), {}),
        (make_flow_spanning("00:04:59.9", "00:05:00.1", 900), {"00:00": 900}),
        (make_flow_spanning("14:40", "14:50", 600), {"14:40": 300}),
    ],
)
def test_flow_is_prorated_across_buckets_it_overlaps(spark, record, expected):
    slices = flow_slices(make_df(spark, "flows", [record]), BUCKETS)
    assert collect_sorted_rows(slices, "bucket_start", "bytes") == [
        (at(bucket), num_bytes) for bucket, num_bytes in expected.items()
    ]


def test_subsecond_flow_is_kept_when_requested(spark):
    flows = make_df(
        spark, "flows", [make_flow_spanning("00:01:00.1", "00:01:00.9", 900)]
    )
    assert collect_sorted_rows(
        flow_slices(flows, BUCKETS, keep_subsecond=True), "bucket_start", "bytes"
    ) == [(at("00:00"), 900)]


def test_flow_starting_at_epoch_is_clipped_to_bucket_range(spark):
    slices = flow_slices(
        make_df(spark, "flows", [flow(flow_start=LONG_AGO, bytes=10**12)]), BUCKETS
    )
    assert collect_sorted_rows(slices.agg(F.count("*"), F.max("bytes"))) == [
        (30 * 24 * 12, round(10**12 * 300 / 1742481750))
    ]


def test_slice_totals_match_aggregated_slices(spark):
    flows = make_df(
        spark,
        "flows",
        [{**record, "in_if": index} for index, record in enumerate(EDGE_CASE_FLOWS)],
    )
    expected = (
        flow_slices(flows, BUCKETS)
        .groupBy("in_if")
        .agg(F.count("*"), F.sum("bytes"), F.sum("packets"))
    )
    totals = with_slice_totals(flows, BUCKETS).filter("slices > 0")
    assert collect_sorted_rows(
        totals, "in_if", "slices", "sliced_bytes", "sliced_packets"
    ) == collect_sorted_rows(expected)


def test_request_and_reply_merge_into_one_conversation(spark):
    request = make_flow_spanning(
        "00:01", "00:02", 100, src_addr="10.0.0.9", dst_addr="10.0.0.10"
    )
    reply = make_flow_spanning(
        "00:01:00.5",
        "00:03",
        900,
        src_addr="10.0.0.10",
        dst_addr="10.0.0.9",
        src_port=443,
        dst_port=50000,
    )
    assert collect_sorted_rows(
        rollup(make_df(spark, "flows", [request, reply]), CONVERSATIONS, BUCKETS)
    ) == [
        (
            at("00:00"),
            "10.0.0.10",
            "10.0.0.9",
            "TCP",
            443,
            1000,
            20,
            2,
            at("00:01"),
            at("00:03"),
        )
    ]


def test_conversations_are_independent_of_flow_direction(spark):
    flows = make_df(spark, "flows", EDGE_CASE_FLOWS)
    swapped_columns = {
        f"{a}_{field}": F.col(f"{b}_{field}")
        for a, b in (("src", "dst"), ("dst", "src"))
        for field in ("addr", "port")
    }
    assert_results_equal(
        rollup(flows.withColumns(swapped_columns), CONVERSATIONS, BUCKETS),
        rollup(flows, CONVERSATIONS, BUCKETS),
    )


@pytest.mark.parametrize("grain", [HOURLY, DAILY], ids=lambda grain: grain.name)
def test_rollups_by_receive_time_preserve_totals(spark, grain):
    totals = rollup(make_df(spark, "flows", EDGE_CASE_FLOWS), grain).agg(
        F.sum("bytes"), F.sum("flows")
    )
    assert collect_sorted_rows(totals) == [
        (sum(record["bytes"] for record in EDGE_CASE_FLOWS), len(EDGE_CASE_FLOWS))
    ]


@pytest.mark.parametrize("grain", GRAINS, ids=lambda grain: grain.name)
def test_merged_partial_rollups_match_full_rollup(spark, grain):
    first, second, expected = (
        rollup(make_df(spark, "flows", records), grain, grain.buckets_as_of(NOW))
        for records in (EDGE_CASE_FLOWS[::2], EDGE_CASE_FLOWS[1::2], EDGE_CASE_FLOWS)
    )
    assert_results_equal(merge_rollup_rows(first.unionByName(second), grain), expected)


def test_conversation_view_returns_only_latest_version(spark):
    older, newer = (
        rollup(
            make_df(spark, "flows", [flow(bytes=num_bytes)]), CONVERSATIONS, BUCKETS
        ).withColumn("updated_at", timestamp_lit(updated_at))
        for num_bytes, updated_at in ((900, at("14:45")), (100, at("14:50")))
    )
    assert (
        collect_single_row(conversation_view(older.unionByName(newer)))["bytes"] == 100
    )

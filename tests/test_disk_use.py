"""Tests that jobs writing to the store minimize shuffles and disk I/O while producing correct output."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from netweir.operators import lookups, pairs
from netweir.operators.dns import dns_answers
from netweir.operators.rollups import (
    GRAINS,
    HOURLY,
    label_rollup,
    rollup,
    sibling_rollups,
)
from netweir.plans.ingest import import_tables
from netweir.plans.maintenance import expire
from netweir.plans.refresh import rebuild_rollups, refresh_rollups
from netweir.sources.files import ROWS_PER_FILE
from netweir.sources.landing import LandingZone
from netweir.sources.store import Store
from netweir.streaming import dns
from netweir.streaming.rollups import stream_rollups
from netweir.timerange import DAY, HOUR, MINUTE, TimeRange
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.plans import written_plans
from tests.rows import (
    NOW,
    at,
    device,
    flow,
    make_df,
    write_landing_tables,
    lookup,
    make_snapshot,
)


def count_shuffles(plans: list[str]) -> int:
    return sum(len(re.findall(r"\bExchange ", plan)) for plan in plans)


def test_non_broadcast_dns_batch_skips_salting_and_write_rebalance(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(session, tmp_path)
    with written_plans() as plans:
        for batch_id, time_str in enumerate(["11:40", "11:50"]):
            answers_df = dns_answers(
                make_df(
                    session, "dns_events", [lookup(at(time_str), f"{batch_id}.example")]
                )
            )
            dns.label_batch(
                make_df(session, "flows", [flow(at("12:10"))]),
                answers_df,
                store,
                {"batch": batch_id},
            )
    assert [
        token
        for token in ("_salt", "REBALANCE")
        if any(token in plan for plan in plans)
    ] == []
    assert (
        collect_sorted_rows(store.table("labelled_flows").read(), "dst_dns_query_name")
        == [("1.example",)] * 2
    )


def test_candidate_dns_answers_exclude_unrelated_hours_and_address_pairs(spark):
    events = [
        lookup(at(time_str), time_str)
        for time_str in ("10:59", "11:00", "12:59", "13:00")
    ]
    answers_df = dns_answers(
        make_df(
            spark,
            "dns_events",
            [*events, lookup(at("12:00"), "other", client_ip="10.0.0.2")],
        )
    )
    candidates_df = dns._get_candidate_answers(
        make_df(spark, "flows", [flow(at("12:10"))]), answers_df
    )
    assert collect_sorted_rows(candidates_df, "query_name") == [("11:00",), ("12:59",)]


def test_output_files_use_zstd_and_respect_row_limit(spark, store):
    table = store.table("flows")
    row_index = F.explode(F.sequence(F.lit(0), F.lit(ROWS_PER_FILE)))
    table.append(make_df(spark, "flows", [flow()]).withColumn("bytes", row_index))
    file_metadata = [
        pq.read_metadata(uri.removeprefix("file:")) for uri in table.read().inputFiles()
    ]
    assert sorted(metadata.num_rows for metadata in file_metadata) == [1, ROWS_PER_FILE]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}


def test_rebuild_shuffles_flows_once_for_all_rollups(spark, store, tmp_path):
    snapshot = make_snapshot(spark, tmp_path, flows=[flow()] * 2)
    with written_plans() as plans:
        rebuild_rollups(snapshot, store)
    shuffle_keys = [
        key
        for plan in plans
        for key in re.findall(r"\bExchange (?:hashpartitioning\()?(\w+)", plan)
    ]
    assert (
        len(
            [
                key
                for key in shuffle_keys
                if key not in ("ip", "slot")
                and not key.startswith("_groupingexpression")
            ]
        )
        == 1
    )
    assert [
        collect_sorted_rows(store.table(grain.table).read(), "bytes", "flows")
        for grain in GRAINS
    ] == [[(2000, 2)]] * 4


@pytest.mark.parametrize("flows_per_task", [100, pairs.FLOWS_PER_TASK])
def test_shared_shuffle_rollups_match_independent_rollups(
    spark, tmp_path, monkeypatch, flows_per_task
):
    monkeypatch.setattr(pairs, "FLOWS_PER_TASK", flows_per_task)
    recent_range = TimeRange(NOW - DAY)
    early_flow = flow(NOW - 2 * DAY, flow_start=NOW - HOUR, flow_end=NOW)
    for _ in range(2):
        write_landing_tables(
            tmp_path,
            flows=[
                early_flow,
                flow(src_addr=None),
                *(flow(NOW - n * 20 * MINUTE) for n in range(100)),
            ],
        )
    flows_df = make_snapshot(
        spark, tmp_path, flows=generate_edge_case_tables()["flows"]
    ).flows()
    buckets = {grain: grain.buckets_as_of(NOW) for grain in GRAINS}
    for grain, rollup_df in sibling_rollups(
        flows_df, buckets, spread_if_received=recent_range
    ).items():
        input_df = (
            flows_df.filter(recent_range.holds(F.col("received_at")))
            if grain.spread
            else flows_df
        )
        assert_results_equal(rollup_df, rollup(input_df, grain, buckets[grain]))


@pytest.mark.parametrize(
    "copies, flows_per_task",
    [(0, 100), (2, 100), (2, 4)],
    ids=["empty", "even", "busy pair"],
)
def test_each_rollup_scans_only_its_own_aggregates(
    spark, tmp_path, monkeypatch, copies, flows_per_task
):
    monkeypatch.setattr(pairs, "FLOWS_PER_TASK", flows_per_task)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    records = [
        flow(),
        flow(src_addr=None),
        flow(src_addr="10.0.0.2", bytes=None),
    ] * copies
    flows_df = make_snapshot(
        session,
        tmp_path,
        flows=[*records, *[flow(src_addr="10.0.0.3")] * (copies // 2)],
    ).flows()
    for grain, rollup_df in sibling_rollups(
        flows_df, {grain: grain.buckets_as_of(NOW) for grain in GRAINS}
    ).items():
        row_count = len(rollup_df.collect())
        scans = rollup_df._jdf.queryExecution().executedPlan().collectLeaves()
        assert (
            sum(
                scans.apply(n).metrics().apply("numOutputRows").value()
                for n in range(scans.size())
            )
            == row_count
        )
        assert_results_equal(
            rollup_df, rollup(flows_df, grain, grain.buckets_as_of(NOW))
        )


def test_repartition_salts_only_skewed_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pairs, "FLOWS_PER_TASK", 100)
    for _ in range(4):
        write_landing_tables(
            tmp_path, flows=[flow()] * 100 + [flow(src_addr="10.0.0.2")]
        )
    partitioned_df, hot_keys = pairs.repartition_by_pair(
        make_snapshot(spark, tmp_path).flows()
    )
    group_counts = dict(
        partitioned_df.groupBy("src_addr").agg(F.count_distinct("_group")).collect()
    )
    assert (
        len(hot_keys) == 1
        and group_counts["10.0.0.1"] > 1
        and group_counts["10.0.0.2"] == 1
    )
    assert partitioned_df.rdd.getNumPartitions() == 5


def test_rollup_name_lookup_avoids_sort_merge_join_with_wide_inventory_rows(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(lookups, "MOST_BYTES_TO_BROADCAST", 100)
    versions = [
        device(mac="aa", name="zeta", vendor="x" * 100),
        device(mac="bb", name="alpha", vendor="x" * 100),
    ]
    snapshot = make_snapshot(
        session, tmp_path, flows=[flow()], device_inventory=versions
    )
    labelled_df = label_rollup(snapshot.rollup(HOURLY), HOURLY, snapshot.devices)
    assert (
        "SortMergeJoin"
        not in labelled_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_rows(labelled_df, "src_name") == [("alpha",)]


def test_refresh_scans_large_inventory_once_for_all_rollups(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    versions = [
        device(name="old"),
        *[device(name="new", updated_at=NOW)] * 2,
        device(None),
        device("", name="blank"),
    ]
    flows = [flow(), flow(), flow(src_addr="10.0.0.2"), flow(src_addr="")]
    snapshot = make_snapshot(
        session, tmp_path / "landing", flows=flows, device_inventory=versions
    )
    store = Store(session, tmp_path / "store")
    with written_plans() as plans:
        refresh_rollups(snapshot, store)
    assert (
        len(
            [
                plan
                for plan in plans
                if re.search(r"FileScan parquet \[ip#\d+,mac#", plan)
            ]
        )
        == 1
    )
    for grain in GRAINS:
        flows_by_name = collect_sorted_rows(
            store.table(grain.table).read(), f"{grain.ends[0]}_name", "flows"
        )
        assert flows_by_name == [("", 1), ("10.0.0.2", 1), ("new", 2)]


def test_expiry_rewrites_boundary_partition_without_shuffle(spark, store):
    table = store.table("flows")
    cutoff = NOW - 7 * DAY
    table.append(make_df(spark, "flows", [flow(cutoff - HOUR), flow(cutoff + HOUR)]))
    with written_plans() as plans:
        expire(table, NOW)
    assert (len(plans), count_shuffles(plans)) == (1, 0)
    assert collect_sorted_rows(table.read(), "received_at") == [(cutoff + HOUR,)]


def test_import_partitions_by_date_without_shuffle(spark, store, tmp_path):
    flows = [flow(at("12:00", day)) for day in (20, 18, 19, 18)]
    landing = LandingZone(
        spark,
        write_landing_tables(
            tmp_path, flows=flows, dns_events=[lookup(NOW, "a.example")]
        ),
    )
    with written_plans() as plans:
        import_tables(landing, store, NOW)
    assert (
        len(plans),
        count_shuffles(plans),
        len(store.table("flows").current().folders),
    ) == (4, 0, 3)
    assert_results_equal(store.table("flows").read(), landing.read("flows"))


def test_streaming_rollups_skip_write_rebalance(spark, store, tmp_path):
    landing = LandingZone(
        spark, write_landing_tables(tmp_path, flows=[flow(), flow(), flow(NOW - DAY)])
    )
    with written_plans() as plans:
        stream_rollups(
            landing.stream("flows"), store, clock=lambda: NOW
        ).awaitTermination()
    assert plans and not any("REBALANCE" in plan for plan in plans)
    assert [
        collect_sorted_rows(store.table(grain.table).read(), "flows")
        for grain in GRAINS
    ] == [[(1,), (2,)]] * 4

"""Tests for the query plan properties needed to handle large and skewed data."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from netweir.operators import asof, graphs, lookups, toplists
from netweir.operators.dns import correlate_dns
from netweir.operators.frames import filter_time_window
from netweir.operators.labels import enrich_with_inventory
from netweir.operators.ranking import descending_order, top
from netweir.plans.dashboards import wallboard_dashboard
from netweir.plans.refresh import refresh_rollups
from netweir.plans.reports import baseline_report, flow_report
from netweir.queries import (
    baselines,
    discovery,
    labels,
    ownership,
    rankings,
    rollups,
    traffic,
)
from netweir.queries.index import get_reference_sql
from netweir.queries.inputs import create_landing_snapshot
from netweir.session import run_concurrently
from netweir.sources.exports import result_export
from netweir.sources.scratch import materialize, create_scratch_folder, scratch_scope
from netweir.sources.store import Store
from netweir.timerange import DAY, HOUR, SECOND, TimeRange
from tests.comparing import assert_results_equal, run_duckdb, collect_sorted_rows
from tests.plans import written_plans
from tests.rows import NOW, device, flow, write_landing_tables, owner, make_snapshot


@pytest.fixture
def tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def session(spark):
    """Return an isolated session that prints plans without truncation."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def without_broadcasts(session):
    """Return a session with automatic broadcast joins disabled and a 4 KiB skewed partition threshold."""
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def get_final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def test_scan_pushes_down_time_filter_and_prunes_columns(session, tables):
    scan = re.search(
        r"FileScan.*flows\.parquet.*",
        get_final_plan(traffic.ingest_health(session, tables)),
    )[0]
    assert "GreaterThanOrEqual(received_at" in scan
    assert "ReadSchema: struct<received_at:timestamp,sampler_address:string>" in scan


def test_five_minute_bucket_range_is_pushed_down(session, tables):
    assert "GreaterThanOrEqual(flow_end" in get_final_plan(
        rankings.recent_top_devices(session, tables)
    )


@pytest.mark.parametrize(
    "query",
    [rollups.rollup_5m, rankings.top_conversations, baselines.current_vs_baseline],
)
def test_flows_are_scanned_once(session, tables, query):
    assert (
        len(
            re.findall(
                r"FileScan.*flows\.parquet", get_final_plan(query(session, tables))
            )
        )
        == 1
    )


def test_daily_device_totals_reuse_hourly_totals(session, tables):
    assert (
        len(
            re.findall(
                r"FileScan.*flows\.parquet",
                get_final_plan(rollups.device_rollups(session, tables)),
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "job, scans",
    [
        (
            lambda snapshot, path: result_export(
                flow_report(snapshot, NOW - 7 * DAY, NOW), path
            ),
            2,
        ),
        (lambda snapshot, path: result_export(baseline_report(snapshot), path), 2),
        (
            lambda snapshot, path: refresh_rollups(
                snapshot, Store(snapshot.spark, path)
            ),
            2,
        ),
        (
            lambda snapshot, path: wallboard_dashboard(
                snapshot, TimeRange.closed(NOW - DAY, NOW), path
            ),
            2,
        ),
    ],
)
def test_multi_query_jobs_share_flow_scans(session, tables, tmp_path, job, scans):
    with written_plans() as plans:
        job(create_landing_snapshot(session, tables), str(tmp_path / "out"))
    assert (
        sum(len(set(re.findall(r"FileScan.*flows\.parquet", plan))) for plan in plans)
        == scans
    )


def test_dns_correlation_pushes_filters_to_both_scans_without_changing_results(
    session, tables
):
    snapshot = create_landing_snapshot(session, tables)
    time_range = TimeRange(NOW - 2 * DAY, NOW)
    proxy_ip = "10.0.0.10"
    events = snapshot.landing.read("dns_events")
    filtered = correlate_dns(
        snapshot.flows(), events, received=time_range, source=proxy_ip
    )
    plan = get_final_plan(filtered)
    flow_filters, event_filters = (
        re.findall(rf"{name}\.parquet.*PushedFilters(.*)", plan)
        for name in ("flows", "dns_events")
    )
    assert 1 <= len(flow_filters) <= 2 and event_filters
    assert all(
        "EqualTo(src_addr" in pushed and "GreaterThanOrEqual(received_at" in pushed
        for pushed in flow_filters
    )
    assert all(
        "EqualTo(client_ip" in pushed and "GreaterThanOrEqual(event_time" in pushed
        for pushed in event_filters
    )
    assert_results_equal(
        filtered,
        filter_time_window(correlate_dns(snapshot.flows(), events), time_range).filter(
            F.col("src_addr") == proxy_ip
        ),
    )


def test_as_of_join_splits_hot_key_across_tasks(session, monkeypatch):
    def make_skewed_df(num_rows: int, step_ms: int, time_column: str):
        key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50).alias("key")
        return session.range(num_rows).select(
            key, F.timestamp_millis(F.col("id") * step_ms).alias(time_column)
        )

    captured_dfs = []
    original_with_lane = asof._with_lane
    monkeypatch.setattr(
        asof,
        "_with_lane",
        lambda df: captured_dfs.append(original_with_lane(df)) or captured_dfs[0],
    )
    left_df = make_skewed_df(200, 40_000, "start")
    events = make_skewed_df(9000, 400, "at")
    joined = asof.as_of_join(
        left_df, events, ["key"], "start", "at", HOUR, rows_per_lane=500
    )
    event_rows = collect_sorted_rows(events)
    assert collect_sorted_rows(joined.select("key", "start", "match.at")) == [
        (
            key,
            start,
            max(
                (
                    at
                    for event_key, at in event_rows
                    if event_key == key and start - HOUR <= at <= start
                ),
                default=None,
            ),
        )
        for key, start in collect_sorted_rows(left_df)
    ]
    assert (
        captured_dfs[0]
        .groupBy("_hash", "_lane", "_part")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )


def test_per_device_top_n_limit_is_applied_before_shuffle(session, tables):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_final_plan(rankings.device_top_conversations(session, tables)),
    )


def test_aqe_splits_hot_key_when_salting_is_ineffective(without_broadcasts, tmp_path):
    for part in range(4):
        write_landing_tables(
            tmp_path,
            flows=[
                flow(bytes=part * 5000 + n, dst_addr=f"100.64.{n}") for n in range(5000)
            ],
        )
    snapshot = make_snapshot(
        without_broadcasts, tmp_path, device_inventory=[device(name="proxy")]
    )
    enriched = enrich_with_inventory(snapshot.flows(), snapshot.devices)
    plan = get_final_plan(enriched)
    assert "SortMergeJoin(skew=true)" in plan and "Broadcast" not in plan
    assert collect_sorted_rows(enriched.groupBy("src_name").count()) == [
        ("proxy", 20_000)
    ]


def test_relabelling_hub_node_uses_aqe_skew_join(without_broadcasts):
    ids = without_broadcasts.range(20_000, numPartitions=4)
    star_edges = materialize(
        ids.select(F.lit(0).cast("long").alias("a"), F.xxhash64("id").alias("b"))
    )
    leaders = materialize(
        ids.filter("id < 50").select(
            F.col("id").alias("node"), (F.col("id") - 1).alias("leader")
        )
    )
    relabelled = graphs._relabel_nodes(star_edges, "a", leaders, [])
    assert "SortMergeJoin(skew=true)" in get_final_plan(relabelled)
    assert collect_sorted_rows(relabelled.groupBy("a").count()) == [(-1, 20_000)]


@pytest.mark.parametrize("edges_per_chunk, first_tasks", [(300, 1), (100, 3)])
def test_contraction_uses_one_task_per_chunk_regardless_of_shuffle_partitions(
    session, monkeypatch, edges_per_chunk, first_tasks
):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    task_counts = []
    original_leaders = graphs._leaders

    def record_task_count(edges, *args):
        task_counts.append(edges.rdd.getNumPartitions())
        return original_leaders(edges, *args)

    monkeypatch.setattr(graphs, "_leaders", record_task_count)
    chain_edges = session.range(300).selectExpr("id AS a", "id + 1 AS b")
    components = graphs.connected_components(chain_edges, [], edges_per_chunk)
    assert collect_sorted_rows(components.groupBy("component").count(), "count") == [
        (301,)
    ]
    assert task_counts[0] == first_tasks and task_counts.count(1) == 1


@pytest.mark.parametrize(
    "step, kept",
    [(graphs._filter_reachable_hops, 15_000), (graphs._filter_improving_hops, 5_000)],
)
def test_filtering_bastion_host_hops_uses_aqe_skew_join(without_broadcasts, step, kept):
    ids = without_broadcasts.range(20_000, numPartitions=4)
    hops = materialize(
        ids.selectExpr("'5000' AS src_addr", "'5000' AS addr", "id AS hop_at")
    )
    arrivals = materialize(
        ids.filter("id % 500 = 0").selectExpr("string(id) AS addr", "id AS hop_at")
    )
    filtered_hops = step(hops, arrivals)
    assert "SortMergeJoin(skew=true)" in get_final_plan(filtered_hops)
    assert filtered_hops.count() == kept


@pytest.mark.parametrize(
    "most_bytes, join", [(10**6, "BroadcastHashJoin"), (10, r"SortMergeJoin.*_salt")]
)
def test_lookup_above_threshold_is_broadcast_or_salted_based_on_measured_size(
    session, tmp_path, monkeypatch, most_bytes, join
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(lookups, "MOST_BYTES_TO_BROADCAST", most_bytes)
    flows = [flow(NOW - n * SECOND) for n in range(100)]
    snapshot = make_snapshot(
        session, tmp_path, flows=flows, device_inventory=[device(name="proxy")]
    )
    enriched = enrich_with_inventory(snapshot.flows(), snapshot.devices)
    assert len(re.findall(join, get_final_plan(enriched))) == 2
    assert collect_sorted_rows(enriched, "src_name") == [("proxy",)] * 100


def test_top_n_prunes_large_lookup_to_matching_addresses(
    session, tmp_path, monkeypatch
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    materialized_dfs = []
    monkeypatch.setattr(
        lookups,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    owners = [owner(f"100.64.0.{n}", as_name=f"network {n}") for n in range(10_000)]
    snapshot = make_snapshot(
        session,
        tmp_path,
        flows=[flow()],
        device_inventory=[device(name="proxy")],
        ip_ownership=owners,
    )
    conversations = toplists.top_conversations(snapshot.flows(), snapshot.directory)
    assert collect_sorted_rows(conversations, "src_name", "dst_name") == [
        ("proxy", "network 1")
    ]
    (lookup_df,) = materialized_dfs
    assert lookup_df.count() == 2 and "SortMergeJoin" not in get_final_plan(lookup_df)


@pytest.mark.parametrize(
    "query",
    [
        labels.flows_with_dns,
        labels.outbound_by_owner,
        rollups.conversation_5m,
        rankings.large_outbound,
        ownership.origin_txt_parse,
        ownership.owner_by_prefix,
        discovery.service_host_groups,
    ],
)
def test_results_do_not_depend_on_broadcasts(without_broadcasts, tables, query):
    assert_results_equal(
        query(without_broadcasts, tables), run_duckdb(tables, get_reference_sql(query))
    )


def test_ranking_without_limit_is_correct_across_partitions(without_broadcasts):
    df = without_broadcasts.range(20_000).withColumn(
        "bytes", F.when(F.col("id") % 3 > 0, F.hash("id")).otherwise(0)
    )
    ranked = top(df, descending_order("bytes", "id"), limit=None)
    assert len(ranked.inputFiles()) > 1
    expected = sorted(collect_sorted_rows(df), key=lambda row: (-row[1], row[0]))
    assert collect_sorted_rows(ranked, "rank_no", "id", "bytes") == [
        (rank, *row) for rank, row in enumerate(expected, start=1)
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:").strip("/") in file


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    def create_folder() -> Path:
        return Path(urlparse(create_scratch_folder(spark, "test")).path)

    existing_folder = create_folder()
    with scratch_scope(spark):
        scoped_folders = [create_folder(), *run_concurrently(spark, [create_folder])]
        assert all(folder.exists() for folder in scoped_folders)
    assert [
        folder.exists()
        for folder in (existing_folder, *scoped_folders, create_folder())
    ] == [True, False, False, True]

"""Test that streaming results match batch results regardless of arrival order or failure point."""

import random
from functools import partial
from time import monotonic

import pytest
from pyspark.sql import functions as F

from netweir.operators.decode import get_accepted_flows, decode_flow_messages
from netweir.operators.rollups import GRAINS, HOURLY, bucketed, label_rollup
from netweir.plans.maintenance import apply_retention
from netweir.queries import streams_sql
from netweir.sources.landing import LandingZone
from netweir.streaming import destinations, dns, inventory, outages, volume
from netweir.streaming.batches import for_each_batch
from netweir.streaming.ingest import stream_ingest
from netweir.streaming.replay import replay
from netweir.streaming.rollups import stream_rollups
from netweir.timerange import DAY
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_results_equal, run_duckdb, collect_sorted_rows
from tests.faults import stop_before_commit_of
from tests.rows import (
    NOW,
    at,
    device,
    flow,
    make_df,
    write_landing_tables,
    lookup,
    messages,
    payload,
    make_snapshot,
)

EDGE_CASE_TABLES = generate_edge_case_tables(seed=2)


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, write_landing_tables(tmp_path))


def replay_shuffled_batches(
    landing_dir, start_query, input_tables: list[str], failing_table: str
) -> None:
    """Stream the edge-case tables in three shuffled batches; fail the second before it commits `failing_table`, then retry."""
    shuffled_tables = {
        name: random.Random(3).sample(
            EDGE_CASE_TABLES[name], len(EDGE_CASE_TABLES[name])
        )
        for name in input_tables
    }
    for batch_index in range(3):
        write_landing_tables(
            landing_dir,
            **{name: rows[batch_index::3] for name, rows in shuffled_tables.items()},
        )
        if batch_index == 1:
            with stop_before_commit_of(failing_table):
                start_query().awaitTermination()
        start_query().awaitTermination()


def test_ingest_writes_retried_batch_exactly_once(landing, store, tmp_path):
    replay_shuffled_batches(
        tmp_path,
        lambda: stream_ingest(landing.stream("flow_messages"), store),
        ["flow_messages"],
        "flows",
    )
    flows_df = store.table("flows").read()
    rejects_df = store.table("flow_rejects").read()
    assert_results_equal(
        flows_df, run_duckdb(tmp_path, streams_sql.STREAM_FLOW_INGEST_SQL)
    )
    assert flows_df.count() + rejects_df.count() == len(
        EDGE_CASE_TABLES["flow_messages"]
    )


def test_replay_delivers_each_row_once_in_arrival_order(spark, store):
    input_df = spark.range(30).union(spark.range(30))
    batches = []

    def start_query(stream_df):
        return for_each_batch(
            stream_df,
            store.checkpoint("test"),
            lambda batch_df, _: batches.append(collect_sorted_rows(batch_df)),
        )

    replay(start_query, [(input_df, F.nullifzero("id"))])
    assert len(batches) == 3
    assert [row for batch in batches for row in batch] == collect_sorted_rows(input_df)


def test_running_ingest_picks_up_new_files_and_tracks_progress_per_source(
    landing, store, tmp_path
):
    query = stream_ingest(
        landing.stream("flow_messages", files_per_batch=1),
        store,
        every="100 milliseconds",
    )
    for _ in range(2):
        write_landing_tables(tmp_path, flow_messages=messages(payload(flow())))
        query.processAllAvailable()
    query.stop()
    assert store.table("flows").read().count() == 2
    assert list(store.table("flows").current().marks) == [f"stream:{query.id}"]
    stream_ingest(
        landing.stream("flow_messages"), store, name="second"
    ).awaitTermination()
    assert store.table("flows").read().count() == 4


def test_streaming_rollups_match_batch(spark, landing, store, tmp_path):
    store.table("device_inventory").append(
        make_df(spark, "device_inventory", EDGE_CASE_TABLES["device_inventory"])
    )
    replay_shuffled_batches(
        tmp_path,
        lambda: stream_rollups(landing.stream("flows"), store, clock=lambda: NOW),
        ["flows"],
        "rollup_1h",
    )
    snapshot = make_snapshot(
        spark, tmp_path, device_inventory=EDGE_CASE_TABLES["device_inventory"]
    )
    for grain in GRAINS:
        assert_results_equal(
            store.table(grain.table).read().drop("updated_at"),
            label_rollup(snapshot.rollup(grain), grain, snapshot.devices),
        )


def test_future_flow_slices_are_deferred_until_clock_reaches_them(
    spark, landing, store, tmp_path
):
    def run_at(time_of_day: str) -> None:
        stream_rollups(
            landing.stream("flows"), store, clock=lambda: at(time_of_day)
        ).awaitTermination()

    def make_clock_skewed_flow(received_time: str, end_time: str) -> dict:
        return flow(
            at(received_time), flow_start=at("14:39"), flow_end=at(end_time), bytes=6010
        )

    write_landing_tables(
        tmp_path,
        flows=[
            make_clock_skewed_flow("14:44:40", "14:45:20"),
            make_clock_skewed_flow("14:44:40", "15:30"),
        ],
    )
    run_at("14:44:40")
    write_landing_tables(tmp_path, flows=[make_clock_skewed_flow("14:49", "15:02")])
    with stop_before_commit_of("conversation_5m"):
        run_at("14:49")
    for time_of_day in ("14:56", "15:31"):
        run_at(time_of_day)
        for grain in GRAINS:
            stored_df = store.table(grain.table).read().select(*grain.columns)
            assert_results_equal(
                stored_df, make_snapshot(spark, tmp_path, at(time_of_day)).rollup(grain)
            )
    assert store.table("flows_ahead").read().isEmpty()


@pytest.mark.parametrize(
    "start, tables",
    [
        (partial(stream_rollups, clock=lambda: NOW), [grain.table for grain in GRAINS]),
        (destinations.stream_new_destinations, ["contact_days", "destination_alerts"]),
    ],
)
def test_single_row_batch_appends_one_row_without_rewrites(
    landing, store, tmp_path, start, tables
):
    versions = []
    for ports in (range(50), [50]):
        write_landing_tables(tmp_path, flows=[flow(dst_port=port) for port in ports])
        start(landing.stream("flows"), store).awaitTermination()
        versions.append([store.table(name).current() for name in tables])
    for before, after in zip(*versions):
        assert set(before.folders) < set(after.folders)
        assert after.only(set(after.folders) - set(before.folders)).read().count() == 1


def test_rollups_can_be_streamed_directly_from_messages(landing, store, tmp_path):
    write_landing_tables(
        tmp_path, flow_messages=messages(payload(flow()), "{", payload(flow()))
    )
    flows_df = get_accepted_flows(decode_flow_messages(landing.stream("flow_messages")))
    stream_rollups(flows_df, store, clock=lambda: NOW).awaitTermination()
    assert collect_sorted_rows(store.table("rollup_1d").read(), "bytes", "flows") == [
        (2000, 2)
    ]


def test_updated_rollup_row_uses_latest_device_name(spark, landing, store, tmp_path):
    for name, updated_at in (("old", at("10:00")), ("new", at("11:00"))):
        store.table("device_inventory").append(
            make_df(
                spark, "device_inventory", [device(name=name, updated_at=updated_at)]
            )
        )
        write_landing_tables(tmp_path, flows=[flow()])
        stream_rollups(
            landing.stream("flows"), store, clock=lambda: NOW
        ).awaitTermination()
    assert collect_sorted_rows(
        store.table("rollup_5m").read(), "src_name", "flows"
    ) == [("new", 2)]


def test_streaming_inventory_upsert_handles_out_of_order_versions(
    landing, store, tmp_path
):
    def start_query():
        return inventory.stream_inventory_upsert(
            landing.stream("device_inventory"), store
        )

    replay_shuffled_batches(
        tmp_path, start_query, ["device_inventory"], "current_devices"
    )
    assert_results_equal(
        store.table("current_devices").read(),
        run_duckdb(tmp_path, streams_sql.STREAM_INVENTORY_UPSERT_SQL),
    )


def test_streaming_dns_labels_match_batch(landing, store, tmp_path):
    def start_query():
        return dns.stream_dns_labels(
            landing.stream("flows"), landing.stream("dns_events"), store
        )

    replay_shuffled_batches(
        tmp_path, start_query, ["flows", "dns_events"], "labelled_flows"
    )
    assert_results_equal(
        store.table("labelled_flows").read(),
        run_duckdb(tmp_path, streams_sql.STREAM_DNS_LABELS_SQL),
    )


def test_late_dns_events_correct_labels_across_midnight(landing, store, tmp_path):
    steps = [
        ({"flows": [flow(at("00:10"))] * 2}, ["", ""]),
        (
            {"dns_events": [lookup(at("23:50", 19), "late.example")]},
            ["late.example"] * 2,
        ),
        (
            {"dns_events": [lookup(at("23:40", 19), "older.example")]},
            ["late.example"] * 2,
        ),
        ({"flows": [flow(at("00:20"))]}, ["late.example"] * 3),
    ]
    for tables, expected_names in steps:
        write_landing_tables(tmp_path, **tables)
        dns.stream_dns_labels(
            landing.stream("flows"), landing.stream("dns_events"), store
        ).awaitTermination()
        assert [
            name
            for (name,) in collect_sorted_rows(
                store.table("labelled_flows").read(), "dst_dns_query_name"
            )
        ] == expected_names


def test_streaming_outages_match_batch(landing, store, tmp_path):
    def start_query():
        return outages.stream_exporter_outages(
            landing.stream("flows"), store, clock=lambda: NOW
        )

    replay_shuffled_batches(tmp_path, start_query, ["flows"], "exporter_silences")
    assert_results_equal(
        store.table("exporter_silences").read(),
        run_duckdb(tmp_path, streams_sql.STREAM_EXPORTER_OUTAGES_SQL),
    )


def test_late_records_split_and_remove_outages(landing, store, tmp_path):
    steps = [
        (["13:00", "14:00"], [(at("13:00"), at("14:00")), (at("14:00"), None)]),
        (
            ["13:30", "14:15", "14:27:30"],
            [(at("13:00"), at("13:30")), (at("13:30"), at("14:00"))],
        ),
        (["13:15", "13:45:00.000001"], [(at("13:30"), at("13:45:00.000001"))]),
    ]
    for received_times, expected_outages in steps:
        write_landing_tables(
            tmp_path,
            flows=[flow(at(received_time)) for received_time in received_times],
        )
        outages.stream_exporter_outages(
            landing.stream("flows"), store, clock=lambda: NOW
        ).awaitTermination()
        assert (
            collect_sorted_rows(
                store.table("exporter_silences").read(), "silent_from", "resumed_at"
            )
            == expected_outages
        )


def test_running_stream_reports_outage_without_new_input(landing, store, tmp_path):
    def poll_outages_at(time_of_day: str) -> list[tuple]:
        clock_times.append(at(time_of_day))
        target_version = outages_table.current().number + 2
        deadline = monotonic() + 120
        while outages_table.current().number < target_version:
            assert not query.awaitTermination(0.1) and monotonic() < deadline
        return collect_sorted_rows(outages_table.read(), "silent_from", "resumed_at")

    clock_times = [at("12:00")]
    outages_table = store.table("exporter_silences")
    write_landing_tables(tmp_path, flows=[flow(at("12:00")), flow(at("12:00:30"))])
    query = outages.stream_exporter_outages(
        landing.stream("flows"), store, "200 milliseconds", lambda: clock_times[-1]
    )
    try:
        assert poll_outages_at("12:00") == poll_outages_at("12:15:30") == []
        assert poll_outages_at("12:15:31") == [(at("12:00:30"), None)]
    finally:
        query.stop()


def test_streaming_destination_alerts_match_batch(landing, store, tmp_path):
    def start_query():
        return destinations.stream_new_destinations(landing.stream("flows"), store)

    replay_shuffled_batches(tmp_path, start_query, ["flows"], "destination_alerts")
    expected = run_duckdb(tmp_path, streams_sql.STREAM_NEW_DESTINATIONS_SQL)
    assert_results_equal(store.table("destination_alerts").read(), expected)


def test_late_records_update_and_retract_destination_alert(landing, store, tmp_path):
    steps = [
        (at("12:30"), [(at("12:30"), 1)]),
        (at("12:10"), [(at("12:10"), 2)]),
        (at("11:59", 6), [(at("11:59", 6), 1), (at("12:10"), 2)]),
        (at("12:00", 6), [(at("11:59", 6), 1)]),
    ]
    for received_at, expected_alerts in steps:
        write_landing_tables(tmp_path, flows=[flow(received_at)])
        destinations.stream_new_destinations(
            landing.stream("flows"), store
        ).awaitTermination()
        assert (
            collect_sorted_rows(
                store.table("destination_alerts").read(), "first_seen", "flows"
            )
            == expected_alerts
        )


def test_volume_alert_is_raised_above_threshold_and_updated_by_later_batches(
    spark, landing, store, tmp_path
):
    def start_query():
        return volume.stream_volume_alerts(
            landing.stream("flows"), store, clock=lambda: NOW
        )

    def collect_alerts():
        return collect_sorted_rows(
            store.table("volume_alerts").read(),
            "bucket_start",
            "bytes",
            "baseline_buckets",
        )

    history = [flow(at("09:00", day)) for day in (17, 18, 19)]
    for baseline_flows in (history, []):
        volume.learn_baselines(
            partial(bucketed, make_df(spark, "flows", baseline_flows), HOURLY),
            store,
            NOW.date(),
        )

    write_landing_tables(
        tmp_path,
        flows=[
            flow(at("09:10"), bytes=10**8),
            flow(at("10:10"), bytes=10**9),
            flow(at("09:10", 19), bytes=10**9),
        ],
    )
    start_query().awaitTermination()
    assert collect_alerts() == []

    write_landing_tables(tmp_path, flows=[flow(at("09:05"), bytes=1)])
    with stop_before_commit_of("volume_alerts"):
        start_query().awaitTermination()
    start_query().awaitTermination()
    assert collect_alerts() == [(at("09:00"), 10**8 + 1, 3)]

    write_landing_tables(tmp_path, flows=[flow(at("09:00"), bytes=5)])
    start_query().awaitTermination()
    assert collect_alerts() == [(at("09:00"), 10**8 + 6, 3)]


def test_volume_baselines_refresh_daily_apply_to_late_records_by_date_and_expire(
    spark, landing, store, tmp_path
):
    low_volume_flows = [flow(at("09:00", day)) for day in (17, 18, 19)]
    high_volume_flow = flow(at("09:10"), bytes=10**8)
    load_history = partial(
        bucketed, make_df(spark, "flows", [*low_volume_flows, high_volume_flow]), HOURLY
    )

    def run_and_collect_alerts(flows, as_of):
        write_landing_tables(tmp_path, flows=flows)
        volume.stream_volume_alerts(
            landing.stream("flows"), store, None, lambda: as_of, load_history
        ).awaitTermination()
        return collect_sorted_rows(
            store.table("volume_alerts").read(),
            "bucket_start",
            "bytes",
            "baseline_buckets",
        )

    assert run_and_collect_alerts([high_volume_flow], NOW) == []
    # The next day's bucket far exceeds the low-volume days, but does not alert as its baseline includes the high-volume day.
    late_flow = flow(at("09:20"), bytes=1)
    first_alert = (at("09:00"), 10**8 + 1, 3)
    assert run_and_collect_alerts(
        [late_flow, flow(at("09:10", 21), bytes=15 * 10**7)], NOW + DAY
    ) == [first_alert]
    extra_flow = flow(at("09:30", 21), bytes=10**8)
    assert run_and_collect_alerts([extra_flow], NOW + DAY) == [
        first_alert,
        (at("09:00", 21), 25 * 10**7, 4),
    ]

    apply_retention(store, NOW + 30 * DAY)
    assert collect_sorted_rows(
        store.table("device_hours").read(), "bucket_start", "bytes"
    ) == [(at("09:00", 21), 25 * 10**7)]
    assert collect_sorted_rows(
        store.table("nightly_baselines").read(), "valid_from"
    ) == [(at("00:00", 21),)]

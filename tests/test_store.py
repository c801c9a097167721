from contextlib import suppress
from datetime import UTC, datetime
from pathlib import Path

import pytest

from netweir.operators.dns import correlate_dns
from netweir.operators.rollups import DAILY, GRAINS, HOURLY, rollup
from netweir.plans.maintenance import (
    compact,
    expire,
    compact_small_writes,
    apply_retention,
    compact_increments,
    stored_paths,
)
from netweir.plans.refresh import rebuild_rollups, refresh_rollups
from netweir.plans.snapshot import StoreSnapshot
from netweir.sources.files import Folder
from netweir.sources.store import INVENTORY_KEY, OWNERSHIP_KEY
from netweir.sources.table import WriteConflictError
from netweir.streaming.destinations import update_alerts
from netweir.timerange import DAY, HOUR, SECOND, MICROSECOND, TimeRange
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.faults import stop_before_commit_of
from tests.rows import LONG_AGO, NOW, at, device, flow, make_df, owner


def add_flows(store, *flows):
    table = store.table("flows")
    table.append(make_df(store.spark, "flows", list(flows)))
    return table


def test_unwritten_table_reads_as_empty_with_schema(spark, store):
    assert_results_equal(store.table("flows").read(), make_df(spark, "flows", []))


def test_time_range_read_prunes_date_partitions(store):
    table = add_flows(store, *(flow(at("12:00", day)) for day in (17, 18, 19, 20)))
    files = table.read(TimeRange(at("13:00", 18), at("00:00", 20))).inputFiles()
    assert {Path(file).parent.name for file in files} == {
        "received_date=2025-03-18",
        "received_date=2025-03-19",
    }


def test_hour_of_day_filter_is_pushed_down_to_parquet(store):
    add_flows(
        store,
        *(
            flow(at(time_of_day, day))
            for time_of_day in ("13:59", "14:10")
            for day in (19, 20)
        ),
    )
    rebuild_rollups(StoreSnapshot(store, NOW), store)
    traffic_df = StoreSnapshot(store, NOW).traffic_at_hour(14)
    assert collect_sorted_rows(traffic_df, "bucket_start") == [
        (at("14:00", 19),),
        (at("14:00"),),
    ]
    assert (
        "PushedFilters: [In(bucket_start"
        in traffic_df._jdf.queryExecution().executedPlan().toString()
    )


def test_snapshot_is_isolated_from_later_writes(spark, store):
    table = add_flows(store, flow(bytes=1))
    snapshot = StoreSnapshot(store, NOW)
    table.replace(table.current(), make_df(spark, "flows", [flow(bytes=2)]))
    assert (
        collect_sorted_rows(snapshot.flows(), "bytes"),
        collect_sorted_rows(table.read(), "bytes"),
    ) == ([(1,)], [(2,)])


def test_replace_preserves_concurrent_appends_and_rejects_conflicting_rewrite(store):
    table = add_flows(store, flow(bytes=1))
    base_version = table.current()
    add_flows(store, flow(bytes=2))
    table.replace(base_version, base_version.read())
    with pytest.raises(WriteConflictError):
        table.replace(base_version, base_version.read())
    assert collect_sorted_rows(table.read(), "bytes") == [(1,), (2,)]


def test_append_retries_with_next_version_on_commit_conflict(store, monkeypatch):
    original_publish = Folder.publish_text

    def publish_after_concurrent_append(folder: Folder, name: str, text: str) -> None:
        monkeypatch.undo()
        add_flows(store, flow(bytes=1))
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", publish_after_concurrent_append)
    table = add_flows(store, flow(bytes=2))
    assert (table.current().number, collect_sorted_rows(table.read(), "bytes")) == (
        2,
        [(1,), (2,)],
    )


def inject_concurrent_commit(monkeypatch, table_name: str, concurrent_write) -> None:
    original_publish = Folder.publish_text

    def publish_after_concurrent_write(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}"):
            monkeypatch.undo()
            concurrent_write()
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", publish_after_concurrent_write)


def test_concurrent_initial_refreshes_conflict_without_duplicating_rows(
    store, monkeypatch
):
    def run_concurrent_refresh():
        with suppress(WriteConflictError):
            refresh_rollups(StoreSnapshot(store, NOW), store)

    add_flows(store, flow())
    inject_concurrent_commit(monkeypatch, "rollup_1h", run_concurrent_refresh)
    with pytest.raises(WriteConflictError):
        refresh_rollups(StoreSnapshot(store, NOW), store)
    assert [store.table(grain.table).read().count() for grain in GRAINS] == [1] * 4


def test_concurrent_loads_with_same_name_are_committed_once(spark, store, monkeypatch):
    def load():
        store.table("flows").append(make_df(spark, "flows", [flow()]), {"load:noon": 1})

    inject_concurrent_commit(monkeypatch, "flows", load)
    load()
    assert store.table("flows").read().count() == 1


def test_concurrent_rewrites_of_different_partitions_do_not_conflict(store):
    table = add_flows(store, flow(at("12:00", 19)), flow())
    for partition in [table.current().on({day}) for day in table.current().dates]:
        table.replace(partition, partition.read())
    assert table.read().count() == 2


def test_increments_sum_correctly_before_and_after_compaction(spark, store):
    table = store.table("destination_alerts")
    totals_df = rollup(make_df(spark, "flows", [flow()]), HOURLY)
    folder_counts = []
    for batch_id in (0, 1, 1, 2, 3):
        table.add(totals_df, {"batch": batch_id})
        if batch_id == 1:
            compact_increments(table)
        folder_counts.append(len(table.current().folders))
        assert collect_sorted_rows(table.read(), "flows") == [(batch_id + 1,)]
    assert folder_counts == [1, 1, 1, 2, 3]
    compact_increments(table)
    assert (
        len(table.current().folders),
        collect_sorted_rows(table.read(), "flows"),
    ) == (1, [(4,)])


def test_micro_batch_leaves_existing_increments_for_scheduled_compaction(spark, store):
    table = store.table("contact_days")
    flows_df = make_df(spark, "flows", [flow()])
    for batch_id in range(8):
        table.add(rollup(flows_df, DAILY), {"batch": batch_id})
    folders_before = set(table.current().folders)
    update_alerts(flows_df, store, {"batch": 8})
    assert folders_before < set(table.current().folders)
    aggregated_rows = table.read().collect()
    compact_increments(table)
    assert (
        len(table.current().folders),
        len(aggregated_rows),
        table.read().collect(),
    ) == (1, 1, aggregated_rows)


def test_labelled_flows_expire_with_flows_regardless_of_flow_start(spark, store):
    clock_skewed_flows = [
        flow(NOW, flow_start=LONG_AGO),
        flow(NOW - 8 * DAY, flow_start=NOW),
        flow(NOW - 8 * DAY),
        flow(),
    ]
    flows_table = add_flows(store, *clock_skewed_flows)
    labelled_table = store.table("labelled_flows")
    labelled_table.append(
        correlate_dns(flows_table.read(), make_df(spark, "dns_events", []))
    )
    paths_before = stored_paths(store)
    assert [apply_retention(store, NOW)["labelled_flows"] for _ in range(2)] == [
        True,
        False,
    ]
    assert_results_equal(
        labelled_table.read().select(*flows_table.read().columns), flows_table.read()
    )
    assert len(paths_before - stored_paths(store)) == 3


def test_compaction_keeps_latest_row_per_key_after_failed_commit(spark, store):
    latest_rows = [
        device(mac="aa", name="b", updated_at=at("10:00")),
        device(mac="AA"),
        device("", mac=""),
    ]
    table = store.table("device_inventory")
    table.append(
        make_df(
            spark,
            "device_inventory",
            [*latest_rows, *latest_rows, device(mac="aa", name="z")],
        )
    )
    with stop_before_commit_of("device_inventory"):
        compact(table, INVENTORY_KEY)
    assert table.read().count() == 7
    for _ in range(2):
        compact(table, INVENTORY_KEY)
        assert_results_equal(
            table.read(), make_df(spark, "device_inventory", latest_rows)
        )


def test_compaction_supports_custom_key_and_version_columns(spark, store):
    table = store.table("ip_ownership")
    table.append(
        make_df(spark, "ip_ownership", [owner(asn=2), owner(asn=1, updated_at=NOW)])
    )
    compact(table, OWNERSHIP_KEY, version=["asn"])
    assert collect_sorted_rows(table.read(), "asn") == [(2,)]


def test_small_write_compaction_preserves_duplicate_rows(store):
    add_flows(store, flow(at("12:00", 19)))
    for _ in range(3):
        table = add_flows(store, flow())
    compact_small_writes(table, tolerated=2)
    assert (len(table.current().folders), table.read().count()) == (2, 4)


def test_expiry_uses_second_precision_and_is_atomic_and_idempotent(store):
    cutoff = NOW - 7 * DAY
    retained_times = [cutoff + SECOND, NOW, NOW + DAY]
    table = add_flows(
        store,
        *map(
            flow, [cutoff - DAY, cutoff, cutoff + SECOND - MICROSECOND, *retained_times]
        ),
    )
    with stop_before_commit_of("flows"):
        expire(table, NOW)
    assert table.read().count() == 6
    assert [expire(table, NOW), expire(table, NOW)] == [True, False]
    assert collect_sorted_rows(table.read(), "received_at") == [
        (received_at,) for received_at in retained_times
    ]


def test_each_rollup_has_its_own_retention(store):
    add_flows(store, flow())
    rebuild_rollups(StoreSnapshot(store, NOW), store)
    purged_tables = [
        {
            name
            for name, expired in apply_retention(store, NOW + days * DAY).items()
            if expired
        }
        for days in (29, 30, 180, 365)
    ]
    assert purged_tables == [
        {"flows"},
        {"rollup_5m", "conversation_5m"},
        {"rollup_1h"},
        {"rollup_1d"},
    ]


def test_obsolete_paths_are_listed_but_not_deleted(store):
    table = add_flows(store, flow(NOW - 9 * DAY), flow())
    with stop_before_commit_of("flows"):
        add_flows(store, flow())
    expire(table, NOW)
    assert table.obsolete(unused_since=datetime.now(UTC) - HOUR) == []

    obsolete_paths = [
        Path(path) for path in table.obsolete(unused_since=datetime.now(UTC) + HOUR)
    ]
    # Expect the first version, the expired partition, the uncommitted write, and the empty write from expire().
    path_types = sorted(path.name.partition("=")[0] for path in obsolete_paths)
    assert path_types == ["000000000001.json", "received_date", "write", "write"]
    assert all(path.exists() for path in obsolete_paths)
    assert not any(
        str(path) in file
        for path in obsolete_paths
        for file in table.read().inputFiles()
    )


def test_refresh_overwrites_only_recent_buckets(spark, store):
    first_refresh_at = NOW - HOUR
    store.table("device_inventory").append(
        make_df(
            spark,
            "device_inventory",
            [device(name="old"), device(name="new", updated_at=NOW)],
        )
    )
    add_flows(store, flow(at("02:39", 19)), flow(at("02:41", 19)))
    refresh_rollups(StoreSnapshot(store, first_refresh_at), store)

    late_flow = flow(flow_start=at("02:35", 19), flow_end=at("02:45", 19), bytes=600)
    add_flows(store, late_flow, flow(NOW + MICROSECOND))
    with stop_before_commit_of("rollup_5m"):
        refresh_rollups(StoreSnapshot(store, NOW), store, skip_daily=True)
    for _ in range(2):
        refresh_rollups(StoreSnapshot(store, NOW), store, skip_daily=True)
        assert collect_sorted_rows(
            store.table("rollup_5m").read(),
            "bucket_start",
            "bytes",
            "src_name",
            "updated_at",
        ) == [
            (at("02:35", 19), 1000, "old", first_refresh_at),
            (at("02:40", 19), 1300, "new", NOW),
        ]
        assert collect_sorted_rows(
            store.table("rollup_1h").read(), "bucket_start", "bytes"
        ) == [
            (at("02:00", 19), 2000),
            (at("14:00"), 600),
        ]
        assert collect_sorted_rows(
            store.table("rollup_1d").read(), "bytes", "updated_at"
        ) == [(2000, first_refresh_at)]


def test_refresh_preserves_buckets_of_expired_flows(store):
    table = add_flows(
        store,
        *map(
            flow,
            [at("12:00", 10), at("14:10", 13), at("14:50", 13), at("15:10", 13), NOW],
        ),
    )
    refresh_rollups(StoreSnapshot(store, NOW), store)
    rollups_before = {
        name: store.table(name).read()
        for name in ("rollup_5m", "rollup_1h", "rollup_1d")
    }
    expire(table, NOW)
    for recompute in (refresh_rollups, rebuild_rollups):
        recompute(StoreSnapshot(store, NOW), store)
        for name, expected_df in rollups_before.items():
            assert_results_equal(store.table(name).read(), expected_df)

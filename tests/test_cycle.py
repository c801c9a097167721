from pathlib import Path

import pytest

from netweir.operators.novelty import recent_buckets
from netweir.operators.rollups import GRAINS
from netweir.plans import cycle
from netweir.plans.catalog import deployment_checks, register_views
from netweir.plans.cycle import run_cycle
from netweir.plans.ingest import import_tables
from netweir.plans.refresh import rebuild_rollups
from netweir.plans.snapshot import StoreSnapshot
from netweir.queries import baselines_sql, labels_sql
from netweir.sources.landing import LandingZone
from netweir.sources.store import TABLES
from netweir.timerange import DAY
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_results_equal, run_duckdb, collect_sorted_rows
from tests.faults import stop_before_commit_of
from tests.rows import (
    INSIDE,
    NOW,
    OUTSIDE,
    at,
    flow,
    make_df,
    write_landing_tables,
    messages,
    inventory_page,
    payload,
)


def test_cycle_resumes_after_failure_and_ingests_exactly_once(spark, store, tmp_path):
    landing_dir = write_landing_tables(
        tmp_path / "landing",
        flow_messages=messages(payload(flow(at("14:40"))), "{"),
        inventory_pages=[
            inventory_page(1, "clients", {"ip": INSIDE, "name": "laptop"})
        ],
        whois_lines=[
            {"line_no": 1, "line": f"64500 | {OUTSIDE} | p | c | r | d | ONE-AS"}
        ],
    )
    landing = LandingZone(spark, landing_dir)
    with stop_before_commit_of("ip_ownership") as exc_info:
        run_cycle(landing, store, NOW)
    assert [report.status for report in exc_info.value.reports] == [
        "ok",
        "ok",
        "failed",
        "skipped",
        "skipped",
    ]
    assert exc_info.value.reports[0].details == {
        "messages": 2,
        "stored": 1,
        "rejected": 1,
    }

    write_landing_tables(
        landing_dir, flow_messages=messages(payload(flow(at("14:41"))))
    )
    stages = {report.stage: report for report in run_cycle(landing, store, NOW)}
    assert {report.status for report in stages.values()} == {"ok"}
    assert stages["ingest"].details == {"messages": 1, "stored": 1, "rejected": 0}
    assert stages["rollups"].details == {
        "5m": 1,
        "conversation_5m": 1,
        "1h": 1,
        "1d": 1,
    }
    assert collect_sorted_rows(
        store.table("rollup_1h").read(), "src_name", "flows"
    ) == [("laptop", 2)]
    assert collect_sorted_rows(store.table("ip_ownership").read(), "as_name") == [
        ("ONE-AS",)
    ]
    assert (
        len(list(Path(stages["reports"].details["folder"]).glob("*_report/*.json")))
        == 2
    )


@pytest.mark.parametrize(
    "flows",
    [
        [],
        [flow(NOW - 31 * DAY)],
        [
            flow(NOW - 31 * DAY),
            flow(NOW - 3 * DAY),
            flow(),
            flow(),
            flow(src_addr=None),
        ],
    ],
    ids=["empty", "only outdated buckets", "outdated, repeated and null"],
)
def test_refresh_computes_row_counts_and_rollup_summary_in_one_pass(
    spark, store, flows
):
    store.table("flows").append(make_df(spark, "flows", flows))
    rebuild_rollups(StoreSnapshot(store, NOW - 2 * DAY), store)
    snapshot, row_counts = cycle._refresh(store, NOW)
    assert row_counts == {
        grain.name: store.table(grain.table).read().count() for grain in GRAINS
    }
    summary_df = snapshot.with_history(recent_buckets(NOW)).rollup_summary()
    assert summary_df.inputFiles() == []
    assert_results_equal(summary_df, StoreSnapshot(store, NOW).rollup_summary())


def test_all_views_are_queryable_on_empty_store(spark, store):
    view_names = register_views(store, NOW)
    assert len(set(view_names) - set(TABLES)) == 16 and set(view_names) > set(TABLES)
    assert all(spark.sql(f"SELECT * FROM {name}").isEmpty() for name in view_names)
    assert set(
        collect_sorted_rows(deployment_checks(spark), "row_count", "newest", "bytes")
    ) == {(0, None, 0), (0, None, None)}


def test_store_views_match_reference_sql_on_source_tables(spark, store, tmp_path):
    landing_dir = write_landing_tables(
        tmp_path / "landing", **generate_edge_case_tables(seed=3)
    )
    for _ in range(2):
        import_tables(LandingZone(spark, landing_dir), store, NOW)
    rebuild_rollups(StoreSnapshot(store, NOW), store)
    register_views(store, NOW)

    for name in (
        "hourly_baseline",
        "daily_baseline",
        "current_vs_baseline",
        "new_ports",
        "new_external_destinations",
    ):
        assert_results_equal(
            spark.table(name).drop("bucket_start"),
            run_duckdb(landing_dir, getattr(baselines_sql, f"{name.upper()}_SQL")),
        )
    assert set(
        collect_sorted_rows(spark.table("current_vs_baseline"), "bucket_start")
    ) == {(at("14:00"),)}
    for name in ("flows_with_devices", "flows_with_owners", "flows_with_dns"):
        expected = run_duckdb(landing_dir, getattr(labels_sql, f"{name.upper()}_SQL"))
        assert_results_equal(spark.table(name).select(*expected.column_names), expected)
    bytes_sent, bytes_received = (
        collect_sorted_rows(spark.sql(f"SELECT sum(bytes) FROM top_{side}_15m"))
        for side in ("talkers", "destinations")
    )
    assert bytes_sent == bytes_received != [(None,)]

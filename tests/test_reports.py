import json

import pytest

from netweir.operators.novelty import recent_buckets
from netweir.operators.rollups import FIVE_MINUTES
from netweir.plans import dashboards
from netweir.plans.ingest import import_tables
from netweir.plans.maintenance import expire
from netweir.plans.refresh import rebuild_rollups
from netweir.plans.reports import (
    archive_daily_reports,
    baseline_findings,
    baseline_report,
    flow_report,
)
from netweir.plans.snapshot import StoreSnapshot
from netweir.sources.exports import result_export
from netweir.sources.store import Store
from netweir.timerange import DAY, HOUR, SECOND, TimeRange
from tests.awkward import generate_edge_case_tables
from tests.comparing import (
    assert_results_equal,
    collect_single_row,
    collect_sorted_rows,
)
from tests.rows import NOW, OUTSIDE, at, device, flow, owner, make_snapshot

SIX_HOURS = TimeRange.closed(NOW - 6 * HOUR, NOW)


def write_and_read_report(report, output_dir) -> dict:
    result_export(report, str(output_dir))
    (file,) = output_dir.glob("*.json")
    return json.loads(file.read_text())


def findings(document: dict) -> list[tuple]:
    return [
        (finding["finding"], finding["points"], finding["amount"])
        for finding in document["findings"]
    ]


def test_flow_report_without_flows_scores_85(spark, tmp_path):
    document = write_and_read_report(
        flow_report(make_snapshot(spark, tmp_path), NOW - HOUR, NOW),
        tmp_path / "report",
    )
    assert findings(document) == [
        ("no_flows", 20, None),
        ("ingestion_stale", 25, None),
        ("no_exporter", 40, None),
    ]
    assert (
        document["risk_score"],
        document["top_talkers"],
        document["summary"]["total_bytes_readable"],
    ) == (
        85,
        [],
        "0.00 B",
    )


def test_flow_report_scores_only_top_five_transfers_and_preserves_rank_order(
    spark, tmp_path
):
    uploads = [
        flow(NOW - 300 * SECOND, dst_addr=f"100.64.0.{n}", proto="UDP", bytes=n * 2**30)
        for n in range(1, 7)
    ]
    flows = [*uploads, flow(at("14:00"), dst_port=22), flow(at("14:00"), dst_port=8080)]
    snapshot = make_snapshot(
        spark, tmp_path, flows=flows, device_inventory=[device(name="laptop")]
    )
    document = write_and_read_report(
        flow_report(snapshot, NOW - HOUR, NOW, limit=7), tmp_path / "report"
    )

    assert findings(document) == [
        *(("large_outbound_transfer", 5, n * 2**30) for n in (6, 5, 4, 3, 2)),
        ("udp443_majority", 0, 21 * 2**30),
        ("nonstandard_ports", 0, 1),
        ("ssh_activity", 0, 1),
    ]
    assert document["risk_score"] == 25
    assert document["findings"][0]["message"].startswith(
        "6.00 GiB left the network from laptop"
    )
    assert [row["rank_no"] for row in document["large_outbound"]] == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert document["window"] == {
        "since": "2025-03-20T13:42:30.000000Z",
        "until": "2025-03-20T14:42:30.000000Z",
    }
    assert (
        document["parameters"]["limit"],
        document["pipeline_health"]["ingest_lag_seconds"],
    ) == (7, 300)


def test_flow_report_includes_local_time_window_and_udp_share(spark, tmp_path):
    snapshot = make_snapshot(
        spark,
        tmp_path,
        flows=[flow(at("14:40"), proto="UDP", bytes=2000), flow(at("14:40"))],
    )
    document = write_and_read_report(
        flow_report(snapshot, NOW - HOUR, NOW, zone="Asia/Kolkata"), tmp_path / "report"
    )
    expected_window = {
        "zone": "Asia/Kolkata",
        "since": "2025-03-20T19:12:30+05:30",
        "until": "2025-03-20T20:12:30+05:30",
    }
    assert document["local_window"] == expected_window
    assert document["findings"][0]["message"].startswith("67% of all bytes")


def test_archive_keeps_one_report_per_local_day_after_flows_expire(
    spark, store, tmp_path
):
    zone = "America/New_York"
    dst_day_bounds = (at("05:00", 9), at("04:00", 10))
    flows = [
        flow(dst_day_bounds[0] - SECOND),
        flow(dst_day_bounds[0], bytes=2**30),
        flow(dst_day_bounds[1] - SECOND, dst_port=22),
    ]
    snapshot = make_snapshot(
        spark, tmp_path / "landing", dst_day_bounds[1], flows=flows
    )
    import_tables(snapshot.landing, store, NOW)
    archive_daily_reports(StoreSnapshot(store, NOW), store, zone)
    expire(store.table("flows"), at("12:00", 16))
    archived = archive_daily_reports(StoreSnapshot(store, NOW), store, zone)
    assert collect_sorted_rows(
        archived.select("summary.duration_seconds", "risk_score")
    ) == [(23 * 3600, 5), (24 * 3600, 0)]
    _, (document,) = collect_sorted_rows(
        store.table("daily_reports").read(), "document"
    )
    expected = write_and_read_report(
        flow_report(snapshot, *dst_day_bounds, zone=zone), tmp_path / "report"
    )
    assert json.loads(document) == {"report_date": "2025-03-09", **expected}


def test_flow_report_rejects_start_after_end(spark, tmp_path):
    with pytest.raises(ValueError):
        flow_report(make_snapshot(spark, tmp_path), NOW, NOW - HOUR)


def test_baseline_score_is_capped_per_finding_type(spark, tmp_path):
    history = [flow(at("14:10", day)) for day in (17, 18, 19)]
    new_flows = [
        flow(dst_addr=f"100.64.1.{n}", dst_port=8000 + n % 3, bytes=10**8)
        for n in range(7)
    ]
    document = write_and_read_report(
        baseline_report(make_snapshot(spark, tmp_path, flows=history + new_flows)),
        tmp_path / "report",
    )
    assert findings(document) == [
        ("volume_vs_baseline", 20, 1),
        ("new_external_destinations", 20, 7),
        ("new_ports", 6, 3),
    ]
    assert document["risk_score"] == 46
    assert document["volume_anomalies"][0]["z_bytes"] is None
    assert document["volume_anomalies"][0]["p95_bytes_readable"] == "1000.00 B"
    assert [(row["grain"], row["row_count"]) for row in document["rollup_health"]] == [
        ("1d", 10),
        ("1h", 10),
        ("5m", 10),
    ]


def test_baseline_report_flags_immature_baselines(spark, tmp_path):
    snapshot = make_snapshot(
        spark, tmp_path, flows=[flow(at("14:10", day)) for day in (17, 18, 19)]
    )
    document = write_and_read_report(
        baseline_report(snapshot, min_buckets=4), tmp_path / "report"
    )
    assert (findings(document), document["risk_score"]) == (
        [("immature_baselines", 0, None)],
        0,
    )


def test_wallboard_shows_latest_bucket_when_pipeline_is_stalled(spark, tmp_path):
    snapshot = make_snapshot(
        spark,
        tmp_path,
        flows=[flow(NOW - 2 * DAY), flow(NOW - DAY, bytes=300, packets=600)],
    )
    status = dashboards.wallboard_dashboard(snapshot, SIX_HOURS, str(tmp_path / "out"))[
        "status"
    ]
    assert collect_sorted_rows(status) == [(at("14:40", 19), 8.0, 2.0, 1, 86550, 0)]


def test_overview_labels_top_talkers_with_owner_name(spark, tmp_path):
    snapshot = make_snapshot(
        spark,
        tmp_path,
        flows=[flow(src_addr=OUTSIDE, bytes=1536)],
        ip_ownership=[owner(as_name="ONE-AS")],
    )
    panels = dashboards.overview_dashboard(snapshot, SIX_HOURS, str(tmp_path / "out"))
    talker = collect_single_row(panels["top_talkers"])
    assert (talker["src_name"], talker["bytes_readable"]) == ("ONE-AS", "1.50 KiB")
    assert sorted(
        panel_dir.name for panel_dir in (tmp_path / "out").iterdir()
    ) == sorted(panels)


@pytest.fixture(scope="module")
def landed_and_stored(spark, tmp_path_factory):
    landing_snapshot = make_snapshot(
        spark, tmp_path_factory.mktemp("landing"), **generate_edge_case_tables()
    )
    store = Store(spark, tmp_path_factory.mktemp("store"))
    import_tables(landing_snapshot.landing, store, NOW)
    rebuild_rollups(StoreSnapshot(store, NOW), store)
    return landing_snapshot, StoreSnapshot(store, NOW)


@pytest.mark.parametrize(
    "name", ["overview", "security", "device", "health", "wallboard"]
)
def test_dashboards_match_between_store_and_landing_snapshots(
    landed_and_stored, tmp_path, name
):
    dashboard = getattr(dashboards, f"{name}_dashboard")
    extra_args = ["10.0.0.10"] if name == "device" else []
    landing_panels, store_panels = (
        dashboard(snapshot, SIX_HOURS, str(tmp_path / str(n)), *extra_args)
        for n, snapshot in enumerate(landed_and_stored)
    )
    for panel in landing_panels:
        assert_results_equal(store_panels[panel], landing_panels[panel])


def test_with_history_preserves_rollup_summary_and_recent_rows(spark, tmp_path):
    snapshot = make_snapshot(spark, tmp_path, **generate_edge_case_tables())
    recent = recent_buckets(NOW)
    prepared = snapshot.with_history(recent)
    assert_results_equal(prepared.rollup_summary(), snapshot.rollup_summary())
    for buckets in (recent, SIX_HOURS):
        assert_results_equal(
            prepared.rollup(FIVE_MINUTES, buckets),
            snapshot.rollup(FIVE_MINUTES, buckets),
        )


def test_baseline_findings_match_full_report(spark, tmp_path):
    snapshot = make_snapshot(spark, tmp_path, **generate_edge_case_tables())
    findings = baseline_findings(snapshot).collect()
    assert (
        findings
        and findings == baseline_report(snapshot).select("findings").first().findings
    )

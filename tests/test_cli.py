import json

import pytest

from netweir.cli import EXIT_NOTHING_SYNCED, main
from tests.rows import NOW, at, device, flow, write_landing_tables, lookup, payload


@pytest.fixture
def run(spark, capsys):
    def run_job(*arguments, exit_code: int = 0):
        assert (
            main([*map(str, arguments), "--as-of", NOW.isoformat()], spark) == exit_code
        )
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout else None

    return run_job


def test_ingest_report_and_export_end_to_end(run, tmp_path):
    store_args = ("--store", tmp_path / "store")
    landing = write_landing_tables(
        tmp_path / "landing",
        flows=[flow(at("12:00", 1))],
        device_inventory=[device(name="laptop")] * 2,
    )
    collector_log = tmp_path / "collector.log"
    collector_log.write_text(
        f"{payload(flow(at('14:40')))}\n{payload(flow(at('14:00')))}\nnoise\n"
    )

    assert "flows" in run("import", *store_args, "--landing", landing)["imported"]
    assert run("ingest", *store_args, "--lines", collector_log) == {
        "messages": 3,
        "stored": 2,
        "rejected": 1,
    }
    assert [
        row["row_count"]
        for row in run("refresh-rollups", *store_args, "--skip-daily")["rollups"]
    ] == [3, 3, 2, 0]
    assert run("compact", "device_inventory", *store_args)["rows"] == 1
    expiry = run("expire", *store_args)
    assert expiry["lost_rows"]["flows"]
    assert [path.rpartition("/")[2] for path in expiry["awaiting_removal"]] == [
        "received_date=2025-03-01"
    ]
    assert run("obsolete", *store_args) is None

    (talker,) = run("flow-report", *store_args, "--since", "15m")["top_talkers"]
    assert (talker["src_name"], talker["flows"]) == ("laptop", 1)
    assert run(
        "export",
        *store_args,
        "--since",
        "2025-03-20T15:00+01:00",
        "--out",
        tmp_path / "export",
    ) == {"flows": 2}
    assert run(
        "sql", "SELECT sum(flows) AS flows FROM device_rollup_1h", *store_args
    ) == [{"flows": 3}]
    assert run(
        "sql",
        "SELECT count(*) AS flows FROM flows_with_dns",
        *store_args,
        "--since",
        "15m",
    ) == [{"flows": 1}]
    assert (
        "status"
        in run("dashboard", "health", *store_args, "--out", tmp_path / "health")[
            "panels"
        ]
    )


def test_load_stream_and_query_commands(run, tmp_path):
    landing = write_landing_tables(
        tmp_path / "landing",
        flows=[flow(at("12:00"))],
        dns_events=[lookup(at("11:59"), "a.example")],
    )
    path_args = ("--store", tmp_path / "store", "--landing", landing)
    for _ in range(2):
        assert run("load-dns", *path_args, "--load-id", "noon") == {"stored_events": 1}
    run("stream", "outages", *path_args)
    assert run(
        "sql", "SELECT silent_seconds FROM exporter_silences", *path_args[:2]
    ) == [{"silent_seconds": 9750}]
    assert (
        run("query", "traffic_by_domain", "--landing", landing)[0]["domain"]
        == "a.example"
    )


@pytest.mark.parametrize(
    "stream, table",
    [
        ("rollups", "conversation_5m"),
        ("inventory", "current_devices"),
        ("dns-labels", "labelled_flows"),
        ("new-destinations", "destination_alerts"),
    ],
)
def test_stream_writes_to_target_table(run, store, tmp_path, stream, table):
    landing = write_landing_tables(
        tmp_path / "landing", flows=[flow()], device_inventory=[device()]
    )
    run("stream", stream, "--store", store.path, "--landing", landing)
    assert store.table(table).read().count() == 1


def test_stream_ingest_ownership_sync_and_volume_alerts_end_to_end(
    run, store, tmp_path
):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/collector.log").write_text(
        "\n".join(payload(flow(at("09:00", day))) for day in (17, 18, 19))
    )
    path_args = (
        "--store",
        store.path,
        "--landing",
        write_landing_tables(
            tmp_path / "landing", flows=[flow(at("09:30"), bytes=10**9)]
        ),
    )

    run("stream-ingest", "--store", store.path, "--lines", tmp_path / "lines")
    assert run("compact", "flows", "--store", store.path)["rows"] == 3
    assert run("sync-ownership", *path_args, "--hours", "48")["rows_inserted"] == 1
    run("refresh-rollups", "--store", store.path, "--rebuild")
    run("stream", "volume-alerts", *path_args)
    assert store.table("volume_alerts").read().count() == 1


def test_deduplicate_refresh_with_expiry_and_archive(run, tmp_path):
    store_args = ("--store", tmp_path / "store")
    flows = [flow(at("12:00", 1)), flow(at("14:40")), flow(at("14:40"))]
    run(
        "import",
        *store_args,
        "--landing",
        write_landing_tables(tmp_path / "landing", flows=flows),
    )
    assert run("count-once", *store_args) == {
        "records": 2,
        "repeated_rows": 1,
        "repeated_bytes": 1000,
    }
    assert [
        row["bytes"]
        for row in run("refresh-rollups", *store_args, "--expire-flows", "7")["rollups"]
    ] == [2000] * 4
    assert run("archive-reports", *store_args, "--zone", "Asia/Tokyo") == [
        {"report_date": "2025-03-20", "risk_score": 0}
    ]


def test_warns_when_result_is_truncated(spark, capsys, tmp_path):
    landing = str(
        write_landing_tables(tmp_path, flows=[flow(dst_port=1), flow(dst_port=2)])
    )
    for row_limit in (1, 2):
        main(
            ["query", "top_ports", "--landing", landing, "--rows", str(row_limit)],
            spark,
        )
        captured = capsys.readouterr()
        assert (len(json.loads(captured.out)), "Only the first" in captured.err) == (
            row_limit,
            row_limit == 1,
        )


def test_flow_report_prints_text_summary(spark, capsys, tmp_path):
    landing = write_landing_tables(
        tmp_path,
        flows=[flow(at("14:40"), dst_port=22, bytes=1536)],
        device_inventory=[device(name="laptop")],
    )
    main(
        [
            "flow-report",
            "--landing",
            str(landing),
            "--as-of",
            NOW.isoformat(),
            "--text",
        ],
        spark,
    )
    lines = capsys.readouterr().out.splitlines()
    assert lines[:3] == [
        "Risk 0 of 100",
        "1 flows, 1.50 KiB, 13.65 bps on average",
        "note: SSH connections listed: 1.",
    ]
    assert lines[-1] == "  1.    1.50 KiB  laptop [10.0.0.1] > 100.64.0.1  TCP/22"


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    descriptions = json.loads(capsys.readouterr().out)
    assert "top_talkers" in descriptions and all(descriptions.values())


def test_empty_sync_returns_failure_exit_code(run, tmp_path):
    arguments = (
        "sync-inventory",
        "--store",
        tmp_path / "store",
        "--landing",
        write_landing_tables(tmp_path / "landing"),
    )
    assert run(*arguments, exit_code=EXIT_NOTHING_SYNCED)["status"] == "empty"


@pytest.mark.parametrize(
    "arguments",
    [
        "flow-report --store s --since 1h --until 2h",
        "flow-report --store s --since yesterday",
        "flow-report --store s --landing l",
        "dashboard device --store s --out o",
    ],
)
def test_rejects_invalid_arguments_before_running(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())

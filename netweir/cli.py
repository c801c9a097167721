"""Command-line interface with one subcommand per job. Results are printed as JSON."""

import argparse
import json
import logging
import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timedelta
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from netweir.plans import dashboards, ingest, maintenance, refresh, reports, sync
from netweir.plans.catalog import deployment_checks, register_views
from netweir.plans.cycle import CycleFailed, run_cycle
from netweir.plans.digest import format_digest
from netweir.plans.snapshot import LandingSnapshot, Snapshot, StoreSnapshot
from netweir.queries.index import all_queries
from netweir.session import build_session
from netweir.sources.exports import to_json_lines, result_export
from netweir.sources.landing import LandingZone
from netweir.sources.messages import read_kafka_messages, read_text_messages
from netweir.sources.store import TABLES, VERSIONED_TABLES, Store
from netweir.streaming import destinations, dns, inventory, outages, rollups, volume
from netweir.streaming.ingest import stream_ingest
from netweir.timerange import DAY, HOUR, MINUTE, SECOND, TimeRange, now, to_utc

EXIT_FAILURE = 1
EXIT_NOTHING_SYNCED = 3

_TIME_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}
_DASHBOARDS = {
    "overview": dashboards.overview_dashboard,
    "security": dashboards.security_dashboard,
    "device": dashboards.device_dashboard,
    "health": dashboards.health_dashboard,
    "wallboard": dashboards.wallboard_dashboard,
}
_STREAMS = (
    "rollups",
    "inventory",
    "dns-labels",
    "outages",
    "new-destinations",
    "volume-alerts",
)

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.job is _list_queries:
        return _list_queries()
    _resolve_times(options)
    if "until" in options and options.since >= options.until:
        parser.error("--since must be before --until")
    if getattr(options, "dashboard", None) == "device" and not options.device:
        parser.error("the device dashboard needs --device")

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("netweir").setLevel(logging.INFO)
    options.spark = spark or build_session(options.master)
    if getattr(options, "store", None):
        options.store = Store(options.spark, options.store)
    if getattr(options, "landing", None):
        options.landing = LandingZone(options.spark, options.landing)
    return options.job(options) or 0


def _import_tables(options: Options) -> None:
    """Copy existing flows, inventory, ownership and DNS tables into a store."""
    _print_json(
        {
            "imported": ingest.import_tables(
                options.landing, options.store, options.as_of
            )
        }
    )


def _ingest(options: Options) -> None:
    """Load one batch of collector messages into the flow table."""
    if options.lines:
        messages = read_text_messages(options.spark.read, options.lines)
    else:
        messages = options.landing.read("flow_messages")
    _print_json(
        asdict(
            ingest.ingest_messages(messages, options.store, _get_load_markers(options))
        )
    )


def _stream_ingest(options: Options) -> None:
    """Ingest a stream of collector messages, resuming from the checkpoint."""
    if options.kafka:
        messages = read_kafka_messages(options.spark, *options.kafka)
    elif options.lines:
        messages = read_text_messages(options.spark.readStream, options.lines)
    else:
        messages = options.landing.stream("flow_messages")
    stream_ingest(
        messages, options.store, options.every, options.name
    ).awaitTermination()


def _load_dns(options: Options) -> None:
    """Normalize the DNS log from the landing zone and append it to the DNS table."""
    ingest.load_dns_log(
        options.landing.read("dns_events"),
        options.store,
        options.as_of,
        _get_load_markers(options),
    )
    _print_json({"stored_events": options.store.table("dns_events").read().count()})


def _sync_inventory(options: Options) -> int:
    """Upsert the polled controller pages into the inventory. Exit with code 3 if no rows are inserted."""
    report = sync.sync_inventory(options.landing.read("inventory_pages"), options.store)
    _print_json(asdict(report))
    return 0 if report.rows_inserted else EXIT_NOTHING_SYNCED


def _sync_ownership(options: Options) -> None:
    """Upsert ownership lookup results from the landing zone for the top public addresses by traffic."""
    _print_json(
        asdict(
            sync.sync_ownership(
                options.landing,
                options.store,
                options.as_of,
                options.hours,
                options.limit,
            )
        )
    )


def _refresh_rollups(options: Options) -> None:
    """Recompute the recent buckets of the four rollups."""
    store = options.store
    lookbacks = {
        name: getattr(options, name)
        for name in ("hours", "hourly_days", "daily_days", "skip_daily")
    }
    if options.rebuild:
        refresh.rebuild_rollups(StoreSnapshot(store, options.as_of), store)
    elif options.expire_flows is not None:
        refresh.refresh_after_expiry(
            store, options.as_of, options.expire_flows, **lookbacks
        )
    else:
        refresh.refresh_rollups(StoreSnapshot(store, options.as_of), store, **lookbacks)
    _print_json(
        {
            "refreshed_at": options.as_of,
            "rollups": _collect_records(refresh.stored_rollup_summary(store)),
        }
    )


def _deduplicate_flows(options: Options) -> None:
    """Deduplicate stored flows across redeliveries and exporters, and write the result to the store."""
    _print_json(
        ingest.deduplicate_stored_flows(
            options.store.table("flows").read(), options.store
        )
    )


def _flow_report(options: Options) -> None:
    """Summarize the traffic in a time window and compute a risk score."""
    report = reports.flow_report(
        _get_snapshot(options),
        options.since,
        options.until,
        options.limit,
        options.zone,
    )
    _print_report(report, options)


def _archive_reports(options: Options) -> None:
    """Archive one flow report per calendar day in the given time zone to the daily_reports table."""
    archived_df = reports.archive_daily_reports(
        _get_snapshot(options), options.store, options.zone, options.since
    )
    reports_df = result_export(archived_df, options.out) if options.out else archived_df
    _print_json(
        _collect_records(
            reports_df.select("report_date", "risk_score").orderBy("report_date")
        )
    )


def _baseline_report(options: Options) -> None:
    """Report activity that is new or far above the baseline, and compute a risk score."""
    _print_report(
        reports.baseline_report(
            _get_snapshot(options), options.limit, options.min_buckets
        ),
        options,
    )


def _dashboard(options: Options) -> None:
    """Write every panel of a dashboard."""
    device_args = [options.device] if options.dashboard == "device" else []
    window = TimeRange.closed(options.since, options.until)
    panels = _DASHBOARDS[options.dashboard](
        _get_snapshot(options), window, options.out, *device_args
    )
    _print_json({"folder": options.out, "panels": list(panels)})


def _export(options: Options) -> None:
    """Export the stored flows in a time range as JSON Lines."""
    _print_json(
        {
            "flows": ingest.export_flows(
                options.store, options.since, options.until, options.out
            ).count()
        }
    )


def _expire(options: Options) -> None:
    """Apply the retention policy to every table and list the directories that are no longer referenced."""
    paths_before = maintenance.stored_paths(options.store)
    retention_result = maintenance.apply_retention(options.store, options.as_of)
    _print_json(
        {
            "lost_rows": retention_result,
            "awaiting_removal": sorted(
                paths_before - maintenance.stored_paths(options.store)
            ),
        }
    )


def _compact(options: Options) -> None:
    """Compact a table by merging streaming increments, keeping the latest row per key, or merging small files."""
    table = options.store.table(options.table)
    key_columns = options.key or VERSIONED_TABLES.get(options.table)
    if table.current().unmerged_dates and not options.key:
        maintenance.compact_increments(table)
    elif key_columns:
        maintenance.compact(table, key_columns, options.version)
    else:
        maintenance.compact_small_writes(table)
    _print_json({"table": options.table, "rows": table.read().count()})


def _list_obsolete_paths(options: Options) -> None:
    """Print the obsolete paths in a store, one per line."""
    for name in TABLES:
        for path in options.store.table(name).obsolete(options.unused_since):
            print(path)


def _sql(options: Options) -> None:
    """Run SQL on the store's tables and views; without a statement, run the deployment checks."""
    register_views(
        options.store, options.as_of, TimeRange(start=options.since), options.source
    )
    _output_rows(
        (
            options.spark.sql(options.statement)
            if options.statement
            else deployment_checks(options.spark)
        ),
        options,
    )


def _cycle(options: Options) -> int:
    """Run ingest, both syncs, the rollup refresh and both reports."""
    try:
        _print_json(
            [
                asdict(report)
                for report in run_cycle(options.landing, options.store, options.as_of)
            ]
        )
    except CycleFailed as exc:
        _print_json([asdict(report) for report in exc.reports])
        return EXIT_FAILURE
    return 0


def _stream(options: Options) -> None:
    """Run a streaming query that updates rollups, labels or alerts as files arrive in the landing zone."""
    landing = options.landing
    store = options.store
    trigger_interval = options.every
    clock = now if options.live else lambda: options.as_of
    match options.stream:
        case "rollups":
            query = rollups.stream_rollups(
                landing.stream("flows"), store, trigger_interval, clock
            )
        case "inventory":
            query = inventory.stream_inventory_upsert(
                landing.stream("device_inventory"), store, trigger_interval
            )
        case "dns-labels":
            query = dns.stream_dns_labels(
                landing.stream("flows"),
                landing.stream("dns_events"),
                store,
                trigger_interval,
            )
        case "outages":
            query = outages.stream_exporter_outages(
                landing.stream("flows"), store, trigger_interval, clock
            )
        case "new-destinations":
            query = destinations.stream_new_destinations(
                landing.stream("flows"), store, trigger_interval
            )
        case _:
            query = volume.stream_volume_alerts(
                landing.stream("flows"), store, trigger_interval, clock
            )
    query.awaitTermination()


def _query(options: Options) -> None:
    """Run a built-in query on the tables in a landing zone."""
    query = all_queries()[options.query]
    query_kwargs = (
        {"as_of": options.as_of} if "as_of" in signature(query).parameters else {}
    )
    _output_rows(query(options.spark, options.landing.path, **query_kwargs), options)


def _list_queries() -> int:
    """List the built-in queries."""
    _print_json({name: query.__doc__ for name, query in all_queries().items()})
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="netweir",
        description="Network-flow analytics on Apache Spark.",
        epilog="A TIME is ISO text, UTC unless it has an offset, or a span before --as-of such as 90s, 15m, 6h or 7d.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    store = ["--store"], {
        "metavar": "PATH",
        "help": "the root folder of the stored tables",
    }
    landing = ["--landing"], {
        "metavar": "PATH",
        "help": "the folder of landed Parquet inputs",
    }
    lines = ["--lines"], {
        "metavar": "PATH",
        "help": "text files with one JSON message per line",
    }
    kafka = ["--kafka"], {"nargs": 2, "metavar": ("SERVERS", "TOPIC")}
    out = ["--out"], {
        "metavar": "PATH",
        "help": "a new folder for the result, as JSON lines",
    }
    every = ["--every"], {
        "metavar": "INTERVAL",
        "help": "such as '30 seconds'; by default, stop when caught up",
    }
    load_id = ["--load-id"], {
        "help": "a name for this load; repeating a named load stores nothing twice"
    }
    text = ["--text"], {
        "action": "store_true",
        "help": "print a short digest instead of the JSON document",
    }
    zone = ["--zone"], {
        "default": "UTC",
        "help": "the operator's time zone, such as America/New_York",
    }
    rows = ["--rows"], {
        "type": int,
        "default": 50,
        "help": "how many rows to print if there is no --out",
    }

    def add_command(
        name: str,
        handler: Callable,
        required=(),
        one_of=(),
        optional=(),
        since: str | None = None,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=parser.epilog,
        )
        command.set_defaults(job=handler)
        for flags, kwargs in required:
            command.add_argument(*flags, required=True, **kwargs)
        exclusive_group = (
            command.add_mutually_exclusive_group(required=True) if one_of else None
        )
        for flags, kwargs in one_of:
            exclusive_group.add_argument(*flags, **kwargs)
        for flags, kwargs in optional:
            command.add_argument(*flags, **kwargs)
        if since:
            command.add_argument(
                "--since",
                type=_parse_time,
                default=since,
                metavar="TIME",
                help=f"default: {since}",
            )
            command.add_argument(
                "--until",
                type=_parse_time,
                default="0s",
                metavar="TIME",
                help="default: --as-of",
            )
        command.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            metavar="ISO",
            help="the time to take for now",
        )
        command.add_argument(
            "--master",
            help="a Spark master such as local[8]; leave out under spark-submit",
        )
        return command

    add_command("import", _import_tables, [store, landing])
    add_command("ingest", _ingest, [store], one_of=[landing, lines], optional=[load_id])
    add_command("load-dns", _load_dns, [store, landing], optional=[load_id])
    add_command("sync-inventory", _sync_inventory, [store, landing])

    command = add_command("sync-ownership", _sync_ownership, [store, landing])
    command.add_argument(
        "--hours", type=int, default=24, help="how far back to look for busy addresses"
    )
    command.add_argument(
        "--limit", type=int, default=500, help="how many addresses to refresh"
    )

    command = add_command("refresh-rollups", _refresh_rollups, [store])
    command.add_argument(
        "--hours", type=int, default=36, help="look-back of the two five-minute rollups"
    )
    command.add_argument(
        "--hourly-days", type=int, default=14, help="look-back of the hourly rollup"
    )
    command.add_argument(
        "--daily-days", type=int, default=60, help="look-back of the daily rollup"
    )
    command.add_argument("--skip-daily", action="store_true")
    mode_group = command.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--rebuild", action="store_true", help="recompute from all flows on hand"
    )
    mode_group.add_argument(
        "--expire-flows",
        type=int,
        metavar="DAYS",
        help="first expire the flows older than this",
    )

    command = add_command(
        "flow-report",
        _flow_report,
        one_of=[store, landing],
        optional=[out, text, zone],
        since="15m",
    )
    command.add_argument(
        "--limit", type=int, default=10, help="the length of each list"
    )

    command = add_command(
        "archive-reports", _archive_reports, [store], optional=[out, zone]
    )
    command.add_argument(
        "--since",
        type=_parse_time,
        metavar="TIME",
        help="redo only the days that began from then on",
    )

    command = add_command(
        "baseline-report",
        _baseline_report,
        one_of=[store, landing],
        optional=[out, text],
    )
    command.add_argument(
        "--limit", type=int, default=10, help="the length of each list"
    )
    command.add_argument(
        "--min-buckets",
        type=int,
        default=3,
        help="days of history that make a baseline mature",
    )

    command = add_command(
        "dashboard", _dashboard, [out], one_of=[store, landing], since="6h"
    )
    command.add_argument("dashboard", choices=_DASHBOARDS)
    command.add_argument(
        "--device", help="the address that the device dashboard is about"
    )

    add_command("export", _export, [store, out], since="1d")
    add_command("count-once", _deduplicate_flows, [store])
    add_command("expire", _expire, [store])

    command = add_command("compact", _compact, [store])
    command.add_argument("table", choices=TABLES)
    command.add_argument(
        "--key", nargs="+", help="default: the table's own key, if it has one"
    )
    command.add_argument("--version", nargs="+", default=["updated_at"])

    command = add_command("obsolete", _list_obsolete_paths, [store])
    command.add_argument(
        "--unused-since",
        type=_parse_time,
        default="1d",
        metavar="TIME",
        help="default: 1d",
    )

    command = add_command("sql", _sql, [store], optional=[out, rows])
    command.add_argument("statement", nargs="?")
    command.add_argument(
        "--since",
        type=_parse_time,
        metavar="TIME",
        help="show only the flows received from then on",
    )
    command.add_argument(
        "--source", metavar="ADDRESS", help="show only the flows that this address sent"
    )

    add_command("cycle", _cycle, [store, landing])

    command = add_command(
        "stream-ingest",
        _stream_ingest,
        [store],
        one_of=[landing, lines, kafka],
        optional=[every],
    )
    command.add_argument(
        "--name",
        default="ingest",
        help="the name under which this source's position is saved",
    )

    add_command("stream", _stream, [store, landing], optional=[every]).add_argument(
        "stream", choices=_STREAMS
    )
    add_command("query", _query, [landing], optional=[out, rows]).add_argument(
        "query", choices=all_queries(), metavar="NAME"
    )
    subparsers.add_parser("queries", help=_list_queries.__doc__).set_defaults(
        job=_list_queries
    )
    return parser


def _parse_time(text: str) -> datetime | timedelta:
    duration_match = re.fullmatch(r"(\d+)([smhd])", text)
    return (
        int(duration_match[1]) * _TIME_UNITS[duration_match[2]]
        if duration_match
        else to_utc(datetime.fromisoformat(text))
    )


def _resolve_times(options: Options) -> None:
    """Set the job's `as_of` time and resolve relative time arguments against it."""
    options.live = options.as_of is None
    options.as_of = now() if options.live else to_utc(options.as_of)
    for name, value in vars(options).items():
        if isinstance(value, timedelta):
            setattr(options, name, options.as_of - value)


def _get_snapshot(options: Options) -> Snapshot:
    if options.store:
        return StoreSnapshot(options.store, options.as_of)
    return LandingSnapshot(options.landing, options.as_of)


def _get_load_markers(options: Options) -> dict[str, int] | None:
    return {f"load:{options.load_id}": 1} if options.load_id else None


def _collect_records(small_df: DataFrame) -> list[dict]:
    return [json.loads(line) for (line,) in to_json_lines(small_df).collect()]


def _print_json(payload: dict | list) -> None:
    print(json.dumps(payload, indent=2, ensure_ascii=False, default=datetime.isoformat))


def _print_report(report: DataFrame, options: Options) -> None:
    (record,) = _collect_records(
        result_export(report, options.out) if options.out else report
    )
    if options.text:
        print(format_digest(record))
    else:
        _print_json(record)


def _output_rows(df: DataFrame, options: Options) -> None:
    if options.out:
        _print_json(
            {"folder": options.out, "rows": result_export(df, options.out).count()}
        )
    else:
        records = _collect_records(df.limit(options.rows + 1))
        _print_json(records[: options.rows])
        if len(records) > options.rows:
            print(
                f"Only the first {options.rows} rows are shown; --out writes all of them.",
                file=sys.stderr,
            )

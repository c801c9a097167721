"""Flow and baseline reports. Each is a single-row nested DataFrame that `result_export` writes as one JSON document.

Each section is a scalar subquery, so Spark computes the sections in parallel and scores them in a single query plan.
Sections read shared, precomputed aggregates instead of the raw flows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.functions.times import (
    timestamp_lit,
    local_date,
    local_midnight,
    format_local_timestamp,
    null_to_epoch,
)
from netweir.functions.traffic import is_ssh
from netweir.operators import scoring, toplists
from netweir.operators.baselines import (
    MIN_BASELINE_BUCKETS,
    rank_devices_against_baseline,
    volume_anomalies,
)
from netweir.operators.frames import CONVERSATION_KEY, with_readable_sizes
from netweir.operators.health import HEALTH_WINDOW, flow_overview_from_aggregates
from netweir.operators.labels import Directory
from netweir.operators.novelty import recent_buckets, top_novelties
from netweir.operators.rollups import FIVE_MINUTES, HOURLY
from netweir.plans import watch
from netweir.plans.snapshot import Snapshot
from netweir.sources.exports import row_to_json
from netweir.sources.scratch import materialize
from netweir.sources.store import Store
from netweir.timerange import ALL_TIME, SECOND, MICROSECOND, TimeRange

BASELINE_LISTS = (
    "current_vs_baseline",
    "volume_anomalies",
    "new_ports",
    "new_external_destinations",
    "recent_top_devices",
)


def flow_report(
    snapshot: Snapshot,
    since: datetime,
    until: datetime,
    limit: int = 10,
    zone: str = "UTC",
) -> DataFrame:
    """Build a report of the traffic received in `[since, until)`, with ingest health and a risk score.

    Ingest health is evaluated at `snapshot.as_of`, regardless of the window. The window is also formatted in `zone`.
    """
    window = TimeRange.between(since, until)
    agg_df = _preaggregate_flows(snapshot.flows(window))
    sections = {
        **_window_sections(
            timestamp_lit(since),
            timestamp_lit(until),
            timestamp_lit(snapshot.as_of),
            limit,
            zone,
        ),
        "summary": _to_scalar_struct(
            flow_overview_from_aggregates(
                agg_df, F.lit((window.end - window.start) // SECOND)
            )
        ),
        "pipeline_health": _to_scalar_struct(watch.pipeline_health(snapshot)),
        **{
            name: _to_sorted_array(df)
            for name, df in _flow_lists(agg_df, snapshot.directory, limit).items()
        },
    }
    return _build_document(snapshot, sections, _flow_findings())


def daily_reports(
    snapshot: Snapshot, zone: str, limit: int = 10, received: TimeRange = ALL_TIME
) -> DataFrame:
    """Build a `flow_report` for each `report_date` in `zone` that has flows, as of the end of that day.

    The last day is cut off at `snapshot.as_of`. All days are computed together from a single aggregation of the flows.
    """
    day = F.col("report_date")
    as_of = timestamp_lit(snapshot.as_of)
    since = local_midnight(day, zone)
    until = F.least(local_midnight(day + 1, zone), as_of)
    flows = snapshot.flows(received & TimeRange(end=snapshot.as_of))
    flows = flows.withColumn("report_date", local_date("received_at", zone))
    agg_df = _preaggregate_flows(flows, "report_date")

    overviews = flow_overview_from_aggregates(
        agg_df, F.unix_seconds(until) - F.unix_seconds(since), "report_date"
    )
    daily_df = overviews.select(day, F.struct(*overviews.columns[1:]).alias("summary"))
    # Just after midnight, the current day's health window still includes the last minutes of the previous day.
    candidates = flows.withColumn(
        "report_date",
        F.explode(F.array_distinct(F.array(day, local_date(as_of, zone)))),
    )
    age_micros = F.unix_micros(until) - F.unix_micros("received_at")
    recent = candidates.filter(age_micros < HEALTH_WINDOW // MICROSECOND).groupBy(day)
    counts = {
        "recent_rows": F.count("*"),
        "exporter_count": F.count_distinct("sampler_address"),
    }
    daily_df = daily_df.join(
        recent.agg(*(count.alias(name) for name, count in counts.items())),
        "report_date",
        "left",
    )
    rankings = _flow_lists(agg_df, snapshot.directory, limit, per="report_date")
    for name, df in rankings.items():
        daily_df = daily_df.join(
            _collect_sorted(df, "rank_no", "report_date").toDF("report_date", name),
            "report_date",
            "left",
        )

    last_seen = F.col("summary.last_seen")
    health = _named_struct(
        checked_at=until,
        **{name: F.coalesce(name, F.lit(0)) for name in counts},
        latest_flow_received_at=null_to_epoch(
            F.when(F.col("recent_rows") > 0, last_seen)
        ),
        ingest_lag_seconds=F.unix_seconds(until) - F.unix_seconds(last_seen),
    )
    sections = {
        **_window_sections(since, until, until, limit, zone),
        "summary": F.col("summary"),
        "pipeline_health": health,
        **{name: F.coalesce(name, F.array()) for name in rankings},
    }
    return _add_findings_and_score(
        daily_df.select(day, *(value.alias(name) for name, value in sections.items())),
        _flow_findings(),
    )


def archive_daily_reports(
    snapshot: Snapshot, store: Store, zone: str, since: datetime | None = None
) -> DataFrame:
    """Upsert `daily_reports` as JSON documents keyed by time zone and date, and return all stored reports for `zone`.

    Days that start before `since`, or whose flows have partially expired, keep their existing documents.
    """
    received = TimeRange(start=since) & TimeRange(start=snapshot.complete_from)
    reports = daily_reports(snapshot, zone, received=received).filter(
        received.holds(F.col("window.since"))
    )
    updates_df = materialize(
        reports.select(
            F.lit(zone).alias("zone"), "report_date", row_to_json().alias("document")
        )
    )
    table = store.table("daily_reports")
    current = table.current()
    table.replace(
        current,
        current.read()
        .join(updates_df, ["zone", "report_date"], "left_anti")
        .unionByName(updates_df),
    )
    archived_df = table.read().filter(F.col("zone") == zone)
    return archived_df.select(
        F.inline(F.array(F.from_json("document", reports.schema)))
    )


def baseline_report(
    snapshot: Snapshot, limit: int = 10, min_buckets: int = MIN_BASELINE_BUCKETS
) -> DataFrame:
    """Build an anomaly report at `snapshot.as_of`, with a risk score. Reads only the 5m, hourly and daily rollups."""
    recent_range = recent_buckets(snapshot.as_of)
    snapshot = snapshot.with_history(recent_range)
    comparison_df = watch.current_vs_baseline(snapshot)
    last_hour = snapshot.traffic(FIVE_MINUTES, recent_range)
    sections = {
        "checked_at": timestamp_lit(snapshot.as_of),
        "parameters": _named_struct(limit=F.lit(limit), min_buckets=F.lit(min_buckets)),
        "rollup_health": _to_sorted_array(snapshot.rollup_summary(), order="grain"),
        "current_vs_baseline": _to_sorted_array(
            rank_devices_against_baseline(comparison_df, limit)
        ),
        **_build_scored_sections(snapshot, comparison_df, limit, min_buckets),
        "recent_top_devices": _to_sorted_array(
            toplists.recent_top_devices(last_hour, snapshot.devices, limit)
        ),
    }
    return _build_document(snapshot, sections, _baseline_findings())


def baseline_findings(
    snapshot: Snapshot, limit: int = 10, min_buckets: int = MIN_BASELINE_BUCKETS
) -> DataFrame:
    """Return the `baseline_report` findings, one per row. Five-minute buckets are needed only for the last hour."""
    snapshot = snapshot.with_rollups(
        {FIVE_MINUTES: recent_buckets(snapshot.as_of), HOURLY: ALL_TIME}
    )
    sections = _build_scored_sections(
        snapshot, watch.current_vs_baseline(snapshot), limit, min_buckets
    )
    return _build_document(snapshot, sections, _baseline_findings()).select(
        F.inline("findings")
    )


def _build_scored_sections(
    snapshot: Snapshot, comparison_df: DataFrame, limit: int, min_buckets: int
) -> dict[str, Column]:
    return {
        "baseline_coverage": _to_scalar_struct(
            watch.baseline_coverage(snapshot, min_buckets)
        ),
        "volume_anomalies": _to_sorted_array(
            volume_anomalies(comparison_df, limit, min_buckets)
        ),
        "new_ports": _to_sorted_array(
            top_novelties(watch.new_ports(snapshot), limit, significant_only=True)
        ),
        "new_external_destinations": _to_sorted_array(
            top_novelties(
                watch.new_external_destinations(snapshot), limit, significant_only=True
            )
        ),
    }


def _baseline_findings() -> Column:
    scored_sections = (
        "baseline_coverage",
        "volume_anomalies",
        "new_external_destinations",
        "new_ports",
    )
    return scoring.baseline_signals(*map(F.col, scored_sections))


def _preaggregate_flows(flows: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate flows by every dimension the flow report sections use, and materialize the result for reuse."""
    ssh_port = F.when(is_ssh(), F.col("src_port")).otherwise(0).alias("src_port")
    totals = (
        F.sum("bytes").alias("bytes"),
        F.sum("packets").alias("packets"),
        F.count("*").alias("flows"),
    )
    time_bounds = F.min("received_at").alias("first_seen"), F.max("received_at").alias(
        "last_seen"
    )
    return materialize(
        flows.groupBy(*group_by, *CONVERSATION_KEY, ssh_port, "sampler_address").agg(
            *totals, *time_bounds
        )
    )


def _window_sections(
    since: Column, until: Column, as_of: Column, limit: int, zone: str
) -> dict[str, Column]:
    return {
        "window": _named_struct(since=since, until=until),
        "local_window": _named_struct(
            zone=F.lit(zone),
            since=format_local_timestamp(since, zone),
            until=format_local_timestamp(until, zone),
        ),
        "parameters": _named_struct(as_of=as_of, limit=F.lit(limit)),
    }


def _flow_lists(
    agg_df: DataFrame, directory: Directory, limit: int, per: str | None = None
) -> dict[str, DataFrame]:
    return {
        "top_talkers": toplists.top_talkers(agg_df, directory, limit, per=per),
        "top_destinations": toplists.top_destinations(agg_df, directory, limit, per),
        "top_conversations": toplists.top_conversations(agg_df, directory, limit, per),
        "top_ports": toplists.top_ports(agg_df, limit, per),
        "large_outbound": toplists.large_outbound(agg_df, directory, limit, per),
        "nonstandard_ports": toplists.nonstandard_ports(agg_df, directory, limit, per),
        "ssh_activity": toplists.ssh_activity(agg_df, directory, limit, per=per),
    }


def _flow_findings() -> Column:
    signals = scoring.flow_signals(
        *map(F.col, ("summary", "pipeline_health", "large_outbound"))
    )
    observations = scoring.flow_observations(
        *map(F.col, ("summary", "nonstandard_ports", "ssh_activity"))
    )
    return F.concat(signals, observations)


def _build_document(
    snapshot: Snapshot, sections: dict[str, Column], findings: Column
) -> DataFrame:
    df = snapshot.spark.range(1, numPartitions=1).select(
        *(value.alias(name) for name, value in sections.items())
    )
    return _add_findings_and_score(df, findings)


def _add_findings_and_score(documents: DataFrame, findings: Column) -> DataFrame:
    return documents.withColumn("findings", findings).withColumn(
        "risk_score", scoring.risk_score(F.col("findings"))
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _to_scalar_struct(single_row_df: DataFrame) -> Column:
    return single_row_df.select(F.struct("*")).scalar()


def _to_sorted_array(df: DataFrame, order: str = "rank_no") -> Column:
    """Convert a small DataFrame to an array column sorted by `order`, with human-readable sizes."""
    return _collect_sorted(df, order).scalar()


def _collect_sorted(df: DataFrame, order: str, *group_by: str) -> DataFrame:
    formatted_df = with_readable_sizes(df)
    entry = F.struct(
        order,
        *(name for name in formatted_df.columns if name not in (order, *group_by)),
    )
    return formatted_df.groupBy(*group_by).agg(F.sort_array(F.collect_list(entry)))

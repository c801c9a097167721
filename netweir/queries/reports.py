"""Report and dashboard queries. Each writes its full output, then reads it back and returns a flat table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netweir.operators.frames import CONVERSATION_KEY, union_with_label
from netweir.operators.scoring import udp443_percent
from netweir.plans import dashboards, reports
from netweir.queries.inputs import (
    AS_OF,
    scratch_output_path,
    create_scratch_store,
    create_landing_snapshot,
)
from netweir.sources.exports import result_export
from netweir.timerange import DAY, HOUR, MINUTE, TimeRange

_RECENT_COLUMN_RENAMES = {"recent_bytes": "bytes", "recent_flows": "flows"}


def flow_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the flow report for the last seven days and return its findings and risk score."""
    report = reports.flow_report(
        create_landing_snapshot(spark, data_dir, as_of), as_of - 7 * DAY, as_of
    )
    exported_report = result_export(report, scratch_output_path(spark, "flow_report"))
    score = exported_report.select(
        F.lit("risk_score").alias("finding"),
        F.lit(1).alias("rank_no"),
        F.lit("total").alias("severity"),
        F.col("risk_score").alias("points"),
        F.format_string("The risk score is %d of 100.", "risk_score").alias("message"),
    )
    return exported_report.select(F.inline("findings")).unionByName(
        score, allowMissingColumns=True
    )


def daily_report_archive(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    time_zone: str = "America/New_York",
) -> DataFrame:
    """Archive a flow report per calendar day in `time_zone` and return its window, summary metrics and risk score."""
    return reports.archive_daily_reports(
        create_landing_snapshot(spark, data_dir, as_of),
        create_scratch_store(spark),
        time_zone,
    ).select(
        "report_date",
        *(
            F.col(f"window.{bound}").alias(f"{bound}_utc")
            for bound in ("since", "until")
        ),
        *(
            F.col(f"local_window.{bound}").alias(f"{bound}_local")
            for bound in ("since", "until")
        ),
        *(f"summary.{name}" for name in ("duration_seconds", "flows", "total_bytes")),
        udp443_percent(F.col("summary")).alias("udp443_percent"),
        F.get("top_talkers", 0)["src_addr"].alias("top_talker"),
        "risk_score",
    )


def baseline_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the baseline report and return its five rankings and risk score."""
    report = reports.baseline_report(create_landing_snapshot(spark, data_dir, as_of))
    exported_report = result_export(
        report, scratch_output_path(spark, "baseline_report")
    )
    rankings = {
        name: exported_report.select(F.inline(name)).withColumnsRenamed(
            _RECENT_COLUMN_RENAMES
        )
        for name in reports.BASELINE_LISTS
    }
    score = exported_report.select(
        F.lit(1).alias("rank_no"), F.col("risk_score").alias("points")
    )
    sections = union_with_label("section", {**rankings, "risk_score": score})
    return sections.select(
        "section",
        "rank_no",
        "src_addr",
        "src_name",
        *CONVERSATION_KEY[1:],
        "bytes",
        "flows",
        "points",
    )


def baseline_signals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the baseline report's warnings and notes, with their risk points."""
    return reports.baseline_findings(create_landing_snapshot(spark, data_dir, as_of))


def overview_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the row count and total bytes of each overview panel for the last 15 minutes."""
    window = TimeRange.closed(as_of - 15 * MINUTE, as_of)
    path = scratch_output_path(spark, "overview")
    return _panel_sizes(
        dashboards.overview_dashboard(
            create_landing_snapshot(spark, data_dir, as_of), window, path
        )
    )


def device_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    device: str = "10.0.0.10",
) -> DataFrame:
    """Return the row count and total bytes of each panel for one device over the last six hours."""
    snapshot = create_landing_snapshot(spark, data_dir, as_of)
    path = scratch_output_path(spark, "device")
    return _panel_sizes(
        dashboards.device_dashboard(snapshot, _last_six_hours(as_of), path, device)
    )


def security_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the union of all eight security panels for the last six hours."""
    snapshot = create_landing_snapshot(spark, data_dir, as_of)
    path = scratch_output_path(spark, "security")
    panels = dashboards.security_dashboard(snapshot, _last_six_hours(as_of), path)
    panel_rows = union_with_label(
        "panel",
        {
            name: panel.withColumnsRenamed(_RECENT_COLUMN_RENAMES)
            for name, panel in panels.items()
        },
    )
    endpoint_columns = ("src_addr", "src_name", "dst_addr", "dst_name")
    return panel_rows.select(
        "panel",
        "rank_no",
        *endpoint_columns,
        "proto",
        "src_port",
        "dst_port",
        "bytes",
        "flows",
    )


def health_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the health dashboard's flow, exporter and inventory status."""
    snapshot = create_landing_snapshot(spark, data_dir, as_of)
    path = scratch_output_path(spark, "health")
    return dashboards.health_dashboard(snapshot, _last_six_hours(as_of), path)["status"]


def wallboard_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the wallboard's current traffic rates and rollup health."""
    snapshot = create_landing_snapshot(spark, data_dir, as_of)
    path = scratch_output_path(spark, "wallboard")
    return dashboards.wallboard_dashboard(snapshot, _last_six_hours(as_of), path)[
        "status"
    ]


def _last_six_hours(as_of: datetime) -> TimeRange:
    return TimeRange.closed(as_of - 6 * HOUR, as_of)


def _panel_sizes(panels: dashboards.Panels) -> DataFrame:
    def summarize_panel(df: DataFrame) -> DataFrame:
        total_bytes = (
            F.coalesce(F.sum("bytes"), F.lit(0))
            if "bytes" in df.columns
            else F.lit(None).cast("long")
        )
        return df.agg(F.count("*").alias("row_count"), total_bytes.alias("bytes"))

    return union_with_label(
        "panel",
        {
            name: summarize_panel(panel.withColumnsRenamed(_RECENT_COLUMN_RENAMES))
            for name, panel in panels.items()
        },
    )

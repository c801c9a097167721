"""Risk scoring rules. Each takes report sections as columns of a single row and returns an array of findings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from netweir.functions.numbers import safe_divide

MAX_RISK = 100
STALE_AFTER_SECONDS = 300
LARGE_TRANSFER_BYTES = 500 * 1024 * 1024
LARGE_TRANSFERS_SCORED = 5

# Risk points per finding.
NO_FLOWS_POINTS = 20
STALE_POINTS = 25
NO_EXPORTER_POINTS = 40
LARGE_TRANSFER_POINTS = 5
VOLUME_POINTS = 20
NEW_DESTINATION_POINTS = 3
NEW_DESTINATIONS_MAX_POINTS = 20
NEW_PORT_POINTS, NEW_PORTS_MAX_POINTS = 2, 15

# Severity and message template per finding.
_FINDING_DEFINITIONS = {
    "no_flows": ("warning", "The window holds no flows."),
    "ingestion_stale": ("warning", "Nothing has been received for %d seconds."),
    "no_exporter": ("critical", "Every exporter has been silent for 15 minutes."),
    "large_outbound_transfer": (
        "info",
        "%s left the network from %s for %s [%s] on %s/%d.",
    ),
    "udp443_majority": (
        "note",
        "%d%% of all bytes went to UDP port 443, as QUIC streaming does.",
    ),
    "nonstandard_ports": (
        "note",
        "Outbound conversations listed on unusual ports: %d.",
    ),
    "ssh_activity": ("note", "SSH connections listed: %d."),
    "volume_vs_baseline": (
        "warning",
        "Devices listed as far above their normal volume: %d.",
    ),
    "new_external_destinations": ("note", "New outside services listed: %d."),
    "new_ports": ("note", "Newly used ports listed: %d."),
    "immature_baselines": (
        "note",
        "No baseline has enough history to raise volume alerts yet.",
    ),
}


def flow_signals(overview: Column, health: Column, outbound: Column) -> Column:
    """Return a flow report's scored findings: an empty window, a stalled pipeline and large outbound transfers."""
    lag = health["ingest_lag_seconds"]
    pipeline_findings = _evaluate_rules(
        (overview["flows"] == 0, _build_finding("no_flows", NO_FLOWS_POINTS)),
        (
            lag > STALE_AFTER_SECONDS,
            _build_finding("ingestion_stale", STALE_POINTS, lag),
        ),
        (
            health["exporter_count"] == 0,
            _build_finding("no_exporter", NO_EXPORTER_POINTS),
        ),
    )

    def is_large(row: Column) -> Column:
        return (row["rank_no"] <= LARGE_TRANSFERS_SCORED) & (
            row["bytes"] > LARGE_TRANSFER_BYTES
        )

    def build_transfer_finding(row: Column) -> Column:
        message_args = (
            row[name]
            for name in (
                "bytes_readable",
                "src_name",
                "dst_name",
                "dst_addr",
                "proto",
                "dst_port",
            )
        )
        byte_count, rank = row["bytes"], row["rank_no"]
        return _build_finding(
            "large_outbound_transfer",
            LARGE_TRANSFER_POINTS,
            *message_args,
            amount=byte_count,
            rank=rank
        )

    return F.concat(
        pipeline_findings,
        F.transform(F.filter(outbound, is_large), build_transfer_finding),
    )


def flow_observations(overview: Column, nonstandard: Column, ssh: Column) -> Column:
    """Return a flow report's notes, which do not affect the risk score."""
    quic_bytes = overview["udp443_bytes"]
    percent = F.bround(udp443_percent(overview)).cast("int")
    return _evaluate_rules(
        (
            quic_bytes > overview["total_bytes"] - quic_bytes,
            _build_finding("udp443_majority", 0, percent, amount=quic_bytes),
        ),
        _non_empty_list_rule("nonstandard_ports", nonstandard, 0),
        _non_empty_list_rule("ssh_activity", ssh, 0),
    )


def udp443_percent(overview: Column) -> Column:
    """Return the percentage of bytes sent to UDP port 443, or null if the total is zero."""
    return safe_divide(100.0 * overview["udp443_bytes"], overview["total_bytes"])


def baseline_signals(
    coverage: Column, anomalies: Column, destinations: Column, ports: Column
) -> Column:
    """Return a baseline report's findings. Only the rows listed in the report are counted."""
    destination_points = F.least(
        NEW_DESTINATION_POINTS * F.size(destinations),
        F.lit(NEW_DESTINATIONS_MAX_POINTS),
    )
    port_points = F.least(NEW_PORT_POINTS * F.size(ports), F.lit(NEW_PORTS_MAX_POINTS))
    return _evaluate_rules(
        _non_empty_list_rule("volume_vs_baseline", anomalies, VOLUME_POINTS),
        _non_empty_list_rule(
            "new_external_destinations", destinations, destination_points
        ),
        _non_empty_list_rule("new_ports", ports, port_points),
        (
            coverage["mature_hourly_baseline_rows"] == 0,
            _build_finding("immature_baselines", 0),
        ),
    )


def risk_score(findings: Column) -> Column:
    """Sum the points of all findings, capped at `MAX_RISK`."""
    return F.least(
        F.aggregate(
            findings, F.lit(0), lambda score, finding: score + finding["points"]
        ),
        F.lit(MAX_RISK),
    )


def _build_finding(
    name: str,
    points: Column | int,
    *message_args: Column,
    amount: Column | None = None,
    rank: Column | int = 1
) -> Column:
    severity, template = _FINDING_DEFINITIONS[name]
    return F.struct(
        F.lit(name).alias("finding"),
        F.lit(rank).alias("rank_no"),
        F.lit(severity).alias("severity"),
        F.lit(points).alias("points"),
        F.lit(amount).cast("long").alias("amount"),
        F.format_string(template, *message_args).alias("message"),
    )


def _non_empty_list_rule(
    name: str, rows: Column, points: Column | int
) -> tuple[Column, Column]:
    """Build a rule that triggers when `rows` is non-empty, with the row count as the finding's amount."""
    count = F.size(rows)
    return count > 0, _build_finding(name, points, count, amount=count)


def _evaluate_rules(*rules: tuple[Column, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, finding) for condition, finding in rules))
    )

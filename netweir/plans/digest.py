"""Format a report as a short text summary for a terminal or chat message."""

_MAX_ROWS_SHOWN = 5


def format_digest(report: dict) -> str:
    """Format a flow or baseline report's risk score, key metrics, findings and the top rows of each ranked list."""
    lines = [f"Risk {report['risk_score']} of 100"]
    if summary := report.get("summary"):
        lines.append(
            "{flows} flows, {total_bytes_readable}, {avg_bits_per_sec_readable} on average".format(
                **summary
            )
        )
    if coverage := report.get("baseline_coverage"):
        lines.append(
            "{mature_hourly_baseline_rows} of {hourly_baseline_rows} baselines are mature".format(
                **coverage
            )
        )
    lines += [
        "{severity}: {message}".format(**finding) for finding in report["findings"]
    ]
    for name, rows in report.items():
        if (
            isinstance(rows, list)
            and rows
            and "rank_no" in rows[0]
            and name != "findings"
        ):
            lines += [
                "",
                name.replace("_", " ").capitalize(),
                *map(_format_row, rows[:_MAX_ROWS_SHOWN]),
            ]
    return "\n".join(lines)


def _format_row(row: dict) -> str:
    size = row.get("bytes_readable") or row["recent_bytes_readable"]
    endpoints = " > ".join(
        _format_endpoint(row, prefix)
        for prefix in ("src", "dst")
        if f"{prefix}_addr" in row
    )
    service = f"{row['proto']}/{row['dst_port']}" if "dst_port" in row else ""
    p95_ratio = (
        f"{row['ratio_to_p95']:.1f} x p95"
        if row.get("ratio_to_p95") is not None
        else ""
    )
    return "  ".join(
        filter(
            None, [f"{row['rank_no']:>3}. {size:>11}", endpoints, service, p95_ratio]
        )
    )


def _format_endpoint(row: dict, prefix: str) -> str:
    name = row[f"{prefix}_name"]
    address = row[f"{prefix}_addr"]
    return address if name == address else f"{name} [{address}]"

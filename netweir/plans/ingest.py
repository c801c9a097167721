"""Ingest, import and export jobs for the store."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweir.functions.numbers import total
from netweir.operators.copies import flows_counted_once
from netweir.operators.decode import (
    get_accepted_flows,
    decode_flow_messages,
    get_rejected_messages,
)
from netweir.operators.dns import normalize_dns_log
from netweir.session import cached, run_concurrently
from netweir.sources.exports import result_export
from netweir.sources.landing import LandingZone
from netweir.sources.store import Store
from netweir.sources.table import CommitMarkers
from netweir.timerange import TimeRange

IMPORTABLE = ("flows", "device_inventory", "ip_ownership", "dns_events")


@dataclass(frozen=True)
class IngestReport:
    messages: int
    stored: int
    rejected: int


def ingest_messages(
    messages: DataFrame, store: Store, markers: CommitMarkers | None = None
) -> IngestReport:
    """Append valid messages to `flows` and invalid ones to `flow_rejects`.

    When commit `markers` identify the load, it is idempotent: rerunning a complete or partial load adds no duplicates.
    """
    with cached(decode_flow_messages(messages)) as decoded_df:
        message_count, accepted_count = decoded_df.agg(
            F.count("*"), F.count_if("accepted")
        ).first()
        report = IngestReport(
            message_count, accepted_count, message_count - accepted_count
        )
        writes = []
        if report.stored:
            writes.append(
                partial(
                    store.table("flows").append, get_accepted_flows(decoded_df), markers
                )
            )
        if report.rejected:
            writes.append(
                partial(
                    store.table("flow_rejects").append,
                    get_rejected_messages(decoded_df),
                    markers,
                )
            )
        run_concurrently(store.spark, writes)
    return report


def load_dns_log(
    dns_log: DataFrame,
    store: Store,
    as_of: datetime,
    markers: CommitMarkers | None = None,
) -> None:
    """Normalize DNS log rows from any source and append them to `dns_events`."""
    store.table("dns_events").append(normalize_dns_log(dns_log, as_of), markers)


def import_tables(
    landing: LandingZone,
    store: Store,
    as_of: datetime,
    names: Iterable[str] = IMPORTABLE,
) -> list[str]:
    """Idempotently import tables into the store and return the names of those found in the landing zone.

    There is no shuffle: each task writes the date partitions it reads, so time-ordered input produces the fewest files.
    """

    def import_table(name: str) -> None:
        df = (
            normalize_dns_log(landing.read(name), as_of)
            if name == "dns_events"
            else landing.read(name)
        )
        store.table(name).append(df, {f"import:{landing.path}": 1})

    available_tables = [name for name in names if landing.has(name)]
    run_concurrently(
        store.spark, (partial(import_table, name) for name in available_tables)
    )
    return available_tables


def deduplicate_stored_flows(flows: DataFrame, store: Store) -> dict[str, int]:
    """Overwrite `flows_counted_once` with deduplicated `flows`; return the record count and duplicate totals."""
    table = store.table("flows_counted_once")
    duplicate_count = F.col("copies") - 1
    table.replace(table.current(), flows_counted_once(flows))
    records = table.read().withColumns(
        {
            "repeated_rows": duplicate_count,
            "repeated_bytes": duplicate_count * F.col("bytes"),
        }
    )
    duplicate_totals = (
        total(name).alias(name) for name in ("repeated_rows", "repeated_bytes")
    )
    return (
        records.agg(F.count("*").alias("records"), *duplicate_totals).first().asDict()
    )


def export_flows(
    store: Store, since: datetime, until: datetime, path: str
) -> DataFrame:
    """Export the flows received in `[since, until)` as JSON Lines and read them back."""
    return result_export(
        store.table("flows").read(TimeRange.between(since, until)), path
    )

"""Run all scheduled pipeline stages as a single job."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from uuid import uuid4

from netweir.operators.rollups import GRAINS
from netweir.plans.maintenance import stored_paths
from netweir.plans.refresh import refresh_rollups, stored_rollup_summary
from netweir.plans.reports import baseline_report, flow_report
from netweir.plans.snapshot import StoreSnapshot
from netweir.plans.sync import sync_inventory, sync_ownership
from netweir.session import run_concurrently
from netweir.sources.exports import result_export
from netweir.sources.landing import LandingZone
from netweir.sources.store import Store
from netweir.streaming.ingest import stream_ingest
from netweir.timerange import DAY, to_utc

REPORT_WINDOW = 7 * DAY

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageReport:
    stage: str
    # The status reported by the stage, 'failed' if it raised an error, or 'skipped' if an earlier stage failed.
    status: str
    details: dict
    # Folders the tables no longer reference after this stage. They stay on disk until the store's owner deletes them.
    awaiting_removal: tuple[str, ...] = ()


class CycleFailed(RuntimeError):
    """Raised when a stage fails. Writes from earlier stages remain committed, and the cycle is safe to rerun."""

    def __init__(self, stage: str, reports: list[StageReport]):
        super().__init__(f"stage {stage} failed")
        self.reports = reports


def run_cycle(landing: LandingZone, store: Store, as_of: datetime) -> list[StageReport]:
    """Ingest new messages, sync inventory and ownership, refresh the rollups and write both reports, in that order.

    Every stage is idempotent, so an interrupted cycle can be resumed by rerunning it.
    """
    refreshed_snapshot: StoreSnapshot | None = None

    def run_rollup_stage() -> dict:
        nonlocal refreshed_snapshot
        refreshed_snapshot, row_counts = _refresh(store, as_of)
        return row_counts

    stages: dict[str, Callable[[], dict]] = {
        "ingest": lambda: _ingest(landing, store),
        "inventory": lambda: asdict(
            sync_inventory(landing.read("inventory_pages"), store)
        ),
        "ownership": lambda: asdict(sync_ownership(landing, store, as_of)),
        "rollups": run_rollup_stage,
        "reports": lambda: _write_reports(refreshed_snapshot, store, as_of),
    }
    reports, paths = [], stored_paths(store)
    for stage, run_stage in stages.items():
        try:
            details = run_stage()
        except Exception as error:
            reports.append(StageReport(stage, "failed", {"error": str(error)}))
            reports += [
                StageReport(skipped_stage, "skipped", {})
                for skipped_stage in list(stages)[len(reports) :]
            ]
            raise CycleFailed(stage, reports) from error
        previous_paths, paths = paths, stored_paths(store)
        reports.append(
            StageReport(
                stage,
                details.pop("status", "ok"),
                details,
                tuple(sorted(previous_paths - paths)),
            )
        )
        log.info("%s", reports[-1])
    return reports


def _ingest(landing: LandingZone, store: Store) -> dict:
    """Ingest all available messages, then stop. Uses streaming because the checkpoint tracks processed files."""
    batches = []
    stream_ingest(
        landing.stream("flow_messages"), store, on_batch=batches.append
    ).awaitTermination()
    return {
        name: sum(getattr(batch, name) for batch in batches)
        for name in ("messages", "stored", "rejected")
    }


def _refresh(store: Store, as_of: datetime) -> tuple[StoreSnapshot, dict]:
    """Refresh the rollups and return a new snapshot and the row count of each rollup.

    A single pass computes both the row counts and the rollup summary used by the report.
    """
    refresh_rollups(StoreSnapshot(store, as_of), store)
    snapshot = StoreSnapshot(store, as_of)
    summary = stored_rollup_summary(snapshot, as_of=as_of).collect()
    row_counts = {
        grain.name: sum(row.row_count for row in summary if row.grain == grain.name)
        for grain in GRAINS
    }
    return snapshot.with_summary(row for row in summary if row.is_current), row_counts


def _write_reports(snapshot: StoreSnapshot, store: Store, as_of: datetime) -> dict:
    folder = f"{store.path}/reports/{to_utc(as_of):%Y%m%dT%H%M%SZ}-{uuid4().hex[:8]}"
    flow_row, baseline_row = run_concurrently(
        store.spark,
        [
            lambda: result_export(
                flow_report(snapshot, as_of - REPORT_WINDOW, as_of),
                f"{folder}/flow_report",
            ).first(),
            lambda: result_export(
                baseline_report(snapshot), f"{folder}/baseline_report"
            ).first(),
        ],
    )
    return {
        "folder": folder,
        "flow_risk_score": flow_row.risk_score,
        "baseline_risk_score": baseline_row.risk_score,
    }

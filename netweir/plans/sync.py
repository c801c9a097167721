"""Sync the inventory and ownership tables from responses in the landing zone."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from netweir.operators.inventory import (
    LISTING_KEY,
    failed_listings,
    extract_sites,
    parse_pages,
    build_inventory_updates,
)
from netweir.operators.ownership import (
    parse_bulk_whois,
    parse_asn_txt,
    enrichment_candidates,
    resolve_owners,
)
from netweir.plans.maintenance import upsert
from netweir.session import cached, run_concurrently
from netweir.sources.landing import LANDING_SCHEMAS, LandingZone
from netweir.sources.store import INVENTORY_KEY, OWNERSHIP_KEY, Store
from netweir.sources.table import empty_dataframe
from netweir.timerange import HOUR, TimeRange

LOOKUP_INPUTS = ("whois_lines", "origin_txt", "asn_name_txt", "ptr_answers")
_MAX_FAILURES_SHOWN = 5


@dataclass(frozen=True)
class InventoryReport:
    # 'ok', or 'empty' if the pages produced no rows, which usually means that polling is broken.
    status: str
    sites: int
    rows_inserted: int
    failed_listings: int
    # Only the first few failures; see the `failed_listings` table for the full list.
    failures: list[str]


@dataclass(frozen=True)
class OwnershipReport:
    # 'ok', or 'degraded' if any lookup input table was missing.
    status: str
    addresses_found: int
    rows_inserted: int
    failures: list[str]


def sync_inventory(pages: DataFrame, store: Store) -> InventoryReport:
    """Upsert clients and equipment from complete listings. Failed listings are recorded and skipped."""
    with cached(parse_pages(pages)) as parsed, cached(
        build_inventory_updates(parsed)
    ) as devices:
        failed = failed_listings(parsed)
        site_count, inserted_count, failure_count, failure_sample, *_ = (
            run_concurrently(
                store.spark,
                [
                    extract_sites(parsed).count,
                    devices.count,
                    failed.count,
                    failed.orderBy(*LISTING_KEY).limit(_MAX_FAILURES_SHOWN).collect,
                    lambda: upsert(
                        store.table("device_inventory"), devices, INVENTORY_KEY
                    ),
                    lambda: upsert(
                        store.table("failed_listings"),
                        failed,
                        LISTING_KEY,
                        version=["failed_pages"],
                    ),
                ],
            )
        )
    messages = [
        f"{row.kind} of site {row.site_id or '-'}: {row.reason}"
        for row in failure_sample
    ]
    return InventoryReport(
        "ok" if inserted_count else "empty",
        site_count,
        inserted_count,
        failure_count,
        messages,
    )


def lookup_window(as_of: datetime, hours: int = 24) -> TimeRange:
    """Return the `received_at` range of the flows used to select addresses for lookup."""
    return TimeRange(start=as_of - hours * HOUR)


def sync_ownership(
    landing_zone: LandingZone,
    store: Store,
    as_of: datetime,
    hours: int = 24,
    limit: int = 500,
    flows: DataFrame | None = None,
) -> OwnershipReport:
    """Upsert a new ownership version for each of the top public addresses in `flows` (default: the stored flows).

    Addresses without a usable lookup result get a blank version. Missing input tables are treated as empty.
    """
    window = lookup_window(as_of, hours)
    recent_flows = (
        store.table("flows").read(window)
        if flows is None
        else flows.filter(window.holds(flows.received_at))
    )
    missing_inputs = [name for name in LOOKUP_INPUTS if not landing_zone.has(name)]
    whois, origins, as_names, ptr = (
        (
            empty_dataframe(store.spark, LANDING_SCHEMAS[name])
            if name in missing_inputs
            else landing_zone.read(name)
        )
        for name in LOOKUP_INPUTS
    )
    candidates = enrichment_candidates(recent_flows, limit)
    with cached(
        resolve_owners(
            candidates,
            parse_bulk_whois(whois),
            parse_asn_txt(origins, as_names),
            ptr,
            as_of,
        )
    ) as updates:
        update_count = updates.count()
        upsert(store.table("ip_ownership"), updates, OWNERSHIP_KEY)
    return OwnershipReport(
        "degraded" if missing_inputs else "ok",
        update_count,
        update_count,
        [f"{name} has not landed" for name in missing_inputs],
    )

"""Parse controller API responses into the device inventory and derive the current record for each IP address."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from netweir.functions.payloads import (
    non_empty_fields,
    loose_timestamp,
    with_json_object,
)
from netweir.functions.text import null_to_empty
from netweir.operators.versions import latest_version
from netweir.schemas import DEVICE_ATTRIBUTES, DEVICE_INVENTORY, columns


@dataclass(frozen=True)
class EntryMapping:
    """Mapping from JSON entry fields to inventory columns for one kind of API page."""

    kind: str
    # Candidate JSON keys for each column, in priority order.
    keys: Mapping[str, tuple[str, ...]]
    # Default for each column when none of its keys has a value. Unlisted columns default to ''.
    defaults: Mapping[str, str]


# Field names used across controller API versions, plus constant values for the inventory table.
CLIENT_MAPPING = EntryMapping(
    kind="clients",
    keys={
        "ip": ("ipAddress", "ip", "lastIp", "fixedIp", "networkAddress"),
        "mac": ("macAddress", "mac", "id"),
        "name": (
            "name",
            "displayName",
            "hostname",
            "hostName",
            "clientName",
            "userName",
        ),
        "hostname": ("hostname", "hostName"),
        "vendor": ("vendor", "manufacturer", "oui"),
        "device_type": ("type", "deviceType", "osName"),
        "network": ("network", "networkName", "vlan", "ssid"),
        "last_seen": ("lastSeen", "last_seen", "lastConnectionTime", "lastActivity"),
    },
    defaults={"device_type": "client", "source": "unifi-client"},
)
EQUIPMENT_MAPPING = EntryMapping(
    kind="devices",
    keys={
        "ip": ("ipAddress", "ip", "lastIp"),
        "mac": ("macAddress", "mac", "id"),
        "name": ("name", "displayName", "model"),
        "hostname": ("hostname", "hostName"),
        "device_type": ("type", "model"),
        "network": ("network", "networkName"),
        "last_seen": ("lastSeen", "last_seen", "lastConnectionTime"),
    },
    defaults={
        "vendor": "Ubiquiti",
        "device_type": "unifi-device",
        "source": "unifi-device",
    },
)
CLOUD_SITE_KEYS = {
    "site_id": ("id", "internalReference", "name"),
    "site_name": ("name", "internalReference"),
}
LOCAL_SITE_KEYS = {
    "site_id": ("id", "siteId", "name", "meta.name"),
    "site_name": ("name", "meta.name", "meta.desc"),
}

# Identifies a listing: all pages returned by one request for a site's clients or equipment.
LISTING_KEY = ("polled_at", "site_id", "kind")
_ENTRY_COLUMNS = (
    "ip",
    "mac",
    "name",
    "hostname",
    "vendor",
    "device_type",
    "network",
    "site_id",
    "source",
    "last_seen",
)
_RECENCY_COLUMNS = ("polled_at", "page_id", "entry_no")
_HTTP_OK = 200


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each response body with its parsed `entries` and a `failure` reason, which is null for valid pages."""
    parsed_pages = with_json_object(
        pages, "document", F.col("body"), columns(data=VariantType())
    )
    status = F.col("http_status")
    failure = (
        F.when(status.isNull(), "no reply")
        .when(status != _HTTP_OK, F.format_string("HTTP %d", status))
        .when(F.col("document").isNull(), "unreadable body")
    )
    entries = F.when(
        failure.isNull(), F.col("document.data").try_cast("array<variant>")
    )
    return parsed_pages.withColumns({"failure": failure, "entries": entries}).drop(
        "body", "document"
    )


def extract_sites(parsed_pages: DataFrame) -> DataFrame:
    """Return the name for each site ID, taken from the most recent site list that contains it."""
    meta = non_empty_fields(
        F.variant_get(F.parse_json("raw_json"), "$.meta", "variant")
    )

    def get_field(key: str) -> Column:
        return (
            meta[key.removeprefix("meta.")]
            if key.startswith("meta.")
            else F.col("values")[key]
        )

    def resolve_column(column: str) -> Column:
        cloud, local = (
            F.coalesce(*map(get_field, keys[column]))
            for keys in (CLOUD_SITE_KEYS, LOCAL_SITE_KEYS)
        )
        return F.when(F.col("api_mode") == "cloud", cloud).otherwise(local)

    sites = _entries(parsed_pages, "sites").withColumn(
        "site_id", null_to_empty(resolve_column("site_id"))
    )
    named = sites.select(
        "site_id",
        F.coalesce(resolve_column("site_name"), "site_id").alias("site_name"),
        *_RECENCY_COLUMNS,
    )
    return latest_version(named, ["site_id"], _RECENCY_COLUMNS).select(
        "site_id", "site_name"
    )


def extract_clients(parsed_pages: DataFrame) -> DataFrame:
    """Return one inventory row per client entry."""
    return _extract_entries(parsed_pages, CLIENT_MAPPING)


def extract_equipment(parsed_pages: DataFrame) -> DataFrame:
    """Return one inventory row per network equipment entry."""
    return _extract_entries(parsed_pages, EQUIPMENT_MAPPING)


def failed_listings(parsed_pages: DataFrame) -> DataFrame:
    """Return listings that contain failed pages, with the failed page count and the first failure reason."""
    failures = parsed_pages.filter(F.col("failure").isNotNull()).groupBy(*LISTING_KEY)
    return failures.agg(
        F.count("*").alias("failed_pages"),
        F.min_by("failure", "page_id").alias("reason"),
    )


def build_inventory_updates(parsed_pages: DataFrame) -> DataFrame:
    """Build new inventory versions from entries with an IP or MAC address, skipping listings with any failed page."""
    pages = parsed_pages.withColumn("listing", F.struct(*LISTING_KEY))
    complete_listings = pages.join(
        failed_listings(parsed_pages).select(F.struct(*LISTING_KEY).alias("listing")),
        "listing",
        "left_anti",
    )
    devices = extract_clients(complete_listings).unionByName(
        extract_equipment(complete_listings)
    )
    return (
        devices.filter((F.col("ip") != "") | (F.col("mac") != ""))
        .join(extract_sites(parsed_pages), "site_id", "left")
        .withColumns(
            {
                "site_name": F.coalesce("site_name", "site_id"),
                "updated_at": F.col("polled_at"),
            }
        )
        .select(*DEVICE_INVENTORY.names)
    )


def inventory_current(inventory: DataFrame) -> DataFrame:
    """Return the latest attributes for each non-empty IP, with the maximum `last_seen` across all its versions."""
    latest = F.max(F.struct("updated_at", *DEVICE_ATTRIBUTES.names)).alias("newest")
    latest_by_ip = (
        inventory.filter(F.col("ip") != "")
        .groupBy("ip")
        .agg(latest, F.max("last_seen").alias("last_seen"))
    )
    attributes = (f"newest.{name}" for name in DEVICE_ATTRIBUTES.names)
    return latest_by_ip.select(
        "ip",
        *attributes,
        "last_seen",
        F.col("newest.updated_at").alias("latest_updated_at"),
    )


def _entries(parsed_pages: DataFrame, kind: str) -> DataFrame:
    """Explode valid pages of the given kind into one row per JSON object, with `raw_json` and non-empty `values`."""

    def parse_entry(entry: Column) -> Column:
        return F.struct(
            F.to_json(entry).alias("raw_json"), non_empty_fields(entry).alias("values")
        )

    # Parse the entries before exploding the array so Spark does not repeat the work in downstream filters.
    exploded_entry = F.posexplode(F.transform("entries", parse_entry)).alias(
        "entry_no", "entry"
    )
    page_columns = ("page_id", "polled_at", "api_mode", "site_id")
    entries = parsed_pages.filter(F.col("kind") == kind).select(
        *page_columns, exploded_entry
    )
    return entries.select(*page_columns, "entry_no", "entry.*").filter(
        F.col("values").isNotNull()
    )


def _extract_entries(parsed_pages: DataFrame, mapping: EntryMapping) -> DataFrame:
    values = F.col("values")
    candidates = {
        column: [values[key] for key in keys] for column, keys in mapping.keys.items()
    }
    candidates["name"] += candidates["mac"] + candidates["ip"]
    candidates["site_id"] = [F.col("site_id")]

    def resolve_column(column: str) -> Column:
        return F.coalesce(
            *candidates.get(column, ()), F.lit(mapping.defaults.get(column, ""))
        ).alias(column)

    entries = _entries(parsed_pages, mapping.kind)
    devices = entries.select(
        "page_id",
        "entry_no",
        "polled_at",
        *map(resolve_column, _ENTRY_COLUMNS),
        "raw_json",
    )
    return devices.withColumn("last_seen", loose_timestamp(F.col("last_seen")))

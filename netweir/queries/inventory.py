"""Device inventory queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from netweir.operators import devices, inventory, tenures
from netweir.plans.maintenance import compact
from netweir.plans.sync import sync_inventory
from netweir.queries.inputs import read_landing_table, create_scratch_store
from netweir.sources.store import INVENTORY_KEY, Store

log = logging.getLogger(__name__)


def inventory_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and name of each site listed by a cloud or local controller."""
    return inventory.extract_sites(_load_pages(spark, data_dir))


def inventory_client_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one inventory row per client entry in the controller response pages."""
    return inventory.extract_clients(_load_pages(spark, data_dir)).drop("raw_json")


def inventory_equipment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one inventory row per network equipment entry in the controller response pages."""
    return inventory.extract_equipment(_load_pages(spark, data_dir)).drop("raw_json")


def inventory_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete listings with their failure reasons."""
    return inventory.failed_listings(_load_pages(spark, data_dir))


def inventory_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current inventory record for each address."""
    return inventory.inventory_current(
        read_landing_table(spark, data_dir, "device_inventory")
    )


def known_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operator-facing device list, ordered by address."""
    return devices.list_known_devices(inventory_current(spark, data_dir))


def unknown_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return internal addresses that send traffic but are missing from the inventory."""
    return devices.find_unknown_devices(
        read_landing_table(spark, data_dir, "flows"),
        read_landing_table(spark, data_dir, "device_inventory"),
    )


def address_holder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's device assignment history, with traffic totals for each validity period."""
    return tenures.address_holder_history(
        read_landing_table(spark, data_dir, "device_inventory"),
        read_landing_table(spark, data_dir, "flows"),
    )


def inventory_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the polled pages into a scratch copy of the inventory and return the result."""
    store = _create_inventory_store(spark, data_dir)
    log.info(
        "%s",
        sync_inventory(read_landing_table(spark, data_dir, "inventory_pages"), store),
    )
    return store.table("device_inventory").read().drop("raw_json")


def inventory_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a scratch copy of the inventory to the latest row per inventory key and return the result."""
    table = _create_inventory_store(spark, data_dir).table("device_inventory")
    compact(table, INVENTORY_KEY)
    return table.read()


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.parse_pages(read_landing_table(spark, data_dir, "inventory_pages"))


def _create_inventory_store(spark: SparkSession, data_dir: str) -> Store:
    store = create_scratch_store(spark)
    store.table("device_inventory").append(
        read_landing_table(spark, data_dir, "device_inventory")
    )
    return store

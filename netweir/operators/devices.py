"""Traffic and inventory views for the organisation's internal devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweir.functions.addresses import is_internal
from netweir.functions.traffic import from_inside, is_outbound
from netweir.operators.frames import aggregate_traffic
from netweir.operators.labels import Directory


def explode_by_device(
    df: DataFrame, ends: tuple[str, str] = ("src", "dst")
) -> DataFrame:
    """Explode each row into one row per distinct internal endpoint address, added as `device_addr`."""
    first_addr, second_addr = (F.col(f"{end}_addr") for end in ends)
    candidates = df.withColumn(
        "device_addr",
        F.explode(F.array(first_addr, F.when(second_addr != first_addr, second_addr))),
    )
    return candidates.filter(is_internal(F.col("device_addr")))


def list_known_devices(current_inventory: DataFrame) -> DataFrame:
    """Return the current inventory for display, sorted lexicographically by IP address."""
    display_columns = ("device_type", "vendor", "network", "source", "last_seen")
    return current_inventory.select(
        "ip", F.col("name").alias("device"), *display_columns
    ).orderBy("ip")


def find_unknown_devices(flows: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return internal addresses that send traffic but are not in any version of the inventory."""
    senders = (
        flows.filter(from_inside())
        .groupBy("src_addr")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.count("*").alias("flows"),
            F.count_distinct("dst_addr").alias("destinations"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    return senders.join(
        inventory.select(F.col("ip").alias("src_addr")).distinct(),
        "src_addr",
        "left_anti",
    )


def aggregate_outbound_by_owner(flows: DataFrame, directory: Directory) -> DataFrame:
    """Aggregate outbound traffic by site, destination ASN and destination country."""
    pair_totals = aggregate_traffic(flows.filter(is_outbound()), "src_addr", "dst_addr")
    labelled = directory.label(
        pair_totals,
        salt=["src_addr", "dst_addr"],
        src=["site_id"],
        dst=["asn", "country_code"],
    )
    return labelled.groupBy(
        F.col("src_site_id").alias("site_id"), "dst_asn", "dst_country_code"
    ).agg(
        F.sum("bytes").alias("bytes"),
        F.sum("flows").alias("flows"),
        F.count_distinct("src_addr").alias("devices"),
        F.count_distinct("dst_addr").alias("destinations"),
    )

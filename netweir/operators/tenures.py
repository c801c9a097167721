"""History of IP address assignments to devices, and the traffic during each assignment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netweir.functions.numbers import total
from netweir.functions.times import utc_date
from netweir.operators.lookups import Lookup
from netweir.operators.versions import latest_version
from netweir.sources.scratch import materialize
from netweir.sources.table import dates_of

# Tie-breaker columns for inventory versions, up to the last one included in an assignment.
_DEVICE_ATTRIBUTES = ("mac", "name", "hostname", "vendor", "device_type")
_ASSIGNMENT_KEY = ["ip", "valid_from"]


def build_address_assignments(inventory: DataFrame) -> DataFrame:
    """Collapse consecutive versions of an address with the same `mac` into one assignment (SCD Type 2).

    `valid_to` is the next assignment's `valid_from`, or null for the current assignment.
    `name` and `device_type` come from the assignment's latest version.
    """
    with_ip = inventory.filter(F.col("ip") != "").select(
        "ip", "updated_at", *_DEVICE_ATTRIBUTES
    )
    versions = latest_version(with_ip, ["ip", "updated_at"], version=[])
    ip_window = Window.partitionBy("ip").orderBy("updated_at")
    mac_changed_at = F.when(
        ~F.lag("mac").over(ip_window).eqNullSafe(F.col("mac")), F.col("updated_at")
    )
    lead_cols = {
        "next_mac": F.lead("mac").over(ip_window),
        "valid_to": F.lead("updated_at").over(ip_window),
    }
    with_changes = versions.withColumns({"taken_over": mac_changed_at, **lead_cols})
    with_valid_from = with_changes.withColumn(
        "valid_from", F.max("taken_over").over(ip_window)
    )
    assignments = with_valid_from.filter(~F.col("next_mac").eqNullSafe(F.col("mac")))
    return assignments.select(
        *_ASSIGNMENT_KEY, "valid_to", "mac", "name", "device_type"
    )


def address_holder_history(inventory: DataFrame, flows: DataFrame) -> DataFrame:
    """Return `build_address_assignments` with the bytes and flows sent and received during each assignment.

    The join key includes the date as well as the address, so a flow is compared only with that day's assignments.
    """
    assignments = materialize(build_address_assignments(inventory))
    start = F.col("valid_from")
    end = F.col("valid_to")
    received_at = F.col("received_at")
    dates = F.lit(sorted(dates_of(flows, "received_at"))).cast("array<date>")
    active_dates = F.filter(
        dates,
        lambda day: (day >= utc_date(start)) & (end.isNull() | (day <= utc_date(end))),
    )
    daily_lookup = Lookup(
        materialize(
            assignments.select(
                *_ASSIGNMENT_KEY, "valid_to", F.explode(active_dates).alias("day")
            )
        )
    )

    endpoints = flows.select(
        F.posexplode(F.array("src_addr", "dst_addr")).alias("side", "addr"),
        "received_at",
        "bytes",
    )
    keys_match = (F.col("addr") == F.col("ip")) & (
        utc_date(received_at) == F.col("day")
    )
    joined = daily_lookup.join(
        endpoints,
        keys_match & (received_at >= start) & (end.isNull() | (received_at < end)),
        salt=["received_at"],
    )
    measures = {}
    for side, direction in enumerate(("sent", "received")):
        measures[f"{direction}_bytes"] = total("bytes", F.col("side") == side)
        measures[f"{direction}_flows"] = F.count_if(F.col("side") == side)
    traffic = joined.groupBy(*_ASSIGNMENT_KEY).agg(
        *(value.alias(name) for name, value in measures.items())
    )
    return assignments.join(traffic, _ASSIGNMENT_KEY, "left").fillna(0, list(measures))

"""Enrich traffic endpoints with labels from the device inventory and the ownership table."""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.functions.text import first_non_empty, null_to_empty
from netweir.operators.lookups import Lookup
from netweir.sources.scratch import materialize

DEVICE_LABELS = ("name", "mac", "vendor", "device_type", "network")
OWNER_LABELS = (
    "asn",
    "as_name",
    "bgp_prefix",
    "country_code",
    "reverse_dns",
    "org_or_name",
)

# Each table's columns in version tie-break order, up to the last column used as a label.
_DEVICE_COLUMNS = (
    "mac",
    "name",
    "hostname",
    "vendor",
    "device_type",
    "network",
    "site_id",
)
_OWNER_COLUMNS = (
    "asn",
    "as_name",
    "bgp_prefix",
    "country_code",
    "registry",
    "allocated",
    "reverse_dns",
)


class Directory:
    """Current device and ownership labels by IP address. Either table may be omitted if its labels are not requested.

    Both tables are merged into one row per address, so each flow endpoint needs one join for any number of labels.
    Labels depend only on the address, so aggregate or rank first and then label the result.
    """

    def __init__(
        self,
        inventory: DataFrame | None = None,
        ownership: DataFrame | None = None,
        device_labels: Sequence[str] = (),
    ):
        self.inventory = inventory
        self.ownership = ownership
        self._device_labels = device_labels

    @cached_property
    def names_and_types(self) -> "Directory":
        """A directory with only `name` and `device_type`. Its rows are narrow, so far more fit in a broadcast."""
        return Directory(self.inventory, device_labels=("name", "device_type"))

    @cached_property
    def _entries(self) -> Lookup:
        """The latest `device` and `owner` records per `ip` as structs; `device` is pruned to `device_labels` if set."""
        versions = []
        if self.inventory is not None:
            devices_with_ip = self.inventory.filter(F.col("ip") != "")
            versions.append(
                devices_with_ip.select(
                    "ip", F.struct("updated_at", *_DEVICE_COLUMNS).alias("device")
                )
            )
        if self.ownership is not None:
            versions.append(
                self.ownership.select(
                    "ip", F.struct("updated_at", *_OWNER_COLUMNS).alias("owner")
                )
            )
        all_versions = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), versions
        )
        latest = all_versions.groupBy("ip").agg(
            *(F.max(column).alias(column) for column in all_versions.columns[1:])
        )
        if self._device_labels:
            latest = latest.withColumn(
                "device", F.struct(*(f"device.{name}" for name in self._device_labels))
            )
        return Lookup(latest)

    def label(
        self,
        rows: DataFrame,
        after: str | None = None,
        salt: Sequence[str] = (),
        **labels_by_endpoint: Sequence[str],
    ) -> DataFrame:
        """Left-join labels for each endpoint. For example, `src=["name"]` looks up `src_addr` and adds `src_name`.

        Labels are inserted after the column named by `after`, or appended by default. They are never null: `name`
        falls back to the address, `org_or_name` falls back from the AS name to `name`, and the rest default to '' or 0.
        Pass `salt` (see `Lookup.join`) if the rows may be skewed by address.
        """
        input_columns = rows.columns
        for endpoint, labels in labels_by_endpoint.items():
            address = F.col(f"{endpoint}_addr")
            joined = self._entries.join(
                rows, address == F.col("entry.ip"), "left", salt
            )
            rows = joined.select(
                *rows.columns,
                *(
                    _label_column(name, address).alias(f"{endpoint}_{name}")
                    for name in labels
                ),
            )
        if after is None:
            return rows
        insert_at = input_columns.index(after) + 1
        return rows.select(
            *input_columns[:insert_at],
            *rows.columns[len(input_columns) :],
            *input_columns[insert_at:],
        )

    def label_few(
        self,
        rows: DataFrame,
        after: str | None = None,
        **labels_by_endpoint: Sequence[str],
    ) -> DataFrame:
        """Apply `label` to a small input, filtering a large directory to the input's addresses before any shuffle."""
        if self._entries.is_small:
            return self.label(rows, after, **labels_by_endpoint)
        rows = materialize(rows)
        addresses = rows.select(
            F.explode(
                F.array(*(f"{endpoint}_addr" for endpoint in labels_by_endpoint))
            ).alias("ip")
        )
        tables = (
            table and table.join(addresses, "ip", "left_semi")
            for table in (self.inventory, self.ownership)
        )
        return Directory(*tables).label(rows, after, **labels_by_endpoint)


def _label_column(name: str, address: Column) -> Column:
    if name == "name":
        return first_non_empty(F.col("entry.device.name"), address)
    if name == "org_or_name":
        return first_non_empty(
            F.col("entry.owner.as_name"), F.col("entry.device.name"), address
        )
    if name == "asn":
        return F.coalesce("entry.owner.asn", F.lit(0))
    return null_to_empty(
        f"entry.{'owner' if name in _OWNER_COLUMNS else 'device'}.{name}"
    )


def enrich_with_inventory(flows: DataFrame, directory: Directory) -> DataFrame:
    """Label both endpoints of every flow from the current inventory. This is not a point-in-time join."""
    return directory.label(
        flows, salt=["received_at"], src=DEVICE_LABELS, dst=DEVICE_LABELS
    )


def enrich_ownership(
    flows: DataFrame, directory: Directory, device_labels: Sequence[str] = ("name",)
) -> DataFrame:
    """Label both endpoints of every flow with their network owner, using an exact address match."""
    labels = (*device_labels, *OWNER_LABELS)
    return directory.label(flows, salt=["received_at"], src=labels, dst=labels)

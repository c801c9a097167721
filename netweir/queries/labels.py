"""Queries that enrich flows with source and destination labels and aggregate traffic by label."""

from pyspark.sql import DataFrame, SparkSession

from netweir.operators import devices, dns
from netweir.operators.labels import enrich_with_inventory, enrich_ownership
from netweir.queries.inputs import read_landing_table, create_landing_snapshot


def flows_with_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flow with source and destination labels from the current inventory."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return enrich_with_inventory(snapshot.flows(), snapshot.devices)


def flows_with_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flow with the network owner, prefix, country and reverse DNS name of both endpoints."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return enrich_ownership(snapshot.flows(), snapshot.directory)


def flows_with_dns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each flow's destination with its DNS query name, falling back to reverse DNS, owner, then address."""
    snapshot = create_landing_snapshot(spark, data_dir)
    fallbacks = ("reverse_dns", "as_name", "org_or_name")
    correlated = dns.correlate_dns(
        snapshot.flows(), read_landing_table(spark, data_dir, "dns_events")
    )
    labelled = dns.with_destination_label(
        snapshot.directory.label(correlated, salt=["received_at"], dst=fallbacks)
    )
    return labelled.drop(*(f"dst_{name}" for name in fallbacks))


def traffic_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by the domain name that clients queried."""
    return dns.traffic_by_domain(
        read_landing_table(spark, data_dir, "flows"),
        read_landing_table(spark, data_dir, "dns_events"),
    )


def label_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily outbound traffic by label source: DNS query, reverse DNS, owner or none."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return dns.label_coverage_daily(
        snapshot.flows(),
        read_landing_table(spark, data_dir, "dns_events"),
        snapshot.owners,
    )


def outbound_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's outbound traffic by destination network and country."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return devices.aggregate_outbound_by_owner(snapshot.flows(), snapshot.directory)

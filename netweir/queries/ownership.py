"""IP ownership queries for external addresses."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from netweir.operators import ownership
from netweir.plans.sync import lookup_window, sync_ownership
from netweir.queries.inputs import (
    AS_OF,
    read_landing_table,
    create_scratch_store,
    create_landing_snapshot,
)
from netweir.sources.landing import LandingZone

log = logging.getLogger(__name__)


def whois_bulk_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bulk WHOIS output into one ownership row per address."""
    return ownership.parse_bulk_whois(
        read_landing_table(spark, data_dir, "whois_lines")
    )


def origin_txt_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse DNS TXT answers into one fallback ownership row per IPv4 address."""
    return ownership.parse_asn_txt(
        read_landing_table(spark, data_dir, "origin_txt"),
        read_landing_table(spark, data_dir, "asn_name_txt"),
    )


def ownership_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current owner, prefix, country and reverse DNS name of each enriched address."""
    return ownership.ownership_current(
        read_landing_table(spark, data_dir, "ip_ownership")
    )


def ownership_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched addresses, distinct ASNs and PTR records."""
    return ownership.ownership_coverage(ownership_current(spark, data_dir))


def public_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every address seen in flows, with its IP version and whether it is public."""
    return ownership.public_endpoints(read_landing_table(spark, data_dir, "flows"))


def enrichment_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the next addresses to enrich: the top public addresses by bytes over the last day."""
    return ownership.enrichment_candidates(
        create_landing_snapshot(spark, data_dir).flows(lookup_window(as_of))
    )


def owner_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the owner of unenriched addresses by longest prefix match against known prefixes."""
    return ownership.owner_by_prefix(
        read_landing_table(spark, data_dir, "flows"),
        read_landing_table(spark, data_dir, "ip_ownership"),
    )


def ownership_sync(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Sync lookup results from the landing zone into a scratch copy of the ownership table and return it."""
    landing = LandingZone(spark, data_dir)
    store = create_scratch_store(spark)
    table = store.table("ip_ownership")
    table.append(landing.read("ip_ownership"))
    log.info("%s", sync_ownership(landing, store, as_of, flows=landing.read("flows")))
    return table.read()

"""Readers for the Parquet inputs that collectors, pollers and lookups write to the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from netweir import schemas
from netweir.sources.files import Folder

LANDING_SCHEMAS = {
    "flows": schemas.FLOWS,
    "flow_messages": schemas.FLOW_MESSAGES,
    "dns_events": schemas.DNS_LOG,
    "device_inventory": schemas.DEVICE_INVENTORY,
    "inventory_pages": schemas.INVENTORY_PAGES,
    "ip_ownership": schemas.IP_OWNERSHIP,
    "whois_lines": schemas.WHOIS_LINES,
    "origin_txt": schemas.ORIGIN_TXT,
    "asn_name_txt": schemas.ASN_NAME_TXT,
    "ptr_answers": schemas.PTR_ANSWERS,
}


class LandingZone:
    """A read-only directory with one `<name>.parquet` file or directory tree per input."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.path).has(f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(LANDING_SCHEMAS[name]).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(f"{self.path}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input as a stream that processes each file once."""
        reader = self.spark.readStream.schema(LANDING_SCHEMAS[name]).option(
            "recursiveFileLookup", "true"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")

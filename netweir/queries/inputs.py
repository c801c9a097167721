"""Shared input and scratch storage helpers for queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from netweir.plans.snapshot import LandingSnapshot
from netweir.sources.landing import LandingZone
from netweir.sources.scratch import create_scratch_folder
from netweir.sources.store import Store

# Default reference time, used instead of the current time so that query results are reproducible.
AS_OF = datetime(2025, 3, 20, 14, 42, 30, tzinfo=UTC)


def read_landing_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return LandingZone(spark, data_dir).read(name)


def create_landing_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> LandingSnapshot:
    return LandingSnapshot(LandingZone(spark, data_dir), as_of)


def create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_folder(spark, "store"))


def scratch_output_path(spark: SparkSession, name: str) -> str:
    """Return a scratch output path that does not exist yet."""
    return f"{create_scratch_folder(spark, 'output')}/{name}"

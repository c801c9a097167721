"""Deduplication of tables that store multiple versions of a row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(
    df: DataFrame, key: Sequence[str], version: Sequence[str] = ("updated_at",)
) -> DataFrame:
    """Return the latest row for each key. Ties are broken by the greatest remaining values, in column order.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key's versions before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key, *version)]
    latest = df.groupBy(*key).agg(
        F.max(F.struct(*version, *value_cols)).alias("_newest")
    )
    return latest.select(*key, "_newest.*").select(*df.columns)

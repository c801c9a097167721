"""Join lookup tables, which scale with device or address count, to fact tables, which scale with traffic volume."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.sources.scratch import materialize

# Broadcasting this much data is still far cheaper than shuffling the flows.
MOST_BYTES_TO_BROADCAST = 128 * 1024 * 1024
SALTS = 16


class Lookup:
    """An aggregated lookup table with one row per key and a size-based join strategy.

    Spark broadcasts tables within the session's broadcast threshold. Larger tables are materialized once. When a join
    specifies `salt`, they are measured, then broadcast if within `MOST_BYTES_TO_BROADCAST` and salted otherwise.
    Materializing also lets AQE split skewed keys further, which it cannot do when a join side ends in an aggregation.
    """

    def __init__(self, entries: DataFrame):
        self._threshold = (
            entries.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        self.is_small = (
            entries._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            <= self._threshold
        )
        self._planned = entries

    def join(
        self, rows: DataFrame, on: Column, how: str = "inner", salt: Sequence[str] = ()
    ) -> DataFrame:
        """Join `rows` to the lookup table, whose columns are referenced as `entry.<name>`.

        If the join key may be skewed, set `salt` to columns that vary among rows with the same key.
        """
        entries = self._entries
        if salt and not self.is_small:
            if self._may_be_broadcast:
                entries = F.broadcast(entries)
            else:
                entries = entries.withColumn(
                    "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
                ).hint("merge")
                on &= F.pmod(F.xxhash64(*salt), F.lit(SALTS)) == F.col("_salt")
        return rows.join(entries.alias("entry"), on, how).drop("_salt")

    @cached_property
    def _entries(self) -> DataFrame:
        return self._planned if self.is_small else materialize(self._planned)

    @cached_property
    def _may_be_broadcast(self) -> bool:
        if self._threshold < 0:
            return False
        (size_bytes,) = self._entries.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()
        return (size_bytes or 0) <= MOST_BYTES_TO_BROADCAST

"""Rank rows without sorting an unbounded table in a single partition. Ranking functions add a 1-based `rank_no`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netweir.sources.scratch import materialize

Order = Sequence[Column | str]


def descending_order(metric: str, *tiebreakers: str) -> Order:
    """Return a sort order of `metric` descending, then `tiebreakers` ascending."""
    return [F.desc(metric), *tiebreakers]


def top(df: DataFrame, order_by: Order, limit: int | None) -> DataFrame:
    """Rank and return the top `limit` rows, or all rows if None. The limit is first applied within each partition."""
    if limit is None:
        return _add_global_rank(df, order_by)
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, group_column: str, order_by: Order, limit: int
) -> DataFrame:
    """Return the top `limit` rows per group. Spark also applies the limit before the shuffle, which mitigates skew."""
    rank = F.row_number().over(Window.partitionBy(group_column).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def _add_global_rank(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort, number the rows in each partition, then offset by the sizes of preceding partitions."""
    position_columns = {
        "_partition": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    # Range boundaries are randomly sampled, so both uses below must read the same materialized result.
    indexed = materialize(df.orderBy(*order_by).withColumns(position_columns))
    partition_stats = indexed.groupBy("_partition").agg(
        F.count("*").alias("size"), F.max("_position").alias("last")
    )
    last_rank = F.sum("size").over(Window.orderBy("_partition"))
    partition_offsets = partition_stats.select(
        "_partition", (last_rank - F.col("last")).alias("_shift")
    )
    rank = (F.col("_position") + F.col("_shift")).cast("int")
    return indexed.join(F.broadcast(partition_offsets), "_partition").select(
        *df.columns, rank.alias("rank_no")
    )

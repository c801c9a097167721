"""Service usage features for device profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.functions.traffic import service_port
from netweir.operators.ranking import descending_order


def with_service_slot(flows: DataFrame, num_services: int) -> DataFrame:
    """Add `slot`: the zero-based frequency rank of the flow's service, capped at `num_services` ("other")."""
    counts = flows.groupBy("proto", service_port().alias("port")).count()
    top_services = (
        counts.orderBy(*descending_order("count", "proto", "port"))
        .limit(num_services)
        .collect()
    )
    port, proto = service_port(), F.col("proto")
    slot_exprs = (
        F.when((port == row.port) & (proto == row.proto), rank)
        for rank, row in enumerate(top_services)
    )
    return flows.withColumn("slot", F.coalesce(*slot_exprs, F.lit(num_services)))


def share(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows that satisfy `condition`."""
    return F.count_if(condition) / F.count("*")


def service_shares(num_services: int) -> list[Column]:
    """Return aggregate expressions for the fraction of rows in each slot assigned by `with_service_slot`."""
    return [share(F.col("slot") == slot) for slot in range(num_services + 1)]

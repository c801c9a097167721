"""Cluster devices by service usage so that each device can be compared with its peers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweir.functions.traffic import from_inside
from netweir.models.profiles import service_shares, with_service_slot
from netweir.sources.scratch import materialize


def cluster_devices(
    flows_df: DataFrame, n_clusters: int = 8, n_services: int = 10, seed: int = 1
) -> DataFrame:
    """Return each internal device's k-means `group_no` and the Euclidean `distance` from its profile to the centroid.

    A profile is the device's share of flows in each of the top `n_services` services, plus one share for all others.
    """
    by_device = with_service_slot(flows_df.filter(from_inside()), n_services).groupBy(
        "src_addr"
    )
    profiles_df = materialize(
        by_device.agg(
            F.count("*").alias("flows"),
            F.array(*service_shares(n_services)).alias("profile"),
        )
    )
    if profiles_df.isEmpty():
        return profiles_df.select(
            "src_addr",
            "flows",
            F.lit(0).alias("group_no"),
            F.lit(0.0).alias("distance"),
        )

    features_df = profiles_df.withColumn("features", array_to_vector(F.col("profile")))
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=n_clusters, seed=seed, maxIter=50, solver="row", predictionCol="group_no"
    )
    clustered_df = k_means.fit(features_df).transform(features_df)
    centroid = F.array(
        *(F.avg(F.col("profile")[slot]) for slot in range(n_services + 1))
    )
    centroids_df = clustered_df.groupBy("group_no").agg(centroid.alias("mean"))
    distance = F.sqrt(
        sum(
            (F.col("profile")[slot] - F.col("mean")[slot]) ** 2
            for slot in range(n_services + 1)
        )
    )
    joined_df = clustered_df.join(F.broadcast(centroids_df), "group_no")
    return joined_df.select("src_addr", "flows", "group_no", distance.alias("distance"))

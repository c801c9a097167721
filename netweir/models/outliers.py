"""Detect hours in which a device deviates from its own baseline, even if no single metric crosses a fixed threshold."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.functions.times import floor_time
from netweir.functions.traffic import from_inside, service_port
from netweir.operators.frames import aggregate_traffic
from netweir.operators.labels import Directory
from netweir.operators.lookups import Lookup
from netweir.sources.scratch import materialize
from netweir.timerange import HOUR

FEATURE_COLUMNS = ("bytes", "flows", "ports", "peers", "networks")
# Square root of the 99.99th percentile of the chi-squared distribution with one degree of freedom per feature.
OUTLIER_THRESHOLD = 5.07

# Prior strength: the number of observed hours at which a device's own baseline and its type's have equal weight.
_PRIOR_HOURS = 10
# Prevents a tiny change in a zero-variance feature from producing an infinite score.
_MIN_VARIANCE = 0.05
_RIDGE = 0.05


def device_hours(flows_df: DataFrame, directory: Directory) -> DataFrame:
    """Aggregate bytes, flows, and distinct service ports, peers and destination ASNs per internal source and hour."""
    derived_cols = {
        "bucket_start": floor_time("received_at", HOUR),
        "port": service_port(),
    }
    traffic_df = aggregate_traffic(
        flows_df.filter(from_inside()).withColumns(derived_cols),
        "src_addr",
        "dst_addr",
        *derived_cols,
    )
    return (
        directory.label(traffic_df, salt=["src_addr"], dst=["asn"])
        .groupBy("src_addr", "bucket_start")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.sum("flows").alias("flows"),
            F.count_distinct("port").alias("ports"),
            F.count_distinct("dst_addr").alias("peers"),
            F.count_distinct(F.nullifzero("dst_asn")).alias("networks"),
        )
    )


def detect_device_hour_outliers(flows_df: DataFrame, directory: Directory) -> DataFrame:
    """Return every device-hour with its features, `score`, `main_cause` (the most anomalous feature) and `is_outlier`.

    Each feature is log-transformed and standardised against the device's baseline, which is shrunk towards that of
    its type when history is sparse. The score is the Mahalanobis distance of these z-scores, so many peers with few
    bytes scores higher than a busy hour in which all features rise together.
    """
    hourly_df = materialize(
        directory.label(device_hours(flows_df, directory), src=["name", "device_type"])
    )
    z_scores = {
        f"z_{name}": (F.log1p(name) - F.col(f"mean_{name}")) / F.col(f"spread_{name}")
        for name in FEATURE_COLUMNS
    }
    joined_df = hourly_df.join(
        _compute_device_baselines(hourly_df), "src_addr"
    ).withColumns(z_scores)
    standardised_df = materialize(joined_df.select(*hourly_df.columns, *z_scores))

    z_cols = [F.col(name) for name in z_scores]
    top_feature = F.greatest(
        *(
            F.struct(F.abs(f"z_{name}").alias("size"), F.lit(name).alias("trait"))
            for name in FEATURE_COLUMNS
        )
    )
    scored_df = standardised_df.select(
        "src_addr",
        "bucket_start",
        "src_name",
        "src_device_type",
        *FEATURE_COLUMNS,
        _mahalanobis_distance(standardised_df, z_cols).alias("score"),
        top_feature["trait"].alias("main_cause"),
    )
    return scored_df.withColumn("is_outlier", F.col("score") > OUTLIER_THRESHOLD)


def _compute_device_baselines(hourly_df: DataFrame) -> DataFrame:
    """Compute each log feature's mean and standard deviation per device, shrunk towards the device type's average."""
    moments = {
        f"{moment}_{name}": agg_func(F.log1p(name))
        for name in FEATURE_COLUMNS
        for moment, agg_func in (("mean", F.avg), ("variance", F.var_pop))
    }
    device_stats_df = hourly_df.groupBy("src_addr", "src_device_type").agg(
        F.count("*").alias("hours"),
        *(expr.alias(name) for name, expr in moments.items()),
    )
    by_type = device_stats_df.groupBy(F.col("src_device_type").alias("type"))
    type_lookup = Lookup(
        by_type.agg(*(F.avg(name).alias(f"type_{name}") for name in moments))
    )
    device_weight = F.col("hours") / (F.col("hours") + _PRIOR_HOURS)

    def apply_shrinkage(moment: str) -> Column:
        return device_weight * F.col(moment) + (1 - device_weight) * F.col(
            f"type_{moment}"
        )

    return type_lookup.join(
        device_stats_df, F.col("src_device_type") == F.col("type"), salt=["src_addr"]
    ).select(
        "src_addr",
        *(
            apply_shrinkage(f"mean_{name}").alias(f"mean_{name}")
            for name in FEATURE_COLUMNS
        ),
        *(
            F.sqrt(apply_shrinkage(f"variance_{name}") + _MIN_VARIANCE).alias(
                f"spread_{name}"
            )
            for name in FEATURE_COLUMNS
        ),
    )


def _mahalanobis_distance(df: DataFrame, cols: list[Column]) -> Column:
    """Return the Mahalanobis distance of the centred `cols` from the origin, using their covariance over `df`."""
    mean_products = df.agg(*(F.avg(a * b) for a in cols for b in cols)).first()
    covariance = np.array([product or 0.0 for product in mean_products]).reshape(
        len(cols), len(cols)
    )
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + _RIDGE * np.eye(len(cols)))
    )
    return F.sqrt(
        sum(
            sum(weight * col for weight, col in zip(axis, cols)) ** 2
            for axis in whitening.tolist()
        )
    )

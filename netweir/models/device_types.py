"""Predict device types from traffic behaviour for devices with a missing or generic type in the inventory."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweir.functions.times import hour_of_day, is_weekend
from netweir.functions.traffic import from_inside, to_inside
from netweir.models.profiles import service_shares, share, with_service_slot
from netweir.operators.inventory import CLIENT_MAPPING, EQUIPMENT_MAPPING
from netweir.operators.labels import Directory
from netweir.sources.scratch import materialize

GENERIC_TYPES = (
    "",
    CLIENT_MAPPING.defaults["device_type"],
    EQUIPMENT_MAPPING.defaults["device_type"],
)
_NUM_SERVICES = 24
_HOURS_PER_PERIOD = 4


def build_device_features(flows_df: DataFrame) -> DataFrame:
    """Build an array of traffic and timing features per internal source. The address itself is not a feature."""
    log_bytes = F.log1p("bytes")
    period = F.floor(hour_of_day("received_at") / _HOURS_PER_PERIOD)
    features = [
        *service_shares(_NUM_SERVICES),
        *(share(period == i) for i in range(24 // _HOURS_PER_PERIOD)),
        share(is_weekend("received_at")),
        share(to_inside()),
        share(F.col("src_port") < F.col("dst_port")),
        F.avg(log_bytes),
        F.stddev_pop(log_bytes),
        F.avg(F.log1p("packets")),
        F.log(F.count("*")),
    ]
    device_flows_df = with_service_slot(flows_df.filter(from_inside()), _NUM_SERVICES)
    return device_flows_df.groupBy("src_addr").agg(F.array(*features).alias("traits"))


def classify_devices(
    flows_df: DataFrame, directory: Directory, seed: int = 1
) -> DataFrame:
    """Train a random forest and return a `predicted_type` and `confidence` for every internal source.

    `role` is 'unlabelled' for devices without a specific type in the inventory. Labelled devices whose address ends
    in 0 or 5 are held out as 'test' and the rest are 'train'. All training rows are used, even for rare types.
    Predictions are null if there is no training data.
    """
    known_type = F.when(
        ~F.col("src_device_type").isin(*GENERIC_TYPES), F.col("src_device_type")
    )
    role = (
        F.when(known_type.isNull(), "unlabelled")
        .when(F.col("src_addr").rlike(r"[05]\z"), "test")
        .otherwise("train")
    )
    labelled_df = directory.label(build_device_features(flows_df), src=["device_type"])
    devices_df = materialize(
        labelled_df.select(
            "src_addr", known_type.alias("known_type"), role.alias("role"), "traits"
        )
    )
    devices_df = devices_df.withColumn("features", array_to_vector(F.col("traits")))

    train_df = devices_df.filter(F.col("role") == "train")
    classes = sorted(
        row.known_type for row in train_df.select("known_type").distinct().collect()
    )
    predicted_type = F.lit(None).cast("string")
    confidence = F.lit(None).cast("double")
    if classes:
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}
        }
        label = (F.array_position(F.lit(classes), F.col("known_type")) - 1.0).alias(
            "label", metadata=label_metadata
        )
        # More classes need more leaves, up to Spark's depth limit of 30. They also need more candidate features per
        # split, because a node becomes a leaf when none of the sampled features separates its devices.
        max_depth = min(max(8, 3 * len(classes).bit_length() - 4), 30)
        subset_size = max(7, len(classes) // 2)
        forest = RandomForestClassifier(
            numTrees=40,
            maxDepth=max_depth,
            featureSubsetStrategy=str(subset_size),
            seed=seed,
        )
        devices_df = forest.fit(train_df.select("features", label)).transform(
            devices_df
        )
        predicted_type = F.get(F.lit(classes), F.col("prediction").cast("int"))
        confidence = F.least(
            F.array_max(vector_to_array(F.col("probability"))), F.lit(1.0)
        )
    return devices_df.select(
        "src_addr",
        "known_type",
        "role",
        predicted_type.alias("predicted_type"),
        confidence.alias("confidence"),
    )


def evaluate_classifier(predictions_df: DataFrame) -> DataFrame:
    """Return one row comparing test accuracy with a baseline that always predicts the majority training class."""
    known_type = F.col("known_type")
    majority_class = (
        predictions_df.filter(F.col("role") == "train")
        .agg(F.mode(known_type, deterministic=True))
        .scalar()
    )
    test_df = predictions_df.filter(F.col("role") == "test").withColumn(
        "commonest_type", majority_class
    )
    return test_df.agg(
        F.count("*").alias("test_devices"),
        F.avg((F.col("predicted_type") == known_type).cast("int")).alias("accuracy"),
        F.min("commonest_type").alias("commonest_type"),
        F.avg((F.col("commonest_type") == known_type).cast("int")).alias(
            "commonest_type_accuracy"
        ),
    )

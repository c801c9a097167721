"""Kafka and text file sources for collector messages, normalized to the (message_id, payload) schema."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

_OFFSET_BITS = 48


def read_kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    messages_per_batch: int | None = None,
) -> DataFrame:
    """Read a Kafka topic as a stream. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if messages_per_batch:
        options["maxOffsetsPerTrigger"] = str(messages_per_batch)
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The ID encodes partition and offset so quarantined messages can be traced."""
    message_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"), F.col("value").cast("string").alias("payload")
    )


def read_text_messages(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read one message per line. Line numbers are unavailable, so the ID is a hash of the file path and the line."""
    message_id = F.xxhash64("_metadata.file_path", "value")
    return reader.text(path).select(
        message_id.alias("message_id"), F.col("value").alias("payload")
    )

import pyarrow as pa
from pyspark.sql import functions as F

from netweir.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    configure_arrow_batch_size,
)


def test_arrow_udf_receives_all_rows_in_size_limited_batches(spark):
    session, row_bytes = spark.newSession(), 20_000
    configure_arrow_batch_size(session)

    @F.arrow_udf("long")
    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts))

    texts_df = session.range(1000, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), row_bytes, "x").alias("text")
    )
    batch_sizes = [
        size for (size,) in texts_df.select(count_batch_rows("text")).collect()
    ]
    assert (
        len(batch_sizes) == 1000
        and max(batch_sizes) * row_bytes <= BATCH_BYTES + row_bytes
    )


def test_explicit_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, "32m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONF_KEY) == "32m"

"""Decoding of report requests from a message broker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TOPIC_PARTITIONS = 100_000


def decode_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert batch or streaming records from Spark's Kafka source into request messages.

    The message ID is derived from the offset and partition. Producers should key messages by output
    key, so that a later request for the same file always has a higher ID.
    """
    return kafka_df.select(
        (F.col("offset") * MAX_TOPIC_PARTITIONS + F.col("partition")).alias(
            "message_id"
        ),
        F.col("timestamp").cast("timestamp_ntz").alias("sent_at"),
        F.coalesce(F.make_valid_utf8(F.col("value").cast("string")), F.lit("")).alias(
            "body"
        ),
    )

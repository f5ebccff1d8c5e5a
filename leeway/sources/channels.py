"""Message sources and sinks: a Kafka topic (``kafka://brokers/topic``) or a directory of Parquet files.

Both channel types use the same three columns: ``message_id``, ``received_at`` and ``payload``. Kafka topics
require Spark's Kafka connector on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from leeway.errors import MissingInputError
from leeway.sources import schemas
from leeway.sources.tables import require_path

_TOPIC_PREFIX = "kafka://"
_OFFSET_BITS = 48


def is_topic(channel: str) -> bool:
    return channel.startswith(_TOPIC_PREFIX)


def parse_kafka_uri(channel: str) -> tuple[str, str]:
    brokers, _, topic = channel.removeprefix(_TOPIC_PREFIX).partition("/")
    if not brokers or not topic:
        raise MissingInputError(f"{channel} is not of the form kafka://brokers/topic")
    return brokers, topic


def read_messages(spark: SparkSession, channel: str, **options: str) -> DataFrame:
    """Stream the channel from its earliest message. ``options`` are passed to the source, e.g. per-trigger limits."""
    if not is_topic(channel):
        return read_parquet_stream(spark, channel, schemas.MESSAGES, **options)
    brokers, topic = parse_kafka_uri(channel)
    # If downtime exceeds the topic's retention, resume from the available offsets instead of failing.
    defaults = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**defaults | options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def publish_messages(messages: DataFrame, channel: str) -> None:
    """Publish a DataFrame with ``message_id`` and ``payload`` columns to the channel."""
    if is_topic(channel):
        brokers, topic = parse_kafka_uri(channel)
        records = messages.select(col("payload").alias("value"))
        records.write.format("kafka").options(
            **{"kafka.bootstrap.servers": brokers, "topic": topic}
        ).save()
    else:
        # Include the timestamp in the hash so that republishing the same rows produces distinct IDs.
        timestamped_df = messages.selectExpr(
            "xxhash64(now(), message_id) AS message_id",
            "now() AS received_at",
            "payload",
        )
        timestamped_df.write.mode("append").parquet(channel)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    require_path(spark, path)
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    # The streaming file source accepts a directory or a glob, but not a plain file path.
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(f"{parent_dir or '.'}/{{{name}}}")
    )

"""Kafka source and sink. Requires Spark's ``spark-sql-kafka-0-10`` connector on the classpath."""

from pyspark.sql import DataFrame, SparkSession

from pulseward.relational import project

ENTRIES_PER_BATCH = 5_000_000
_MAX_PARTITIONS = 65_536


def subscribe(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    entries_per_batch: int = ENTRIES_PER_BATCH,
) -> DataFrame:
    """Read a topic as a stream of ``schemas.TOPIC`` entries. A backlog is consumed in bounded micro-batches."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    options["maxOffsetsPerTrigger"] = str(entries_per_batch)
    return from_kafka_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def publish(entries_df: DataFrame, servers: str, topic: str) -> None:
    """Write a batch of entries to a topic with at-least-once delivery."""
    to_kafka_messages(entries_df).write.format("kafka").options(
        topic=topic, **{"kafka.bootstrap.servers": servers}
    ).save()


def from_kafka_messages(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to entries, with IDs that are unique and increasing within each partition."""
    return project(
        messages,
        entry_id=f"`offset` * {_MAX_PARTITIONS} + `partition`",
        msg_key="string(key)",
        msg_value="string(value)",
        published_at="`timestamp`",
    )


def to_kafka_messages(entries_df: DataFrame) -> DataFrame:
    """Convert entries to Kafka sink rows. The message key keeps a patient's messages in one partition."""
    return project(entries_df, key="msg_key", value="msg_value")

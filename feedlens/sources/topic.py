"""The message topic as a source and a sink.

Kafka is the deployed transport.  Where no broker is configured the same
frames are written to, and read from, a folder of Parquet files with the
subscriber's column layout, so every job downstream is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.schemas import FRAME_SCHEMA, TOPIC

# Producer guarantees: wait for all in-sync replicas, retry a failed send three
# times, and keep one request in flight so retries cannot reorder messages.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "1",
}


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = TOPIC,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Subscribe to ``topic`` as a stream of frames (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def read_topic_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream frames landed as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(FRAME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def as_frames(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Keyless frames ``key, value, topic`` for encoded messages."""
    return messages.select(
        F.lit(None).cast("binary").alias("key"), F.col("value"), F.lit(topic).alias("topic")
    )


def publish(
    messages: DataFrame,
    topic: str = TOPIC,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
    partition: int = 0,
) -> None:
    """Publish encoded messages as keyless frames.

    With ``bootstrap_servers`` the frames go to Kafka with the producer
    options above; the write returns after every task has flushed.  Without
    a broker they are appended to ``folder`` as Parquet, with all columns that
    a subscriber sees; ``partition`` should differ between writes to a folder,
    so that partition and offset identify a frame.
    """
    frames = as_frames(messages, topic)
    if bootstrap_servers:
        (
            frames.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .options(**PRODUCER_OPTIONS)
            .save()
        )
        return
    if not folder:
        raise ValueError("publish needs bootstrap_servers or a folder")
    landed = frames.withColumns(
        {
            "partition": F.lit(partition).cast("int"),
            "offset": F.monotonically_increasing_id(),
            "timestamp": F.current_timestamp(),
            "timestampType": F.lit(0),
        }
    )
    landed.write.mode("append").parquet(folder)


def read_published(
    spark: SparkSession,
    topic: str = TOPIC,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Frames as a reader of the topic sees them after a publish."""
    if bootstrap_servers:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
            .select("key", "value", "topic")
        )
    return spark.read.parquet(folder).select("key", "value", "topic")

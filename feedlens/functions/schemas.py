"""Schemas of the records, topic frames and landed responses."""

from pyspark.sql import types as T

TOPIC = "web-data-stream"

# The six fields a producer sends for each record, all nullable.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("producer_timestamp", T.DoubleType()),
        T.StructField("dataset_url", T.StringType()),
    ]
)
RECORD_FIELDS = [f.name for f in RECORD_SCHEMA.fields]

# Columns added by enrichment.
ENRICHED_FIELDS = RECORD_FIELDS + ["processing_timestamp", "latency_seconds", "event_time"]

# Frames as a Kafka subscriber reads them.
FRAME_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One HTTP response of a polling cycle, as landed.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("cycle_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.DoubleType()),
        T.StructField("body", T.StringType()),
    ]
)

# A normalised feed record before it is encoded, with its identity.
FEED_RECORD_COLUMNS = [
    "response_id",
    "cycle_id",
    "pos",
    "source",
    "title",
    "content",
    "timestamp",
    "dataset_url",
]

CORPUS_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

"""Windowed counts and per-source statistics over records and frames.

All of these are single hash aggregations with partial (map-side) aggregation,
so skewed keys such as one hot headline or one dominant source add no shuffle
volume beyond one row per key and map task.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.json import is_object, member
from feedlens.functions.text import char_length, strip_outer_whitespace
from feedlens.functions.time import tumbling, window_bounds


def source_stats(enriched: DataFrame, minutes: int = 5) -> DataFrame:
    """Record count, mean latency and content length statistics per window and source.

    Null content counts as length 0.  A null latency is left out of the mean
    but its record is still counted.  A null source is its own group.
    """
    length = F.coalesce(char_length(F.col("content")), F.lit(0).cast("bigint"))
    return (
        enriched.select("source", "event_time", "latency_seconds", length.alias("content_length"))
        .groupBy(tumbling(F.col("event_time"), minutes).alias("window"), "source")
        .agg(
            F.count("*").alias("record_count"),
            F.avg("latency_seconds").alias("avg_latency"),
            F.avg("content_length").alias("avg_content_length"),
            F.max("content_length").alias("max_content_length"),
            F.min("content_length").alias("min_content_length"),
        )
        .select(
            *window_bounds(),
            "source",
            "record_count",
            "avg_latency",
            "avg_content_length",
            "max_content_length",
            "min_content_length",
        )
    )


def dataset_counts(enriched: DataFrame, minutes: int = 30) -> DataFrame:
    """Records per CSV dataset URL per window."""
    return (
        enriched.filter(F.col("source") == "public_dataset")
        .groupBy("dataset_url", tumbling(F.col("event_time"), minutes).alias("window"))
        .count()
        .select("dataset_url", *window_bounds(), "count")
    )


def window_counts(enriched: DataFrame, source: str, minutes: int = 15) -> DataFrame:
    """Records per window for one source, compared exactly."""
    return (
        enriched.filter(F.col("source") == source)
        .groupBy(tumbling(F.col("event_time"), minutes).alias("window"))
        .count()
        .select(*window_bounds(), "count")
    )


def event_counts(enriched: DataFrame, minutes: int = 5) -> DataFrame:
    """Records with an event time per window, all sources."""
    return (
        enriched.groupBy(tumbling(F.col("event_time"), minutes).alias("window"))
        .count()
        .select(*window_bounds(), "count")
    )


def source_share(stats: DataFrame) -> DataFrame:
    """Each source's share of the records of its window.

    Runs on the aggregated statistics (one row per window and source), so the
    per-window total is a small window function, not a second pass over
    records.
    """
    total = F.sum("record_count").over(Window.partitionBy("window_start"))
    return stats.select(
        "window_start",
        "window_end",
        "source",
        "record_count",
        (F.col("record_count") / total).alias("share"),
    )


def stage_latency(decoded: DataFrame, stall_seconds: float = 600.0) -> DataFrame:
    """Per source: fetch-to-send and send-to-broker delays, clock steps and stalls.

    ``decoded`` needs the record fields and ``broker_time``.  Frames that
    decoded to nothing (all six fields null) are left out.
    """
    fields = ["source", "title", "content", "timestamp", "producer_timestamp", "dataset_url"]
    rows = decoded.filter(reduce(operator.or_, [F.col(c).isNotNull() for c in fields]))
    d = F.col("producer_timestamp") - F.col("timestamp")
    broker_seconds = F.unix_micros(F.col("broker_time")) / F.lit(1_000_000.0)
    return rows.groupBy("source").agg(
        F.count("*").alias("records"),
        F.avg(d).alias("avg_fetch_to_send"),
        F.max(d).alias("max_fetch_to_send"),
        F.count(F.when(d < 0, 1)).alias("clock_back"),
        F.count(F.when(d > stall_seconds, 1)).alias("stalled"),
        F.avg(broker_seconds - F.col("producer_timestamp")).alias("avg_send_to_broker"),
    )


def topic_rate(frames: DataFrame) -> DataFrame:
    """Messages, value bytes and offset range per partition and broker minute."""
    return (
        frames.select(
            "partition",
            F.date_trunc("minute", F.col("timestamp")).alias("minute_start"),
            F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("bytes"),
            "offset",
        )
        .groupBy("partition", "minute_start")
        .agg(
            F.count("*").alias("messages"),
            F.sum("bytes").alias("value_bytes"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )


def title_repeat_counts(enriched: DataFrame, min_records: int = 2) -> DataFrame:
    """(source, title) pairs sent in ``min_records`` or more records."""
    return (
        enriched.filter(F.col("title").isNotNull())
        .groupBy("source", "title")
        .agg(
            F.count("*").alias("records"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .filter(F.col("records") >= min_records)
    )


def dataset_field_profile(enriched: DataFrame) -> DataFrame:
    """Per dataset URL and CSV field: records carrying it, empty values, distinct values.

    Only records whose content is the JSON text of an object take part; the
    content is parsed once, inside a generator, so the not-null filter Spark
    infers for the explode cannot repeat the parse.  Distinct values are counted in two hash aggregations (per value, then per
    field), which keeps a hot field from landing whole in one task.
    """
    parsed = enriched.filter(F.col("source") == "public_dataset").select(
        "dataset_url",
        F.inline(F.array(F.struct(F.when(is_object(F.col("content")), F.from_json("content", "map<string,string>")).alias("_m")))),
    )
    # A repeated name is one field with its last value.
    members = F.transform(F.array_distinct(F.map_keys("_m")), lambda name: F.struct(name.alias("field"), member(F.col("_m"), name).alias("value")))
    fields = parsed.select("dataset_url", F.inline(members))
    per_value = fields.groupBy("dataset_url", "field", "value").agg(
        F.count("*").alias("n"),
    )
    return per_value.groupBy("dataset_url", "field").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("empty"),
        F.count("value").alias("distinct_values"),
    )


KNOWN_SOURCES = ["news_api", "reddit", "wikipedia", "hackernews", "public_dataset"]


def source_name_variants(enriched: DataFrame, known: list[str] = KNOWN_SOURCES) -> DataFrame:
    """Source names that miss a known feed only by case or outer white space.

    Such records fall outside every per-source analysis, which compares names
    exactly.  One row per variant: the known name it stands for, its records
    and the event-time range they cover.
    """
    canonical = F.lower(strip_outer_whitespace(F.col("source")))
    return (
        enriched.filter(F.col("source").isNotNull() & ~F.col("source").isin(known))
        .withColumn("canonical", canonical)
        .filter(F.col("canonical").isin(known))
        .groupBy("source", "canonical")
        .agg(
            F.count("*").alias("records"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def redelivered_messages(decoded: DataFrame) -> DataFrame:
    """Per source: frames, distinct values, frames that repeat an earlier value, most deliveries.

    ``decoded`` needs the raw ``value`` and the decoded ``source``.  Values
    compare by a 256-bit hash of their bytes, so no body is shuffled; frames
    without a value have no bytes to repeat and are left out.  Both steps are
    hash aggregations with partial aggregation, so a value delivered many
    times costs one row per map task.
    """
    valued = decoded.filter(F.col("value").isNotNull()).select("source", F.sha2("value", 256).alias("digest"))
    per_value = valued.groupBy("source", "digest").agg(F.count("*").alias("n"))
    return per_value.groupBy("source").agg(
        F.sum("n").alias("frames"),
        F.count("*").alias("distinct_values"),
        F.sum(F.col("n") - 1).alias("redelivered"),
        F.max("n").alias("max_deliveries"),
    )

"""Message codec and enrichment: topic frames <-> typed records.

These operators are plain projections, so they run unchanged on batch
DataFrames and on streaming ones, and stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.json import documents, is_object
from feedlens.functions.schemas import RECORD_FIELDS, RECORD_SCHEMA
from feedlens.functions.time import (
    DEFAULT_NOW,
    clock_fractional,
    clock_seconds,
    epoch_to_timestamp,
)

WATERMARK_DELAY = "10 minutes"


def decode_messages(frames: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One typed record per frame; no frame is dropped.

    A null, empty, malformed or truncated value, or one that is not a JSON
    object, gives nulls in all six fields; a member of the wrong type nulls
    that field only.  ``keep`` names frame columns carried alongside the
    record.  The frame's own ``timestamp`` (broker append time) is carried as
    ``broker_time`` so it does not clash with the record's fetch time.
    """
    carried = [
        F.col("timestamp").alias("broker_time") if c == "timestamp" else F.col(c) for c in keep
    ]
    names = [c if c != "timestamp" else "broker_time" for c in keep]
    # The parse runs inside a generator so that filters on the decoded fields
    # cannot be pushed below it and re-run the parse once per predicate.
    docs = documents(F.col("value").cast("string"), RECORD_SCHEMA.simpleString())
    parsed = frames.select(*carried, F.inline(F.array(F.struct(docs.alias("_docs")))))
    record = F.when(F.size("_docs") == 1, F.get("_docs", F.lit(0)))
    return parsed.select(*names, *[record[f].alias(f) for f in RECORD_FIELDS])


def enrich_records(
    records: DataFrame,
    now: int | Column | None = DEFAULT_NOW,
    watermark: str | None = WATERMARK_DELAY,
) -> DataFrame:
    """Add processing time, latency and event time to every record.

    ``now`` is the processing clock in whole epoch seconds; ``None`` reads the
    wall clock.  Latency may be negative and is not clamped.  ``event_time``
    is the fetch time to the microsecond, null when the record has none.  A
    watermark is declared on event time; batch plans ignore it.
    """
    clock = clock_seconds(now)
    enriched = records.withColumns(
        {
            "processing_timestamp": clock,
            "latency_seconds": clock.cast("double") - F.col("producer_timestamp"),
            "event_time": epoch_to_timestamp(F.col("timestamp")),
        }
    )
    if watermark:
        enriched = enriched.withWatermark("event_time", watermark)
    return enriched


def decode_and_enrich(
    frames: DataFrame,
    now: int | Column | None = DEFAULT_NOW,
    keep: Sequence[str] = ("partition", "offset"),
    watermark: str | None = WATERMARK_DELAY,
) -> DataFrame:
    """:func:`decode_messages` then :func:`enrich_records`."""
    return enrich_records(decode_messages(frames, keep), now, watermark)


def encode_records(records: DataFrame, send: float | Column | None) -> DataFrame:
    """Stamp ``producer_timestamp`` with the send clock and serialise to JSON.

    ``value`` holds the UTF-8 JSON object of the six record fields; null
    members are left out.  Other columns of ``records`` are kept.
    """
    stamped = records.withColumn("producer_timestamp", clock_fractional(send))
    payload = F.to_json(F.struct(*[F.col(f) for f in RECORD_FIELDS]))
    return stamped.withColumn("value", F.encode(payload, "UTF-8"))


def quarantine_reason(value: Column, decoded_timestamp: Column) -> Column:
    """Why a frame can reach no windowed result, or null when it can.

    ``no_value``: null or zero bytes.  ``not_object``: not exactly one JSON
    object.  ``no_event_time``: an object whose timestamp member is absent,
    null or not a number.  The strict JSON check only runs for frames whose
    timestamp did not decode, which are few.
    """
    return (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit("no_value"))
        .when(decoded_timestamp.isNotNull(), F.lit(None).cast("string"))
        .when(~is_object(value.cast("string")), F.lit("not_object"))
        .otherwise(F.lit("no_event_time"))
    )


def split_quarantine(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split frames into (quarantined with reason, passed on unchanged).

    The value is parsed once, inside a generator, so the filters that split
    the frames cannot re-run the parse.
    """
    columns = frames.columns
    base = frames.withColumnRenamed("timestamp", "_broker_time")
    docs = documents(F.col("value").cast("string"), RECORD_SCHEMA.simpleString())
    parsed = base.select("*", F.inline(F.array(F.struct(docs.alias("_docs")))))
    fetched = F.when(F.size("_docs") == 1, F.get("_docs", F.lit(0))["timestamp"])
    tagged = (
        parsed.withColumn("_reason", quarantine_reason(F.col("value"), fetched))
        .drop("_docs")
        .withColumnRenamed("_broker_time", "timestamp")
    )
    bad = tagged.filter(F.col("_reason").isNotNull()).select(
        "partition",
        "offset",
        F.col("_reason").alias("reason"),
        F.col("value").cast("string").alias("value_text"),
    )
    good = tagged.filter(F.col("_reason").isNull()).select(*columns)
    return bad, good

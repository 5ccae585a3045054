"""Event-time watermark replayed over a topic, to measure late arrivals.

The watermark of a frame is the largest event time among frames appended
strictly earlier.  That is a running maximum in broker-time order.  Instead of
one window over the whole topic (a single task), it is built in three levels:

1. the maximum per broker second, then per broker hour (small tables whose
   size follows the time span, not the data volume);
2. a running maximum over hours, and over the seconds of each hour;
3. a running maximum within each second, over one row per distinct broker time.

The three pieces combine with ``greatest``.  Frames are only aggregated, with
partial aggregation; no window sees them, so a burst in one second does not
land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def running_max_before(
    rows: DataFrame, order_micros: str, value: str, out: str = "watermark"
) -> DataFrame:
    """Add ``out``: the maximum ``value`` over rows with a strictly smaller ``order_micros``."""
    keyed = rows.withColumns(
        {
            "_sec": F.floor(F.col(order_micros) / MICROS),
            "_hour": F.floor(F.col(order_micros) / (3600 * MICROS)),
        }
    )
    per_sec = keyed.groupBy("_hour", "_sec").agg(F.max(value).alias("_sec_max"))
    per_hour = per_sec.groupBy("_hour").agg(F.max("_sec_max").alias("_hour_max"))
    hours_before = per_hour.select(
        "_hour",
        F.max("_hour_max")
        .over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_hours_before"),
    )
    secs_before = (
        per_sec.select(
            "_hour",
            "_sec",
            F.max("_sec_max")
            .over(Window.partitionBy("_hour").orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1))
            .alias("_secs_before"),
        )
        .join(hours_before, "_hour")
        .select("_sec", F.greatest("_hours_before", "_secs_before").alias("_before_sec"))
    )
    in_sec = Window.partitionBy("_sec").orderBy(order_micros).rangeBetween(Window.unboundedPreceding, -1)
    return (
        keyed.withColumn("_in_sec", F.max(value).over(in_sec))
        .join(secs_before, "_sec")
        .withColumn(out, F.greatest("_before_sec", "_in_sec"))
        .drop("_sec", "_hour", "_in_sec", "_before_sec")
    )


def arrival_times(enriched: DataFrame) -> DataFrame:
    """``source, broker_us, event_us`` of every record with an event time.

    ``enriched`` needs ``broker_time``, ``event_time`` and ``source``.
    """
    return enriched.filter(F.col("event_time").isNotNull()).select(
        "source",
        F.unix_micros("broker_time").alias("broker_us"),
        F.unix_micros("event_time").alias("event_us"),
    )


def late_arrival_counts(rows: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Per source: records, late records and the largest lag, from :func:`arrival_times` rows."""
    per_time = running_max_before(rows.groupBy("broker_us").agg(F.max("event_us").alias("event_us")), "broker_us", "event_us")
    counted = rows.groupBy("source", "broker_us", "event_us").agg(F.count("*").alias("n"))
    marked = counted.join(per_time.select("broker_us", "watermark"), "broker_us")
    lag = F.col("watermark") - F.col("event_us")
    late = lag > delay_seconds * MICROS
    return marked.groupBy("source").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late"),
        F.max(F.when(late, lag / F.lit(float(MICROS)))).alias("max_lag_seconds"),
    )

"""Reports that follow the polling cycles: slow feeds and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators import ingest as I
from feedlens.operators.records import decode_messages

SOURCES = [*I.API_FEEDS, I.CSV_FEED]


def fetch_spread(responses: DataFrame) -> DataFrame:
    """Per cycle: seconds between the first and the last fetch, and the feed that came last."""
    fetched = F.col("fetched_at").isNotNull()
    latest_first = F.struct((-F.col("fetched_at")).alias("order"), F.col("feed").isNull().alias("unnamed"), "feed")
    return (
        responses.filter(F.col("cycle_id").isNotNull())
        .groupBy("cycle_id")
        .agg(
            (F.max("fetched_at") - F.min("fetched_at")).alias("fetch_spread"),
            F.min(F.when(fetched, latest_first))["feed"].alias("last_feed"),
        )
    )


def send_delay(cycle_messages: DataFrame) -> DataFrame:
    """Per cycle: its messages with both clocks, and their mean and largest send delay.

    Redelivered copies count once.  They are found by a 256-bit hash of the
    value, so no message body is shuffled.
    """
    decoded = decode_messages(cycle_messages.filter(F.col("cycle_id").isNotNull()), keep=("cycle_id", "value"))
    delays = (
        decoded.select("cycle_id", F.sha2("value", 256).alias("digest"), (F.col("producer_timestamp") - F.col("timestamp")).alias("delay"))
        .filter(F.col("delay").isNotNull())
        .groupBy("cycle_id", "digest")
        .agg(F.min("delay").alias("delay"))
    )
    return delays.groupBy("cycle_id").agg(
        F.count("*").alias("messages"), F.avg("delay").alias("avg_send_delay"), F.max("delay").alias("max_send_delay")
    )


def feed_latency_by_cycle(responses: DataFrame, cycle_messages: DataFrame) -> DataFrame:
    """Fetch spread and send delay of every cycle that landed responses or sent messages."""
    cycles = cycle_messages.select("cycle_id").filter(F.col("cycle_id").isNotNull()).distinct()
    return (
        fetch_spread(responses)
        .join(cycles, "cycle_id", "full")
        .join(send_delay(cycle_messages), "cycle_id", "left")
        .fillna(0, ["messages"])
        .select("cycle_id", "fetch_spread", "last_feed", "messages", "avg_send_delay", "max_send_delay")
    )


def feed_outages(responses: DataFrame, usable: DataFrame) -> DataFrame:
    """Unbroken runs of polling cycles in which a source gave no records.

    The window over a source holds one narrow row per polling cycle, whatever
    the cycle landed; a poll per minute makes half a million rows a year.
    """
    lists, stories = I.api_parts(usable)
    gave = (
        lists.filter(F.size("_entries") > 0).select("cycle_id", "source")
        .unionByName(stories.select("cycle_id", "source"))
        .unionByName(I.ingest_csv(usable).select("cycle_id", "source"))
        .distinct()
        .withColumn("gave", F.lit(1))
    )
    cycles = responses.filter(F.col("cycle_id").isNotNull()).groupBy("cycle_id").agg(F.min("fetched_at").alias("start"))
    polled = cycles.withColumn("source", F.explode(F.array(*map(F.lit, SOURCES)))).join(gave, ["cycle_id", "source"], "left").fillna(0, ["gave"])
    in_order = Window.partitionBy("source").orderBy("start", "cycle_id")
    runs = polled.withColumns(
        {
            "run": F.sum("gave").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "next_start": F.lead("start").over(in_order),
        }
    )
    place = F.struct("start", "cycle_id")
    return (
        runs.filter("gave = 0")
        .groupBy("source", "run")
        .agg(
            F.min_by("cycle_id", place).alias("first_cycle_id"),
            F.min("start").alias("started_at"),
            F.max_by("next_start", place).alias("ended_at"),
            F.count("*").alias("cycles"),
        )
        .drop("run")
    )


SLICE_SECONDS = 3600


def recovered_cycle_ids(cycle_messages: DataFrame, responses: DataFrame) -> DataFrame:
    """``message_id, source, timestamp, cycle_id`` for messages that came without their cycle.

    A message belongs to the cycle of its feed's latest response fetched at or
    before the time it carries.  Both are cut into hours: a window in each hour
    finds that response, and where the hour has none so far, the last one of
    the hours before counts.
    """
    lost = decode_messages(cycle_messages.filter(F.col("cycle_id").isNull()), keep=("message_id",)).select("message_id", "source", "timestamp")
    feed = F.when(F.col("source") == "hackernews", I.ITEM_FEED).otherwise(F.col("source"))
    hour = F.floor(F.col("time") / SLICE_SECONDS)
    asked = lost.select(feed.alias("feed"), F.col("timestamp").alias("time"), "message_id", "source").filter("feed is not null and time is not null").withColumn("hour", hour)
    fetched = responses.groupBy("feed", F.col("fetched_at").alias("time")).agg(F.max("cycle_id").alias("cycle")).withColumn("hour", hour)

    latest = F.max(F.when(F.col("cycle").isNotNull(), F.struct("time", "cycle")))
    both = asked.unionByName(fetched, allowMissingColumns=True)
    # A range frame takes in the responses of the very same time.
    within = both.withColumn("found", latest.over(Window.partitionBy("feed", "hour").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    before = Window.partitionBy("feed").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("feed", "hour").agg(latest.alias("last")).select("feed", "hour", F.max("last").over(before).alias("earlier"))
    found = within.filter("message_id is not null").join(hours, ["feed", "hour"]).select("message_id", F.coalesce("found", "earlier")["cycle"].alias("cycle_id"))
    return lost.join(found, "message_id", "left")

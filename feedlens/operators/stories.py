"""Headlines over time: how long each one circulates and how stories spread over the feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import content_words
from feedlens.operators.components import components
from feedlens.session import new_work_dir

SPREAD_SOURCES = ["news_api", "reddit", "hackernews"]
SHARED_WORDS = 3


def headline_sessions(enriched: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Stretches of time in which a title kept being sent: ``title, started_at, ended_at, records, sources``.

    Neighbouring records of a title more than ``gap_minutes`` apart belong to
    different sessions; ``sources`` counts different non-null sources.
    Records that fall into the same slice of the clock, as long as the gap,
    always share a session.  They are merged before the shuffle, so a headline
    behind a large share of all records reaches the window as a few rows.
    """
    gap, at = gap_minutes * 60 * 1_000_000, F.unix_micros("event_time")
    slices = (
        enriched.filter(F.col("event_time").isNotNull() & F.col("title").isNotNull())
        .groupBy("title", "source", F.floor(at / gap).alias("slice"))
        .agg(F.min(at).alias("start"), F.max(at).alias("end"), F.count("*").alias("records"))
    )
    in_order = Window.partitionBy("title").orderBy("start", "end", "source")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = slices.withColumn("opens", F.when(F.col("start") - reached <= gap, 0).otherwise(1))
    numbered = opens.withColumn("session", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.groupBy("title", "session")
        .agg(
            F.timestamp_micros(F.min("start")).alias("started_at"),
            F.timestamp_micros(F.max("end")).alias("ended_at"),
            F.sum("records").alias("records"),
            F.countDistinct("source").alias("sources"),
        )
        .drop("session")
    )


def _choices(words: Column, of: int) -> Column:
    """A hash of each choice of ``of`` words, in the order of the array."""

    def further(choice: Column) -> Column:
        later = F.slice(words, choice["next"], F.size(words))
        return F.transform(later, lambda w, i: F.struct(F.xxhash64(choice["key"], w).alias("key"), (choice["next"] + i + 1).alias("next")))

    found = F.transform(words, lambda w, i: F.struct(F.xxhash64(w).alias("key"), (i + 2).alias("next")))
    for _ in range(of - 1):
        found = F.flatten(F.transform(found, further))
    return F.transform(found, lambda c: c["key"])


def sets_to_compare(sets: DataFrame, percent: int = 70) -> DataFrame:
    """Pairs ``a, b`` of word sets (``id, words``), among them all that share ``percent`` of their words.

    Words are ordered from rare to frequent.  Sets that are similar enough
    share ``SHARED_WORDS`` of their first words in this order, or as many as
    small sets must share.  A single word is in more and more sets as a table
    grows; few sets have several rare ones in common by chance.
    """
    frequency = sets.select(F.explode("words").alias("word")).groupBy("word").count()
    ranked = (
        sets.select("id", F.explode("words").alias("word"))
        .join(frequency, "word")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("count", "word"))).alias("ranked"))
        .select("id", F.col("ranked.word").alias("words"), F.size("ranked").alias("size"))
    )

    def least(size: Column) -> Column:
        """The size of the smallest partner, and how many words must be shared with any partner."""
        return F.ceil(size * percent / 100).cast("int")

    size, keyed = F.col("size"), []
    for shared in range(1, SHARED_WORDS + 1):
        # The smaller set of a pair decides how many words the key has.
        used = least(least(size)) <= shared if shared < SHARED_WORDS else F.lit(True)
        first = ranked.filter(used & (least(size) >= shared)).select("id", "size", F.slice("words", 1, size - least(size) + shared).alias("first"))
        keyed.append(first.select("id", "size", F.lit(shared).alias("shared"), F.explode(_choices(F.col("first"), shared)).alias("key")))
    keys = reduce(DataFrame.union, keyed)
    larger, smaller = keys.withColumnRenamed("id", "a"), keys.select("shared", "key", F.col("id").alias("b"), F.col("size").alias("b_size"))
    once = (F.col("b_size") < size) | (F.col("b_size") == size) & (F.col("b") < F.col("a"))
    return larger.join(smaller, ["shared", "key"]).filter(once & (F.col("b_size") >= least(size))).select("a", "b").distinct()


def similar_sets(sets: DataFrame, percent: int = 70) -> DataFrame:
    """Pairs ``a, b`` of word sets (``id, words``) that share at least ``percent`` of the words found in either."""
    a, b = (sets.select(F.col("id").alias(side), F.col("words").alias(f"{side}_words")) for side in "ab")
    shared = F.size(F.array_intersect("a_words", "b_words"))
    enough = shared * 100 >= (F.size("a_words") + F.size("b_words") - shared) * percent
    return sets_to_compare(sets, percent).join(a, "a").join(b, "b").filter(enough).select("a", "b")


def story_spread(enriched: DataFrame, percent: int = 70) -> DataFrame:
    """Per story and source: ``story, source, titles, records, first_seen, lag_seconds``.

    Titles are linked when they share ``percent`` of the words found in either,
    whatever their case and order; a story is everything connected by links
    and goes by its first title in code-point order.  ``lag_seconds`` tells how
    long after the first source this one had it.
    """
    spark, folder = enriched.sparkSession, new_work_dir(enriched.sparkSession, "story-spread")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    rows = enriched.filter(F.col("event_time").isNotNull() & F.col("source").isin(SPREAD_SOURCES))
    seen = rows.groupBy("source", "title").agg(F.count("*").alias("records"), F.min("event_time").alias("first_seen"))
    words = F.array_sort(F.array_distinct(F.filter(content_words(F.col("title")), lambda w: w != "")))
    titles = stored(seen.withColumn("words", words).filter(F.size("words") > 0), "titles")
    sets = stored(titles.select("words").distinct().select(F.monotonically_increasing_id().alias("id"), "words"), "sets")
    found = components(stored(similar_sets(sets, percent), "links"))
    grouped = sets.join(found, F.col("id") == F.col("node"), "left").select("words", F.coalesce("component", "id").alias("group"))
    per_source = titles.join(grouped, "words").groupBy("group", "source").agg(
        F.min("title").alias("title"), F.count("*").alias("titles"), F.sum("records").alias("records"), F.min("first_seen").alias("first_seen")
    )
    story = Window.partitionBy("group")
    lag = (F.unix_micros("first_seen") - F.unix_micros(F.min("first_seen").over(story))) / 1_000_000
    return per_source.select(F.min("title").over(story).alias("story"), "source", "titles", "records", "first_seen", lag.alias("lag_seconds"))

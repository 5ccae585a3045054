"""Windowed term counts over enriched records.

Each counter explodes tokens and groups by (event-time window, token).  Spark
aggregates partially before the shuffle, so a hot word costs one row per map
task, not one per occurrence.  Sorting is optional: a streaming query may only
sort in complete mode, and downstream joins do not need it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import CONTENT_STOP_WORDS, content_words, space_tokens
from feedlens.functions.time import tumbling, window_bounds

API_SOURCES = ["news_api", "reddit", "wikipedia", "hackernews"]


def _count_tokens(
    records: DataFrame,
    tokens: Column,
    minutes: int,
    word_col: str,
    min_length: int | None,
    stop_words: Sequence[str] = (),
) -> DataFrame:
    exploded = records.select(F.col("event_time"), F.explode(tokens).alias(word_col))
    if min_length is not None:
        exploded = exploded.filter(F.length(word_col) >= min_length)
    if stop_words:
        exploded = exploded.filter(~F.col(word_col).isin(list(stop_words)))
    return exploded.groupBy(tumbling(F.col("event_time"), minutes).alias("window"), word_col).count()


def content_terms(enriched: DataFrame, minutes: int = 10, sort: bool = True) -> DataFrame:
    """Content word counts per window over all sources, without stop words.

    Content is lower-cased and split at runs of ASCII white space; words of
    four or more characters that are not stop words are counted.
    """
    rows = enriched.filter(F.col("content").isNotNull() & (F.length("content") > 0))
    counts = _count_tokens(
        rows, content_words(F.col("content")), minutes, "words", 4, CONTENT_STOP_WORDS
    ).select(*window_bounds(), "words", "count")
    if sort:
        counts = counts.orderBy("window_start", F.desc("count"), "words")
    return counts


def title_terms(
    enriched: DataFrame,
    source: str,
    minutes: int = 15,
    min_length: int | None = 4,
    sort: bool = True,
) -> DataFrame:
    """Title token counts for one source, split at single spaces, case kept.

    ``min_length=None`` keeps every token, the empty ones included.
    """
    rows = enriched.filter(F.col("source") == source).select("title", "event_time")
    counts = _count_tokens(
        rows, space_tokens(F.col("title")), minutes, "title_words", min_length
    ).select("title_words", *window_bounds(), "count")
    if sort:
        counts = counts.orderBy(F.desc("count"), "window_start", "title_words")
    return counts


def title_content_terms(
    enriched: DataFrame, source: str = "reddit", minutes: int = 15, sort: bool = True
) -> DataFrame:
    """Counts of words of title, a space and content, split at single spaces.

    A record whose title or content is null contributes nothing.
    """
    rows = enriched.filter(F.col("source") == source).select("title", "content", "event_time")
    text = F.concat(F.col("title"), F.lit(" "), F.col("content"))
    counts = _count_tokens(rows, space_tokens(text), minutes, "words", 4).select(
        "words", *window_bounds(), "count"
    )
    if sort:
        counts = counts.orderBy(F.desc("count"), "window_start", "words")
    return counts


def news_title_terms(enriched: DataFrame, sort: bool = True) -> DataFrame:
    """news_api title words of 4+ characters per 15-minute window."""
    return title_terms(enriched, "news_api", sort=sort)


def hackernews_title_terms(enriched: DataFrame, sort: bool = True) -> DataFrame:
    """hackernews title words of 4+ characters per 15-minute window."""
    return title_terms(enriched, "hackernews", sort=sort)


def reddit_terms(enriched: DataFrame, sort: bool = True) -> DataFrame:
    """reddit title-plus-body words of 4+ characters per 15-minute window."""
    return title_content_terms(enriched, "reddit", sort=sort)


def wikipedia_title_terms(enriched: DataFrame, sort: bool = True) -> DataFrame:
    """Every wikipedia title token, empty ones included, per 15-minute window."""
    return title_terms(enriched, "wikipedia", min_length=None, sort=sort)


def top_terms_per_window(terms: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent terms of each window, ties by word.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a window with millions of terms ships at most ``k`` rows
    per map task.
    """
    w = Window.partitionBy("window_start").orderBy(F.desc("count"), F.asc("words"))
    return (
        terms.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("window_start", "window_end", "rank", "words", "count")
    )


def rising_terms(
    terms: DataFrame, minutes: int = 10, min_count: int = 5, factor: int = 3
) -> DataFrame:
    """Terms whose count at least ``factor``-folds from the previous window.

    The previous count is looked up with an equi-join on (window start, word),
    0 when the term had no row there.
    """
    step = minutes * 60
    previous = terms.select(
        (F.col("window_start") + step).alias("window_start"),
        "words",
        F.col("count").alias("prev_count"),
    )
    return (
        terms.filter(F.col("count") >= min_count)
        .join(previous, ["window_start", "words"], "left")
        .withColumn("prev_count", F.coalesce("prev_count", F.lit(0)).cast("bigint"))
        .filter(F.col("count") >= F.col("prev_count") * factor)
        .select("window_start", "window_end", "words", "count", "prev_count")
    )


def shared_title_terms(
    enriched: DataFrame, minutes: int = 15, sources: Sequence[str] = API_SOURCES
) -> DataFrame:
    """Title words used by at least two of ``sources`` in the same window.

    Counted per (window, word, source) first, so the second aggregation sees
    at most one row per source and stays small whatever the skew.
    """
    rows = enriched.filter(F.col("source").isin(list(sources))).select(
        "source", "title", "event_time"
    )
    exploded = rows.select(
        "source", "event_time", F.explode(space_tokens(F.col("title"))).alias("title_words")
    ).filter(F.length("title_words") >= 4)
    per_source = exploded.groupBy(
        tumbling(F.col("event_time"), minutes).alias("window"), "title_words", "source"
    ).count()
    return (
        per_source.groupBy("window", "title_words")
        .agg(F.count("*").cast("int").alias("sources"), F.sum("count").alias("count"))
        .filter(F.col("sources") >= 2)
        .select(*window_bounds(), "title_words", "sources", "count")
    )

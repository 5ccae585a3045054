"""Reports on ingestion: what each cycle yields and why responses yield nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.json import is_document
from feedlens.operators import ingest as I
from feedlens.session import bounded_broadcast


def cycle_record_counts(
    responses: DataFrame, usable: DataFrame, threshold: int = I.FALLBACK_BELOW, limit: int = I.SAMPLE_LIMIT
) -> DataFrame:
    """Per polling cycle: API and CSV records, whether the fallback applies, how many are sent."""
    cycles = responses.select("cycle_id").distinct()
    api = I.api_counts(usable)
    csv = I.ingest_csv(usable).groupBy("cycle_id").agg(F.count("*").alias("csv_records"))
    counts = (
        cycles.join(api, "cycle_id", "left")
        .join(csv, "cycle_id", "left")
        .fillna(0, ["api_records", "csv_records"])
        .withColumn("fallback", F.col("api_records") < threshold)
    )
    candidates = F.col("api_records") + F.when(F.col("fallback"), F.col("csv_records")).otherwise(0)
    return counts.select(
        "cycle_id",
        "api_records",
        "csv_records",
        "fallback",
        candidates.alias("candidates"),
        F.least(candidates, F.lit(limit).cast("bigint")).alias("sent"),
    )


def _missing_key() -> Column:
    """An entry of a news, reddit or wikipedia list lacks a required key."""
    body = F.col("body")
    news = I.parse_body(body, I.NEWS_BODY)["articles"]
    children = I.parse_body(body, I.REDDIT_BODY)["data"]["children"]
    posts = F.transform(children, lambda c: c["data"])
    changes = I.parse_body(body, I.WIKIPEDIA_BODY)["query"]["recentchanges"]
    feed = F.col("feed")
    return (
        F.when(feed == "news_api", news.isNotNull() & ~I.has_keys(news, "title", "description"))
        .when(feed == "reddit", children.isNotNull() & ~I.has_keys(posts, "title", "selftext"))
        .when(feed == "wikipedia", changes.isNotNull() & ~I.has_keys(changes, "title"))
        .otherwise(F.lit(False))
    )


def feed_failure_report(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every landed response (story items aside) that gave no record, with the first reason.

    Reasons, in order: ``timeout``, ``http_error``, ``unknown_feed``,
    ``bad_json``, ``missing_key``, ``bad_item``, ``empty``.
    """
    usable = I.answered_responses(responses, feeds)
    produced = (
        I.union_feeds(usable)
        .select("response_id")
        .unionByName(I.ingest_csv(usable).select("response_id"))
        .distinct()
    )
    matched = I.matched_stories(usable)
    bad_item_lists = (
        matched.filter((F.col("status") == 200) & F.col("item").isNull())
        .select("response_id")
        .distinct()
        .withColumn("_bad_item", F.lit(True))
    )
    known = I.known_feeds(feeds).withColumn("_known", F.lit(True))
    candidates = (
        I.distinct_responses(responses)
        .filter(F.col("feed") != I.ITEM_FEED)
        .join(produced, "response_id", "left_anti")
        .join(bounded_broadcast(known, I.CATALOGUE_MAX_ROWS), "feed", "left")
        .join(bad_item_lists, "response_id", "left")
    )
    status = F.col("status")
    is_api = F.col("feed").isin(I.API_FEEDS)
    reason = (
        F.when(status.isNull(), "timeout")
        .when(status >= 400, "http_error")
        .when(F.col("_known").isNull(), "unknown_feed")
        .when(is_api & (F.col("body").isNull() | ~is_document(F.col("body"))), "bad_json")
        .when(_missing_key(), "missing_key")
        .when(F.col("_bad_item").isNotNull(), "bad_item")
        .otherwise("empty")
    )
    return candidates.select("response_id", "cycle_id", "feed", reason.alias("reason"))


def hackernews_item_misses(usable: DataFrame, limit: int = I.STORY_LIMIT) -> DataFrame:
    """Per story-list response: stories found, failed, never landed, and item rows ignored.

    ``ignored`` is the cycle's distinct item responses minus those whose item
    id is among this list's first ``limit`` ids; both sides are equi-joins on
    (cycle, item id), so no pairs of lists and items are formed.
    """
    lists = I.story_lists(usable).select(
        "response_id", "cycle_id", F.least(F.size("_ids"), F.lit(limit)).cast("int").alias("listed")
    )
    matched = I.matched_stories(usable, limit)
    landed = F.col("item_response_id").isNotNull()
    per_list = matched.groupBy("response_id").agg(
        F.count(F.when(landed & (F.col("status") == 200), 1)).cast("int").alias("found"),
        F.count(F.when(landed & ~F.coalesce(F.col("status") == 200, F.lit(False)), 1))
        .cast("int")
        .alias("failed"),
        F.count(F.when(~landed, 1)).cast("int").alias("not_landed"),
    )
    items = usable.filter(F.col("feed") == I.ITEM_FEED).select(
        "cycle_id", "item_id", F.col("response_id").alias("item_response_id")
    )
    items_per_cycle = items.groupBy("cycle_id").agg(F.count("*").alias("_items"))
    listed_ids = I.story_positions(usable, limit).select("response_id", "cycle_id", "item_id").distinct()
    among = (
        listed_ids.join(items, ["cycle_id", "item_id"])
        .groupBy("response_id")
        .agg(F.countDistinct("item_response_id").alias("_among"))
    )
    return (
        lists.join(per_list, "response_id", "left")
        .join(items_per_cycle, "cycle_id", "left")
        .join(among, "response_id", "left")
        .fillna(0, ["found", "failed", "not_landed", "_items", "_among"])
        .select(
            "response_id",
            "cycle_id",
            "listed",
            "found",
            "failed",
            "not_landed",
            (F.col("_items") - F.col("_among")).cast("int").alias("ignored"),
        )
    )

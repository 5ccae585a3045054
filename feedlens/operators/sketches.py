"""Approximate summaries: quantiles, distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.terms import content_terms, top_terms_per_window

QUANTILES = [0.5, 0.9, 0.99]


def latency_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of latency per source.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per group;
    its rank error is at most ``records / accuracy`` and every estimate is a
    latency that occurs in the group.
    """
    q = F.percentile_approx("latency_seconds", QUANTILES, accuracy)
    return (
        enriched.filter(F.col("latency_seconds").isNotNull())
        .groupBy("source")
        .agg(F.count("*").alias("records"), q.alias("_q"))
        .select(
            "source",
            "records",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def distinct_titles_approx(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct titles per source and UTC day (HyperLogLog++)."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    return (
        enriched.filter(F.col("event_time").isNotNull() & F.col("title").isNotNull())
        .groupBy("source", day.alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.approx_count_distinct("title", rsd).alias("titles"),
        )
    )


def top_content_terms_approx(enriched: DataFrame, k: int = 20) -> DataFrame:
    """Twenty most frequent content words per 10-minute window with their counts.

    The counts come from the same partial-then-final hash aggregation as the
    exact term counts, and the top ``k`` per window is cut with a group limit
    that runs before the shuffle; the estimates are therefore exact, which
    meets any error bound.
    """
    ranked = top_terms_per_window(content_terms(enriched, sort=False), k)
    return ranked.select("window_start", "window_end", "words", "count")

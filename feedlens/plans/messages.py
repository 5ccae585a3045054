"""Batch jobs over the message topic, each taking ``(spark, data_dir)``.

Every job reads the whole ``messages`` table from ``data_dir``, decodes and
enriches it with a fixed processing clock (so results repeat) and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.time import DEFAULT_NOW
from feedlens.operators import bursts, records, related, sketches, stats, stories, terms, watermark
from feedlens.operators.dispatch import analyze_by_source
from feedlens.sources.tables import read_messages, read_table, spread
from feedlens.session import checkpoint_root, new_work_dir


def enriched_messages(spark: SparkSession, data_dir: str, now: int | None = DEFAULT_NOW) -> DataFrame:
    """Every topic frame decoded and enriched with the processing clock ``now``."""
    return records.decode_and_enrich(read_messages(spark, data_dir), now)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message as partition, offset and the six typed record fields."""
    return records.decode_messages(read_messages(spark, data_dir))


def enrich_records(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Decoded records plus processing time, latency and event time."""
    return enriched_messages(spark, data_dir, now)


def content_terms(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Content word counts per 10-minute window over all sources."""
    return terms.content_terms(enriched_messages(spark, data_dir, now))


def source_stats(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Count, mean latency and content length statistics per 5-minute window and source."""
    return stats.source_stats(enriched_messages(spark, data_dir, now))


def news_title_terms(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """news_api title words (single-space split, case kept, 4+ characters) per 15-minute window."""
    return terms.news_title_terms(enriched_messages(spark, data_dir, now))


def hackernews_title_terms(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """hackernews title words (single-space split, case kept, 4+ characters) per 15-minute window."""
    return terms.hackernews_title_terms(enriched_messages(spark, data_dir, now))


def reddit_terms(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Words of reddit title, a space and body per 15-minute window; null title or body adds nothing."""
    return terms.reddit_terms(enriched_messages(spark, data_dir, now))


def wikipedia_title_terms(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Every wikipedia title token, empty ones included, per 15-minute window."""
    return terms.wikipedia_title_terms(enriched_messages(spark, data_dir, now))


def dataset_counts(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Records per CSV dataset URL per 30-minute window."""
    return stats.dataset_counts(enriched_messages(spark, data_dir, now))


def other_source_counts(
    spark: SparkSession, data_dir: str, source: str = "blog", now: int = DEFAULT_NOW
) -> DataFrame:
    """15-minute record counts of one named source outside the API feeds and datasets."""
    return stats.window_counts(enriched_messages(spark, data_dir, now), source)


def source_analysis(
    spark: SparkSession, data_dir: str, source: str = "news_api", now: int = DEFAULT_NOW
) -> DataFrame:
    """The per-source analysis chosen by ``source``."""
    return analyze_by_source(enriched_messages(spark, data_dir, now), source)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames that can reach no windowed result, with the reason.

    Both parts are written to tables of their own under the checkpoint root:
    ``bad`` with the reasons, which is returned, and ``good`` with all other
    frames unchanged (see :func:`feedlens.operators.records.split_quarantine`).
    """
    bad, good = records.split_quarantine(read_messages(spark, data_dir))
    path = new_work_dir(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(f"{path}/bad")
    good.write.mode("errorifexists").parquet(f"{path}/good")
    return spark.read.parquet(f"{path}/bad")


def topic_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and bytes per topic partition and broker minute."""
    return stats.topic_rate(read_table(spark, data_dir, "messages"))


def stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source delays between fetch, send and broker append."""
    decoded = records.decode_messages(read_messages(spark, data_dir), keep=("timestamp",))
    return stats.stage_latency(decoded)


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, how many frames repeat a value delivered before (same bytes, new offset)."""
    decoded = records.decode_messages(read_messages(spark, data_dir), keep=("value",))
    return stats.redelivered_messages(decoded)


def late_arrivals(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Per source, records more than 10 minutes behind the running event-time watermark.

    The watermark replay reads the arrival times twice (per-second maxima and
    the row-level running maximum).  The narrow (source, broker time, event
    time) rows are checkpointed to the shared checkpoint folder first, so the
    topic is decoded once and the lineage is cut.
    """
    enriched = records.decode_and_enrich(
        read_messages(spark, data_dir), now, keep=("timestamp",), watermark=None
    )
    checkpoint_root(spark)
    arrivals = watermark.arrival_times(enriched).checkpoint(eager=True)
    return watermark.late_arrival_counts(arrivals)


def title_repeat_counts(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """(source, title) pairs sent two or more times, with first and last event time."""
    return stats.title_repeat_counts(enriched_messages(spark, data_dir, now))


def source_name_variants(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Source names that differ from a known feed only by case or outer white space."""
    return stats.source_name_variants(enriched_messages(spark, data_dir, now))


def dataset_field_profile(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Per dataset URL and CSV field: records carrying it, empty values, distinct values."""
    return stats.dataset_field_profile(enriched_messages(spark, data_dir, now))


def top_terms_per_window(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """The 20 most frequent content words of each 10-minute window."""
    counts = terms.content_terms(enriched_messages(spark, data_dir, now), sort=False)
    return terms.top_terms_per_window(counts)


def shared_title_terms(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Title words used by at least two API feeds in the same 15-minute window."""
    return terms.shared_title_terms(enriched_messages(spark, data_dir, now))


def rising_content_terms(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Content words whose count at least triples from one 10-minute window to the next."""
    counts = terms.content_terms(enriched_messages(spark, data_dir, now), sort=False)
    return terms.rising_terms(counts)


def source_share(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Each source's share of the records of its 5-minute window."""
    return stats.source_share(stats.source_stats(enriched_messages(spark, data_dir, now)))


def latency_quantiles(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Approximate median, 90th and 99th percentile latency per source."""
    return sketches.latency_quantiles(enriched_messages(spark, data_dir, now))


def top_content_terms_approx(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Twenty most frequent content words per 10-minute window with their counts."""
    return sketches.top_content_terms_approx(enriched_messages(spark, data_dir, now))


def distinct_titles_approx(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Approximate distinct titles per source and UTC day."""
    return sketches.distinct_titles_approx(enriched_messages(spark, data_dir, now))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over all document texts, each text one line."""
    from feedlens.operators.words import word_count

    texts = spread(read_table(spark, data_dir, "documents").select(F.col("text").alias("line")))
    return word_count(texts)


def headline_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken stretches of time in which each headline kept being sent."""
    return stories.headline_sessions(enriched_messages(spark, data_dir))


def story_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines that tell one story in different words, and how far each feed lags behind the first."""
    return stories.story_spread(enriched_messages(spark, data_dir))


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five news articles that match the words of each Hacker News title best."""
    return related.related_articles(decode_messages(spark, data_dir))


def term_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a content word is used far more than usual."""
    path = new_work_dir(spark, "term-counts")
    counts = terms.content_terms(enriched_messages(spark, data_dir), sort=False)
    counts.write.parquet(path)
    return bursts.term_bursts(spark.read.schema(counts.schema).parquet(path))

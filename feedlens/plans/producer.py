"""Batch jobs of the feed producer, each taking ``(spark, data_dir)``.

They read the landed ``responses`` and the ``feeds`` catalogue and rebuild what
the producer sends: usable responses, normalised records per feed, the CSV
fallback, the per-cycle sample and the encoded, published messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.schemas import TOPIC
from feedlens.functions.time import DEFAULT_SEND
from feedlens.operators import cycles, feed_reports
from feedlens.operators import ingest as I
from feedlens.operators.records import encode_records
from feedlens.session import checkpoint_root, new_work_dir
from feedlens.sources import topic as topic_io
from feedlens.sources.tables import read_feeds, read_responses, read_table

DEFAULT_SEED = 20260302


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered responses of enabled feeds; the ingest operators check JSON as they parse."""
    return I.answered_responses(read_responses(spark, data_dir), read_feeds(spark, data_dir))


def usable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses that can yield records, one row per response id."""
    return I.usable_responses(read_responses(spark, data_dir), read_feeds(spark, data_dir))


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per article of each usable news response."""
    return I.ingest_news(_usable(spark, data_dir))


def ingest_reddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per post of each usable reddit listing."""
    return I.ingest_reddit(_usable(spark, data_dir))


def ingest_wikipedia(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per recent change of each usable wikipedia response."""
    return I.ingest_wikipedia(_usable(spark, data_dir))


def ingest_hackernews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per story found among the first 20 listed ids of each cycle."""
    return I.ingest_hackernews(_usable(spark, data_dir))


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per well-formed line of each usable CSV response."""
    return I.ingest_csv(_usable(spark, data_dir))


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the four API feeds together, duplicates kept."""
    return I.union_feeds(_usable(spark, data_dir))


def filled_records(usable: DataFrame) -> DataFrame:
    """Fallback-filled records, with the parsed API parts checkpointed first.

    The CSV fallback needs the per-cycle API counts and the API records
    themselves; checkpointing the parsed list entries and story records (far
    narrower than the bodies) into the shared checkpoint folder lets both
    read them instead of parsing every body twice.
    """
    checkpoint_root(usable.sparkSession)
    lists, stories = I.api_parts(usable)
    return I.fallback_fill(usable, parts=(lists.checkpoint(), stories.checkpoint()))


def fallback_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """API records plus all CSV records of cycles with fewer than 10 API records."""
    return filled_records(_usable(spark, data_dir))


def sample_cycle(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """At most 50 seeded, uniformly chosen records per cycle."""
    return I.sample_cycle(filled_records(_usable(spark, data_dir)), seed=seed)


def encode_messages(spark: SparkSession, data_dir: str, send: float = DEFAULT_SEND) -> DataFrame:
    """Every fallback-filled record stamped with the send clock and encoded as UTF-8 JSON."""
    encoded = encode_records(filled_records(_usable(spark, data_dir)), send)
    return encoded.select("source", "response_id", "pos", "value")


def publish_messages(
    spark: SparkSession,
    data_dir: str,
    send: float = DEFAULT_SEND,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Publish every encoded record to the topic and return the frames a reader sees."""
    folder = folder or (None if bootstrap_servers else new_work_dir(spark, "topic"))
    messages = encode_messages(spark, data_dir, send)
    topic_io.publish(messages, TOPIC, bootstrap_servers, folder)
    return topic_io.read_published(spark, TOPIC, bootstrap_servers, folder)


def produce(usable: DataFrame, send: float | None, seed: int, materialize: bool = False) -> DataFrame:
    """Candidates with fallback, a seeded sample of at most 50 per cycle, encoded.

    ``materialize`` checkpoints the parsed API parts first (see
    :func:`filled_records`); a micro-batch of a few cycles does not need it.
    """
    candidates = filled_records(usable) if materialize else I.fallback_fill(usable)
    return encode_records(I.sample_cycle(candidates, seed=seed), send)


def feed_producer_job(
    spark: SparkSession,
    data_dir: str,
    send: float = DEFAULT_SEND,
    seed: int = DEFAULT_SEED,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Whole producer: landed responses to published topic messages.

    Drops unusable responses, normalises the five feed bodies, adds the CSV
    fallback to cycles under ten API records, samples at most fifty records
    per cycle, stamps the send time, encodes JSON and publishes keyless
    frames (to Kafka, or to a folder when no broker is given).
    """
    folder = folder or (None if bootstrap_servers else new_work_dir(spark, "topic"))
    topic_io.publish(
        produce(_usable(spark, data_dir), send, seed, materialize=True), TOPIC, bootstrap_servers, folder
    )
    return topic_io.read_published(spark, TOPIC, bootstrap_servers, folder)


def cycle_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cycle: API and CSV records, whether the fallback applies, how many are sent."""
    responses = read_responses(spark, data_dir)
    return feed_reports.cycle_record_counts(responses, _usable(spark, data_dir))


def feed_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that gave no record, with the first reason that applies."""
    return feed_reports.feed_failure_report(read_responses(spark, data_dir), read_feeds(spark, data_dir))


def hackernews_item_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per story list: stories found, failed, never landed, and item rows ignored."""
    return feed_reports.hackernews_item_misses(_usable(spark, data_dir))


def feed_latency_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per polling cycle: spread of its fetch times, slowest feed, and send delay of its messages."""
    return cycles.feed_latency_by_cycle(read_responses(spark, data_dir), read_table(spark, data_dir, "cycle_messages"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of polling cycles in which a source gave no records, with start, end and length."""
    return cycles.feed_outages(read_responses(spark, data_dir), _usable(spark, data_dir))


def recovered_cycle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polling cycle of every message that arrived without one, from the fetch time it carries."""
    return cycles.recovered_cycle_ids(read_table(spark, data_dir, "cycle_messages"), read_responses(spark, data_dir))

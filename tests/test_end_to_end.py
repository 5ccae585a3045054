"""From landed responses to published frames, through the stream job, to the
windowed results and the archive."""

from pyspark.sql import functions as F

from feedlens.operators import records, stats, terms
from feedlens.plans import producer
from feedlens.session import new_work_dir
from feedlens.sources.archive import read_archive
from feedlens.sources.topic import read_topic_folder
from feedlens.streaming import processor

SEND = 1773014400.25
NOW = 1773014500


def test_responses_to_results_and_archive(spark, sf01):
    topic_dir = new_work_dir(spark, "e2e-topic")
    frames = producer.feed_producer_job(spark, sf01, send=SEND, folder=topic_dir)
    sent = frames.count()
    assert sent > 0

    # the producer's laws: per cycle min(50, n) messages, each a distinct candidate of that cycle
    decoded = records.decode_messages(frames.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)))
    assert decoded.filter(F.col("producer_timestamp") != SEND).count() == 0
    candidates = producer.fallback_fill(spark, sf01)
    per_cycle = candidates.groupBy("cycle_id").count()
    expected = per_cycle.select(F.sum(F.least("count", F.lit(50)))).first()[0]
    assert sent == expected
    assert decoded.select(*records.RECORD_FIELDS).distinct().count() == sent

    # the stream job over the published folder
    work = new_work_dir(spark, "e2e-stream")
    enriched = processor.enriched_stream(read_topic_folder(spark, topic_dir), now=NOW)
    queries = processor.start_query_set(
        enriched, f"{work}/checkpoints", f"{work}/archive", results_root=f"{work}/results",
        names=["stats_analysis", "text_analysis"],
    )
    processor.drain_and_stop(queries, sent, 600)

    archived = read_archive(spark, f"{work}/archive")
    assert archived.count() == sent
    assert archived.filter(F.col("latency_seconds") != NOW - SEND).count() == 0

    batch = records.enrich_records(decoded, now=NOW)
    got_stats = spark.read.parquet(f"{work}/results/stats_analysis")
    assert got_stats.agg(F.sum("record_count")).first()[0] == sent
    assert got_stats.exceptAll(stats.source_stats(batch)).count() == 0
    got_terms = spark.read.parquet(f"{work}/results/text_analysis")
    assert got_terms.exceptAll(terms.content_terms(batch, sort=False)).count() == 0
    assert terms.content_terms(batch, sort=False).exceptAll(got_terms).count() == 0

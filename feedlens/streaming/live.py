"""The live system: a producer over any stream of responses, and the processor of what it publishes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.schemas import FRAME_SCHEMA, RESPONSE_SCHEMA
from feedlens.operators import ingest
from feedlens.plans.producer import DEFAULT_SEED, produce
from feedlens.session import move_folder, new_work_dir, path_exists
from feedlens.sources.archive import read_archive
from feedlens.sources.tables import read_feeds, read_responses
from feedlens.sources.topic import publish, read_topic_folder
from feedlens.streaming import processor
from feedlens.streaming.replay import land_slices

SLICES = 4
TIMEOUT_SECONDS = 1800


def start_producer(
    responses: DataFrame,
    feeds: DataFrame,
    checkpoint: str,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
    send: float | None = None,
    seed: int = DEFAULT_SEED,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish the messages of every micro-batch of ``responses``, to a broker or to ``folder``.

    ``responses`` is any stream with the columns of landed responses; the
    responses of one polling cycle must arrive together.

    In a folder, each batch has a subfolder of its own.  It is written beside
    the folder and moved there once it is whole, so a stop at any point
    neither loses a message nor repeats one.  This needs a file system that
    renames folders in one step.  A broker may get the batch twice at which
    the producer was stopped.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        session, messages = batch.sparkSession, produce(ingest.answered_responses(batch, feeds), send, seed)
        if not folder:
            publish(messages, bootstrap_servers=bootstrap_servers)
            return
        own, written = f"{folder}/batch-{batch_id}", f"{folder}-unpublished/{uuid.uuid4().hex}"
        if not path_exists(session, own):
            publish(messages, folder=written, partition=batch_id)
            move_folder(session, written, own)

    return (
        responses.writeStream.queryName("feed_producer")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .foreachBatch(publish_batch)
        .start()
    )


def live_feed_job(spark: SparkSession, data_dir: str, now: int | None = None, send: float | None = None) -> DataFrame:
    """Producer and processor together over arriving responses; returns the archive.

    Responses arrive in slices of whole polling cycles.  The producer restarts
    from its checkpoint for each slice and publishes to a message folder.  The
    processor's seven windowed results and its archive read that folder while
    the later slices are published, and stop once they have read it all.
    """
    work = new_work_dir(spark, "live-feeds")
    topic, landing, feeds = f"{work}/topic", f"{work}/responses", read_feeds(spark, data_dir)
    queries: list[StreamingQuery] = []
    try:
        for _ in land_slices(read_responses(spark, data_dir), landing, "cycle_id", SLICES):
            arriving = spark.readStream.schema(RESPONSE_SCHEMA).parquet(landing)
            producer = start_producer(arriving, feeds, f"{work}/producer", folder=topic, send=send, trigger={"availableNow": True})
            if not producer.awaitTermination(TIMEOUT_SECONDS):
                producer.stop()
                raise TimeoutError("the producer did not finish its responses in time")
            if not queries:
                frames = read_topic_folder(spark, f"{topic}/*")
                queries = processor.start_query_set(processor.enriched_stream(frames, now), f"{work}/processor", f"{work}/archive", f"{work}/results")
    except BaseException:
        for query in queries:
            query.stop()
        raise
    processor.drain_and_stop(queries, spark.read.schema(FRAME_SCHEMA).parquet(f"{topic}/*").count(), TIMEOUT_SECONDS)
    return read_archive(spark, f"{work}/archive")

"""Streaming jobs run over landed tables, each taking ``(spark, data_dir)``.

Each job replays its table as a file stream (see :mod:`feedlens.streaming.replay`),
runs the same streaming plan the live job runs, waits until the backlog is
processed and returns what its sink holds, read back as a batch DataFrame.
Checkpoints, sinks and landings live under the session's checkpoint root.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.schemas import CORPUS_LINE_SCHEMA, RESPONSE_SCHEMA
from feedlens.functions.time import DEFAULT_NOW, DEFAULT_SEND
from feedlens.operators import stats
from feedlens.operators.records import WATERMARK_DELAY, decode_and_enrich
from feedlens.operators.words import word_count
from feedlens.session import new_work_dir
from feedlens.sources.archive import compact_archive, read_archive
from feedlens.sources.tables import read_feeds, read_messages, read_responses, read_table
from feedlens.sources.topic import read_topic_folder
from feedlens.streaming import processor
from feedlens.streaming.delivery import cycle_delivery
from feedlens.streaming.live import start_producer
from feedlens.streaming.processor import RESULTS, StreamResult
from feedlens.streaming.replay import land_slices, stream_table
from feedlens.streaming.unique import unique_messages

SLICES = 4
TIMEOUT_SECONDS = 1800
RESTART_CUT = "2026-03-05 12:00:00"
MAX_AHEAD = "interval 1 day"


def _await(query: StreamingQuery, timeout: int = TIMEOUT_SECONDS) -> None:
    if not query.awaitTermination(timeout):
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not finish in {timeout} s")
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {query.exception()}")


def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "messages", read_table(spark, data_dir, "messages").schema)


def run_result(
    spark: SparkSession,
    data_dir: str,
    result: StreamResult,
    now: int | None = DEFAULT_NOW,
    output_mode: str = "complete",
    timed: bool = True,
) -> DataFrame:
    """Run one windowed result over the landed topic and return its final output.

    ``timed`` keeps the result's own processing-time trigger and stops once
    the whole backlog is consumed; otherwise the topic arrives in slices of
    broker time, one micro-batch each.  In complete mode the output
    is the last emitted result (sorted as emitted); in update and append mode
    it is every emitted row with its ``batch_id``.
    """
    work = new_work_dir(spark, f"stream-{result.name}")
    if output_mode != "complete":
        return _run_bounded_state(spark, data_dir, result, now, output_mode, work)

    def start(frames: DataFrame, **trigger) -> StreamingQuery:
        return processor.start_result(
            processor.enriched_stream(frames, now), result, f"{work}/checkpoint", f"{work}/result",
            output_mode=output_mode, **trigger,
        )

    table = read_table(spark, data_dir, "messages")
    if timed:
        processor.drain_and_stop([start(_topic_stream(spark, data_dir))], table.count(), TIMEOUT_SECONDS)
    else:
        for _ in land_slices(table, f"{work}/landing", "timestamp", SLICES):
            _await(start(read_topic_folder(spark, f"{work}/landing"), trigger={"availableNow": True}))
    out = spark.read.parquet(f"{work}/result")
    if output_mode == "complete" and result.sort_keys:
        out = out.orderBy(*result.sort_columns())
    return out


def _run_bounded_state(
    spark: SparkSession, data_dir: str, result: StreamResult, now: int | None, output_mode: str, work: str
) -> DataFrame:
    """Update or append mode over slices of broker time, safe against wrong clocks.

    One record dated years ahead would push the watermark past all that
    follow.  Records more than ``MAX_AHEAD`` after their broker time therefore
    have a query of their own, in complete mode, whose windows are returned
    beside the others with a null ``batch_id``.
    """
    ahead = F.coalesce(F.col("event_time") > F.col("broker_time") + F.expr(MAX_AHEAD), F.lit(False))
    for _ in land_slices(read_table(spark, data_dir, "messages"), f"{work}/landing", "timestamp", SLICES):
        for name, chosen, mode in (("result", ~ahead, output_mode), ("ahead", ahead, "complete")):
            frames = read_topic_folder(spark, f"{work}/landing")
            enriched = decode_and_enrich(frames, now, keep=("timestamp",), watermark=None).filter(chosen)
            _await(processor.start_result(
                enriched.withWatermark("event_time", WATERMARK_DELAY), result, f"{work}/checkpoint-{name}", f"{work}/{name}",
                output_mode=mode, trigger={"availableNow": True},
            ))
    return spark.read.parquet(f"{work}/result").unionByName(spark.read.parquet(f"{work}/ahead"), allowMissingColumns=True)


def stream_source_stats(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Source statistics kept as streaming state, complete mode, 30-second trigger."""
    return run_result(spark, data_dir, RESULTS["stats_analysis"], now)


def stream_content_terms(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Content terms kept as streaming state, complete mode, 30-second trigger."""
    return run_result(spark, data_dir, RESULTS["text_analysis"], now)


def stream_news_title_terms(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """news_api title terms kept as streaming state, complete mode, 60-second trigger."""
    return run_result(spark, data_dir, RESULTS["news_api_analysis"], now)


def stream_hackernews_title_terms(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """hackernews title terms kept as streaming state, complete mode, 60-second trigger."""
    return run_result(spark, data_dir, RESULTS["hackernews_analysis"], now)


def stream_reddit_terms(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """reddit terms kept as streaming state, complete mode, 60-second trigger."""
    return run_result(spark, data_dir, RESULTS["reddit_analysis"], now)


def stream_wikipedia_title_terms(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """wikipedia title terms kept as streaming state, complete mode, 60-second trigger."""
    return run_result(spark, data_dir, RESULTS["wikipedia_analysis"], now)


def stream_dataset_counts(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Dataset counts kept as streaming state, complete mode, 60-second trigger."""
    return run_result(spark, data_dir, RESULTS["public_dataset_analysis"], now)


WINDOW_COUNTS = StreamResult(
    "window_counts", lambda e, s: stats.event_counts(e, 5), "30 seconds", ("window_start",)
)
STATS_ONLY = StreamResult("stats_analysis", lambda e, s: stats.source_stats(e), "30 seconds")


def stream_late_data(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """5-minute record counts over several broker-ordered micro-batches, complete mode.

    Rows behind the 10-minute watermark still count, so the final result
    equals the batch count over the whole table.
    """
    return run_result(spark, data_dir, WINDOW_COUNTS, now, timed=False)


def stream_source_stats_update(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Source stats in update mode: each batch emits the windows it changed;
    rows behind the watermark are dropped and finished windows leave the state."""
    return run_result(spark, data_dir, STATS_ONLY, now, output_mode="update", timed=False)


def stream_source_stats_append(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Source stats in append mode: each window is emitted once, when the
    watermark passes its end; windows still open at the end are not emitted."""
    return run_result(spark, data_dir, STATS_ONLY, now, output_mode="append", timed=False)


def _utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def stream_restart(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW, cut: str = RESTART_CUT
) -> DataFrame:
    """Archive the topic, stop after the frames before ``cut``, restart from the
    same checkpoint once the rest has arrived, and return the archive."""
    work = new_work_dir(spark, "stream-restart")
    landing, archive, checkpoint = f"{work}/landing", f"{work}/archive", f"{work}/checkpoint"
    frames = read_messages(spark, data_dir)
    broker = F.col("timestamp")
    for part in [frames.filter(broker < F.lit(_utc(cut))), frames.filter(broker >= F.lit(_utc(cut)))]:
        part.write.mode("append").parquet(landing)
        enriched = processor.enriched_stream(read_topic_folder(spark, landing), now)
        _await(processor.start_archive(enriched, archive, checkpoint, trigger={"availableNow": True}))
    return read_archive(spark, archive)


def archive_compaction(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW, rows_per_file: int = 20_000
) -> DataFrame:
    """Stream the topic into the archive in small micro-batches, then compact it.

    Micro-batch appends leave many small files per source partition; the
    compaction rewrites them into range-partitioned files of about
    ``rows_per_file`` rows.  Returns the compacted archive, row for row the
    same as the streamed one.
    """
    work = new_work_dir(spark, "archive-compaction")
    for _ in land_slices(read_messages(spark, data_dir), f"{work}/landing", "timestamp", SLICES):
        enriched = processor.enriched_stream(read_topic_folder(spark, f"{work}/landing"), now)
        _await(processor.start_archive(enriched, f"{work}/archive", f"{work}/ckpt", trigger={"availableNow": True}))
    compact_archive(spark, f"{work}/archive", f"{work}/compacted", rows_per_file)
    return read_archive(spark, f"{work}/compacted")


def _run_query_set(spark: SparkSession, data_dir: str, now: int | None) -> str:
    """Start the eight queries on the replayed topic, drain it, stop them; return the work folder."""
    work = new_work_dir(spark, "stream-processor")
    backlog = read_table(spark, data_dir, "messages").count()
    queries = processor.start_query_set(
        processor.enriched_stream(_topic_stream(spark, data_dir), now),
        f"{work}/checkpoints",
        f"{work}/archive",
        results_root=f"{work}/results",
        print_rows=20,
    )
    processor.drain_and_stop(queries, backlog, TIMEOUT_SECONDS)
    return work


def stream_processor_job(spark: SparkSession, data_dir: str, now: int | None = None) -> DataFrame:
    """The whole stream job over the replayed topic, on its timed triggers.

    Seven complete-mode results (30 s for content terms and stats, 60 s for
    the rest) and the archive (60 s, durable checkpoint) run together; the
    returned rows are the archive once every query has drained its input.
    The clock is the wall clock unless ``now`` is given.
    """
    work = _run_query_set(spark, data_dir, now)
    return read_archive(spark, f"{work}/archive")


def stream_query_set(spark: SparkSession, data_dir: str, now: int | None = None) -> DataFrame:
    """Run the eight named queries together and report each one's output size.

    One row per query: its name, trigger interval, output mode and the rows
    its sink holds after draining the replayed topic.
    """
    work = _run_query_set(spark, data_dir, now)
    parts = [
        spark.read.parquet(f"{work}/results/{name}")
        .agg(F.count("*").alias("rows"))
        .select(F.lit(name).alias("query_name"), F.lit(r.trigger).alias("trigger"),
                F.lit("complete").alias("output_mode"), "rows")
        for name, r in RESULTS.items()
    ]
    parts.append(
        read_archive(spark, f"{work}/archive")
        .agg(F.count("*").alias("rows"))
        .select(F.lit(processor.ARCHIVE_QUERY).alias("query_name"), F.lit(processor.ARCHIVE_TRIGGER).alias("trigger"),
                F.lit("append").alias("output_mode"), "rows")
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over text lines arriving as a stream, totals re-emitted whole."""
    work = new_work_dir(spark, "stream-word-count")
    lines = stream_table(spark, data_dir, "corpus_lines", CORPUS_LINE_SCHEMA)
    query = (
        word_count(lines)
        .writeStream.queryName("word_count")
        .outputMode("complete")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(processor.overwrite_sink(f"{work}/result"))
        .start()
    )
    _await(query)
    return spark.read.parquet(f"{work}/result")


def stream_feed_producer(
    spark: SparkSession,
    data_dir: str,
    send: float = DEFAULT_SEND,
    seed: int = 20260302,
) -> DataFrame:
    """The producer as a stream over landed responses, whole cycles per micro-batch.

    Responses arrive in slices of cycles, and the query restarts from its
    checkpoint for each slice, which neither repeats nor skips a cycle.
    Returns every published frame.
    """
    work = new_work_dir(spark, "stream-producer")
    landing, out, feeds = f"{work}/landing", f"{work}/messages", read_feeds(spark, data_dir)
    for _ in land_slices(read_responses(spark, data_dir), landing, "cycle_id", SLICES):
        arriving = spark.readStream.schema(RESPONSE_SCHEMA).parquet(landing)
        _await(start_producer(arriving, feeds, f"{work}/checkpoint", folder=out, send=send, seed=seed, trigger={"availableNow": True}))
    return spark.read.parquet(f"{out}/*").select("key", "value", "topic")


def stream_unique_messages(spark: SparkSession, data_dir: str, slices: int = SLICES) -> DataFrame:
    """The topic without messages redelivered within ten minutes.

    Frames arrive in slices of broker time, and the query restarts from its
    checkpoint for each of them.
    """
    work = new_work_dir(spark, "unique-messages")
    for _ in land_slices(read_table(spark, data_dir, "messages"), f"{work}/landing", "timestamp", slices):
        kept = unique_messages(read_topic_folder(spark, f"{work}/landing"))
        query = kept.writeStream.format("parquet").option("path", f"{work}/kept").option("checkpointLocation", f"{work}/checkpoint")
        _await(query.outputMode("append").trigger(availableNow=True).start())
    return spark.read.parquet(f"{work}/kept")


def stream_cycle_delivery(spark: SparkSession, data_dir: str, slices: int = 2) -> DataFrame:
    """First message of every polling cycle within six hours of its start, from two streams.

    Both tables arrive in slices of time, and the query restarts from its
    checkpoint for each of them.  A last row on each stream, a day after all
    others and of a cycle that does not exist, ends the input and so closes
    every open cycle but its own.
    """
    work = new_work_dir(spark, "cycle-delivery")
    responses = read_table(spark, data_dir, "responses").select("cycle_id", "fetched_at")
    messages = read_table(spark, data_dir, "cycle_messages").select("cycle_id", "timestamp")

    def run() -> None:
        fetched, sent = (spark.readStream.schema(t.schema).parquet(f"{work}/{n}") for t, n in ((responses, "responses"), (messages, "messages")))
        query = cycle_delivery(fetched, sent).writeStream.format("parquet").option("path", f"{work}/cycles").option("checkpointLocation", f"{work}/checkpoint")
        _await(query.outputMode("append").trigger(availableNow=True).start())

    for _ in zip(land_slices(responses, f"{work}/responses", "fetched_at", slices), land_slices(messages, f"{work}/messages", "timestamp", slices), strict=True):
        run()
    last = responses.agg(F.max("fetched_at").alias("t"), (F.min("cycle_id") - 1).alias("cycle_id")).join(messages.agg(F.max(F.unix_micros("timestamp") / 1_000_000).alias("u")))
    end = last.select("cycle_id", (F.greatest("t", "u") + F.lit(86400.0)).alias("fetched_at"))
    end.write.mode("append").parquet(f"{work}/responses")
    end.select("cycle_id", F.timestamp_seconds("fetched_at").alias("timestamp")).write.mode("append").parquet(f"{work}/messages")
    run()
    return spark.read.parquet(f"{work}/cycles")

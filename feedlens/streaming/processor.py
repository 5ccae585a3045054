"""The stream processor: decode and enrich the topic, keep seven windowed
results as state, and archive every record as partitioned Parquet.

The windowed results are the batch operators applied to a streaming
DataFrame; in complete mode each trigger re-emits the whole result, so late
rows still count and no window is dropped (the watermark only matters in
update and append mode, where it bounds the state).
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.schemas import ENRICHED_FIELDS
from feedlens.operators import records, stats, terms
from feedlens.operators.dispatch import analyze_by_source
from feedlens.sources.archive import archive_stream_writer

TOPIC_SOURCES = ["news_api", "reddit", "wikipedia", "hackernews", "public_dataset"]


@dataclass(frozen=True)
class StreamResult:
    """One windowed result of the topic: how to build it and how often to emit it."""

    name: str
    build: Callable[[DataFrame, bool], DataFrame]
    trigger: str
    sort_keys: tuple[str, ...] = ()

    def sort_columns(self) -> list[Column]:
        """Sort keys as columns; a leading ``-`` means descending."""
        return [F.desc(k[1:]) if k.startswith("-") else F.asc(k) for k in self.sort_keys]


def _source_result(source: str) -> StreamResult:
    sort = {
        "public_dataset": (),
        "reddit": ("-count", "window_start", "words"),
    }.get(source, ("-count", "window_start", "title_words"))
    return StreamResult(
        f"{source}_analysis", lambda e, s, src=source: analyze_by_source(e, src, sort=s), "1 minute", sort
    )


RESULTS: dict[str, StreamResult] = {
    r.name: r
    for r in [
        *[_source_result(s) for s in TOPIC_SOURCES],
        StreamResult(
            "text_analysis",
            lambda e, s: terms.content_terms(e, sort=s),
            "30 seconds",
            ("window_start", "-count", "words"),
        ),
        StreamResult("stats_analysis", lambda e, s: stats.source_stats(e), "30 seconds"),
    ]
}

ARCHIVE_QUERY = "parquet_sink"
ARCHIVE_TRIGGER = "1 minute"


def enriched_stream(frames: DataFrame, now: int | Column | None = None) -> DataFrame:
    """Decode and enrich a stream of topic frames; watermark of 10 minutes on event time."""
    return records.decode_and_enrich(frames, now)


def overwrite_sink(
    path: str, result: StreamResult | None = None, print_rows: int = 0
) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink keeping the latest emitted result in ``path``.

    Each complete-mode trigger re-emits the whole result, so overwriting
    leaves the current state; a retried batch rewrites the same content.
    With ``print_rows`` the first rows of each emitted result are also
    printed untruncated under the query's name, as a console sink would.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
        if print_rows and result is not None:
            print(f"-- {result.name}, batch {batch_id}")
            emitted = batch.sparkSession.read.parquet(path)
            if result.sort_keys:
                emitted = emitted.orderBy(*result.sort_columns())
            emitted.show(print_rows, truncate=False)

    return write


def append_batches_sink(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink appending each batch under ``batch_id=<n>``, idempotent on retry."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}"
        )

    return write


def start_result(
    enriched: DataFrame,
    result: StreamResult,
    checkpoint: str,
    sink_path: str | None = None,
    output_mode: str = "complete",
    trigger: dict | None = None,
    console: bool = False,
    print_rows: int = 0,
) -> StreamingQuery:
    """Start one windowed result.

    ``console=True`` prints every emitted result untruncated, as the live job
    does; otherwise the result goes to ``sink_path`` through foreachBatch.
    Sorting is only possible, and only applied, in complete mode.
    """
    df = result.build(enriched, output_mode == "complete")
    writer = (
        df.writeStream.queryName(result.name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": result.trigger}))
    )
    if console:
        return writer.format("console").option("truncate", "false").start()
    sink = (
        overwrite_sink(sink_path, result, print_rows)
        if output_mode == "complete"
        else append_batches_sink(sink_path)
    )
    return writer.foreachBatch(sink).start()


def start_archive(
    enriched: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every enriched record to the Parquet archive, partitioned by source."""
    writer = archive_stream_writer(enriched.select(*ENRICHED_FIELDS), path, checkpoint)
    return writer.queryName(ARCHIVE_QUERY).trigger(**(trigger or {"processingTime": ARCHIVE_TRIGGER})).start()


def start_query_set(
    enriched: DataFrame,
    checkpoint_root: str,
    archive_path: str,
    results_root: str | None = None,
    console: bool = False,
    names: list[str] | None = None,
    print_rows: int = 0,
) -> list[StreamingQuery]:
    """Start the seven windowed results and the archive on their own timed triggers."""
    queries = [
        start_result(
            enriched,
            RESULTS[n],
            f"{checkpoint_root}/{n}",
            None if console else f"{results_root}/{n}",
            console=console,
            print_rows=print_rows,
        )
        for n in (names or list(RESULTS))
    ]
    queries.append(start_archive(enriched, archive_path, f"{checkpoint_root}/{ARCHIVE_QUERY}"))
    return queries


def run_until_any_ends(
    spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 1.0
) -> None:
    """Block until one of ``queries`` ends, then stop all (the live job's lifecycle).

    Watches these queries only, so queries of the same session that ended
    earlier do not end the wait.  A failure of the query that ended is raised.
    """
    try:
        while all(q.isActive for q in queries):
            time.sleep(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def processed_rows(query: StreamingQuery, seen: dict[int, int]) -> int:
    """Input rows of every batch the query has reported so far (``seen`` accumulates)."""
    for progress in query.recentProgress:
        seen[progress["batchId"]] = max(seen.get(progress["batchId"], 0), progress["numInputRows"])
    return sum(seen.values())


def drain_and_stop(queries: list[StreamingQuery], input_rows: int, timeout: float = 1800.0) -> None:
    """Wait until every query has read ``input_rows`` rows of a fixed backlog, then stop all.

    The queries keep their timed triggers; a query that has consumed the
    whole backlog has nothing left to emit.  If any query fails or ends early,
    or the timeout passes, all are stopped and the failure is raised.
    """
    seen: dict[str, dict[int, int]] = {q.id: {} for q in queries}
    deadline = time.monotonic() + timeout
    try:
        while True:
            failed = [q for q in queries if q.exception() is not None]
            if failed:
                raise RuntimeError(f"streaming query {failed[0].name} failed: {failed[0].exception()}")
            pending = [
                q for q in queries
                if processed_rows(q, seen[q.id]) < input_rows or q.status["isTriggerActive"]
            ]
            if not pending:
                return
            ended = [q for q in pending if not q.isActive and q.exception() is None]
            if ended:
                raise RuntimeError(f"streaming query {ended[0].name} ended before it had read its input")
            if time.monotonic() > deadline:
                raise TimeoutError(f"streaming queries {[q.name for q in pending]} did not drain")
            time.sleep(0.5)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk instead of the executor heap.

    Complete-mode results keep every window, so their state only grows; this
    must be set before a query first starts from its checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def run_live(
    spark: SparkSession,
    bootstrap_servers: str,
    archive_path: str,
    checkpoint_root: str,
    now: int | None = None,
    rocksdb_state: bool = True,
) -> None:
    """The deployed job: subscribe to the topic from the latest offsets, print
    the seven results untruncated, archive every record, stop all when one ends."""
    from feedlens.sources.topic import read_topic

    if rocksdb_state:
        use_rocksdb_state(spark)
    enriched = enriched_stream(read_topic(spark, bootstrap_servers), now)
    queries = start_query_set(enriched, checkpoint_root, archive_path, console=True)
    run_until_any_ends(spark, queries)

"""Streaming results equal the batch results over the same rows; the archive
survives a restart; reading one source prunes partitions."""

from pyspark.sql import functions as F

from compare import as_multiset, spark_rows
from feedlens.operators import records
from feedlens.plans import archive, messages, producer
from feedlens.session import new_work_dir
from feedlens.sources.archive import read_archive, write_archive
from feedlens.streaming import jobs


def same(a, b):
    ga, _ = spark_rows(a)
    gb, _ = spark_rows(b)
    assert as_multiset(ga) == as_multiset(gb)


def test_stream_results_equal_batch(spark, sf01):
    same(jobs.stream_source_stats(spark, sf01), messages.source_stats(spark, sf01))
    same(jobs.stream_content_terms(spark, sf01), messages.content_terms(spark, sf01))
    same(jobs.stream_reddit_terms(spark, sf01), messages.reddit_terms(spark, sf01))
    same(jobs.stream_wikipedia_title_terms(spark, sf01), messages.wikipedia_title_terms(spark, sf01))
    same(jobs.stream_dataset_counts(spark, sf01), messages.dataset_counts(spark, sf01))


def test_stream_sorted_like_batch(spark, sf01):
    got = [tuple(r) for r in jobs.stream_news_title_terms(spark, sf01).collect()]
    want = [tuple(r) for r in messages.news_title_terms(spark, sf01).collect()]
    assert got == want


def test_late_rows_still_count(spark, sf01):
    from feedlens.operators.stats import event_counts

    batch = event_counts(messages.enriched_messages(spark, sf01), 5)
    same(jobs.stream_late_data(spark, sf01), batch)


def test_update_and_append_modes_bound_state(spark, sf01):
    complete = messages.source_stats(spark, sf01)
    update = jobs.stream_source_stats_update(spark, sf01)
    append = jobs.stream_source_stats_append(spark, sf01)
    assert "batch_id" in update.columns and "batch_id" in append.columns
    keys = ["window_start", "source"]

    def on(a, b):
        return (a["window_start"] == b["window_start"]) & a["source"].eqNullSafe(b["source"])

    # append emits each window at most once, and never a window the complete result lacks
    assert append.groupBy(keys).count().filter("count > 1").count() == 0
    assert append.join(complete, on(append, complete), "left_anti").count() == 0
    # update drops rows behind the watermark, so no count exceeds the complete one
    latest = update.groupBy(keys).agg(F.max("record_count").alias("n"))
    joined = latest.join(complete, on(latest, complete))
    assert joined.filter(F.col("n") > F.col("record_count")).count() == 0


def test_restart_neither_loses_nor_repeats(spark, sf01):
    same(jobs.stream_restart(spark, sf01), archive.archive_roundtrip(spark, sf01))


def test_archive_roundtrip_keeps_rows(spark, sf01):
    back = archive.archive_roundtrip(spark, sf01)
    enriched = messages.enrich_records(spark, sf01).drop("partition", "offset")
    expected = enriched.withColumn("source", F.expr("nullif(source, '')")).select(*back.columns)
    same(back, expected)


def test_archive_read_prunes_partitions(spark, sf01):
    path = new_work_dir(spark, "prune")
    enriched = records.decode_and_enrich(spark.read.parquet(f"{sf01}/messages.parquet"), watermark=None)
    write_archive(enriched.select(*read_archive.__globals__["ENRICHED_SCHEMA"].fieldNames()), path)
    one = read_archive(spark, path, source="reddit")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(source" in plan and "reddit" in plan
    assert one.count() == enriched.filter(F.col("source") == "reddit").count()


def test_replay_stats_equal_live_stats_except_empty_source(spark, sf01):
    live = messages.source_stats(spark, sf01).filter("source IS NULL OR source <> ''")
    replay = archive.archive_replay_stats(spark, sf01).filter("source IS NOT NULL")
    same(replay, live.filter("source IS NOT NULL"))


def test_backfill_merge_has_one_row_per_frame(spark, sf01):
    merged = archive.archive_backfill_merge(spark, sf01)
    frames = spark.read.parquet(f"{sf01}/messages.parquet")
    assert merged.count() == frames.count()
    assert merged.select("partition", "offset").distinct().count() == frames.count()


def test_word_count_stream_equals_batch(spark, sf01):
    from feedlens.plans import words

    same(jobs.stream_word_count(spark, sf01), words.word_count_job(spark, sf01))


def test_stream_producer_equals_batch_producer(spark, sf01):
    same(jobs.stream_feed_producer(spark, sf01), producer.feed_producer_job(spark, sf01))


def test_query_set_reports_eight_queries(spark, sf01):
    summary = {r.query_name: r.rows for r in jobs.stream_query_set(spark, sf01).collect()}
    assert len(summary) == 8
    assert summary["parquet_sink"] == spark.read.parquet(f"{sf01}/messages.parquet").count()


# --- watermark semantics on hand-built micro-batches ------------------------

T = 1704067200  # 2024-01-01 00:00:00 UTC
BATCH_MINUTES = [[0, 1], [60], [61], [2], [120]]


def land_minute_batches(spark, folder, batches, start_offset=0):
    """One file per micro-batch of made-up frames with event times in minutes after T."""
    import datetime
    import time as _time

    offset = start_offset
    for minutes in batches:
        rows = []
        for m in minutes:
            value = '{"source": "news_api", "title": "t", "content": "c", "timestamp": %d, "producer_timestamp": %d}' % (
                T + 60 * m, T + 60 * m)
            broker = datetime.datetime.fromtimestamp(T + 60 * m, datetime.timezone.utc)
            rows.append((None, bytearray(value.encode()), "web-data-stream", 0, offset, broker, 0))
            offset += 1
        from feedlens.functions.schemas import FRAME_SCHEMA

        spark.createDataFrame(rows, FRAME_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        _time.sleep(0.2)
    return offset


def run_counts(spark, folder, mode):
    from feedlens.operators.stats import event_counts
    from feedlens.sources.topic import read_topic_folder
    from feedlens.streaming import processor
    from feedlens.streaming.processor import StreamResult

    work = new_work_dir(spark, "watermark-golden")
    result = StreamResult("minute_counts", lambda e, s: event_counts(e, 5), "30 seconds")
    enriched = processor.enriched_stream(read_topic_folder(spark, folder, 1), now=T + 1000)
    query = processor.start_result(enriched, result, f"{work}/ckpt", f"{work}/out", output_mode=mode,
                                   trigger={"availableNow": True})
    query.awaitTermination(300)
    assert query.exception() is None
    return spark.read.parquet(f"{work}/out")


def test_watermark_modes(spark):
    folder = new_work_dir(spark, "minute-batches")
    land_minute_batches(spark, folder, BATCH_MINUTES)

    complete = {(r.window_start - T) // 60: r["count"] for r in run_counts(spark, folder, "complete").collect()}
    assert complete == {0: 3, 60: 2, 120: 1}

    update = run_counts(spark, folder, "update").collect()
    emitted = {}
    for r in sorted(update, key=lambda r: r.batch_id):
        emitted.setdefault((r.window_start - T) // 60, []).append(r["count"])
    assert emitted == {0: [2], 60: [1, 2], 120: [1]}

    append = {(r.window_start - T) // 60: r["count"] for r in run_counts(spark, folder, "append").collect()}
    assert append == {0: 2, 60: 2}


def test_archive_restart_on_minute_batches(spark):
    from feedlens.sources.topic import read_topic_folder
    from feedlens.streaming import processor

    work = new_work_dir(spark, "restart-golden")
    landing, out, ckpt = f"{work}/landing", f"{work}/archive", f"{work}/ckpt"
    offset = land_minute_batches(spark, landing, BATCH_MINUTES[:3])
    for expected, more in [(4, None), (6, BATCH_MINUTES[3:])]:
        if more:
            land_minute_batches(spark, landing, more, offset)
        enriched = processor.enriched_stream(read_topic_folder(spark, landing), now=T + 1000)
        query = processor.start_archive(enriched, out, ckpt, trigger={"availableNow": True})
        query.awaitTermination(300)
        assert read_archive(spark, out).count() == expected


def test_window_stats_count_every_timed_row(spark, sf01):
    stats_rows = messages.source_stats(spark, sf01).agg(F.sum("record_count")).first()[0]
    timed = messages.enrich_records(spark, sf01).filter(F.col("event_time").isNotNull()).count()
    assert stats_rows == timed


def test_multi_batch_results_equal_batch(spark, sf01):
    from feedlens.streaming.processor import RESULTS

    batch = {
        "text_analysis": messages.content_terms,
        "stats_analysis": messages.source_stats,
        "news_api_analysis": messages.news_title_terms,
        "hackernews_analysis": messages.hackernews_title_terms,
        "reddit_analysis": messages.reddit_terms,
        "wikipedia_analysis": messages.wikipedia_title_terms,
        "public_dataset_analysis": messages.dataset_counts,
    }
    assert set(batch) == set(RESULTS)
    for name, job in batch.items():
        multi = jobs.run_result(spark, sf01, RESULTS[name], timed=False)
        same(multi, job(spark, sf01))


def test_compaction_keeps_rows_and_cuts_files(spark, sf01):
    import glob

    compacted = jobs.archive_compaction(spark, sf01)
    same(compacted, archive.archive_roundtrip(spark, sf01))
    path = compacted.inputFiles()[0].split("/source=")[0].replace("file:", "")
    files = glob.glob(f"{path}/source=*/*.parquet")
    assert 0 < len(files) <= 2 * max(1, -(-compacted.count() // 20_000)) + 12

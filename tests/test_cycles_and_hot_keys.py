"""Reports over polling cycles and over repeated or late messages, worked out by hand.

All responses and messages are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from feedlens.functions.schemas import FRAME_SCHEMA, RESPONSE_SCHEMA
from feedlens.operators import cycles, ingest, stats, watermark
from feedlens.plans import producer
from feedlens.streaming import jobs, live


def news(*titles):
    return json.dumps({"articles": [{"title": t, "description": "d"} for t in titles]})


RESPONSES = [
    (1, 10, "news_api", "u", None, 200, 100.0, news("a")),
    (2, 10, "reddit", "u", None, 500, 103.0, "oops"),
    (3, 11, "news_api", "u", None, None, 160.0, None),
    (4, 12, "news_api", "u", None, 200, 220.0, news()),
    (5, 13, "news_api", "u", None, 200, 280.0, news("b")),
    (5, 13, "news_api", "u", None, 200, 280.0, news("b")),
    (6, 14, "reddit", "u", None, 200, 340.0, "{}"),
    (7, 14, "hackernews", "u", None, 200, 340.0, "[]"),
]


def frames(spark):
    responses = spark.createDataFrame(RESPONSES, RESPONSE_SCHEMA)
    feeds = spark.createDataFrame([(f, True) for f in cycles.SOURCES], "feed string, enabled boolean")
    return responses, ingest.answered_responses(responses, feeds)


def test_outages_are_unbroken_runs(spark):
    rows = cycles.feed_outages(*frames(spark)).filter("source in ('news_api', 'wikipedia')").collect()
    assert sorted(map(tuple, rows), key=str) == [
        ("news_api", 11, 160.0, 280.0, 2),
        ("news_api", 14, 340.0, None, 1),
        ("wikipedia", 10, 100.0, None, 5),
    ]


def test_latency_by_cycle(spark):
    def value(sent):
        return bytearray(json.dumps({"timestamp": 100, "producer_timestamp": sent}).encode())

    sent = spark.createDataFrame(
        [(10, value(104)), (10, value(104)), (10, value(98)), (10, bytearray(b"{")), (20, None), (None, value(1))], "cycle_id long, value binary")
    got = {r.cycle_id: tuple(r)[1:] for r in cycles.feed_latency_by_cycle(frames(spark)[0], sent).collect()}
    assert got[10] == (3.0, "reddit", 2, 1.0, 4.0)
    assert got[14] == (0.0, "hackernews", 0, None, None)
    assert got[20] == (None, None, 0, None, None)
    assert set(got) == {10, 11, 12, 13, 14, 20}


def test_redelivered_values_leave_out_nulls(spark):
    rows = [("a", b"x"), ("a", b"x"), ("a", b"x"), ("a", b"y"), (None, None), (None, None), (None, b"z")]
    got = stats.redelivered_messages(spark.createDataFrame(rows, "source string, value binary"))
    assert sorted(map(tuple, got.collect()), key=str) == [("a", 4, 2, 2, 3), (None, 1, 1, 0, 1)]


def test_late_arrivals_in_one_busy_second(spark):
    s = 1_000_000
    rows = [("a", 5, 1000 * s), ("b", 5, 1 * s), ("b", 6, 399 * s), ("b", 6, 400 * s), ("b", 6, 399 * s), ("a", 2 * s, 2000 * s)]
    got = watermark.late_arrival_counts(spark.createDataFrame(rows, "source string, broker_us long, event_us long"))
    # The record at 1 s shares its broker time with the one at 1000 s and is not behind it.
    assert sorted(map(tuple, got.collect())) == [("a", 2, 0, None), ("b", 4, 2, 601.0)]


def test_wrong_clocks_do_not_empty_bounded_streams(spark, tmp_path):
    from datetime import datetime, timezone

    start = 1767225600
    events = [start, start + 60, start + 10**9, start + 900, start + 1800, start + 2700]
    rows = []
    for i, event in enumerate(events):
        value = json.dumps({"source": "blog", "content": "c", "timestamp": event, "producer_timestamp": event})
        rows.append((None, bytearray(value.encode()), "t", 0, i, datetime.fromtimestamp(start + 540 * i, timezone.utc), 0))
    spark.createDataFrame(rows, FRAME_SCHEMA).write.parquet(f"{tmp_path}/messages.parquet")
    out = jobs.stream_source_stats_update(spark, str(tmp_path))
    assert out.groupBy("window_start").agg(F.max("record_count").alias("n")).agg(F.sum("n")).first()[0] == len(events)


def test_live_job_archives_every_published_message(spark, sf001):
    archived = live.live_feed_job(spark, sf001, send=1.0)
    want = producer.feed_producer_job(spark, sf001, send=1.0)
    assert archived.count() == want.count() > 0
    titles = archived.select("title", "timestamp")
    decoded = want.select(F.from_json(F.col("value").cast("string"), "title string, timestamp double").alias("r")).select("r.*")
    assert titles.exceptAll(decoded).isEmpty() and decoded.exceptAll(titles).isEmpty()

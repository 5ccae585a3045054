"""Reports over made-up records, with results worked out by hand."""

from datetime import datetime

from pyspark.sql import functions as F

from feedlens.operators import stats, terms
from feedlens.sources import tables

AT_NOON = datetime(2026, 3, 2, 12, 0)
LATER = datetime(2026, 3, 2, 12, 20)


def test_stage_latency(spark):
    rows = [
        ("news_api", "a", None, 100.0, 104.0, None, 110),
        ("news_api", "b", None, 100.0, 98.0, None, 100),
        ("news_api", "c", None, 100.0, 701.0, None, 701),
        ("news_api", "d", None, None, 5.0, None, 6),
        ("reddit", None, None, 100.0, 700.0, None, 700),  # exactly the limit: not stalled
        (None, None, None, None, None, None, 900),  # decoded to nothing
    ]
    schema = "source string, title string, content string, timestamp double, producer_timestamp double, dataset_url string, at long"
    decoded = spark.createDataFrame(rows, schema).withColumn("broker_time", F.timestamp_seconds("at"))
    got = {r.source: tuple(r)[1:] for r in stats.stage_latency(decoded).collect()}
    assert got == {
        "news_api": (4, (4.0 - 2.0 + 601.0) / 3, 601.0, 1, 1, (6.0 + 2.0 + 0.0 + 1.0) / 4),
        "reddit": (1, 600.0, 600.0, 0, 0, 0.0),
    }


def test_shared_title_terms(spark):
    rows = [
        ("news_api", "Rover lands lands the", AT_NOON),
        ("reddit", "rover lands the", AT_NOON),
        ("hackernews", "quiet", AT_NOON),
        ("news_api", "quiet", LATER),  # another window
        ("blog", "quiet", AT_NOON),  # not one of the polled feeds
        ("reddit", None, AT_NOON),
    ]
    enriched = spark.createDataFrame(rows, "source string, title string, event_time timestamp")
    got = {r.title_words: (r.sources, r["count"]) for r in terms.shared_title_terms(enriched).collect()}
    assert got == {"lands": (2, 3)}  # case counts: "Rover" and "rover" differ


def test_rows_are_dealt_out_only_on_request(spark):
    rows, before = spark.range(10).coalesce(1), spark.conf.get(tables.SCAN_PARTITIONS)
    try:
        spark.conf.set(tables.SCAN_PARTITIONS, "3")
        assert "RoundRobinPartitioning(3)" in tables.spread(rows)._jdf.queryExecution().toString()
        spark.conf.unset(tables.SCAN_PARTITIONS)
        assert tables.spread(rows) is rows
    finally:
        spark.conf.set(tables.SCAN_PARTITIONS, before)

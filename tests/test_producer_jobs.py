"""Producer jobs over landed responses, checked against DuckDB statements."""

import pytest

from compare import assert_same
from feedlens.plans import producer
from feedlens.plans.duckdb_sql import load_sql

CHECKED = [
    "usable_responses",
    "ingest_news",
    "ingest_reddit",
    "ingest_wikipedia",
    "ingest_hackernews",
    "ingest_csv",
    "union_feeds",
    "fallback_fill",
    "cycle_record_counts",
    "hackernews_item_misses",
    "feed_failure_report",
]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_duckdb(spark, sf01, name):
    assert_same(getattr(producer, name)(spark, sf01), sf01, load_sql(name))


@pytest.mark.parametrize("name", CHECKED)
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(producer, name)(spark, odd_dir), odd_dir, load_sql(name))

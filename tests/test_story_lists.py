"""Story lists and item bodies, worked out by hand.  All responses are made up for the tests."""

import json

import pytest

from feedlens.functions.schemas import RESPONSE_SCHEMA
from feedlens.operators import feed_reports, ingest, stats

ITEM = {11: '{"title":"eleven","text":"t"}', 12: '{"title":"twelve"}', 13: "null", 14: '{"title":"old","text":null,"title":"new"}'}


def response(number, cycle, feed, body, item=None, status=200):
    return (number, cycle, feed, "u", item, status, float(number), body)


@pytest.fixture
def landed(spark):
    rows = [
        response(1, 1, "hackernews", "[11, 12]"),
        response(2, 1, "hackernews", "[11, 13]"),  # item 13 is no object, so this list gives nothing
        response(3, 1, "hackernews", "[14, 99, 14]"),
        response(4, 1, "hackernews", "[11] trailing"),
        response(5, 1, "hackernews", "[99]"),
        *[response(20 + i, 1, "hackernews_item", body, i) for i, body in ITEM.items()],
        response(40, 2, "hackernews", "[11]"),  # no item landed in this cycle
        response(50, 2, "news_api", '{"articles":[{"title":"a","description":"b","title":"last"}]}'),
        response(51, 2, "news_api", '{"articles":[{"title":"a"}]}'),
        response(52, 2, "news_api", '{"articles":[]}] x'),
    ]
    feeds = spark.createDataFrame([(f, True) for f in [*ingest.API_FEEDS, ingest.ITEM_FEED]], "feed string, enabled boolean")
    return spark.createDataFrame(rows, RESPONSE_SCHEMA), feeds


def test_each_list_is_judged_alone(landed):
    found = ingest.ingest_hackernews(ingest.answered_responses(*landed)).collect()
    assert sorted((r.response_id, r.pos, r.title, r.content, r.timestamp) for r in found) == [
        (1, 0, "eleven", "t", 31.0), (1, 1, "twelve", "", 32.0), (3, 0, "new", None, 34.0), (3, 2, "new", None, 34.0)]


def test_last_of_repeated_names_counts(spark, landed):
    assert [r.title for r in ingest.ingest_news(ingest.answered_responses(*landed)).collect()] == ["last"]
    content = json.dumps({"x": 1})[:-1] + ', "y": "", "x": ""}'
    rows = spark.createDataFrame([("public_dataset", "u", content)], "source string, dataset_url string, content string")
    assert sorted(map(tuple, stats.dataset_field_profile(rows).collect())) == [("u", "x", 1, 1, 1), ("u", "y", 1, 1, 1)]


def test_reasons_agree_with_the_records(landed):
    found = {r.response_id: r.reason for r in feed_reports.feed_failure_report(*landed).collect()}
    assert found == {2: "bad_item", 4: "bad_json", 5: "empty", 40: "empty", 51: "missing_key", 52: "bad_json"}


def test_misses_per_list(landed):
    found = {r.response_id: tuple(r)[2:] for r in feed_reports.hackernews_item_misses(ingest.answered_responses(*landed)).collect()}
    # listed, found, failed, not landed, and item rows that no place of the list asks for
    assert found == {1: (2, 2, 0, 0, 2), 2: (2, 2, 0, 0, 2), 3: (3, 2, 0, 1, 3), 5: (1, 0, 0, 1, 4), 40: (1, 0, 0, 1, 0)}

"""Golden cases: small hand-built inputs whose results are worked out by hand.

All feed bodies, titles and messages below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from feedlens.operators import ingest, records, stats, terms, words
from feedlens.operators.dispatch import analyze_by_source

T = 1704067200  # 2024-01-01 00:00:00 UTC

GOLDEN_MESSAGES = [
    '{"source": "news_api", "title": "Spark spark wins big", "content": "This Spark\\tengine, with spark", "timestamp": 1704067200, "producer_timestamp": 1704067201}',
    '{"source": "news_api", "title": "Spark again", "content": null, "timestamp": 1704067499.75, "producer_timestamp": 1704067500}',
    '{"source": "hackernews", "title": "Show the code", "content": "", "timestamp": 1704067500}',
    '{"source": "reddit", "title": "Rust news", "content": "rust news", "timestamp": 1704067800, "producer_timestamp": 1704067800.5}',
    '{"source": "reddit", "title": "Lost title", "content": null, "timestamp": 1704067801, "producer_timestamp": 1704067801}',
    '{"source": "wikipedia", "title": "A  B", "content": "typo", "timestamp": 1704068100, "producer_timestamp": 1704068200.5}',
    '{"source": "public_dataset", "dataset_url": "u1", "content": {"name": "Air One", "n": "2"}, "timestamp": 1704067210, "producer_timestamp": 1704067210}',
    '{"source": "blog", "title": "x", "content": "the and for", "timestamp": 1704067220, "producer_timestamp": 1704067220}',
    '{"source": "news_api", "title": "No clock", "content": "dropped words", "producer_timestamp": 1704067200}',
    "not json",
]


@pytest.fixture(scope="module")
def golden(spark):
    frames = spark.createDataFrame(
        [(0, i, bytearray(v.encode())) for i, v in enumerate(GOLDEN_MESSAGES)],
        "partition int, offset long, value binary",
    )
    return records.decode_and_enrich(frames, now=T + 1000).cache()


def rel(window_start):
    return window_start - T


def test_every_message_kept(golden):
    assert golden.count() == 10
    assert golden.filter(F.col("event_time").isNull()).count() == 2


def test_object_content_is_compact_json(golden):
    row = golden.filter(F.col("source") == "public_dataset").first()
    assert row.content == '{"name":"Air One","n":"2"}'


def test_content_terms(golden):
    got = {(rel(r.window_start), r.words, r["count"]) for r in terms.content_terms(golden).collect()}
    assert got == {
        (0, "spark", 2), (0, "engine,", 1), (0, '{"name":"air', 1), (0, 'one","n":"2"}', 1),
        (600, "rust", 1), (600, "news", 1), (600, "typo", 1),
    }


def test_content_terms_order(golden):
    rows = terms.content_terms(golden).collect()
    keys = [(r.window_start, -r["count"], r.words) for r in rows]
    assert keys == sorted(keys)


def test_title_terms(golden):
    news = {(rel(r.window_start), r.title_words, r["count"]) for r in terms.news_title_terms(golden).collect()}
    assert news == {(0, "Spark", 2), (0, "spark", 1), (0, "wins", 1), (0, "again", 1)}
    hn = {(rel(r.window_start), r.title_words, r["count"]) for r in terms.hackernews_title_terms(golden).collect()}
    assert hn == {(0, "Show", 1), (0, "code", 1)}
    reddit = {(rel(r.window_start), r.words, r["count"]) for r in terms.reddit_terms(golden).collect()}
    assert reddit == {(0, "news", 2), (0, "Rust", 1), (0, "rust", 1)}
    wiki = {(rel(r.window_start), r.title_words, r["count"]) for r in terms.wikipedia_title_terms(golden).collect()}
    assert wiki == {(900, "A", 1), (900, "B", 1), (900, "", 1)}


def test_counts(golden):
    ds = [(r.dataset_url, rel(r.window_start), r["count"]) for r in stats.dataset_counts(golden).collect()]
    assert ds == [("u1", 0, 1)]
    blog = [(rel(r.window_start), r["count"]) for r in analyze_by_source(golden, "blog").collect()]
    assert blog == [(0, 1)]


def test_source_stats(golden):
    got = {
        (rel(r.window_start), r.source): (r.record_count, r.avg_latency, r.avg_content_length,
                                          r.max_content_length, r.min_content_length)
        for r in stats.source_stats(golden).collect()
    }
    assert got == {
        (0, "blog"): (1, 980.0, 11.0, 11, 11),
        (0, "news_api"): (2, 849.5, 14.5, 29, 0),
        (0, "public_dataset"): (1, 990.0, 26.0, 26, 26),
        (300, "hackernews"): (1, None, 0.0, 0, 0),
        (600, "reddit"): (2, 399.25, 4.5, 9, 0),
        (900, "wikipedia"): (1, -0.5, 4.0, 4, 4),
    }


def test_dispatch_picks_analysis(golden):
    assert analyze_by_source(golden, "wikipedia").columns == ["title_words", "window_start", "window_end", "count"]
    assert analyze_by_source(golden, "reddit").columns[0] == "words"
    assert analyze_by_source(golden, "public_dataset").columns[0] == "dataset_url"


def test_word_count_edge_lines(spark):
    lines = spark.createDataFrame([("a  b ",), (" a",), ("",), ("   ",)], "line string")
    got = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert got == {"a": 2, "b": 1, "": 3}


# --- ingestion -----------------------------------------------------------

FEEDS = [(1, "news_api"), (2, "reddit"), (3, "wikipedia"), (4, "hackernews"), (5, "hackernews_item"), (6, "public_dataset")]


def responses_df(spark, rows):
    """rows: (response_id, cycle_id, feed, item_id, status, body)."""
    full = [(rid, cyc, feed, f"https://example.test/{rid}", item, status, 100.0 + rid, body)
            for rid, cyc, feed, item, status, body in rows]
    return spark.createDataFrame(
        full,
        "response_id long, cycle_id long, feed string, url string, item_id long, status int, fetched_at double, body string",
    )


def usable(spark, rows):
    feeds = spark.createDataFrame([(i, f, "u", "api", True) for i, f in FEEDS],
                                  "feed_id int, feed string, url string, kind string, enabled boolean")
    return ingest.usable_responses(responses_df(spark, rows), feeds)


def test_failed_responses_give_nothing(spark):
    u = usable(spark, [
        (1, 0, "news_api", None, 500, '{"articles":[{"title":"a","description":"b"}]}'),
        (2, 0, "news_api", None, 200, '{"articles":[{"title":"a","descr'),
        (3, 0, "rss_tech", None, 200, '{"articles":[]}'),
        (4, 0, "reddit", None, 200, '{"data":{"children":[{"data":{"title":"t","selftext":"s"}}]}}'),
    ])
    assert [r.response_id for r in u.collect()] == [4]
    assert ingest.union_feeds(u).count() == 1


def test_news_keys(spark):
    u = usable(spark, [
        (1, 0, "news_api", None, 200, '{"articles":[{"title":"a","description":null}]}'),
        (2, 0, "news_api", None, 200, '{"articles":[{"title":"a","description":"b"},{"title":"c"}]}'),
    ])
    got = [(r.response_id, r.title, r.content) for r in ingest.ingest_news(u).collect()]
    assert got == [(1, "a", None)]


def test_reddit_without_children(spark):
    u = usable(spark, [(1, 0, "reddit", None, 200, '{"data":{}}')])
    assert ingest.ingest_reddit(u).count() == 0


def test_wikipedia_comment_default(spark):
    u = usable(spark, [(1, 0, "wikipedia", None, 200,
                        '{"query":{"recentchanges":[{"title":"p"},{"title":"q","comment":null}]}}')])
    got = sorted((r.pos, r.content) for r in ingest.ingest_wikipedia(u).collect())
    assert got == [(0, ""), (1, None)]


def story_rows(ids, item_status=None, item_body=None):
    rows = [(1, 7, "hackernews", None, 200, "[" + ",".join(str(i) for i in ids) + "]")]
    for k, i in enumerate(ids):
        status = (item_status or {}).get(k, 200)
        body = (item_body or {}).get(k, '{"title":"s%d","text":"t"}' % i)
        rows.append((100 + k, 7, "hackernews_item", i, status, body))
    return rows


def test_stories_limit_and_skip(spark):
    u = usable(spark, story_rows(list(range(1000, 1025)), item_status={2: 404}))
    got = ingest.ingest_hackernews(u)
    assert got.count() == 19
    assert 2 not in {r.pos for r in got.collect()}


def test_story_defaults(spark):
    u = usable(spark, story_rows([5], item_body={0: "{}"}))
    row = ingest.ingest_hackernews(u).first()
    assert (row.title, row.content) == ("", "")


def test_story_null_body_discards_list(spark):
    u = usable(spark, story_rows([5, 6, 7], item_body={1: "null"}))
    assert ingest.ingest_hackernews(u).count() == 0


@pytest.mark.parametrize(
    "body,expected",
    [
        ('a,b\n1,2\n"x,y",3\n4\n', ['{"a":"1","b":"2"}']),
        ("a,b\r\n1,2\r\n3,4\r\n", ['{"a":"1","b\\r":"2\\r"}', '{"a":"3","b\\r":"4"}']),
        ("a,b,a\n1,2,3", ['{"a":"3","b":"2"}']),
    ],
)
def test_csv_rules(spark, body, expected):
    u = usable(spark, [(1, 0, "public_dataset", None, 200, body)])
    got = [r.content for r in ingest.ingest_csv(u).orderBy("pos").collect()]
    assert got == expected


def test_fallback_thresholds(spark):
    rows = []
    rid = 1
    for cycle, n_api in [(0, 0), (1, 9), (2, 10)]:
        arts = ",".join('{"title":"t%d","description":"d"}' % k for k in range(n_api))
        rows.append((rid, cycle, "news_api", None, 200, '{"articles":[%s]}' % arts))
        rows.append((rid + 1, cycle, "public_dataset", None, 200, "h\n1\n2\n3"))
        rid += 2
    filled = ingest.fallback_fill(usable(spark, rows))
    got = {r.cycle_id: r["count"] for r in filled.groupBy("cycle_id").count().collect()}
    assert got == {0: 3, 1: 12, 2: 10}


def test_quarantine_reasons_and_pass_through(spark):
    from feedlens.operators.records import split_quarantine

    # made-up frames: good, null, empty, malformed, array, missing time, quoted time
    values = [
        b'{"source": "blog", "timestamp": 1704067200}',
        None,
        b"",
        b'{"source": "blog", "tim',
        b'[{"timestamp": 1}]',
        b'{"source": "blog"}',
        b'{"source": "blog", "timestamp": "1704067200"}',
    ]
    import datetime

    broker = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    frames = spark.createDataFrame(
        [(None, bytearray(v) if v is not None else None, "web-data-stream", 0, i, broker, 0) for i, v in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    bad, good = split_quarantine(frames)
    assert {r.offset: r.reason for r in bad.collect()} == {
        1: "no_value", 2: "no_value", 3: "not_object", 4: "not_object", 5: "no_event_time", 6: "no_event_time",
    }
    assert good.columns == frames.columns
    assert [r.offset for r in good.collect()] == [0]

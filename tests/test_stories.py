"""Story histories, sessions and spread, against statements over whole tables and by hand."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from compare import assert_same
from feedlens.operators.stories import sets_to_compare, similar_sets, story_spread
from feedlens.plans import archive, messages, producer
from feedlens.plans.duckdb_sql import load_sql
from feedlens.session import new_work_dir, path_exists
from feedlens.sources.story_history import read_history, update_history

JOBS = {
    "headline_sessions": (messages.headline_sessions, "headline_sessions"),
    "story_history_job": (archive.story_history_job, "story_history"),
    "recovered_cycle_ids": (producer.recovered_cycle_ids, "recovered_cycle_ids"),
}
START = datetime(2026, 3, 2, tzinfo=timezone.utc)
RECORD = "source string, title string, content string, event_time timestamp, partition int, offset long"


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("odd", [False, True])
def test_matches_duckdb(spark, sf01, odd_dir, name, odd):
    job, sql = JOBS[name]
    folder = odd_dir if odd else sf01
    assert_same(job(spark, folder), folder, load_sql(sql))


def record(minute, content, offset, title="t", source="a"):
    return (source, title, content, START + timedelta(minutes=minute), 0, offset)


def history(spark, path):
    rows = read_history(spark, path).filter("title = 't'").orderBy("version").collect()
    minutes = [None if t is None else int((t.replace(tzinfo=timezone.utc) - START).total_seconds() // 60) for r in rows for t in (r.valid_from, r.valid_to)]
    return [(r.version, r.content, *minutes[2 * i : 2 * i + 2], r.sightings) for i, r in enumerate(rows)]


def test_late_record_corrects_an_old_version(spark):
    path = new_work_dir(spark, "history-test")
    first = [record(0, "x", 1), record(100, "x", 2), record(200, None, 3), record(0, "other", 4, title="untouched", source=None)]
    assert update_history(spark.createDataFrame(first, RECORD), path) == 4
    assert history(spark, path) == [(1, "x", 0, 200, 2), (2, None, 200, None, 1)]
    late = spark.createDataFrame([record(50, "y", 5), record(60, "x", 6), record(100, "x", 2), record(300, "", 7)], RECORD)
    want = [(1, "x", 0, 50, 1), (2, "y", 50, 60, 1), (3, "x", 60, 200, 2), (4, None, 200, 300, 1), (5, "", 300, None, 1)]
    assert update_history(late, path) == 3
    assert history(spark, path) == want
    assert spark.read.parquet(f"{path}/run=1/versions").filter("title <> 't'").isEmpty()
    assert update_history(late, path) == 0 and not path_exists(spark, f"{path}/run=2")
    assert history(spark, path) == want and read_history(spark, path).count() == 6


def brute_spread(titles):
    """Components of titles by comparing all pairs."""
    words = {t: {w for w in t.lower().split() if w} for t in titles}
    parent = {t: t for t in titles if words[t]}

    def top(t):
        while parent[t] != t:
            t = parent[t]
        return t

    order = sorted(parent)
    for i, a in enumerate(order):
        for b in order[i + 1 :]:
            if 10 * len(words[a] & words[b]) >= 7 * len(words[a] | words[b]):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {t: top(t) for t in parent}


def test_similar_sets_lose_no_pair(spark):
    pick = random.Random(2)
    sets = [(i, sorted(set(pick.choices("abcdefghijkl", k=pick.randint(1, 12))))) for i in range(300)]
    found = {tuple(sorted(r)) for r in similar_sets(spark.createDataFrame(sets, "id long, words array<string>")).collect()}
    want = {(i, j) for i, a in sets for j, b in sets if i < j and 10 * len({*a} & {*b}) >= 7 * len({*a} | {*b})}
    assert found == want


def test_spread_equals_comparing_all_titles(spark, sf001):
    rows = messages.enriched_messages(spark, sf001).select("source", "title", "event_time").filter("event_time is not null and title is not null and source in ('news_api', 'reddit', 'hackernews')").collect()
    # The tokens of these titles are split at ASCII white space only.
    rows = [r for r in rows if r.title.isascii()]
    root, want = brute_spread({r.title for r in rows}), defaultdict(list)
    for r in rows:
        if r.title in root:
            want[root[r.title], r.source].append(r)
    first = defaultdict(list)
    for (story, _), seen in want.items():
        first[story].append(min(r.event_time for r in seen))
    got = {(r.story, r.source): tuple(r)[2:] for r in story_spread(spark.createDataFrame(rows, "source string, title string, event_time timestamp")).collect()}
    assert got == {k: (len({r.title for r in v}), len(v), t := min(r.event_time for r in v), (t - min(first[k[0]])).total_seconds()) for k, v in want.items()}


def test_spread_ignores_case_and_order(spark):
    titles = [("reddit", "Ship sinks  off coast", 5), ("news_api", "OFF coast ship sinks", 1), ("hackernews", "ship sinks off\tcoast today", 9), ("news_api", " ", 1), ("blog", "ship sinks off coast", 0), ("news_api", None, 1)]
    rows = spark.createDataFrame([(s, t, START + timedelta(seconds=n)) for s, t, n in titles], "source string, title string, event_time timestamp")
    got = sorted((r.story, r.source, r.titles, r.records, r.lag_seconds) for r in story_spread(rows).collect())
    assert got == [("OFF coast ship sinks", s, 1, 1, lag) for s, lag in (("hackernews", 8.0), ("news_api", 0.0), ("reddit", 4.0))]


def test_sets_that_share_one_or_two_words_are_not_compared(spark):
    # Made-up sets: a word in all of them, one in each ten, and eight of their own; the last two are alike.
    sets = [(i, ["all", f"ten-{i // 10}", *(f"own-{i}-{j}" for j in range(8))]) for i in range(200)]
    sets.append((200, [*sets[-1][1][:-1], "other"]))
    compared = sets_to_compare(spark.createDataFrame(sets, "id long, words array<string>")).collect()
    assert [set(r) for r in compared] == [{199, 200}]

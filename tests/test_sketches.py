"""Approximate and profile jobs checked against brute-force versions."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedlens.plans import messages


@pytest.fixture(scope="module")
def enriched_rows(spark, sf01):
    # Event times can lie beyond year 9999, so they are compared as epoch numbers.
    df = messages.enrich_records(spark, sf01).select(
        "source", "title", "content", "dataset_url", "latency_seconds",
        F.unix_micros("event_time").alias("event_us"),
    )
    return [r.asDict() for r in df.collect()]


def test_latency_quantiles_rank_error(spark, sf01, enriched_rows):
    by_source = defaultdict(list)
    for r in enriched_rows:
        if r["latency_seconds"] is not None:
            by_source[r["source"]].append(r["latency_seconds"])
    got = messages.latency_quantiles(spark, sf01).collect()
    assert {r.source for r in got} == set(by_source)
    for r in got:
        values = sorted(by_source[r.source])
        n = len(values)
        assert r.records == n
        for q, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "estimate is not a latency of the group"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_titles_within_five_percent(spark, sf01, enriched_rows):
    exact = defaultdict(set)
    records = Counter()
    for r in enriched_rows:
        if r["event_us"] is not None and r["title"] is not None:
            key = (r["source"], r["event_us"] // 86_400_000_000)
            exact[key].add(r["title"])
            records[key] += 1
    got = messages.distinct_titles_approx(spark, sf01).withColumn("day", F.unix_date("day")).collect()
    assert len(got) == len(exact)
    for r in got:
        key = (r.source, r.day)
        assert r.records == records[key]
        assert abs(r.titles - len(exact[key])) <= 0.05 * len(exact[key])


def test_top_terms_approx_bounds(spark, sf01):
    exact = messages.content_terms(spark, sf01).collect()
    per_window = defaultdict(dict)
    for r in exact:
        per_window[r.window_start][r.words] = r["count"]
    approx = defaultdict(dict)
    for r in messages.top_content_terms_approx(spark, sf01).collect():
        approx[r.window_start][r.words] = r["count"]
    assert set(approx) == set(per_window)
    for w, counts in per_window.items():
        total = sum(counts.values())
        listed = approx[w]
        assert len(listed) == min(20, len(counts))
        for word, est in listed.items():
            assert abs(est - counts[word]) <= 0.001 * total
        ranked = sorted(counts.values(), reverse=True)
        if len(ranked) >= 20:
            kth = ranked[19]
            for word, c in counts.items():
                if c > kth + 0.002 * total:
                    assert word in listed


def test_dataset_field_profile_brute_force(spark, sf01, enriched_rows):
    import json

    records, empty, values = Counter(), Counter(), defaultdict(set)
    for r in enriched_rows:
        if r["source"] != "public_dataset" or r["content"] is None:
            continue
        try:
            obj = json.loads(r["content"])
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            key = (r["dataset_url"], k)
            records[key] += 1
            if v == "":
                empty[key] += 1
            if v is not None:
                values[key].add(v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
    got = messages.dataset_field_profile(spark, sf01).collect()
    assert {(r.dataset_url, r.field) for r in got} == set(records)
    for r in got:
        key = (r.dataset_url, r.field)
        assert (r.records, r.empty, r.distinct_values) == (records[key], empty[key], len(values[key]))

import re

import pytest

from feedlens.llm.corpus_jobs import source_mix
from feedlens.llm.mixing import mix, targets, words_taken


def test_targets_reshare_what_small_sources_cannot_give():
    assert targets({"a": 10, "b": 1000, None: 1000}) == pytest.approx({"a": 30, "b": 1980 * 2 / 3, None: 1980 / 3})
    assert targets({}) == {}
    assert targets({"a": 0, "b": 0}) == {"a": 0, "b": 0}


def check(docs, rows, tolerance):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in docs}
    sources, taken = {}, {}
    for i, _, s in docs:
        sources[s] = sources.get(s, 0) + size[i]
    wanted = targets(sources)
    assert sorted(r.doc_id for r in rows) == sorted(size)
    source = {i: s for i, _, s in docs}
    for r in rows:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], sources[s]) and r.target == pytest.approx(wanted[s])
        assert 0 <= r.taken <= 3 * r.size
        taken[s] = taken.get(s, 0) + r.taken
    for s in sources:
        assert taken[s] == pytest.approx(wanted[s], abs=tolerance)


@pytest.mark.parametrize("block_words", [1, 7, 4096])
def test_odd_rows(odd_documents, block_words):
    docs = [(r.doc_id, r.text, r.source) for r in odd_documents.collect()]
    pieces, slots = mix(odd_documents, block_words=block_words)
    check(docs, words_taken(pieces, slots).collect(), 1)


def test_no_rows(no_documents):
    pieces, slots = mix(no_documents)
    assert words_taken(pieces, slots).count() == 0 and slots.count() == 0


def test_whole_table_and_rerun(spark, sf01):
    docs = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    first = source_mix(spark, sf01).collect()
    check(docs, first, 1)
    assert sorted(first) == sorted(source_mix(spark, sf01).collect())


def test_any_stretch_of_the_schedule_follows_the_weights(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    pieces, slots = mix(docs, block_words=64)
    share = {r.source_no: r.target for r in pieces.select("source_no", "target").distinct().collect()}
    total = sum(share.values())
    first = [r.source_no for r in slots.orderBy("slot").limit(1000).collect()]
    for source, target in share.items():
        assert abs(first.count(source) - 1000 * target / total) < 8

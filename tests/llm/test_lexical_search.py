import math
import random
from collections import Counter, defaultdict

import pytest

from feedlens.llm import lexical_search as module
from feedlens.llm.corpus_jobs import benchmark_matches
from feedlens.llm.lexical_search import search, terms_of, write_index


def brute(docs, items, k=20):
    """Scores of all documents for all items, straight from the definition."""
    terms = {i: Counter(terms_of(t)) for i, t in docs}
    n = sum(bool(c) for c in terms.values())
    total = sum(sum(c.values()) for c in terms.values())
    df = Counter(t for c in terms.values() for t in c)
    out = {}
    for item, text in items:
        scores = defaultdict(int)
        for term in terms_of(text):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
            for doc, counts in terms.items():
                if tf := counts[term]:
                    scores[doc] += weight * (1_000_000_000 * tf // (1000 * tf + 12 * (75 + 25 * sum(counts.values()) * n // total)))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        if best:
            out[item] = [(d, -s) for s, d in best]
    return out


def by_item(df):
    out = defaultdict(list)
    for r in df.orderBy("item_id", "rank").collect():
        out[r.item_id].append((r.doc_id, r.score))
        assert r.rank == len(out[r.item_id])
    return dict(out)


@pytest.mark.parametrize("item_bytes", [1 << 20, 200])
def test_equals_full_scoring(spark, monkeypatch, item_bytes):
    """Also when the items take several passes, and when one has more terms than a mask holds."""
    monkeypatch.setattr(module, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(module, "BLOCK_BYTES", 4000)
    pick = random.Random(4)
    vocabulary = [f"w{int(pick.paretovariate(0.6)) % 300}" for _ in range(2000)]
    docs = [(i, " ".join(pick.choices(vocabulary, k=pick.choice([1, 5, 30, 200])))) for i in range(300)]
    docs += [(300 + i, docs[0][1]) for i in range(30)]
    items = [(i, " ".join(pick.choices(vocabulary, k=n))) for i, n in enumerate([1, 2, 5, 10, 40, 150, 400])]
    found = search(write_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)), spark.createDataFrame(items, "item_id long, text string"))
    assert by_item(found) == brute(docs, items)


def test_odd_rows(spark, odd_documents):
    items = [(1, "THE cat, the é É"), (2, None), (3, "..."), (4, "absent"), (5, "word"), (None, "cat")]
    queries = spark.createDataFrame([(*i, 0, "x") for i in items], "item_id long, text string, rank int, score string")
    docs = [(r.doc_id, r.text) for r in odd_documents.collect()]
    found = by_item(search(write_index(odd_documents), queries))
    assert found == brute(docs, [i for i in items if i[0]]) and set(found) == {1, 5}


def test_empty_tables(spark, no_documents, odd_documents):
    items = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert search(write_index(no_documents), items).count() == 0
    assert search(write_index(odd_documents), items.limit(0)).count() == 0


def test_benchmark_items(spark, sf001):
    def rows(name):
        return [tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select(*("doc_id", "text") if name == "documents" else ("item_id", "text")).collect()]

    assert by_item(benchmark_matches(spark, sf001)) == brute(rows("documents"), rows("benchmark"))

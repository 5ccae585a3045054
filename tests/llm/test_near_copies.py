import random
import re

import pytest

from feedlens.operators.components import components
from feedlens.llm.corpus_jobs import near_document_copies
from feedlens.llm.near_copies import least_matches, near_copies


def expected(rows, words):
    sets = {}
    for doc_id, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[doc_id] = {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    by_first = sorted(sets, key=lambda i: len(sets[i]))
    for n, i in enumerate(by_first):
        for j in by_first[n + 1 :]:
            if 5 * len(sets[i]) < 4 * len(sets[j]):
                break
            common = len(sets[i] & sets[j])
            if common and 5 * common >= 4 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(s), top(i)) for i, s in sets.items()}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("words", [1, 2, 5])
def test_odd_rows(spark, odd_documents, words):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert found(near_copies(odd_documents.union(odd_documents), words)) == expected(rows, words)


def test_chains_of_edited_texts(spark):
    # Made-up texts: families that drift away from their first member word by word.
    r = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(6):
        text = r.choices(vocabulary, k=r.randint(20, 120))
        for _ in range(40):
            text = list(text)
            for _ in range(r.randint(0, max(1, len(text) // 18))):
                text[r.randrange(len(text))] = r.choice(vocabulary)
            rows.append((len(rows) * 7 % 240, " ".join(text)))
    assert found(near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 2)) == expected(rows, 2)


def test_no_rows(no_documents):
    assert near_copies(no_documents).count() == 0


def test_whole_table(spark, sf01):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    rows = near_document_copies(spark, sf01)
    assert found(rows) == expected(docs, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.collect())


def test_batches_ask_for_more_matches_as_they_go():
    limits = least_matches(0.8)
    assert limits == sorted(limits) and limits[-1] < 0.8 * 128


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(0, 100)] + [(500, i) for i in range(501, 700)] + [(900, 900)]
    rows = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert rows == {**{i: 0 for i in range(1, 101)}, **{i: 500 for i in range(501, 700)}}

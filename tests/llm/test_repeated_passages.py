import hashlib
import random

import numpy as np
import pytest

from feedlens.llm.corpus_jobs import documents_without_repeats
from feedlens.llm.repeated_passages import anchors, multikey_order, remove_repeats


def expected(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\x01" * length
            seen.add(window)
        runs, last = [], 0
        for i, g in enumerate(gone):
            if g and not last:
                runs.append([i, i])
            if g:
                runs[-1][1] = i + 1
            last = g
        out[doc_id] = (len(data), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def found(df):
    return {r.doc_id: (r.n_bytes, r.removed, bytes(r.kept)) for r in df.collect()}


def test_odd_rows(spark, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert found(remove_repeats(odd_documents, length=10, gram=4)) == expected(rows, 10)


@pytest.mark.parametrize("seed", range(2))
def test_passages_in_many_texts(spark, seed):
    # Made-up texts that share passages, with small alphabets that make anchors tie.
    r = random.Random(seed)
    passages = ["".join(r.choices("ab é" if i % 2 else "abcdefgh ", k=r.randint(5, 300))) for i in range(12)]
    texts = ["".join(r.choice(passages)[r.randint(0, 9) :] + "".join(r.choices("xyz ", k=r.randint(0, 40))) for _ in range(r.randint(0, 12))) for _ in range(60)]
    texts += ["ab" * 400, "a" * 900, texts[3], texts[3]]
    rows = [(i * 13 % 101, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(remove_repeats(docs)) == expected(rows, 100)


def test_no_rows(no_documents):
    assert remove_repeats(no_documents).count() == 0


def test_whole_table(spark, sf01):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    right = {i: (n, sum(b - a for a, b in runs), len(runs), hashlib.sha256(kept).hexdigest()) for i, (n, runs, kept) in expected(docs, 100).items()}
    assert {r.doc_id: tuple(r)[1:] for r in documents_without_repeats(spark, sf01).collect()} == right


def test_multikey_order():
    r = np.random.default_rng(1)
    columns = [r.integers(0, n, 500) for n in (3, 4, 5, 1000)]
    assert [tuple(c[i] for c in columns) for i in multikey_order(columns)] == sorted(zip(*columns, strict=True))


def test_long_texts_have_the_same_anchors_in_parts():
    data = np.random.default_rng(4).integers(97, 100, 5000).astype(np.uint8)
    offsets = np.array([0, 30, 30, 2500, 2540, 5000])

    def by_window(most):
        lead, _, start, span = anchors(data, offsets, 40, 8, most)
        return [(int(s) + i, int(x)) for x, s, n in zip(lead, start, span, strict=True) for i in range(n)]

    assert by_window(300) == by_window(10000) and len(by_window(300)) == 2431 + 1 + 2421

import random
from collections import Counter

import pytest

from feedlens.llm import spelling as module
from feedlens.llm.spelling import count_words, spelling_forms


def near(a, b):
    """Whether one character inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute(counts, ratio=5):
    found = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in found.items() if v}
    form = {w: f for w, f in form.items() if counts[f] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), counts[w], len(found[w]), counts.get(form.get(w))) for w in counts}


def result(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


@pytest.mark.parametrize("range_words", [100_000, 13])
def test_equals_comparing_all_words(spark, monkeypatch, range_words):
    """Words of few letters, so that most have many neighbours; also when tries are numbered in many ranges."""
    monkeypatch.setattr(module, "RANGE_WORDS", range_words)
    pick = random.Random(6)
    words = {"".join(pick.choices("abÀ", k=pick.randint(1, 7))) for _ in range(400)} | {"", "𝒳𝒳", "𝒳", "𝒳a"}
    counts = {w: 5 ** pick.randint(0, 6) + pick.randint(0, 1) for w in words}
    assert result(spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long"))) == brute(counts)


def test_counts_whole_texts(spark, odd_documents):
    long_word = "longer" * 400
    rows = [(1, "Letter letter LETTER"), (2, "lettre, letter\nletter!"), (3, None), (4, f"{long_word} " * 6), (5, "Écoles écoles École short " * 5)]
    counted = count_words(spark.createDataFrame(rows, "doc_id long, text string"))
    want = Counter({"letter": 5, long_word: 6, "Écoles": 5, "écoles": 5})
    assert Counter(dict(map(tuple, counted.collect()))) == want
    assert result(spelling_forms(counted)) == brute(want)
    assert count_words(odd_documents).count() == 0


def test_no_words(spark, no_documents):
    assert spelling_forms(count_words(no_documents)).count() == 0

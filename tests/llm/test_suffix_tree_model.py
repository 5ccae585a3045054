import math
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from feedlens.llm.corpus_jobs import document_scores
from feedlens.llm.suffix_tree_model import score_texts


def expected(rows):
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in rows}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    counts = Counter(w for i, words in tokens.items() if not held[i] for w in words)
    n, v = sum(counts.values()), len(counts)
    return {i: (held[i], len(w), sum(counts[x] > 0 for x in w), n, sum(math.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w)) for i, w in tokens.items()}


def check(rows, docs):
    right = expected(docs)
    assert sorted(r.doc_id for r in rows) == sorted(right)
    for r in rows:
        held, tokens, known, total, base = right[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, tokens, known, total)
        assert r.base_score == pytest.approx(base) and -1e9 < r.score < 0


def test_odd_rows(spark, odd_documents):
    check(score_texts(odd_documents).collect(), [(r.doc_id, r.text) for r in odd_documents.collect()])


def test_no_rows(no_documents):
    assert score_texts(no_documents).count() == 0


def test_held_out_texts_score_better_than_by_word_counts(spark, sf01):
    rows = document_scores(spark, sf01).collect()
    check(rows, [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()])
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


class Tree:
    """The same model over plain dictionaries, for texts whose rare words all end in "zz"."""

    def __init__(self, texts):
        words = Counter(w for t in texts for w in t.split())
        self.words, self.docs = words, len(texts)
        rare = {w: c for w, c in words.items() if c < 20}
        assert all(w[-2:] == "zz" for w in rare)
        self.mass = {w: c + 0.5 for w, c in words.items() if c >= 20} | {None: len(texts) + 0.5, "zz": sum(rare.values()) + 0.5 * len(rare) + 0.5}
        self.mass |= dict.fromkeys(range(255), 0.5)  # endings that no word has
        self.whole = sum(self.mass.values())
        self.next = defaultdict(Counter)
        for t in texts:
            s = self.symbols(t)
            for i in range(1, len(s)):
                for d in range(min(i, 3) + 1):
                    self.next[s[i - d : i]][s[i]] += 1
        self.kept = {c for c, n in self.next.items() if c and sum(n.values()) >= 20 and self.gain(c) > 0.5 * len(n) * math.log(sum(n.values()))}

    def symbols(self, text):
        return ("^", *(w if self.words[w] >= 20 else "zz" for w in text.split()), None)

    def gain(self, context):
        n, shorter = self.next[context], self.next[context[1:]]
        return sum(k * math.log(k / sum(n.values()) / (shorter[x] / sum(shorter.values()) if context[1:] else self.mass[x] / self.whole)) for x, k in n.items())

    def p(self, context, symbol):
        if not context:
            return self.mass[symbol] / self.whole
        shorter, n = self.p(context[1:], symbol), self.next[context]
        return (len(n) * shorter + n[symbol]) / (len(n) + sum(n.values())) if context in self.kept else shorter

    def score(self, text):
        s = self.symbols(text)
        inside = sum(math.log10((self.words[w] + 0.5) / self.mass["zz"]) for w in text.split() if self.words[w] < 20)
        return inside + sum(math.log10(self.p(s[max(0, i - 3) : i], s[i])) for i in range(1, len(s)))


def test_contexts_count_however_small_their_share(spark):
    # Made-up texts: three phrases, each far below a thousandth of all words, among evenly mixed filler.
    r = random.Random(5)
    texts = [" ".join(r.choices("abcdefgh", k=300)) for _ in range(400)]
    texts += [r.choice(["one two three four", "six two three five", f"rare{i}zz two a"]) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    held = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 5 == 1}
    tree = Tree([t for i, t in enumerate(texts) if i not in held])
    assert {("two",), ("one", "two", "three"), ("six", "two", "three")} <= tree.kept
    for context in tree.kept:
        assert sum(tree.p(context, x) for x in tree.mass) == pytest.approx(1)
    rows = score_texts(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.score == pytest.approx(tree.score(texts[row.doc_id])), texts[row.doc_id][:40]


def scratch_bytes(spark):
    """Bytes of all shuffle files and of all checkpoints."""
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    shuffled = [blocks.apply(i) for i in range(blocks.size())]
    kept = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")).rglob("*")
    return sum(f.length() for f in shuffled if f.getName().startswith("shuffle_")) + sum(f.stat().st_size for f in kept if f.is_file())


def test_scratch_files_take_less_than_a_quarter_of_the_texts(spark):
    # Made-up texts in which most pairs of words are new.
    r = random.Random(6)
    words = ["".join(r.choices("abcdefghijklmnop", k=7)) for _ in range(1500)]
    texts = [" ".join(r.choices(words, k=400)) for _ in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    before = scratch_bytes(spark)
    scored = score_texts(docs)
    assert scratch_bytes(spark) - before < sum(map(len, texts)) / 4
    assert scored.count() == len(texts)

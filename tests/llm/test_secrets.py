import hashlib
import re

from feedlens.llm.corpus_jobs import document_secrets
from feedlens.llm.secrets import RULES, scan, trigram_query

BASE = [
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]

# Made-up credentials for the test.
TEXTS = [
    "password: hunter22 and TOKEN='abc' then api_key = \"Zz9/+=zz\"", "AKIA" + "Z" * 15 + " AKIA" + "Q7" * 9 + "x", "é🙂 secret=abcdef0123456789abcdef0123",
    "password: token: abcdefgh", "deadbeef" * 3, "deadbeef" * 2, "apikey=abcdef apikey=abcdef", None, "", "-----BEGIN RSA PRIVATE KEY-----", "tokentoken=aaaaaaaaa\nsecret =",
]


def expected(text):
    found = []
    for number, (_, pattern, group, least) in enumerate(BASE):
        found += [(m.start(), number, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found)


def test_spans(spark):
    docs = spark.createDataFrame([(i if i % 4 else None, t, ["x"], "y") for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, kinds array<string>, found string")
    rows = scan(docs).collect()
    assert len(rows) == 2 * len(TEXTS)
    base = sorted(str([tuple(s) for s in r.found if s.kind_no < 3]) for r in rows)
    assert base == sorted(str(expected(t)) for t in TEXTS * 2)
    assert sum(s.kind_no == 3 for r in rows for s in r.found) == 2


def test_trigram_queries_hold_for_every_match():
    assert trigram_query(RULES[2].pattern) == []
    assert frozenset({"aki", "kia"}) in trigram_query(RULES[1].pattern)
    sets = trigram_query(RULES[0].pattern)
    for word in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        assert any(all(t in word for t in s) for s in sets), word


def test_no_rows(no_documents):
    assert scan(no_documents).count() == 0


def test_whole_table(spark, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()}
    rows = document_secrets(spark, sf01).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    hits = 0
    for r in rows:
        spans = expected(texts[r.doc_id])
        hits += len(spans)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        assert r.base_sha256 == hashlib.sha256(",".join(f"{BASE[k][0]}:{a}:{b}" for a, k, b in spans).encode()).hexdigest()
    assert hits > 10

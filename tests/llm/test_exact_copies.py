import hashlib
from collections import defaultdict

import pytest

from feedlens.llm.corpus_jobs import exact_document_copies
from feedlens.llm.exact_copies import mark_copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return sorted((i, max(ids), len(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids)


def found(df):
    return sorted((r.doc_id, r.keep_id, r.copies, bytes(r.digest).hex()) for r in df.collect())


@pytest.mark.parametrize("table_bytes", [64 << 20, 1, 900])
def test_groups_whatever_the_table_holds(spark, odd_documents, table_bytes):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert found(mark_copies(odd_documents, table_bytes=table_bytes)) == expected(rows)


def test_no_rows(no_documents):
    assert mark_copies(no_documents).count() == 0


def test_whole_table(spark, sf01):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    rows = exact_document_copies(spark, sf01).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected(docs)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)

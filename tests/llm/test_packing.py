import os
import zlib

import numpy as np
import pytest

from feedlens.llm.corpus_jobs import default_tokenizer, packed_documents
from feedlens.llm.packing import pack, pieces, sum_of_squares


def ids_of(texts):
    from tokenizers import Tokenizer

    codes = Tokenizer.from_file(default_tokenizer()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array([*c.ids, 1], dtype="<u4") for c in codes]


def check(docs, rows, room):
    sequences = {}
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(by_doc) == {i for i, _ in docs}
    for (doc_id, _), ids in zip(docs, ids_of([t for _, t in docs]), strict=True):
        parts = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in parts] == [(i, i * room) for i in range(-(-len(ids) // room))]
        assert all(r.length == len(ids[r.start : r.start + room]) for r in parts)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + room].tobytes()) for r in parts)
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= room
    return len(sequences), sum(r.length for r in rows)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
class TestDocuments:
    def test_odd_rows(self, spark, odd_documents):
        # Made-up texts with marks, digits, control characters and a special token's name.
        more = spark.createDataFrame([(100, "it's, A.B. x'S. É. É, a,. 2024\x1fx y é ́a <|endoftext|>b ΑΣ Σ z"), (101, "\x00 \x85a")], "doc_id long, text string")
        docs = odd_documents.select("doc_id", "text").union(more)
        rows = pack(pieces(docs, default_tokenizer(), sequence_tokens=64), 64, shard_pieces=20).collect()
        check([(r.doc_id, r.text) for r in docs.collect()], rows, 64)

    def test_no_rows(self, no_documents):
        assert pack(pieces(no_documents, default_tokenizer())).count() == 0

    def test_whole_table_wastes_little(self, spark, sf01):
        docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
        made, tokens = check(docs, packed_documents(spark, sf01).collect(), 4096)
        assert made <= -(-tokens // 4096) * 1.01 + 1


def test_sum_of_squares_fills_sequences():
    lengths = np.minimum(np.exp(np.random.default_rng(1).normal(6.5, 1, 5000)).astype(int) + 1, 4096)
    number = sum_of_squares(lengths, 4096)
    filled = np.bincount(number, weights=lengths)
    assert filled.max() <= 4096 and len(filled) <= 1.02 * lengths.sum() / 4096 + 2

"""Ranked lexical search over an index of document blocks.

A block of texts is indexed by itself: for every term, the documents that hold
it and how often.  To rank a block for an item, bit maps of the item's terms
are laid over each other, so that each document gets the mask of the terms it
holds.  Documents with equal masks form a group with one highest possible
score.  Groups are scored from the best one down, until the documents found
beat all that the next group could reach; only the best of each block leave it.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.blocks import BLOCK_BYTES, blocks_of, pack_blocks
from feedlens.session import new_work_dir

# Letters, digits and everything beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ITEM_BYTES = 1 << 20

INDEX = "block long, ids binary, lengths binary, terms string, starts binary, docs binary, counts binary"


def terms_of(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def _postings(texts: Iterator[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Length of each text, the terms, and for each term its texts and occurrences from ``starts`` on."""
    number: defaultdict[str, int] = defaultdict()
    number.default_factory = number.__len__
    lengths, held = [], []
    for text in texts:
        found = TERM.findall(text)
        lengths.append(len(found))
        held.append(np.fromiter(map(number.__getitem__, found), dtype=np.int64, count=len(found)))
    lower: dict[str, int] = {}
    folded = np.array([lower.setdefault(t.translate(LOWER), len(lower)) for t in number], dtype=np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    pairs, counts = np.unique(folded[np.concatenate([np.zeros(0, dtype=np.int64), *held])] * len(lengths) + rows, return_counts=True)
    starts = np.searchsorted(pairs, np.arange(len(lower) + 1) * max(1, len(lengths)))
    return np.array(lengths, dtype=np.int64), list(lower), starts, pairs % max(1, len(lengths)), counts


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, block in blocks_of(batch):
            texts = (block.body[a:b].tobytes().decode() for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True))
            lengths, terms, starts, docs, counts = _postings(texts)
            values = [number, block.ids.tobytes(), lengths.tobytes(), " ".join(terms), starts.tobytes(), docs.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes()]
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.string(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=["block", "ids", "lengths", "terms", "starts", "docs", "counts"])


def write_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Indexes whole texts, null as empty, and returns the stored index, one row per block.

    Rows without an id are left out.
    """
    path = new_work_dir(docs.sparkSession, "lexical-index")
    pack_blocks(docs, id_col, text_col, BLOCK_BYTES).mapInArrow(_index, INDEX).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(INDEX).parquet(path)


class Shard:
    """One block of the index, read for a set of terms."""

    def __init__(self, row: pa.RecordBatch, wanted: set[str]) -> None:
        def numbers(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(row[name][0].as_py(), dtype=kind)

        self.ids, self.lengths, self.starts = (numbers(c, np.int64) for c in ("ids", "lengths", "starts"))
        self.docs, self.counts = numbers("docs", np.int32), numbers("counts", np.int32)
        self.place = {t: i for i, t in enumerate(row["terms"][0].as_py().split(" ")) if t in wanted}

    def range_of(self, term: str) -> slice:
        at = self.place[term]
        return slice(int(self.starts[at]), int(self.starts[at + 1]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))


def _held_by(wanted: set[str]):
    """Per block: documents holding each wanted term; under no term, documents with any term and all terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            shard = Shard(row, wanted)
            held = [(t, int(shard.starts[i + 1] - shard.starts[i]), 0) for t, i in shard.place.items()]
            term, df, total = zip(*held, (None, int((shard.lengths > 0).sum()), int(shard.lengths.sum())), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(term, pa.string()), pa.array(df, pa.int64()), pa.array(total, pa.int64())], names=["term", "df", "total"])

    return run


def _by_mask(shard: Shard, terms: list[str], most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of each document by the mask of ``terms`` it holds, and the highest score of each group.

    ``most`` is the highest score that each term gives.  Masks of more than 64
    terms are put together from parts.
    """
    group, bound = np.zeros(len(shard.ids), dtype=np.int64), np.zeros(1, dtype=np.int64)
    for low in range(0, len(terms), 64):
        mask = np.zeros(len(shard.ids), dtype=np.uint64)
        for bit, term in enumerate(terms[low : low + 64]):
            mask[shard.docs[shard.range_of(term)]] |= np.uint64(1 << bit)
        masks, part = np.unique(mask, return_inverse=True)
        adds = sum(((masks >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) * m for bit, m in enumerate(most[low : low + 64]))
        pairs, group = np.unique(group * len(masks) + part, return_inverse=True)
        bound = bound[pairs // len(masks)] + adds[pairs % len(masks)]
    return group, bound


def best_documents(shard: Shard, weights: dict[str, int], gain: dict[str, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents of a block for one item, and their scores above 0."""
    terms = [t for t in weights if t in shard.place and weights[t] > 0]
    if not terms:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    group, bound = _by_mask(shard, terms, np.array([weights[t] * int(gain[t].max()) for t in terms]))
    order = np.argsort(-bound[group], kind="stable")
    reach, scores, done, step = bound[group][order], np.zeros(len(order), dtype=np.int64), 0, 8 * k
    while done < len(order) and reach[done] > 0:
        # Whole groups only: documents with equal masks are scored together.
        upto = int(np.searchsorted(-reach, -reach[min(done + step, len(order)) - 1], side="right"))
        chosen = np.zeros(len(order), dtype=bool)
        chosen[order[done:upto]] = True
        for term in terms:
            docs = shard.docs[shard.range_of(term)]
            use = chosen[docs]
            scores[docs[use]] += weights[term] * gain[term][use]
        done, step = upto, 2 * step
        if done < len(order) and done >= k and np.partition(scores[order[:done]], -k)[-k] > reach[done]:
            break
    rows = order[:done]
    rows = rows[scores[rows] > 0]
    rows = rows[np.lexsort((shard.ids[rows], -scores[rows]))][:k]
    return shard.ids[rows], scores[rows]


def _rank(items: dict[int, Counter], weight: dict[str, int], documents: int, total: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            shard = Shard(row, set(weight))
            length = 75 + 25 * shard.lengths * documents // max(1, total)
            gain = {}
            for term in shard.place:
                at = shard.range_of(term)
                n = shard.counts[at].astype(np.int64)
                gain[term] = 1_000_000_000 * n // (1000 * n + 12 * length[shard.docs[at]])
            for item, terms in items.items():
                ids, scores = best_documents(shard, {t: n * weight[t] for t, n in terms.items() if t in weight}, gain, k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item, dtype=np.int64)), pa.array(ids), pa.array(scores)], names=["item_id", "doc_id", "score"])

    return run


def search(index: DataFrame, items: DataFrame, k: int = 20, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of ``index`` for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z as
    lower case.  A term counts more the fewer documents hold it; its repeats
    in a document count less and less, and less in long documents.  Repeats in
    the item count in full.  Equal scores are ranked by document id, and
    documents without any of the terms are left out, so an item without known
    terms has no rows.  Of items that share an id, the smallest text counts;
    items without an id are left out.

    Items are taken in sets of about a megabyte of text, each of which passes
    over the index once.
    """
    spark, hits = index.sparkSession, []
    queries = items.groupBy(F.col(id_col).cast("long").alias("item_id")).agg(F.min(text_col).alias("text"))
    # One task deals out the sets, as each of them costs a pass over the index anyway.
    for row in pack_blocks(queries.coalesce(1), "item_id", "text", ITEM_BYTES).toLocalIterator():
        _, block = next(blocks_of(pa.table({c: [v] for c, v in row.asDict().items()})))
        words = {int(i): Counter(terms_of(block.body[a:b].tobytes().decode())) for i, a, b in zip(block.ids, block.offsets[:-1], block.offsets[1:], strict=True)}
        held = index.mapInArrow(_held_by({t for w in words.values() for t in w}), "term string, df long, total long")
        df = {t: (n, total) for t, n, total in held.groupBy("term").agg(F.sum("df"), F.sum("total")).collect()}
        documents, total = df.pop(None, (0, 0))
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, (n, _) in df.items()}
        hits.append(index.mapInArrow(_rank(words, weight, documents, total, k), "item_id long, doc_id long, score long"))
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for part in hits:
        found = found.unionByName(part)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")

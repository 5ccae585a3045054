"""Corpus jobs over the ``documents``, ``embeddings`` and preference tables.

Each job is a function of ``(spark, data_dir)`` that reads its whole table and
returns one row per document (or piece, query or pair).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import exact_copies, language_id, lexical_search, mixing, near_copies, near_vectors, nearest, packing, repeated_passages, secrets, suffix_tree_model
from feedlens.sources.tables import read_table


def fold(folds: int = 5):
    """A document's fold: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts; of each, the row with the largest id stays."""
    marked = exact_copies.mark_copies(read_table(spark, data_dir, "documents"))
    return marked.select("doc_id", "keep_id", F.col("copies").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their word pairs; the smallest id stays."""
    found = near_copies.near_copies(read_table(spark, data_dir, "documents"), words=2)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    pieces, slots = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixing.words_taken(pieces, slots).select("doc_id", "size", "source_size", "target", "taken")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in document texts: counts per kind, all spans, and a digest of the base kinds' spans."""
    found = secrets.scan(read_table(spark, data_dir, "documents"))
    kinds = F.array(*[F.lit(r.kind) for r in secrets.RULES])
    base = len(secrets.BASE_RULES)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["end"])), ",")

    def count(number):
        return F.size(F.filter("found", lambda s: s["kind_no"] == number)).cast("long")

    counts = [count(n).alias(f"n_{r.kind}") for n, r in enumerate(secrets.BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("found", lambda s: s["kind_no"] < base)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's token pieces and their places in sequences of at most 4096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(packing.pieces(docs, tokenizer_path or default_tokenizer()))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest.nearest(rows, rows.filter(F.col("vec_id") % 50 == 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw a fifth of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.filter(fold() != 0))
    return language_id.predict(docs.select("doc_id", "text"), model).select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every text under a model that never saw a fifth of them, beside that of plain word counts."""
    return suffix_tree_model.score_texts(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes and more that an earlier text holds."""
    cleaned = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of embeddings with a cosine of 0.95 or more; of each, the smallest id stays."""
    found = near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match the words of each benchmark item best."""
    index = lexical_search.write_index(read_table(spark, data_dir, "documents"))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"))

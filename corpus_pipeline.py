"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns the
documents it keeps, with the same columns; the last one returns token pieces
and their places in sequences.  ``run`` writes every stage's result to the
checkpoint folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import exact_copies, language_id, mixing, near_copies, packing
from feedlens.llm.corpus_jobs import default_tokenizer
from feedlens.session import new_work_dir
from feedlens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those whose language cannot be told.

    If no document names its language, all that have letters stay.
    """
    return language_id.recognised(docs, language_id.train(docs))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that are equal but for the case of A-Z, keeps the one with the largest id.

    Different texts all stay, also when they share an id or have none.
    """
    kept = exact_copies.copy_groups(docs).select("keep_id", F.hex("digest").alias("kept_digest"))
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    marked = docs.select(F.struct("*").alias("doc"), F.upper(F.sha2(lower, 256)).alias("digest"))
    same = (F.col("digest") == F.col("kept_digest")) & F.col("doc.doc_id").eqNullSafe(F.col("keep_id"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["digest"]).select("doc.*")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Each document as ``doc`` beside a key of its own, as ids may be shared or missing.

    The keys are stored, since a stage that reads them twice must see the same ones.
    """
    path = new_work_dir(docs.sparkSession, "keyed-documents")
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    keyed.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(keyed.schema).parquet(path)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group linked by four fifths common five-word shingles, keeps the smallest id.

    A document without an id stays only if none of its group has one.
    """
    keyed = with_row_keys(docs)
    groups = near_copies.near_copies(keyed.select("row", "doc.text"), id_col="row").select(F.col("doc_id").alias("row"), "component_id")
    first = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    kept = keyed.select("row", first.alias("first")).join(groups, "row").groupBy("component_id").agg(F.min("first")["row"].alias("row"))
    return keyed.join(kept, "row", "left_semi").select("doc.*")


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their target weights.

    A document appears as often as the mix takes it whole; where the mix cuts
    it, its first words follow as a document of their own.
    """
    keyed = with_row_keys(docs)
    pieces, slots = mixing.mix(keyed.select("row", "doc.doc_id", "doc.text", "doc.source"), id_col="row", order_col="doc_id")
    taken = mixing.words_taken(pieces, slots).filter("taken > 0").select(F.col("doc_id").alias("row"), F.expr("taken div size").alias("whole"), F.expr("cast(taken % size as int)").alias("rest"))
    times = taken.select("*", F.explode(F.sequence(F.lit(1), F.col("whole") + F.when(F.col("rest") > 0, 1).otherwise(0))).alias("time"))
    text = F.when(F.col("time") > F.col("whole"), mixing.first_words("doc.text", "rest")).otherwise(F.col("doc.text"))
    return keyed.join(times, "row").select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of at most 4096 tokens."""
    return packing.pack(packing.pieces(docs, default_tokenizer()))


STAGES = [
    ("known language", known_language),
    ("exact copies", one_of_equal_texts),
    ("near copies", one_of_near_copies),
    ("source weights", weighted_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.option("compression", "zstd").parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The word-count job: text lines in, a (word, count) table out."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.words import word_count
from feedlens.session import new_work_dir
from feedlens.sources.tables import read_corpus_lines


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over every line of the landed text files (lazy plan)."""
    return word_count(read_corpus_lines(spark, data_dir))


def write_word_counts(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Run the job and write the (word, count) table as Parquet."""
    word_counts(spark, data_dir).write.mode("errorifexists").parquet(out_path)


def word_count_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The whole job: count words of every line, write the (word, count) table, return it.

    Without ``out_path`` the table goes to a new folder under the checkpoint root.
    """
    out_path = out_path or new_work_dir(spark, "word-counts")
    write_word_counts(spark, data_dir, out_path)
    return spark.read.parquet(out_path)


def count_words_in(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Word counts of lines held by the caller, distributed as a DataFrame first.

    Meant for a handful of lines; landed text belongs in a table or files.
    """
    return word_count(spark.createDataFrame([(line,) for line in lines], "line string"))


def text_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of plain text files, one row per line, as the job's input."""
    return spark.read.text(path).withColumnRenamed("value", "line")

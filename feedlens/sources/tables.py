"""Readers for the landed tables: one Parquet dataset per table name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCAN_PARTITIONS = "spark.feedlens.scanPartitions"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Deal rows round-robin over as many partitions as ``spark.feedlens.scanPartitions`` says.

    Parsing JSON and tokenising text are CPU-bound per row, and one task reads
    a file written as a single row group.  Whoever runs a job over such files
    sets the number; without it, rows stay as they are scanned.  The exchange
    sorts before partitioning, so a retried task gets the same rows.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic as landed frames: key, value, topic, partition, offset, timestamp, timestampType."""
    return spread(read_table(spark, data_dir, "messages"))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed HTTP responses of the polling cycles."""
    return spread(read_table(spark, data_dir, "responses"))


def read_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed catalogue (small; broadcast only after a size check)."""
    return read_table(spark, data_dir, "feeds")


def read_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the landed text files."""
    return spread(read_table(spark, data_dir, "corpus_lines"))

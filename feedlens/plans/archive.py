"""Batch jobs around the Parquet archive, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.schemas import ENRICHED_FIELDS
from feedlens.functions.time import DEFAULT_NOW
from feedlens.operators import records, stats
from feedlens.session import new_work_dir
from feedlens.sources.archive import merge_into_archive, read_archive, write_archive
from feedlens.sources.story_history import read_history, update_history
from feedlens.sources.tables import read_messages


def archive_roundtrip(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Archive every enriched record as Parquet partitioned by source and read it back."""
    path = new_work_dir(spark, "archive")
    enriched = records.decode_and_enrich(read_messages(spark, data_dir), now, watermark=None)
    write_archive(enriched.select(*ENRICHED_FIELDS), path, mode="errorifexists")
    return read_archive(spark, path)


def archive_replay_stats(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Per-source window statistics rebuilt from the archive instead of the topic."""
    return stats.source_stats(archive_roundtrip(spark, data_dir, now))


def _utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def archive_backfill_merge(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_NOW,
    first_before: str = "2026-03-06 00:00:00",
    second_from: str = "2026-03-04 00:00:00",
) -> DataFrame:
    """Three overlapping backfills merged into one archive keyed by (partition, offset).

    Run one takes frames appended before ``first_before``, run two those from
    ``second_from`` on, run three all frames.  Overlaps replace rows instead of
    adding them, so the archive ends with exactly one row per frame.
    """
    path = new_work_dir(spark, "keyed-archive")
    frames = read_messages(spark, data_dir)
    broker = F.col("timestamp")
    runs = [
        frames.filter(broker < F.lit(_utc(first_before))),
        frames.filter(broker >= F.lit(_utc(second_from))),
        frames,
    ]
    for i, run in enumerate(runs):
        enriched = records.decode_and_enrich(run, now, watermark=None)
        merge_into_archive(spark, enriched, path, new_work_dir(spark, f"merge-staging-{i}"))
    return read_archive(spark, path, keyed=True)


def story_history_job(spark: SparkSession, data_dir: str, cut: str = "2026-03-06 00:00:00") -> DataFrame:
    """The versions of every story's text, built in two runs: frames appended before ``cut``, then the rest."""
    path, frames = new_work_dir(spark, "stories"), read_messages(spark, data_dir)
    for run in (F.col("timestamp") < F.lit(_utc(cut)), F.col("timestamp") >= F.lit(_utc(cut))):
        update_history(records.decode_and_enrich(frames.filter(run), watermark=None), path)
    return read_history(spark, path)

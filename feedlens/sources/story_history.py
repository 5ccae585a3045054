"""The history of every story's text: a table of versions that grows run by run.

Each poll sends the same stories again.  The history keeps one row per version
of a story's text with the time in which it held.  A run writes the versions of
the stories that it brings news of, and nothing else; readers take each story
from its latest run.  Beside the versions, a run keeps its sightings (time and
digest of the text, without the text), from which a late record finds its place
in versions written long ago.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.session import move_folder, new_work_dir, path_exists

STORY = ["source", "title"]
SIGHTINGS = "source string, title string, at struct<event_time: timestamp, partition: int, offset: long>, digest binary, run int"
VERSIONS = "source string, title string, version long, content string, digest binary, valid_from timestamp, valid_to timestamp, sightings long, run int"
SLICE_SECONDS = 3600


def _read(spark: SparkSession, path: str, kind: str, schema: str) -> DataFrame:
    if not path_exists(spark, f"{path}/run=0"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/run=*/{kind}")


def _join_stories(rows: DataFrame, stories: DataFrame, how: str, *also: str) -> DataFrame:
    """Join by story, where a null source is a source of its own, and by the columns ``also``."""
    same = rows["source"].eqNullSafe(stories["source"]) & (rows["title"] == stories["title"])
    for name in also:
        same &= rows[name].eqNullSafe(stories[name])
    return rows.join(stories, same, how)


def _runs(rows: DataFrame, *parts: str) -> DataFrame:
    """Unbroken runs of equal text: their first place in the order, digest and sightings."""
    keys = [*STORY, *parts]
    in_order = Window.partitionBy(*keys).orderBy("at")
    before = F.lag(F.struct("digest")).over(in_order)
    changes = F.when(before.isNotNull() & before["digest"].eqNullSafe(F.col("digest")), 0).otherwise(1)
    numbered = rows.withColumn("changes", changes).withColumn("version", F.sum("changes").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "version").agg(F.min("at").alias("at"), F.first("digest").alias("digest"), F.sum("sightings").alias("sightings"))


def versions_of(sightings: DataFrame) -> DataFrame:
    """Versions of the stories in ``sightings``, without their texts.

    Runs are found within each hour first and then over the hours, so a story
    that is sent all the time brings one row per hour and text to its window.
    """
    by_hour = sightings.select(*STORY, "at", "digest", F.lit(1).cast("long").alias("sightings"), F.floor(F.unix_micros("at.event_time") / (SLICE_SECONDS * 1_000_000)).alias("hour"))
    runs = _runs(_runs(by_hour, "hour").drop("version", "hour"))
    following = F.lead("at").over(Window.partitionBy(*STORY).orderBy("version"))
    return runs.select(*STORY, "version", "digest", F.col("at.event_time").alias("valid_from"), following["event_time"].alias("valid_to"), "sightings")


def update_history(enriched: DataFrame, path: str) -> int:
    """Adds the records of ``enriched`` to the history at ``path`` and returns how many were new.

    ``enriched`` carries the topic's ``partition`` and ``offset``, by which
    records that an earlier run has seen are left out; a repeated run writes
    nothing.  A run appears in one step, so one that is stopped leaves the
    history as it was.  One run at a time may write.
    """
    spark = enriched.sparkSession
    rows = enriched.filter(F.col("event_time").isNotNull() & F.col("title").isNotNull()).select(
        *STORY, F.struct("event_time", "partition", "offset").alias("at"), F.unhex(F.sha2("content", 256)).alias("digest"), "content"
    )
    seen = _read(spark, path, "sightings", SIGHTINGS).drop("run")
    work = new_work_dir(spark, "story-history")
    known = seen.select(F.col("at.partition").alias("partition"), F.col("at.offset").alias("offset"))
    new = (rows["at"]["partition"] == known["partition"]) & (rows["at"]["offset"] == known["offset"])
    rows.join(known, new, "left_anti").write.parquet(work)
    fresh = spark.read.schema(rows.schema).parquet(work)
    added = fresh.count()
    if not added:
        return 0
    stories = fresh.select(*STORY).distinct()
    versions = versions_of(_join_stories(seen, stories, "left_semi").unionByName(fresh.drop("content")))
    old = _join_stories(read_versions(spark, path), stories, "left_semi").select(*STORY, "digest", "content")
    texts = old.unionByName(fresh.drop("at")).filter("digest is not null").groupBy(*STORY, "digest").agg(F.first("content").alias("content"))
    whole = _join_stories(versions, texts, "left", "digest").select(*(texts[c] if c == "content" else versions[c] for c in VERSION_COLUMNS))
    written, run = f"{path}-unpublished/{uuid.uuid4().hex}", next(n for n in count() if not path_exists(spark, f"{path}/run={n}"))
    fresh.drop("content").write.parquet(f"{written}/sightings")
    whole.write.parquet(f"{written}/versions")
    move_folder(spark, written, f"{path}/run={run}")
    return added


VERSION_COLUMNS = [c.split()[0] for c in VERSIONS.split(", ")[:-1]]


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """The current versions of every story, each with the digest of its text."""
    versions = _read(spark, path, "versions", VERSIONS)
    latest = versions.groupBy(*STORY).agg(F.max("run").alias("run"))
    return _join_stories(versions, latest, "left_semi", "run").drop("run")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per version: ``source, title, version, content, valid_from, valid_to, sightings``."""
    return read_versions(spark, path).drop("digest")

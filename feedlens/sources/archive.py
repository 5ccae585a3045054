"""The Parquet archive of enriched records, partitioned by source.

Null and empty sources are both stored in Hive's default partition and read
back as null.  Reads take an explicit schema, so partition values are never
type-inferred, and a filter on ``source`` prunes partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from feedlens.functions.schemas import ENRICHED_FIELDS, RECORD_SCHEMA

ENRICHED_SCHEMA = T.StructType(
    [
        *RECORD_SCHEMA.fields,
        T.StructField("processing_timestamp", T.LongType()),
        T.StructField("latency_seconds", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)
KEYED_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *ENRICHED_SCHEMA.fields]
)


def write_archive(enriched: DataFrame, path: str, mode: str = "append") -> None:
    """Write enriched records to the archive, one folder per source."""
    enriched.write.mode(mode).partitionBy("source").parquet(path)


def archive_stream_writer(enriched: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append-mode Parquet file sink with a durable checkpoint.

    The checkpoint and the sink's commit log make a restart resume where the
    last committed batch ended, without loss or duplicates.
    """
    return (
        enriched.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("source")
    )


def read_archive(
    spark: SparkSession, path: str, source: str | None = None, keyed: bool = False
) -> DataFrame:
    """Read the archive back; with ``source`` only that partition is scanned."""
    schema = KEYED_SCHEMA if keyed else ENRICHED_SCHEMA
    df = spark.read.schema(schema).parquet(path)
    if source is not None:
        df = df.filter(F.col("source") == source)
    return df.select(*[f.name for f in schema.fields])


def _exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path).limit(1).count()
        return True
    except AnalysisException:
        return False


def merge_into_archive(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    staging: str,
    keys: Sequence[str] = ("partition", "offset"),
) -> None:
    """Upsert ``incoming`` into the keyed archive at ``path``.

    Rows whose key is absent are inserted and rows whose key is present are
    replaced, also when their source changed, so rerunning a backfill adds
    nothing.  The keys of the whole archive are read; only source partitions
    that hold or get a row of ``incoming`` are rewritten, from a merged copy
    staged under ``staging``.
    """
    incoming = incoming.withColumn("source", F.expr("nullif(source, '')")).select(
        *[f.name for f in KEYED_SCHEMA.fields]
    )
    if not _exists(spark, path, KEYED_SCHEMA):
        write_archive(incoming, path, mode="errorifexists")
        return
    names = [f.name for f in KEYED_SCHEMA.fields]
    current = read_archive(spark, path, keyed=True)
    moved = current.join(incoming.select(*keys), list(keys), "left_semi").select("source")
    touched = incoming.select("source").union(moved).distinct()
    in_touched = current.join(touched, current["source"].eqNullSafe(touched["source"]), "left_semi")
    kept = in_touched.join(incoming.select(*keys), list(keys), "left_anti")
    write_archive(kept.unionByName(incoming), staging, mode="errorifexists")
    merged = spark.read.schema(KEYED_SCHEMA).parquet(staging).select(*names)
    left = merged.select("source").distinct()
    mode = "dynamic"
    if not touched.join(left, touched["source"].eqNullSafe(left["source"]), "left_anti").isEmpty():
        # A source lost its last row; only a whole overwrite clears its partition.
        rest = current.join(touched, current["source"].eqNullSafe(touched["source"]), "left_anti")
        write_archive(merged.unionByName(rest), f"{staging}-whole", mode="errorifexists")
        merged, mode = spark.read.schema(KEYED_SCHEMA).parquet(f"{staging}-whole").select(*names), "static"
    merged.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("source").parquet(path)


__all__ = [
    "ENRICHED_FIELDS",
    "ENRICHED_SCHEMA",
    "KEYED_SCHEMA",
    "archive_stream_writer",
    "compact_archive",
    "merge_into_archive",
    "read_archive",
    "write_archive",
]


def compact_archive(
    spark: SparkSession, path: str, out_path: str, rows_per_file: int = 1_000_000
) -> None:
    """Rewrite the archive at ``path`` into ``out_path`` with fewer, larger files.

    Rows are range-partitioned on (source, event_time): a dominant source is
    split over many files instead of landing in one task, and each file covers
    a narrow time range, so its Parquet statistics prune event-time filters.
    The row count picks the number of files; rows are not changed.
    """
    archived = read_archive(spark, path)
    rows = archived.count()
    files = max(1, -(-rows // rows_per_file))
    (
        archived.repartitionByRange(files, "source", "event_time")
        .sortWithinPartitions("source", "event_time")
        .write.mode("errorifexists")
        .partitionBy("source")
        .parquet(out_path)
    )

"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import new_work_dir

MAX_STEPS = 60


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``) that is not the smallest of its component.

    ``component`` is the smallest node that can be reached.  Each step links
    nodes to smaller neighbours, so the number of steps grows with the
    logarithm of the longest path.  Every step is written to the checkpoint
    folder; hubs are joined, never gathered into one row.
    """
    spark, folder, before = edges.sparkSession, new_work_dir(edges.sparkSession, "components"), None
    now = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    for step in range(MAX_STEPS):
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(low, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(low).distinct()
        path = f"{folder}/step-{step}"
        small.write.parquet(path)
        now = spark.read.schema("a long, b long").parquet(path)
        state = tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
    raise RuntimeError(f"components did not settle in {MAX_STEPS} steps")

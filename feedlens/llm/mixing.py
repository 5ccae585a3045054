"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled by a hash and laid end to end, and that
line of words is cut into equal blocks.  Slot ``i`` of the schedule maps the
golden-ratio point ``frac(i * phi)`` through the cumulative target weights to
a source; the slot's rank among that source's slots names the block it takes,
starting over when the source is used up.  Any prefix of the schedule thus
follows the target weights closely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.words import WORD_PATTERN
from feedlens.session import new_work_dir

GOLDEN_64 = 0x9E3779B97F4A7C15  # (sqrt(5) - 1) / 2, as a fraction of 2**64
WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
BLOCK_WORDS = 4096
ROWS_PER_SHARD = 1 << 14
SLOTS_PER_CHUNK = 1 << 14
MAX_SOURCES = 100_000


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> dict[str | None, float]:
    """Words wanted from each source: the total of all sizes, shared by weight.

    Weights repeat over the sources in code-point order, null last.  No source
    gives more than ``max_passes`` times its size; what it cannot give is
    shared among the others by weight.
    """
    order = sorted((s for s in sizes if s is not None), key=lambda s: s) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        whole = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / whole > max_passes * sizes[s]}
        if not full:
            out |= {s: left * weight[s] / whole for s in free}
            break
        out |= {s: float(max_passes * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        free -= full
    return out


def _running(parts: DataFrame, by: str, order: str, value: str) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over earlier ``order`` within ``by``."""
    earlier = Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("before", F.coalesce(F.sum(value).over(earlier), F.lit(0)))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES, block_words: int = BLOCK_WORDS,
        seed: int = 7, order_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The documents on their source's line, and the schedule over its blocks.

    Returns ``(pieces, slots)``.  ``pieces`` has one row per document and block
    it touches: ``doc_id, source, size, source_size, target, source_no, block,
    start, words`` (``start`` counts within the block).  ``slots`` has one row
    per scheduled block: ``slot, source_no, block, pass, limit``; only the
    first ``limit`` words of the block are taken, which cuts a source's last
    block so that its total meets the target.

    Ids tell documents apart, so rows that share one need another column as
    ``id_col``.  The shuffle hashes the number in ``order_col``, the id by
    default, so that a rerun takes the same documents.

    Null texts have no words and stay in ``pieces`` with none.  The number of
    sources is checked against ``MAX_SOURCES``, as their totals are planned
    together.  An empty input gives two empty results.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "mixing")
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                 F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
                 F.xxhash64(F.col(order_col or id_col).cast("long"), F.lit(seed)).alias("key"))
     .write.option("compression", "zstd").parquet(path))
    sized = spark.read.parquet(path)
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    sizes = {r["source"]: r["size"] for r in totals}
    wanted = targets(sizes, weights, max_passes)
    order = sorted((s for s in sizes if s is not None), key=lambda s: s) + [None] * (None in sizes)
    plan = [(i, s, sizes[s], wanted[s], round(wanted[s])) for i, s in enumerate(order)]
    sources = F.broadcast(spark.createDataFrame(plan, "source_no int, source string, source_size long, target double, take long"))

    # Documents of a source in shuffled order, each with the words before it.
    shards = max(1, -(-sum(r["n"] for r in totals) // ROWS_PER_SHARD))
    placed = (sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select("doc_id", sized["source"], "size", "source_size", "target", "source_no", "key")
              .withColumn("shard", F.pmod("key", F.lit(shards))))
    ahead = _running(placed.groupBy("source_no", "shard").agg(F.sum("size").alias("words")), "source_no", "shard", "words").drop("words")
    inner = Window.partitionBy("source_no", "shard").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    line = (placed.withColumn("within", F.coalesce(F.sum("size").over(inner), F.lit(0))).join(ahead, ["source_no", "shard"])
            .withColumn("at", F.col("before") + F.col("within")))
    b = F.lit(block_words).cast("long")
    first, last = F.floor(F.col("at") / b), F.floor((F.col("at") + F.greatest(F.col("size"), F.lit(1)) - 1) / b)
    pieces = (line.withColumn("block", F.explode(F.sequence(first.cast("long"), last.cast("long"))))
              .withColumn("start", F.greatest(F.col("at") - F.col("block") * b, F.lit(0)))
              .withColumn("words", F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * b) - F.greatest(F.col("at"), F.col("block") * b))
              .select("doc_id", "source", "size", "source_size", "target", "source_no", "block", "start", "words"))
    return pieces, _schedule(spark, sources, [wanted[s] for s in order], block_words)


def _sources_of_slots(shares: list[float]):
    """Maps each slot's golden-ratio point through the cumulative shares to a source number."""
    ends = np.cumsum(shares) / max(sum(shares), 1e-300)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy(zero_copy_only=False)
            point = (slot.astype(np.uint64) * np.uint64(GOLDEN_64) >> np.uint64(11)) / 2.0**53
            source = np.minimum(np.searchsorted(ends, point, side="right"), len(ends) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(source.astype(np.int32))], names=["slot", "source_no"])

    return run


def _schedule(spark, sources: DataFrame, wanted: list[float], block_words: int) -> DataFrame:
    n = -(-round(sum(wanted)) // block_words)
    points = spark.range(n).mapInArrow(_sources_of_slots(wanted), "slot long, source_no int").withColumn("chunk", F.floor(F.col("slot") / SLOTS_PER_CHUNK))
    counts = points.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
    ahead = _running(counts, "source_no", "chunk", "n").drop("n")
    inner = Window.partitionBy("source_no", "chunk").orderBy("slot")
    ranked = (points.withColumn("k", F.row_number().over(inner) - 1).join(ahead, ["source_no", "chunk"])
              .select("slot", "source_no", (F.col("before") + F.col("k")).alias("rank")))
    # A source's slots differ from its share by a few; those it lacks close the schedule.
    served = counts.groupBy("source_no").agg(F.sum("n").alias("n"))
    b = F.lit(block_words).cast("long")
    need = sources.withColumn("blocks", F.ceil(F.col("source_size") / b)).filter("take > 0")
    full, rest = F.floor(F.col("take") / F.col("source_size")), F.col("take") % F.col("source_size")
    need = need.withColumn("needed", full * F.col("blocks") + F.ceil(rest / b))
    closing = (need.join(served, "source_no", "left").withColumn("n", F.coalesce("n", F.lit(0))).filter("n < needed")
               .select(F.lit(n).cast("long").alias("slot"), "source_no", F.explode(F.sequence(F.col("n"), F.col("needed") - 1)).alias("rank")))
    last = F.col("needed") - 1
    return (ranked.unionByName(closing).join(F.broadcast(need), "source_no").filter(F.col("rank") < F.col("needed"))
            .select("slot", "source_no", (F.col("rank") % F.col("blocks")).cast("long").alias("block"),
                    F.floor(F.col("rank") / F.col("blocks")).alias("pass"),
                    F.when((F.col("rank") == last) & (rest > 0), rest - (F.ceil(rest / b) - 1) * b).otherwise(b).cast("long").alias("limit")))


def words_taken(pieces: DataFrame, slots: DataFrame) -> DataFrame:
    """Per document, the words that the scheduled blocks take from it, repeats counted."""
    used = slots.groupBy("source_no", "block").agg(F.collect_list("limit").alias("limits"))
    part = F.aggregate("limits", F.lit(0).cast("long"),
                       lambda total, limit: total + F.greatest(F.least(F.col("words"), limit - F.col("start")), F.lit(0)))
    return (pieces.join(used, ["source_no", "block"], "left").withColumn("part", F.coalesce(part, F.lit(0)))
            .groupBy("doc_id", "source", "size", "source_size", "target").agg(F.sum("part").alias("taken")))


def first_words(text_col: str, n_col: str) -> Column:
    """The text up to the end of its ``n``-th word."""
    ends = f"(?<={WORD_PATTERN[:-1]})(?={WORD_PATTERN[:-1].replace('^', '')})"
    return F.array_join(F.slice(F.split(text_col, ends), F.lit(1), F.col(n_col)), "")

"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (three rounds of random signs and a Hadamard
transform) turns each unit vector, and the nearest signed axis is its bucket.
Several tables with their own signs index every row.  A query probes its
nearest axes in each table, and all candidates found are ranked by their exact
cosine.  Large buckets are split into blocks that hold a bounded number of
rows, so one common vector does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES = 16
PROBES = 4
LEAST_CANDIDATES = 1024
BLOCK_ROWS = 8192
TIE = 1e-9

FOUND = "query_id long, vec_id long, score double"


def _hadamard(x: np.ndarray) -> np.ndarray:
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x


def rotations(x: np.ndarray, tables: int, seed: int) -> Iterator[np.ndarray]:
    """The vectors under each table's pseudo-rotation, padded to a power of two."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    padded = np.zeros((len(x), size))
    padded[:, : x.shape[1]] = x / np.linalg.norm(x, axis=1, keepdims=True)
    for table in range(tables):
        random = np.random.default_rng([seed, table, size])
        y = padded
        for _ in range(3):
            y = _hadamard(y * random.choice([-1.0, 1.0], size)) / np.sqrt(size)
        yield y


def axis_order(y: np.ndarray) -> np.ndarray:
    """Signed axes from nearest to farthest: ``2 i`` is axis ``i``, ``2 i + 1`` its negative."""
    return np.argsort(-np.stack([y, -y], axis=2).reshape(len(y), -1), axis=1, kind="stable")


def _by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with vectors that can be compared, grouped by the number of components."""
    keep = [i for i, v in enumerate(batch.column(1)) if v.is_valid and len(v) and batch.column(0)[i].is_valid and v.values.null_count == 0]
    batch = batch.take(pa.array(keep, pa.int64()))
    sizes = np.array([len(v) for v in batch.column(1)], dtype=np.int64)
    for size in np.unique(sizes).tolist():
        part = batch.take(pa.array(np.flatnonzero(sizes == size)))
        x = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        with np.errstate(over="ignore", invalid="ignore"):
            norm = np.linalg.norm(x, axis=1)
        good = np.isfinite(norm) & (norm > 0)
        if good.any():
            yield part.filter(pa.array(good)), x[good]


def _lists(rows: np.ndarray | list) -> pa.Array:
    return pa.array(list(rows), pa.list_(pa.int32()))


def _codes(tables: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _by_dimension(batch):
                codes = np.empty((len(x), tables), dtype=np.int32)
                for t, y in enumerate(rotations(x, tables, seed)):
                    axis = np.abs(y).argmax(axis=1)
                    codes[:, t] = 2 * axis + (y[np.arange(len(y)), axis] < 0)
                size = pa.array(np.full(len(x), x.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), size, _lists(codes)], names=["vec_id", "vector", "size", "codes"])

    return run


def _probes(tables: int, probes: int, seed: int, counts: dict[int, np.ndarray], least: int):
    """Buckets that each query visits: its nearest axes, and more until enough rows are in reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _by_dimension(batch):
                held, rows = counts[x.shape[1]], [[] for _ in range(len(x))]
                for t, y in enumerate(rotations(x, tables, seed)):
                    order = axis_order(y)
                    reached = np.cumsum(held[t][order], axis=1)
                    upto = np.maximum(probes, (reached < least).sum(axis=1) + 1)
                    for row, axes, n in zip(rows, order, upto, strict=True):
                        row += [int(t * held.shape[1] + a) for a in axes[:n] if held[t][a]]
                size = pa.array(np.full(len(x), x.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), size, _lists(rows)], names=["query_id", "vector", "size", "buckets"])

    return run


def _matrix(table: pa.Table) -> np.ndarray:
    x = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return x.reshape(table.num_rows, -1)


def _rank(k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if rows.num_rows and queries.num_rows:
            x, ids = _matrix(rows), rows["vec_id"].to_numpy()
            norm = np.sqrt((x * x).sum(axis=1))
            for low in range(0, queries.num_rows, 512):
                part = queries.slice(low, 512)
                q, own = _matrix(part), part["query_id"].to_numpy()
                q_norm = np.sqrt((q * q).sum(axis=1))
                near = q @ x.T / norm / q_norm[:, None]
                near[own[:, None] == ids] = -np.inf
                at = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(q), -2.0)
                # Equal vectors must get equal scores, so those near the limit are computed anew one by one.
                i, j = np.nonzero(near >= np.maximum(at, -2.0)[:, None] - TIE)
                for s in range(0, len(i), 1 << 16):
                    a, b = i[s : s + (1 << 16)], j[s : s + (1 << 16)]
                    out.append((own[a], ids[b], (q[a] * x[b]).sum(axis=1) / (q_norm[a] * norm[b])))
        query, vec, score = (np.concatenate(c) for c in zip(*out, strict=True)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        first = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.zeros(0, np.int64)
        place = np.arange(len(query)) - np.repeat(first, np.diff(np.r_[first, len(query)]))
        top = place < k
        return pa.table({"query_id": query[top], "vec_id": vec[top], "score": score[top]})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            tables: int = TABLES, probes: int = PROBES, seed: int = 11) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each query: ``query_id, rank, vec_id, score``.

    ``score`` is the cosine in double precision; ties go to the smaller id.  A
    row is never its own neighbour.  Vectors that are null, zero, or hold null
    or non-finite components take no part, nor do rows without an id; vectors
    of different length are not compared.  Repeated rows count once.
    """
    def named(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias(name), F.col(vector_col).alias("vector"))

    kind = dict(vectors.dtypes)[vector_col]
    index = named(vectors, "vec_id").mapInArrow(_codes(tables, seed), f"vec_id long, vector {kind}, size int, codes array<int>")
    # At most two buckets per dimension and table, however many rows there are.
    found = index.select("size", F.posexplode("codes").alias("t", "code")).groupBy("size", "t", "code").count().collect()
    counts: dict[int, np.ndarray] = {}
    for size, t, code, n in found:
        counts.setdefault(size, np.zeros((tables, 2 << max(1, (size - 1).bit_length())), dtype=np.int64))[t, code] = n
    spark = vectors.sparkSession
    plan = [(size, int(b), int(-(-n // BLOCK_ROWS))) for size, held in counts.items() for b, n in enumerate(held.ravel()) if n]
    blocks = F.broadcast(spark.createDataFrame(plan, "size int, bucket int, blocks int"))
    widths = spark.createDataFrame([(size, held.shape[1]) for size, held in counts.items()], "size int, width int")
    placed = (index.join(F.broadcast(widths), "size").select("vec_id", "vector", "size", "width", F.posexplode("codes").alias("t", "code"))
              .withColumn("bucket", F.col("t") * F.col("width") + F.col("code")).join(blocks, ["size", "bucket"])
              .select("size", "bucket", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"), "vec_id", "vector"))
    asked = (named(queries, "query_id").mapInArrow(_probes(tables, probes, seed, counts, LEAST_CANDIDATES), f"query_id long, vector {kind}, size int, buckets array<int>")
             .select("query_id", "vector", "size", F.explode("buckets").alias("bucket")).join(blocks, ["size", "bucket"])
             .select("size", "bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "query_id", "vector"))
    keys = ["size", "bucket", "block"]
    hits = placed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_rank(k), FOUND).distinct()
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

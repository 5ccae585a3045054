"""Near-duplicate vectors by sorted projection passes.

A pass hashes every vector to the signs of its products with random
directions and sorts the vectors by these signs, one after the other.  Similar
vectors share their first signs more often than others, so they come to stand
close together, and blocks of neighbours are compared by their exact cosine.
Each pass has directions of its own; the links found in all of them are united
to components, and the links inside each component are then counted in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.hot_keys import join_groups
from feedlens.operators.components import components
from feedlens.session import new_work_dir

WINDOW = 256
TILE_ROWS = 2048
ROUNDING = 1e-9


def passes_needed(rows: int, limit: float, miss: float) -> int:
    """Passes after which a pair with cosine ``limit`` was never near each other with probability ``miss``.

    Two vectors stand within a window when they share as many signs as it
    takes to split ``rows`` into windows.
    """
    signs = max(0.0, math.log2(max(rows, 1) / WINDOW))
    near = (1 - math.acos(limit) / math.pi) ** signs
    return 1 if near == 1 else math.ceil(math.log(miss) / math.log(1 - near))


def comparable(vector: Column) -> Column:
    """The vector has a direction: components that are all finite, and one that is not zero."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _linked(x: np.ndarray, y: np.ndarray, limit: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` have a cosine of ``limit`` or more; close calls are computed one by one."""
    near = x @ y.T
    linked = near >= limit
    i, j = np.nonzero(np.abs(near - limit) < ROUNDING)
    linked[i, j] = (x[i] * y[j]).sum(axis=1) >= limit
    return linked


def _sign_keys(passes: int, seed: int):
    """Every vector once per pass, with its 64 signs as one number; the first sign counts most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column(2))
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                x = _unit(part.column(1), size)
                for number in range(passes):
                    directions = np.random.default_rng([seed, number, size]).normal(size=(size, 64))
                    keys = np.packbits(x @ directions > 0, axis=1).view(">i8").ravel().astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), number, dtype=np.int32)), part.column(2), pa.array(keys), part.column(0), part.column(1)],
                        names=["pass", "size", "key", "node", "vector"])

    return run


def _first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it reaches through links."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(label)).min(axis=1)
        least = np.minimum(least, label)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _neighbour_links(limit: float):
    """Links between rows at most ``WINDOW`` places apart, as a tree for each group of linked neighbours."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, nodes, x = 0, np.zeros(0, dtype=np.int64), np.zeros((0, 0))
        for batch in batches:
            sizes = np.array(batch.column(1))
            for low in np.flatnonzero(np.r_[True, sizes[1:] != sizes[:-1]]).tolist() if len(sizes) else []:
                part = batch.slice(low, int((np.r_[sizes[low:], -1] != sizes[low]).argmax()))
                if size != sizes[low]:
                    size, nodes, x = int(sizes[low]), np.zeros(0, dtype=np.int64), np.zeros((0, int(sizes[low])))
                nodes, x = np.r_[nodes, np.array(part.column(3))], np.r_[x, _unit(part.column(4), size)]
                for start in range(0, len(nodes), WINDOW):
                    near, own = x[start : start + 2 * WINDOW], nodes[start : start + 2 * WINDOW]
                    first = _first_linked(_linked(near, near, limit))
                    other = own[first] != own
                    yield pa.RecordBatch.from_arrays([pa.array(own[other]), pa.array(own[first][other])], names=["a", "b"])
                nodes, x = nodes[-WINDOW:], x[-WINDOW:]

    return run


def _count_links(limit: float):
    """Links of each vector between two tiles, or inside one, that stay within a component."""
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key[1:])
        tile, component, nodes, copies = (rows[c].to_numpy() for c in ("tile", "component", "node", "copies"))
        x = _unit(rows["vector"], key[0].as_py())
        links = np.zeros(len(x), dtype=np.int64)
        a, b = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        for start in range(0, len(a), TILE_ROWS):
            part = a[start : start + TILE_ROWS]
            linked = _linked(x[part], x[b], limit) & (component[part, None] == component[b])
            linked &= part[:, None] != b
            links[part] += linked @ copies[b]
            if low != high:
                links[b] += copies[part] @ linked
        return pa.table({"node": nodes, "links": links})

    return run


def _all_links(groups: DataFrame, reached: DataFrame, limit: float) -> DataFrame:
    """``node, links``: how many rows of its component each distinct vector is linked with, its own copies aside.

    Members of small components share tiles.  A component too large for one
    tile is dealt over several, and each pair of them is compared by itself,
    so no task holds more than two tiles.
    """
    sizes = reached.groupBy("component").agg(F.count("*").alias("members"))
    tiles = F.greatest(F.lit(1), F.ceil(F.col("members") / TILE_ROWS)).cast("int")
    shared = max(1, reached.count() // TILE_ROWS)
    dealt = join_groups(reached, sizes.withColumn("tiles", tiles), "component", "members").select(
        "node", "component", "tiles", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int").alias("own"))

    def number(tile: Column) -> Column:
        return F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("component"), F.lit(shared))).otherwise(F.xxhash64("component", tile))

    placed = dealt.select("node", "component", number(F.col("own")).alias("tile"), F.explode(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), number)).alias("other"))
    members = placed.join(groups.select("node", "vector", "copies", "size"), "node").select(
        "size", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "component", "node", "copies", "vector")
    return members.groupBy("size", "low", "high").applyInArrow(_count_links(limit), "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def near_vectors(vectors: DataFrame, limit: float = 0.95, miss: float = 0.001, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 5) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id``.

    Two vectors are linked when their cosine in double precision is ``limit``
    or more.  ``n_links`` counts the other vectors linked with this one and
    ``component_id`` is the smallest id that links lead to.  A component is
    missed or cut only where no pass brings a linking pair together, which
    happens to a pair right at the limit with probability ``miss``.

    Equal vectors are compared once, whatever their number.  Vectors that are
    null, empty or zero, or hold null or non-finite components, link with
    nothing, nor do vectors of different length.  Rows that repeat an id are
    rows of their own; rows without an id are left out.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "near-vectors")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")).filter("vec_id is not null")
    text = F.array_join(F.col("vector").cast("array<string>"), ",")
    rows = rows.withColumn("digest", F.when(comparable(F.col("vector")), F.unhex(F.sha2(text, 256))))
    distinct = rows.filter("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    groups = stored(distinct.select(F.monotonically_increasing_id().alias("node"), F.size("vector").alias("size"), "*"), "groups")

    passes = passes_needed(groups.count(), limit, miss)
    keyed = groups.select("node", "vector", "size").mapInArrow(_sign_keys(passes, seed), f"pass int, size int, key long, node long, vector {dict(rows.dtypes)['vector']}")
    order = ["pass", "size", "key", "node"]
    links = stored(keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbour_links(limit), "a long, b long").distinct(), "links")

    found = components(links)
    reached = stored(found.union(found.select("component", "component").distinct()), "reached")
    whole = reached.join(groups.select("node", "least"), "node").groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("members"))
    of_node = join_groups(reached, whole, "component", "members").select("node", "component_id").join(_all_links(groups, reached, limit), "node")
    known = groups.select("node", "digest", "least", "copies").join(of_node, "node", "left").select(
        "digest", "copies", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "least").alias("component_id"))
    placed = join_groups(rows.select("vec_id", "digest"), stored(known, "known"), "digest", "copies").select("vec_id", "n_links", "component_id")
    return placed.unionByName(rows.filter("digest is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))

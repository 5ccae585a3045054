"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are sets of word shingles.  Bands of MinHash values bring similar
sets into common buckets.  Candidate pairs compare their signatures batch by
batch and are dropped as soon as the posterior probability of reaching the
similarity falls below a chosen miss probability; survivors are decided on
their full sets.

Buckets are not expanded into all pairs.  Equal sets are one node from the
start; then every set is compared with one leader of its buckets, and sets that
are still apart with members of their buckets' largest components.  In the end, each bucket that holds
several components compares the members outside its largest one with the
members of all other components, so no link between components is missed.
Those comparisons run inside tasks, in tiles of bounded size.  What leaves a
tile is not its pairs but the nodes that have similar partners there, each once
with the list of them; the texts are brought to these blocks once per node, and
full sets are compared there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import lower_bytes, mix, range_hash, running_hash, slices, text_buffers, word_bounds
from feedlens.operators.components import components
from feedlens.session import new_work_dir

BANDS = 50
BAND_ROWS = 7
SIGNATURE = 128
BATCH = 16
MISS = 1e-5
MEMBER_ROUNDS = 1
TILE_ROWS = 2048
BLOCK_SHINGLES = 1 << 22
WHOLE_BANDS = SIGNATURE // BAND_ROWS

_random = np.random.default_rng(97)
_FACTORS = _random.integers(0, 2**31, size=BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, size=BANDS * BAND_ROWS, dtype=np.uint32)
_ORDER = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    offsets, body = text_buffers(column)
    for low, high in slices(offsets):
        at = offsets[low : high + 1] - offsets[low]
        data = lower_bytes(body[offsets[low] : offsets[high]])
        starts, ends, first = word_bounds(data, at)
        hashes = range_hash(running_hash(data), starts, ends)
        joined = hashes.copy()
        for k in range(1, words):
            joined[:-k] = joined[:-k] * _ORDER + hashes[k:] if k < len(hashes) else joined[:-k]
        joined = mix(joined)
        for i in range(high - low):
            a, b = first[i], first[i + 1]
            if b - a >= words:
                yield np.unique(joined[a : b - words + 1])
            elif b > a:
                code = np.uint64(b - a)
                for h in hashes[a:b]:
                    code = mix(np.array([code * _ORDER + h]))[0]
                yield np.array([code])
            else:
                yield np.zeros(0, dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a set, one for each row of each band."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, dtype=np.uint32)
    for low in range(0, len(x), 512):
        block = np.multiply.outer(x[low : low + 512], _FACTORS)
        block += _SHIFTS
        np.minimum(least, block.min(axis=0), out=least)
    return least


def _features(words: int):
    powers = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    number = mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(1000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, signatures = [], [], [], []
            for s in shingle_sets(batch.column(1), words):
                sizes.append(len(s))
                keys.append(s.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mix(s)).tobytes() if len(s) else None)
                if not len(s):
                    bands.append([]), signatures.append(None)
                    continue
                least = minima(s)
                codes = (least.reshape(BANDS, BAND_ROWS).astype(np.uint64) * powers).sum(axis=1, dtype=np.uint64) + number
                bands.append(mix(codes).view(np.int64))
                signatures.append((least[:SIGNATURE] & np.uint32(0xFFFF)).astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "key", "bands", "signature"])

    return run


def least_matches(similarity: float, miss: float = MISS) -> list[int]:
    """Per batch, the fewest matches so far that keep a pair.

    With a uniform prior, the similarity's posterior after ``m`` matches in
    ``n`` is Beta(m + 1, n - m + 1), and it exceeds ``t`` with the probability
    that a Binomial(n + 1, t) is at most ``m``.
    """
    limits = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        limits.append(m)
    return limits


def _similar(left: np.ndarray, right: np.ndarray, limits: list[int]) -> np.ndarray:
    """Rows whose signatures stay above the limits, compared batch by batch."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
    for step, limit in enumerate(limits):
        part = slice(step * BATCH, (step + 1) * BATCH)
        matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
        alive = alive[matches[alive] >= limit]
    return alive


def _prune(similarity: float):
    limits = least_matches(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint16).reshape(-1, SIGNATURE) for i in (2, 3))
            alive = _similar(left, right, limits)
            yield pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(alive)) for i in (0, 1)], names=["a", "b"])

    return run


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows with equal values in the first ``keys`` columns; rows arrive sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(i).to_numpy() for i in range(keys)])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        if held and any(held[-1].column(i)[-1].as_py() != batch.column(i)[0].as_py() for i in range(keys)):
            yield pa.Table.from_batches(held)
            held = []
        for low, high in zip(cuts[:-2], cuts[1:-1], strict=True):
            yield pa.Table.from_batches([*held, batch.slice(low, high - low)])
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)


def _compare_tiles(similarity: tuple[int, int]):
    """Similar pairs between the outside rows and all others of each tile, as blocks of nodes with their partners.

    A block's texts hold ``BLOCK_SHINGLES`` shingles or so on either side, so
    that long texts are dealt over several blocks.
    """
    over, under = similarity
    limits = least_matches(over / under)

    def blocks(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        outside = tile["outside"].to_numpy()
        if outside.all() or not outside.any():
            return
        node, component, size = (tile[c].to_numpy() for c in ("node", "component", "n_shingles"))
        inner, number = tile["inner"].to_numpy(), tile["number"][0].as_py()
        signature = np.frombuffer(b"".join(tile["signature"].to_pylist()), dtype=np.uint16).reshape(-1, SIGNATURE)
        others = np.flatnonzero(~outside)
        part = np.cumsum(size) // BLOCK_SHINGLES
        tile_key = tuple(tile[c][0].as_py() for c in ("band", "i", "j"))
        partners: dict[int, dict[int, list[int]]] = {}
        for x in np.flatnonzero(outside):
            y = others[(component[others] != component[x]) & (inner[others] | (node[others] > node[x]))]
            y = y[under * np.minimum(size[y], size[x]) >= over * np.maximum(size[y], size[x])]
            if not len(y):
                continue
            y = y[_similar(np.broadcast_to(signature[x], (len(y), SIGNATURE)), signature[y], limits)]
            # A pair that shares an earlier bucket is reported there.
            whole = min(number, WHOLE_BANDS)
            same = (signature[y, : whole * BAND_ROWS] == signature[x, : whole * BAND_ROWS]).reshape(len(y), whole, BAND_ROWS).all(axis=2).any(axis=1)
            y = y[~same]
            for own in np.unique(part[y]).tolist():
                block = partners.setdefault(hash((*tile_key, int(part[x]), own)), {})
                near = node[y[part[y] == own]].tolist()
                block.setdefault(int(node[x]), []).extend(near)
                for n in near:
                    block.setdefault(n, [])
        for key, block in partners.items():
            yield pa.RecordBatch.from_arrays([pa.array([key] * len(block), pa.int64()), pa.array(block.keys(), pa.int64()), pa.array(block.values(), pa.list_(pa.int64()))],
                                             names=["block", "node", "partners"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _groups(batches, 3):
            yield from blocks(tile)

    return run


def _confirm_blocks(words: int, similarity: tuple[int, int]):
    """Links between the nodes of each block, decided on full sets; links within what a block has joined already are left out."""
    over, under = similarity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, 1):
            nodes, partners = rows["node"].to_pylist(), rows["partners"].to_pylist()
            # An id that several rows share has several sets; any of them may link it.
            sets: dict[int, list[np.ndarray]] = {n: [] for n in nodes}
            owns = [s for chunk in rows["text"].chunks for s in shingle_sets(chunk, words)]
            for n, s in zip(nodes, owns, strict=True):
                if len(s):
                    sets[n].append(s)
            root = {n: n for n in sets}

            def top(n: int) -> int:
                while root[n] != n:
                    root[n] = n = root[root[n]]
                return n

            links = []
            for x, near, own in zip(nodes, partners, owns, strict=True):
                for low in range(0, len(near) if len(own) else 0, 256):
                    pairs = [(y, s) for y in near[low : low + 256] if top(y) != top(x) for s in sets[y]]
                    if not pairs:
                        continue
                    some = [y for y, _ in pairs]
                    size = np.array([len(s) for _, s in pairs])
                    theirs = np.concatenate([s for _, s in pairs])
                    hit = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
                    common = np.add.reduceat(hit, np.cumsum(size) - size, dtype=np.int64)
                    for k in np.flatnonzero(under * common >= over * (len(own) + size - common)).tolist():
                        a, b = top(x), top(some[k])
                        if a != b:
                            root[a] = b
                            links.append((min(x, some[k]), max(x, some[k])))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links, strict=True)], names=["a", "b"])

    return run


def _confirm(words: int, similarity: tuple[int, int]):
    """Keeps pairs whose full sets have intersection / union of at least the given fraction."""
    over, under = similarity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                for i, (s, t) in enumerate(zip(shingle_sets(part.column(2), words), shingle_sets(part.column(3), words), strict=True)):
                    common = len(np.intersect1d(s, t, assume_unique=True))
                    if common and under * common >= over * (len(s) + len(t) - common):
                        good.append(low + i)
            yield pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(good, pa.int64())) for i in (0, 1)], names=["a", "b"])

    return run


class _Search:
    """Tables of one run in the checkpoint folder, and the comparisons over them."""

    def __init__(self, docs: DataFrame, words: int, similarity: tuple[int, int]) -> None:
        self.spark, self.words, self.similarity = docs.sparkSession, words, similarity
        self.folder = new_work_dir(self.spark, "near-copies")
        schema = "doc_id long, n_shingles long, key binary, bands array<long>, signature binary"
        self.features = self.save(docs.mapInArrow(_features(words), schema), "features")
        sets = self.features.filter("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("node"))
        self.members = self.save(self.features.select("doc_id", "n_shingles", "key").join(sets, "key", "left")
                                 .select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")), "members")
        nodes = self.members.filter("doc_id = node and n_shingles > 0").select("doc_id").distinct()
        rows = self.features.join(nodes, "doc_id").select(F.posexplode("bands").alias("number", "band"), F.col("doc_id").alias("node"), "n_shingles")
        shared = rows.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").select("band")
        self.rows = self.save(rows.join(shared, "band"), "buckets")
        wanted = self.rows.select(F.col("node").alias("doc_id")).distinct()
        self.signatures = self.save(self.features.select("doc_id", "signature").join(wanted, "doc_id"), "signatures")
        self.texts = self.save(docs.join(wanted, "doc_id"), "texts")

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def with_both(self, pairs: DataFrame, side: DataFrame, value: str) -> DataFrame:
        for node in ("b", "a"):
            pairs = pairs.join(side.select(F.col("doc_id").alias(node), F.col(value).alias(f"{value}_{node}")), node)
        return pairs.select("a", "b", f"{value}_a", f"{value}_b")

    def similar(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` whose signatures leave the similarity possible."""
        return self.with_both(pairs, self.signatures, "signature").mapInArrow(_prune(self.similarity[0] / self.similarity[1]), "a long, b long")

    def links(self, likely: DataFrame, name: str) -> DataFrame:
        """The pairs ``(a, b)`` that reach the similarity."""
        likely = self.save(likely, f"likely-{name}")
        return self.save(self.with_both(likely, self.texts, "text").mapInArrow(_confirm(self.words, self.similarity), "a long, b long"), f"links-{name}")

    def labelled(self, found: DataFrame) -> DataFrame:
        """Bucket rows with their component so far, in buckets that hold more than one."""
        rows = self.rows.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        apart = rows.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("band")
        return rows.join(apart, "band")

    def near(self, n: str, m: str):
        """Whether two set sizes allow the similarity at all."""
        over, under = self.similarity
        return under * F.least(n, m) >= over * F.greatest(n, m)

    def with_leaders(self, seed: int) -> DataFrame:
        """Each node with the leader that it shares most buckets with."""
        rows = self.rows
        first = F.struct(F.xxhash64("node", F.lit(seed)).alias("order"), F.col("node").alias("a"), F.col("n_shingles").alias("m"))
        leaders = rows.groupBy("band").agg(F.min(first).alias("leader")).select("band", "leader.*")
        shared = (rows.join(leaders, "band").filter((F.col("node") != F.col("a")) & self.near("n_shingles", "m"))
                  .groupBy("a", F.col("node").alias("b")).count())
        return shared.groupBy("b").agg(F.max(F.struct("count", "a")).alias("best")).select("best.a", "b")

    def with_members(self, found: DataFrame, seed: int) -> DataFrame:
        """Each node outside its bucket's largest component with one member of that, another one in every bucket."""
        rows = self.labelled(found)
        largest = rows.groupBy("band", "component").count().groupBy("band").agg(F.max(F.struct("count", "component")).alias("top")).select("band", F.col("top.component").alias("largest"))
        rows = rows.join(largest, "band")
        first = F.struct(F.xxhash64("node", "band", F.lit(seed)).alias("order"), F.col("node").alias("member"), F.col("n_shingles").alias("m"))
        members = rows.filter("component = largest").groupBy("band").agg(F.min(first).alias("first")).select("band", "first.member", "first.m")
        return (rows.filter("component <> largest").join(members, "band").filter(self.near("n_shingles", "m"))
                .select(F.least("node", "member").alias("a"), F.greatest("node", "member").alias("b")).distinct())

    def across(self, found: DataFrame) -> DataFrame:
        """Links of a bucket between components, but for those within its largest component."""
        rows = self.labelled(found)
        sizes = rows.groupBy("band", "component").count()
        parts = (sizes.groupBy("band").agg(F.sum("count").alias("n"), F.max(F.struct("count", "component")).alias("top"))
                 .select("band", F.col("top.component").alias("largest"), F.ceil((F.col("n") - F.col("top.count")) / TILE_ROWS).cast("int").alias("tall"), F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("wide")))
        rows = rows.join(parts, "band").join(self.signatures, F.col("node") == F.col("doc_id")).withColumn("inner", F.col("component") == F.col("largest"))

        def spread(rows: DataFrame, own: str, tiles: str, other: str, others: str, outside: bool) -> DataFrame:
            return (rows.withColumn(own, F.pmod(F.hash("node"), F.col(tiles)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
                    .select("band", "i", "j", "number", F.lit(outside).alias("outside"), "inner", "node", "component", "n_shingles", "signature"))

        tiles = spread(rows.filter("not inner"), "i", "tall", "j", "wide", True).union(spread(rows, "j", "wide", "i", "tall", False))
        tiles = tiles.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
        near = self.save(tiles.mapInArrow(_compare_tiles(self.similarity), "block long, node long, partners array<long>"), "blocks")
        rows = near.join(self.texts.withColumnRenamed("doc_id", "node"), "node").select("block", "node", "partners", "text").repartition("block").sortWithinPartitions("block")
        return self.save(rows.mapInArrow(_confirm_blocks(self.words, self.similarity), "a long, b long"), "links-across")


def near_copies(docs: DataFrame, words: int = 5, similarity: tuple[int, int] = (4, 5), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``similarity`` (a fraction).
    ``component_id`` is the smallest id that links lead to.  A text with fewer
    words is one shingle; null texts and texts without words have none and are
    linked with nothing.  Rows that repeat an id count as one document; rows
    without an id are left out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")
    search = _Search(docs, words, similarity)
    links = search.links(search.similar(search.with_leaders(0)), "0")
    found = components(links)
    for number in range(1, MEMBER_ROUNDS + 1):
        links = links.union(search.links(search.similar(search.with_members(found, number)), str(number)))
        found = components(links)
    found = components(links.union(search.across(found)))
    return (search.members.join(found, "node", "left")
            .groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component", "node")).alias("component_id")))

"""Repeated passages across the corpus, found by sorting suffixes.

A full suffix array has one entry per byte.  Here only anchors are sorted: of
every window of ``length`` bytes, the short gram with the smallest hash.  Equal
windows have equal anchors, so every repeat meets at one.  An anchor's suffix
is its leading token (the gram's hash) and then the hash of all windows that
it stands for.  Sampled splitters deal the suffixes to buckets by range, each
bucket sorts its own by multikey quicksort, and neighbours are compared.

Anchors whose neighbourhood is the same as an earlier one's are repeats as a
whole.  Where only the leading token agrees, and at the edges of buckets, the
windows themselves are sorted and compared in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.blocks import Block, blocks_of, write_blocks
from feedlens.llm.words import range_hash, running_hash, slices
from feedlens.session import new_work_dir

LENGTH = 100
GRAM = 24
PART_BYTES = 1 << 26

SUFFIX = "lead long, rest long, doc_id long, block long, spot long"
MARK = SUFFIX + ", kind byte"
REPEAT, OPEN, HEAD, TAIL = range(4)

_PLACE = np.uint64((1 << 28) - 1)


def multikey_order(columns: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several keys; each further key is looked at only where the earlier ones tie."""
    order = np.argsort(columns[0])
    key = columns[0][order]
    same = np.r_[False, key[1:] == key[:-1]] if len(key) else np.zeros(0, dtype=bool)
    for column in columns[1:]:
        tied = np.flatnonzero(same | np.r_[same[1:], False])
        if not len(tied):
            break
        group, rows = np.cumsum(~same)[tied], order[tied]
        order[tied] = rows[np.lexsort((column[rows], group))]
        key = column[order]
        same[1:] &= key[1:] == key[:-1]
    return order


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    least, reach = values, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[: len(values) - width + 1], least[width - reach :]) if width > reach else least


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, gram: int, most: int = PART_BYTES) -> tuple[np.ndarray, ...]:
    """Anchors of all windows inside the rows: leading token, neighbourhood, first window and number of windows.

    Longer data goes through in parts of ``most`` windows, which overlap so that each window is in one of them.
    """
    if len(data) >= most + length:
        found = []
        for low in range(0, len(data) - length + 1, most):
            part = data[low : low + most + length - 1]
            lead, rest, start, span = anchors(part, np.clip(offsets - low, 0, len(part)), length, gram, most)
            found.append((lead, rest, start + low, span))
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))
    none = (np.zeros(0, dtype=np.uint64),) * 2 + (np.zeros(0, dtype=np.int64),) * 2
    if len(data) < length:
        return none
    sums = running_hash(data)
    at = np.arange(len(data) - gram + 1)
    tokens = range_hash(sums, at, at + gram)
    anchor = (_sliding_least(tokens & ~_PLACE | at.astype(np.uint64), length - gram + 1) & _PLACE).astype(np.int64)
    inside = np.zeros(len(data) + 1, dtype=np.int32)
    fits = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][fits], 1)
    np.add.at(inside, offsets[1:][fits] - length + 1, -1)
    valid = np.cumsum(inside)[: len(anchor)] > 0
    starts = np.flatnonzero(valid & np.r_[True, (anchor[1:] != anchor[:-1]) | ~valid[:-1]])
    if not len(starts):
        return none
    changes = np.flatnonzero(np.r_[(anchor[1:] != anchor[:-1]) | ~valid[1:], True])
    spans = changes[np.searchsorted(changes, starts)] + 1 - starts
    return tokens[anchor[starts]], range_hash(sums, starts, starts + spans - 1 + length), starts, spans


def _table(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names=names)


NAMES = ["lead", "rest", "doc_id", "block", "spot"]


def _suffixes(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, block in blocks_of(batch):
                for low, high in slices(block.offsets):
                    begin = block.offsets[low]
                    at = block.offsets[low : high + 1] - begin
                    lead, rest, start, span = anchors(block.body[begin : block.offsets[high]], at, length, gram)
                    row = low + np.searchsorted(at, start, side="right") - 1
                    yield _table([lead, rest, block.ids[row], np.full(len(lead), number), (start + begin) * 256 + span], NAMES)

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks repeats within a sorted bucket, and what must be compared beyond it."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    columns = [table[name].to_numpy() for name in NAMES]
    order = multikey_order(columns)
    lead, rest = columns[0][order], columns[1][order]
    new_lead = np.r_[True, lead[1:] != lead[:-1]]
    new = new_lead | np.r_[True, rest[1:] != rest[:-1]]
    group = np.cumsum(new_lead) - 1
    several = np.bincount(group, new)[group] > 1
    edge = (group == 0) | (group == group[-1])
    kind = np.full(len(lead), -1, dtype=np.int8)
    kind[~new] = REPEAT
    kind[new & (several | edge)] = OPEN
    kept = kind >= 0
    yield _table([c[order][kept] for c in columns] + [kind[kept]], [*NAMES, "kind"])


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks repeated windows of a sorted bucket, its first window, and one with its last content."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    columns = [table[name].to_numpy() for name in NAMES]
    order = multikey_order([columns[0], *columns[2:]])
    lead = columns[0][order]
    new = np.r_[True, lead[1:] != lead[:-1]]
    repeats, last = np.flatnonzero(~new), np.flatnonzero(new)[-1]
    rows = np.r_[repeats, 0, last]
    kind = np.r_[np.full(len(repeats), REPEAT), HEAD, TAIL].astype(np.int8)
    yield _table([c[order][rows] for c in columns] + [kind], [*NAMES, "kind"])


def _windows(length: int):
    """The single windows of open anchors."""

    def run(blocks: pa.Table, spots: pa.Table) -> pa.Table:
        out = []
        spot = np.sort(spots["spot"].to_numpy())
        start, span = spot // 256, spot % 256
        for number, block in blocks_of(blocks):
            for low, high in slices(block.offsets):
                begin, end = block.offsets[low], block.offsets[high]
                a, b = np.searchsorted(start, [begin, end])
                if a == b:
                    continue
                sizes = span[a:b]
                at = np.repeat(start[a:b] - begin, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                hashes = range_hash(running_hash(block.body[begin:end]), at, at + length)
                row = np.searchsorted(block.offsets, at + begin, side="right") - 1
                out.append(_table([hashes, np.zeros(len(at), dtype=np.int64), block.ids[row], np.full(len(at), number), (at + begin) * 256 + 1], NAMES))
        return pa.Table.from_batches(out, schema=pa.schema([(n, pa.int64()) for n in NAMES]))

    return run


def covered(block: Block, spot: np.ndarray, length: int) -> np.ndarray:
    """Which bytes of a block lie in repeated windows."""
    edges = np.zeros(len(block.body) + 1, dtype=np.int32)
    np.add.at(edges, spot // 256, 1)
    np.add.at(edges, spot // 256 + spot % 256 - 1 + length, -1)
    return np.cumsum(edges[:-1], dtype=np.int32) > 0


def _clean(length: int):
    def run(blocks: pa.Table, spots: pa.Table) -> pa.Table:
        rows = []
        for _, block in blocks_of(blocks):
            gone = covered(block, spots["spot"].to_numpy(), length)
            for doc_id, low, high in zip(block.ids.tolist(), block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True):
                out, text = gone[low:high], block.body[low:high]
                edges = np.flatnonzero(np.diff(np.r_[False, out, False])).reshape(-1, 2)
                rows.append((doc_id, high - low, edges.tolist(), text[~out].tobytes()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary())
        return pa.table({n: pa.array(c, k) for n, c, k in zip(("doc_id", "n_bytes", "removed", "kept"), columns, kinds, strict=True)})

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, removed, kept``.

    Texts are UTF-8 bytes.  ``removed`` lists the ``[start, end)`` runs of
    bytes covered by strings of ``length`` bytes that also start earlier: in a
    document with a smaller id, or earlier in the same one.  ``kept`` holds the
    other bytes.  All strings are judged on the texts as given, and none
    crosses documents.  Null and empty texts keep nothing.  Rows without an id
    are left out; of rows that repeat an id, one counts as the earlier one.
    """
    if not gram < length <= gram + 255:
        raise ValueError("length must exceed gram by 1 to 255 bytes")
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "repeats")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(MARK).parquet(f"{folder}/{name}")

    blocks = write_blocks(docs, id_col, text_col)
    order = ["lead", "rest", "doc_id", "block", "spot"]
    marks = save(blocks.mapInArrow(_suffixes(length, gram), SUFFIX).repartitionByRange(*order).mapInArrow(_compare, MARK), "anchors")
    single = (blocks.groupBy("block").cogroup(marks.filter(F.col("kind") == OPEN).select("block", "spot").groupBy("block")).applyInArrow(_windows(length), SUFFIX))
    windows = save(single.repartitionByRange(*order).mapInArrow(_compare_windows, MARK), "windows")
    # Across boundaries: a bucket's first window repeats if an earlier bucket ends with the same content.
    heads, tails = (windows.filter(F.col("kind") == k) for k in (HEAD, TAIL))
    place = F.struct("doc_id", "block", "spot")
    earliest = tails.groupBy("lead").agg(F.min(place).alias("first"))
    late = heads.withColumn("place", place).join(earliest, "lead").filter("first < place")
    spots = [df.select("block", "spot") for df in (marks.filter(F.col("kind") == REPEAT), windows.filter(F.col("kind") == REPEAT), late)]
    repeated = spots[0].union(spots[1]).union(spots[2])
    return (blocks.groupBy("block").cogroup(repeated.groupBy("block"))
            .applyInArrow(_clean(length), "doc_id long, n_bytes long, removed array<array<long>>, kept binary"))


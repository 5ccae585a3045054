"""Exact de-duplication by Grace hashing.

Records are partitioned by a hash of their content, and each bucket goes
through an open-addressing table (a Python ``dict`` of bytes) that compares
complete contents.  A table that reaches its memory budget takes no new
contents; records it cannot match are spilled to a table in the shared
checkpoint folder, partitioned anew by another hash and treated the same way,
until nothing is left over.

Copies are combined inside each map task first, so a text that makes up a
third of the corpus reaches its bucket once per task and not once per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import new_work_dir

TABLE_BYTES = 64 << 20
ENTRY_BYTES = 200

RECORD = "content binary, keep_id long, copies long, digest binary"


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes compared for equality: A-Z in lower case, null as empty."""
    return text.encode("utf-8", "surrogatepass").lower() if text else b""


def _rows(records: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*records, strict=True)) if records else [[], [], [], []]
    kinds = (pa.binary(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
        names=["content", "keep_id", "copies", "digest"],
    )


def _in_pieces(records: Iterator[tuple], most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record[0] or b"") + 60
        if size >= most:
            yield _rows(held)
            held, size = [], 0
    if held:
        yield _rows(held)


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _combine(table_bytes: int):
    """Map side: one record per distinct content, flushed when the table is full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, tuple] = {}
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                content = normalised(text.as_py())
                seen = table.get(content)
                if seen:
                    table[content] = (_larger(seen[0], doc_id), seen[1] + 1)
                    continue
                table[content] = (doc_id, 1)
                size += len(content) + ENTRY_BYTES
                if size >= table_bytes:
                    yield from _in_pieces((c, k, n, None) for c, (k, n) in table.items())
                    table, size = {}, 0
        yield from _in_pieces((c, k, n, None) for c, (k, n) in table.items())

    return run


def _resolve(table_bytes: int):
    """Bucket side: groups that fit the table leave with a digest, the rest leaves whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, tuple] = {}
        size = 0
        for batch in batches:
            spilled = []
            for content, keep, copies in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                seen = table.get(content)
                if seen:
                    table[content] = (_larger(seen[0], keep), seen[1] + copies)
                elif size < table_bytes or not table:
                    table[content] = (keep, copies)
                    size += len(content) + ENTRY_BYTES
                else:
                    spilled.append((content, keep, copies, None))
            yield from _in_pieces(iter(spilled))
        yield from _in_pieces((None, k, n, hashlib.sha256(c).digest()) for c, (k, n) in table.items())

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(normalised(t.as_py())).digest() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], names=["doc_id", "digest"])


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct text: ``digest`` (SHA-256 of the normalised text), ``keep_id``, ``copies``.

    ``keep_id`` is the largest id of the group; a null id loses to any other.
    An empty input gives no rows.
    """
    spark = docs.sparkSession
    left = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_combine(table_bytes), RECORD)
    folder, level, done = new_work_dir(spark, "exact-copies"), 0, []
    while True:
        bucket = F.xxhash64("content", F.lit(level))
        parts = (bucket,) if level == 0 else (int(spark.conf.get("spark.sql.shuffle.partitions")) << level, bucket)
        path = f"{folder}/level-{level}"
        left.repartition(*parts).mapInArrow(_resolve(table_bytes), RECORD).write.option("compression", "zstd").parquet(path)
        passed = spark.read.schema(RECORD).parquet(path)
        done.append(passed.filter("digest is not null").select("digest", "keep_id", "copies"))
        left = passed.filter("digest is null")
        if left.isEmpty():
            break
        level += 1
    groups = done[0]
    for more in done[1:]:
        groups = groups.unionByName(more)
    return groups


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every row's ``doc_id``, ``digest``, ``keep_id`` and ``copies``; null texts count as empty texts.

    Rows that repeat an id are counted one by one, and each of them gets a row.
    """
    groups = copy_groups(docs, id_col, text_col, table_bytes)
    members = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_digests, "doc_id long, digest binary")
    return members.join(groups, "digest").select("doc_id", "digest", "keep_id", "copies")

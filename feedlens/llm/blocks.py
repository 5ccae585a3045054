"""Documents packed into blocks: many texts in one compressed row.

Operators that visit whole texts more than once write the blocks once and
then join small tables to them by block, which moves a fraction of the bytes
that the texts themselves would take.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import text_buffers
from feedlens.session import new_work_dir

BLOCK_BYTES = 16 << 20
SCHEMA = "block long, ids binary, offsets binary, body binary"


@dataclass
class Block:
    """Texts of a block: row ``i`` is ``body[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    body: np.ndarray


def _pack(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3)
        number = TaskContext.get().partitionId() << 32
        ids: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        bodies: list[np.ndarray] = []
        held = 0

        def made() -> pa.RecordBatch:
            offsets = np.r_[0, np.cumsum(np.concatenate(sizes))].astype(np.int64)
            values = [number, np.concatenate(ids).tobytes(), offsets.tobytes(), squeeze.compress(np.concatenate(bodies).tobytes())]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, (pa.int64(), pa.binary(), pa.binary(), pa.binary()), strict=True)], names=["block", "ids", "offsets", "body"])

        for batch in batches:
            offsets, body = text_buffers(batch.column(1))
            keys = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            low = 0
            while low < len(keys):
                high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most - held, side="right")) - 1)
                ids.append(keys[low:high]), sizes.append(np.diff(offsets[low : high + 1])), bodies.append(body[offsets[low] : offsets[high]].copy())
                held += int(offsets[high] - offsets[low])
                low = high
                if held >= most * 0.9:
                    yield made()
                    ids, sizes, bodies, held, number = [], [], [], 0, number + 1
        if ids:
            yield made()

    return run


def pack_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents as blocks of about ``block_bytes``.

    Texts are kept whole, null as empty; rows without an id are left out.
    """
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col)).filter(F.col(id_col).isNotNull())
    return rows.mapInArrow(_pack(block_bytes), SCHEMA)


def write_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Writes the blocks of ``pack_blocks`` to the checkpoint folder and reads them back."""
    path = new_work_dir(docs.sparkSession, "blocks")
    pack_blocks(docs, id_col, text_col, block_bytes).write.option("compression", "none").parquet(path)
    return docs.sparkSession.read.schema(SCHEMA).parquet(path)


def unpack(ids: bytes, offsets: bytes, body: bytes) -> Block:
    at = np.frombuffer(offsets, dtype=np.int64)
    data = zstandard.ZstdDecompressor().decompress(body, max_output_size=int(at[-1])) if at[-1] else b""
    return Block(np.frombuffer(ids, dtype=np.int64), at, np.frombuffer(data, dtype=np.uint8))


def blocks_of(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, Block]]:
    for i in range(batch.num_rows):
        number, *parts = (batch.column(c)[i].as_py() for c in range(4))
        yield number, unpack(*parts)

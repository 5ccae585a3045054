"""Packing documents into fixed-length token sequences by the sum-of-squares rule.

Every piece goes where the sum, over all residual gaps, of the squared number
of open sequences with that gap becomes smallest.  This keeps gaps of all
sizes in stock, so later pieces find a match and little room is lost.

Pieces are packed in shards that hold a bounded number of pieces.  What ends
up in sequences that are not full is packed again over all shards, in rounds,
so the loss does not grow with the number of shards.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import new_work_dir

SEQUENCE_TOKENS = 4096
END_ID = 1
SHARD_PIECES = 16_384
GOOD_FILL = 0.995
MAX_ROUNDS = 4
CACHED_CHUNKS = 800_000
MARK = b"7"  # a digit is always a token of its own

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECE + ", sequence_id long, offset long, filled long"


def _runs(text: str | None) -> list[bytes]:
    """Runs between white space, in lower case so that they repeat more often.

    The tokenizer ignores case anyway, but for special tokens, so texts that
    may name one stay as they are.
    """
    data = text.encode("utf-8", "replace") if text else b""
    return (data if b"<|" in data else data.lower()).split()


def encoder(tokenizer_json: str):
    """A function from a list of texts to a list of id arrays.

    The tokenizer never joins characters across ASCII white space, so each run
    between white space is encoded once and then looked up.  It must encode a
    single digit as one id that stands for nothing else.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    known: dict[bytes, int] = defaultdict(count().__next__)  # numbers runs as they are first looked up
    ids = np.zeros(1 << 16, dtype=np.uint32)
    spans = np.zeros((1 << 14, 2), dtype=np.int64)  # start in ids and length of each known run
    used = 0

    (mark,) = tokenizer.encode(MARK.decode(), add_special_tokens=False).ids

    def codes_of(texts: list[bytes]) -> Iterator[list[int]]:
        return (c.ids for c in tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False))

    def keep(numbers: np.ndarray, sizes: np.ndarray, new: np.ndarray) -> None:
        nonlocal ids, used
        while used + len(new) > len(ids):
            ids = np.concatenate([ids, np.zeros_like(ids)])
        spans[numbers] = np.stack([used + np.cumsum(sizes) - sizes, sizes], axis=1)
        ids[used : used + len(new)] = new
        used += len(new)

    def learn(low: int, runs: list[bytes]) -> None:
        """Runs without the mark are encoded several at a time, each followed by the mark."""
        nonlocal spans
        while low + len(runs) > len(spans):
            spans = np.concatenate([spans, np.zeros_like(spans)])
        marked = np.fromiter((MARK in r for r in runs), dtype=bool, count=len(runs))
        plain = [r + b" " + MARK for r in runs if MARK not in r]
        codes = np.fromiter(chain.from_iterable(codes_of([b" ".join(plain[i : i + 16]) for i in range(0, len(plain), 16)])), dtype=np.uint32)
        keep(low + np.flatnonzero(~marked), np.diff(np.flatnonzero(codes == mark), prepend=-1) - 1, codes[codes != mark])
        single = list(codes_of([r for r in runs if MARK in r]))
        keep(low + np.flatnonzero(marked), np.fromiter(map(len, single), dtype=np.int64), np.fromiter(chain.from_iterable(single), dtype=np.uint32))

    def encode(texts: list[str | None]) -> list[np.ndarray]:
        nonlocal known, used
        if len(known) > CACHED_CHUNKS:
            known, used = defaultdict(count().__next__), 0
        before = len(known)
        numbers = [np.fromiter(map(known.__getitem__, _runs(t)), dtype=np.int64) for t in texts]
        if len(known) > before:
            learn(before, list(islice(reversed(known), len(known) - before))[::-1])
        out = []
        for code in numbers:
            if not len(code):
                out.append(np.zeros(0, dtype=np.uint32))
                continue
            starts, sizes = spans[code].T
            ends = np.cumsum(sizes)
            out.append(ids[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])])
        return out

    return encode


def _cut(tokenizer_json: str, most: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        encode = encoder(tokenizer_json)
        for batch in batches:
            rows = []
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist()), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    rows += [(doc_id, i, at, len(x), zlib.crc32(x.tobytes())) for i, at in enumerate(range(0, len(ids), most)) for x in [ids[at : at + most]]]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document is its token ids and then ``end_id``; null and empty texts are
    ``end_id`` alone.  Only longer documents are cut, into full sequences and a
    rest.  The tokenizer file is read here once and shipped with the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_cut(tokenizer_json, sequence_tokens, end_id), PIECE)


def sum_of_squares(lengths: np.ndarray, room: int) -> np.ndarray:
    """Sequence number of each length, placed in the order given."""
    open_by_gap = np.zeros(room + 1, dtype=np.int64)
    stacks: list[list[int]] = [[] for _ in range(room + 1)]
    absent = np.int64(1) << 60
    cost = np.where(open_by_gap > 0, 0, absent)  # 0 where an open sequence has that gap
    placed = np.empty(len(lengths), dtype=np.int64)
    made = 0
    for i, size in enumerate(lengths.tolist()):
        if size >= room:
            placed[i], made = made, made + 1
            continue
        # Moving a sequence from gap g to g - size changes the sum by 2 (n[g - size] - n[g]) + 2.
        change = 2 * (open_by_gap[: room - size + 1] - open_by_gap[size:]) + 2 + cost[size:]
        change[0] = 1 - 2 * open_by_gap[size] + cost[size]
        best = int(change.argmin())
        if change[best] <= 2 * open_by_gap[room - size] + 1:
            gap = best + size
            number = stacks[gap].pop()
            open_by_gap[gap] -= 1
            if not stacks[gap]:
                cost[gap] = absent
        else:
            gap, number, made = room, made, made + 1
        placed[i] = number
        if gap > size:
            stacks[gap - size].append(number)
            open_by_gap[gap - size] += 1
            cost[gap - size] = 0
    return placed


def _pack(room: int, level: int):
    def run(table: pa.Table) -> pa.Table:
        length = table["length"].to_numpy()
        columns = ("ids_crc32", "piece", "doc_id")
        order = np.lexsort((*(table[c].fill_null(-1).to_numpy() for c in columns), -length))  # long pieces first
        number = sum_of_squares(length[order], room)
        by = np.argsort(number, kind="stable")
        order, number = order[by], number[by]
        size = length[order]
        ends = np.cumsum(size)
        first = np.r_[True, number[1:] != number[:-1]]
        begin = (ends - size)[first]
        which = np.cumsum(first) - 1
        filled = np.diff(np.r_[begin, ends[-1]])
        shard = table["shard"][0].as_py()
        out = table.take(pa.array(order)).select(["doc_id", "piece", "start", "length", "ids_crc32"])
        return (out.append_column("sequence_id", pa.array((np.int64(level) << 58) + (np.int64(shard) << 24) + number))
                .append_column("offset", pa.array(ends - size - begin[which])).append_column("filled", pa.array(filled[which])))

    return run


def pack(parts: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Places every piece: adds ``sequence_id`` and the gapless ``offset`` in it.

    No order of the input matters, and repeated rows are packed one by one.
    An empty input gives no rows.
    """
    spark = parts.sparkSession
    folder = new_work_dir(spark, "packing")
    parts.write.option("compression", "zstd").parquet(f"{folder}/pieces")
    left = spark.read.schema(PIECE).parquet(f"{folder}/pieces")
    done, before = None, None
    for level in range(MAX_ROUNDS):
        count = left.count()
        shards = max(1, -(-count // shard_pieces))
        last = level == MAX_ROUNDS - 1 or shards == 1 or shards == before
        shard = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(level)), F.lit(shards)).alias("shard")
        path = f"{folder}/round-{level}"
        left.select("*", shard).groupBy("shard").applyInArrow(_pack(sequence_tokens, level), PLACED).write.option("compression", "zstd").parquet(path)
        placed = spark.read.schema(PLACED).parquet(path)
        good = placed if last else placed.filter(F.col("filled") >= GOOD_FILL * sequence_tokens)
        done = good if done is None else done.unionByName(good)
        if last:
            break
        left, before = placed.filter(F.col("filled") < GOOD_FILL * sequence_tokens).select("doc_id", "piece", "start", "length", "ids_crc32"), shards
    return done.drop("filled")

"""Periods in which a word is used far more than usual."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BURSTS = "words string, burst_start long, burst_end long, count long, score double"
ROWS_OUT = 1_000
COST = 5

Runs = tuple[tuple[int, int], ...]


def best_runs(counts: list[tuple[int, int, int, int]], whole: int, factor: int = 2, cost: int = COST) -> list[tuple[int, int, int, float]]:
    """The runs of windows that gain most: place of the first and last window, count and score.

    ``counts`` lists the windows that have the word: place, count, the total of
    all words there and that of all windows before.  ``whole`` is the total of
    all windows.  A window gains its count less ``factor`` times the expected
    one, and every run costs ``cost``.  Of equal gains, the runs with fewer
    windows count, then the earlier ones.  All is reckoned in whole numbers,
    as multiples of ``1 / whole``.
    """
    usual = factor * sum(n for _, n, _, _ in counts)
    # (gain, windows left out, runs from the last to the first); ``inside`` ends with a run that may go on.
    outside: tuple[int, int, tuple] = (0, 0, ())
    inside: tuple[int, int, tuple] | None = None
    last_place = last_end = 0

    def better(a: tuple, b: tuple) -> tuple:
        if a[:2] != b[:2]:
            return max(a, b, key=lambda x: x[:2])
        return min(a, b, key=lambda x: _in_order(x[2]))

    for place, n, total, before in counts:
        gain = n * whole - usual * total
        start = (outside[0] + gain - cost * whole, outside[1] - 1, ((place, place), outside[2]))
        if inside:
            (first, _), earlier = inside[2]
            further = (inside[0] + gain - usual * (before - last_end), inside[1] - (place - last_place), ((first, place), earlier))
            start = better(start, further)
        inside, last_place, last_end = start, place, before + total
        outside = better(outside, inside)
    out = []
    for first, last in _in_order(outside[2]):
        within = [c for c in counts if first <= c[0] <= last]
        count, totals = sum(c[1] for c in within), within[-1][3] + within[-1][2] - within[0][3]
        out.append((first, last, count, (count * whole - usual * totals - cost * whole) / whole))
    return out


def _in_order(runs: tuple) -> Runs:
    out = []
    while runs:
        run, runs = runs
        out.append(run)
    return tuple(reversed(out))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in ("words", "place", "count", "total", "before", "window_start", "window_end", "whole")), strict=True)


def _bursts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bursts of rows in the order of words and places; holds the windows of one word at a time."""
    out: list[tuple] = []

    def table() -> pa.RecordBatch:
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
        columns = [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["words", "burst_start", "burst_end", "count", "score"])

    for word, found in groupby(_rows(batches), key=lambda r: r[0]):
        windows = list(found)
        bounds = {r[1]: r[5:7] for r in windows}
        for first, last, count, score in best_runs([r[1:5] for r in windows], windows[0][7]):
            out.append((word, bounds[first][0], bounds[last][1], count, score))
        if len(out) >= ROWS_OUT:
            yield table()
            out.clear()
    if out:
        yield table()


def term_bursts(terms: DataFrame) -> DataFrame:
    """Runs of adjacent windows in which a word occurs far more than its usual share.

    ``terms`` are counts per window and word; windows without any count are
    left out.  The windows are numbered by themselves, one row each, and every
    word brings only the windows that have it.  A task goes through its words
    in order and holds one at a time, however many there are.  Words too rare
    for any burst are dropped beforehand.
    """
    totals = terms.groupBy("window_start").agg(F.sum("count").alias("total"))
    in_order = Window.orderBy("window_start")
    before = F.coalesce(F.sum("total").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    windows = totals.select("window_start", "total", before.alias("before"), F.row_number().over(in_order).alias("place"), F.sum("total").over(Window.partitionBy()).alias("whole"))
    frequent = terms.groupBy("words").agg(F.sum("count").alias("n")).filter(F.col("n") > COST).select("words")
    rows = terms.join(frequent, "words").join(windows, "window_start")
    return rows.repartition("words").sortWithinPartitions("words", "place").mapInArrow(_bursts, BURSTS)

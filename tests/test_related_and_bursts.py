import random
from itertools import combinations

import pyarrow as pa
import pytest
from feedlens.operators.bursts import _bursts, best_runs, term_bursts
from feedlens.plans import messages


def exhaustive(series, totals):
    """The best set of separate runs among all sets, in whole numbers."""
    whole, word = sum(totals), sum(series)
    gains = [n * whole - 2 * word * t for n, t in zip(series, totals, strict=True)]
    runs = [(a, b) for a in range(len(series)) for b in range(a, len(series))]
    best = None
    for size in range(4):
        for chosen in combinations(runs, size):
            if all(a[1] + 1 < b[0] for a, b in zip(chosen, chosen[1:], strict=False)):
                score = sum(sum(gains[a : b + 1]) - 5 * whole for a, b in chosen)
                key = (-score, sum(b - a + 1 for a, b in chosen), chosen)
                best = min(best or key, key)
    return list(best[2])


def test_bursts_equal_an_exhaustive_search():
    pick = random.Random(8)
    several = 0
    for _ in range(300):
        totals = [pick.choice([10, 20, 40]) + 20 for _ in range(7)]
        series = [pick.choice([0, 0, 1, 3, 12, 20]) for _ in totals]
        counts = [(i, n, t, sum(totals[:i])) for i, (n, t) in enumerate(zip(series, totals, strict=True)) if n]
        found = best_runs(counts, sum(totals))
        assert [r[:2] for r in found] == exhaustive(series, totals), (series, totals)
        several += len(found) > 1
    assert several > 10


def test_bursts_of_a_table(spark, sf01):
    # A made-up word in 3 of 12 windows; the window that starts at 1200 is empty, so its neighbours are adjacent.
    rows = [(t, t + 600, "usual", 50) for t in (0, 600, *range(1800, 7800, 600))] + [(600, 1200, "new", 9), (1800, 2400, "new", 8), (3600, 4200, "new", 1)]
    terms = spark.createDataFrame(rows, "window_start long, window_end long, words string, count long")
    [burst] = term_bursts(terms).collect()
    assert tuple(burst)[:4] == ("new", 600, 2400, 17)
    assert burst.score == pytest.approx(17 - 2 * 18 * 117 / 618 - 5)
    assert term_bursts(terms.limit(0)).count() == 0
    found = messages.term_bursts(spark, sf01).collect()
    assert found and all(r.score > 0 and r.burst_start < r.burst_end for r in found)


def test_bursts_come_before_all_words_are_read():
    read = []

    def batches():
        for part in range(5):
            read.append(part)
            n = 1_000
            columns = {"words": [f"{part}-{i:04}" for i in range(n)], "place": [0] * n, "count": [50] * n, "total": [60] * n}
            yield pa.RecordBatch.from_pydict(columns | {"before": [0] * n, "window_start": [0] * n, "window_end": [600] * n, "whole": [1_000_000] * n})

    found = _bursts(batches())
    first = next(found)
    assert len(read) == 2
    assert first.num_rows + sum(b.num_rows for b in found) == 5_000

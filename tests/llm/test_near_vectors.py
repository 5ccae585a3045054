import numpy as np
import pytest

from feedlens.llm import near_vectors as module
from feedlens.llm.corpus_jobs import near_embeddings
from feedlens.llm.near_vectors import near_vectors, passes_needed


def brute(rows, limit=0.95):
    """Links and components by comparing all pairs."""
    good = [(i, np.array(v, dtype=np.float64)) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    parent = {i: i for i, _ in rows}
    links = dict.fromkeys(parent, 0)

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for n, (i, a) in enumerate(good):
        for j, b in good[n + 1 :]:
            if len(a) == len(b) and (a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum()) >= limit:
                links[i] += 1
                links[j] += 1
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    return {i: (links[i], top(i)) for i in parent}


def result(df):
    return {r.vec_id: (r.n_links, r.component_id) for r in df.collect()}


def clusters(seed, size=12):
    random = np.random.default_rng(seed)
    out = [random.normal(size=size) for _ in range(60)]
    for members, spread in ((2, 0.02), (5, 0.05), (40, 0.06), (25, 0.1)):
        centre = random.normal(size=size)
        out += [centre + spread * random.normal(size=size) for _ in range(members)]
    return [(i, v.tolist()) for i, v in enumerate(random.permutation(out))]


@pytest.mark.parametrize("tile_rows", [2048, 7])
def test_equals_all_pairs(spark, monkeypatch, tile_rows):
    """Also when a component is larger than a tile."""
    monkeypatch.setattr(module, "TILE_ROWS", tile_rows)
    rows = clusters(1)
    assert result(near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))) == brute(rows)


def test_odd_vectors(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(30)]
    rows += [(40, [2.0, 4.0, 6.0]), (41, [1.0, 2.0, 3.01]), (42, [1e-200, 2e-200, 3e-200]), (43, [1e200, 2e200, 3e200]), (44, [-1.0, -2.0, -3.0]), (45, [0.0, 1.0, -0.0]), (46, [-0.0, 1.0, 0.0])]
    odd = [(90, None), (91, []), (92, [0.0] * 3), (93, [float("nan")] * 3), (94, [None, 1.0, 2.0]), (95, [1.0, 2.0]), (96, [float("inf"), 1.0, 1.0])]
    vectors = spark.createDataFrame([(*r, 1, "x", 2) for r in [*rows, *odd]], "vec_id long, embedding array<double>, size int, digest string, node int")
    found = result(near_vectors(vectors))
    assert {i: found[i] for i, _ in odd} == {i: (0, i) for i, _ in odd}
    assert [found[i] for i in (0, 29, 40, 41, 42, 43)] == [(33, 0)] * 6
    assert [found[i] for i in (44, 45, 46)] == [(0, 44), (1, 45), (1, 45)]
    assert len(found) == len(rows) + len(odd)


def test_no_rows(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_passes_grow_with_the_table():
    few, many = passes_needed(50_000, 0.95, 0.001), passes_needed(50_000_000, 0.95, 0.001)
    assert passes_needed(0, 0.95, 0.001) == passes_needed(100, 0.95, 0.001) == 1 < few < many < 150


def test_finds_planted_pairs_in_a_large_table(spark, sf001):
    """Windows hold a small part of the table, so only the sorting can bring pairs together."""
    random = np.random.default_rng(3)
    x = random.normal(size=(20_000, 32))
    x[10_000:11_000] = x[:1000] + 0.2 * random.normal(size=(1000, 32))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    pairs = {i for i in range(1000) if unit[i] @ unit[i + 10_000] >= 0.95}
    found = result(near_vectors(vectors))
    assert sum(found[i + 10_000] == (1, i) for i in pairs) >= 0.99 * len(pairs) > 500
    assert near_embeddings(spark, sf001).filter("not kept and n_links = 0").count() == 0

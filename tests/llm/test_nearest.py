import numpy as np

from feedlens.llm.corpus_jobs import nearest_embeddings
from feedlens.llm.nearest import nearest


def brute(rows, queries, k=5):
    good = {i: np.array(v, dtype=np.float64) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.linalg.norm(v) > 0}
    out = {}
    for q in queries:
        if q in good:
            a = good[q]
            near = [(-(a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum())), i) for i, b in good.items() if i != q and len(b) == len(a)]
            out[q] = [i for _, i in sorted(near)[:k]]
    return out


def by_query(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_odd_vectors(spark):
    random = np.random.default_rng(2)
    rows = [(i, random.normal(size=6).tolist()) for i in range(40)]
    rows += [(50 + i, [1.0, 2.0, 3.0, 0.0, 0.0, 1.0]) for i in range(30)]  # one common vector
    rows += [(90, None), (91, []), (92, [0.0] * 6), (93, [float("nan")] * 6), (94, [None] + [1.0] * 5), (95, [1.0, 2.0]), (96, [2.0, 1.0])]
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, size int, score string")
    found = by_query(nearest(vectors, vectors))
    assert found == brute(rows, [i for i, _ in rows])


def test_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(none, none).count() == 0


def test_recall_against_all_rows(spark, sf01):
    import os

    folder = os.path.join(os.path.dirname(sf01), "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    right, found = brute(rows, [i for i, _ in rows if i % 50 == 0]), by_query(nearest_embeddings(spark, folder))
    assert found.keys() == right.keys()
    assert np.mean([len(set(found[q]) & set(right[q])) / len(right[q]) for q in right]) >= 0.9


def test_recall_with_no_more_than_the_usual_probes(spark, sf01, monkeypatch):
    """In large tables the nearest few buckets hold enough rows, so no query looks further."""
    monkeypatch.setattr("feedlens.llm.nearest.LEAST_CANDIDATES", 0)
    vectors = spark.read.parquet(f"{sf01}/../sf0.1/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    right, found = brute(rows, [i for i, _ in rows if i % 50 == 0]), by_query(nearest(vectors, vectors.filter("vec_id % 50 = 0")))
    recall = np.mean([len(set(found.get(q, [])) & set(right[q])) / len(right[q]) for q in right])
    assert recall >= 0.9

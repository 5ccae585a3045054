from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from feedlens.llm.mixing import targets


def test_stages_in_turn(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in STAGES[:3]:
        docs = stage(spark, docs, sf01).persist()
        assert docs.columns == columns
        counts.append(docs.count())
        assert docs.select("doc_id").distinct().count() == counts[-1], name
    assert counts[0] > counts[2] > counts[3] > 0.5 * counts[0]
    assert counts[1] > 0.95 * counts[0]
    text = F.lower("text")
    assert docs.groupBy(text).count().filter("count > 1").count() == 0


def test_odd_rows(spark, odd_documents):
    docs = odd_documents
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == odd_documents.columns
        docs = spark.createDataFrame(docs.collect(), odd_documents.schema)
    assert STAGES[-1][1](spark, docs, "").filter("length > 4096").count() == 0


def test_no_rows(spark, no_documents):
    docs = no_documents
    for _, stage in STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_whole_run(spark, sf001):
    rows = run(spark, sf001)
    assert rows.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 4096").count() == 0 and rows.count() > 50


def test_cut_document_gives_its_first_words(spark):
    # Made-up sources: "b" is one long document, wanted at less than half its size.
    rows = [(1, " a  b\tc" * 1000, "en", "a"), (2, " ".join(f"w{i}" for i in range(9000)), "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = dict(STAGES)["source weights"](spark, docs, "").collect()
    words = {s: sum(len(r.text.split()) for r in mixed if r.source == s) for s in "ab"}
    wanted = targets({"a": 3000, "b": 9000})
    assert words == {s: round(n) for s, n in wanted.items()}
    assert all(rows[r.doc_id - 1][1].startswith(r.text) for r in mixed)


def test_unlabelled_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "one two", None, "a"), (2, "12 34", None, "a"), (3, None, None, "a")], "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in dict(STAGES)["known language"](spark, docs, "").collect()] == [1]


def test_different_texts_stay_whatever_their_ids(spark):
    rows = [(None, "One"), (None, "one"), (None, "two"), (5, "three"), (5, "four"), (4, "FOUR"), (6, "É"), (7, "é")]
    docs = spark.createDataFrame([(*r, "en", "a") for r in rows], "doc_id long, text string, lang string, source string")
    kept = dict(STAGES)["exact copies"](spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, "one"), (0, "two"), (5, "four"), (5, "three"), (6, "é"), (7, "é")]


def test_rows_keep_their_identity_through_all_stages(spark):
    """Documents that share an id or have none, beside columns named like the stages' own."""
    long = " ".join(f"word{i}" for i in range(60))
    texts = [(2, f"{long} end"), (5, long), (5, "another text with letters"), (None, "a text without an id"), (None, "one more of these"), (7, "One MORE of these"), (None, f"{long} END")]
    names = ["keep_id", "text_digest", "digest", "kept_digest", "row", "doc", "size", "component_id", "whole", "time"]
    rows = [(i, t, "en", "a", *(f"{n}-{k}" for n in names)) for k, (i, t) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == [*"doc_id text lang source".split(), *names]
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    # Rows 1 and 6 repeat most of row 0, and row 4 is row 5 without its id.
    assert sorted(r.keep_id for r in docs.collect()) == [f"keep_id-{k}" for k in (0, 2, 3, 5)]
    assert all(r[4:] == rows[int(r.keep_id[-1])][4:] and r.text == rows[int(r.keep_id[-1])][1] for r in docs.collect())
    assert STAGES[-1][1](spark, docs, "").count() == 4

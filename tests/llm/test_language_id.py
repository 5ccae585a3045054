from feedlens.llm.corpus_jobs import document_languages
from feedlens.llm.language_id import different_texts, predict, train


def test_held_out_accuracy(spark, sf01):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang").collect()}
    rows = document_languages(spark, sf01).collect()
    assert sorted(r.doc_id for r in rows) == sorted(lang)
    held = [r for r in rows if r.held_out and r.lang_pred != "und"]
    right = [r.lang_pred == lang[r.doc_id] for r in held]
    assert 100 < len(held) < 300 and sum(right) / len(right) > 0.95
    # Calibrated scores are close to the share of right answers.
    assert abs(sum(r.score for r in held) / len(held) - sum(right) / len(right)) < 0.05


def test_odd_rows(spark, odd_documents):
    model = train(odd_documents)
    rows = {r.doc_id: r for r in predict(odd_documents, model).collect()}
    assert len(rows) == odd_documents.count()
    assert all(rows[i].lang_pred == "und" and rows[i].score == 0 for i in (0, 1, 2, 11))
    assert all(r.lang_pred in ("en", "fr") and 0 <= r.score <= 1 for i, r in rows.items() if i not in (0, 1, 2, 11))


def test_no_rows(no_documents):
    assert train(no_documents) is None
    assert predict(no_documents, None).columns == [*no_documents.columns, "lang_pred", "score"]


def test_copies_take_one_place_in_the_sample(spark):
    # Made-up texts: per language, one text with many copies and a few others.
    rows = [(t, lang) for lang, word in (("en", "the"), ("fr", "les")) for t in [f"{word} copy"] * 500 + [f"{word} {i}" for i in range(9)]]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = [tuple(r) for r in different_texts(docs, 10).collect()]
    assert sorted(found) == sorted(set(rows))

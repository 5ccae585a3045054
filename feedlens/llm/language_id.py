"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams weighted by TF-IDF.  Document
frequencies come from all labelled training documents; the weights are fitted
on a bounded sample of them with follow-the-regularised-leader and an elastic
net, and a temperature fitted on the rest of that sample calibrates the
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = 1 << 15
SAMPLE_ROWS = 4000
UNDETERMINED = "und"
MAX_LANGUAGES = 1000


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of 1 to 3 lower-case characters occurs in the whole text."""
    total = np.zeros(FEATURES, dtype=np.int64)
    for low in range(0, len(text), 1 << 20):
        # Blocks overlap by two characters; n-grams are counted where they start.
        block = text[low : low + (1 << 20) + 2].lower()
        own = len(block) if low + (1 << 20) + 2 >= len(text) else len(block) - 2
        c = np.frombuffer(f"{block}\n\n".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        one = c[:own] * np.uint32(0x9E3779B1)
        two = (one ^ c[1 : own + 1]) * np.uint32(0x85EBCA6B)
        three = ((two ^ c[2 : own + 2]) * np.uint32(0xC2B2AE35)) + np.uint32(1)
        for h in (one, two, three):
            total += np.bincount(h >> np.uint32(17), minlength=FEATURES)
        if own == len(block):
            break
    return total


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices and unit-length TF-IDF values of the text's features."""
    counts = ngram_counts(text)
    index = np.flatnonzero(counts)
    value = (1 + np.log(counts[index])) * idf[index]
    return index, value / max(np.linalg.norm(value), 1e-12)


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, index: np.ndarray, value: np.ndarray) -> np.ndarray:
        z = value @ self.weights[index] / self.temperature
        e = np.exp(z - z.max())
        return e / e.sum()


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], idf: np.ndarray, epochs: int = 4,
        alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02, seed: int = 3) -> Model:
    """FTRL-proximal with L1 and L2 penalties; every fifth row is set aside to fit the temperature."""
    model = Model(languages, idf, np.zeros((FEATURES, len(languages))))
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    train, aside = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(train)):
            index, value, label = train[i]
            zi, ni = z[index], n[index]
            w = np.where(np.abs(zi) <= l1, 0.0, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(ni)) / alpha + l2))
            model.weights[index] = w
            s = value @ w
            p = np.exp(s - s.max())
            p /= p.sum()
            p[label] -= 1
            g = value[:, None] * p
            step = (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha
            z[index] += g - step * w
            n[index] += g * g
    model.weights = np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))
    if aside:
        scores = np.stack([value @ model.weights[index] for index, value, _ in aside])
        labels = np.array([label for *_, label in aside])

        def loss(t: float) -> float:
            s = scores / t
            s = s - s.max(axis=1, keepdims=True)
            return float((np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), labels]).mean())

        model.temperature = min(np.geomspace(0.05, 20, 121).tolist(), key=loss)
    return model


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, n = np.zeros(FEATURES, dtype=np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            seen += ngram_counts(text.as_py() or "") > 0
            n += 1
    if n:
        index = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, index]), pa.array(np.r_[n, seen[index]])], names=["feature", "docs"])


def different_texts(known: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` different texts of each language, chosen by hash."""
    keyed = known.withColumn("key", F.xxhash64("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = keyed.select("lang", "key").distinct().withColumn("rank", rank).filter(F.col("rank") <= most).drop("rank")
    return keyed.join(F.broadcast(chosen), ["lang", "key"]).groupBy("lang", "key").agg(F.min("text").alias("text")).select("text", "lang")


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Fits a model on rows whose text and language are given; None when there are none.

    At most ``sample_rows`` different texts are fitted, chosen by a hash,
    evenly over the languages.  Document frequencies cover all rows.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).filter("text is not null and lang is not null")
    languages = sorted(r[0] for r in known.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
    if not languages:
        return None
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    found = known.select("text").mapInArrow(_document_frequencies, "feature long, docs long").groupBy("feature").agg(F.sum("docs").alias("docs")).collect()
    frequency = np.zeros(FEATURES)
    total = 0
    for feature, docs in found:
        if feature < 0:
            total = docs
        else:
            frequency[feature] = docs
    idf = np.log((1 + total) / (1 + frequency)) + 1
    sample = different_texts(known, max(2, sample_rows // len(languages)))
    number = {lang: i for i, lang in enumerate(languages)}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [vector(t.as_py(), idf) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i.astype(np.int16).tobytes() for i, _ in pairs], pa.binary()), pa.array([v.astype(np.float32).tobytes() for _, v in pairs], pa.binary()),
                 pa.array([number[x.as_py()] for x in batch.column(1)], pa.int32())], names=["index", "value", "label"])

    rows = sorted((bytes(r[0]), bytes(r[1]), r[2]) for r in sample.mapInArrow(vectors, "index binary, value binary, label int").collect())
    order = np.random.default_rng(1).permutation(len(rows))
    return fit([(np.frombuffer(rows[i][0], dtype=np.int16).astype(np.int64), np.frombuffer(rows[i][1], dtype=np.float32), rows[i][2]) for i in order], languages, idf)


def predict(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (its calibrated probability) to every row.

    Rows with a null text, without any letter, or without a model get ``und``
    and 0.  The whole text counts; no other column is looked at.
    """
    name, score = "lang_pred", "score"
    fields = [f for f in docs.schema.fields if f.name not in (name, score)]
    kept = docs.select(*[F.col(f"`{f.name}`") for f in fields])
    at = [f.name for f in fields].index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(at):
                text = text.as_py()
                if model is None or not has_letter(text):
                    langs.append(UNDETERMINED), scores.append(0.0)
                    continue
                p = model.probabilities(*vector(text, model.idf))
                best = int(p.argmax())
                langs.append(model.languages[best]), scores.append(float(p[best]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=[*batch.schema.names, name, score])

    schema = type(docs.schema)([*fields]).add(name, "string").add(score, "double")
    return kept.mapInArrow(run, schema)


def recognised(docs: DataFrame, model: Model | None, least_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows whose language the model names with a score of ``least_score`` or more, with all their columns.

    Without a model, all rows whose text has a letter.
    """
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column(at))
            yield batch.filter(pa.array([has_letter(t) and (model is None or bool(model.probabilities(*vector(t, model.idf)).max() >= least_score)) for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

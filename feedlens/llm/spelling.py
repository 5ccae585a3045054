"""Spelling variants of words, found through a dictionary of trie-node pairs.

The words form two tries, one read forward and one read backward, whose nodes
are numbered.  A word cut at some place is a pair of numbers, that of the node
before the cut and that of the node behind it.  Leaving out the character at
the cut gives another pair.  Two words with the same pair after leaving out a
character each differ in that character alone, and a word whose plain cut
equals such a pair is the other word without that character.  So all words one
edit apart meet under an equal pair, and no two words are ever compared.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import new_work_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
HELD_WORDS = 200_000
RANGE_WORDS = 100_000
SHARED = 1 << 40


def _counts(pattern: str):
    """Words and their occurrences, sent on whenever many different ones are held."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, held = re.compile(pattern).findall, Counter()

        def made() -> pa.RecordBatch:
            lower: Counter = Counter()
            for word, n in held.items():
                lower[word.translate(LOWER)] += n
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(lower.keys(), pa.string()), pa.array(lower.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(find(text.as_py() or ""))
                if len(held) >= HELD_WORDS:
                    yield made()
        yield made()

    return run


def count_words(docs: DataFrame, text_col: str = "text", pattern: str = LETTERS, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n`` for the words of whole texts with enough characters and occurrences.

    A-Z counts as lower case, null texts have no words.
    """
    found = docs.select(text_col).mapInArrow(_counts(pattern), "word string, n long")
    return found.filter(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _common(a: str, b: str) -> int:
    """How many characters two words begin with in common."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _paths(words: list[str], first_free: int, before: tuple[str, list[int]] = ("", [0]), after: tuple[str, list[int]] = ("", [0])) -> Iterator[list[int]]:
    """The nodes on the way to each of the sorted ``words``, beginning at the root.

    Nodes on the way to the words ``before`` and ``after`` keep their numbers;
    all others are numbered from ``first_free`` on.
    """
    last, path = before
    for word in words:
        path = path[: _common(last, word) + 1]
        path += after[1][len(path) : _common(after[0], word) + 1]
        new = len(word) + 1 - len(path)
        path += range(first_free, first_free + new)
        first_free += new
        last = word
        yield path


def _number_range(key: tuple[pa.Scalar, ...], words: pa.Table, bounds: pa.Table) -> pa.Table:
    part, ordered = key[0].as_py(), sorted(words["word"].to_pylist())
    first, first_path, after, after_path = (bounds[c][0].as_py() for c in ("first", "first_path", "after", "after_path"))
    paths = list(_paths(ordered, (part + 1) * SHARED, (first, first_path), (after, after_path)))
    changes = [[i == 0 or word[i] != word[i - 1] for i in range(len(word))] for word in ordered]
    places = range(part * SHARED, part * SHARED + len(ordered))
    return pa.table({"word": pa.array(ordered, pa.string()), "place": pa.array(places, pa.int64()), "path": pa.array(paths, pa.list_(pa.int64())), "changes": pa.array(changes, pa.list_(pa.bool_()))})


def number_nodes(words: DataFrame, folder: str) -> DataFrame:
    """``word, place, path, changes`` for distinct ``words``.

    ``place`` numbers them in sorted order, ``path`` holds the trie nodes from
    the root on, and ``changes`` tells which characters differ from the last.

    The words are numbered in ranges.  A node that lies in several
    ranges is on the way to the first word of one of them, so only the nodes
    of these few words are numbered beforehand.
    """
    spark = words.sparkSession
    ranges = max(1, math.ceil(words.count() / RANGE_WORDS))
    words.repartitionByRange(ranges, "word").select("word", F.spark_partition_id().alias("part")).write.parquet(folder)
    dealt = spark.read.schema("word string, part int").parquet(folder)
    firsts = [(r.part, r.first) for r in dealt.groupBy("part").agg(F.min("word").alias("first")).orderBy("part").collect()]
    paths = [list(p) for p in _paths([w for _, w in firsts], 1)]
    known = [(part, first, path) for (part, first), path in zip(firsts, paths, strict=True)]
    bounds = [(*a, *(b[1:])) for a, b in zip(known, [*known[1:], (0, "", [0])], strict=False)]
    table = spark.createDataFrame(bounds, "part int, first string, first_path array<long>, after string, after_path array<long>")
    return dealt.groupBy("part").cogroup(table.groupBy("part")).applyInArrow(_number_range, "word string, place long, path array<long>, changes array<boolean>")


def near_words(words: DataFrame) -> DataFrame:
    """``place, word, n, n_near, best`` for distinct ``words`` (``word, n``), numbered by their sorted order.

    ``n_near`` counts the words with exactly one character inserted, deleted or
    replaced, and ``best`` is the count and place of the most frequent of them,
    or of the first in order among equals.
    """
    folder = new_work_dir(words.sparkSession, "spelling")
    forward = number_nodes(words.select("word"), f"{folder}/forward")
    backward = number_nodes(words.select(F.reverse("word").alias("word")), f"{folder}/backward")
    behind = backward.select(F.reverse("word").alias("word"), F.reverse("path").alias("behind"))
    known = words.join(forward, "word").join(behind, "word")

    # Row i holds the nodes before and behind a cut at character i, and the node behind that character.
    cuts = F.arrays_zip("path", "behind", F.slice("behind", 2, F.size("behind")).alias("rest"), "changes")
    rank = F.struct("n", (-F.col("place")).alias("order")).alias("rank")
    plain = F.struct(F.col("behind").alias("tail"), F.lit(False).alias("skips"), F.lit(False).alias("once"))
    skipping = F.struct(F.col("rest").alias("tail"), F.lit(True).alias("skips"), F.col("changes").alias("once"))
    pairs = known.select("place", rank, F.inline(cuts)).select("place", "rank", "path", F.inline(F.array(plain, skipping))).filter("tail is not null")

    # Under one pair stand the words that differ in the character left out there, and the word without it.
    # Leaving out any of several equal characters in a row gives one word, so only the first of them counts.
    same = Window.partitionBy("path", "tail")
    ranked = same.orderBy(F.desc("skips"), F.desc("rank"))
    others = F.when(F.row_number().over(ranked) > 1, F.first("rank").over(ranked)).when(F.lead("skips").over(ranked), F.lead("rank").over(ranked))
    met = pairs.select(
        "place", "skips", "once", others.alias("replaced"),
        F.max(F.when(~F.col("skips"), F.col("rank"))).over(same).alias("shorter"), F.max(F.when(F.col("once"), F.col("rank"))).over(same).alias("longer"),
        F.count_if("skips").over(same).alias("n_skips"), F.count_if("once").over(same).alias("n_longer"))
    shorter = F.when(F.col("once"), F.col("shorter"))
    near = met.select(
        "place", F.when(F.col("skips"), F.col("n_skips") - 1 + shorter.isNotNull().cast("long")).otherwise(F.col("n_longer")).alias("n_near"),
        F.when(F.col("skips"), F.greatest("replaced", shorter)).otherwise(F.col("longer")).alias("best"))
    found = near.filter("n_near > 0").groupBy("place").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))
    return known.select("place", "word", "n").join(found, "place", "left").fillna(0, ["n_near"])


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for distinct ``words`` with their counts (``word, n``).

    The form of a word is its most frequent near word if that occurs ``ratio``
    times as often or more, else null; of equally frequent ones the first in
    code-point order.  ``root`` is where following the forms ends.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variant")
    spark, folder = words.sparkSession, new_work_dir(words.sparkSession, "spelling-forms")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    near = stored(near_words(stored(words.select("word", "n"), "words")), "near")
    has_form = F.col("best.n") >= F.col("n") * ratio
    ends = near.filter(has_form).select("place", (-F.col("best.order")).alias("form"))
    # Each form is ``ratio`` times as frequent as the last, which bounds the chain; every step doubles the part followed.
    longest = math.log(max(1, near.agg(F.max("n")).first()[0] or 1), ratio)
    for step in range(math.ceil(math.log2(longest + 1))):
        further = ends.select(F.col("place").alias("form"), F.col("form").alias("next"))
        ends = stored(ends.join(further, "form", "left").select("place", F.coalesce("next", "form").alias("form")), f"step-{step}")
    names = near.select("place", "word", "n")
    forms = names.select((-F.col("place")).alias("order"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    roots = ends.join(names.select(F.col("place").alias("form"), F.col("word").alias("root")), "form").select("place", "root")
    return (near.withColumn("order", F.when(has_form, F.col("best.order"))).join(forms, "order", "left").join(roots, "place", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

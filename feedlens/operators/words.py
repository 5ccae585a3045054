"""Batch and streaming word count over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import line_words


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every word, split at single spaces.

    Null lines give no words.  Common words such as licence lines repeated at
    the top of many files are absorbed by partial aggregation before the
    shuffle.
    """
    return (
        lines.filter(F.col(line_col).isNotNull())
        .select(F.explode(line_words(F.col(line_col))).alias("word"))
        .groupBy("word")
        .count()
    )

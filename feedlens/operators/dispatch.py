"""Per-source analysis picked by a source name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedlens.operators.stats import dataset_counts, window_counts
from feedlens.operators.terms import (
    hackernews_title_terms,
    news_title_terms,
    reddit_terms,
    wikipedia_title_terms,
)

SOURCE_ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "news_api": news_title_terms,
    "hackernews": hackernews_title_terms,
    "reddit": reddit_terms,
    "wikipedia": wikipedia_title_terms,
    "public_dataset": lambda df, sort=True: dataset_counts(df),
}


def analyze_by_source(enriched: DataFrame, source: str, sort: bool = True) -> DataFrame:
    """Title or content term counts, dataset counts, or plain window counts.

    Names without an analysis of their own get 15-minute record counts of
    exactly that source.
    """
    analysis = SOURCE_ANALYSES.get(source)
    if analysis is None:
        return window_counts(enriched, source)
    return analysis(enriched, sort=sort)

import os
from pathlib import Path

import pytest

# Python workers import the library by this path.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

DOCUMENT = "doc_id long, text string, lang string, source string"

# Made-up texts: empty, null, white space, copies by case, long and short.
ODD_TEXTS = [None, "", " \n ", "One", "one", "the cat sat on the mat", "The cat SAT on the mat", "É é", "a b", "b a", "word " * 3000, None]


@pytest.fixture
def odd_documents(spark):
    """Small documents with nulls in every column but the id, repeated texts, and columns with clashing names."""
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "web", "news", "Web"][i % 4], i, "x", 1, 2.0) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCUMENT + ", size int, digest string, block int, score double")


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)

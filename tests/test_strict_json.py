"""Hand-worked readings of made-up JSON texts, and results that follow changes of a table."""

import pytest
from pyspark.sql import functions as F

from feedlens.functions.json import is_document, is_object
from feedlens.operators.records import decode_messages
from feedlens.session import new_work_dir
from feedlens.sources.archive import KEYED_SCHEMA, merge_into_archive, read_archive
from feedlens.streaming.jobs import stream_source_stats

# text, valid document, object, (source, timestamp) decoded
CASES = [
    ('{"source":"a","timestamp":1.5}', True, True, ("a", 1.5)),
    ('{"source":"a","timestamp":1.5} x', False, False, (None, None)),
    ('{"source":"a"}] x', False, False, (None, None)),
    ('{"source":"b","source":"a","timestamp":3}', True, True, ("a", 3.0)),
    ('{"source":"a"} {"source":"b"}', False, False, (None, None)),
    ("{'source':'a'}", False, False, (None, None)),
    ('{"source":"a","timestamp":NaN}', False, False, (None, None)),
    ('{"source":"a","timestamp":"2"}', True, True, ("a", None)),
    ('{"source":"a","url":1,"url":2,"timestamp":3}', True, True, ("a", 3.0)),
    ('{"source":"a","timest', False, False, (None, None)),
    ('[{"source":"a"}]', True, False, (None, None)),
    ("null", True, False, (None, None)),
    ("", False, False, (None, None)),
    (None, False, False, (None, None)),
]


@pytest.mark.parametrize("case", CASES, ids=lambda c: str(c[0])[:30])
def test_json(spark, case):
    text, document, an_object, record = case
    row = spark.createDataFrame([(text,)], "t string").select(is_document(F.col("t")), is_object(F.col("t"))).first()
    assert tuple(row) == (document, an_object)
    frame = spark.createDataFrame([(text,)], "t string").select(F.col("t").cast("binary").alias("value"), F.lit(0).alias("partition"), F.lit(0).alias("offset"))
    decoded = decode_messages(frame).first()
    assert (decoded.source, decoded.timestamp) == record


def archived(rows, spark):
    keyed = [f.name for f in KEYED_SCHEMA.fields]
    df = spark.createDataFrame(rows, "source string, partition int, offset long, title string")
    return df.select(*[F.col(n).cast(KEYED_SCHEMA[n].dataType) if n in df.columns else F.lit(None).cast(KEYED_SCHEMA[n].dataType).alias(n) for n in keyed])


@pytest.mark.parametrize("second", [[("b", 0, 1, "new")], [("b", 0, 1, "new"), ("c", 0, 9, "more")]])
def test_a_key_that_changes_source_has_one_row(spark, second):
    work = new_work_dir(spark, "merge-test")
    merge_into_archive(spark, archived([("a", 0, 1, "old"), ("b", 0, 2, "kept"), ("d", 0, 3, "kept")], spark), f"{work}/archive", f"{work}/s0")
    for run in range(2):
        merge_into_archive(spark, archived(second, spark), f"{work}/archive", f"{work}/s{run + 1}")
        rows = sorted((r.source, r.offset, r.title) for r in read_archive(spark, f"{work}/archive", keyed=True).collect())
        assert rows == sorted([("b", 2, "kept"), ("d", 3, "kept"), *[(s, o, t) for s, _, o, t in second]])


def test_streams_see_rows_that_a_table_gained(spark, sf001):
    work = new_work_dir(spark, "growing-table")
    rows = spark.read.parquet(f"{sf001}/messages.parquet")
    rows.filter("partition = 0").write.parquet(f"{work}/messages.parquet")
    first = stream_source_stats(spark, work).agg(F.sum("record_count")).first()[0]
    rows.filter("partition <> 0").write.mode("append").parquet(f"{work}/messages.parquet")
    whole = stream_source_stats(spark, work).agg(F.sum("record_count")).first()[0]
    right = stream_source_stats(spark, sf001).agg(F.sum("record_count")).first()[0]
    assert first < whole == right

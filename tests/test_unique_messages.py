"""Redelivered messages in a stream, against a plain loop over all messages in broker order."""

from datetime import datetime, timedelta, timezone

import pytest

from feedlens.functions.schemas import FRAME_SCHEMA
from feedlens.session import new_work_dir
from feedlens.streaming.jobs import stream_unique_messages

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def brute(rows):
    last, kept = {}, []
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        if r.value is not None:
            value = bytes(r.value)
            if value in last and r.timestamp - last[value] <= timedelta(minutes=10):
                continue
            last[value] = r.timestamp
        kept.append((r.partition, r.offset))
    return sorted(kept)


def kept(df):
    return sorted((r.partition, r.offset) for r in df.collect())


@pytest.mark.parametrize("slices", [1, 3])
def test_minutes_count_from_the_last_kept_message(spark, slices):
    # Made-up deliveries: minute, value.
    sent = [(0, b"a"), (6, b"a"), (10, b"a"), (10.001, b"a"), (12, b"b"), (20, b"a"), (20.01, b"a"), (21, b""), (22, b""), (23, None), (23, None), (60, b"b")]
    rows = [(None, None if v is None else bytearray(v), "t", 0, i, START + timedelta(minutes=m), 0) for i, (m, v) in enumerate(sent)]
    folder = new_work_dir(spark, "deliveries")
    spark.createDataFrame(rows, FRAME_SCHEMA).write.parquet(f"{folder}/messages.parquet")
    found = kept(stream_unique_messages(spark, folder, slices))
    assert [o for _, o in found] == [0, 3, 4, 6, 7, 9, 10, 11]


def test_equals_a_loop_over_the_topic(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/messages.parquet").collect()
    assert kept(stream_unique_messages(spark, sf01)) == brute(rows)


def test_odd_rows(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/messages.parquet").collect()
    assert kept(stream_unique_messages(spark, odd_dir, 2)) == brute(rows)

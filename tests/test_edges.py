"""Sources and sinks at the edges: Kafka options, console output, text files,
and the lifecycle of a set of streaming queries."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedlens.plans import words
from feedlens.session import new_work_dir
from feedlens.sources import topic
from feedlens.streaming import processor
from feedlens.streaming.processor import RESULTS


def test_producer_guarantees():
    assert topic.PRODUCER_OPTIONS == {
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.max.in.flight.requests.per.connection": "1",
    }
    assert topic.TOPIC == "web-data-stream"


def kafka_available(spark):
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def test_kafka_edges_need_the_connector(spark):
    if kafka_available(spark):
        pytest.skip("connector present; these checks are for its absence")
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        topic.read_topic(spark, "broker.invalid:9092")
    frames = spark.createDataFrame([(bytearray(b"{}"),)], "value binary")
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        topic.publish(frames, bootstrap_servers="broker.invalid:9092")


def test_folder_topic_frames(spark):
    folder = new_work_dir(spark, "frames")
    msgs = spark.createDataFrame([(bytearray(b'{"source": "blog"}'),)], "value binary")
    topic.publish(msgs, folder=folder)
    got = topic.read_published(spark, folder=folder).collect()
    assert [(r.key, bytes(r.value), r.topic) for r in got] == [(None, b'{"source": "blog"}', "web-data-stream")]
    with pytest.raises(ValueError):
        topic.publish(msgs)


def test_text_files_to_word_counts(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_text("a  b \n a\n\n   \n")
    counts = {r.word: r["count"] for r in words.word_count(words.text_file_lines(spark, str(path))).collect()}
    assert counts == {"a": 2, "b": 1, "": 3}


def replay_frames(spark, sf01):
    from feedlens.functions.schemas import FRAME_SCHEMA
    from feedlens.streaming.replay import stream_table

    return stream_table(spark, sf01, "messages", FRAME_SCHEMA)


def test_console_sink_runs(spark, sf01):
    work = new_work_dir(spark, "console")
    enriched = processor.enriched_stream(replay_frames(spark, sf01), now=1773014400)
    query = processor.start_result(
        enriched, RESULTS["public_dataset_analysis"], f"{work}/ckpt", console=True,
        trigger={"availableNow": True},
    )
    assert query.awaitTermination(300)
    assert query.exception() is None
    assert query.lastProgress["sink"]["description"].startswith("org.apache.spark.sql.execution.streaming")


def test_stop_all_when_one_ends(spark, sf01):
    work = new_work_dir(spark, "lifecycle")
    enriched = processor.enriched_stream(replay_frames(spark, sf01), now=1773014400)
    ends = processor.start_result(
        enriched, RESULTS["stats_analysis"], f"{work}/a", f"{work}/ra", trigger={"availableNow": True}
    )
    keeps_running = processor.start_result(enriched, RESULTS["text_analysis"], f"{work}/b", f"{work}/rb")
    processor.run_until_any_ends(spark, [ends, keeps_running])
    assert not ends.isActive and not keeps_running.isActive
    assert spark.read.parquet(f"{work}/ra").agg(F.sum("record_count")).first()[0] > 0


def test_command_line_runs_a_job(spark, sf01, tmp_path):
    from feedlens.__main__ import jobs, main

    registry = jobs()
    assert {"content_terms", "feed_producer_job", "stream_restart", "word_count_job"} <= set(registry)
    out = str(tmp_path / "stats")
    assert main(["run", "source_stats", sf01, out]) == 0
    assert spark.read.parquet(out).count() == registry["source_stats"](spark, sf01).count()


def test_rocksdb_state_gives_the_same_result(spark, sf01):
    from feedlens.plans import messages
    from feedlens.streaming import jobs

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    processor.use_rocksdb_state(spark)
    try:
        streamed = jobs.stream_source_stats(spark, sf01)
        assert streamed.exceptAll(messages.source_stats(spark, sf01)).count() == 0
        assert streamed.count() == messages.source_stats(spark, sf01).count()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def test_count_words_in_caller_lines(spark):
    got = {r.word: r["count"] for r in words.count_words_in(spark, ["red fox", "red  hen ", ""]).collect()}
    assert got == {"red": 2, "fox": 1, "hen": 1, "": 2}

"""The producer is stopped at every point of publishing a batch and started again."""

import json
from collections import Counter

import pytest

from feedlens.functions.schemas import RESPONSE_SCHEMA
from feedlens.session import new_work_dir
from feedlens.streaming import live


def stop_before(publish, move):
    def stopped(*args, **kwargs):
        raise RuntimeError("stopped before writing")

    return stopped, move


def stop_during(publish, move):
    def stopped(messages, folder=None, **kwargs):
        publish(messages.limit(1), folder=folder, **kwargs)
        raise RuntimeError("stopped while writing")

    return stopped, move


def stop_after(publish, move):
    def stopped(*args):
        move(*args)
        raise RuntimeError("stopped after the batch was published")

    return publish, stopped


@pytest.mark.parametrize("stop", [stop_before, stop_during, stop_after])
def test_no_message_is_lost_or_repeated(spark, monkeypatch, stop):
    work = new_work_dir(spark, "producer-stops")
    feeds = spark.createDataFrame([("news_api", True)], "feed string, enabled boolean")

    def land(cycle):
        # Made-up articles, three per cycle.
        body = json.dumps({"articles": [{"title": f"{cycle}-{i}", "description": "d"} for i in range(3)]})
        spark.createDataFrame([(cycle, cycle, "news_api", "u", None, 200, 1.0, body)], RESPONSE_SCHEMA).write.mode("append").parquet(f"{work}/landing")

    def run():
        arriving = spark.readStream.schema(RESPONSE_SCHEMA).parquet(f"{work}/landing")
        live.start_producer(arriving, feeds, f"{work}/checkpoint", folder=f"{work}/topic", send=1.0, trigger={"availableNow": True}).awaitTermination(120)

    land(1)
    run()
    land(2)
    with monkeypatch.context() as patch:
        publish, move = stop(live.publish, live.move_folder)
        patch.setattr(live, "publish", publish)
        patch.setattr(live, "move_folder", move)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    land(3)
    run()
    frames = spark.read.parquet(f"{work}/topic/*")
    titles = Counter(json.loads(bytes(r.value))["title"] for r in frames.select("value").collect())
    assert titles == Counter(f"{cycle}-{i}" for cycle in (1, 2, 3) for i in range(3))

import pytest

from feedlens.streaming.processor import drain_and_stop


def test_all_queries_stop_when_one_ends_early(spark):
    queries = [spark.readStream.format("rate").load().writeStream.queryName(name).format("noop").start() for name in ("one", "two")]
    queries[0].stop()
    with pytest.raises(RuntimeError, match="one ended"):
        drain_and_stop(queries, 10**9, timeout=60)
    assert not any(q.isActive for q in queries)

"""Redelivered messages dropped from the topic stream, with memory for a few minutes only."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

GROUPS = 256
KEPT = "partition int, offset long, timestamp timestamp, value binary"
MEMORY = "digests binary, times binary"
DIGEST_BYTES = 32


def _keep_first(delay: int):
    """Keeps a message unless one with the same value was kept at most ``delay`` microseconds before."""
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        digests, times = state.get if state.exists else (b"", b"")
        cut = (digests[i : i + DIGEST_BYTES] for i in range(0, len(digests), DIGEST_BYTES))
        kept_at = dict(zip(cut, np.frombuffer(times, dtype=np.int64).tolist(), strict=True))
        rows = pd.concat(list(batches)).sort_values(["micros", "partition", "offset"])
        keeps = []
        for digest, now in zip(rows["digest"], rows["micros"], strict=True):
            before = kept_at.get(bytes(digest))
            keeps.append(before is None or now - before > delay)
            if keeps[-1]:
                kept_at[bytes(digest)] = now
        # Later messages are not older than the last one here, so values kept before the delay can go.
        end = int(rows["micros"].iloc[-1])
        kept_at = {d: t for d, t in kept_at.items() if end - t <= delay}
        state.update((b"".join(kept_at), np.array(list(kept_at.values()), dtype=np.int64).tobytes()))
        yield rows.loc[np.array(keeps), ["partition", "offset", "timestamp", "value"]]

    return run


def unique_messages(frames: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """The stream without messages that repeat the value of one kept at most ``delay_minutes`` before.

    Time is the broker's, and frames must arrive in its order.  A dropped
    message does not extend the time.  Messages without a value all stay; an
    empty value is a value.  Values are spread over ``GROUPS`` groups by their
    digest, and each group remembers the digests of its last few minutes, so
    the state follows the traffic of that time and not the length of the stream.
    """
    columns = ["partition", "offset", "timestamp", "value"]
    valued = frames.filter(F.col("value").isNotNull()).select(
        *columns, F.unix_micros("timestamp").alias("micros"), F.unhex(F.sha2("value", 256)).alias("digest"))
    kept = valued.withColumn("group", F.pmod(F.xxhash64("digest"), F.lit(GROUPS))).groupBy("group").applyInPandasWithState(
        _keep_first(delay_minutes * 60 * 1_000_000), KEPT, MEMORY, "append", GroupStateTimeout.NoTimeout)
    return frames.filter(F.col("value").isNull()).select(*columns).union(kept)

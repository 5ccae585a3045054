"""Live watch over the polling cycles: did their messages reach the topic in time?"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlens.functions.time import epoch_to_timestamp

DELIVERY = "cycle_id long, started long, first_message long"
MEMORY = "started long, sent array<long>"


def _first_delivery(limit: int):
    """Closes a cycle once both streams have passed its time limit; times are in microseconds."""
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        started, sent = state.get if state.exists else (None, [])
        if state.hasTimedOut:
            state.remove()
            if started is not None:
                first = min((t for t in sent if started <= t <= started + limit), default=None)
                yield pd.DataFrame({"cycle_id": [key[0]], "started": [started], "first_message": pd.array([first], dtype="Int64")})
            return
        times = set(sent)
        for rows in batches:
            fetched = rows.loc[rows["fetched"], "micros"]
            if len(fetched):
                started = int(fetched.min()) if started is None else min(started, int(fetched.min()))
            times.update(rows.loc[~rows["fetched"], "micros"].tolist())
        # An earlier response may still come, so of the messages after the start only the first can ever count.
        after = [t for t in times if started is not None and t >= started]
        times = sorted(times.difference(after) | ({min(after)} if after else set()))
        state.update((started, times))
        opened = started if started is not None else times[0]
        state.setTimeoutTimestamp(max(opened + limit, state.getCurrentWatermarkMs() * 1000) // 1000 + 1)

    return run


def cycle_delivery(responses: DataFrame, cycle_messages: DataFrame, hours: int = 6, delay: str = "10 minutes") -> DataFrame:
    """``cycle_id, started_at, first_message_at, delay_seconds``, once per cycle that landed responses.

    ``started_at`` is the cycle's first fetch and ``first_message_at`` its first
    message within ``hours``, null when there is none.  A cycle is reported,
    and forgotten, when both streams have moved past its limit, so neither may
    run ahead of the other.  Rows may come out of order by up to ``delay``.
    """
    fetched = responses.select("cycle_id", epoch_to_timestamp(F.col("fetched_at")).alias("at"), F.lit(True).alias("fetched")).withWatermark("at", delay)
    sent = cycle_messages.select("cycle_id", F.col("timestamp").alias("at"), F.lit(False).alias("fetched")).withWatermark("at", delay)
    events = fetched.union(sent).filter("cycle_id is not null and at is not null").select("cycle_id", "at", "fetched", F.unix_micros("at").alias("micros"))
    found = events.groupBy("cycle_id").applyInPandasWithState(_first_delivery(hours * 3600 * 1_000_000), DELIVERY, MEMORY, "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("cycle_id", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("first_message").alias("first_message_at"),
                        ((F.col("first_message") - F.col("started")) / 1_000_000).alias("delay_seconds"))

"""Clock and event-time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Processing clock and send clock used when a caller gives none and results
# must repeat: 2026-03-09 00:00:00 UTC, and half a second later.
DEFAULT_NOW = 1773014400
DEFAULT_SEND = 1773014400.5


def clock_seconds(now: int | Column | None) -> Column:
    """Whole epoch seconds: the given clock, or the wall clock when None."""
    if now is None:
        return F.unix_timestamp()
    if isinstance(now, Column):
        return now.cast("bigint")
    return F.lit(int(now)).cast("bigint")


def clock_fractional(send: float | Column | None) -> Column:
    """Fractional epoch seconds: the given clock, or the wall clock when None."""
    if send is None:
        return F.unix_micros(F.current_timestamp()) / F.lit(1_000_000.0)
    if isinstance(send, Column):
        return send.cast("double")
    return F.lit(float(send)).cast("double")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (double) to a timestamp, truncated to the microsecond.

    Values too large for a timestamp, NaN and infinities give null instead of
    failing the job.
    """
    micros = F.try_multiply(seconds, F.lit(1_000_000.0))
    return F.timestamp_micros(micros.try_cast("bigint"))


def tumbling(event_time: Column | str, minutes: int) -> Column:
    """Epoch-aligned, half-open tumbling window of ``minutes`` on event time."""
    return F.window(event_time, f"{minutes} minutes")


def window_bounds(window: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` as epoch seconds (BIGINT)."""
    return [
        F.unix_seconds(F.col(f"{window}.start")).alias("window_start"),
        F.unix_seconds(F.col(f"{window}.end")).alias("window_end"),
    ]

"""Sessions: runs of events without a long pause."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import with_nearest, with_neighbour


def with_session_start(events: DataFrame, key: str, gap: dt.timedelta) -> DataFrame:
    """Add ``session_start``: the time of the event that began the row's session.

    An event later than ``gap`` after the one before it, per ``key`` in order
    of ``ts``, begins a session. Events are linked hour by hour, so neither a
    busy key nor an endless session has to fit one task.
    """
    events = events.where(F.col(key).isNotNull() & F.col("ts").isNotNull())
    events = events.withColumn("_hour", F.floor(F.unix_seconds("ts") / 3600))
    linked = with_neighbour(events, [key], [F.col("ts")], F.col("_hour"), ["ts"])
    pause = F.unix_micros("ts") - F.unix_micros("prev_ts")
    # Of events at the same time one has the pause before it; the others find its start.
    begins = F.when(F.col("prev_ts").isNull() | (pause > gap // dt.timedelta(microseconds=1)), F.col("ts"))
    return with_nearest(linked, [key], "ts", "_hour", begins, "previous", "session_start").drop("_hour", "prev_ts")

"""Team totals published when their window ends, with later messages kept as corrections.

The publish time is the clock. A message is on time if it is published before
its window ends, which each message tells by itself, so how the stream is cut
into micro-batches changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestream import schemas
from scorestream.operators import messages as msg
from scorestream.sinks.tables import ResultTable
from scorestream.streaming.jobs import run_together, start_append

ON_TIME_SCORES = schemas.declare(
    ("team", schemas.STRING), ("window_start", schemas.TIMESTAMP), ("on_time_score", schemas.LONG)
)
LATE_SCORES = schemas.declare(
    ("message_id", schemas.STRING),
    ("publish_time", schemas.TIMESTAMP),
    ("team", schemas.STRING),
    ("window_start", schemas.TIMESTAMP),
    ("score", schemas.LONG),
)


def judged_messages(messages: DataFrame, window_ms: int) -> DataFrame:
    """Usable messages with their window's ``start_ms`` and whether they are ``late`` for it."""
    events = msg.timed_message_events(messages, keep=("message_id", "publish_time"))
    millis = F.unix_millis("event_time")
    start = millis - F.pmod(millis, F.lit(window_ms))
    late = F.col("publish_time") >= F.timestamp_millis(start + window_ms)
    return events.select("message_id", "publish_time", "team", "score", start.alias("start_ms"), late.alias("late"))


def on_time_scores(messages: DataFrame, window_ms: int) -> DataFrame:
    """Each window's total over its on-time messages, once the clock has reached its end.

    An on-time message opens a session from its publish time to its window's
    end. A team's sessions for one window share that end, so they merge into
    one, which closes on time by the clock and keeps one number as state. The
    messages have to arrive in order of publish time.
    """
    clocked = judged_messages(messages, window_ms).withWatermark("publish_time", "0 seconds")
    left = (F.col("start_ms") + window_ms) * 1000 - F.unix_micros("publish_time")
    # Late messages move the clock too. A filter by publish time, unlike one by the flag, stays behind the watermark.
    session = F.session_window("publish_time", F.make_interval(secs=left.cast("decimal(18,0)") / 1_000_000))
    totals = clocked.filter(left > 0).groupBy("team", "start_ms", session).agg(F.sum("score").alias("on_time_score"))
    return totals.select("team", F.timestamp_millis("start_ms").alias("window_start"), "on_time_score")


def late_scores(messages: DataFrame, window_ms: int) -> DataFrame:
    """Messages that come after their window has been published."""
    late = judged_messages(messages, window_ms).filter("late")
    return late.select("message_id", "publish_time", "team", F.timestamp_millis("start_ms").alias("window_start"), "score")


def publish_with_corrections(
    messages: DataFrame, on_time: ResultTable, late: ResultTable, checkpoint: str, window_ms: int = 30_000
) -> None:
    """Append closed windows to ``on_time`` and late messages to ``late`` until the landed input is consumed."""
    run_together(
        start_append(on_time_scores(messages, window_ms), on_time, f"{checkpoint}/on_time"),
        start_append(late_scores(messages, window_ms), late, f"{checkpoint}/late"),
    )


def corrected_scores(on_time: DataFrame, late: DataFrame) -> DataFrame:
    """Per team and window: the total published at its end, and what came later."""
    corrections = late.groupBy("team", "window_start").agg(
        F.sum("score").alias("late_score"), F.count(F.lit(1)).alias("n_late")
    )
    joined = on_time.join(corrections, ["team", "window_start"], "full_outer")
    return joined.na.fill(0, ["on_time_score", "late_score", "n_late"])

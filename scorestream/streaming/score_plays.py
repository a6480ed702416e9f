"""The plays that led to each score, by joining the message stream with the stream of plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorestream import schemas
from scorestream.functions.text import strip_ascii
from scorestream.functions.time import event_time_from_millis
from scorestream.operators import messages as msg

SCORE_PLAYS = schemas.declare(
    ("message_id", schemas.STRING),
    ("play_id", schemas.STRING),
    ("user", schemas.STRING),
    ("event_time", schemas.TIMESTAMP),
    ("lead_ms", schemas.LONG),
)

# The longest time from a play to its score.
MAX_LEAD_MS = 10_499


def _stretch(millis: Column, max_lead_ms: int) -> Column:
    """Number of the stretch of time, four longest leads wide, that a time lies in."""
    return F.floor(millis / F.lit(4 * (max_lead_ms + 1)))


def scores_with_plays(messages: DataFrame, plays: DataFrame, delay: str = "15 minutes", max_lead_ms: int = MAX_LEAD_MS) -> DataFrame:
    """Every usable message with each play of its user up to ``max_lead_ms`` before it, or with none.

    Both streams may be late by ``delay``. A redelivered message or play counts
    once. The lead's limits tell Spark how long a row can still match: older
    rows leave the state, and a message that found no play is given then.

    Rows meet by user and stretch of time, so a busy player's message is
    compared with the plays around it and not with all of them. A play stands
    in each stretch that it can lead into, a message in one.
    """
    scored = msg.timed_message_events(messages, keep=("message_id",)).select("message_id", "user", "event_time")
    scored = scored.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["message_id"])
    played = plays.select(
        F.col("unique_id").alias("play_id"),
        strip_ascii(F.col("user")).alias("player"),
        event_time_from_millis(F.col("play_timestamp")).alias("play_time"),
    ).filter(F.col("play_time").isNotNull())
    played = played.withWatermark("play_time", delay).dropDuplicatesWithinWatermark(["play_id"])
    play_ms = F.unix_millis("play_time")
    reached = F.sequence(_stretch(play_ms, max_lead_ms), _stretch(play_ms + max_lead_ms, max_lead_ms))
    played = played.withColumn("reached", F.explode(reached))
    scored = scored.withColumn("stretch", _stretch(F.unix_millis("event_time"), max_lead_ms))
    longest = F.expr(f"interval {max_lead_ms} milliseconds")
    leads_to = (
        (F.col("user") == F.col("player"))
        & (F.col("stretch") == F.col("reached"))
        & (F.col("play_time") <= F.col("event_time"))
        & (F.col("play_time") >= F.col("event_time") - longest)
    )
    lead = F.unix_millis("event_time") - F.unix_millis("play_time")
    return scored.join(played, leads_to, "left_outer").select("message_id", "play_id", "user", "event_time", lead.alias("lead_ms"))

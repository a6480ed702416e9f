"""Remove duplicate events and duplicate message deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorestream.operators.messages import with_message_fields


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (an aggregate, partial before the shuffle)."""
    return events.distinct()


def message_identity() -> Column:
    """What identifies one published event: its unique id, else its message id.

    The two kinds are kept apart in a struct so that a unique id can never
    collide with a message id.
    """
    return F.when(
        F.col("unique_id").isNotNull(), F.struct(F.lit(1).alias("kind"), F.col("unique_id").alias("id"))
    ).otherwise(F.struct(F.lit(2).alias("kind"), F.col("message_id").alias("id")))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One delivery per published event, the copy with the earliest publish time, with its event time.

    ``min`` over a struct led by ``publish_time`` picks that copy; it is a
    partial aggregate, so repeated copies are dropped before the shuffle.
    """
    fields = with_message_fields(messages)
    first = fields.groupBy(message_identity().alias("identity")).agg(
        F.min(F.struct("publish_time", "message_id", "value", "unique_id", "event_time")).alias("m")
    )
    return first.select("m.message_id", "m.publish_time", "m.value", "m.unique_id", "m.event_time")


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One delivery per published event, without redelivered copies and publisher retries."""
    return first_deliveries(messages).drop("event_time")


def dedupe_message_stream(messages: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Streaming form: drop later deliveries of an event already seen.

    State per event is kept only while its event time is within ``delay`` of
    the watermark, which bounds the state store. Needs ``event_time``.
    """
    keyed = messages.withColumn("identity", message_identity())
    return keyed.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["identity"]).drop("identity")

"""The message envelope: encode events as messages, read and time messages.

A message carries one feed line as its payload and two string attributes:
``timestamp``, the event time in epoch milliseconds, and ``unique_id``,
``<event id>_event``. For messages the event time comes from the attribute,
never from the payload.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorestream.functions.text import parse_bare_integer
from scorestream.functions.time import event_time_from_millis, utc_readable_seconds
from scorestream.operators import parsing

TIMESTAMP_ATTRIBUTE = "timestamp"
UNIQUE_ID_ATTRIBUTE = "unique_id"


def attribute(name: str) -> Column:
    """An attribute's value, NULL when the map or the key is missing."""
    return F.try_element_at(F.col("attributes"), F.lit(name))


def attribute_event_time() -> Column:
    """Event time from the ``timestamp`` attribute: signed digits within 64 bits and years 1 to 9999."""
    return event_time_from_millis(parse_bare_integer(attribute(TIMESTAMP_ATTRIBUTE)))


def with_message_fields(messages: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``unique_id`` from the attributes."""
    return messages.withColumn("event_time", attribute_event_time()).withColumn(
        "unique_id", attribute(UNIQUE_ID_ATTRIBUTE)
    )


def read_event_messages(messages: DataFrame) -> DataFrame:
    """Per delivered message: id, publish time, payload, event time and unique id."""
    return with_message_fields(messages).select("message_id", "publish_time", "value", "event_time", "unique_id")


def attribute_error() -> Column:
    """Why a message's attributes cannot time it, NULL when they can."""
    return (
        F.when(F.col("attributes").isNull(), F.lit(parsing.REASON_NO_ATTRIBUTES))
        .when(attribute(TIMESTAMP_ATTRIBUTE).isNull(), F.lit(parsing.REASON_NO_TIMESTAMP_ATTRIBUTE))
        .when(attribute_event_time().isNull(), F.lit(parsing.REASON_BAD_TIMESTAMP_ATTRIBUTE))
    )


def with_parsed_messages(messages: DataFrame) -> DataFrame:
    """Parse payloads and attributes; ``reject_reason`` is NULL for a usable message."""
    parsed = parsing.with_parsed_fields(messages)
    return parsed.withColumn("event_time", attribute_event_time()).withColumn(
        "reject_reason", F.coalesce(F.col("parse_error"), attribute_error())
    )


def timed_message_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable messages as typed events timed by their attribute."""
    parsed = with_parsed_messages(messages)
    return parsed.filter(F.col("reject_reason").isNull()).select(
        *keep, *parsing.EVENT_COLUMNS, "event_time"
    )


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be used, unchanged, with the reason."""
    parsed = with_parsed_messages(messages)
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "message_id", "publish_time", "value", F.col("reject_reason").alias("reason")
    )


def _hex(col: Column, width: int) -> Column:
    return F.lpad(F.lower(F.hex(col)), width, "0")


def new_event_ids(run_token: int | None = None) -> Column:
    """A UUID-shaped id, unique within and across encoding runs.

    The high half is a random token drawn once per run, the low half the
    row's ``monotonically_increasing_id``, which is unique within the run
    and stable when a lost task is recomputed from the same input splits.
    """
    token = run_token if run_token is not None else random.getrandbits(63)
    high = _hex(F.lit(token).cast("bigint"), 16)
    low = _hex(F.monotonically_increasing_id(), 16)
    return F.concat_ws(
        "-",
        F.substring(high, 1, 8),
        F.substring(high, 9, 4),
        F.substring(high, 13, 4),
        F.substring(low, 1, 4),
        F.substring(low, 5, 12),
    )


def encode_event_messages(events: DataFrame, run_token: int | None = None) -> DataFrame:
    """Wire messages for stored events: payload line plus two attributes.

    The payload is ``user,team,score, timestamp, readable.000,event_id`` with
    the readable time rendered in UTC.
    """
    with_id = events.withColumn("event_id", new_event_ids(run_token))
    ts_text = F.col("timestamp").cast("string")
    value = F.concat(
        F.col("user"), F.lit(","),
        F.col("team"), F.lit(","),
        F.col("score").cast("string"), F.lit(", "),
        ts_text, F.lit(", "),
        utc_readable_seconds(F.col("timestamp")), F.lit(".000,"),
        F.col("event_id"),
    )
    attributes = F.create_map(
        F.lit(TIMESTAMP_ATTRIBUTE), ts_text,
        F.lit(UNIQUE_ID_ATTRIBUTE), F.concat(F.col("event_id"), F.lit("_event")),
    )
    return with_id.select("event_id", value.alias("value"), attributes.alias("attributes"))


def late_messages(messages: DataFrame, min_lag_ms: int = 60_000) -> DataFrame:
    """Distinct messages whose publish time is more than ``min_lag_ms`` after their event time."""
    timed = with_message_fields(messages).filter(F.col("event_time").isNotNull())
    lag = F.unix_millis("publish_time") - F.unix_millis("event_time")
    late = timed.select("message_id", "publish_time", "event_time", lag.alias("lag_ms")).filter(
        F.col("lag_ms") > min_lag_ms
    )
    return late.dropDuplicates(["message_id"])

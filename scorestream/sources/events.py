"""Parsed, timed score events from exactly one source: export lines or messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorestream.operators.messages import timed_message_events
from scorestream.operators.parsing import timed_events


class SourceChoiceError(ValueError):
    """Neither or both of the two sources were given."""


def read_game_events(lines: DataFrame | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Typed events with ``event_time`` from lines or from messages, never both.

    Lines are timed by their parsed timestamp, messages by their
    ``timestamp`` attribute; the payload parse is the same for both, and
    either input may be a batch or a streaming DataFrame.
    """
    if (lines is None) == (messages is None):
        raise SourceChoiceError("give exactly one source: export lines or messages")
    if lines is not None:
        return timed_events(lines)
    return timed_message_events(messages)

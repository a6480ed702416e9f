"""Declared schemas of the input and result tables, and schema enforcement.

Result tables have a fixed column list, order and type. ``conform`` selects
and casts to it; ``require_schema`` refuses a DataFrame that differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def declare(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STRING = T.StringType()
LONG = T.LongType()
TIMESTAMP = T.TimestampType()
DATE = T.DateType()
STRING_MAP = T.MapType(STRING, STRING, True)

# Raw export lines: one row per line of an hourly export file.
SCORE_LINES = declare(("source_file", STRING), ("line_no", LONG), ("value", STRING))

# Delivered stream messages.
SCORE_MESSAGES = declare(
    ("message_id", STRING),
    ("publish_time", TIMESTAMP),
    ("value", STRING),
    ("attributes", STRING_MAP),
)

# Plays and the scores they led to.
PLAY_EVENTS = declare(
    ("unique_id", STRING), ("user", STRING), ("play_timestamp", LONG), ("score_timestamp", LONG)
)

# The events table loaded from the feed.
GAME_EVENTS = declare(
    ("user", STRING),
    ("team", STRING),
    ("score", LONG),
    ("timestamp", LONG),
    ("timestamp_string", STRING),
)

# Events and rejected lines of export files that are loaded as they land.
FILE_EVENTS = declare(("source_file", STRING), *[(f.name, f.dataType) for f in GAME_EVENTS.fields])
FILE_REJECTS = declare(("source_file", STRING), ("value", STRING), ("reason", STRING))

# Loaded events partitioned by the UTC date of their event time.
EVENTS_BY_DATE = declare(*[(f.name, f.dataType) for f in GAME_EVENTS.fields], ("event_date", DATE))

# Wire messages made from stored events.
ENCODED_MESSAGES = declare(("event_id", STRING), ("value", STRING), ("attributes", STRING_MAP))

# Totals per user over all time.
USER_SCORES = declare(("total_score", LONG), ("user", STRING))

# Totals per team and event-time window.
TEAM_SCORES = declare(("team", STRING), ("total_score", LONG), ("window_start", TIMESTAMP))

# Team totals per window with and without the points of automated accounts.
FAIR_TEAM_SCORES = declare(("team", STRING), ("window_start", TIMESTAMP), ("total_score", LONG), ("fair_score", LONG))

# Mergeable sketches of the distinct users per team and hour.
PLAYER_SKETCHES = declare(("team", STRING), ("window_start", TIMESTAMP), ("users", T.BinaryType()))

# Accounts labelled by how fast they score after a play.
AUTOMATED_ACCOUNTS = declare(("user", STRING), ("n_plays", LONG), ("n_fast", LONG), ("automated", T.BooleanType()))

# The parser's two counters.
PARSE_METRICS = declare(("ParsedRecords", LONG), ("ParseErrors", LONG))

# Lines set aside by the parser.
LINE_REJECTS = declare(("source_file", STRING), ("line_no", LONG), ("value", STRING), ("reason", STRING))

# Messages set aside by the stream parser.
MESSAGE_REJECTS = declare(
    ("message_id", STRING), ("publish_time", TIMESTAMP), ("value", STRING), ("reason", STRING)
)

# Typed events with their event time, as the streaming load writes them.
TIMED_EVENTS = declare(*[(f.name, f.dataType) for f in GAME_EVENTS.fields], ("event_time", TIMESTAMP))


class SchemaMismatch(ValueError):
    """A DataFrame does not have the declared columns, order and types."""


def describe(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail early when an input lacks a column.

    A missing ``user`` column would otherwise silently resolve to the
    ``user`` SQL function in some expressions.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise SchemaMismatch(f"missing columns {missing}; found {df.columns}")


def require_schema(df: DataFrame, schema: T.StructType) -> None:
    """Refuse a DataFrame whose column names, order or types differ from ``schema``."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    if got != want:
        raise SchemaMismatch(f"expected ({describe(schema)}), got ({describe(df.schema)})")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order and cast them to the declared types."""
    require_columns(df, *schema.names)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

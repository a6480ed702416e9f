"""Parse the feed's comma-separated lines into typed score events.

Rules, for every line of ``user,team,score, timestamp_ms, readable_time,event_id``:

* split on every comma; quotes and escapes mean nothing;
* at least five fields, extra ones ignored (the event id is dropped);
* ``user`` and ``team`` lose ASCII whitespace at both ends, may be empty;
* ``score`` and ``timestamp`` are integers: optional whitespace, an optional
  sign directly before the digits, an optional ``L``, within 64 bits;
* ``timestamp_string`` is kept exactly as written, leading space included;
* any failure rejects the whole line, which is counted and set aside.

The same expressions serve batch tables, text files and streams. They are
all built-in, so the parse stays in the JVM under whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorestream.functions.text import digits_to_long, integer_digits, strip_ascii
from scorestream.functions.time import event_time_from_millis

EVENT_COLUMNS = ("user", "team", "score", "timestamp", "timestamp_string")

# Reject reasons written to the quarantine tables.
REASON_NULL_LINE = "null line"
REASON_TOO_FEW_FIELDS = "fewer than five fields"
REASON_BAD_SCORE = "score is not a 64-bit integer"
REASON_BAD_TIMESTAMP = "timestamp is not a 64-bit integer"
REASON_EVENT_TIME_RANGE = "event time outside years 1 to 9999"
REASON_NO_ATTRIBUTES = "no attributes"
REASON_NO_TIMESTAMP_ATTRIBUTE = "no timestamp attribute"
REASON_BAD_TIMESTAMP_ATTRIBUTE = "timestamp attribute is not a valid epoch time"

_PARTS = "__parts"
_SCORE_DIGITS = "__score_digits"
_TIMESTAMP_DIGITS = "__timestamp_digits"


def with_parsed_fields(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the five event columns and ``parse_error`` (NULL for a good line).

    The line is split once and each integer field is matched once, in
    projections of their own; the typed fields are then produced together
    by one generator. Spark does not push a later filter below a generator,
    so the validity test reuses these values instead of repeating the
    regular expressions in a filter next to the scan.
    """
    value = F.col(value_col)
    split = df.select(*df.columns, F.split(value, ",", 6).alias(_PARTS))

    def field(i: int) -> Column:
        return F.get(F.col(_PARTS), i)

    matched = split.select(
        *df.columns,
        _PARTS,
        integer_digits(field(2)).alias(_SCORE_DIGITS),
        integer_digits(field(3)).alias(_TIMESTAMP_DIGITS),
    )
    score = digits_to_long(F.col(_SCORE_DIGITS))
    timestamp = digits_to_long(F.col(_TIMESTAMP_DIGITS))
    error: Column = (
        F.when(value.isNull(), F.lit(REASON_NULL_LINE))
        .when(field(4).isNull(), F.lit(REASON_TOO_FEW_FIELDS))
        .when(score.isNull(), F.lit(REASON_BAD_SCORE))
        .when(timestamp.isNull(), F.lit(REASON_BAD_TIMESTAMP))
    )
    fields = F.struct(
        strip_ascii(field(0)).alias("user"),
        strip_ascii(field(1)).alias("team"),
        score.alias("score"),
        timestamp.alias("timestamp"),
        field(4).alias("timestamp_string"),
        error.alias("parse_error"),
    )
    return matched.select(*df.columns, F.inline(F.array(fields)))


def is_parsed() -> Column:
    return F.col("parse_error").isNull()


def parse_events(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Accepted lines as typed events, keeping the ``keep`` columns in front."""
    parsed = with_parsed_fields(lines)
    return parsed.filter(is_parsed()).select(*keep, *EVENT_COLUMNS)


def reject_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines, unchanged, with where they came from and why."""
    parsed = with_parsed_fields(lines)
    return parsed.filter(~is_parsed()).select(
        "source_file", "line_no", "value", F.col("parse_error").alias("reason")
    )


def parse_counters() -> list[Column]:
    """``ParsedRecords`` and ``ParseErrors`` over a frame from ``with_parsed_fields``."""
    return [
        F.count_if(is_parsed()).alias("ParsedRecords"),
        F.count_if(~is_parsed()).alias("ParseErrors"),
    ]


def parse_metrics(lines: DataFrame) -> DataFrame:
    """One row with the numbers of accepted and rejected lines."""
    return with_parsed_fields(lines).agg(*parse_counters())


def with_payload_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` from the parsed epoch-millisecond ``timestamp``.

    It is NULL outside years 1 to 9999; such events belong with the rejects.
    """
    return events.withColumn("event_time", event_time_from_millis(F.col("timestamp")))


def timed_events(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines whose timestamp is a valid event time, with ``event_time``."""
    events = with_payload_event_time(parse_events(lines, keep=keep))
    return events.filter(F.col("event_time").isNotNull())


def reject_lines_with_time(lines: DataFrame) -> DataFrame:
    """Lines the timed jobs set aside: parse failures and out-of-range times."""
    parsed = with_parsed_fields(lines)
    reason = F.coalesce(
        F.col("parse_error"),
        F.when(event_time_from_millis(F.col("timestamp")).isNull(), F.lit(REASON_EVENT_TIME_RANGE)),
    )
    return parsed.select("source_file", "line_no", "value", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )

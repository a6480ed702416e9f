"""Whole batch jobs: read lines, parse, set rejects aside, total, write tables.

Each job writes its results, its rejects and its counters in passes of their
own over the raw lines. Every pass reads and keeps only what it needs, so no
copy of the input is held on disk, and all counts are exact even when a stage
is recomputed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestream import schemas
from scorestream.functions.time import event_time_from_millis
from scorestream.operators import parsing, scores
from scorestream.sinks.tables import ResultTable


def _record_metrics(parsed: DataFrame, metrics: ResultTable | None) -> dict:
    counts = parsed.agg(*parsing.parse_counters()).first().asDict()
    if metrics is not None:
        row = metrics.spark.range(1).select(
            F.lit(int(counts.get("ParsedRecords", 0))).cast("bigint").alias("ParsedRecords"),
            F.lit(int(counts.get("ParseErrors", 0))).cast("bigint").alias("ParseErrors"),
        )
        metrics.append(row)
    return counts


def _rejects(parsed: DataFrame, with_time: bool = False) -> DataFrame:
    """Rejected rows of an already parsed frame, with their reason."""
    reason = F.col("parse_error")
    if with_time:
        reason = F.coalesce(
            reason,
            F.when(event_time_from_millis(F.col("timestamp")).isNull(), F.lit(parsing.REASON_EVENT_TIME_RANGE)),
        )
    return parsed.select("source_file", "line_no", "value", reason.alias("reason")).filter(F.col("reason").isNotNull())


def import_events(
    lines: DataFrame, events: ResultTable, rejects: ResultTable, metrics: ResultTable | None = None
) -> dict:
    """Load every accepted line once into ``events`` (bag semantics) and set the rest aside."""
    parsed = parsing.with_parsed_fields(lines)
    loaded = parsed.filter(parsing.is_parsed()).select(*parsing.EVENT_COLUMNS)
    events.append(schemas.conform(loaded, schemas.GAME_EVENTS))
    rejects.append(_rejects(parsed))
    return _record_metrics(parsed, metrics)


def import_events_by_date(lines: DataFrame, events: ResultTable, rejects: ResultTable) -> None:
    """Load timed events into a table partitioned by UTC event date.

    Only the dates present in this input are overwritten, so a rerun over
    the same files replaces its own days and leaves every other day alone.
    In the same way, the rejects of these files replace earlier ones.
    """
    from scorestream.operators.activity import utc_date

    parsed = parsing.with_parsed_fields(lines)
    accepted = parsing.with_payload_event_time(parsed.filter(parsing.is_parsed()))
    timed = accepted.filter(F.col("event_time").isNotNull())
    dated = timed.select(*parsing.EVENT_COLUMNS, utc_date("timestamp").alias("event_date"))
    events.overwrite_partitions(dated)
    rejects.merge(_rejects(parsed, with_time=True), ["source_file"], covered=lines)


def total_user_scores(
    lines: DataFrame, totals: ResultTable, rejects: ResultTable, metrics: ResultTable | None = None, replace: bool = False
) -> dict:
    """Total score per user over all accepted lines; append (or replace) the totals table."""
    parsed = parsing.with_parsed_fields(lines)
    accepted = parsed.filter(parsing.is_parsed())
    result = scores.format_user_scores(scores.sum_score_by_key(scores.extract_key_score(accepted, "user"), "user"))
    (totals.replace if replace else totals.append)(result)
    rejects.append(_rejects(parsed))
    return _record_metrics(parsed, metrics)


def windowed_team_scores(
    lines: DataFrame,
    duration: str,
    totals: ResultTable,
    rejects: ResultTable,
    metrics: ResultTable | None = None,
    floor_seconds: bool = False,
) -> dict:
    """Team totals per window of event time from lines; bad lines and bad times are set aside."""
    parsed = parsing.with_parsed_fields(lines)
    accepted = parsing.with_payload_event_time(parsed.filter(parsing.is_parsed()))
    timed = accepted.filter(F.col("event_time").isNotNull())
    totals.append(scores.team_scores(timed, duration, floor_seconds))
    rejects.append(_rejects(parsed, with_time=True))
    return _record_metrics(parsed, metrics)


def refresh_score_tables(lines: DataFrame, table: Callable[..., ResultTable]) -> DataFrame:
    """Replace the events, rejects and score tables by what ``lines`` gives and report each table's rows and total.

    ``table(name, schema)`` names the tables. Each is replaced at once, so a
    failed run leaves every table readable, old or new.
    """
    events = parsing.parse_events(lines, keep=())
    timed = parsing.timed_events(lines)
    results = [
        ("events", schemas.GAME_EVENTS, events, "score"),
        ("rejects", schemas.LINE_REJECTS, parsing.reject_lines(lines), None),
        ("user_scores", schemas.USER_SCORES, scores.format_user_scores(scores.sum_score_by_key(events, "user")), "total_score"),
        ("hourly_team_scores", schemas.TEAM_SCORES, scores.team_scores(timed, scores.HOUR), "total_score"),
        ("team_scores", schemas.TEAM_SCORES, scores.team_scores(timed, scores.THIRTY_SECONDS), "total_score"),
    ]
    reports = []
    for name, schema, rows, score in results:
        target = table(name, schema)
        target.replace(rows)
        total = F.sum(score) if score else F.lit(None)
        reports.append(
            target.read()
            .agg(F.count(F.lit(1)).alias("n_rows"), total.cast("bigint").alias("total_score"))
            .select(F.lit(name).alias("table_name"), "n_rows", "total_score")
        )
    return reduce(DataFrame.unionByName, reports)

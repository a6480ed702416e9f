"""Score totals per key and per event-time window.

Every total is a ``sum`` aggregate, which Spark splits into a partial
aggregate before the shuffle and a final one after it. A hot key such as a
team holding a third of all events therefore reaches the shuffle as one
partial sum per task, not as its raw rows. The same functions serve batch
and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorestream.functions.time import floor_to_seconds
from scorestream.schemas import require_columns

HOUR = "1 hour"
THIRTY_SECONDS = "30 seconds"
THIRTY_MILLISECONDS = "30 milliseconds"


def extract_key_score(events: DataFrame, field: str) -> DataFrame:
    """Project events to their key field and score."""
    require_columns(events, field, "score")
    return events.select(field, "score")


def sum_score_by_key(events: DataFrame, *keys: str | Column) -> DataFrame:
    """``total_score`` = sum of ``score`` per key (columns or window expressions)."""
    return events.groupBy(*keys).agg(F.sum("score").alias("total_score"))


def format_user_scores(totals: DataFrame) -> DataFrame:
    """Name the per-user pair in the user totals table's column order."""
    return totals.select("total_score", "user")


def windowed_sum(events: DataFrame, key: str, duration: str, slide: str | None = None) -> DataFrame:
    """Sum scores per ``key`` and epoch-aligned event-time window.

    Windows are ``[start, end)``; empty windows give no row. Works on a
    streaming DataFrame with a watermark on ``event_time``.
    """
    require_columns(events, key, "score", "event_time")
    window = F.window("event_time", duration, slide) if slide else F.window("event_time", duration)
    return sum_score_by_key(events, window.alias("window"), key)


def windowed_team_score(events: DataFrame, duration: str) -> DataFrame:
    """Per-team totals over tumbling windows of ``duration``."""
    return windowed_sum(events, "team", duration)


def format_team_scores(sums: DataFrame, floor_seconds: bool = False) -> DataFrame:
    """``team, total_score, window_start``; optionally floor the start to seconds.

    Flooring keeps one row per window, so windows shorter than a second can
    share one ``(team, window_start)``.
    """
    start = F.col("window.start")
    if floor_seconds:
        start = floor_to_seconds(start)
    return sums.select("team", "total_score", start.alias("window_start"))


def team_scores(events: DataFrame, duration: str, floor_seconds: bool = False) -> DataFrame:
    """Team totals per tumbling window in the team scores table's layout."""
    return format_team_scores(windowed_team_score(events, duration), floor_seconds)


def sliding_team_scores(events: DataFrame, size_minutes: int = 60, slide_minutes: int = 10) -> DataFrame:
    """Team totals over windows of ``size_minutes`` starting every ``slide_minutes``.

    Scores are first summed into panes of one slide each, which the partial
    aggregate shrinks before any shuffle. Each pane total then goes to the
    ``size / slide`` windows that contain it and is summed again, so raw
    events are never copied once per window.
    """
    if size_minutes % slide_minutes:
        raise ValueError("window size must be a multiple of the slide")
    pane_ms = slide_minutes * 60_000
    per_window = size_minutes // slide_minutes
    millis = F.unix_millis("event_time")
    panes = events.groupBy(
        "team", (millis - F.pmod(millis, F.lit(pane_ms))).alias("pane_start")
    ).agg(F.sum("score").alias("pane_total"))
    windows = panes.select(
        "team",
        "pane_total",
        F.explode(
            F.sequence(
                F.col("pane_start") - F.lit((per_window - 1) * pane_ms),
                F.col("pane_start"),
                F.lit(pane_ms),
            )
        ).alias("start_ms"),
    )
    return windows.groupBy("team", "start_ms").agg(F.sum("pane_total").alias("total_score")).select(
        "team", F.timestamp_millis("start_ms").alias("window_start"), "total_score"
    )


def fair_team_scores(events: DataFrame, accounts: DataFrame, duration: str = HOUR) -> DataFrame:
    """Team totals per window with ``fair_score``, the total without the accounts labelled ``automated``.

    Scores are summed per user first, so a busy account meets its label once
    per team and window instead of once per event.
    """
    per_user = events.groupBy("team", "user", F.window("event_time", duration).alias("window")).agg(F.sum("score").alias("score"))
    robots = accounts.filter("automated").select("user", F.lit(True).alias("automated"))
    marked = per_user.join(robots, "user", "left")
    fair = F.when(F.col("automated").isNull(), F.col("score")).otherwise(F.lit(0))
    sums = marked.groupBy("team", "window").agg(F.sum("score").alias("total_score"), F.sum(fair).alias("fair_score"))
    return sums.select("team", F.col("window.start").alias("window_start"), "total_score", "fair_score")


def differing_totals(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Team windows whose totals differ between two routes; a route without events there has no score."""
    by = ["team", "window_start"]
    joined = files.select(*by, F.col("total_score").alias("file_score")).join(
        messages.select(*by, F.col("total_score").alias("message_score")), by, "full_outer"
    )
    return joined.filter(~F.col("file_score").eqNullSafe(F.col("message_score")))

"""Follow-up queries over the loaded events and stored result tables.

Lookups are plain filters and projections, so against a Parquet table the
predicate reaches the scan as a pushed filter and only the needed columns
are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_user_score(user_totals: DataFrame, user: str) -> DataFrame:
    """The total of one user, matched exactly; no row if the user is unknown."""
    return user_totals.filter(F.col("user") == F.lit(user)).select("total_score")


def _utc_instant(when: dt.datetime) -> F.Column:
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    micros = int(when.timestamp()) * 1_000_000 + when.microsecond
    return F.timestamp_micros(F.lit(micros))


def lookup_team_window_score(team_scores: DataFrame, team: str, window_start: dt.datetime) -> DataFrame:
    """Stored totals of one team in one window; a naive ``window_start`` is UTC."""
    return team_scores.filter(
        (F.col("team") == F.lit(team)) & (F.col("window_start") == _utc_instant(window_start))
    ).select("total_score")


def team_score_history(team_scores: DataFrame, team: str) -> DataFrame:
    """Every stored window total of one team."""
    return team_scores.filter(F.col("team") == F.lit(team)).select("window_start", "total_score")


def count_distinct_teams(events: DataFrame) -> DataFrame:
    """Exact number of distinct team strings."""
    return events.agg(F.count_distinct("team").alias("n_teams"))


def score_history_desc(team_scores: DataFrame) -> DataFrame:
    """All stored team window totals, newest window first (a distributed range sort)."""
    return team_scores.select("team", "window_start", "total_score").orderBy(F.col("window_start").desc())

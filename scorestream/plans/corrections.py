"""Score tables that follow their export files: a file delivered again replaces what it contributed.

Events are kept by the day in their file's name, and so are the subtotals
per user and per team hour. A delivery rewrites the days of its files and then
adds the subtotals up, so events of other days are never read again. No step
depends on how far an earlier run came: rerunning a failed or repeated delivery
gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorestream import schemas
from scorestream.operators import parsing, scores
from scorestream.plans.incremental import file_hour
from scorestream.sinks.tables import ResultTable

DAY = "file_day"
UNDATED = "undated"


def _by_day(schema: StructType) -> StructType:
    return schemas.declare(*[(f.name, f.dataType) for f in schema.fields], (DAY, schemas.STRING))


def file_day(source_file: Column) -> Column:
    """The ``yyyyMMdd`` day named in an export file's name; files without one share a day of their own."""
    return F.coalesce(F.substring(file_hour(source_file), 1, 8), F.lit(UNDATED))


class CorrectableScores:
    """Events, user totals and hourly team totals of the export files delivered so far.

    ``table(name, schema, partition_by)`` names the tables.
    """

    def __init__(self, table: Callable[..., ResultTable]) -> None:
        self.events = table("events", _by_day(schemas.FILE_EVENTS), (DAY,))
        self.user_subtotals = table("user_subtotals", _by_day(schemas.USER_SCORES), (DAY,))
        self.team_subtotals = table("team_subtotals", _by_day(schemas.TEAM_SCORES), (DAY,))
        self.user_scores = table("user_scores", schemas.USER_SCORES)
        self.hourly_team_scores = table("hourly_team_scores", schemas.TEAM_SCORES)

    def load(self, lines: DataFrame) -> None:
        """Take in whole export files, in place of earlier deliveries of the same files.

        Each table is swapped when its new rows are complete, so a failed run
        leaves all of them readable; running it again finishes the work.
        """
        day = file_day(F.col("source_file")).alias(DAY)
        days = [row[0] for row in lines.select(day).distinct().collect()]  # one for each day delivered
        if not days:
            return
        fresh = parsing.parse_events(lines, keep=("source_file",)).withColumn(DAY, day)
        self.events.create_if_missing()
        stored = self.events.read().where(F.col(DAY).isin(days))
        delivered = lines.select("source_file").distinct()
        others = stored.join(delivered, stored["source_file"].eqNullSafe(delivered["source_file"]), "left_anti")
        self.events.replace_partitions(others.unionByName(fresh).select(*self.events.schema.names), days)

        events = self.events.read().where(F.col(DAY).isin(days))
        users = scores.sum_score_by_key(events, "user", DAY)
        self.user_subtotals.replace_partitions(users.select("total_score", "user", DAY), days)
        timed = parsing.with_payload_event_time(events).where(F.col("event_time").isNotNull())
        hours = scores.sum_score_by_key(timed, F.window("event_time", scores.HOUR).alias("window"), "team", DAY)
        hours = hours.select("team", "total_score", F.col("window.start").alias("window_start"), DAY)
        self.team_subtotals.replace_partitions(hours, days)

        total = F.sum("total_score").alias("total_score")
        self.user_scores.replace(self.user_subtotals.read().groupBy("user").agg(total).select("total_score", "user"))
        hourly = self.team_subtotals.read().groupBy("team", "window_start").agg(total)
        self.hourly_team_scores.replace(hourly.select("team", "total_score", "window_start"))

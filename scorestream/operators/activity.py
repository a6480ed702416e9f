"""Activity reports over parsed events: per-user, per-team and per-file views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorestream.functions.text import strip_ascii
from scorestream.functions.time import parse_readable_seconds
from scorestream.operators.parsing import is_parsed, with_parsed_fields

MILLIS_PER_DAY = 86_400_000


def user_hourly_scores(events: DataFrame) -> DataFrame:
    """Score and event count per user and epoch-aligned hour of event time."""
    sums = events.groupBy("user", F.window("event_time", "1 hour").alias("window")).agg(
        F.sum("score").alias("total_score"), F.count(F.lit(1)).alias("n_events")
    )
    return sums.select("user", F.col("window.start").alias("window_start"), "total_score", "n_events")


def utc_date(millis_col: str) -> F.Column:
    """UTC calendar date of epoch milliseconds, whatever the session zone.

    Event times lie within years 1 to 9999, where the double quotient is
    exact enough for ``floor``.
    """
    millis = F.col(millis_col)
    return F.date_from_unix_date(F.floor(millis / F.lit(MILLIS_PER_DAY)).cast("int"))


def daily_team_scores(events: DataFrame) -> DataFrame:
    """Score and event count per team and UTC calendar day."""
    return events.groupBy("team", utc_date("timestamp").alias("day")).agg(
        F.sum("score").alias("total_score"), F.count(F.lit(1)).alias("n_events")
    )


def score_distribution(events: DataFrame) -> DataFrame:
    """Number of events per distinct score value."""
    return events.groupBy("score").agg(F.count(F.lit(1)).alias("n_events"))


def parse_errors_by_file(lines: DataFrame) -> DataFrame:
    """Per export file: lines, accepted lines and rejected lines."""
    parsed = with_parsed_fields(lines)
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_parsed()).alias("n_parsed"),
        F.count_if(~is_parsed()).alias("n_errors"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts that occur more than once, with their count and first position.

    Most lines are unique, so grouping by the full text would shuffle almost
    every line. Lines are first counted by a 64-bit hash of their text (a
    partial aggregate of eight-byte keys); only lines whose hash repeats are
    kept, by a semi-join that adaptive execution broadcasts when the repeated
    hashes are few and shuffles otherwise; only those lines are grouped by
    their exact text. Hash collisions merely add candidates, which the exact
    grouping then filters out. ``min`` over a ``(source_file, line_no)``
    struct is a partial aggregate too, so a text repeated in a third of all
    rows is combined before its shuffle.
    """
    hashed = lines.withColumn("text_hash", F.xxhash64("value"))
    repeated = (
        hashed.groupBy("text_hash").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2).select("text_hash")
    )
    candidates = hashed.join(repeated, "text_hash", "left_semi")
    grouped = candidates.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("source_file", "line_no")).alias("first"),
    )
    return grouped.filter(F.col("copies") >= 2).select(
        "value", "copies", F.col("first.source_file").alias("first_file"), F.col("first.line_no").alias("first_line")
    )


def readable_time_offsets(events: DataFrame) -> DataFrame:
    """Count lines by the offset of their readable time from the epoch timestamp.

    The readable text is read as if it were UTC, to whole seconds; the offset
    is that minus floor(timestamp / 1000), computed in exact decimal
    arithmetic because the timestamp may be any 64-bit value. Text of
    another shape gives a NULL offset, which is counted too.
    """
    floor_seconds = F.floor(F.col("timestamp").cast("decimal(20,0)") / F.lit(1000))
    readable = parse_readable_seconds(strip_ascii(F.col("timestamp_string")))
    offset = (readable.cast("decimal(20,0)") - floor_seconds).cast("bigint")
    return events.select(offset.alias("offset_seconds")).groupBy("offset_seconds").agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def multi_team_users(events: DataFrame) -> DataFrame:
    """Users with lines for at least two distinct teams, with their total score."""
    per_pair = events.groupBy("user", "team").agg(F.sum("score").alias("pair_total"))
    per_user = per_pair.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_teams"), F.sum("pair_total").alias("total_score")
    )
    return per_user.filter(F.col("n_teams") >= 2)


def team_activity_span(events: DataFrame) -> DataFrame:
    """First and last event time, event count and total score per team."""
    return events.groupBy("team").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("n_events"),
        F.sum("score").alias("total_score"),
    )


def user_sessions(events: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Split each user's events into sessions at gaps of ``gap_minutes`` or more.

    Events are first summarised per user and slot of ``gap`` length. Two
    events in one slot are less than a gap apart, so a session never breaks
    inside a slot and the slot summaries (first, last, count, sum) carry all
    that is needed. That aggregate is partial before its shuffle, so a user
    holding a large share of all events costs no more than any other; the
    ordered scan per user then runs over at most one row per slot of its
    active time instead of over its raw events.
    """
    gap = gap_minutes * 60_000
    millis = F.unix_millis("event_time")
    slots = events.groupBy("user", F.floor(millis / F.lit(gap)).cast("bigint").alias("slot")).agg(
        F.min(millis).alias("first_ms"),
        F.max(millis).alias("last_ms"),
        F.count(F.lit(1)).alias("n_events"),
        F.sum("score").alias("total_score"),
    )
    by_time = Window.partitionBy("user").orderBy("slot")
    breaks = slots.withColumn(
        "starts_session",
        F.coalesce(
            (F.col("first_ms") - F.lag("last_ms").over(by_time) >= F.lit(gap)).cast("int"), F.lit(1)
        ),
    )
    numbered = breaks.withColumn(
        "session",
        F.sum("starts_session").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    sessions = numbered.groupBy("user", "session").agg(
        F.min("first_ms").alias("start_ms"),
        F.max("last_ms").alias("end_ms"),
        F.sum("n_events").alias("n_events"),
        F.sum("total_score").alias("total_score"),
    )
    return sessions.select(
        "user",
        F.timestamp_millis("start_ms").alias("session_start"),
        F.timestamp_millis(F.col("end_ms") + F.lit(gap)).alias("session_end"),
        "n_events",
        "total_score",
    )


def user_activity_span(events: DataFrame) -> DataFrame:
    """First and last event time, event count, distinct teams and total score per user."""
    return events.groupBy("user").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("team").alias("n_teams"),
        F.sum("score").alias("total_score"),
    )


def with_newest_before(events: DataFrame, file: str, row: str, chunk_rows: int = 10_000) -> DataFrame:
    """Add ``ms``, the event time, and ``newest_ms``, the newest one among the earlier rows of the same file.

    A running maximum in row order would put a whole file into one task.
    Instead each file is cut into chunks of ``chunk_rows`` row numbers: each
    chunk's maximum is a partial aggregate, a prefix maximum over a file's
    chunks (one row per chunk) gives the newest time before each chunk, and
    the running maximum inside a chunk is a window over at most
    ``chunk_rows`` rows.
    """
    keyed = events.withColumn("ms", F.unix_millis("event_time")).withColumn(
        "chunk", F.floor(F.col(row) / F.lit(chunk_rows)).cast("bigint")
    )
    before_row = Window.partitionBy(file, "chunk").orderBy(row).rowsBetween(Window.unboundedPreceding, -1)
    within = keyed.withColumn("before_in_chunk", F.max("ms").over(before_row))
    # Already partitioned by file and chunk, so the chunk maxima need no further shuffle.
    chunk_max = within.groupBy(file, "chunk").agg(F.max("ms").alias("chunk_max"))
    before_chunk = Window.partitionBy(file).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select(file, "chunk", F.max("chunk_max").over(before_chunk).alias("before_chunk"))
    newest = F.greatest("before_chunk", "before_in_chunk").alias("newest_ms")
    return within.join(prefix, [file, "chunk"]).select(*events.columns, "ms", newest)


def late_lines(events: DataFrame, min_lag_ms: int = 60_000, chunk_lines: int = 10_000) -> DataFrame:
    """Lines whose event time lags the newest event time of the earlier lines of their file."""
    return with_newest_before(events, "source_file", "line_no", chunk_lines).select(
        "source_file",
        "line_no",
        "event_time",
        F.timestamp_millis("newest_ms").alias("newest_before"),
        (F.col("newest_ms") - F.col("ms")).alias("lag_ms"),
    ).filter(F.col("lag_ms") > min_lag_ms)


def events_after_close(events: DataFrame, window_ms: int = 30_000) -> DataFrame:
    """Events per team and window that come, by ``position``, after a newer event has closed their window.

    A window is closed once an earlier row has an event time at or after the
    window's end, as in a stream whose watermark has no delay and moves with
    every event.
    """
    timed = with_newest_before(events.withColumn("feed", F.lit(0)), "feed", "position", 100_000)
    start = F.col("ms") - F.pmod(F.col("ms"), F.lit(window_ms))
    dropped = timed.withColumn("start_ms", start).filter(F.col("start_ms") + window_ms <= F.col("newest_ms"))
    sums = dropped.groupBy("team", "start_ms").agg(
        F.count(F.lit(1)).alias("n_dropped"), F.sum("score").alias("dropped_score")
    )
    return sums.select("team", F.timestamp_millis("start_ms").alias("window_start"), "n_dropped", "dropped_score")


def player_retention(events: DataFrame) -> DataFrame:
    """Per first day of play and number of days later: the players active again, and their share.

    Events are reduced to one row per user and active day first, so every
    later step handles days instead of events.
    """
    active = events.select("user", utc_date("timestamp").alias("day")).distinct()
    dated = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user")))
    counts = dated.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # Everyone is active on the first day, so that count is the cohort's size and the largest.
    cohort = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return counts.select(
        "cohort_day", "days_later", cohort.alias("cohort_users"), "active_users",
        (F.col("active_users") / cohort).alias("retention"),
    )


def automated_accounts(plays: DataFrame, fast_ms: int = 200) -> DataFrame:
    """Label accounts as automated when more than half of their plays score within ``fast_ms``.

    Redelivered plays count once; plays without a score, or dated after it, don't count.
    """
    lead = F.col("score_timestamp") - F.col("play_timestamp")
    scored = plays.dropDuplicates(["unique_id"]).withColumn("lead", lead).filter(F.col("lead") >= 0)
    counts = scored.groupBy(strip_ascii(F.col("user")).alias("user")).agg(
        F.count(F.lit(1)).alias("n_plays"), F.count_if(F.col("lead") < fast_ms).alias("n_fast")
    )
    return counts.withColumn("automated", F.col("n_fast") * 2 > F.col("n_plays"))

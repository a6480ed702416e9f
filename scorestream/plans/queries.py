"""Named jobs over a data folder of stored tables.

Every function takes a session and the folder that holds the input tables
(``score_lines``, ``score_messages``, ``game_events``, ``team_window_scores``)
and returns a DataFrame. Functions that run a whole job first write its
tables into a fresh run folder under the shared checkpoint folder and then
return what the job wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorestream import schemas
from scorestream.operators import activity, approx, dedupe, graph, messages, models, parsing, rankings, reports, scores, strength
from scorestream.plans import batch
from scorestream.plans.incremental import IncrementalUserTotals, before_hour
from scorestream.plans.run import JobRun
from scorestream.sources import tables
from scorestream.sources.events import read_game_events as choose_source
from scorestream.streaming import jobs as streams
from scorestream.streaming import late_scores, score_plays
from scorestream.streaming.source import arrival_parts, land_messages, n_replay_parts, read_message_stream, replay

# Fixed parameters of the follow-up lookups.
LOOKUP_USER = "Robot-7"
LOOKUP_TEAM = "CobaltIbex"
LOOKUP_WINDOW_START = dt.datetime(2026, 3, 4, 12, 0, 0, tzinfo=dt.timezone.utc)

# Export files from this hour on are merged into the totals by the incremental job.
INCREMENTAL_CUTOFF_HOUR = "20260308-00"

# The stream's totals continue those of the export files from this window on.
STREAM_CUTOVER = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)

# Parts in which messages arrive for the jobs that show what happens over time.
ARRIVAL_PARTS = 4

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20260302


# -- parsing and loading -----------------------------------------------------


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of every accepted export line, with the line's file and number."""
    return parsing.parse_events(tables.score_lines(spark, data_dir))


def parse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parser's two counters over all export lines, as one row."""
    return parsing.parse_metrics(tables.score_lines(spark, data_dir))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected export line, written to a quarantine table and read back."""
    run = JobRun(spark, "quarantine_rejects")
    table = run.table("line_rejects", schemas.LINE_REJECTS)
    table.append(parsing.reject_lines(tables.score_lines(spark, data_dir)))
    return table.read()


def import_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all export lines into the events table; returns the rows loaded."""
    run = JobRun(spark, "import_events")
    events = run.table("events", schemas.GAME_EVENTS)
    batch.import_events(
        tables.score_lines(spark, data_dir),
        events,
        run.table("line_rejects", schemas.LINE_REJECTS),
        run.table("parse_metrics", schemas.PARSE_METRICS),
    )
    return events.read()


EVENTS_BY_DATE = schemas.EVENTS_BY_DATE


def import_events_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load timed events into a table partitioned by UTC event date."""
    run = JobRun(spark, "import_events_partitioned")
    events = run.table("events_by_date", EVENTS_BY_DATE, partition_by=("event_date",))
    batch.import_events_by_date(
        tables.score_lines(spark, data_dir), events, run.table("line_rejects", schemas.LINE_REJECTS)
    )
    return events.read()


# -- whole score jobs ---------------------------------------------------------


def _user_scores_job(spark: SparkSession, data_dir: str, run: JobRun, replace: bool = False):
    totals = run.table("user_scores", schemas.USER_SCORES)
    batch.total_user_scores(
        tables.score_lines(spark, data_dir),
        totals,
        run.table("line_rejects", schemas.LINE_REJECTS),
        run.table("parse_metrics", schemas.PARSE_METRICS),
        replace=replace,
    )
    return totals


def user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score per user over all time, appended to the user totals table."""
    return _user_scores_job(spark, data_dir, JobRun(spark, "user_scores")).read()


def _team_window_job(spark: SparkSession, data_dir: str, run: JobRun, duration: str, floor: bool = False):
    totals = run.table("team_scores", schemas.TEAM_SCORES)
    batch.windowed_team_scores(
        tables.score_lines(spark, data_dir),
        duration,
        totals,
        run.table("line_rejects", schemas.LINE_REJECTS),
        run.table("parse_metrics", schemas.PARSE_METRICS),
        floor_seconds=floor,
    )
    return totals


def hourly_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score per team per hour of event time, appended to the hourly table."""
    return _team_window_job(spark, data_dir, JobRun(spark, "hourly_team_scores"), scores.HOUR).read()


def team_scores_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score per team per 30-second window, from export files only."""
    run = JobRun(spark, "team_scores_batch")
    lines = tables.score_lines(spark, data_dir)
    events = choose_source(lines=lines)
    totals = run.table("team_scores", schemas.TEAM_SCORES)
    totals.append(scores.team_scores(events, scores.THIRTY_SECONDS))
    run.table("line_rejects", schemas.LINE_REJECTS).append(parsing.reject_lines_with_time(lines))
    return totals.read()


def team_scores_files_30ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-millisecond windows with starts floored to seconds and not regrouped."""
    run = JobRun(spark, "team_scores_files_30ms")
    return _team_window_job(spark, data_dir, run, scores.THIRTY_MILLISECONDS, floor=True).read()


def replace_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user totals job twice into one table, the second run replacing the first."""
    run = JobRun(spark, "replace_results_table")
    _user_scores_job(spark, data_dir, run)
    return _user_scores_job(spark, data_dir, run, replace=True).read()


def append_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job twice, appending both results to one table."""
    run = JobRun(spark, "append_results_table")
    _team_window_job(spark, data_dir, run, scores.HOUR)
    return _team_window_job(spark, data_dir, run, scores.HOUR).read()


def user_scores_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """User totals kept current by merging later export files into the table."""
    run = JobRun(spark, "user_scores_incremental_merge")
    lines = tables.score_lines(spark, data_dir)
    totals = IncrementalUserTotals(spark, f"{run.database}.user_scores", run.path("user_scores"))
    totals.start(before_hour(lines, INCREMENTAL_CUTOFF_HOUR))
    totals.merge_new_files(lines)
    return totals.totals()


def upsert_team_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fresh 30-second team totals into the stored results, replacing stale ones."""
    run = JobRun(spark, "upsert_team_window_scores")
    stored = run.table("team_window_scores", streams.TEAM_SCORES_BY_DAY, partition_by=("window_date",))
    stored.overwrite_partitions(streams.with_window_date(tables.team_window_scores(spark, data_dir)))
    fresh = scores.team_scores(parsing.timed_events(tables.score_lines(spark, data_dir)), scores.THIRTY_SECONDS)
    stored.merge_partitions(streams.with_window_date(fresh), ["team", "window_start"], run.path("merge_staging"))
    return stored.read().select(*schemas.TEAM_SCORES.names)


def dedupe_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a copy of the events table by its distinct rows."""
    run = JobRun(spark, "dedupe_game_events")
    events = run.table("events", schemas.GAME_EVENTS)
    events.replace(tables.game_events(spark, data_dir))
    events.replace(dedupe.dedupe_events(events.read()))
    return events.read()


def refresh_score_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild events, rejects and all score tables from the export lines and report what each holds."""
    run = JobRun(spark, "refresh_score_tables")
    return batch.refresh_score_tables(tables.score_lines(spark, data_dir), run.table)


# -- follow-up queries --------------------------------------------------------


def _timed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.timed_events(tables.score_lines(spark, data_dir))


def _accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_events(tables.score_lines(spark, data_dir), keep=())


def _user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = scores.extract_key_score(_accepted_lines(spark, data_dir), "user")
    return scores.format_user_scores(scores.sum_score_by_key(keyed, "user"))


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.team_scores(_timed_lines(spark, data_dir), scores.HOUR)


def lookup_user_score(spark: SparkSession, data_dir: str, user: str = LOOKUP_USER) -> DataFrame:
    """One user's total over all time."""
    return reports.lookup_user_score(_user_totals(spark, data_dir), user)


def lookup_team_window_score(
    spark: SparkSession, data_dir: str, team: str = LOOKUP_TEAM, window_start: dt.datetime = LOOKUP_WINDOW_START
) -> DataFrame:
    """Stored totals of one team in one window."""
    return reports.lookup_team_window_score(tables.team_window_scores(spark, data_dir), team, window_start)


def team_score_history(spark: SparkSession, data_dir: str, team: str = LOOKUP_TEAM) -> DataFrame:
    """Every stored window total of one team."""
    return reports.team_score_history(tables.team_window_scores(spark, data_dir), team)


def count_distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct teams among the loaded events."""
    return reports.count_distinct_teams(tables.game_events(spark, data_dir))


def score_history_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored team window totals, newest first."""
    return reports.score_history_desc(tables.team_window_scores(spark, data_dir))


def game_events_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """User totals from the stored events table."""
    return scores.format_user_scores(scores.sum_score_by_key(tables.game_events(spark, data_dir), "user"))


def game_events_hourly_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly team totals from the stored events table."""
    events = parsing.with_payload_event_time(tables.game_events(spark, data_dir))
    return scores.team_scores(events.filter(F.col("event_time").isNotNull()), scores.HOUR)


def user_hourly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and event count per user and hour of event time, for per-player histories."""
    return activity.user_hourly_scores(_timed_lines(spark, data_dir))


def daily_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and event count per team and UTC calendar day."""
    return activity.daily_team_scores(_timed_lines(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard: users ranked by total score, rank at most 10, ties kept."""
    return rankings.top_ranked(_user_totals(spark, data_dir), "user", 10)


def hourly_team_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour, the team or teams with the highest hourly total."""
    return rankings.hourly_team_leaders(_hourly(spark, data_dir))


def user_rank_in_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's total and rank within every team it scored for."""
    return rankings.user_rank_in_team(_accepted_lines(spark, data_dir))


def team_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative score of each team over its hours, for score-history charts."""
    return rankings.team_running_total(_hourly(spark, data_dir))


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's strength, from which teams it outscores hour by hour."""
    return strength.team_strength(_hourly(spark, data_dir))


def team_window_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each team's hourly total against its previous active hour."""
    return rankings.team_window_delta(_hourly(spark, data_dir))


def team_window_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a team scored more than three deviations above its usual hourly total."""
    return rankings.team_window_outliers(_hourly(spark, data_dir))


def team_window_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's share of all points scored in each 30-second window."""
    windows = scores.team_scores(_timed_lines(spark, data_dir), scores.THIRTY_SECONDS)
    return rankings.team_window_share(windows)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each score value occurs among parsed events, a check on the feed."""
    return activity.score_distribution(_accepted_lines(spark, data_dir))


def parse_errors_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, parsed lines and rejected lines, to find bad deliveries."""
    return activity.parse_errors_by_file(tables.score_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines delivered more than once, with their count and first position."""
    return activity.duplicate_lines(tables.score_lines(spark, data_dir))


def readable_time_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per offset between the readable time text and the epoch timestamp, revealing producer time zones."""
    return activity.readable_time_offsets(_accepted_lines(spark, data_dir))


def multi_team_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who scored for more than one team, such as shared robot accounts."""
    return activity.multi_team_users(_accepted_lines(spark, data_dir))


def team_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last event time, event count and total score per team name."""
    return activity.team_activity_span(_timed_lines(spark, data_dir))


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last activity, events, teams and total per user."""
    return activity.user_activity_span(_timed_lines(spark, data_dir))


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each first day of play, how many of its players are active on each later day."""
    return activity.player_retention(_timed_lines(spark, data_dir))


def robot_detection_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts labelled as automated when most of their plays lead to a score too fast for a person."""
    run = JobRun(spark, "robot_detection_labels")
    labels = run.table("automated_accounts", schemas.AUTOMATED_ACCOUNTS)
    labels.replace(activity.automated_accounts(tables.play_events(spark, data_dir)))
    return labels.read()


def fair_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly team totals beside those without the points of automated accounts."""
    run = JobRun(spark, "fair_team_scores")
    fair = run.table("fair_team_scores", schemas.FAIR_TEAM_SCORES)
    accounts = activity.automated_accounts(tables.play_events(spark, data_dir))
    fair.append(scores.fair_team_scores(_timed_lines(spark, data_dir), accounts))
    return fair.read()


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines more than a minute older than the newest earlier line of their file."""
    lines = tables.score_lines(spark, data_dir)
    return activity.late_lines(parsing.timed_events(lines, keep=("source_file", "line_no")))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's play split into sessions at gaps of ten minutes or more."""
    return activity.user_sessions(_timed_lines(spark, data_dir))


def sliding_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team totals over one-hour windows sliding every ten minutes."""
    return scores.sliding_team_scores(_timed_lines(spark, data_dir), 60, 10)


def approx_distinct_users_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players per team over all time (HyperLogLog++)."""
    return approx.approx_distinct_users_per_team(_accepted_lines(spark, data_dir))


def approx_distinct_users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active players per hour across all teams."""
    return approx.approx_distinct_users_hourly(_timed_lines(spark, data_dir))


def active_users_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players in the day and the week up to each hour, from stored hourly sketches alone."""
    run = JobRun(spark, "active_users_any_period")
    sketches = run.table("player_sketches", schemas.PLAYER_SKETCHES)
    sketches.append(approx.hourly_player_sketches(_timed_lines(spark, data_dir)))
    return approx.users_in_last_hours(sketches.read(), users_24h=24, users_7d=168)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of event scores per team."""
    return approx.approx_score_quantiles(_accepted_lines(spark, data_dir))


def approx_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active players by event count."""
    return approx.top_users_by_events(_accepted_lines(spark, data_dir), 10)


def sample_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% sample of parsed events, decided per line before parsing."""
    lines = tables.score_lines(spark, data_dir)
    sampled = approx.sample_rows(lines, SAMPLE_FRACTION, SAMPLE_SEED, "source_file", "line_no")
    return parsing.parse_events(sampled)


def team_user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams linked through shared players, grouped into connected components."""
    return graph.team_user_components(_accepted_lines(spark, data_dir))


def teams_sharing_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of teams with at least three players in common, and how alike their players are."""
    return graph.teams_sharing_players(_accepted_lines(spark, data_dir))


def _detected_robots(spark: SparkSession, data_dir: str, run: JobRun) -> tuple[DataFrame, DataFrame]:
    labels = run.table("automated_accounts", schemas.AUTOMATED_ACCOUNTS)
    labels.replace(activity.automated_accounts(tables.play_events(spark, data_dir)))
    found = models.robot_detection(_timed_lines(spark, data_dir), labels.read(), model_dir=run.path("model"))
    return found, labels.read()


def robot_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robot probability per user from its scoring rhythm, learned from other accounts' labels."""
    return _detected_robots(spark, data_dir, JobRun(spark, "robot_detection"))[0]


def robot_detection_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many flags of robot detection are right, and how many automated accounts it finds."""
    return models.evaluate_detection(*_detected_robots(spark, data_dir, JobRun(spark, "robot_detection_evaluation")))


def forecast_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's forecast total for its next hour; the model is saved with the run."""
    run = JobRun(spark, "forecast_team_scores")
    return models.forecast_team_scores(_timed_lines(spark, data_dir), model_dir=run.path("model"))


def user_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-style cluster per user; the model is saved with the run."""
    run = JobRun(spark, "user_activity_clusters")
    return models.user_activity_clusters(_timed_lines(spark, data_dir), model_dir=run.path("model"))


# -- messages -----------------------------------------------------------------


def encode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events as wire messages, written as JSON lines and read back."""
    run = JobRun(spark, "encode_event_messages")
    out = run.path("messages_json")
    messages.encode_event_messages(tables.game_events(spark, data_dir)).write.json(out)
    return spark.read.schema(schemas.ENCODED_MESSAGES).json(out)


def message_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode stored events as messages and parse them back as the stream does."""
    encoded = messages.encode_event_messages(tables.game_events(spark, data_dir))
    return choose_source(messages=encoded)


def read_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered message: payload, attribute event time and unique id."""
    return messages.read_event_messages(tables.score_messages(spark, data_dir))


def read_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events from each source in turn, labelled by source."""
    files = choose_source(lines=tables.score_lines(spark, data_dir))
    stream = choose_source(messages=tables.score_messages(spark, data_dir))
    return files.select(F.lit("files").alias("source"), "*").unionByName(
        stream.select(F.lit("messages").alias("source"), "*")
    )


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose event time lags their publish time by more than a minute."""
    return messages.late_messages(tables.score_messages(spark, data_dir))


def late_events_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per team and 30-second window that arrive after a stream without delay has closed the window."""
    events = messages.timed_message_events(tables.score_messages_in_order(spark, data_dir), keep=("position",))
    return activity.events_after_close(events)


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One delivery per published event, removing redeliveries and publisher retries."""
    return dedupe.dedupe_messages(tables.score_messages(spark, data_dir))


def files_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team hours for which export files and messages give different totals, each event counted once."""
    lines = tables.score_lines(spark, data_dir)
    # A digest tells equal lines apart from others and is shorter to shuffle.
    digests = lines.select("value", F.unhex(F.md5(F.col("value").cast("binary"))).alias("digest"))
    once = parsing.timed_events(digests, keep=("digest",)).dropDuplicates(["digest"])
    first = dedupe.first_deliveries(tables.score_messages(spark, data_dir)).filter(F.col("event_time").isNotNull())
    published = parsing.parse_events(first, keep=("event_time",))
    return scores.differing_totals(scores.team_scores(once, scores.HOUR), scores.team_scores(published, scores.HOUR))


# -- streaming jobs -------------------------------------------------------------

APPROX_DISTINCT_USERS = schemas.declare(
    ("team", schemas.STRING), ("window_start", schemas.TIMESTAMP), ("n_users", schemas.LONG)
)


def _messages(run: JobRun, data_dir: str, n_parts: int | None = None) -> Iterator[DataFrame]:
    """The stored messages as streams to run a job on one after the other."""
    return replay(run.spark, data_dir, "score_messages", run.path("landing"), n_parts)


def _append_windows(
    spark: SparkSession,
    data_dir: str,
    job: str,
    duration: str,
    delay: str = streams.LOSSLESS_DELAY,
    n_parts: int | None = None,
) -> DataFrame:
    run = JobRun(spark, job)
    results = run.table("team_scores", schemas.TEAM_SCORES)
    rejects = run.table("message_rejects", schemas.MESSAGE_REJECTS)
    for messages_so_far in _messages(run, data_dir, n_parts):
        plan = streams.windowed_team_scores_plan(messages_so_far, duration, delay)
        streams.run_together(
            streams.start_append(plan, results, run.checkpoint("team_scores")),
            streams.start_quarantine(messages_so_far, rejects, run.checkpoint("quarantine")),
        )
    return results.read()


def team_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second team totals from the message stream, 10-minute watermark, appended."""
    return _append_windows(spark, data_dir, "team_scores_stream", scores.THIRTY_SECONDS)


def team_scores_stream_no_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second team totals with a zero watermark delay: late events are dropped."""
    return _append_windows(
        spark, data_dir, "team_scores_stream_no_lateness", scores.THIRTY_SECONDS, "0 seconds", ARRIVAL_PARTS
    )


def hourly_team_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly team totals from the message stream, emitted as hours close."""
    return _append_windows(spark, data_dir, "hourly_team_scores_stream", scores.HOUR)


def team_scores_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the streaming job after half of the messages, then restart it from its checkpoint."""
    return _append_windows(spark, data_dir, "team_scores_stream_resume", scores.THIRTY_SECONDS, n_parts=2)


def team_scores_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second team totals from export files up to a cutover time, continued by the stream from there."""
    run = JobRun(spark, "team_scores_cutover")
    table = run.table("team_scores", streams.TEAM_SCORES_BY_DAY, partition_by=("window_date",))
    staging = run.path("merge_staging")
    streams.load_team_history(_timed_lines(spark, data_dir), table, staging, STREAM_CUTOVER, scores.THIRTY_SECONDS)
    for messages_so_far in _messages(run, data_dir):
        streams.continue_team_scores(
            messages_so_far,
            table,
            run.checkpoint("team_scores"),
            staging,
            STREAM_CUTOVER,
            scores.THIRTY_SECONDS,
            streams.LOSSLESS_DELAY,
        )
    return table.read().select(*schemas.TEAM_SCORES.names)


def team_scores_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second team totals published when their window ends, with the scores that came later beside them."""
    run = JobRun(spark, "team_scores_late_corrections")
    on_time = run.table("on_time_scores", late_scores.ON_TIME_SCORES)
    late = run.table("late_scores", late_scores.LATE_SCORES)
    for messages_so_far in _messages(run, data_dir):
        late_scores.publish_with_corrections(messages_so_far, on_time, late, run.checkpoint("team_scores"))
    return late_scores.corrected_scores(on_time.read(), late.read())


def scores_with_plays_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plays that led to each streamed score, and the scores without one."""
    run = JobRun(spark, "scores_with_plays_stream")
    table = run.table("score_plays", score_plays.SCORE_PLAYS)
    n_parts = max(n_replay_parts(tables.read_table(spark, data_dir, name)) for name in ("score_messages", "play_events"))
    plays = replay(spark, data_dir, "play_events", run.path("landing_plays"), n_parts)
    for messages_so_far, plays_so_far in zip(_messages(run, data_dir, n_parts), plays):
        joined = score_plays.scores_with_plays(messages_so_far, plays_so_far)
        streams.append_stream(joined, table, run.checkpoint("score_plays"))
    return table.read()


def team_scores_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second team totals from a stream that runs while messages arrive, until it is stopped."""
    run = JobRun(spark, "team_scores_live")
    landing = run.path("landing")
    results = run.table("team_scores", schemas.TEAM_SCORES)
    first, *later = arrival_parts(tables.score_messages(spark, data_dir), "publish_time", ARRIVAL_PARTS)
    land_messages(first, landing)
    plan = streams.windowed_team_scores_plan(
        read_message_stream(spark, landing), scores.THIRTY_SECONDS, streams.LOSSLESS_DELAY
    )
    query = streams.start_append(plan, results, run.checkpoint("team_scores"), {"processingTime": "1 second"})
    try:
        for part in later:
            land_messages(part, landing)
        query.processAllAvailable()
    finally:
        query.stop()
    return results.read()


def team_scores_stream_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second team totals counting each published event once."""
    run = JobRun(spark, "team_scores_stream_deduped")
    results = run.table("team_scores", schemas.TEAM_SCORES)
    for messages_so_far in _messages(run, data_dir):
        plan = streams.deduped_team_scores_plan(messages_so_far, scores.THIRTY_SECONDS, streams.LOSSLESS_DELAY)
        streams.append_stream(plan, results, run.checkpoint("team_scores"))
    return results.read()


def approx_distinct_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per team and closed hour from the message stream."""
    run = JobRun(spark, "approx_distinct_users_stream")
    results = run.table("distinct_users", APPROX_DISTINCT_USERS)
    for messages_so_far in _messages(run, data_dir):
        plan = streams.approx_distinct_users_plan(messages_so_far, scores.HOUR, streams.LOSSLESS_DELAY)
        streams.append_stream(schemas.conform(plan, APPROX_DISTINCT_USERS), results, run.checkpoint("distinct_users"))
    return results.read()


def team_scores_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second team totals kept in a keyed table, open windows included."""
    run = JobRun(spark, "team_scores_stream_upsert")
    table = run.table("team_scores", streams.TEAM_SCORES_BY_DAY, partition_by=("window_date",))
    for messages_so_far in _messages(run, data_dir):
        streams.upsert_team_scores_stream(
            messages_so_far,
            table,
            run.checkpoint("team_scores"),
            run.path("merge_staging"),
            scores.THIRTY_SECONDS,
            streams.LOSSLESS_DELAY,
        )
    return table.read().select(*schemas.TEAM_SCORES.names)


def user_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-user totals over the message stream, current in a view after each batch."""
    run = JobRun(spark, "user_scores_stream")
    table = run.table("user_score_updates", streams.USER_TOTAL_UPDATES, partition_by=("batch_id",))
    base = run.table("user_score_base", streams.USER_TOTAL_UPDATES)
    log = streams.KeyedUpdateLog(table, ["user"], base)
    published = f"{run.database}.user_scores"
    log.publish(published)
    for messages_so_far in _messages(run, data_dir):
        streams.user_totals_stream(messages_so_far, log, run.checkpoint("user_scores"))
    return spark.table(published)


def import_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming load of usable messages into an events table."""
    run = JobRun(spark, "import_messages_stream")
    events = run.table("events", schemas.TIMED_EVENTS)
    rejects = run.table("message_rejects", schemas.MESSAGE_REJECTS)
    for messages_so_far in _messages(run, data_dir):
        streams.run_together(
            streams.start_import(messages_so_far, events, run.checkpoint("events")),
            streams.start_quarantine(messages_so_far, rejects, run.checkpoint("quarantine")),
        )
    return events.read()


def stream_parse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parser counters of the stream, summed over all micro-batches."""
    run = JobRun(spark, "stream_parse_metrics")
    table = run.table("batch_parse_metrics", streams.BATCH_PARSE_METRICS, partition_by=("batch_id",))
    for messages_so_far in _messages(run, data_dir):
        streams.parse_metrics_stream(messages_so_far, table, run.checkpoint("parse_metrics"))
    return streams.total_parse_metrics(table)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered message the stream cannot use, with the reason."""
    run = JobRun(spark, "stream_quarantine")
    rejects = run.table("message_rejects", schemas.MESSAGE_REJECTS)
    for messages_so_far in _messages(run, data_dir):
        streams.quarantine_stream(messages_so_far, rejects, run.checkpoint("quarantine"))
    return rejects.read()

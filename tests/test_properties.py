"""Laws that tie the views together, and results that must not depend on layout or zone."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from scorestream import schemas
from scorestream.operators import parsing, scores
from scorestream.plans import batch, queries, reference_sql
from scorestream.sinks.tables import ResultTable
from scorestream.sources import tables
from tests.compare import diff, duckdb_rows, spark_rows


def _total(df, col="total_score"):
    return df.agg(F.sum(col)).first()[0]


def test_good_plus_bad_is_all_and_grand_sums_agree(spark, odd_dir):
    lines = tables.score_lines(spark, odd_dir)
    metrics = parsing.parse_metrics(lines).first()
    assert metrics.ParsedRecords + metrics.ParseErrors == lines.count()
    assert metrics.ParsedRecords == queries.parse_events(spark, odd_dir).count()
    timed = parsing.timed_events(lines)
    timed_sum = _total(timed, "score")
    assert _total(queries.hourly_team_scores(spark, odd_dir)) == timed_sum
    assert _total(queries.user_hourly_scores(spark, odd_dir)) == timed_sum
    assert _total(queries.daily_team_scores(spark, odd_dir)) == timed_sum
    assert _total(queries.user_sessions(spark, odd_dir)) == timed_sum
    assert _total(queries.sliding_team_scores(spark, odd_dir)) == 6 * timed_sum
    assert _total(queries.user_scores(spark, odd_dir)) == _total(parsing.parse_events(lines), "score")


def test_repartitioning_changes_nothing(spark, small_dir):
    lines = tables.score_lines(spark, small_dir)
    one = spark_rows(scores.team_scores(parsing.timed_events(lines), scores.THIRTY_SECONDS))
    shuffled = lines.repartition(13, "value").sortWithinPartitions(F.rand(3))
    many = spark_rows(scores.team_scores(parsing.timed_events(shuffled), scores.THIRTY_SECONDS))
    assert not diff(one, many)


ZONE_SENSITIVE = {
    "hourly_team_scores": reference_sql.HOURLY_TEAM_TOTALS_SQL,
    "daily_team_scores": reference_sql.DAILY_TEAM_TOTALS_SQL,
    "team_activity_span": reference_sql.TEAM_SPANS_SQL,
    "readable_time_offsets": reference_sql.READABLE_OFFSETS_SQL,
    "import_events_partitioned": reference_sql.EVENTS_BY_DATE_SQL,
    "lookup_team_window_score": reference_sql.COBALT_IBEX_WINDOW_TOTAL_SQL,
    "message_round_trip": reference_sql.ROUND_TRIP_EVENTS_SQL,
}


@pytest.mark.parametrize("name", sorted(ZONE_SENSITIVE))
def test_results_ignore_the_session_zone(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark_rows(getattr(queries, name)(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    _, expected = duckdb_rows(ZONE_SENSITIVE[name], data_dir)
    assert not diff(got, expected), diff(got, expected)


EVENTS_BY_DATE = queries.EVENTS_BY_DATE


def test_date_partitioned_rerun_replaces_only_its_dates(spark, scratch):
    # Made-up lines on two UTC days (2026-03-02 and 2026-03-03) plus one out-of-range time.
    day1, day2 = 1772409600000, 1772496000000
    lines = spark.createDataFrame(
        [("f1", 1, f"a,T,1, {day1 + 5}, t"), ("f1", 2, f"b,T,2, {day2 + 5}, t"), ("f1", 3, "c,T,3, 999999999999999999, t")],
        schemas.SCORE_LINES,
    )
    table = ResultTable(spark, f"default.d_{uuid.uuid4().hex[:8]}", EVENTS_BY_DATE, f"{scratch}/d", ("event_date",))
    rejects = ResultTable(spark, f"default.r_{uuid.uuid4().hex[:8]}", schemas.LINE_REJECTS, f"{scratch}/r")
    batch.import_events_by_date(lines, table, rejects)
    batch.import_events_by_date(lines, table, rejects)
    assert sorted(r.user for r in table.read().collect()) == ["a", "b"]
    day2_only = spark.createDataFrame([("f2", 1, f"z,T,9, {day2 + 7}, t")], schemas.SCORE_LINES)
    batch.import_events_by_date(day2_only, table, rejects)
    assert sorted(r.user for r in table.read().collect()) == ["a", "z"]
    assert {r.line_no for r in rejects.read().collect()} == {3}


def test_late_lines_across_chunks_match_brute_force(spark, small_dir):
    from scorestream.operators import activity

    events = parsing.timed_events(tables.score_lines(spark, small_dir), keep=("source_file", "line_no"))
    got = {
        (r.source_file, r.line_no): r.lag_ms
        for r in activity.late_lines(events, min_lag_ms=1_000, chunk_lines=3).collect()
    }
    rows = sorted((r.source_file, r.line_no, r.ms) for r in events.select("source_file", "line_no", F.unix_millis("event_time").alias("ms")).collect())
    expected, newest, current_file = {}, None, None
    for source_file, line_no, ms in rows:
        if source_file != current_file:
            current_file, newest = source_file, None
        if newest is not None and newest - ms > 1_000:
            expected[(source_file, line_no)] = newest - ms
        newest = ms if newest is None else max(newest, ms)
    assert got == expected and expected


def test_job_rejects_and_counters_account_for_every_line(spark, odd_dir, scratch):
    lines = tables.score_lines(spark, odd_dir)
    suffix = uuid.uuid4().hex[:8]
    totals = ResultTable(spark, f"default.tot_{suffix}", schemas.TEAM_SCORES, f"{scratch}/tot")
    rejects = ResultTable(spark, f"default.rej_{suffix}", schemas.LINE_REJECTS, f"{scratch}/rej")
    metrics = ResultTable(spark, f"default.met_{suffix}", schemas.PARSE_METRICS, f"{scratch}/met")
    counts = batch.windowed_team_scores(lines, scores.HOUR, totals, rejects, metrics)
    exact = parsing.parse_metrics(lines).first()
    assert (counts["ParsedRecords"], counts["ParseErrors"]) == (exact.ParsedRecords, exact.ParseErrors)
    assert metrics.read().collect() == [(exact.ParsedRecords, exact.ParseErrors)]
    timed = parsing.timed_events(lines).count()
    assert rejects.read().count() == lines.count() - timed
    assert _total(totals.read()) == _total(parsing.timed_events(lines), "score")


def _brute_force_sessions(rows):
    by_user: dict = {}
    for user, score, ms in rows:
        by_user.setdefault(user, []).append((ms, score))
    out = set()
    for user, events in by_user.items():
        events.sort()
        start, last, n, total = None, None, 0, 0
        for ms, score in events:
            if last is not None and ms - last >= 600_000:
                out.add((user, start, last + 600_000, n, total))
                start, n, total = None, 0, 0
            if start is None:
                start = ms
            last, n, total = ms, n + 1, total + score
        out.add((user, start, last + 600_000, n, total))
    return out


def test_sessions_match_brute_force_near_the_gap(spark):
    import random

    from scorestream.operators import activity

    rng = random.Random(11)
    rows = []
    # Made-up players whose gaps cluster around the ten-minute boundary.
    for user in ("a", "b", "c"):
        ms = rng.randrange(-5_000_000, 5_000_000)
        for _ in range(60):
            rows.append((user, rng.randrange(-3, 20), ms))
            ms += rng.choice([0, 1, 599_999, 600_000, 600_001, 30_000, 1_199_999, 3_600_000])
    events = spark.createDataFrame(rows, "user string, score bigint, ms bigint").withColumn(
        "event_time", F.timestamp_millis("ms")
    )
    got = {
        (r.user, r.s, r.e, r.n_events, r.total_score)
        for r in activity.user_sessions(events)
        .select("user", F.unix_millis("session_start").alias("s"), F.unix_millis("session_end").alias("e"), "n_events", "total_score")
        .collect()
    }
    assert got == _brute_force_sessions(rows)

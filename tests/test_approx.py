"""Approximate and sampled queries against exact brute-force answers and their error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from scorestream.plans import queries
from scorestream.operators import parsing
from scorestream.sources import tables


def _accepted(spark, data_dir):
    return parsing.parse_events(tables.score_lines(spark, data_dir), keep=())


def test_distinct_users_per_team_within_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = {r.team: r.n for r in _accepted(spark, data_dir).groupBy("team").agg(F.count_distinct("user").alias("n")).collect()}
    got = {r.team: r.n_users for r in queries.approx_distinct_users_per_team(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[t] - n) <= max(0.05 * n, 2) for t, n in exact.items())


def test_distinct_users_hourly_within_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    timed = parsing.timed_events(tables.score_lines(spark, data_dir))
    exact = {
        r.w: r.n
        for r in timed.groupBy(F.window("event_time", "1 hour").start.alias("w")).agg(F.count_distinct("user").alias("n")).collect()
    }
    got = {r.window_start: r.n_users for r in queries.approx_distinct_users_hourly(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[w] - n) <= max(0.05 * n, 2) for w, n in exact.items())


def test_quantiles_within_rank_bound(spark, small_dir):
    scores_by_team: dict = {}
    for r in _accepted(spark, small_dir).select("team", "score").collect():
        scores_by_team.setdefault(r.team, []).append(r.score)
    for row in queries.approx_score_quantiles(spark, small_dir).collect():
        values = sorted(scores_by_team[row.team])
        n = len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(r - target) <= 0.01 * n + 1 for r in ranks), (row.team, q)


def test_top_users_by_events_within_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    counts = {r.user: r.n for r in _accepted(spark, data_dir).groupBy("user").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    got = {r.user: r.n_events for r in queries.approx_top_users(spark, data_dir).collect()}
    assert len(got) <= 10
    assert all(abs(n - counts[u]) <= 0.001 * total for u, n in got.items())
    assert all(counts[u] >= tenth - 0.002 * total for u in got)
    assert all(u in got for u, n in counts.items() if n > tenth + 0.002 * total)


def test_sample_is_reproducible_and_sized(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    n = parsing.parse_events(tables.score_lines(spark, data_dir)).count()
    first = sorted(queries.sample_events(spark, data_dir).collect())
    again = sorted(queries.sample_events(spark, data_dir).repartition(3).collect())
    assert first == again
    assert len({(r.source_file, r.line_no) for r in first}) == len(first)
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_sketches_answer_for_any_period(spark, data_root, folder):
    from scorestream.plans import queries, reference_sql
    from tests.compare import duckdb_rows, spark_rows

    found = {row[0]: row[1:] for row in spark_rows(queries.active_users_any_period(spark, f"{data_root}/{folder}"))}
    _, rows = duckdb_rows(reference_sql.DISTINCT_USERS_BEFORE_EACH_HOUR_SQL, f"{data_root}/{folder}")
    assert found.keys() == {row[0] for row in rows}
    for start, *exact in rows:
        assert all(abs(a - b) <= max(2, 0.05 * b) for a, b in zip(found[start], exact))


def test_periods_skip_quiet_hours_and_count_the_empty_name(spark):
    from scorestream.operators import approx

    hours = {0: ["a", ""], 1: ["b"], 5: ["a", "c"], 30: ["d"]}
    rows = [("T", user, hour * 3600) for hour, users in hours.items() for user in users]
    events = spark.createDataFrame(rows, "team string, user string, s long").selectExpr("team", "user", "timestamp_seconds(s) AS event_time")
    found = approx.users_in_last_hours(approx.hourly_player_sketches(events), one=1, five=5, six=6, day=24)
    rows = found.selectExpr("unix_seconds(window_start) div 3600", "one", "five", "six", "day").collect()
    assert sorted(map(tuple, rows)) == [(0, 2, 2, 2, 2), (1, 1, 3, 3, 3), (5, 2, 3, 4, 4), (30, 1, 1, 1, 1)]

"""Physical plans: one shuffle per total, no Python evaluation, pruned and pushed scans."""

from __future__ import annotations

from scorestream.operators import parsing, reports, scores
from scorestream.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_totals_shuffle_once_and_stay_in_jvm(spark, small_dir):
    lines = tables.score_lines(spark, small_dir)
    totals = scores.format_user_scores(scores.sum_score_by_key(parsing.parse_events(lines), "user"))
    plan = _plan(totals)
    # One hash shuffle for the total; a tiny input may also be spread round-robin first.
    assert plan.count("hashpartitioning") == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<value:string>" in plan or "struct<value:string>" in plan


def test_hourly_totals_shuffle_once(spark, small_dir):
    events = parsing.timed_events(tables.score_lines(spark, small_dir))
    plan = _plan(scores.team_scores(events, scores.HOUR))
    assert plan.count("hashpartitioning") == 1
    assert "EvalPython" not in plan


def test_lookup_pushes_filter_to_scan(spark, small_dir):
    history = reports.team_score_history(tables.team_window_scores(spark, small_dir), "CobaltIbex")
    plan = _plan(history)
    assert "PushedFilters: [IsNotNull(team), EqualTo(team,CobaltIbex)]" in plan


def test_parse_filter_stays_above_the_generator(spark, small_dir):
    events = parsing.parse_events(tables.score_lines(spark, small_dir))
    plan = _plan(events)
    assert plan.count("regexp_extract") == 2


LAZY_QUERIES = [
    "parse_events", "parse_metrics", "lookup_user_score", "lookup_team_window_score", "team_score_history",
    "count_distinct_teams", "score_history_desc", "game_events_user_scores", "game_events_hourly_team_scores",
    "user_hourly_scores", "daily_team_scores", "top_users", "hourly_team_leaders", "user_rank_in_team",
    "team_running_total", "team_window_delta", "team_window_outliers", "team_window_share", "score_distribution",
    "parse_errors_by_file", "duplicate_lines", "readable_time_offsets", "multi_team_users", "team_activity_span",
    "user_activity_span", "late_line_report", "user_sessions", "sliding_team_scores",
    "approx_distinct_users_per_team", "approx_distinct_users_hourly", "approx_score_quantiles", "approx_top_users",
    "sample_events", "message_round_trip", "read_event_messages", "read_game_events", "late_message_report",
    "dedupe_messages",
]


def test_no_query_evaluates_python(spark, small_dir):
    from scorestream.plans import queries

    for name in LAZY_QUERIES:
        plan = _plan(getattr(queries, name)(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name

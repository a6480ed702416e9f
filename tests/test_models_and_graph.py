"""Team-user components against union-find; learned views by held-out accuracy and laws."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from scorestream.operators import activity, graph, models, parsing
from scorestream.sources import tables


def _union_find_components(pairs):
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for user, team in pairs:
        a, b = find(("u", user)), find(("t", team))
        if a != b:
            parent[a] = b
    members: dict = {}
    for _, team in pairs:
        members.setdefault(find(("t", team)), set()).add(team)
    out = {}
    for teams in members.values():
        smallest = min(teams, key=lambda t: t.encode("utf-8"))
        for t in teams:
            out[t] = (smallest, len(teams))
    return out


def test_components_on_a_made_up_chain(spark):
    # A chain of teams linked by shared users, plus an isolated team and a lower-case name.
    pairs = [("r1", "B"), ("r1", "C"), ("r2", "C"), ("r2", "D"), ("r3", "D"), ("r3", "A"), ("x", "Z"), ("y", "b")]
    events = spark.createDataFrame(pairs, "user string, team string")
    got = {r.team: (r.component, r.component_teams) for r in graph.team_user_components(events).collect()}
    assert got == _union_find_components(pairs)


def test_components_on_stored_lines(spark, small_dir):
    events = parsing.parse_events(tables.score_lines(spark, small_dir), keep=())
    pairs = [(r.user, r.team) for r in events.select("user", "team").distinct().collect()]
    got = {r.team: (r.component, r.component_teams) for r in graph.team_user_components(events).collect()}
    assert got == _union_find_components(pairs)


def _robot_inputs(spark, data_dir):
    events = parsing.timed_events(tables.score_lines(spark, data_dir))
    return events, activity.automated_accounts(tables.play_events(spark, data_dir))


def test_most_flags_are_right_and_most_robots_found(spark, data_root):
    events, labels = _robot_inputs(spark, f"{data_root}/sf0.01")
    result = models.evaluate_detection(models.robot_detection(events, labels), labels).first()
    assert result.n_automated < result.n_accounts / 10
    assert result.precision >= 0.7 and result.recall >= 0.7


def test_flags_depend_on_neither_the_name_nor_the_own_label(spark, small_dir):
    events, labels = _robot_inputs(spark, small_dir)

    def flags(events, labels):
        return {r.user: r.robot_probability for r in models.robot_detection(events, labels).collect()}

    found = flags(events, labels)
    renamed = F.reverse(F.concat(F.lit("x"), "user"))
    other_names = flags(events.withColumn("user", renamed), labels.withColumn("user", renamed))
    assert all(abs(other_names[("x" + user)[::-1]] - value) < 1e-9 for user, value in found.items())
    one = labels.filter("automated").orderBy("user").first().user
    relabelled = labels.withColumn("automated", F.col("automated") & (F.col("user") != one))
    assert abs(flags(events, relabelled)[one] - found[one]) < 1e-9


def test_nobody_is_flagged_without_labels(spark, small_dir):
    events, labels = _robot_inputs(spark, small_dir)
    for known in (labels.limit(0), labels.filter("not automated")):
        found = models.robot_detection(events, known)
        assert found.count() == events.select("user").distinct().count() and found.filter("likely_robot").count() == 0
    assert models.evaluate_detection(found, labels.limit(0)).first() == (0, 0, 0, 0, None, None)


def test_every_user_gets_one_cluster(spark, small_dir):
    events = parsing.timed_events(tables.score_lines(spark, small_dir))
    clusters = models.user_activity_clusters(events, k=4)
    users = events.select("user").distinct().count()
    assert clusters.count() == users == clusters.select("user").distinct().count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2, 3}


def test_one_forecast_per_team_after_its_last_hour(spark, small_dir):
    events = parsing.timed_events(tables.score_lines(spark, small_dir))
    forecast = models.forecast_team_scores(events)
    last = {
        r.team: r.last
        for r in events.groupBy("team").agg(F.max(F.floor(F.unix_millis("event_time") / 3_600_000)).alias("last")).collect()
    }
    rows = forecast.select("team", (F.unix_seconds("window_start") / 3600).cast("bigint").alias("h"), "forecast_total").collect()
    assert {r.team: r.h for r in rows} == {t: h + 1 for t, h in last.items()}
    assert all(r.forecast_total >= 0 for r in rows)


def test_forecast_beats_naive_predictors_on_held_out_hours(spark, data_root):
    events = parsing.timed_events(tables.score_lines(spark, f"{data_root}/sf0.01"))
    features = models.forecast_features(models.team_hourly_series(events))
    latest = features.groupBy("team").agg(F.max("hour").alias("next_hour"))
    observed = features.join(latest, "team").filter(F.col("hour") < F.col("next_hour"))
    cutoff = observed.agg(F.percentile_approx("hour", 0.8)).first()[0]
    model = models.fit_forecast_model(observed.filter(F.col("hour") < cutoff))
    scored = model.transform(observed.filter(F.col("hour") >= cutoff))
    def error(guess):
        return F.avg(F.abs(guess - F.col("total_score")))

    row = scored.select(
        error(F.greatest("prediction", F.lit(0.0))).alias("model"),
        error(F.col("lag_1")).alias("last_hour"),
        error(F.col("mean_24")).alias("day_mean"),
    ).first()
    assert row.model < row.last_hour and row.model < row.day_mean


def test_hourly_series_does_not_fill_long_gaps(spark):
    # Made-up events of one team, decades apart.
    rows = [("T", 1, 0), ("T", 2, 1_772_409_600_000)]
    events = spark.createDataFrame(rows, "team string, score bigint, ms bigint").withColumn(
        "event_time", F.timestamp_millis("ms")
    )
    assert models.team_hourly_series(events).count() == 4


def test_models_score_after_an_observed_job_in_the_same_session(spark, small_dir, scratch):
    from pyspark.sql import Observation

    # Running any observed action first used to make fitted models unshippable.
    observation = Observation("probe")
    spark.range(5).observe(observation, F.count(F.lit(1)).alias("n")).collect()
    events = parsing.timed_events(tables.score_lines(spark, small_dir))
    assert models.robot_detection(events, _robot_inputs(spark, small_dir)[1], model_dir=f"{scratch}/robots").count() > 0
    assert models.user_activity_clusters(events, model_dir=f"{scratch}/clusters").count() > 0
    assert models.forecast_team_scores(events, model_dir=f"{scratch}/forecast").count() > 0


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_shared_players_equal_brute_force_with_a_player_in_every_team(spark, min_shared):
    draw = random.Random(min_shared)
    teams = {f"T{i}": {f"u{draw.randrange(60)}" for _ in range(draw.randrange(1, 12))} | {"everywhere"} for i in range(80)}
    events = spark.createDataFrame([(team, user) for team, users in teams.items() for user in users] * 2, "team string, user string")
    expected = {
        (a, b, len(teams[a] & teams[b]), len(teams[a] & teams[b]) / len(teams[a] | teams[b]))
        for a in teams for b in teams if a < b and len(teams[a] & teams[b]) >= min_shared
    }
    found = [tuple(row) for row in graph.teams_sharing_players(events, min_shared).collect()]
    assert len(found) == len(expected) and set(found) == expected

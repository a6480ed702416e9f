"""Team strength against the same model solved in plain NumPy, and its laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorestream.operators.strength import NotConverged, team_strength

SCHEMA = "team string, window_start timestamp, total_score long"


def _exact(rows: list[tuple]) -> dict[str, float]:
    """Strengths at which the likelihood has no slope, by plain fixed-point steps over every single contest."""
    teams = sorted({team for team, _, _ in rows})
    hours: dict = {}
    for team, hour, score in rows:
        hours.setdefault(hour, []).append((team, score))
    contests = [(team, [t for t, s in hour if s <= score]) for hour in hours.values() for team, score in hour]
    strength = dict.fromkeys(teams, 1.0)
    for _ in range(20_000):
        expected = {team: 2 / (strength[team] + 1) for team in teams}
        for _, field in contests:
            total = sum(strength[team] for team in field)
            for team in field:
                expected[team] += 1 / total
        wins = {team: 1 + sum(winner == team for winner, _ in contests) for team in teams}
        new = {team: wins[team] / expected[team] for team in teams}
        if max(abs(np.log(new[team] / strength[team])) for team in teams) < 1e-10:
            return new
        strength = new
    raise AssertionError("no solution")


@pytest.fixture(scope="module")
def results():
    draw = np.random.default_rng(1)
    known = {f"T{i}": 2.0**i for i in range(8)}
    rows = []
    for hour in range(60):
        playing = [team for team in known if draw.random() < 0.7]
        # Exponential times with these rates finish in the order that the model describes.
        times = {team: draw.exponential(1 / known[team]) for team in playing}
        ranking = sorted(playing, key=times.get, reverse=True)
        rows += [(team, hour, score // 2 * 5) for score, team in enumerate(ranking)]
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "team string, hour long, total_score long").select(
        "team", F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"), "total_score"
    )


def test_strengths_equal_the_exact_solution_and_the_known_order(spark, results):
    found = {r.team: (r.n_hours, r.strength) for r in team_strength(_frame(spark, results)).collect()}
    exact = _exact(results)
    assert found.keys() == exact.keys()
    for team, (n_hours, strength) in found.items():
        assert abs(strength / exact[team] - 1) < 0.001
        assert n_hours == sum(row[0] == team for row in results)
    assert sorted(found, key=lambda team: found[team][1]) == [f"T{i}" for i in range(8)]


def test_single_team_empty_table_and_too_few_rounds(spark, results):
    alone = team_strength(_frame(spark, [("", 0, 5), ("", 1, -3)])).collect()
    assert [(r.team, r.n_hours) for r in alone] == [("", 2)] and abs(alone[0].strength - 1) < 1e-5
    assert team_strength(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(NotConverged):
        team_strength(_frame(spark, results), max_rounds=2)

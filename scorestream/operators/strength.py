"""Team strength from which teams outscore which, hour by hour.

Every hour is read as a series of contests: a team wins against all teams of
the hour that didn't score more than it, with the probability of its strength
over the summed strengths of that field (a Plackett-Luce model). So a win over
strong rivals counts for more than one over weak ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorestream.workspace import reliable_checkpoint

# Earlier rounds that are combined into the next guess.
MEMORY = 5


class NotConverged(RuntimeError):
    """The strengths still changed after the last round allowed."""


def _improved(contests: DataFrame, guesses: DataFrame) -> DataFrame:
    """``(team, next)``: log-strengths that explain the contests better than the guesses ``now``.

    Each guess is replaced by the one at which its team's expected wins, the
    fields being as guessed, equal its real ones. An hour's fields are running
    sums over its teams by score.
    """
    by_score = Window.partitionBy("window_start").orderBy("total_score")
    known = contests.join(guesses.select("team", F.exp("now").alias("strength")), "team")
    fields = known.withColumn("field", F.sum("strength").over(by_score.rangeBetween(Window.unboundedPreceding, 0)))
    # A team stands in the field of every team that scored as much as it or more.
    stood = F.sum(1 / F.col("field")).over(by_score.rangeBetween(0, Window.unboundedFollowing))
    sums = fields.withColumn("stood", stood).groupBy("team").agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum("stood").alias("stood"), F.first("strength").alias("strength")
    )
    # One win and one loss against an opponent of strength 1 keep every strength finite and above zero.
    expected = F.col("stood") + 2 / (F.col("strength") + 1)
    return sums.select("team", F.log((F.col("n_hours") + 1) / expected).alias("next"))


def _combined(weights: np.ndarray) -> Column:
    """The next guess: the last improvement, moved along earlier ones by ``weights``, by at most 2."""
    last = F.element_at("improved", -1)
    moves = [F.lit(float(w)) * (F.col("improved")[i + 1] - F.col("improved")[i]) for i, w in enumerate(weights)]
    guess = last - sum(moves, F.lit(0.0))
    return F.greatest(F.least(guess, last + 2), last - 2)


def _weights(state: DataFrame, n: int) -> tuple[np.ndarray, float]:
    """Weights that make the combined change of the last ``n`` rounds smallest, and the last round's largest change."""
    change = [F.col("improved")[i] - F.col("guessed")[i] for i in range(n)]
    moves = [after - before for before, after in zip(change, change[1:])]
    products = [F.sum(a * b) for i, a in enumerate(moves) for b in [*moves[i:], change[-1]]]
    row = state.agg(F.max(F.abs(change[-1])), *products).first()
    largest, values = row[0] or 0.0, iter(row[1:])
    gram, target = np.zeros((n - 1, n - 1)), np.zeros(n - 1)
    for i in range(n - 1):
        for j in range(i, n - 1):
            gram[i, j] = gram[j, i] = next(values) or 0.0
        target[i] = next(values) or 0.0
    ridge = 1e-12 * np.trace(gram) + 1e-300
    return np.linalg.solve(gram + ridge * np.eye(n - 1), target) if n > 1 else target, largest


def team_strength(hourly: DataFrame, tolerance: float = 1e-6, max_rounds: int = 500) -> DataFrame:
    """``(team, n_hours, strength)``: the strengths that make the hourly results most likely.

    ``hourly`` has one row per ``team`` and ``window_start`` with its
    ``total_score``. Each round passes over these rows once. Guesses from
    earlier rounds are combined (Anderson acceleration), which takes tens of
    rounds instead of thousands; only a few sums of products reach the driver.
    """
    contests = reliable_checkpoint(hourly.select("team", "window_start", "total_score").repartition("team"))
    teams = contests.groupBy("team").agg(F.count(F.lit(1)).alias("n_hours"))
    nothing = F.array().cast("array<double>")
    state = teams.select("team", "n_hours", F.lit(0.0).alias("now"), nothing.alias("guessed"), nothing.alias("improved"))
    n, before = 0, float("inf")
    for _ in range(max_rounds):
        kept = min(n, MEMORY)

        def with_latest(past: str, latest: str) -> Column:
            return F.concat(F.slice(past, n - kept + 1, kept), F.array(latest))

        state = reliable_checkpoint(
            state.join(_improved(contests, state), "team").select(
                "team", "n_hours", with_latest("guessed", "now").alias("guessed"), with_latest("improved", "next").alias("improved")
            )
        )
        n = kept + 1
        weights, largest = _weights(state, n)
        if largest <= tolerance:
            return state.select("team", "n_hours", F.exp(F.element_at("improved", -1)).alias("strength"))
        astray = largest > 10 * before
        # A combination that led astray is dropped: the last improvement alone is always a better guess.
        state = state.withColumn("now", F.element_at("improved", -1) if astray else _combined(weights))
        n, before = (0, float("inf")) if astray else (n, min(before, largest))
    raise NotConverged(f"strengths changed by {largest:.2g} after {max_rounds} rounds")

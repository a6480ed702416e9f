"""Leaderboards and per-team histories built on score totals.

Window functions here run over aggregated rows (one per team and hour, per
team and window, or per team and distinct total), never over raw events or
a team's users, so no partition holds more than a key's distinct hours or
distinct totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_ranked(totals: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Rows whose rank by ``total_score`` is at most ``n``; ties kept.

    rank = 1 + number of rows with a strictly larger total. Only the ``n``
    largest distinct totals can have such a rank, so those are found with a
    distributed top-n (each task keeps ``n`` candidates), ranked from their
    row counts, and joined back on the total. The joined side has at most
    ``n`` rows, so broadcasting it is safe at any scale.
    """
    per_total = totals.groupBy("total_score").agg(F.count(F.lit(1)).alias("n_rows"))
    top_totals = per_total.orderBy(F.col("total_score").desc()).limit(n)
    larger = Window.orderBy(F.col("total_score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top_totals.select(
        "total_score",
        (F.coalesce(F.sum("n_rows").over(larger), F.lit(0)) + 1).cast("int").alias("rank"),
    ).filter(F.col("rank") <= n)
    return totals.join(F.broadcast(ranked), "total_score").select("rank", key, "total_score")


def hourly_team_leaders(hourly: DataFrame) -> DataFrame:
    """For each hour, the team or teams with the largest total."""
    per_hour = Window.partitionBy("window_start")
    return (
        hourly.withColumn("hour_max", F.max("total_score").over(per_hour))
        .filter(F.col("total_score") == F.col("hour_max"))
        .select("window_start", "team", "total_score")
    )


def user_rank_in_team(events: DataFrame, chunk_points: int = 10_000) -> DataFrame:
    """Each user's total and rank within every team it scored for.

    rank = 1 + number of the team's users with a strictly larger total, so
    it depends only on how many users hold each total. A team's distinct
    totals are cut into chunks of ``chunk_points`` points, each ranked by a
    task of its own; a running sum over the team's chunks, one row each, adds
    the users above a chunk. The ranks are joined back on (team, total).
    """
    pairs = events.groupBy("team", "user").agg(F.sum("score").alias("total_score"))
    chunk = F.expr(f"total_score div {chunk_points}")
    histogram = pairs.groupBy("team", chunk.alias("chunk"), "total_score").agg(F.count(F.lit(1)).alias("n_users"))
    higher = Window.partitionBy("team", "chunk").orderBy(F.col("total_score").desc())
    within = histogram.withColumn("above_in_chunk", F.sum("n_users").over(higher.rowsBetween(Window.unboundedPreceding, -1)))
    chunks = within.groupBy("team", "chunk").agg(F.sum("n_users").alias("n_users"))
    higher_chunks = Window.partitionBy("team").orderBy(F.col("chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = chunks.select("team", "chunk", F.sum("n_users").over(higher_chunks).alias("above_chunk"))
    rank = 1 + F.coalesce("above_in_chunk", F.lit(0)) + F.coalesce("above_chunk", F.lit(0))
    ranks = within.join(above, ["team", "chunk"]).select("team", "total_score", rank.cast("int").alias("rank"))
    return pairs.join(ranks, ["team", "total_score"]).select("team", "user", "total_score", "rank")


def team_running_total(hourly: DataFrame) -> DataFrame:
    """Cumulative team score over its hours, in window order."""
    upto = Window.partitionBy("team").orderBy("window_start").rangeBetween(Window.unboundedPreceding, 0)
    return hourly.select("team", "window_start", "total_score", F.sum("total_score").over(upto).alias("running_total"))


def team_window_delta(hourly: DataFrame) -> DataFrame:
    """Change of each team's hourly total against its previous active hour."""
    by_time = Window.partitionBy("team").orderBy("window_start")
    return hourly.select(
        "team",
        "window_start",
        "total_score",
        F.lag("window_start").over(by_time).alias("prev_window_start"),
        (F.col("total_score") - F.lag("total_score").over(by_time)).alias("delta"),
    )


def team_window_outliers(hourly: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours whose total is more than ``threshold`` population deviations above the team's mean."""
    per_team = Window.partitionBy("team")
    stats = hourly.select(
        "team",
        "window_start",
        "total_score",
        F.avg("total_score").over(per_team).alias("mean"),
        F.stddev_pop("total_score").over(per_team).alias("sd"),
    )
    scored = stats.filter(F.col("sd") > 0).withColumn("z", (F.col("total_score") - F.col("mean")) / F.col("sd"))
    return scored.filter(F.col("z") > threshold).select("team", "window_start", "total_score", "z")


def team_window_share(team_windows: DataFrame) -> DataFrame:
    """Each team's share of all points scored in its window."""
    per_window = Window.partitionBy("window_start")
    with_total = team_windows.withColumn("window_total", F.sum("total_score").over(per_window))
    share = F.when(F.col("window_total") != 0, F.col("total_score") / F.col("window_total"))
    return with_total.select("team", "window_start", "total_score", "window_total", share.cast("double").alias("share"))

"""Approximate and sampled views of the events.

Sketch aggregates (HyperLogLog++ for distinct counts, the Greenwald-Khanna
summary behind ``percentile_approx``) merge partial states, so a team with a
third of all events is summarised in parallel before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestream.workspace import reliable_checkpoint

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error bound sits five standard deviations out.
DISTINCT_RSD = 0.01

# Size of a stored sketch, as a power of two: 2^14 registers give a relative standard deviation of 0.8%.
SKETCH_LG_K = 14

# Accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_per_team(events: DataFrame) -> DataFrame:
    return events.groupBy("team").agg(F.approx_count_distinct("user", DISTINCT_RSD).alias("n_users"))


def approx_distinct_users_hourly(events: DataFrame) -> DataFrame:
    sums = events.groupBy(F.window("event_time", "1 hour").alias("window")).agg(
        F.approx_count_distinct("user", DISTINCT_RSD).alias("n_users")
    )
    return sums.select(F.col("window.start").alias("window_start"), "n_users")


def approx_distinct_users_windowed(events: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Estimated distinct users per team and window; usable on a stream."""
    sums = events.groupBy(F.window("event_time", duration).alias("window"), "team").agg(
        F.approx_count_distinct("user", DISTINCT_RSD).alias("n_users")
    )
    return sums.select("team", F.col("window.start").alias("window_start"), "n_users")


def hourly_player_sketches(events: DataFrame) -> DataFrame:
    """One mergeable sketch of the distinct users per team and hour: ``(team, window_start, users)``."""
    # The sketch would skip an empty user name, so it is given the names' hashes.
    users = F.hll_sketch_agg(F.xxhash64("user"), F.lit(SKETCH_LG_K))
    sums = events.groupBy("team", F.window("event_time", "1 hour").alias("window")).agg(users.alias("users"))
    return sums.select("team", F.col("window.start").alias("window_start"), "users")


def users_in_last_hours(sketches: DataFrame, **hours: int) -> DataFrame:
    """For each hour with a stored sketch, the distinct users of all teams in the ``hours`` that end with it.

    ``hours`` maps names of result columns to lengths. A union counts nobody
    twice, so a long period is the union of two overlapping shorter ones, and
    the shorter ones double from step to step. A period of n hours thus costs
    about log2(n) unions per hour instead of n.
    """
    hour = (F.unix_seconds("window_start") / 3600).cast("bigint")
    spans = {1: sketches.groupBy(hour.alias("hour")).agg(F.hll_union_agg("users").alias("users"))}

    def joined(span: DataFrame, shift: int) -> DataFrame:
        ends = F.explode(F.array(F.col("hour"), F.col("hour") + shift)).alias("hour")
        return span.select(ends, "users").groupBy("hour").agg(F.hll_union_agg("users").alias("users"))

    result = spans[1].select("hour")
    for name, length in hours.items():
        reach = 1
        while reach * 2 <= length:
            if reach * 2 not in spans:
                spans[reach * 2] = reliable_checkpoint(joined(spans[reach], reach))
            reach *= 2
        whole = spans[reach] if reach == length else joined(spans[reach], length - reach)
        result = result.join(whole.select("hour", F.hll_sketch_estimate("users").alias(name)), "hour")
    return result.select(F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"), *hours)


def approx_score_quantiles(events: DataFrame) -> DataFrame:
    """Median and 90th percentile of scores per team."""
    q = F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY)
    return events.groupBy("team").agg(q.alias("q")).select(
        "team", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def top_users_by_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most events.

    Counts are exact: a per-user count is a partial aggregate, so it costs
    one shuffle of per-task counts, and the top ``n`` is a distributed
    top-n. Exact counts lie within any error bound a sketch would allow.
    """
    counts = events.groupBy("user").agg(F.count(F.lit(1)).alias("n_events"))
    return counts.orderBy(F.col("n_events").desc(), F.col("user")).limit(n)


def sample_rows(df: DataFrame, fraction: float, seed: int, *key: str) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a hash of the seed and the row's key, so the same seed
    keeps the same rows however the input is split into partitions, and the
    filter can run before any other work on the row.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    buckets = 1 << 40
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(buckets))
    return df.filter(u < F.lit(int(fraction * buckets)))

"""Window assignment at its boundaries, independent of the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scorestream.operators import scores

# (event ms, 1 hour start, 30 s start, 30 ms start, 30 ms start floored to seconds)
BOUNDARIES = [
    (-1, -3600000, -30000, -30, -1),
    (0, 0, 0, 0, 0),
    (29, 0, 0, 0, 0),
    (30, 0, 0, 30, 0),
    (1019, 0, 0, 990, 0),
    (1020, 0, 0, 1020, 1),
    (29999, 0, 0, 29970, 29),
    (30000, 0, 30000, 30000, 30),
    (3599999, 0, 3570000, 3599970, 3599),
    (3600000, 3600000, 3600000, 3600000, 3600),
]


def _events(spark):
    rows = [("T", i, ms) for i, (ms, *_rest) in enumerate(BOUNDARIES)]
    df = spark.createDataFrame(rows, "team string, score bigint, ms bigint")
    return df.withColumn("event_time", F.timestamp_millis("ms"))


def _starts(df):
    return {r.total_score: r.start for r in df.select("total_score", F.unix_millis("window_start").alias("start")).collect()}


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_window_starts(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        events = _events(spark)
        for column, duration, floor in ((1, scores.HOUR, False), (2, scores.THIRTY_SECONDS, False), (3, scores.THIRTY_MILLISECONDS, False)):
            for i, row in enumerate(BOUNDARIES):
                one = events.filter(F.col("score") == i)
                got = _starts(scores.team_scores(one, duration, floor))
                assert got == {i: row[column]}, (duration, row)
        for i, row in enumerate(BOUNDARIES):
            one = events.filter(F.col("score") == i)
            got = _starts(scores.team_scores(one, scores.THIRTY_MILLISECONDS, floor_seconds=True))
            assert got == {i: row[4] * 1000}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sliding_windows_match_brute_force(spark):
    # Made-up event times around pane edges, including negative ones.
    times = [-1, 0, 599_999, 600_000, 3_599_999, 3_600_000, 7_000_000, 123_456_789]
    rows = [("T" if i % 2 else "U", i + 1, ms) for i, ms in enumerate(times)]
    events = spark.createDataFrame(rows, "team string, score bigint, ms bigint").withColumn(
        "event_time", F.timestamp_millis("ms")
    )
    got = {
        (r.team, r.start): r.total_score
        for r in scores.sliding_team_scores(events).select("team", F.unix_millis("window_start").alias("start"), "total_score").collect()
    }
    expected: dict = {}
    for team, score, ms in rows:
        pane = ms - ms % 600_000
        for k in range(6):
            key = (team, pane - k * 600_000)
            expected[key] = expected.get(key, 0) + score
    assert got == expected

"""Export files delivered again replace their events and mend the totals."""

from __future__ import annotations

import pytest

from scorestream import schemas
from scorestream.operators import parsing, scores
from scorestream.plans.corrections import CorrectableScores
from scorestream.plans.run import JobRun
from scorestream.sinks.tables import ResultTable
from tests.compare import diff, spark_rows

HOUR_MS = 3_600_000
START_MS = 1_772_409_600_000


def _file(name: str, *events: tuple[str, str, int, int] | str) -> list[tuple[str, int, str]]:
    texts = [e if isinstance(e, str) else f"{e[0]},{e[1]},{e[2]}, {START_MS + e[3] * HOUR_MS}, time,id" for e in events]
    return [(name, number, text) for number, text in enumerate(texts, 1)]


# Made-up files; the second holds events of the first one's hours too.
FIRST = _file("out/20260302-00.csv", ("ann", "Red", 5, 0), ("ann", "Red", 5, 0), ("bo", "Blue", 7, 1), "junk")
SECOND = _file("out/20260303-00.csv", ("ann", "Red", 3, 0), ("cy", "Blue", 2, 24))
UNDATED = _file("late.csv", ("dee", "Red", 1, 1), ("ann", "Red", 4, 1))


def _assert_equal_to_a_rebuild(spark, tables: CorrectableScores, *files: list) -> None:
    lines = spark.createDataFrame(sum(files, []), schemas.SCORE_LINES)
    events = parsing.parse_events(lines, keep=("source_file",))
    assert not diff(spark_rows(tables.events.read().drop("file_day")), spark_rows(events))
    users = scores.format_user_scores(scores.sum_score_by_key(events, "user"))
    assert not diff(spark_rows(tables.user_scores.read()), spark_rows(users))
    hourly = scores.team_scores(parsing.timed_events(lines), scores.HOUR)
    assert not diff(spark_rows(tables.hourly_team_scores.read()), spark_rows(hourly))


def _load(spark, tables: CorrectableScores, *files: list) -> None:
    tables.load(spark.createDataFrame(sum(files, []), schemas.SCORE_LINES))


def test_tables_equal_a_rebuild_after_each_delivery(spark):
    tables = CorrectableScores(JobRun(spark, "corrections").table)
    _load(spark, tables, FIRST, SECOND, UNDATED)
    _assert_equal_to_a_rebuild(spark, tables, FIRST, SECOND, UNDATED)
    fewer = _file(FIRST[0][0], ("ann", "Red", 5, 0), ("eve", "Green", 9, 30))
    for _ in range(2):  # the same delivery once more changes nothing
        _load(spark, tables, fewer)
        _assert_equal_to_a_rebuild(spark, tables, fewer, SECOND, UNDATED)
    nothing_valid = _file(SECOND[0][0], "junk")
    _load(spark, tables, nothing_valid)
    _assert_equal_to_a_rebuild(spark, tables, fewer, nothing_valid, UNDATED)
    _load(spark, tables, SECOND)
    _assert_equal_to_a_rebuild(spark, tables, fewer, SECOND, UNDATED)
    tables.load(spark.createDataFrame([], schemas.SCORE_LINES))
    _assert_equal_to_a_rebuild(spark, tables, fewer, SECOND, UNDATED)


def test_a_failed_run_leaves_tables_readable_and_can_be_repeated(spark, monkeypatch):
    tables = CorrectableScores(JobRun(spark, "corrections").table)
    _load(spark, tables, FIRST, SECOND)
    before = spark_rows(tables.user_scores.read())
    corrected = _file(FIRST[0][0], ("bo", "Blue", 8, 1))

    def fail(self, df):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(ResultTable, "replace", fail)
        with pytest.raises(OSError):
            _load(spark, tables, corrected)
    assert not diff(spark_rows(tables.user_scores.read()), before)
    assert tables.events.read().count() == 3 and tables.hourly_team_scores.read().count() > 0
    _load(spark, tables, corrected)
    _assert_equal_to_a_rebuild(spark, tables, corrected, SECOND)

"""Each named query against its DuckDB reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from scorestream.plans import queries, reference_sql
from tests.compare import diff, duckdb_rows, spark_rows


def test_history_is_newest_first(spark, small_dir):
    starts = [r.window_start for r in queries.score_history_desc(spark, small_dir).collect()]
    assert starts == sorted(starts, reverse=True)


def test_read_game_events_refuses_both_or_neither(spark, small_dir):
    from scorestream.sources import tables
    from scorestream.sources.events import SourceChoiceError, read_game_events

    with pytest.raises(SourceChoiceError):
        read_game_events()
    with pytest.raises(SourceChoiceError):
        read_game_events(lines=tables.score_lines(spark, small_dir), messages=tables.score_messages(spark, small_dir))


@pytest.mark.parametrize("rows_per_batch", [10**7, 200])
def test_every_settled_score_has_its_plays(spark, small_dir, monkeypatch, rows_per_batch):
    from scorestream.streaming import source

    monkeypatch.setattr(source, "ROWS_PER_BATCH", rows_per_batch)
    _, expected = duckdb_rows(reference_sql.SCORES_WITH_PLAYS_SQL, small_dir)
    settled = max(row[3] for row in expected)
    found = [row for row in spark_rows(queries.scores_with_plays_stream(spark, small_dir)) if row[3] <= settled]
    assert expected and not diff(found, expected), diff(found, expected)

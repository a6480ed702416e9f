"""Queries whose reason column or approximation rules out plain reference SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorestream.plans import queries, reference_sql
from tests.compare import duckdb_rows


def test_quarantine_holds_exactly_the_rejected_lines(spark, odd_dir):
    rejected = {(r.source_file, r.line_no, r.value) for r in queries.quarantine_rejects(spark, odd_dir).collect()}
    _, all_lines = duckdb_rows("SELECT source_file, line_no, value FROM score_lines", odd_dir)
    _, accepted = duckdb_rows(reference_sql.PARSED_EVENTS_SQL, odd_dir)
    accepted_keys = {(f, n) for f, n, *_ in accepted}
    assert rejected == {(f, n, v) for f, n, v in all_lines if (f, n) not in accepted_keys}
    assert all(r.reason for r in queries.quarantine_rejects(spark, odd_dir).collect())


def test_stream_quarantine_holds_exactly_the_unusable_messages(spark, odd_dir):
    got = sorted((r.message_id, r.value) for r in queries.stream_quarantine(spark, odd_dir).collect())
    sql = reference_sql.with_ctes(reference_sql.LINES_CTE, reference_sql.MESSAGES_CTE) + """
SELECT message_id, value FROM mparsed
WHERE NOT (ok AND attr_ms BETWEEN -62135596800000 AND 253402300799999) OR attr_ms IS NULL"""
    _, expected = duckdb_rows(sql, odd_dir)
    assert got == sorted(expected)


def test_stream_distinct_users_cover_closed_hours_within_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {(r.team, r.window_start): r.n_users for r in queries.approx_distinct_users_stream(spark, data_dir).collect()}
    sql = reference_sql.with_ctes(reference_sql.LINES_CTE, reference_sql.MESSAGES_CTE) + """
SELECT team, make_timestamp((attr_ms - (((attr_ms % 3600000) + 3600000) % 3600000)) * 1000) AS w,
       count(DISTINCT "user") AS n
FROM mvalid GROUP BY ALL
HAVING max(attr_ms - (((attr_ms % 3600000) + 3600000) % 3600000)) + 3600000 <= (SELECT watermark FROM mclose)"""
    _, exact = duckdb_rows(sql, data_dir)
    exact_map = {(t, w): n for t, w, n in exact}
    assert got.keys() == exact_map.keys()
    assert all(abs(got[k] - n) <= max(0.05 * n, 2) for k, n in exact_map.items())


def test_zero_delay_stream_emits_only_windows_that_hold_events(spark, small_dir):
    emitted = queries.team_scores_stream_no_lateness(spark, small_dir)
    keys = emitted.select("team", "window_start")
    assert keys.count() == keys.distinct().count()
    _, batch_rows = duckdb_rows(reference_sql.STREAM_ALL_THIRTY_SECOND_TEAM_TOTALS_SQL, small_dir)
    batch_keys = {(t, w) for t, _, w in batch_rows}
    got_keys = {(r.team, r.window_start) for r in keys.collect()}
    assert got_keys <= batch_keys and got_keys
    # With no allowed lateness the emitted windows are all closed by the newest event time.
    newest = emitted.agg(F.max("window_start")).first()[0]
    assert newest <= max(w for _, w in batch_keys)

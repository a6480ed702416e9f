"""Result tables: append, schema refusal, atomic replace, merge, partition overwrite."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from scorestream import schemas
from scorestream.plans.incremental import IncrementalUserTotals
from scorestream.sinks.tables import ResultTable


def _table(spark, scratch, schema=schemas.USER_SCORES, partition_by=()):
    return ResultTable(spark, f"default.t_{uuid.uuid4().hex[:8]}", schema, f"{scratch}/t", partition_by)


def _totals(spark, rows):
    return spark.createDataFrame(rows, schemas.USER_SCORES)


def test_append_twice_then_replace(spark, scratch):
    table = _table(spark, scratch)
    rows = [(5, "a"), (7, "b")]
    table.append(_totals(spark, rows))
    table.append(_totals(spark, rows))
    assert sorted(table.read().collect()) == sorted(rows * 2)
    table.replace(_totals(spark, rows))
    assert sorted(table.read().collect()) == sorted(rows)


@pytest.mark.parametrize(
    "ddl",
    [
        "user string, total_score bigint",
        "total_score int, user string",
        "total_score bigint, user string, extra string",
        "total_score bigint, name string",
    ],
)
def test_other_schemas_are_refused(spark, scratch, ddl):
    table = _table(spark, scratch)
    table.append(_totals(spark, [(1, "a")]))
    wrong = spark.createDataFrame([], ddl)
    with pytest.raises(schemas.SchemaMismatch):
        table.append(wrong)
    assert table.read().count() == 1


def test_failed_replace_keeps_previous_version(spark, scratch):
    table = _table(spark, scratch)
    table.append(_totals(spark, [(1, "a")]))
    failing = _totals(spark, [(1, "a")]).select(
        (F.col("total_score") / F.lit(0)).cast("bigint").alias("total_score"), "user"
    )
    with pytest.raises(Exception):
        table.replace(failing)
    assert table.read().collect() == [(1, "a")]


def test_merge_replaces_every_stored_row_of_a_key(spark, scratch):
    table = _table(spark, scratch, schemas.TEAM_SCORES)
    ts = spark.sql("SELECT TIMESTAMP '2026-03-04 12:00:00' AS t").first().t
    stored = [("A", 1, ts), ("A", 2, ts), ("B", 3, ts), ("B", 3, ts)]
    table.replace(spark.createDataFrame(stored, schemas.TEAM_SCORES))
    table.merge(spark.createDataFrame([("A", 10, ts), ("C", 4, ts)], schemas.TEAM_SCORES), ["team", "window_start"])
    assert sorted(r.total_score for r in table.read().collect()) == [3, 3, 4, 10]


def test_partition_overwrite_touches_only_present_partitions(spark, scratch):
    schema = schemas.declare(("n", schemas.LONG), ("day", schemas.STRING))
    table = _table(spark, scratch, schema, partition_by=("day",))
    table.overwrite_partitions(spark.createDataFrame([(1, "d1"), (2, "d2")], schema))
    table.overwrite_partitions(spark.createDataFrame([(3, "d2")], schema))
    assert sorted(table.read().collect()) == [(1, "d1"), (3, "d2")]


def test_incremental_merge_skips_a_file_merged_twice(spark, scratch):
    # Made-up export lines of two hourly files.
    lines = spark.createDataFrame(
        [("x/scores-20260301-00.csv", 1, "a,T,1, 0, t"), ("x/scores-20260301-01.csv", 1, "a,T,2, 0, t"),
         ("x/scores-20260301-01.csv", 2, "b,T,5, 0, t")],
        schemas.SCORE_LINES,
    )
    totals = IncrementalUserTotals(spark, f"default.inc_{uuid.uuid4().hex[:8]}", f"{scratch}/inc")
    totals.start(lines.filter(F.col("source_file").endswith("-00.csv")))
    totals.merge_new_files(lines)
    totals.merge_new_files(lines)
    assert sorted(totals.totals().collect()) == [(3, "a"), (5, "b")]


def test_partition_merge_rewrites_only_touched_partitions(spark, scratch):
    schema = schemas.declare(("k", schemas.STRING), ("n", schemas.LONG), ("day", schemas.STRING))
    table = _table(spark, scratch, schema, partition_by=("day",))
    table.overwrite_partitions(spark.createDataFrame([("a", 1, "d1"), ("b", 2, "d1"), ("a", 3, "d2")], schema))
    updates = spark.createDataFrame([("a", 10, "d1"), ("c", 4, "d1")], schema)
    table.merge_partitions(updates, ["k", "day"], f"{scratch}/staging-1")
    table.merge_partitions(updates, ["k", "day"], f"{scratch}/staging-2")
    assert sorted(table.read().collect()) == [("a", 3, "d2"), ("a", 10, "d1"), ("b", 2, "d1"), ("c", 4, "d1")]


def test_reloaded_dates_do_not_double_their_rejects(spark, small_dir, scratch):
    from scorestream.plans import batch
    from scorestream.sources import tables

    suffix = uuid.uuid4().hex[:8]
    events = ResultTable(spark, f"default.ed_{suffix}", schemas.EVENTS_BY_DATE, f"{scratch}/events", ("event_date",))
    rejects = ResultTable(spark, f"default.er_{suffix}", schemas.LINE_REJECTS, f"{scratch}/rejects")
    lines = tables.score_lines(spark, small_dir)
    batch.import_events_by_date(lines, events, rejects)
    before = events.read().count(), rejects.read().count()
    assert before[1] > 0
    batch.import_events_by_date(lines, events, rejects)
    assert (events.read().count(), rejects.read().count()) == before
    # A file that comes again without bad lines has none left.
    name = rejects.read().first().source_file
    own = lines.filter(F.col("source_file") == name)
    rejects.merge(rejects.read().limit(0), ["source_file"], covered=own)
    assert rejects.read().filter(F.col("source_file") == name).count() == 0

"""Late data, watermarks and restarts of the streaming team totals."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from scorestream import schemas
from scorestream.streaming import jobs as streams
from scorestream.streaming.source import read_message_stream

# Each landed file is one micro-batch, as in a replay.
REPLAY_FILES_PER_BATCH = 1

BASE_MS = 1704067200000  # 2024-01-01T00:00:00Z

# Files of (seconds after BASE_MS, score). The event time is in the attribute;
# the payload carries timestamp 0 to show that the attribute is used.
FILES = [[(5, 1), (40, 2)], [(41, 4), (10, 8)], [(12, 16), (35, 32)], [(95, 64)]]
SENTINEL = [(9999, 0)]


def _messages(spark, events, first_id, malformed=False):
    rows = []
    for i, (sec, score) in enumerate(events):
        ms = BASE_MS + sec * 1000
        attrs = {"timestamp": "not-a-number" if malformed else str(ms), "unique_id": f"e{first_id + i}_event"}
        payload = f"u1,T,{score}, 0, 1970-01-01 00:00:00.000,e{first_id + i}"
        rows.append((str(first_id + i), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), payload, attrs))
    return spark.createDataFrame(rows, schemas.SCORE_MESSAGES)


def _land(spark, landing, files, first_id=0, malformed_last=False):
    for n, events in enumerate(files):
        malformed = malformed_last and n == len(files) - 1
        _messages(spark, events, first_id + 10 * n, malformed).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.02)


def _results(spark, root):
    from scorestream.sinks.tables import ResultTable

    name = "default.s_" + os.path.basename(root).replace("-", "_")
    return ResultTable(spark, name, schemas.TEAM_SCORES, f"{root}/out")


def _run(spark, root, delay):
    plan = streams.windowed_team_scores_plan(read_message_stream(spark, f"{root}/landing", REPLAY_FILES_PER_BATCH), "30 seconds", delay)
    results = _results(spark, root)
    streams.append_stream(plan, results, f"{root}/ckpt")
    out = results.read()
    rows = out.select(((F.unix_millis("window_start") - BASE_MS) / 1000).cast("int").alias("s"), "total_score").collect()
    return sorted((r.s, r.total_score) for r in rows)


def test_zero_delay_drops_late_rows_of_closed_windows(spark, scratch):
    _land(spark, f"{scratch}/landing", FILES)
    assert _run(spark, scratch, "0 seconds") == [(0, 9), (30, 38)]
    # A restart from the same checkpoint adds nothing.
    assert _run(spark, scratch, "0 seconds") == [(0, 9), (30, 38)]


def test_sentinel_closes_last_window(spark, scratch):
    _land(spark, f"{scratch}/landing", FILES + [SENTINEL])
    assert _run(spark, scratch, "0 seconds") == [(0, 9), (30, 38), (90, 64)]


def test_malformed_sentinel_does_not_advance_watermark(spark, scratch):
    _land(spark, f"{scratch}/landing", FILES + [SENTINEL], malformed_last=True)
    assert _run(spark, scratch, "0 seconds") == [(0, 9), (30, 38)]


def test_ten_minute_delay_keeps_every_event(spark, scratch):
    _land(spark, f"{scratch}/landing", FILES + [SENTINEL])
    assert _run(spark, scratch, "10 minutes") == [(0, 25), (30, 38), (90, 64)]


def test_restart_midway_writes_each_window_once(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, FILES[:2])
    first = _run(spark, scratch, "10 minutes")
    assert first == []
    _land(spark, landing, FILES[2:] + [SENTINEL], first_id=100)
    assert _run(spark, scratch, "10 minutes") == [(0, 25), (30, 38), (90, 64)]
    assert os.path.isdir(f"{scratch}/ckpt/offsets")


def test_update_log_resolves_latest_values_and_replays_idempotently(spark, scratch):
    import uuid

    from scorestream.sinks.tables import ResultTable

    table = ResultTable(
        spark, f"default.log_{uuid.uuid4().hex[:8]}", streams.USER_TOTAL_UPDATES, f"{scratch}/log", ("batch_id",)
    )
    log = streams.KeyedUpdateLog(table, ["user"])
    log.write_batch(spark.createDataFrame([(5, "a"), (1, "b")], schemas.USER_SCORES), 0)
    log.write_batch(spark.createDataFrame([(7, "a")], schemas.USER_SCORES), 1)
    log.write_batch(spark.createDataFrame([(7, "a")], schemas.USER_SCORES), 1)
    assert sorted((r.user, r.total_score) for r in log.current().collect()) == [("a", 7), ("b", 1)]


def test_update_log_compaction_keeps_the_same_answer(spark, scratch):
    import uuid

    from scorestream.sinks.tables import ResultTable

    suffix = uuid.uuid4().hex[:8]
    table = ResultTable(spark, f"default.clog_{suffix}", streams.USER_TOTAL_UPDATES, f"{scratch}/log", ("batch_id",))
    base = ResultTable(spark, f"default.cbase_{suffix}", streams.USER_TOTAL_UPDATES, f"{scratch}/base")
    log = streams.KeyedUpdateLog(table, ["user"], base)
    log.write_batch(spark.createDataFrame([(5, "a"), (1, "b")], schemas.USER_SCORES), 0)
    log.write_batch(spark.createDataFrame([(7, "a")], schemas.USER_SCORES), 1)
    log.compact()
    log.write_batch(spark.createDataFrame([(4, "b"), (2, "c")], schemas.USER_SCORES), 2)
    expected = [("a", 7), ("b", 4), ("c", 2)]
    assert sorted((r.user, r.total_score) for r in log.current().collect()) == expected
    log.compact()
    assert sorted((r.user, r.total_score) for r in log.current().collect()) == expected
    assert sorted((r.user, r.total_score) for r in base.read().collect()) == expected
    assert table.read().count() == 0


def test_published_totals_are_complete_after_each_batch(spark, scratch):
    import uuid

    from scorestream.sinks.tables import ResultTable

    suffix = uuid.uuid4().hex[:8]
    table = ResultTable(spark, f"default.ulog_{suffix}", streams.USER_TOTAL_UPDATES, f"{scratch}/log", ("batch_id",))
    base = ResultTable(spark, f"default.ubase_{suffix}", streams.USER_TOTAL_UPDATES, f"{scratch}/base")
    log = streams.KeyedUpdateLog(table, ["user"], base)
    log.publish(f"default.totals_{suffix}")
    # Made-up lines: the second part changes one user and adds another.
    parts = [["a,T,5, 0, x", "b,T,1, 0, x"], ["a,T,2, 0, x", "c,T,4, 0, x"], ["b,T,3, 0, x"]]
    expected = [[("a", 5), ("b", 1)], [("a", 7), ("b", 1), ("c", 4)], [("a", 7), ("b", 4), ("c", 4)]]
    sent = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for n, (lines, totals) in enumerate(zip(parts, expected)):
        rows = [(f"{n}-{i}", sent, line, {"timestamp": str(BASE_MS)}) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, schemas.SCORE_MESSAGES).write.mode("append").parquet(f"{scratch}/landing")
        stream = read_message_stream(spark, f"{scratch}/landing")
        streams.user_totals_stream(stream, log, f"{scratch}/ckpt", compact_every=2)
        published = spark.table(f"default.totals_{suffix}").collect()
        assert sorted((r.user, r.total_score) for r in published) == totals


def test_running_stream_picks_up_messages_until_it_is_stopped(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, FILES[:1])
    plan = streams.windowed_team_scores_plan(read_message_stream(spark, landing), "30 seconds", "10 minutes")
    results = _results(spark, scratch)
    query = streams.start_append(plan, results, f"{scratch}/ckpt", {"processingTime": "0 seconds"})
    try:
        query.processAllAvailable()
        assert query.isActive and results.read().count() == 0
        _land(spark, landing, FILES[1:] + [SENTINEL], first_id=100)
        query.processAllAvailable()
        assert query.isActive
        assert sorted(r.total_score for r in results.read().collect()) == [25, 38, 64]
    finally:
        query.stop()
    assert not query.isActive


def test_interrupted_stream_ends_like_an_uninterrupted_one(spark, small_dir):
    from scorestream.plans import queries

    resumed = queries.team_scores_stream_resume(spark, small_dir).collect()
    assert sorted(resumed) == sorted(queries.team_scores_stream(spark, small_dir).collect())


def test_json_landing_files_stream_like_parquet(spark, small_dir, scratch):
    from scorestream.sources import tables

    stored = tables.score_messages(spark, small_dir)
    stored.coalesce(1).write.json(f"{scratch}/landing")
    plan = streams.windowed_team_scores_plan(
        read_message_stream(spark, f"{scratch}/landing", 1, file_format="json"), "30 seconds", "10 minutes"
    )
    results = _results(spark, scratch)
    streams.append_stream(plan, results, f"{scratch}/ckpt")
    batch = streams.windowed_team_scores_plan(stored, "30 seconds", "10 minutes")
    assert results.read().count() > 0
    assert results.read().count() <= batch.count()


def test_stream_load_and_counters_survive_a_restart(spark, small_dir, scratch):
    import uuid

    from scorestream.operators import messages as msg
    from scorestream.operators import parsing
    from scorestream.sinks.tables import ResultTable
    from scorestream.sources import tables
    from scorestream.streaming.source import arrival_parts, land_messages

    stored = tables.score_messages(spark, small_dir)
    parts = arrival_parts(stored, "publish_time", 2)
    landing = f"{scratch}/landing"
    suffix = uuid.uuid4().hex[:8]
    events = ResultTable(spark, f"default.ev_{suffix}", schemas.TIMED_EVENTS, f"{scratch}/events")
    counters = ResultTable(
        spark, f"default.pm_{suffix}", streams.BATCH_PARSE_METRICS, f"{scratch}/metrics", ("batch_id",)
    )
    for part in parts:
        land_messages(part, landing)
        streams.run_together(streams.start_import(read_message_stream(spark, landing, REPLAY_FILES_PER_BATCH), events, f"{scratch}/ck-events"))
        streams.parse_metrics_stream(read_message_stream(spark, landing, REPLAY_FILES_PER_BATCH), counters, f"{scratch}/ck-metrics")
    expected_events = sorted(msg.timed_message_events(stored).collect())
    assert sorted(events.read().collect()) == expected_events
    exact = parsing.parse_metrics(stored).first()
    assert streams.total_parse_metrics(counters).first() == (exact.ParsedRecords, exact.ParseErrors)


@pytest.mark.parametrize(
    "job",
    [
        "team_scores_stream",
        "hourly_team_scores_stream",
        "team_scores_stream_deduped",
        "approx_distinct_users_stream",
        "team_scores_stream_upsert",
        "user_scores_stream",
        "import_messages_stream",
        "stream_parse_metrics",
        "stream_quarantine",
        "team_scores_late_corrections",
    ],
)
def test_bounded_batches_give_the_same_result(spark, small_dir, monkeypatch, job):
    from scorestream.plans import queries
    from scorestream.streaming import source

    whole = getattr(queries, job)(spark, small_dir).collect()
    monkeypatch.setattr(source, "ROWS_PER_BATCH", 200)
    assert sorted(getattr(queries, job)(spark, small_dir).collect(), key=repr) == sorted(whole, key=repr)


def test_stream_continues_the_history_at_the_cutover(spark, scratch):
    import uuid

    from scorestream.sinks.tables import ResultTable

    def moment(seconds):
        return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)

    history = spark.createDataFrame([("T", 7, moment(5)), ("T", 1, moment(29)), ("T", 9, moment(31))], "team string, score long, event_time timestamp")
    name = f"default.cut_{uuid.uuid4().hex[:8]}"
    table = ResultTable(spark, name, streams.TEAM_SCORES_BY_DAY, f"{scratch}/out", ("window_date",))

    def load():
        streams.load_team_history(history, table, f"{scratch}/staging", moment(30), "30 seconds")

    def run():
        stream = read_message_stream(spark, f"{scratch}/landing", REPLAY_FILES_PER_BATCH)
        args = (f"{scratch}/ckpt", f"{scratch}/staging", moment(30), "30 seconds", "10 minutes")
        streams.continue_team_scores(stream, table, *args)
        return sorted((r.window_start.second, r.total_score) for r in table.read().collect())

    load()
    _land(spark, f"{scratch}/landing", FILES[:3])
    assert run() == [(0, 8)]
    _land(spark, f"{scratch}/landing", FILES[3:] + [SENTINEL], first_id=100)
    closed = [(0, 8), (30, 38), (30, 64)]
    assert run() == closed
    # Loading the history again and restarting the stream change nothing.
    load()
    assert run() == closed


def test_scores_meet_only_the_plays_around_them(spark, scratch, capsys):
    import uuid

    from scorestream.sinks.tables import ResultTable
    from scorestream.streaming import score_plays

    lead = score_plays.MAX_LEAD_MS
    # The start of a stretch of time, so that plays lie on both sides of it.
    edge = BASE_MS // (4 * (lead + 1)) * 4 * (lead + 1)
    end = edge + 86_400_000
    # Made-up scores and plays of one player, then one of each that lets the stream forget them.
    scored = {"a": edge, "b": edge + lead, "c": edge - lead - 2, "end": end}
    played = {"p0": edge, "p1": edge - 1, "p2": edge - lead, "p3": edge - lead - 1, "p4": edge + lead + 1, "end": end + 1}
    sent = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(name, sent, f"u,T,1, 0, x,{name}", {"timestamp": str(ms)}) for name, ms in scored.items()]
    spark.createDataFrame(rows, schemas.SCORE_MESSAGES).write.parquet(f"{scratch}/landing")
    plays = spark.createDataFrame([(name, "u", ms) for name, ms in played.items()], "unique_id string, user string, play_timestamp long")
    plays.write.parquet(f"{scratch}/plays")
    joined = score_plays.scores_with_plays(
        read_message_stream(spark, f"{scratch}/landing"), spark.readStream.schema(plays.schema).parquet(f"{scratch}/plays")
    )
    joined.explain()
    (join,) = [line for line in capsys.readouterr().out.splitlines() if "StreamingSymmetricHashJoin" in line]
    assert "stretch" in join.split("]")[0]
    table = ResultTable(spark, f"default.sp_{uuid.uuid4().hex[:8]}", score_plays.SCORE_PLAYS, f"{scratch}/out")
    streams.append_stream(joined, table, f"{scratch}/ckpt")
    found = sorted((r.message_id, r.play_id or "", r.lead_ms) for r in table.read().collect())
    assert found == [("a", "p0", 0), ("a", "p1", 1), ("a", "p2", lead), ("b", "p0", lead), ("c", "", None)]


def test_windows_are_published_once_by_the_clock_without_python(spark, scratch, capsys):
    import uuid

    from scorestream.sinks.tables import ResultTable
    from scorestream.streaming import late_scores

    # (published, happened, score) in seconds. The second message is sent before its window begins,
    # the fourth as its window ends, and the last, a late one, moves the clock.
    files = [[(5, 1, 1), (6, 65, 2)], [(29, 2, 4), (30, 3, 8)], [(31, 31, 16), (59, 30, 32)], [(89, 60, 64)], [(95, 10, 128)]]
    for n, sent in enumerate(files):
        rows = [
            (f"{n}-{i}", dt.datetime.fromtimestamp(BASE_MS / 1000 + at, dt.timezone.utc), f"u,T,{score}, 0, x", {"timestamp": str(BASE_MS + event * 1000)})
            for i, (at, event, score) in enumerate(sent)
        ]
        spark.createDataFrame(rows, schemas.SCORE_MESSAGES).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        time.sleep(0.02)
    stream = read_message_stream(spark, f"{scratch}/landing", REPLAY_FILES_PER_BATCH)
    late_scores.on_time_scores(stream, 30_000).explain()
    assert "Pandas" not in capsys.readouterr().out
    suffix = uuid.uuid4().hex[:8]
    on_time = ResultTable(spark, f"default.ot_{suffix}", late_scores.ON_TIME_SCORES, f"{scratch}/on_time")
    late = ResultTable(spark, f"default.lt_{suffix}", late_scores.LATE_SCORES, f"{scratch}/late")
    for _ in range(2):
        late_scores.publish_with_corrections(stream, on_time, late, f"{scratch}/ckpt")
        published = sorted((int(r.window_start.timestamp() - BASE_MS / 1000), r.on_time_score) for r in on_time.read().collect())
        assert published == [(0, 5), (30, 48), (60, 66)]
        assert sorted(r.score for r in late.read().collect()) == [8, 128]

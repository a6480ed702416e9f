"""Structured Streaming jobs over the message stream.

Each job is a streaming DataFrame plan plus a sink and a checkpoint. The
plans reuse the batch operators unchanged; only the source, the watermark
and the sink differ. Every sink is exactly-once across restarts: appends go
to declared catalog tables through the file sink, which commits through its
metadata log, and ``foreachBatch`` sinks are idempotent per batch id.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorestream import schemas
from scorestream.operators import messages as msg
from scorestream.operators import parsing, scores
from scorestream.operators.approx import approx_distinct_users_windowed
from scorestream.operators.dedupe import dedupe_message_stream
from scorestream.schemas import require_schema
from scorestream.sinks.tables import ResultTable

# Watermark delay that keeps every late event of the feed (events arrive at
# most 10 minutes behind the newest one).
LOSSLESS_DELAY = "10 minutes"


# Process what has landed, then stop. A job that keeps running passes e.g. {"processingTime": "1 minute"}.
UNTIL_CAUGHT_UP = {"availableNow": True}


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _table_sink(df: DataFrame, table: ResultTable, checkpoint: str, trigger: dict = UNTIL_CAUGHT_UP) -> StreamingQuery:
    """Start appending a stream to a declared catalog table.

    The table is created first if missing; its location then holds the file
    sink's commit log, so batch readers of the table see only committed
    micro-batches.
    """
    require_schema(df, table.schema)
    table.create_if_missing()
    return (
        df.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .toTable(table.name)
    )


# -- plans -----------------------------------------------------------------


def windowed_team_scores_plan(messages: DataFrame, duration: str, delay: str) -> DataFrame:
    """Team totals per tumbling window, emitted once the watermark passes the window end."""
    events = msg.timed_message_events(messages).withWatermark("event_time", delay)
    return scores.team_scores(events, duration)


def deduped_team_scores_plan(messages: DataFrame, duration: str, delay: str) -> DataFrame:
    """Team totals that count each published event once despite redelivery and retries."""
    events = msg.timed_message_events(messages, keep=("message_id", "attributes"))
    events = events.withColumn("unique_id", msg.attribute(msg.UNIQUE_ID_ATTRIBUTE))
    unique = dedupe_message_stream(events, delay)
    return scores.team_scores(unique, duration)


def approx_distinct_users_plan(messages: DataFrame, duration: str, delay: str) -> DataFrame:
    events = msg.timed_message_events(messages).withWatermark("event_time", delay)
    return approx_distinct_users_windowed(events, duration)


# -- jobs ------------------------------------------------------------------


def start_append(
    plan: DataFrame, table: ResultTable, checkpoint: str, trigger: dict = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Start appending a plan's output to ``table``; the trigger decides whether it ever stops by itself."""
    return _table_sink(plan, table, checkpoint, trigger)


def run_together(*queries: StreamingQuery) -> None:
    """Wait for several started queries, which run side by side on the cluster."""
    for query in queries:
        run_until_caught_up(query)


def append_stream(plan: DataFrame, table: ResultTable, checkpoint: str) -> None:
    """Append a plan's output to ``table`` until the landed input is consumed."""
    run_until_caught_up(start_append(plan, table, checkpoint))


def start_quarantine(messages: DataFrame, table: ResultTable, checkpoint: str) -> StreamingQuery:
    """Start appending every unusable message, with its reason, to a quarantine table."""
    return _table_sink(msg.message_rejects(messages), table, checkpoint)


def quarantine_stream(messages: DataFrame, table: ResultTable, checkpoint: str) -> None:
    """Append every unusable message, with its reason, to a quarantine table."""
    run_until_caught_up(start_quarantine(messages, table, checkpoint))


def start_import(messages: DataFrame, table: ResultTable, checkpoint: str) -> StreamingQuery:
    """Start appending usable messages as typed, timed events; nothing is dropped by lateness."""
    events = msg.timed_message_events(messages)
    return _table_sink(schemas.conform(events, schemas.TIMED_EVENTS), table, checkpoint)


def load_new_files(lines: DataFrame, events: ResultTable, rejects: ResultTable, checkpoint: str) -> None:
    """Append the events of export files that have landed since the last run, and set their other lines aside.

    ``lines`` is a stream of ``(source_file, value)``. The checkpoint remembers
    which files are loaded. Both tables commit whole micro-batches, so a run
    that failed is made good by the next one, without loss or duplicates.
    """
    parsed = parsing.with_parsed_fields(lines)
    loaded = parsed.filter(parsing.is_parsed()).select(*schemas.FILE_EVENTS.names)
    bad = parsed.filter(~parsing.is_parsed()).select("source_file", "value", F.col("parse_error").alias("reason"))
    run_together(
        start_append(loaded, events, f"{checkpoint}/events"), start_append(bad, rejects, f"{checkpoint}/rejects")
    )


def foreach_batch_stream(
    plan: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], mode: str = "update"
) -> None:
    query = (
        plan.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


# Team window totals stored by UTC date of the window, so a micro-batch
# rewrites only the days it touches.
TEAM_SCORES_BY_DAY = schemas.declare(
    *[(f.name, f.dataType) for f in schemas.TEAM_SCORES.fields], ("window_date", schemas.DATE)
)


def with_window_date(team_scores: DataFrame) -> DataFrame:
    day = F.date_from_unix_date(F.floor(F.unix_seconds("window_start") / F.lit(86_400)).cast("int"))
    return team_scores.select(*schemas.TEAM_SCORES.names, day.alias("window_date"))


def upsert_team_scores_stream(
    messages: DataFrame, table: ResultTable, checkpoint: str, staging_root: str, duration: str, delay: str
) -> None:
    """Keep a table keyed by (team, window_start) current, open windows included.

    Update mode emits the full new total of every window a batch touched;
    merging it replaces the stored total, so replaying a batch after a
    failure writes the same values again. The table is partitioned by the
    window's date and each batch rewrites only the dates it touched.
    """
    plan = windowed_team_scores_plan(messages, duration, delay)

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = with_window_date(schemas.conform(batch, schemas.TEAM_SCORES))
        table.merge_partitions(updates, ["team", "window_start"], f"{staging_root}/batch-{batch_id}-{uuid.uuid4().hex[:8]}")

    foreach_batch_stream(plan, checkpoint, merge, mode="update")


def load_team_history(events: DataFrame, table: ResultTable, staging_root: str, cutover: dt.datetime, duration: str) -> None:
    """Put the team totals of all windows before ``cutover`` into a table that a stream continues from there.

    Totals are merged by team and window, so loading the history again, even
    while the stream runs, changes nothing.
    """
    history = scores.team_scores(events.filter(F.col("event_time") < F.lit(cutover)), duration)
    table.merge_partitions(with_window_date(history), ["team", "window_start"], f"{staging_root}/history-{uuid.uuid4().hex[:8]}")


def continue_team_scores(
    messages: DataFrame, table: ResultTable, checkpoint: str, staging_root: str, cutover: dt.datetime, duration: str, delay: str
) -> None:
    """Add each window from ``cutover`` on to ``table`` once the watermark has closed it.

    Files added by a batch job are invisible in a folder that a stream's file
    sink commits to, so each micro-batch is merged by team and window instead.
    A batch that is replayed after a failure writes the same rows again.
    Messages before the cutover add to no total, but still move the watermark.
    """
    closed = windowed_team_scores_plan(messages, duration, delay).filter(F.col("window_start") >= F.lit(cutover))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = with_window_date(schemas.conform(batch, schemas.TEAM_SCORES))
        table.merge_partitions(rows, ["team", "window_start"], f"{staging_root}/batch-{batch_id}-{uuid.uuid4().hex[:8]}")

    foreach_batch_stream(closed, checkpoint, merge, mode="append")


class KeyedUpdateLog:
    """Latest values per key, kept as a log of per-batch updates plus a compacted base.

    Each micro-batch writes only the rows it changed into its own
    ``batch_id`` partition, overwriting that partition if the batch is
    replayed, so a batch costs what it changed rather than the whole table.
    Readers resolve the current value of every key as its entry from the
    highest batch; ``max_by`` is a partial aggregate, so that read spreads
    over the cluster. ``compact`` folds everything resolved so far into the
    base table (replaced atomically) and starts an empty log. ``publish``
    offers the current values to other readers as a view.
    """

    def __init__(self, table: ResultTable, keys: list[str], base: ResultTable | None = None) -> None:
        if table.partition_by != ("batch_id",):
            raise ValueError("the update log must be partitioned by batch_id")
        self.table = table
        self.keys = keys
        self.base = base
        self.values = [n for n in table.schema.names if n not in keys and n != "batch_id"]

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        stamped = updates.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self.table.overwrite_partitions(stamped.select(*self.table.schema.names))

    def _compacted_through(self) -> int | None:
        if self.base is None or not self.base.exists():
            return None
        return self.base.read().agg(F.max("batch_id")).first()[0]

    def _entries(self) -> DataFrame:
        log = self.table.read()
        through = self._compacted_through()
        if through is None:
            return log
        return self.base.read().unionByName(log.filter(F.col("batch_id") > F.lit(through)))

    def current(self) -> DataFrame:
        latest = F.max_by(F.struct(*self.values), F.col("batch_id")).alias("latest")
        resolved = self._entries().groupBy(*self.keys).agg(latest)
        return resolved.select(*self.keys, *[F.col(f"latest.{v}").alias(v) for v in self.values])

    def compact(self) -> None:
        """Replace the base with every key's latest entry, stamped with the newest batch."""
        if self.base is None:
            raise ValueError("no base table to compact into")
        latest = F.max_by(F.struct(*self.values), F.col("batch_id")).alias("latest")
        entries = self._entries()
        through = entries.agg(F.max("batch_id")).first()[0]
        if through is None:
            return
        resolved = entries.groupBy(*self.keys).agg(latest).select(
            *self.keys, *[F.col(f"latest.{v}").alias(v) for v in self.values]
        )
        stamped = resolved.withColumn("batch_id", F.lit(through).cast("bigint"))
        self.base.replace(stamped.select(*self.base.schema.names))
        log = self.table.read()
        self.table.replace(log.filter(F.col("batch_id") > F.lit(through)))

    def publish(self, view: str) -> None:
        """Create a catalog view that shows every key's latest values whenever it is read.

        Entries already folded into the base don't disturb it: the base
        holds the same values under the newest batch it covers.
        """
        stored = [self.table] if self.base is None else [self.table, self.base]
        columns = ", ".join(f"`{n}`" for n in self.table.schema.names)
        for table in stored:
            table.create_if_missing()
        entries = " UNION ALL ".join(f"SELECT {columns} FROM {table.name}" for table in stored)
        latest = ", ".join(f"max_by(`{v}`, batch_id) AS `{v}`" for v in self.values)
        keys = ", ".join(f"`{k}`" for k in self.keys)
        self.table.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {latest}, {keys} FROM ({entries}) GROUP BY {keys}")


USER_TOTAL_UPDATES = schemas.declare(("total_score", schemas.LONG), ("user", schemas.STRING), ("batch_id", schemas.LONG))


def user_totals_stream(messages: DataFrame, log: KeyedUpdateLog, checkpoint: str, compact_every: int = 100) -> None:
    """Running per-user totals; after each batch the log resolves to all current totals.

    Update mode emits the new running total of every user the batch changed;
    only those rows are written. Every ``compact_every`` batches the log is
    compacted into its base, if it has one.
    """
    events = msg.timed_message_events(messages)
    plan = scores.format_user_scores(scores.sum_score_by_key(events, "user"))

    def record(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(schemas.conform(batch, schemas.USER_SCORES), batch_id)
        if log.base is not None and (batch_id + 1) % compact_every == 0:
            log.compact()

    foreach_batch_stream(plan, checkpoint, record, mode="update")


def parse_metrics_stream(messages: DataFrame, table: ResultTable, checkpoint: str) -> None:
    """Per-batch parser counters, stored once per batch id.

    The table is partitioned by ``batch_id`` and each batch overwrites its own
    partition, so a batch that is replayed after a failure is not counted
    twice. The job's totals are the sum over all partitions.
    """
    parsed = parsing.with_parsed_fields(messages)

    def record(batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(*parsing.parse_counters()).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        table.overwrite_partitions(counts)

    foreach_batch_stream(parsed, checkpoint, record, mode="append")


BATCH_PARSE_METRICS = schemas.declare(
    ("ParsedRecords", schemas.LONG), ("ParseErrors", schemas.LONG), ("batch_id", schemas.LONG)
)


def total_parse_metrics(table: ResultTable) -> DataFrame:
    """Counters summed over every recorded batch."""
    stored = table.read()
    return stored.agg(
        F.coalesce(F.sum("ParsedRecords"), F.lit(0)).cast("bigint").alias("ParsedRecords"),
        F.coalesce(F.sum("ParseErrors"), F.lit(0)).cast("bigint").alias("ParseErrors"),
    )

"""Streams of landed files and of stored tables.

Producers (or a Kafka-to-files bridge) drop Parquet files of messages into a
landing folder; the stream reads new files in arrival order with a fixed
schema, so no file is ever sampled for inference. A stored table is streamed
where it lies if it fits one micro-batch, and is otherwise landed again part by
part in the order in which its rows arrived.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorestream import schemas
from scorestream.sources.tables import DECLARED, read_table

# About how many rows of a stored table one micro-batch takes.
ROWS_PER_BATCH = 10_000_000

# The column that tells in which order a stored table's rows arrived.
ARRIVAL_COLUMNS = {"score_messages": "publish_time", "play_events": "play_timestamp"}


def read_message_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Stream of delivered messages from ``landing_dir``, oldest file first.

    Files are Parquet or JSON lines (one message object per line, with the
    envelope's four fields); either way the declared envelope schema is used.
    By default a micro-batch takes every file that has landed;
    ``max_files_per_trigger`` limits it.
    """
    if file_format not in ("parquet", "json"):
        raise ValueError("message files must be parquet or json")
    reader = spark.readStream.schema(schemas.SCORE_MESSAGES).format(file_format)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def stream_stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream of a whole stored table, be it one file or a folder of files, as one micro-batch.

    The table's name is given as a pattern, because the file source takes a
    plain path for a folder. With one micro-batch no row is late whatever
    order the files are listed in.
    """
    return spark.readStream.schema(DECLARED[name]).parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def n_replay_parts(stored: DataFrame) -> int:
    """How many parts of about ``ROWS_PER_BATCH`` rows a stored table has, one at least."""
    return max(1, math.ceil(stored.count() / ROWS_PER_BATCH))


def replay(spark: SparkSession, data_dir: str, name: str, landing_dir: str, n_parts: int | None = None) -> Iterator[DataFrame]:
    """Streams to run a job on one after the other, each holding more of a stored table than the one before.

    The rows land in order of arrival, about ``ROWS_PER_BATCH`` at a time or in
    ``n_parts`` parts. A job that is run until it has caught up with each
    stream, always with the same checkpoint, sees the table as bounded
    micro-batches: its state holds only what is open, and a failure repeats
    one part. A part reads only the row groups that reach into its times.
    """
    stored = read_table(spark, data_dir, name)
    n_parts = n_parts or n_replay_parts(stored)
    if n_parts == 1:
        yield stream_stored_table(spark, data_dir, name)
        return
    for part in arrival_parts(stored, ARRIVAL_COLUMNS[name], n_parts):
        part.write.mode("append").parquet(landing_dir)
        yield spark.readStream.schema(DECLARED[name]).parquet(landing_dir)


def arrival_parts(rows: DataFrame, column: str, n_parts: int) -> list[DataFrame]:
    """Split rows into ``n_parts`` of similar size that follow each other in ``column``, a time.

    Only the boundaries reach the driver. Rows without a time come first.
    """
    is_timestamp = isinstance(rows.schema[column].dataType, T.TimestampType)
    number = F.unix_micros(column) if is_timestamp else F.col(column)
    shares = [i / n_parts for i in range(1, n_parts)]
    cuts = rows.select(number.cast("double").alias("at")).approxQuantile("at", shares, min(0.01, 0.1 / n_parts))
    if not cuts:
        # One part, or no row with a time.
        return [rows, *[rows.limit(0)] * (n_parts - 1)]
    at = F.col(column)
    bounds = [F.timestamp_micros(F.lit(int(cut))) if is_timestamp else F.lit(int(cut)) for cut in cuts]
    between = [(at > lower) & (at <= upper) for lower, upper in zip(bounds, bounds[1:])]
    return [rows.filter(part) for part in (at.isNull() | (at <= bounds[0]), *between, at > bounds[-1])]


def land_messages(messages: DataFrame, landing_dir: str) -> None:
    """Add messages to a landing folder, as many files as the input has partitions."""
    messages.select(*schemas.SCORE_MESSAGES.names).write.mode("append").parquet(landing_dir)


def _header(name: str):
    """The first Kafka header called ``name``, as a string, or NULL."""
    matching = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.get(matching, 0)["value"].cast("string")


def kafka_to_envelope(records: DataFrame) -> DataFrame:
    """Map Kafka records onto the message envelope used by every streaming job.

    ``records`` has the columns of Spark's Kafka source read with
    ``includeHeaders``: the payload is the record value, the publish time the
    record timestamp, the attributes the ``timestamp`` and ``unique_id``
    headers, and the message id is ``topic/partition/offset``, which a
    redelivered record keeps. Works on batch and streaming DataFrames.
    """
    attributes = F.map_filter(
        F.create_map(
            F.lit("timestamp"), _header("timestamp"),
            F.lit("unique_id"), _header("unique_id"),
        ),
        lambda _, v: v.isNotNull(),
    )
    message_id = F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return records.select(
        message_id.alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("value").cast("string").alias("value"),
        F.when(F.col("headers").isNotNull(), attributes).alias("attributes"),
    )

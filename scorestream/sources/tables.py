"""Read the stored input tables of a data folder.

A data folder holds one Parquet table per name, e.g. ``<dir>/score_lines.parquet``.
Reads select the declared columns only, so scans prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorestream import schemas

DECLARED = {
    "score_lines": schemas.SCORE_LINES,
    "score_messages": schemas.SCORE_MESSAGES,
    "game_events": schemas.GAME_EVENTS,
    "team_window_scores": schemas.TEAM_SCORES,
    "play_events": schemas.PLAY_EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, with its declared columns in declared order."""
    df = spark.read.parquet(table_path(data_dir, name))
    declared = DECLARED.get(name)
    return schemas.conform(df, declared) if declared is not None else df


def score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_lines")


def score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_messages")


def score_messages_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages with their ``position``: 0-based, by file name and row within the file.

    Rows are numbered where they are read. Only the row counts of the files,
    one row each, pass through a single task.
    """
    raw = spark.read.schema(schemas.SCORE_MESSAGES).parquet(table_path(data_dir, "score_messages"))
    placed = raw.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("file").agg(F.count(F.lit(1)).alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    return placed.join(offsets, "file").select(
        *schemas.SCORE_MESSAGES.names, (F.col("offset") + F.col("row")).alias("position")
    )


def play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_events")


def game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_events")


def team_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_window_scores")

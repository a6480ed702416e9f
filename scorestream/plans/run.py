"""A job run: a fresh catalog database and folder for its tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from scorestream.sinks.tables import ResultTable
from scorestream.workspace import new_run_dir


class JobRun:
    """Names and locations for one run of a job.

    Tables go to a run-specific database whose folder lies under the shared
    checkpoint folder; each streaming query gets its own checkpoint folder there.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.dir = new_run_dir(spark, job)
        self.database = f"scorestream_{job}_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.dir}/catalog'")

    def table(self, name: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> ResultTable:
        return ResultTable(self.spark, f"{self.database}.{name}", schema, f"{self.dir}/tables/{name}", partition_by)

    def checkpoint(self, name: str) -> str:
        """Checkpoint folder of one streaming query of this run."""
        return f"{self.dir}/checkpoints/{name}"

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

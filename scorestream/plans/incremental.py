"""Keep per-user totals current by merging the hourly export files that are new.

The totals and the list of merged files are written together as one new
version folder, and the catalog table is pointed at it in one call. A file
is therefore either fully merged and listed, or neither, and a file already
listed is skipped, so merging it again cannot count it twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorestream import schemas
from scorestream.operators import parsing, scores

MERGED_FILES = schemas.declare(("source_file", schemas.STRING))


def file_hour(source_file: Column) -> Column:
    """The ``yyyyMMdd-HH`` hour named in an export file's name, or NULL."""
    hour = F.regexp_extract(source_file, r"(\d{8}-\d{2})[^/]*$", 1)
    return F.when(hour != "", hour)


def user_sums(lines: DataFrame) -> DataFrame:
    accepted = parsing.parse_events(lines, keep=())
    return scores.format_user_scores(scores.sum_score_by_key(accepted, "user"))


class IncrementalUserTotals:
    """A user totals table plus the export files merged into it."""

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _location(self) -> str:
        for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect():
            if row.col_name == "Location":
                return row.data_type
        raise RuntimeError(f"no location for {self.name}")

    def totals(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def merged_files(self) -> DataFrame:
        version = self._location().rsplit("/", 1)[0]
        return self.spark.read.schema(MERGED_FILES).parquet(f"{version}/merged_files")

    def _commit(self, totals: DataFrame, files: DataFrame) -> None:
        version = f"{self.root}/v-{uuid.uuid4().hex}"
        schemas.require_schema(totals, schemas.USER_SCORES)
        totals.write.mode("errorifexists").parquet(f"{version}/totals")
        files.write.mode("errorifexists").parquet(f"{version}/merged_files")
        if self.exists():
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{version}/totals'")
            self.spark.catalog.refreshTable(self.name)
        else:
            self.spark.sql(
                f"CREATE TABLE {self.name} (total_score BIGINT, `user` STRING) USING parquet "
                f"LOCATION '{version}/totals'"
            )

    def start(self, lines: DataFrame) -> None:
        """Create the table from ``lines``, listing all of their files as merged."""
        files = lines.select("source_file").distinct()
        self._commit(user_sums(lines), files)

    def merge_new_files(self, lines: DataFrame) -> None:
        """Add the per-user sums of every file not merged before, all in one new version."""
        merged = self.merged_files()
        pending = lines.join(merged, lines["source_file"].eqNullSafe(merged["source_file"]), "left_anti")
        new = user_sums(pending).withColumnRenamed("total_score", "added")
        total = F.coalesce("total_score", F.lit(0)) + F.coalesce("added", F.lit(0))
        totals = self.totals().join(new, "user", "full_outer").select(total.alias("total_score"), "user")
        self._commit(totals, merged.unionByName(pending.select("source_file").distinct()))


def before_hour(lines: DataFrame, cutoff_hour: str) -> DataFrame:
    """Lines of files before ``cutoff_hour``; files without an hour in their name count as earlier."""
    return lines.filter(F.coalesce(file_hour(F.col("source_file")) < F.lit(cutoff_hour), F.lit(True)))


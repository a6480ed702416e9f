"""Result tables with a declared schema: append, atomic replace and merge.

Tables are Parquet tables in the session catalog whose data lives in
versioned folders under a root folder. Appends add files to the current
version. Replace and merge write a complete new version next to the old one
and then point the table at it with one catalog call, so a failed run leaves
the previous version readable and a reader never sees a half-written table.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorestream.schemas import require_schema


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


class ResultTable:
    """A catalog table with a fixed schema, stored under ``root``.

    ``partition_by`` names trailing schema columns that partition the files;
    ``overwrite_partitions`` then replaces only the partitions present in its
    input.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: T.StructType,
        root: str,
        partition_by: tuple[str, ...] = (),
    ) -> None:
        self.spark = spark
        self.name = name
        self.schema = schema
        self.root = root.rstrip("/")
        self.partition_by = partition_by
        trailing = tuple(schema.names[len(schema.names) - len(partition_by):]) if partition_by else ()
        if trailing != partition_by:
            raise ValueError("partition columns must be the last columns of the schema")

    # -- catalog ---------------------------------------------------------

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _new_location(self) -> str:
        return f"{self.root}/v-{uuid.uuid4().hex}"

    def _create(self, location: str) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        partitioned = (
            f" PARTITIONED BY ({', '.join(f'`{c}`' for c in self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote(self.name)} ({columns}) USING parquet"
            f"{partitioned} LOCATION '{location}'"
        )

    def create_if_missing(self) -> None:
        if not self.exists():
            self._create(self._new_location())

    def location(self) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(self.name)}").collect()
        for row in rows:
            if row.col_name == "Location":
                return row.data_type
        raise RuntimeError(f"no location for {self.name}")

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    # -- writes ----------------------------------------------------------

    def append(self, df: DataFrame) -> None:
        """Create the table if needed and append ``df``; refuse any other schema."""
        require_schema(df, self.schema)
        self.create_if_missing()
        # Rows are inserted by position, so the stored table has to match by name too.
        require_schema(self.spark.table(self.name), self.schema)
        df.write.mode("append").insertInto(self.name)

    def _write_version(self, df: DataFrame) -> str:
        location = self._new_location()
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(location)
        return location

    def _point_to(self, location: str) -> None:
        if self.partition_by:
            # The catalog keeps a location for each partition, so the entry is made anew; the data is external.
            self.spark.sql(f"DROP TABLE IF EXISTS {_quote(self.name)}")
            self._create(location)
            self.spark.sql(f"ALTER TABLE {_quote(self.name)} RECOVER PARTITIONS")
        elif self.exists():
            self.spark.sql(f"ALTER TABLE {_quote(self.name)} SET LOCATION '{location}'")
        else:
            self._create(location)
        self.spark.catalog.refreshTable(self.name)

    def replace(self, df: DataFrame) -> None:
        """Replace the whole table with ``df``: atomically, unless it is partitioned."""
        require_schema(df, self.schema)
        self._point_to(self._write_version(df))

    def merge(self, updates: DataFrame, keys: list[str], covered: DataFrame | None = None) -> None:
        """Upsert by ``keys``: rows of ``updates`` replace every stored row with their key.

        ``covered`` names the keys to replace if there are more of them than
        ``updates`` has rows for. Stored rows with any other key are kept as
        they are, copies included. The merged table is written as a new
        version and swapped in.
        """
        require_schema(updates, self.schema)
        if not self.exists():
            self.replace(updates)
            return
        stored = self.read()
        new_keys = (updates if covered is None else covered).select(*keys).distinct()
        same_key = reduce(and_, [stored[k].eqNullSafe(new_keys[k]) for k in keys])
        kept = stored.join(new_keys, on=same_key, how="left_anti")
        self.replace(kept.unionByName(updates))

    def merge_partitions(self, updates: DataFrame, keys: list[str], staging: str) -> None:
        """Upsert by ``keys`` rewriting only the partitions that ``updates`` touch.

        The updates are written to ``staging`` first, so they are computed
        once, and so are the merged rows of the touched partitions (a table
        cannot be overwritten while it is read), which are then swapped in
        partition by partition. Work is proportional to the
        touched partitions, not to the table. Rerunning the same updates
        gives the same table, which makes it safe for replayed batches.
        """
        require_schema(updates, self.schema)
        if not self.partition_by:
            raise ValueError(f"{self.name} is not partitioned")
        self.create_if_missing()
        updates.write.mode("errorifexists").parquet(f"{staging}/updates")
        updates = self.spark.read.schema(self.schema).parquet(f"{staging}/updates")
        touched = updates.select(*self.partition_by).distinct()
        stored = self.read().join(touched, list(self.partition_by), "left_semi")
        new_keys = updates.select(*keys).distinct()
        same_key = reduce(and_, [stored[k].eqNullSafe(new_keys[k]) for k in keys])
        kept = stored.join(new_keys, on=same_key, how="left_anti")
        kept.unionByName(updates).write.mode("errorifexists").parquet(f"{staging}/merged")
        merged = self.spark.read.schema(self.schema).parquet(f"{staging}/merged")
        self.overwrite_partitions(merged.select(*self.schema.names))

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Replace only the partitions that ``df`` has rows for."""
        require_schema(df, self.schema)
        if not self.partition_by:
            raise ValueError(f"{self.name} is not partitioned")
        self.create_if_missing()
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by)
            .parquet(self.location())
        )
        self.spark.sql(f"ALTER TABLE {_quote(self.name)} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(self.name)

    def replace_partitions(self, df: DataFrame, values: list[str]) -> None:
        """Replace the partitions named by ``values``; one that ``df`` has no rows for ends up empty.

        The new rows are complete in a folder of their own before the catalog
        points the first partition at them, so a failed write changes nothing.
        For tables with one partition column of strings.
        """
        require_schema(df, self.schema)
        if len(self.partition_by) != 1:
            raise ValueError(f"{self.name} needs exactly one partition column")
        self.create_if_missing()
        (column,) = self.partition_by
        location = self._write_version(df)
        written = self.spark.read.schema(self.schema).parquet(location).select(column).distinct()
        filled = {row[0] for row in written.collect()}
        if not filled <= set(values):
            raise ValueError(f"rows outside the replaced partitions: {sorted(filled - set(values))}")
        for value in values:
            partition = f"ALTER TABLE {_quote(self.name)} {{}} PARTITION (`{column}` = '{value}')"
            if value in filled:
                folder = f"{location}/{column}={value}"
                self.spark.sql(f"{partition.format('ADD IF NOT EXISTS')} LOCATION '{folder}'")
                self.spark.sql(f"{partition.format('')} SET LOCATION '{folder}'")
            else:
                self.spark.sql(partition.format("DROP IF EXISTS"))
        self.spark.catalog.refreshTable(self.name)

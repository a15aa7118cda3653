"""Stored tables: created, replaced and partly rewritten with Spark's own writers.

Spark's overwrite deletes a table's old files before the new ones are complete, and refuses to overwrite a
table that the query also reads. So every write first computes its rows into a folder below the shared
checkpoint folder, and only then does Spark store these as the table. A job that fails while it computes
leaves the table as it was; one that is stopped while Spark copies the finished rows is simply run again,
or the rows are taken from the folder that the log names.

Tables are addressed by catalog, schema and name. Their files lie below the store's root folder, and a new
session that does not know a table yet registers it from there. Large tables that change in a few places
at a time are partitioned, and Spark's dynamic partition overwrite replaces only the partitions that a
batch holds.

With Delta Lake in the session, ``fmt="delta"`` stores whole tables in its format.
"""

from __future__ import annotations

import logging
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewell.storage import fresh_folder, warehouse_root

log = logging.getLogger(__name__)


class SchemaChangeError(ValueError):
    """A refresh would change the columns or types of a stored table."""


class TableNotFoundError(LookupError):
    """A stored table is neither in the catalog nor in the store's folder."""


class EmptyRefreshError(RuntimeError):
    """A refresh produced no rows where rows were required; the old table was kept."""


def create_schema(spark: SparkSession, database: str, catalog: str = "spark_catalog") -> None:
    """Create a namespace if it is missing."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(catalog)}.{_quote(database)}")


def list_tables(spark: SparkSession, database: str, catalog: str = "spark_catalog") -> DataFrame:
    """The stored (not temporary) tables of a namespace: ``namespace, tableName``."""
    rows = spark.sql(f"SHOW TABLES IN {_quote(catalog)}.{_quote(database)}")
    return rows.where(~F.col("isTemporary")).select("namespace", "tableName")


class TableStore:
    """Tables of one schema, with their files under one root folder. One writer at a time per table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: str = "scorewell",
        catalog: str = "spark_catalog",
        fmt: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.database = database
        self.catalog = catalog
        self.fmt = fmt
        create_schema(spark, database, catalog)

    def qualified(self, name: str) -> str:
        return f"{_quote(self.catalog)}.{_quote(self.database)}.{_quote(name)}"

    def location(self, name: str) -> str:
        return f"{self.root}/{self.database}.db/{name}"

    def _registered_at(self, name: str) -> str | None:
        """Where the catalog says that the table's files are."""
        table = self.qualified(name)
        if not self.spark.catalog.tableExists(table):
            return None
        detail = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
        found = detail.where("col_name = 'Location'").first()
        return _place(found["data_type"]) if found else ""

    def _register(self, name: str, path: str, new_partitions: bool = False) -> None:
        """Make the catalog show the files that are at ``path`` now.

        An entry for other files is replaced. Entries are external, so that removes no file.
        """
        table = self.qualified(name)
        if self._registered_at(name) != _place(path):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.catalog.createTable(table, path=path, source=self.fmt)
            new_partitions = any(column.isPartition for column in self.spark.catalog.listColumns(table))
        if new_partitions:
            self.spark.catalog.recoverPartitions(table)
        self.spark.catalog.refreshTable(table)

    def register_external(self, name: str, path: str) -> DataFrame:
        """Register existing files (for example a landed Parquet file) as a stored table."""
        self._register(name, path)
        return self.spark.table(self.qualified(name))

    def exists(self, name: str) -> bool:
        if self.fmt == "delta":
            return self.spark.catalog.tableExists(self.qualified(name))
        if self._registered_at(name) == _place(self.location(name)):
            return True
        try:
            self.spark.read.format(self.fmt).load(self.location(name))
        except AnalysisException:
            return False
        return True

    def read(self, name: str) -> DataFrame:
        """A stored table as it is now, registered in this session if needed."""
        if not self.exists(name):
            raise TableNotFoundError(f"there is no table {name} in {self.root}")
        if self.fmt != "delta":
            self._register(name, self.location(name))
        return self.spark.table(self.qualified(name))

    def _computed(self, name: str, df: DataFrame) -> DataFrame:
        """The rows of ``df``, computed once into a folder of their own."""
        folder = fresh_folder(self.spark, f"computed/{name}")
        df.write.parquet(folder)
        log.info("the new rows of %s are in %s", name, folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def replace(
        self, name: str, df: DataFrame, *, allow_schema_change: bool = False, require_rows: bool = False
    ) -> int:
        """Replace every row of a stored table with ``df`` and return the stored row count.

        The table stays as it is if computing ``df`` fails, if ``require_rows`` is set and ``df`` is
        empty, or if the schema changed without ``allow_schema_change``.
        """
        if not allow_schema_change and self.exists(name):
            old = self.read(name).schema
            if _shape(old) != _shape(df.schema):
                raise SchemaChangeError(f"{name}: stored columns {_shape(old)} differ from new {_shape(df.schema)}")
        computed = self._computed(name, df)
        rows = computed.count()
        if require_rows and rows == 0:
            raise EmptyRefreshError(f"{name}: refresh produced no rows; the table was kept")
        writer = computed.write.format(self.fmt).mode("overwrite")
        if self.fmt != "delta":
            writer = writer.option("path", self.location(name))
        writer.saveAsTable(self.qualified(name))
        return rows

    def replace_partitions(self, name: str, df: DataFrame, partition_col: str) -> int:
        """Replace the partitions that ``df`` has rows for with these rows; keep all others.

        ``partition_col`` is a string column. Only the partitions in ``df`` are written, so the cost
        follows the size of the change, not of the table. Returns the number of rows written.
        """
        if self.fmt == "delta":
            raise ValueError("partitions are replaced for Parquet tables only; use replace for Delta")
        computed = self._computed(name, df)
        together = computed.hint("rebalance", partition_col)  # else every task writes a file per partition
        writer = together.write.format(self.fmt).mode("overwrite").partitionBy(partition_col)
        writer.option("partitionOverwriteMode", "dynamic").save(self.location(name))
        rows = computed.count()
        if rows:
            self._register(name, self.location(name), new_partitions=True)
        return rows


def _place(location: str) -> str:
    """A location without the ways to write a local one."""
    return re.sub("^file:/*", "/", location).rstrip("/")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"

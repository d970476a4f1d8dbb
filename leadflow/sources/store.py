"""Stored tables in a catalog namespace, replaced in one catalog step.

A stored table is a view over its current version, which is a table of its own.  A
replacement writes a new version beside it and points the view at that version.  The
version before stays until the next replacement, so that readers of it can finish; older
ones, and what a stopped replacement has left, are dropped.  Single partitions are replaced
the same way: new files first, then one change of the catalog.  Wherever the job fails or
stops, readers see the previous or the new rows, never none or a part.

Two jobs must not replace the same table at once: the ``lock`` module keeps them apart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.session import run_id

VERSION = "__version_"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class TableStore:
    """Tables of one namespace (database) of the session catalog."""

    def __init__(self, spark: SparkSession, namespace: str = "funnel", location: str | None = None):
        self.spark = spark
        self.namespace = namespace
        self.location = location

    def ensure(self) -> TableStore:
        """Create the namespace if absent."""
        if not self.spark.catalog.databaseExists(self.namespace):
            where = f" LOCATION '{self.location}'" if self.location else ""
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.namespace)}{where}")
        return self

    def folder(self, name: str) -> str:
        """A new path under the namespace's location for files a job writes (exports, models)."""
        self.ensure()
        base = self.spark.catalog.getDatabase(self.namespace).locationUri.rstrip("/")
        return f"{base}/{name}_{run_id()}"

    def qualified(self, table: str) -> str:
        return f"{_quote(self.namespace)}.{_quote(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def _text(self, table: str) -> str:
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}")
        return about.where("col_name = 'View Text'").first()["data_type"]

    def version(self, table: str) -> str:
        """The name of the table that holds the current rows of a stored table."""
        return self._text(table).split("`")[-2]

    def versions(self, table: str) -> list[str]:
        """All versions of a stored table, with those that a stopped replacement has left."""
        found = self.spark.sql(f"SHOW TABLES IN {_quote(self.namespace)} LIKE '{table}{VERSION}*'")
        return [r["tableName"] for r in found.collect()]

    def partition_columns(self, table: str) -> list[str]:
        names = [r["col_name"] for r in self.spark.sql(f"DESCRIBE TABLE {self.qualified(self.version(table))}").collect()]
        # The partition columns come again after a title and a header line.
        return names[names.index("# Partition Information") + 2:] if "# Partition Information" in names else []

    def drop(self, table: str) -> None:
        """Drop a stored table with all its versions."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(table)}")
        self._drop_versions(table)

    def drop_previous(self, table: str) -> None:
        """Drop all versions of a stored table but the current one, so that no removed row stays in storage."""
        self._drop_versions(table, self.version(table))

    def _drop_versions(self, table: str, *keep: str | None) -> None:
        for name in self.versions(table):
            if name not in keep:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def _point(self, table: str, select: str) -> None:
        """Let a stored table show the rows of ``select``: one change of one catalog entry."""
        # CREATE OR REPLACE VIEW drops the view before it makes the new one; ALTER VIEW doesn't.
        verb = "ALTER" if self.exists(table) else "CREATE"
        self.spark.sql(f"{verb} VIEW {self.qualified(table)} AS {select}")

    def show(self, table: str, select: str) -> None:
        """Let readers of a stored table see what ``select`` makes of its current version, there called ``{version}``.

        Names in it go without backquotes.  This holds until the table is replaced.
        """
        text = select.format(version=self.qualified(self.version(table)))
        if text != self._text(table):
            self._point(table, text)

    def derive(self, table: str, select: str, source: str) -> DataFrame:
        """Let readers of ``table`` see what ``select`` makes of the stored table ``source``, there called ``{source}``.

        It follows every change of ``source``, and has no rows of its own.  Names in ``select`` go without backquotes.
        """
        text = select.format(source=self.qualified(source))
        if not self.exists(table) or text != self._text(table):
            self._point(table, text)
        return self.read(table)

    def replace(self, df: DataFrame, table: str, partition_by: Sequence[str] = (), show_partitions: bool = True,
                like: str | None = None) -> DataFrame:
        """Replace ``table`` with the rows of ``df`` and return the stored table.

        With ``show_partitions`` false the columns of ``partition_by`` only lay out the files; readers don't see them.
        With ``like``, a version of the same layout, readers see of the new one what they saw of that one.
        """
        self.ensure()
        version = f"{table}{VERSION}{run_id()}"
        rows = df.select(*[c for c in df.columns if c not in partition_by], *partition_by)
        try:
            # The empty table comes first, so that the catalog knows of all files that a stopped write leaves.
            empty = self.spark.createDataFrame([], rows.schema).write.format("parquet")
            (empty.partitionBy(*partition_by) if partition_by else empty).saveAsTable(self.qualified(version))
            rows.write.insertInto(self.qualified(version))
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(version)}")
            raise
        previous = self.version(table) if self.exists(table) else None
        hidden = "" if show_partitions or not partition_by else f" EXCEPT ({', '.join(map(_quote, partition_by))})"
        shown = f"SELECT *{hidden} FROM {self.qualified(version)}"
        self._point(table, self._text(table).replace(_quote(like), _quote(version)) if like else shown)
        self._drop_versions(table, version, previous)
        return self.read(table)

    def keep_rows(self, table: str, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Remove rows from a stored table for good: ``keep`` gives those that stay, and no older version is left.

        The table's layout stays as it is.  A derived table only loses its older versions: its rows are those of its source.
        """
        version = self.version(table)
        if version in self.versions(table):
            self.replace(keep(self.spark.table(self.qualified(version))), table, self.partition_columns(table), like=version)
        self.drop_previous(table)
        return self.read(table)

    def replace_partitions(self, df: DataFrame, table: str, column: str, values: Sequence) -> DataFrame:
        """Replace the rows of the partitions ``values`` of ``column`` by those of ``df``, which has rows of no others.

        Other partitions keep their files.  Each partition changes in one step, after all of the
        new rows are written.
        """
        target = self.qualified(self.version(table))
        location = self.spark.sql(f"DESCRIBE TABLE EXTENDED {target}").where("col_name = 'Location'").first()["data_type"]
        folder = f"{location}/rewritten/{run_id()}"
        rows = df.select(*[c for c in self.read(table).columns if c != column], column)
        # A number for each value, as a partition without new rows needs an empty folder of its own.
        numbers = [F.when(F.col(column).eqNullSafe(F.lit(value)), i) for i, value in enumerate(values)]
        place = F.coalesce(*numbers, F.raise_error(F.lit(f"a row of another {column}")).cast("int"))
        rows.withColumn("_place", place).drop(column).write.partitionBy("_place").parquet(folder)
        partitions = [f"PARTITION ({_quote(column)} = {'NULL' if value is None else repr(str(value))})" for value in values]
        places = [f"LOCATION '{folder}/_place={i}'" for i in range(len(values))]
        self.spark.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS {' '.join(f'{a} {b}' for a, b in zip(partitions, places))}")
        for partition, place in zip(partitions, places):
            self.spark.sql(f"ALTER TABLE {target} {partition} SET {place}")
        self.spark.catalog.refreshTable(target)
        return self.read(table)


def session_store(spark: SparkSession, namespace: str = "funnel") -> TableStore:
    """The store the jobs use in a session.

    With a persistent catalog the namespace lives at the catalog's default
    location.  A catalog kept only in memory forgets its tables when the
    application ends while their folders stay, so there each application gets
    its own namespace folder under the warehouse and never meets folders of
    an earlier one.
    """
    location = None
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory":
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        app = spark.conf.get("spark.app.id", None) or run_id()
        location = f"{warehouse}/{namespace}_{app}.db"
    return TableStore(spark, namespace, location).ensure()

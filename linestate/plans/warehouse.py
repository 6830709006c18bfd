"""The star schema as a database of Parquet tables in Spark's catalog."""

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Callable, Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linestate.functions.times import day_number, month_number
from linestate.operators.cleaning import get_max_epoch_seconds
from linestate.plans.journal import Journal
from linestate.plans.views import VIEW_NAMES, build_view_definitions
from linestate.schema import (
    FACT_COLUMNS,
    FACT_TABLE,
    LINE_TABLE,
    STATUS_IDS,
    STATUS_TABLE,
    TABLE_SCHEMAS,
    EVENT_TIME_COL,
)
from linestate.session import bounded_tasks, rows_in_scope
from linestate.sources.folders import Folder
from linestate.sources.tables import literal_table


class Partitioning(NamedTuple):
    """A fact partitioning scheme: ``number`` maps a timestamp to the partition ``column`` value."""

    column: str
    number: Callable[[Column | str], Column]

    def of(self, df: DataFrame, time_col: str = EVENT_TIME_COL) -> list[int]:
        """Collect the sorted, distinct partition values of ``df`` (at most 366 per year)."""
        return sorted(
            row[0] for row in df.select(self.number(time_col)).distinct().collect()
        )

    def add_to(self, facts: DataFrame) -> DataFrame:
        return facts.select(
            *FACT_COLUMNS, self.number(EVENT_TIME_COL).alias(self.column)
        )


BY_DAY = Partitioning("event_day", day_number)
BY_MONTH = Partitioning("event_month", month_number)


class Warehouse:
    """A database of four tables and four views that supports one writer at a time.

    The tables are external, stored under ``location``, so ``set_up`` can re-register them if the
    catalog is not persistent. A correction rewrites only the affected fact partitions, so use daily
    partitions for a large floor and monthly ones where daily partitions would produce small files.
    An existing fact table keeps its partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        partitioning: Partitioning = BY_DAY,
    ):
        if not re.fullmatch(r"[A-Za-z_]\w*", database, re.ASCII):
            raise ValueError(f"not a valid database name: {database!r}")
        self.spark = spark
        self.database = database
        self.folder = Folder(spark, location).absolute()
        self.journal = Journal(self.folder / "_journal")
        self.partitioning = self._stored_partitioning() or partitioning

    def _stored_partitioning(self) -> Partitioning | None:
        if self.spark.catalog.tableExists(self.qualified(FACT_TABLE)):
            columns = self.table(FACT_TABLE).columns
        else:
            columns = [
                name.partition("=")[0] for name in (self.folder / FACT_TABLE).children()
            ]
        return next(
            (scheme for scheme in (BY_DAY, BY_MONTH) if scheme.column in columns), None
        )

    def set_up(
        self,
        create_database: bool = True,
        reset_tables: bool = False,
        define_views: bool = True,
    ) -> None:
        """Create any missing objects. Existing rows are kept unless ``reset_tables`` is set."""
        if create_database:
            self.create_database()
        self._require_own_location()
        if reset_tables:
            self._reset_tables()
        for table in TABLE_SCHEMAS:
            self._create_table(table)
        if self.statuses().isEmpty():
            rows = [(code, name) for name, code in STATUS_IDS.items()]
            self.append(
                STATUS_TABLE,
                literal_table(self.spark, rows, TABLE_SCHEMAS[STATUS_TABLE]),
            )
        if define_views:
            self.define_views()

    def create_database(self) -> None:
        # Dropping a database deletes its directory, so table data is stored outside it.
        database_dir = self.folder / "_database"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{path}}",
            path=database_dir.path,
        )

    def define_views(self) -> None:
        """Create or replace the four analytical views without modifying any data."""
        for name, query in build_view_definitions(self.qualified).items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _require_own_location(self) -> None:
        """Raise ``ValueError`` if this database's fact table is registered at another location."""
        fact_table = self.qualified(FACT_TABLE)
        if not self.spark.catalog.tableExists(fact_table):
            return
        details = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {fact_table} AS JSON").first()[0]
        )
        if (
            Folder(self.spark, details["location"]).uri()
            != (self.folder / FACT_TABLE).uri()
        ):
            raise ValueError(
                f"{fact_table} is kept in {details['location']}, not in {self.folder.path}"
            )

    def _create_table(self, table: str) -> None:
        if self.spark.catalog.tableExists(self.qualified(table)):
            return
        folder = self.folder / table
        folder_existed = folder.exists()
        folder.create()
        partition_clause = (
            f"PARTITIONED BY ({self.partitioning.column} INT)"
            if table == FACT_TABLE
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({TABLE_SCHEMAS[table]}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'static') {partition_clause} LOCATION {{path}}",
            path=folder.path,
        )
        if folder_existed and partition_clause:
            self.find_partitions()

    def _reset_tables(self) -> None:
        self.journal.start_over()
        for table in reversed(TABLE_SCHEMAS):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
            self._create_table(table)
            # Dropping an external table does not delete its data files.
            self.replace(table, self._no_rows(table))

    def _no_rows(self, table: str) -> DataFrame:
        null_cols = [
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in self.table(table).dtypes
        ]
        return self.spark.range(0, numPartitions=1).select(*null_cols)

    def qualified(self, relation: str) -> str:
        return f"{self.database}.{relation}"

    def table(self, relation: str) -> DataFrame:
        """Return a table or view by name."""
        return self.spark.table(self.qualified(relation))

    def statuses(self) -> DataFrame:
        return self.table(STATUS_TABLE)

    def lines(self) -> DataFrame:
        return self.table(LINE_TABLE)

    def facts(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the currently stored facts, limiting file listing to ``partitions`` if given."""
        root = self.folder / FACT_TABLE
        paths = [root.path]
        if partitions is not None:
            existing = sorted(set(partitions) & set(self.partitions()))
            paths = [
                (root / f"{self.partitioning.column}={partition}").path
                for partition in existing
            ]
        facts = self.spark.read.schema(TABLE_SCHEMAS[FACT_TABLE]).parquet(*paths)
        return facts.select(*FACT_COLUMNS)

    def partitions(self) -> list[int]:
        """Return the fact table's partition values, oldest first."""
        prefix = f"{self.partitioning.column}="
        names = (self.folder / FACT_TABLE).children()
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def partition_versions(self) -> dict[int, str]:
        """Return a hash of each partition's file names, which changes on every write to it."""
        files_by_partition = defaultdict(list)
        for path in sorted(self.facts().inputFiles()):
            partition_dir, file_name = path.split("/")[-2:]
            files_by_partition[int(partition_dir.partition("=")[2])].append(file_name)
        return {
            partition: hashlib.sha256(" ".join(files).encode()).hexdigest()[:16]
            for partition, files in files_by_partition.items()
        }

    def high_water_mark(self) -> int | None:
        """Return the max event time, in epoch seconds, from the newest non-empty partition."""
        for partition in reversed(self.partitions()):
            if (
                max_epoch_seconds := get_max_epoch_seconds(self.facts([partition]))
            ) is not None:
                return max_epoch_seconds
        return None

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each table and view."""
        counts = [
            self.table(name).select(F.lit(name), F.count("*"))
            for name in (*TABLE_SCHEMAS, *VIEW_NAMES)
        ]
        return dict(reduce(DataFrame.union, counts).collect())

    def _insert(self, table: str, df: DataFrame, overwrite: bool) -> None:
        df.select(*self.table(table).columns).write.insertInto(
            self.qualified(table), overwrite
        )
        # A streaming micro-batch writes through its own session, leaving this one's cache stale.
        self.spark.catalog.refreshTable(self.qualified(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to a table unchanged, matching columns by name."""
        self._insert(table, df, overwrite=False)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite an entire table with ``df``, which must not read from that table."""
        self._insert(table, df, overwrite=True)

    def append_facts(self, facts: DataFrame) -> None:
        """Append validated facts that already have surrogate keys.

        Unless called within ``bounded_tasks``, this evaluates ``facts`` twice: to count and write.
        """
        # Each task sorts all its rows by the partition column before writing.
        with bounded_tasks(facts.sparkSession, rows_in_scope() or facts.count()):
            self.append(FACT_TABLE, self.partitioning.add_to(facts))

    def replace_facts(self, partitions: Collection[int], facts: DataFrame) -> None:
        """Overwrite the given partitions with ``facts``, leaving other partitions unchanged."""
        column = self.partitioning.column
        writer = self.partitioning.add_to(facts).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            (self.folder / FACT_TABLE).path, mode="overwrite", partitionBy=column
        )
        self.find_partitions()
        for stale_partition in set(partitions) - set(self.partitioning.of(facts)):
            self.spark.sql(
                f"INSERT OVERWRITE {self.qualified(FACT_TABLE)} PARTITION ({column} = {stale_partition}) "
                "SELECT * FROM {no_rows}",
                no_rows=self._no_rows(FACT_TABLE).drop(column),
            )

    def find_partitions(self) -> None:
        """Register fact partitions and files that were written directly, bypassing the catalog."""
        self.spark.catalog.recoverPartitions(self.qualified(FACT_TABLE))

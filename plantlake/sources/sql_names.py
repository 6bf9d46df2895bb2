"""Register stored tables in the Spark catalog so that any session sharing the catalog can query them with SQL.

Catalog entries are altered in place, so readers see either the old or the new data, never a mix or a missing table.
The catalog does not own the data files. Entries are recorded in the warehouse manifest before they are registered,
so ``sync_catalog`` can recover from an interrupted job or register them in an application without a metastore.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from plantlake.sources.files import HadoopFileSystem
from plantlake.sources.warehouse import TableSnapshot, Warehouse

_SQL_NAMES_KEY = "sql names"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _read_catalog_entries(snapshot: TableSnapshot) -> dict[str, dict[str, dict]]:
    """Return entries by database and name: a view's ``table``, or a table's ``folder``, ``columns`` and ``buckets``."""
    return snapshot.progress(_SQL_NAMES_KEY) or {}


def _record_catalog_entries(
    warehouse: Warehouse, database: str, entries: dict[str, dict]
) -> None:
    existing = _read_catalog_entries(warehouse)
    updated = existing | {database: existing.get(database, {}) | entries}
    if updated != existing:
        with warehouse.change() as txn:
            txn.record(_SQL_NAMES_KEY, updated)


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` sorted buckets hashed on ``column``. Tables with the same spec join without a shuffle."""

    column: str
    count: int

    @property
    def clause(self) -> str:
        """The bucketing clause for a ``CREATE TABLE`` statement."""
        return f"CLUSTERED BY ({_quote_identifier(self.column)}) SORTED BY ({_quote_identifier(self.column)}) INTO {self.count:d} BUCKETS"


class Database:
    """A Spark catalog database for the tables of one output directory, created if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        self.spark = spark
        self.name = name
        self.root = HadoopFileSystem(spark, root).qualified(root)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_literal(f'{self.root}/{name}.db')}"
        )

    def sql_name(self, table: str) -> str:
        """Return the quoted, fully qualified name of a table or view."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def point_views(self, warehouse: Warehouse, names: Sequence[str]) -> None:
        """Create or update a persistent view over the committed data of each named table."""
        record_views(warehouse, self.name, {name: name for name in names})
        for name in names:
            self.point(warehouse, name)

    @contextmanager
    def replacing_tables(self) -> Iterator[StagedTables]:
        """Stage tables, then commit them together and update the catalog if the block exits without an error."""
        staged = StagedTables(self)
        try:
            yield staged
        finally:
            for staging_table in staged.sql_names:
                self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        warehouse = Warehouse(self.spark, self.root)
        _record_catalog_entries(warehouse, self.name, staged.entries)
        for name in staged.entries:
            self.point(warehouse, name)

    def point(self, snapshot: TableSnapshot, name: str) -> None:
        """Point a view or table recorded in the manifest at its committed data."""
        entry = _read_catalog_entries(snapshot)[self.name][name]
        if "table" in entry:
            self._point_view(
                name,
                [
                    f"{entry['table']}/{folder}"
                    for folder in snapshot.folders(entry["table"])
                ],
            )
        else:
            self._point_table(name, **entry)

    def require_replaceable(self, name: str) -> None:
        """Raise ``ValueError`` if ``name`` is a view, or a managed table whose files would be deleted on drop."""
        catalog = self.spark.catalog
        table = self.sql_name(name)
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table} is a view or a managed table, which this job hasn't made and won't replace"
            )

    def _point_view(self, name: str, folders: Sequence[str]) -> None:
        scans = (
            f"SELECT * FROM parquet.{_quote_identifier(f'{self.root}/{folder}')}"
            for folder in folders
        )
        ddl_command = (
            "ALTER" if self.spark.catalog.tableExists(self.sql_name(name)) else "CREATE"
        )
        self.spark.sql(
            f"{ddl_command} VIEW {self.sql_name(name)} AS {' UNION ALL '.join(scans)}"
        )

    def _point_table(
        self, name: str, folder: str, columns: str, buckets: dict | None
    ) -> None:
        self.require_replaceable(name)
        table = self.sql_name(name)
        staging_table = self.sql_name(f"{name}_{uuid4().hex}")
        bucket_clause = BucketSpec(**buckets).clause if buckets else ""
        location = f"LOCATION {_quote_literal(f'{self.root}/{folder}')}"
        self.spark.sql(
            f"CREATE TABLE {staging_table} ({columns}) USING parquet {bucket_clause} {location}"
        )
        try:
            if self.spark.catalog.tableExists(table) and self._layout(
                table
            ) == self._layout(staging_table):
                self.spark.sql(f"ALTER TABLE {table} SET {location}")
            else:
                # Schema and bucketing can't be altered in place, so in this case the table is briefly unavailable.
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")

    def _layout(self, table: str) -> tuple:
        metadata_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        bucketing = [
            row
            for row in metadata_rows
            if row.col_name in ("Num Buckets", "Bucket Columns", "Sort Columns")
        ]
        return self.spark.table(table).dtypes, bucketing


class StagedTables:
    """New table versions, each staged in its own directory under a temporary name until all are validated."""

    def __init__(self, database: Database) -> None:
        self._database = database
        self.sql_names = []
        self.entries = {}

    def write(
        self, name: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Write a new version of a table to a staging table and return the staged data."""
        database, version = self._database, uuid4().hex
        database.require_replaceable(name)
        staging_table = database.sql_name(f"{name}_{version}")
        folder = f"{name}/{version}"
        writer = df.write
        if buckets:
            # Use one task per bucket so that each bucket is a single, fully sorted file.
            writer = df.repartition(buckets.count, buckets.column).write
            writer = writer.bucketBy(buckets.count, buckets.column).sortBy(
                buckets.column
            )
        self.sql_names.append(staging_table)
        writer.saveAsTable(
            staging_table, format="parquet", path=f"{database.root}/{folder}"
        )
        staged_df = database.spark.table(staging_table)
        self.entries[name] = dict(
            folder=folder,
            columns=staged_df.schema.toDDL(),
            buckets=buckets and asdict(buckets),
        )
        return staged_df


def record_views(
    warehouse: Warehouse, database: str, tables_by_name: Mapping[str, str]
) -> None:
    """Record view-to-table mappings for a database in the manifest, so that they persist across refreshes."""
    _record_catalog_entries(
        warehouse,
        database,
        {name: {"table": table} for name, table in tables_by_name.items()},
    )


def sync_catalog(snapshot: TableSnapshot) -> None:
    """Point every view and table recorded in the manifest at its committed data in the session's catalog."""
    for database, entries in _read_catalog_entries(snapshot).items():
        catalog_db = Database(snapshot.spark, database, snapshot.root)
        for name in entries:
            catalog_db.point(snapshot, name)


def list_stale_table_folders(snapshot: TableSnapshot) -> list[str]:
    """List directories of superseded or uncommitted catalog table versions, to be deleted after ``sync_catalog``."""
    entries = [
        entry
        for db_entries in _read_catalog_entries(snapshot).values()
        for entry in db_entries.values()
    ]
    active_folders = {entry["folder"] for entry in entries if "folder" in entry}
    fs = HadoopFileSystem(snapshot.spark, snapshot.root)
    table_names = {folder.partition("/")[0] for folder in active_folders}
    all_folders = {
        f"{name}/{version}"
        for name in table_names
        for version in fs.names_in(f"{snapshot.root}/{name}")
    }
    return [
        f"{snapshot.root}/{folder}" for folder in sorted(all_folders - active_folders)
    ]

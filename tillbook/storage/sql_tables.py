"""Publish stored Parquet tables under names that SQL users can query.

Targets replace tables atomically, so a failed publish leaves the previous version intact.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StructType

from tillbook.storage import files
from tillbook.storage.scratch import open_table

# Databases that use RENAME TABLE instead of ALTER TABLE ... RENAME.
_RENAME_TABLE_URL_PREFIXES = ("jdbc:db2:", "jdbc:derby:")


class StoredTable(NamedTuple):
    """An immutable Parquet folder and its schema, which defines the column order."""

    folder: str
    schema: StructType


class SqlTarget(Protocol):
    """A destination for publishing named SQL tables."""

    def replace(self, spark: SparkSession, name: str, table: StoredTable) -> None:
        """Publish the table under the given name, replacing any previous version."""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a published table."""


@dataclass(frozen=True)
class FolderTarget:
    """A file-based catalog that persists across sessions without a server or metastore.

    Each name points to existing files, so publishing copies no data. Every publish appends a
    numbered record under `<folder>/<name>/`, and the latest is current. `approve` is a pre-commit
    hook: it runs after a record is written but before it takes effect, and can raise to abort.
    """

    folder: str
    approve: Callable[[], None] | None = None

    def replace(self, spark: SparkSession, name: str, table: StoredTable) -> None:
        """Commit a record that points the name to the table's files."""
        record = {"folder": table.folder, "schema": table.schema.jsonValue()}
        files.CommitLog(spark, f"{self.folder}/{name}").append(record, self.approve)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the latest published version of the table."""
        if (record := files.CommitLog(spark, f"{self.folder}/{name}").last()) is None:
            raise FileNotFoundError(
                f"No table {name} has been published to {self.folder}"
            )
        return open_table(
            spark, record["folder"], StructType.fromJson(record["schema"])
        )


@dataclass(frozen=True)
class CatalogTarget:
    """Publishes tables as views in a Spark catalog database, without copying data.

    The views last as long as the catalog. Without a metastore, they are lost when the session ends.
    """

    database: str = "default"

    def replace(self, spark: SparkSession, name: str, table: StoredTable) -> None:
        """Create or update the view over the table's files."""
        database = _quote_identifier(self.database)
        view = f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"
        columns = ", ".join(map(_quote_identifier, table.schema.names))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        ddl_command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
        spark.sql(
            f"{ddl_command} VIEW {view} AS SELECT {columns} FROM parquet.{_quote_identifier(table.folder)}"
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the published view."""
        return spark.table(
            f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"
        )


@dataclass(frozen=True)
class JdbcTarget:
    """A relational database target. `options` are Spark JDBC options, such as user and password.

    Reads and writes use up to `max_connections` connections. Reads are partitioned by a modulo of
    the table's integer columns. To partition by an indexed column instead, set partitionColumn,
    its bounds and numPartitions under the table's name in `read_options`.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    read_options: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    rows_per_insert: int = 1000
    max_connections: int = 16
    attempts: int = 3

    def replace(self, spark: SparkSession, name: str, table: StoredTable) -> None:
        """Load the staging table `<name>_staged`, validate its row count, and swap it in.

        Tasks commit independently, so a task that fails just after its commit is retried and
        inserts duplicates. The row count check detects this, and the load is then retried.
        """
        df = open_table(spark, *table)
        staging_table = f"{name}_staged"
        writer = df.write.options(
            batchsize=self.rows_per_insert, numPartitions=self.max_connections
        )
        for _ in range(self.attempts):
            writer.jdbc(
                self.url, staging_table, mode="overwrite", properties=dict(self.options)
            )
            if self.row_count(spark, staging_table) == df.count():
                return self._swap(spark, staging_table, name)
        raise RuntimeError(
            f"Table {name} has the wrong row count after {self.attempts} copies"
        )

    def row_count(self, spark: SparkSession, name: str) -> int:
        """Return the table's row count, pushing the count down to the database."""
        count_query = f"(SELECT COUNT(*) AS row_total FROM {name}) counted"
        return spark.read.jdbc(
            self.url, count_query, properties=dict(self.options)
        ).first()[0]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the table over JDBC, in parallel where possible."""
        options = {**self.options, **self.read_options.get(name, {})}
        df = spark.read.jdbc(self.url, name, properties=options)
        integer_cols = [
            f.name for f in df.schema if isinstance(f.dataType, IntegerType | LongType)
        ]
        if not integer_cols or "partitioncolumn" in map(str.lower, options):
            return df
        quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier
        num_partitions = self.max_connections
        hash_expr = " + ".join(
            f"ABS(MOD(COALESCE({quote(c)}, 0), {num_partitions}))" for c in integer_cols
        )
        predicates = [
            f"MOD({hash_expr}, {num_partitions}) = {i}" for i in range(num_partitions)
        ]
        return spark.read.jdbc(
            self.url, name, predicates=predicates, properties=options
        )

    def _swap(self, spark: SparkSession, staging_table: str, name: str) -> None:
        """Swap in the staging table, atomically if the database supports transactional DDL."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            namespace = connection.getCatalog(), connection.getSchema()
            if metadata.getTables(*namespace, stored_name, None).next():
                statement.execute(f"DROP TABLE {name}")
            if self.url.startswith(_RENAME_TABLE_URL_PREFIXES):
                statement.execute(f"RENAME TABLE {staging_table} TO {name}")
            else:
                statement.execute(f"ALTER TABLE {staging_table} RENAME TO {name}")
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

"""Warehouse backed by a JDBC database.

Spark's JDBC writer commits each partition separately. A failed job would leave a partial load, and
a task retried after its commit would insert duplicates. Rows are therefore written to a staging
table, validated by row count, and published in a single database transaction.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from ordermill.errors import OrdermillError, SettingsError
from ordermill.settings import BATCH_SIZE, Database, check_identifier
from ordermill.storage import ensure_materialized

log = logging.getLogger(__name__)

STAGING_ATTEMPTS = 3

# SQLSTATE classes that databases use to report a missing table or schema.
_NOT_FOUND_SQLSTATES = ("42", "3F", "S0")

# Default SQL for renaming a table within its schema, followed by vendor-specific overrides.
_RENAME = "ALTER TABLE {schema}.{old} RENAME TO {new}"
_VENDOR_RENAMES = {
    "db2": "RENAME TABLE {schema}.{old} TO {new}",
    "derby": "RENAME TABLE {schema}.{old} TO {new}",
    "mariadb": "RENAME TABLE {schema}.{old} TO {schema}.{new}",
    "mysql": "RENAME TABLE {schema}.{old} TO {schema}.{new}",
    "sqlserver": "EXEC sp_rename '{schema}.{old}', '{new}'",
}


class DatabaseWarehouse:
    """See :class:`~ordermill.sinks.warehouse.Warehouse`. The constructor tests the connection."""

    def __init__(self, spark: SparkSession, database: Database) -> None:
        self._spark = spark
        self._database = database
        self._properties = {
            **{name: _format_option(value) for name, value in database.options.items()},
            "driver": database.driver,
            "user": database.user,
            "password": database.password,
        }
        self.address = f"{database.url} {database.schema}"
        try:
            self._connect().close()
        except Py4JJavaError as error:
            raise SettingsError(
                f"cannot open the warehouse: {error.java_exception}"
            ) from error

    def replace(
        self, table: str, rows: DataFrame, batch_size: int = BATCH_SIZE
    ) -> DataFrame:
        rows = ensure_materialized(rows, table)
        with self._staged(rows, {}, batch_size) as staging:
            target = self._qualified(table)
            if not self._exists(table):
                self._transact(self._rename(staging, table))
            elif self._database.keep_definitions:
                self._transact(f"DELETE FROM {target}", self._insert(staging, table))
            else:
                self._transact(f"DROP TABLE {target}", self._rename(staging, table))
        return rows

    def append(
        self,
        table: str,
        rows: DataFrame,
        sql_types: Mapping[str, str],
        batch_size: int = BATCH_SIZE,
    ) -> None:
        with self._staged(
            ensure_materialized(rows, table), sql_types, batch_size
        ) as staging:
            build_publish_sql = self._insert if self._exists(table) else self._rename
            self._transact(build_publish_sql(staging, table))

    def read(self, table: str) -> DataFrame:
        """Read the table, range-partitioned on its first integer column if it has one."""
        unpartitioned_df = self._read_whole(table)
        int_columns = [
            name
            for name, dtype in unpartitioned_df.dtypes
            if dtype in ("int", "bigint")
        ]
        if not int_columns:
            return unpartitioned_df
        column = self._dialect().quoteIdentifier(int_columns[0])
        name = self._qualified(table)
        low, high = (
            self._number(f"SELECT {agg}({column}) FROM {name}")
            for agg in ("MIN", "MAX")
        )
        url = self._database.url
        partitions = self._database.connections
        return self._spark.read.jdbc(
            url, name, column, low, high, partitions, None, self._properties
        )

    def row_count(self, table: str) -> int | None:
        if not self._exists(table):
            return None
        return self._number(f"SELECT COUNT(*) FROM {self._qualified(table)}")

    def _read_whole(self, table: str) -> DataFrame:
        url = self._database.url
        name = self._qualified(table)
        return self._spark.read.jdbc(url, name, properties=self._properties)

    def _number(self, query: str) -> int:
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as stmt:
            result = stmt.executeQuery(query)
            result.next()
            return result.getLong(1)

    @contextmanager
    def _staged(
        self, rows: DataFrame, sql_types: Mapping[str, str], batch_size: int
    ) -> Iterator[str]:
        """Load a staging table, validate its row count and yield its name. Drop it on exit."""
        staging = f"STAGING_{uuid4().hex[:20].upper()}"
        writer = rows.write.options(
            batchsize=batch_size, numPartitions=self._database.connections
        )
        if sql_types:
            column_types = ", ".join(
                f"{name} {sql_type}" for name, sql_type in sql_types.items()
            )
            writer = writer.option("createTableColumnTypes", column_types)
        url = self._database.url
        name = self._qualified(staging)
        expected = rows.count()
        try:
            for _ in range(STAGING_ATTEMPTS):
                writer.jdbc(url, name, "overwrite", self._properties)
                if (actual := self.row_count(staging)) == expected:
                    break
                log.warning(
                    "%s holds %s rows, not %s; a task was repeated",
                    name,
                    actual,
                    expected,
                )
            else:
                raise OrdermillError(
                    f"could not store exactly {expected} rows in {name}"
                )
            yield staging
        finally:
            if self._exists(staging):
                self._transact(f"DROP TABLE {name}")

    def _rename(self, staging: str, table: str) -> str:
        template = _VENDOR_RENAMES.get(self._database.url.split(":")[1], _RENAME)
        return template.format(schema=self._database.schema, old=staging, new=table)

    def _insert(self, staging: str, table: str) -> str:
        """Build an INSERT from the staging table, matching column names case-insensitively."""
        quote = self._dialect().quoteIdentifier
        staging_columns = self._read_whole(staging).columns
        target_columns = {
            name.lower(): name for name in self._read_whole(table).columns
        }
        column_list = ", ".join(
            quote(target_columns.get(c.lower(), c)) for c in staging_columns
        )
        return (
            f"INSERT INTO {self._qualified(table)} ({column_list}) "
            f"SELECT {', '.join(map(quote, staging_columns))} FROM {self._qualified(staging)}"
        )

    def _exists(self, table: str) -> bool:
        exists_query = self._dialect().getTableExistsQuery(self._qualified(table))
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as stmt:
            try:
                stmt.executeQuery(exists_query)
            except Py4JJavaError as error:
                if str(error.java_exception.getSQLState()).startswith(
                    _NOT_FOUND_SQLSTATES
                ):
                    return False
                raise
            return True

    def _transact(self, *statements: str) -> None:
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as stmt:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    stmt.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self):
        jvm = self._spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self._properties.items():
            if name != "driver":
                properties.setProperty(name, value)
        # Use the thread's context class loader, which includes the JARs passed to spark-submit.
        loader = jvm.Thread.currentThread().getContextClassLoader()
        jdbc_driver = jvm.Class.forName(
            self._database.driver, True, loader
        ).newInstance()
        if not jdbc_driver.acceptsURL(self._database.url):
            raise SettingsError(
                f"{self._database.driver} does not accept warehouse.url"
            )
        return jdbc_driver.connect(self._database.url, properties)

    def _dialect(self):
        return self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._database.url
        )

    def _qualified(self, table: str) -> str:
        return f"{self._database.schema}.{check_identifier(table, 'a table name')}"


def _format_option(value: object) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)

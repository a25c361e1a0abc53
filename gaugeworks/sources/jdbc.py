"""Read and write relational database tables over JDBC.

Spark commits each partition of a JDBC write separately, so a retried task can write duplicate
rows. Each load is therefore validated by row count and retried on a mismatch, and live tables
are loaded from a staging table in a single transaction.
"""

import math
import re
from collections.abc import Callable, Mapping
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeworks.workspace import is_local, materialize, scratch_name

URL_SETTING = "spark.gaugeworks.jdbc.secretUrl"
SUCCESS_STATUS = "Success"

_MAX_LOAD_ATTEMPTS = 3
_ROWS_PER_CONNECTION = 20_000
_SECRET_NAME_PATTERN = r"(?i)password|pwd|secret|token|key"


class DatabaseError(RuntimeError):
    """A database error with the connection URL and secrets redacted."""


class Database:
    """A JDBC database client. Its URL and secrets never appear in errors or logs.

    Args:
        options: Spark JDBC options such as ``user``, ``password`` or ``createTableColumnTypes``.
        max_connections: the maximum number of concurrent connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self.spark = spark
        self.connections = max_connections
        self._url = url
        self._options = {"batchsize": "10000", **(options or {})}

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read a table or view, optionally range-partitioned on the integer column ``split_on``."""
        bounds = {}
        if split_on is not None:
            key = self.quote(split_on)
            low, high, row_count = self._first_row(
                f"min({key}) lo, max({key}) hi, count(*) n", table
            )
            if low is not None:
                bounds = {"column": split_on, "lowerBound": low, "upperBound": high}
                bounds["numPartitions"] = self._connections_for(row_count)
        reader = self.spark.read
        return self._guarded(
            reader.jdbc, self._url, table, properties=self._options, **bounds
        )

    def create(self, df: DataFrame, table: str) -> None:
        """Create an empty table with the DataFrame's schema if it does not exist."""
        self._write(df.limit(0), table)

    def append(self, df: DataFrame, table: str) -> int:
        """Append rows atomically, creating the table if needed, and return the row count."""
        return self._load_through_side_table(df, table)

    def publish(self, df: DataFrame, table: str) -> int:
        """Overwrite a live table's rows in a single transaction and return the row count."""
        return self._load_through_side_table(df, table, f"DELETE FROM {table}")

    def replace(self, df: DataFrame, table: str) -> str:
        """Truncate and reload a staging table, preserving its definition.

        Returns ``SUCCESS_STATUS`` or the error message, for callers to record or propagate.
        """
        try:
            self.create(df, table)
            self._fill(df, table)
        except DatabaseError as error:
            return str(error)
        return SUCCESS_STATUS

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        self._guarded(self._transaction, statements)

    def quote(self, name: str) -> str:
        """Quote a column name using Spark's JDBC dialect for this database."""
        return self._dialect().quoteIdentifier(name)

    def _load_through_side_table(
        self, df: DataFrame, table: str, *pre_statements: str
    ) -> int:
        staging_table = scratch_name(table)
        columns = ", ".join(map(self.quote, df.columns))
        self.create(df, table)
        self.create(df, staging_table)
        try:
            row_count = self._fill(df, staging_table)
            self.execute(
                *pre_statements,
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")
        return row_count

    def _fill(self, df: DataFrame, table: str) -> int:
        df = materialize(df)
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._empty(table)
            self._write(df.repartition(self._connections_for(expected_count)), table)
            if self._first_row("count(*) n", table)[0] == expected_count:
                return expected_count
        raise DatabaseError(
            f"{table} does not hold the {expected_count} rows that were loaded"
        )

    def _empty(self, table: str) -> None:
        """Truncate a table, falling back to DELETE if TRUNCATE is unsupported or not permitted."""
        try:
            self.execute(self._dialect().getTruncateQuery(table))
        except DatabaseError:
            self.execute(f"DELETE FROM {table}")

    def _write(self, df: DataFrame, table: str) -> None:
        self._guarded(df.write.jdbc, self._url, table, "append", self._options)

    def _first_row(self, aggregates: str, table: str) -> tuple:
        agg_df = self.read(f"(SELECT {aggregates} FROM {table}) summary")
        return self._guarded(
            agg_df.select([col(c).cast("long") for c in agg_df.columns]).first
        )

    def _connections_for(self, row_count: int) -> int:
        return max(
            1, min(self.connections, math.ceil(row_count / _ROWS_PER_CONNECTION))
        )

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._url)

    def _transaction(self, statements: tuple[str, ...]) -> None:
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            self._options | {"url": self._url, "dbtable": "none"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        with closing(
            self._dialect().createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    with closing(connection.createStatement()) as jdbc_statement:
                        jdbc_statement.execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def _guarded(self, action: Callable, *args, **kwargs) -> Any:
        try:
            return action(*args, **kwargs)
        except (Py4JJavaError, PySparkException) as error:
            cause = error.java_exception if isinstance(error, Py4JJavaError) else error
            raise DatabaseError(self._redact(str(cause).split("\n\tat ")[0])) from None

    def _redact(self, text: str) -> str:
        params = [*self._options.items(), *re.findall(r"(\w+)=([^;&]+)", self._url)]
        secrets = [
            value
            for name, value in params
            if value and re.search(_SECRET_NAME_PATTERN, name)
        ]
        for secret in (self._url, *secrets):
            text = text.replace(secret, "***")
        return text


def get_session_database(spark: SparkSession) -> Database:
    """Return the database whose JDBC URL is set in ``spark.gaugeworks.jdbc.secretUrl``.

    The config key is named so that Spark redacts its value in logs. If it is unset, a local session
    falls back to Spark's embedded Derby database, which other processes cannot access.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(spark, url)
    if not is_local(spark):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    # Derby cannot compare CLOB values, so disable predicate pushdown and filter in Spark.
    options = {"pushDownPredicate": "false"}
    return Database(spark, "jdbc:derby:memory:gaugeworks;create=true", options)

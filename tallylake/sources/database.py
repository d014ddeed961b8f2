"""JDBC access to the relational database that serves the summary."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.schemas import MAX_TEXT_LENGTH
from tallylake.sources.files import generate_unique_name
from tallylake.sources.partitions import conform_to_schema
from tallylake.sources.workspace import is_single_process

SETTINGS_PREFIX = "spark.tallylake.jdbc."
UPLOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """Connection settings. ``options`` are Spark's JDBC options, such as user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Build from the ``spark.tallylake.jdbc.*`` settings, or return None if no URL is set."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url", None)
        connections = int(options.pop("connections", cls.connections))
        return cls(spark, url, options, connections) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database, accessible only from the driver JVM."""
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that executors can reach"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{generate_unique_name()};create=true")

    def _dialect(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _connect(self) -> closing[JavaObject]:
        """Connect through Spark's connection factory so that ``--jars`` is honoured."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "unused"}
        )
        jdbc_options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(scala_options)
        return closing(self._dialect().createConnectionFactory(jdbc_options).apply(-1))

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _numbers(self, query: str) -> list[int]:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(query)
            result_set.next()
            return [
                result_set.getLong(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]

    def create_table(
        self, table: str, timestamp_column: str, with_primary_key: bool = False
    ) -> None:
        """Create a customer totals table, optionally with ``customer_id`` as its primary key."""
        # Derby measures string length in UTF-16 code units, and one character may take two.
        varchar_length = MAX_TEXT_LENGTH * (
            2 if self.url.startswith("jdbc:derby:") else 1
        )
        self.execute(
            f"CREATE TABLE {table} (customer_id BIGINT{' NOT NULL PRIMARY KEY' if with_primary_key else ''}, "
            f"full_name VARCHAR({varchar_length}), email VARCHAR({varchar_length}), total_spent_aud DECIMAL(18, 2), "
            "first_purchase_date DATE, last_purchase_date DATE, "
            f"{timestamp_column} TIMESTAMP DEFAULT CURRENT_TIMESTAMP)"
        )

    def _spark_options(self, table: str) -> dict[str, object]:
        defaults = {
            "numPartitions": self.connections,
            "batchsize": 10_000,
            "fetchsize": 10_000,
        }
        return {**defaults, **self.options, "url": self.url, "dbtable": table}

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table over parallel connections, range-partitioned by ``customer_id``."""
        min_id, max_id = self._numbers(
            f"SELECT MIN(customer_id), MAX(customer_id) FROM {table}"
        )
        partition_options = {
            "partitionColumn": "customer_id",
            "lowerBound": min_id,
            "upperBound": max_id,
        }
        reader = self.spark.read.format("jdbc").option("preferTimestampNTZ", True)
        return conform_to_schema(
            reader.options(**self._spark_options(table), **partition_options).load(),
            schema,
        )

    @contextmanager
    def uploaded(self, df: DataFrame) -> Iterator[str]:
        """Stage ``df`` in a temporary table so it can be applied atomically; yield the table name.

        Each task commits independently, so a task retried after its commit inserts duplicates.
        A row count check detects this and retries the upload.
        """
        temp_table = f"upload_{generate_unique_name()[:20]}"
        expected_count = df.count()
        options = self._spark_options(temp_table)
        df.limit(0).write.format("jdbc").options(**options).save()
        try:
            for _ in range(UPLOAD_ATTEMPTS):
                df.write.format("jdbc").options(**options).mode("append").save()
                if self._numbers(f"SELECT COUNT(*) FROM {temp_table}") == [
                    expected_count
                ]:
                    break
                self.execute(f"DELETE FROM {temp_table}")
            else:
                raise RuntimeError(
                    f"The database never received exactly {expected_count} rows"
                )
            yield temp_table
        finally:
            self.execute(f"DROP TABLE {temp_table}")

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Replace all rows in one transaction, preserving the table definition."""
        with self.uploaded(df) as temp_table:
            self.execute(
                f"DELETE FROM {table}",
                f"INSERT INTO {table} ({', '.join(df.columns)}) SELECT * FROM {temp_table}",
            )

    def replace_customers(
        self, table: str, customers_df: DataFrame, df: DataFrame
    ) -> None:
        """Delete the given customers' rows and insert ``df`` in one transaction."""
        quoted_id = self._dialect().quoteIdentifier("customer_id")
        with self.uploaded(
            customers_df.select("customer_id")
        ) as ids_table, self.uploaded(df) as temp_table:
            self.execute(
                f"DELETE FROM {table} WHERE customer_id IN (SELECT {quoted_id} FROM {ids_table})",
                f"INSERT INTO {table} ({', '.join(df.columns)}) SELECT * FROM {temp_table}",
            )

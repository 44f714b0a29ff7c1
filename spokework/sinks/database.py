"""JDBC sink for the `summary_hourly` serving table, used for per-station lookups."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokework.functions.values import compute_once
from spokework.operators.ordering import GlobalWindow
from spokework.operators.profiles import PROFILE_SCHEMA

TABLE_NAME = "summary_hourly"
BATCH_ROWS = 5000
# Spark redacts settings with "secret" in their name from event logs and config listings.
URL_SETTING = "spark.spokework.jdbc.secretUrl"

_COLUMN_TYPES = {
    "index": "BIGINT NOT NULL PRIMARY KEY",
    "short_name": "TEXT",
    "start_hour": "INTEGER",
    "counts": "BIGINT",
}
# Derby has no TEXT type; this is its longest string type that supports comparisons.
_DIALECT_TYPES = {"derby": {"short_name": "VARCHAR(32672)"}}
# PostgreSQL's default B-tree index rejects long values.
_DIALECT_INDEXES = {"postgresql": "USING hash"}


@dataclass(frozen=True)
class Database:
    """A JDBC database with standard quoting and transactional DDL, such as PostgreSQL or Derby.

    The URL and properties may hold credentials and are never printed or logged.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @property
    def dialect(self) -> str:
        return self.url.removeprefix("jdbc:").partition(":")[0]

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by the session's `URL_SETTING`, or None if unset."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(url) if url else None

    @classmethod
    def in_process(cls, spark: SparkSession) -> Database:
        """Return a new in-memory Derby database.

        Requires local mode because the database is only visible to tasks in this JVM.
        """
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"on a cluster, name a shared database in {URL_SETTING}")
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def replace_summary(profile_df: DataFrame, database: Database) -> None:
    """Overwrite the serving table with an hourly profile, adding a zero-based `index` column.

    Executors write to a staging table, whose rows are then deduplicated and promoted in a single
    transaction. Readers never see a partial table, and task retries leave no duplicates.
    """
    window = GlobalWindow(profile_df, "short_name", "start_hour")
    indexed_df = window.rows.select(
        (window.row_number() - 1).alias("index"), *PROFILE_SCHEMA.names
    )
    staging_table = f"{TABLE_NAME}_{uuid.uuid4().hex[:12]}"
    writer = indexed_df.write.options(
        batchsize=BATCH_ROWS, numPartitions=database.max_connections
    )
    if types := _DIALECT_TYPES.get(database.dialect):
        writer = writer.option(
            "createTableColumnTypes", ", ".join(map(" ".join, types.items()))
        )
    writer.jdbc(database.url, staging_table, properties=dict(database.properties))
    _promote_staging_table(profile_df.sparkSession, database, staging_table)


def _promote_staging_table(
    spark: SparkSession, database: Database, staging_table: str
) -> None:
    jdbc_properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        jdbc_properties.setProperty(name, value)
    columns = ", ".join(f'"{name}"' for name in _COLUMN_TYPES)
    types = _COLUMN_TYPES | _DIALECT_TYPES.get(database.dialect, {})
    column_definitions = ", ".join(
        f'"{name}" {sql_type}' for name, sql_type in types.items()
    )
    index_method = _DIALECT_INDEXES.get(database.dialect, "")
    statements = [
        f"CREATE TABLE {TABLE_NAME} ({column_definitions})",
        f"INSERT INTO {TABLE_NAME} ({columns}) SELECT DISTINCT {columns} FROM {staging_table}",
        f'CREATE INDEX {TABLE_NAME}_by_name ON {TABLE_NAME} {index_method} ("short_name")',
    ]
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, jdbc_properties
    )
    with closing(connection), closing(connection.createStatement()) as jdbc_statement:
        if _table_exists(connection):
            statements.insert(0, f"DROP TABLE {TABLE_NAME}")
        connection.setAutoCommit(False)
        try:
            for sql in statements:
                jdbc_statement.executeUpdate(sql)
            connection.commit()
        finally:
            connection.rollback()
            jdbc_statement.executeUpdate(f"DROP TABLE {staging_table}")
            connection.commit()


def _table_exists(connection) -> bool:
    metadata = connection.getMetaData()
    name = TABLE_NAME.upper() if metadata.storesUpperCaseIdentifiers() else TABLE_NAME
    with closing(
        metadata.getTables(None, connection.getSchema(), name, None)
    ) as result_set:
        return result_set.next()


def read_summary(
    spark: SparkSession, database: Database, short_name: str | None = None
) -> DataFrame:
    """Read the serving table, optionally pushing a station filter down to the database."""
    df = spark.read.jdbc(database.url, TABLE_NAME, properties=dict(database.properties))
    name_col = col("short_name")
    if short_name is not None:
        # Databases may ignore case or trailing spaces, so reapply the filter in Spark.
        candidates_df = df.filter(name_col == short_name).withColumn(
            "short_name", compute_once(name_col)
        )
        df = candidates_df.filter(name_col == short_name)
    return df.select(
        "index", name_col.alias("short_name", metadata={}), "start_hour", "counts"
    )

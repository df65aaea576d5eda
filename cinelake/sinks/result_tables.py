"""Result table sinks that support overwrite and upsert, backed by Parquet or JDBC."""

import logging
import os
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cinelake.filesystem import join_path
from cinelake.operators.lists import arrays_to_json
from cinelake.scratch import materialize, scratch_scope
from cinelake.sinks.keyed_table import KeyedTable, TableSpec

# Truncating instead of dropping preserves the grants, indexes and views that dashboards rely on.
_JDBC_DEFAULTS = {"truncate": "true", "numPartitions": "32", "batchsize": "10000"}
_POSTGRES_DEFAULTS = {
    "driver": "org.postgresql.Driver",
    "reWriteBatchedInserts": "true",
}
_JDBC_MAX_ATTEMPTS = 3
_CREDENTIAL_ENV_VARS = {"user": "CINELAKE_DB_USER", "password": "CINELAKE_DB_PASSWORD"}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FolderTables:
    """Result tables stored as Parquet directories at `<root>/<name>`."""

    root: str

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        path = join_path(self.root, name)
        df.write.mode("overwrite").parquet(path)
        logger.info("Replaced %s.", path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the table from Parquet."""
        return spark.read.parquet(join_path(self.root, name))

    def keyed(self, spark: SparkSession, spec: TableSpec) -> KeyedTable:
        """Open a table that supports upserts by key."""
        return spec.open(spark, self.root)


@dataclass(frozen=True)
class JdbcTables:
    """Result tables stored in the database at a JDBC `url`.

    `options` are passed to Spark's JDBC source, e.g. `user`, `password` and `numPartitions`.
    Array columns are stored as native arrays in PostgreSQL and as JSON strings elsewhere.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows.

        `df` is materialized before the write, so a failed query leaves the existing rows in
        place and the connection limit does not cap the query's parallelism.
        """
        spark = df.sparkSession
        with scratch_scope(spark):
            staged = materialize(df if self._is_postgres() else arrays_to_json(df))
            expected_count = staged.count()
            # Losing an executor right after it commits causes its rows to be inserted twice.
            for _ in range(_JDBC_MAX_ATTEMPTS):
                staged.write.jdbc(self.url, name, "overwrite", self._properties())
                if self._count(spark, name) == expected_count:
                    logger.info(
                        "Replaced the table %s with %d rows.", name, expected_count
                    )
                    return self.read(spark, name)
        raise RuntimeError(
            f"The table {name} does not hold the {expected_count} rows written to it."
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the table over JDBC."""
        return spark.read.jdbc(self.url, name, properties=self._properties())

    def keyed(self, spark: SparkSession, spec: TableSpec) -> "JdbcKeyedTable":
        """Open a table that supports upserts by key."""
        return JdbcKeyedTable(spark, self, spec)

    def merge(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` in a single transaction, matching on `keys`, which must be non-null.

        Executors write to the staging table `<name>_changes`. The database then deletes the
        matching target rows and inserts the staged ones.
        """
        jvm = df.sparkSession._jvm
        staging_table = f"{name}_changes"
        self.replace(staging_table, df)
        quote = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).quoteIdentifier
        join_condition = " AND ".join(
            f"{staging_table}.{key} = {name}.{key}" for key in map(quote, keys)
        )
        properties = jvm.java.util.Properties()
        properties.putAll(self._properties())
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                execute = connection.createStatement().executeUpdate
                execute(
                    f"DELETE FROM {name} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {join_condition})"
                )
                execute(f"INSERT INTO {name} SELECT * FROM {staging_table}")
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _count(self, spark: SparkSession, name: str) -> int:
        return self.read(
            spark, f"(SELECT COUNT(*) AS row_count FROM {name}) counted"
        ).first()[0]

    def _is_postgres(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")

    def _properties(self) -> dict[str, str]:
        dialect_defaults = _POSTGRES_DEFAULTS if self._is_postgres() else {}
        return {**_JDBC_DEFAULTS, **dialect_defaults, **self.options}


@dataclass(frozen=True)
class JdbcKeyedTable:
    """A database table that supports upserts like a `KeyedTable`."""

    spark: SparkSession
    tables: JdbcTables
    layout: TableSpec

    def upsert(self, df: DataFrame, version: int) -> None:
        """Idempotently upsert `df` by key. Version 0 overwrites the whole table."""
        df = df.select(*self.layout.schema().names)
        if version == 0:
            self.tables.replace(self.layout.name, df)
        else:
            self.tables.merge(self.layout.name, df, self.layout.keys)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.tables.read(self.spark, self.layout.name)


ResultTables = FolderTables | JdbcTables


def open_tables(
    location: str, options: Mapping[str, str] | None = None
) -> ResultTables:
    """Return `JdbcTables` if `location` is a `jdbc:` URL, otherwise `FolderTables`.

    Credentials missing from `options` fall back to CINELAKE_DB_USER and CINELAKE_DB_PASSWORD.
    """
    if not location.startswith("jdbc:"):
        return FolderTables(location)
    env_credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return JdbcTables(location, {**env_credentials, **(options or {})})

"""Shared helpers for the query modules."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.filesystem import join_path
from cinelake.plans import catalog
from cinelake.scratch import new_folder_path
from cinelake.sinks.result_tables import FolderTables, ResultTables, open_tables
from cinelake.sources.tables import read_table
from cinelake.streaming.run import StreamConfig

# Destination for result tables: a folder, a JDBC URL, or a preconfigured `ResultTables`.
Destination = str | ResultTables | None


def read_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw catalog, returning list columns as arrays."""
    return catalog.clean(read_table(spark, data_dir, "movies_raw"))


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return `output`, defaulting to a new folder under the cluster's shared folder."""
    return output or new_folder_path(spark, "output")


def resolve_result_tables(spark: SparkSession, output: Destination) -> ResultTables:
    """Return the result tables for `output`, defaulting to a new folder."""
    return (
        output
        if isinstance(output, ResultTables)
        else open_tables(resolve_output_path(spark, output))
    )


def resolve_job_folder(
    spark: SparkSession, tables: ResultTables, folder: str | None
) -> str:
    """Return the folder for job files and checkpoints: `folder`, the tables' root, or a new one."""
    if isinstance(tables, FolderTables):
        return folder or tables.root
    return resolve_output_path(spark, folder)


def publish_table(name: str, df: DataFrame, output: Destination) -> DataFrame:
    """Overwrite the table `name` in the folder or database `output`, and read it back."""
    return resolve_result_tables(df.sparkSession, output).replace(name, df)


def available_now_config(folder: str, name: str) -> StreamConfig:
    """Return a config for the stream `name` that checkpoints under its output folder."""
    return StreamConfig(join_path(folder, "checkpoints", name))

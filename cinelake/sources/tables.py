"""Readers for input tables, stored as `<data_dir>/<name>.parquet` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinelake import schemas
from cinelake.filesystem import join_path, file_size, glob_escape
from cinelake.session import default_parallelism

TABLE_SCHEMAS = {
    "movies_raw": schemas.RAW_MOVIE_SCHEMA,
    "movie_csv_records": schemas.CSV_RECORD_SCHEMA,
    "movie_messages": schemas.MESSAGE_SCHEMA,
    "playing_pages": schemas.PAGE_RESPONSE_SCHEMA,
    "rated_pages": schemas.PAGE_RESPONSE_SCHEMA,
    "credit_replies": schemas.CREDIT_RESPONSE_SCHEMA,
    "genre_dim": schemas.GENRE_SCHEMA,
}

# Raw JSON or CSV columns, which are far more expensive to parse than to shuffle.
_UNPARSED_COLUMNS = {"csv_text", "value", "body"}
MIN_BYTES_TO_SPREAD = 4 * 2**20
_ROW_GROUP_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = table_path(data_dir, name)
    return _repartition_single_file(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(path), path
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    path = table_path(data_dir, name)
    return _repartition_single_file(
        stream_parquet(spark, path, TABLE_SCHEMAS[name]), path
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or file as a stream, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_size(spark, path) is not None:
        # The file source rejects a single-file path but accepts a glob matching only that file.
        path = f"{glob_escape(path[:-1])}[{glob_escape(path[-1])}]"
    return reader.parquet(path)


def _repartition_single_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition to parallelize text parsing if a file has too few row groups to use all cores."""
    size_bytes = file_size(df.sparkSession, path) or 0
    parallelism = default_parallelism(df.sparkSession)
    has_few_row_groups = (
        MIN_BYTES_TO_SPREAD <= size_bytes <= parallelism * _ROW_GROUP_BYTES / 2
    )
    if has_few_row_groups and _UNPARSED_COLUMNS.intersection(df.columns):
        return df.repartition(parallelism)
    return df

"""Readers for movie API responses saved as one JSON file each.

Only successful responses are saved this way, so they all get status 200. The last number in a file
name is its `fetch_id`, as in `page-0042.json`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    inline,
    lit,
    regexp_extract,
    struct,
)

from cinelake.schemas import CREDIT_RESPONSE_SCHEMA, GENRE_SCHEMA, PAGE_RESPONSE_SCHEMA
from cinelake.sources.replies import GENRE_LIST


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved movie pages as `PAGE_RESPONSE_SCHEMA` rows."""
    page = get_json_object("body", "$.page").try_cast("int")
    return (
        _read_responses(spark, path)
        .withColumn("page", page)
        .select(*PAGE_RESPONSE_SCHEMA.names)
    )


def read_credit_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved credits as `CREDIT_RESPONSE_SCHEMA` rows, dropping those without a movie id."""
    movie_id = get_json_object("body", "$.id").try_cast("bigint")
    responses = _read_responses(spark, path).withColumns(
        {"movie_id": movie_id, "attempt": lit(1)}
    )
    return responses.filter(col("movie_id").isNotNull()).select(
        *CREDIT_RESPONSE_SCHEMA.names
    )


def read_genre_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved genre lists as `GENRE_SCHEMA` rows, keeping the latest name for each id."""
    return (
        GENRE_LIST.usable(_read_responses(spark, path), GENRE_SCHEMA)
        .select("fetch_id", inline("items"))
        .filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(struct("fetch_id", "name"))["name"].alias("name"))
    )


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    file_number = regexp_extract("_metadata.file_name", r"([0-9]+)[^0-9]*\z", 1)
    return spark.read.text(path, wholetext=True).select(
        coalesce(file_number.try_cast("bigint"), lit(0)).alias("fetch_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(200).alias("status"),
        col("value").alias("body"),
    )

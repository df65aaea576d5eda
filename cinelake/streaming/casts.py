"""Streaming job that upserts credit responses into the cast table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by
from pyspark.sql.streaming import StreamingQuery

from cinelake.operators.lists import explode_with_position
from cinelake.schemas import CAST_MEMBER_SCHEMA, select_fields
from cinelake.sinks.keyed_table import TableSpec
from cinelake.sources.replies import CREDITS
from cinelake.streaming.run import StreamConfig

# One row per movie, so upserting a shorter or empty cast leaves no stale members.
CASTS = TableSpec(
    "casts",
    "movie_id bigint, fetch_id bigint, "
    "cast array<struct<id: bigint, name: string, character: string, order: int>>",
    ["movie_id"],
)


def start_cast_upsert(
    replies: DataFrame, folder: str, run: StreamConfig
) -> StreamingQuery:
    """Replace a movie's whole cast whenever a valid response with a higher `fetch_id` arrives."""
    valid_responses = CREDITS.usable(
        replies, select_fields(CAST_MEMBER_SCHEMA, ["id", "name", "character", "order"])
    )
    latest_casts = valid_responses.groupBy("movie_id").agg(
        F.max("fetch_id").alias("fetch_id"), max_by("items", "fetch_id").alias("cast")
    )
    return run.upsert(latest_casts, CASTS, folder)


def read_cast_members(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cast table, exploded to one row per non-null cast member."""
    members = explode_with_position(CASTS.read(spark, folder), col("cast"), "member")
    return members.filter(col("member").isNotNull()).select(
        "movie_id",
        "position",
        "fetch_id",
        col("member.id").alias("person_id"),
        "member.name",
        "member.character",
        col("member.order").alias("billing_order"),
    )

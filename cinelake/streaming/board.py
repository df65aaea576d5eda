"""Streaming job that enriches now-playing movies with their lead actor from credit responses.

The two streams are unioned and aggregated by movie instead of using a stream-stream join. State is
one small row per movie, and either side can arrive arbitrarily late.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_min, col, size, struct, transform
from pyspark.sql.streaming import StreamingQuery

from cinelake.plans import feed
from cinelake.schemas import CAST_MEMBER_SCHEMA, select_fields
from cinelake.sinks.keyed_table import TableSpec
from cinelake.sinks.result_tables import ResultTables
from cinelake.sources.replies import CREDITS
from cinelake.streaming.run import StreamConfig

PLAYING_BOARD = TableSpec(
    "playing_board",
    "movie_id bigint, title string, vote_count int, "
    "fetch_id bigint, cast_size int, lead_id bigint, lead_name string",
    ["movie_id"],
)


def start_playing_board(
    messages: DataFrame, replies: DataFrame, tables: ResultTables, run: StreamConfig
) -> StreamingQuery:
    """Upsert movies updated by either stream into `PLAYING_BOARD` on each micro-batch."""
    events = feed.parse_messages_with_movie_id(
        messages, ["title", "vote_count"]
    ).select("movie_id", feed.event_order_struct("title", "vote_count").alias("report"))
    casts = CREDITS.usable(
        replies, select_fields(CAST_MEMBER_SCHEMA, ["id", "name", "order"])
    ).select("movie_id", _cast_summary().alias("cast"))
    by_movie = events.unionByName(casts, allowMissingColumns=True).groupBy("movie_id")
    latest = by_movie.agg(F.max("report").alias("report"), F.max("cast").alias("cast"))
    table = tables.keyed(messages.sparkSession, PLAYING_BOARD)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        playing_movies = batch_df.filter(col("report").isNotNull())
        table.upsert(playing_movies.select("movie_id", "report.*", "cast.*"), batch_id)

    return run.each_batch(latest, "update", write_batch)


def _cast_summary() -> Column:
    """Build a cast summary struct that sorts by `fetch_id`.

    The lead actor has the lowest billing order (nulls last), with ties broken by array position.
    """

    def billing_sort_key(member: Column, position: Column) -> Column:
        return struct(
            member["order"].isNull(), member["order"], position, member.alias("member")
        )

    members = array_compact("items")
    lead_actor = array_min(transform(members, billing_sort_key))["member"]
    return struct(
        "fetch_id",
        size(members).alias("cast_size"),
        lead_actor["id"].alias("lead_id"),
        lead_actor["name"].alias("lead_name"),
    )

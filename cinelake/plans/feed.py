"""Transformations for the live feed: now-playing pages and the messages derived from them.

All functions support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    format_string,
    lit,
    raise_error,
    struct,
    try_add,
    try_multiply,
    when,
)

from cinelake.functions.json_text import parse_item_fields, parse_json_object
from cinelake.operators.lists import explode_with_position
from cinelake.schemas import FEED_MOVIE_SCHEMA, select_fields
from cinelake.sources.replies import NOW_PLAYING

# Vote totals only track lesser-known movies: those with fewer votes than this.
VOTE_LIMIT = 1000

_POSITIONS_PER_PAGE = 2**16


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode usable pages into one row per movie, with its message `key` and JSON `value`.

    The key is the id of the polled list, not of the movie, and is empty if the page has none.
    """
    items = explode_with_position(
        NOW_PLAYING.verbatim(pages), col("item_texts"), "item"
    )
    movie = parse_item_fields(
        col("item"), select_fields(FEED_MOVIE_SCHEMA, ["id", "vote_count"])
    )
    return items.withColumn("movie", movie).select(
        "fetch_id",
        "fetched_at",
        "position",
        coalesce("body_id", lit("")).alias("key"),
        coalesce("item", lit("{}")).alias("value"),
        col("movie.id").alias("movie_id"),
        "movie.vote_count",
    )


def to_messages(items: DataFrame) -> DataFrame:
    """Convert `explode_page_items` output to UTF-8 messages, with offsets in fetch order.

    The query fails if an offset would not be unique: for a page of over 65,536 items, or a
    `fetch_id` beyond 2**47.
    """
    offset = try_add(try_multiply("fetch_id", lit(_POSITIONS_PER_PAGE)), "position")
    is_in_range = col("position") <= _POSITIONS_PER_PAGE
    error_message = format_string(
        "No message offset for item %d of fetch %d.", "position", "fetch_id"
    )
    return items.select(
        coalesce(when(is_in_range, offset), raise_error(error_message)).alias(
            "msg_offset"
        ),
        col("fetched_at").alias("sent_at"),
        col("key").cast("binary"),
        col("value").cast("binary"),
    )


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = tuple(FEED_MOVIE_SCHEMA.names)
) -> DataFrame:
    """Decode `key` and `value` to strings, and add `well_formed` and the parsed movie `fields`.

    A missing or wrongly typed field is null, as are all fields of a malformed value.
    """
    decoded = messages.withColumns(
        {name: col(name).cast("string") for name in ("key", "value")}
    )
    movie = parse_json_object(
        col("value"), select_fields(FEED_MOVIE_SCHEMA, dict.fromkeys(fields))
    )
    return decoded.withColumn("_movie", movie).select(
        *messages.columns, col("_movie").isNotNull().alias("well_formed"), "_movie.*"
    )


def parse_countable_messages(
    messages: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Parse messages and keep those that count towards vote totals (votes below `VOTE_LIMIT`)."""
    return parse_messages(messages, [*fields, "vote_count"]).filter(
        col("vote_count") < VOTE_LIMIT
    )


def parse_messages_with_movie_id(
    messages: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Parse messages and keep those with a non-null `id`, renamed to `movie_id`."""
    parsed = parse_messages(messages, ["id", *fields]).withColumnRenamed(
        "id", "movie_id"
    )
    return parsed.filter(col("movie_id").isNotNull())


def event_order_struct(*fields: str) -> Column:
    """Return a struct of `fields` that sorts by event time, then by message offset."""
    return struct("sent_at", "msg_offset", *fields)


def get_latest_movies(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each movie's latest `fields`, first and last seen times, and message count."""
    by_movie = parse_messages_with_movie_id(messages, fields).groupBy("movie_id")
    return by_movie.agg(
        F.max(event_order_struct(*fields)).alias("newest"),
        F.min("sent_at").alias("first_seen"),
        count("*").alias("messages"),
    ).select(
        "movie_id",
        *[col("newest")[name].alias(name) for name in fields],
        "first_seen",
        col("newest.sent_at").alias("last_seen"),
        "messages",
    )


def aggregate_vote_totals(
    countable_messages: DataFrame, *keys: Column | str
) -> DataFrame:
    """Aggregate `parse_countable_messages` output to `messages` and `total_vote_count` per key."""
    return countable_messages.groupBy(*keys).agg(
        count("*").alias("messages"),
        F.sum("vote_count").cast("double").alias("total_vote_count"),
    )


def distinct_genre_ids() -> Column:
    """Return the distinct non-null elements of a parsed message's `genre_ids`."""
    return array_distinct(array_compact("genre_ids"))

"""Running totals over the message stream.

Spark partially aggregates within each task before the shuffle, so hot keys do not cause skew.
There is no watermark, so late messages are always counted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from cinelake.functions.instants import period_start
from cinelake.functions.text import fingerprint
from cinelake.plans import estimates, feed
from cinelake.plans.listings import with_genre_names
from cinelake.sinks.keyed_table import TableSpec
from cinelake.sinks.result_tables import ResultTables
from cinelake.streaming.run import StreamConfig

KEY_TOTALS_TABLE = "movies_total_ratings"
GENRE_TOTALS_TABLE = "genre_vote_totals"

_DEDUP_SALT_BUCKETS = 256
_TOTALS_DDL = "messages bigint, total_vote_count double"
MOVIE_TOTALS = TableSpec(
    "movie_vote_totals", f"movie_id bigint, {_TOTALS_DDL}", ["movie_id"]
)
DISTINCT_TOTALS = TableSpec(
    "distinct_vote_totals", f"key string, {_TOTALS_DDL}", ["key"]
)
HOURLY_TOTALS = TableSpec(
    "hourly_votes",
    f"hour_start timestamp, key string, {_TOTALS_DDL}",
    ["hour_start", "key"],
)
DAILY_MOVIES = TableSpec(
    "daily_movies",
    "sent_date date, original_language string, messages bigint, movies bigint",
    ["sent_date", "original_language"],
)


def start_vote_totals(
    messages: DataFrame, tables: ResultTables, run: StreamConfig
) -> StreamingQuery:
    """Overwrite `KEY_TOTALS_TABLE` with vote totals per message key on each micro-batch."""
    totals = feed.aggregate_vote_totals(
        feed.parse_countable_messages(messages), "key"
    ).drop("messages")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        tables.replace(KEY_TOTALS_TABLE, batch_df)

    return run.each_batch(totals, "complete", write_batch)


def start_genre_totals(
    messages: DataFrame, genres: DataFrame, tables: ResultTables, run: StreamConfig
) -> StreamingQuery:
    """Overwrite `GENRE_TOTALS_TABLE` with totals per observed genre id on each micro-batch."""
    parsed = feed.parse_countable_messages(messages, ["genre_ids"])
    exploded = parsed.withColumn("genre_id", explode(feed.distinct_genre_ids()))

    def write_batch(batch_df: DataFrame, _: int) -> None:
        enriched = with_genre_names(batch_df, genres)
        columns = ["genre_id", "genre_name", "messages", "total_vote_count"]
        tables.replace(GENRE_TOTALS_TABLE, enriched.select(*columns))

    return run.each_batch(
        feed.aggregate_vote_totals(exploded, "genre_id"), "complete", write_batch
    )


def start_movie_totals(
    messages: DataFrame, folder: str, run: StreamConfig
) -> StreamingQuery:
    """Upsert updated totals per movie into `MOVIE_TOTALS` on each micro-batch."""
    parsed = feed.parse_countable_messages(messages, ["id"]).filter(
        col("id").isNotNull()
    )
    totals = feed.aggregate_vote_totals(parsed, col("id").alias("movie_id"))
    return run.upsert(totals, MOVIE_TOTALS, folder)


def start_hourly_totals(
    messages: DataFrame, folder: str, run: StreamConfig
) -> StreamingQuery:
    """Upsert updated totals per key and UTC hour into `HOURLY_TOTALS` on each micro-batch."""
    hour = period_start(col("sent_at"), timedelta(hours=1)).alias("hour_start")
    return run.upsert(
        feed.aggregate_vote_totals(
            feed.parse_countable_messages(messages), hour, "key"
        ),
        HOURLY_TOTALS,
        folder,
    )


def start_daily_movies(
    messages: DataFrame, folder: str, run: StreamConfig
) -> StreamingQuery:
    """Upsert estimates into `DAILY_MOVIES`. State is one fixed-size sketch per day and language."""
    return run.upsert(estimates.estimate_daily_movies(messages), DAILY_MOVIES, folder)


def start_distinct_totals(
    messages: DataFrame, folder: str, run: StreamConfig
) -> StreamingQuery:
    """Upsert totals into `DISTINCT_TOTALS`, deduplicating messages by key and value.

    A single `dropDuplicates` would shuffle all duplicates of a message to one task, so a salted
    first pass reduces them to at most `_DEDUP_SALT_BUCKETS` rows.
    """
    dedup_keys = ["key", "content"]
    salted = feed.parse_countable_messages(messages).select(
        "key",
        fingerprint(col("value")).alias("content"),
        "vote_count",
        pmod(xxhash64("msg_offset"), lit(_DEDUP_SALT_BUCKETS)).alias("lane"),
    )
    deduplicated = salted.dropDuplicates([*dedup_keys, "lane"]).dropDuplicates(
        dedup_keys
    )
    return run.upsert(
        feed.aggregate_vote_totals(deduplicated, "key"), DISTINCT_TOTALS, folder
    )

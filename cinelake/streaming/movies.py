"""Streaming jobs that track per-movie state over time.

Messages can be heavily skewed toward one movie, so none of these jobs shuffles all of a movie's
messages to a single task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from cinelake.filesystem import join_path
from cinelake.functions.instants import period_start
from cinelake.operators.intervals import merge_intervals
from cinelake.operators.running import running_max, with_preceding
from cinelake.plans import feed
from cinelake.schemas import FEED_MOVIE_SCHEMA
from cinelake.scratch import materialize
from cinelake.sinks.keyed_table import TableSpec
from cinelake.streaming.run import StreamConfig

SESSION_GAP = timedelta(hours=6)
VOTE_CHANGES_FOLDER = "vote_changes"

LATEST_MOVIES = TableSpec(
    "latest_movies",
    "movie_id bigint, title string, release_date string, original_language string, "
    "popularity double, vote_average double, vote_count int, "
    "first_seen timestamp, last_seen timestamp, messages bigint",
    ["movie_id"],
)
LAST_ACCEPTED = TableSpec(
    "last_accepted",
    "movie_id bigint, sent_at timestamp, msg_offset bigint, vote_count int",
    ["movie_id"],
)
PLAYING_RUNS = TableSpec(
    "playing_runs",
    "movie_id bigint, run_start timestamp, run_end timestamp, messages bigint, "
    "peak_popularity double",
    ["movie_id"],
)


def start_latest_movies(
    messages: DataFrame, folder: str, run: StreamConfig
) -> StreamingQuery:
    """Upsert each movie's latest values into `LATEST_MOVIES`. Late data never overwrites them."""
    fields = [
        name for name in LATEST_MOVIES.schema().names if name in FEED_MOVIE_SCHEMA.names
    ]
    return run.upsert(feed.get_latest_movies(messages, fields), LATEST_MOVIES, folder)


def start_vote_changes(
    messages: DataFrame, folder: str, run: StreamConfig
) -> StreamingQuery:
    """Append a row whenever a movie's vote count differs from its last accepted event.

    Events are processed in arrival order; any sent before an already accepted event are ignored.
    """
    state_table = LAST_ACCEPTED.open(messages.sparkSession, folder)
    events = feed.parse_messages_with_movie_id(messages, ["vote_count"]).filter(
        col("vote_count").isNotNull()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch_df)
        stored_events = state_table.read(before=batch_id, keys_of=new_events)
        combined = stored_events.withColumn("is_new", lit(False)).unionByName(
            new_events.withColumn("is_new", lit(True))
        )
        writer = _detect_vote_changes(combined).write.mode("overwrite")
        writer.parquet(join_path(folder, VOTE_CHANGES_FOLDER, f"batch={batch_id}"))
        latest = combined.groupBy("movie_id").agg(
            F.max(feed.event_order_struct("vote_count")).alias("report")
        )
        state_table.upsert(latest.select("movie_id", "report.*"), batch_id)

    return run.each_batch(
        events.select(*state_table.schema.names), "append", write_batch
    )


def read_vote_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `start_vote_changes`."""
    return spark.read.parquet(join_path(folder, VOTE_CHANGES_FOLDER)).drop("batch")


def start_playing_runs(
    messages: DataFrame, folder: str, run: StreamConfig
) -> StreamingQuery:
    """Sessionize each movie's messages and upsert the sessions into `PLAYING_RUNS`.

    Each micro-batch rebuilds its movies' sessions, so a late message can merge two stored sessions.
    """
    table = PLAYING_RUNS.open(messages.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = materialize(_build_partial_sessions(batch_df))
        combined = partial_sessions.unionByName(
            table.read(before=batch_id, keys_of=partial_sessions)
        )
        table.upsert(_merge_sessions(combined), batch_id)

    events = feed.parse_messages_with_movie_id(messages, ["popularity"])
    return run.each_batch(
        events.select("movie_id", "sent_at", "popularity"), "append", write_batch
    )


def _detect_vote_changes(events: DataFrame) -> DataFrame:
    """Return in-order events whose vote count differs from the last accepted event.

    The last accepted event is the latest by event time among those that arrived earlier.
    """
    last_accepted = col("last_accepted")
    with_last_accepted = with_preceding(
        events,
        ["movie_id"],
        ["is_new", "msg_offset"],
        {"last_accepted": running_max(feed.event_order_struct("vote_count"))},
    )
    vote_delta = col("vote_count").cast("bigint") - last_accepted["vote_count"]
    return with_last_accepted.filter(
        (col("sent_at") >= last_accepted["sent_at"]) & (vote_delta != 0)
    ).select(
        "msg_offset",
        "movie_id",
        "sent_at",
        "vote_count",
        vote_delta.alias("votes_gained"),
    )


def _build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate events per movie into time buckets too short to contain a session gap."""
    period = period_start(col("sent_at"), SESSION_GAP).alias("period")
    return (
        events.groupBy("movie_id", period)
        .agg(
            F.min("sent_at").alias("run_start"),
            F.max("sent_at").alias("run_end"),
            count("*").alias("messages"),
            F.max("popularity").alias("peak_popularity"),
        )
        .drop("period")
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    aggregations = [
        F.sum("messages").alias("messages"),
        F.max("peak_popularity").alias("peak_popularity"),
    ]
    return merge_intervals(
        sessions, ["movie_id"], "run_start", "run_end", SESSION_GAP, aggregations
    )

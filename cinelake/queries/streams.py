"""Entry points that run each streaming job over an entire input table.

`output` is a folder. For a job that overwrites a single result table it may also be a database;
such a job can resume only if it is given a `folder` for its checkpoints.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cinelake.filesystem import join_path
from cinelake.jobs.compaction import MessageArchive
from cinelake.operators.lists import arrays_to_json
from cinelake.queries.common import (
    Destination,
    resolve_job_folder,
    resolve_output_path,
    resolve_result_tables,
    available_now_config,
)
from cinelake.sinks.result_tables import ResultTables
from cinelake.sources.tables import read_table, stream_table
from cinelake.sources.topics import FolderTopic
from cinelake.streaming import (
    board,
    casts,
    movies,
    routing,
    top_movies,
    totals,
    trending,
)
from cinelake.streaming.run import StreamConfig


def stream_vote_totals(
    spark: SparkSession,
    data_dir: str,
    output: Destination = None,
    folder: str | None = None,
) -> DataFrame:
    """Sum the votes of lesser-known feed movies per polled list.

    The table `movies_total_ratings` is overwritten after every micro-batch. A message is included
    if its movie has under 1000 votes. Resent messages are not deduplicated.
    """
    messages_df = stream_table(spark, data_dir, "movie_messages")
    tables = resolve_result_tables(spark, output)
    return _run_vote_totals(
        messages_df, tables, resolve_job_folder(spark, tables, folder)
    )


def feed_to_vote_totals(
    spark: SparkSession,
    data_dir: str,
    output: Destination = None,
    folder: str | None = None,
) -> DataFrame:
    """Stream the now-playing pages to a topic, then run `stream_vote_totals` on that topic.

    The producer and the consumer share only the topic, and each has its own checkpoint.
    """
    tables = resolve_result_tables(spark, output)
    folder = resolve_job_folder(spark, tables, folder)
    topic = FolderTopic(join_path(folder, "topic"))
    pages_df = stream_table(spark, data_dir, "playing_pages")
    routing.start_producer(
        pages_df, topic, available_now_config(folder, "feeder")
    ).awaitTermination()
    return _run_vote_totals(topic.read(spark), tables, folder)


def stream_genre_vote_totals(
    spark: SparkSession,
    data_dir: str,
    output: Destination = None,
    folder: str | None = None,
) -> DataFrame:
    """Compute vote totals per genre, overwriting the result table after every micro-batch.

    A message counts once for each genre it lists. An id missing from the genre dimension gets a
    null name.
    """
    start_query = totals.start_genre_totals
    return _run_stream_with_genres(
        start_query, totals.GENRE_TOTALS_TABLE, spark, data_dir, output, folder
    )


def stream_top_100_movies(
    spark: SparkSession,
    data_dir: str,
    output: Destination = None,
    folder: str | None = None,
) -> DataFrame:
    """Maintain a live ranking of the top 100 feed movies by weighted rating.

    Each movie is scored on its latest message only. The same genres are excluded as in the batch
    ranking.
    """
    start_query = top_movies.start_top_movies
    return _run_stream_with_genres(
        start_query, top_movies.TOP_MOVIES_TABLE, spark, data_dir, output, folder
    )


def stream_movie_vote_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute vote totals per movie. Cardinality is high, so a batch writes only changed rows."""
    folder = _run_stream(
        totals.start_movie_totals, "movie_totals", spark, data_dir, output
    )
    return totals.MOVIE_TOTALS.read(spark, folder)


def stream_distinct_vote_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute vote totals per polled list over deduplicated messages.

    Messages with the same key and value count once, regardless of how far apart they arrive.
    """
    folder = _run_stream(
        totals.start_distinct_totals, "distinct_totals", spark, data_dir, output
    )
    return totals.DISTINCT_TOTALS.read(spark, folder)


def stream_hourly_votes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute vote totals per polled list and event-time hour (UTC), for plotting over time.

    Hourly windows are never finalized: a late message updates the window it belongs to.
    """
    folder = _run_stream(
        totals.start_hourly_totals, "hourly_totals", spark, data_dir, output
    )
    return totals.HOURLY_TOTALS.read(spark, folder)


def stream_approx_daily_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct movies playing per day and language.

    `messages` is exact. `movies` comes from a fixed-size sketch with a standard error under 1%.
    """
    folder = _run_stream(
        totals.start_daily_movies, "daily_movies", spark, data_dir, output
    )
    return totals.DAILY_MOVIES.read(spark, folder)


def stream_parsed_movies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    print_rows: bool = False,
) -> DataFrame:
    """Append the messages that count towards the totals to a table, with one column per field.

    `genre_ids` is returned as a JSON string. If `print_rows` is set, rows not yet printed are also
    written to the console without truncation.
    """
    folder = _run_stream(
        routing.start_parsed_movies, "parsed_movies", spark, data_dir, output
    )
    if print_rows:
        messages_df = stream_table(spark, data_dir, "movie_messages")
        routing.start_console_output(
            messages_df, available_now_config(folder, "printing")
        ).awaitTermination()
    return arrays_to_json(routing.read_parsed_movies(spark, folder))


def stream_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine messages without a parseable vote count, which the totals silently drop.

    Returns the quarantined messages, each with a `reason`. All other messages are routed to a
    second output; see `routing.read_triaged`.
    """
    folder = _run_stream(routing.start_triage, "triage", spark, data_dir, output)
    return routing.read_triaged(spark, folder, routing.QUARANTINE).drop("sent_at")


def stream_message_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the topic beyond its retention period, partitioned by UTC send date.

    All messages, even malformed ones, are stored as raw bytes. Returns key and value as strings.
    """
    folder = _run_stream(routing.start_archive, "archive", spark, data_dir, output)
    return routing.read_archive(spark, folder).select(*_archived_columns())


def compact_message_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Archive the topic, then compact and deduplicate its completed daily partitions.

    Messages with the same timestamp, key and value become one row, with their count in `copies`.
    The latest partition is left unchanged.
    """
    folder = resolve_output_path(spark, output)
    archive = MessageArchive(spark, folder)
    messages_df = stream_table(spark, data_dir, "movie_messages")
    archive.start_appending(
        messages_df, available_now_config(folder, "archive")
    ).awaitTermination()
    archive.compact(rows_per_file)
    return archive.read().select(*_archived_columns(), "copies")


def stream_latest_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each feed movie's latest metrics, and when and how often it was seen.

    Messages are ordered by event time, so a late message does not overwrite newer state.
    """
    folder = _run_stream(
        movies.start_latest_movies, "latest_movies", spark, data_dir, output
    )
    return movies.LATEST_MOVIES.read(spark, folder)


def stream_vote_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an event with the vote delta whenever a movie's vote count changes.

    Most messages repeat the previous count and emit nothing. Out-of-order messages, sent before one
    that has already been processed, are also ignored.
    """
    folder = _run_stream(
        movies.start_vote_changes, "vote_changes", spark, data_dir, output
    )
    return movies.read_vote_changes(spark, folder)


def stream_playing_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each movie's messages into playing runs, splitting on gaps of over six hours.

    Returns one row per movie and run, with its message count and peak popularity. A late message
    can bridge a gap and merge two runs.
    """
    folder = _run_stream(
        movies.start_playing_runs, "playing_runs", spark, data_dir, output
    )
    return movies.PLAYING_RUNS.read(spark, folder)


def stream_trending_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the top ten movies by vote gain in 24-hour windows that slide every six hours.

    The gain is a movie's last vote count in the window minus its first. Late messages update the
    windows they belong to.
    """
    folder = _run_stream(trending.start_trending, "trending", spark, data_dir, output)
    return trending.read_trending(spark, folder)


def stream_cast_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each movie's most recently fetched cast from the stream of credits responses.

    Returns one row per cast member. A newer response replaces the entire cast; failed and stale
    responses are ignored.
    """
    folder = _run_stream(
        casts.start_cast_upsert, "casts", spark, data_dir, output, "credit_replies"
    )
    return casts.read_cast_members(spark, folder)


def stream_playing_board(
    spark: SparkSession,
    data_dir: str,
    output: Destination = None,
    folder: str | None = None,
) -> DataFrame:
    """Maintain a live table of playing movies and their lead actors from the feed and the credits.

    A movie is added as soon as it appears on the feed, and is enriched when its credits arrive.
    """
    tables = resolve_result_tables(spark, output)
    config = available_now_config(
        resolve_job_folder(spark, tables, folder), "playing_board"
    )
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("movie_messages", "credit_replies")
    ]
    board.start_playing_board(*streams, tables, config).awaitTermination()
    return tables.keyed(spark, board.PLAYING_BOARD).read()


def _archived_columns() -> list:
    string_columns = [col(name).cast("string") for name in ("key", "value")]
    return ["msg_offset", "sent_date", "sent_at", *string_columns]


def _run_stream(
    start_query: Callable[[DataFrame, str, StreamConfig], StreamingQuery],
    job_name: str,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    source_table: str = "movie_messages",
) -> str:
    """Run a streaming job over `source_table` and return its output folder."""
    folder = resolve_output_path(spark, output)
    source_df = stream_table(spark, data_dir, source_table)
    start_query(
        source_df, folder, available_now_config(folder, job_name)
    ).awaitTermination()
    return folder


def _run_stream_with_genres(
    start_query: Callable[
        [DataFrame, DataFrame, ResultTables, StreamConfig], StreamingQuery
    ],
    table_name: str,
    spark: SparkSession,
    data_dir: str,
    output: Destination,
    folder: str | None,
) -> DataFrame:
    """Run a streaming job that uses the genre dimension and return the table it overwrites."""
    tables = resolve_result_tables(spark, output)
    config = available_now_config(resolve_job_folder(spark, tables, folder), table_name)
    messages_df = stream_table(spark, data_dir, "movie_messages")
    start_query(
        messages_df, read_table(spark, data_dir, "genre_dim"), tables, config
    ).awaitTermination()
    return tables.read(spark, table_name)


def _run_vote_totals(
    messages_df: DataFrame, tables: ResultTables, folder: str
) -> DataFrame:
    table_name = totals.KEY_TOTALS_TABLE
    totals.start_vote_totals(
        messages_df, tables, available_now_config(folder, table_name)
    ).awaitTermination()
    return tables.read(messages_df.sparkSession, table_name)

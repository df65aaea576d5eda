"""Streaming job that ranks movies by votes gained per sliding window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from cinelake.functions.instants import to_microseconds, period_start
from cinelake.operators.joins import dimension_join
from cinelake.operators.ranking import top_k_per_group
from cinelake.plans import feed
from cinelake.scratch import materialize
from cinelake.sinks.keyed_table import TableSpec
from cinelake.streaming.run import StreamConfig

# Each window spans four periods and slides by one period.
TREND_PERIOD = timedelta(hours=6)
PERIODS_PER_WINDOW = 4

_REPORT_DDL = "struct<sent_at: timestamp, msg_offset: bigint, vote_count: int>"
PERIOD_ENDPOINTS = TableSpec(
    "period_ends",
    f"period timestamp, movie_id bigint, first {_REPORT_DDL}, last {_REPORT_DDL}",
    ["period", "movie_id"],
)
# A window with no vote gains gets a sentinel row with a null `place` to replace its stale ranking.
TRENDING = TableSpec(
    "trending_movies",
    "window_start timestamp, place int, movie_id bigint, votes_gained bigint",
    ["window_start"],
)


def start_trending(
    messages: DataFrame, folder: str, run: StreamConfig, k: int = 10
) -> StreamingQuery:
    """Maintain the top `k` movies by votes gained in each 24-hour sliding window.

    State holds each movie's first and last event per period rather than per window, and each
    micro-batch re-ranks only the affected windows.
    """
    endpoints_table = PERIOD_ENDPOINTS.open(messages.sparkSession, folder)
    trending_table = TRENDING.open(messages.sparkSession, folder)
    event = feed.event_order_struct("vote_count")
    period_endpoints = (
        feed.parse_messages_with_movie_id(messages, ["vote_count"])
        .filter(col("vote_count").isNotNull())
        .groupBy(period_start(col("sent_at"), TREND_PERIOD).alias("period"), "movie_id")
        .agg(F.min(event).alias("first"), F.max(event).alias("last"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_periods = (
            endpoints_table.upsert(batch_df, batch_id).select("period").distinct()
        )
        affected_windows = materialize(
            updated_periods.select(_explode_window_starts()).distinct()
        )
        stored = (
            endpoints_table.read()
            .filter(_is_in_window_range(affected_windows))
            .select("*", _explode_window_starts())
        )
        gains = _compute_vote_gains(
            dimension_join(stored, affected_windows, ["window_start"], "left_semi")
        )
        top_movies = top_k_per_group(
            gains, ["window_start"], [desc("votes_gained"), "movie_id"], k
        )
        trending_table.upsert(
            affected_windows.join(top_movies, "window_start", "left"), batch_id
        )

    return run.each_batch(period_endpoints, "update", write_batch)


def read_trending(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `start_trending`, excluding sentinel rows."""
    return TRENDING.read(spark, folder).filter(col("place").isNotNull())


def _explode_window_starts() -> Column:
    slide_micros = to_microseconds(TREND_PERIOD)
    window_starts = [
        unix_micros("period") - offset * slide_micros
        for offset in range(PERIODS_PER_WINDOW)
    ]
    return explode(array(*map(timestamp_micros, window_starts))).alias("window_start")


def _is_in_window_range(windows: DataFrame) -> Column:
    """Return a range predicate on `period` that covers `windows` and allows file skipping."""
    start = unix_micros("window_start")
    last_period = start + (PERIODS_PER_WINDOW - 1) * to_microseconds(TREND_PERIOD)
    bounds = windows.agg(F.min(start), F.max(last_period)).first()
    return col("period").between(
        *[timestamp_micros(lit(bound or 0)) for bound in bounds]
    )


def _compute_vote_gains(period_endpoints: DataFrame) -> DataFrame:
    vote_delta = (
        F.max("last")["vote_count"].cast("bigint") - F.min("first")["vote_count"]
    )
    gains = period_endpoints.groupBy("window_start", "movie_id").agg(
        vote_delta.alias("votes_gained")
    )
    return gains.filter(col("votes_gained") > 0)

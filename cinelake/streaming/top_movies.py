"""Streaming top-k movies by weighted rating, based on each movie's latest message.

Ratings can decrease, so the top `k` alone cannot supply a replacement when a movie drops out. The
job maintains a longer leaderboard containing every movie that ranks at or above its last entry.
Each micro-batch updates it incrementally from the changed movies. All movies are re-ranked only
when fewer than `k` entries remain.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    col,
    collect_set,
    desc,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cinelake.functions.ratings import score_sort_key, weighted_rating
from cinelake.operators.ranking import top_k
from cinelake.plans import feed
from cinelake.plans.catalog import EXCLUDED_GENRES
from cinelake.scratch import materialize
from cinelake.sinks.keyed_table import TableSpec
from cinelake.sinks.result_tables import ResultTables
from cinelake.streaming.run import StreamConfig

TOP_MOVIES_TABLE = "live_top_movies"
LEADERS_PER_PLACE = 10

_SCORE_DDL = "movie_id bigint, title string, vote_average double, vote_count int, weighted_rating double"
# Movies that are ineligible for ranking have a null weighted_rating.
_SCORES = TableSpec("scores", _SCORE_DDL, ["movie_id"])
# All rows share one key, so each upsert replaces the whole leaderboard. A sentinel row with a null
# movie_id ensures that an empty leaderboard also replaces the previous version.
_LEADERBOARD = TableSpec("leaders", f"{_SCORE_DDL}, list int", ["list"])


def start_top_movies(
    messages: DataFrame,
    genres: DataFrame,
    tables: ResultTables,
    run: StreamConfig,
    k: int = 100,
) -> StreamingQuery:
    """Overwrite `TOP_MOVIES_TABLE` with the top `k` movies on each micro-batch.

    The scores and leaderboard tables are part of the query's state and are stored in its
    checkpoint directory. Genres are read once, when the query starts.
    """
    scores_table, leaderboard_table = (
        spec.open(messages.sparkSession, run.checkpoint)
        for spec in (_SCORES, _LEADERBOARD)
    )
    length = k * LEADERS_PER_PLACE
    sentinel_row = messages.sparkSession.range(1).drop("id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_scores = scores_table.upsert(batch_df, batch_id)
        previous_leaderboard = leaderboard_table.read(before=batch_id).filter(
            col("movie_id").isNotNull()
        )
        leaderboard = _update_leaderboard(
            previous_leaderboard.drop("list"), updated_scores, length
        )
        if leaderboard is None or leaderboard.count() < k:
            leaderboard = _get_top_rated(scores_table.read(), length)
        entries = leaderboard.unionByName(sentinel_row, allowMissingColumns=True)
        stored = leaderboard_table.upsert(
            entries.withColumn("list", lit(0)), batch_id
        ).drop("list")
        rank = row_number().over(Window.orderBy(_ranking_order())).alias("place")
        tables.replace(TOP_MOVIES_TABLE, _get_top_rated(stored, k).select(rank, "*"))

    latest = feed.get_latest_movies(
        messages, ["title", "vote_average", "vote_count", "genre_ids"]
    )
    scored = latest.withColumn("weighted_rating", _score(genres)).select(
        *scores_table.schema.names
    )
    return run.each_batch(scored, "update", write_batch)


def _score(genres: DataFrame) -> Column:
    """Return the weighted rating, or null for a negative vote count or an excluded genre."""
    excluded_ids_row = (
        genres.filter(col("name").isin(*EXCLUDED_GENRES)).agg(collect_set("id")).first()
    )
    has_excluded_genre = arrays_overlap(
        "genre_ids", lit(excluded_ids_row[0]).cast("array<bigint>")
    )
    is_eligible = (col("vote_count") >= 0) & ~has_excluded_genre.eqNullSafe(True)
    return when(is_eligible, weighted_rating(col("vote_average"), col("vote_count")))


def _ranking_order() -> Column:
    """Return a sort key for descending weighted rating, with ties broken by movie id."""
    return struct((-score_sort_key(col("weighted_rating"))).alias("score"), "movie_id")


def _get_top_rated(movies: DataFrame, count: int) -> DataFrame:
    return top_k(
        movies.filter(col("weighted_rating").isNotNull()), [_ranking_order()], count
    )


def _update_leaderboard(
    leaderboard: DataFrame, updated_scores: DataFrame, length: int
) -> DataFrame | None:
    """Apply score updates and return the top `length` movies at or above the previous cutoff.

    The cutoff is the sort key of the last entry in `leaderboard`. Return None if it has no entries.
    """
    last_entry = (
        leaderboard.select(_ranking_order().alias("standing"))
        .orderBy(desc("standing"))
        .first()
    )
    if last_entry is None:
        return None
    cutoff = struct(
        lit(last_entry.standing.score).alias("score"),
        lit(last_entry.standing.movie_id).cast("bigint").alias("movie_id"),
    )
    # Both broadcasts are bounded by `length` rows.
    updated_entries = updated_scores.join(
        broadcast(leaderboard), "movie_id", "left_semi"
    )
    unchanged_entries = leaderboard.join(
        broadcast(updated_entries), "movie_id", "left_anti"
    )
    return materialize(
        _get_top_rated(
            unchanged_entries.union(updated_scores.filter(_ranking_order() <= cutoff)),
            length,
        )
    )

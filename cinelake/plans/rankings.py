"""Rank deduplicated movies by weighted rating. All functions expect clean movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, try_divide

from cinelake.functions.ratings import score_sort_key, weighted_rating
from cinelake.operators.ranking import nth_smallest, top_k_per_group, with_rank
from cinelake.plans import catalog
from cinelake.scratch import materialize


def get_top_per_genre(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` rankable movies per genre by weighted rating, breaking ties by id."""
    deduped = catalog.deduplicate_by_id(
        movies, ["id", "name", "rating", "genre", "votes"]
    )
    scored = (
        catalog.filter_rankable(deduped)
        .filter(col("rating").isNotNull() & (col("votes") >= 0))
        .withColumn("weighted_rating", weighted_rating(col("rating"), col("votes")))
        .withColumn("genre", explode(catalog.genre_set()))
    )
    order = [score_sort_key(col("weighted_rating")).desc(), "id"]
    top_movies = top_k_per_group(scored, ["genre"], order, k)
    return top_movies.select("genre", "place", "id", "name", "weighted_rating")


def rank_all_movies(movies: DataFrame) -> DataFrame:
    """Rank all rated movies, using the mean rating and the median vote count as the prior."""
    rated = materialize(
        catalog.deduplicate_by_id(movies, ["id", "rating", "votes"]).filter(
            col("rating").isNotNull() & (col("votes") > 0)
        )
    )
    count, mean_rating = rated.agg(F.count("*"), avg("rating")).first()
    prior = (
        (nth_smallest(rated, "votes", (count + 1) // 2), mean_rating) if count else ()
    )
    scored = rated.withColumn(
        "weighted_rating", weighted_rating(col("rating"), col("votes"), *prior)
    )
    ranked = with_rank(
        scored, score_sort_key(col("weighted_rating")), "place", spread_by="id"
    )
    return ranked.withColumn("top_percent", try_divide(100 * col("place"), lit(count)))

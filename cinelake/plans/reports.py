"""The seven dashboard reports. They take clean movies and do not deduplicate them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    inline,
    struct,
)

from cinelake.functions.ratings import score_sort_key, weighted_rating
from cinelake.operators.joins import dimension_join
from cinelake.operators.ranking import top_k
from cinelake.plans import catalog
from cinelake.plans.people import get_top_earners
from cinelake.scratch import materialize

REPORT_ROW_LIMIT = 100

# Age certificates included in the certificate report.
ACCEPTED_CERTIFICATES = (
    "TV-14",
    "TV-G",
    "TV-PG",
    "Not Rated",
    "TV-MA",
    "TV-Y",
    "TV-Y7",
    "R",
    "PG",
    "Approved",
    "PG-13",
    "TV-Y7-FV",
    "Unrated",
    "T",
    "Passed",
    "E10+",
    "E",
    "G",
    "M",
    "K-A",
    "GP",
    "12",
    "X",
    "PG-12",
    "TV-13",
    "MA-13",
    "AO",
    "NC-17",
    "R-12",
    "MA-17",
    "M/PG",
    "R-15",
    "Open",
    "EC",
    "GA",
    "Banned",
    "R-18",
    "CE",
)


def get_top_movies(movies: DataFrame, k: int = REPORT_ROW_LIMIT) -> DataFrame:
    """Return the top `k` rankable movies by weighted rating, breaking ties by the other columns."""
    scored = catalog.filter_rankable(movies).select(
        "id",
        "name",
        "year",
        "genre",
        "rating",
        "votes",
        weighted_rating(col("rating"), col("votes")).alias("weighted_rating"),
        "directors_id",
        "directors_name",
    )
    score_desc = score_sort_key(col("weighted_rating")).desc_nulls_last()
    return top_k(scored, [score_desc, *catalog.ascending_sort_keys(scored.columns)], k)


def income_by_genre(movies: DataFrame) -> DataFrame:
    """Return the average gross income per genre, in descending order."""
    return (
        explode_genres(movies)
        .groupBy("genre")
        .agg(avg("gross_income").alias("avg_gross_income"))
        .orderBy(desc_nulls_last("avg_gross_income"), "genre")
    )


def directors_income(movies: DataFrame, k: int = REPORT_ROW_LIMIT) -> DataFrame:
    """Return the top `k` directors by the average gross income of their movies."""
    top_directors = get_top_earners(
        movies, col("directors_id"), col("directors_name"), k
    )
    return top_directors.select(
        col("person_name").alias("director_name"), "avg_gross_income"
    )


def count_by_certificate(
    movies: DataFrame, accepted: Sequence[str] = ACCEPTED_CERTIFICATES
) -> DataFrame:
    """Return the movie count per accepted certificate, in descending order."""
    counts = (
        movies.filter(col("certificate").isin(*accepted)).groupBy("certificate").count()
    )
    return counts.orderBy(desc("count"), "certificate")


def get_highest_grossing(genre_rows: DataFrame) -> DataFrame:
    """Return each genre's highest-grossing movies, with ties, from `join_genre_income_range`."""
    return _filter_at_income_bound(genre_rows, "max_gross_income")


def get_lowest_grossing(genre_rows: DataFrame) -> DataFrame:
    """Return each genre's lowest-grossing movies, with ties, from `join_genre_income_range`."""
    return _filter_at_income_bound(genre_rows, "min_gross_income")


def compute_duration_percentages(movies: DataFrame) -> DataFrame:
    """Return the percentage of movies in each non-empty duration bucket, rounded to 2 decimals."""
    counts = movies.groupBy(catalog.duration_bucket().alias("duration")).count()
    counts_with_total = counts.agg(
        collect_list(struct("duration", "count")).alias("classes"),
        F.sum("count").alias("total"),
    )
    return counts_with_total.select(inline("classes"), "total").select(
        "duration", F.round(col("count") * 100 / col("total"), 2).alias("percentage")
    )


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode the genre array of each genre-checked movie, keeping duplicate and empty elements."""
    return catalog.filter_valid_genres(movies).withColumn("genre", explode("genre"))


def join_genre_income_range(movies: DataFrame) -> DataFrame:
    """Join each movie-genre row with a known income to its genre's row count and min/max income.

    A window would sort a whole genre in one task, so the ranges are aggregated and joined back.
    """
    # The catalog uses 0 as a sentinel for unknown income.
    genre_rows = explode_genres(movies.filter(col("gross_income") != 0))
    income_ranges = genre_rows.groupBy("genre").agg(
        count("*").alias("genre_rows"),
        F.min("gross_income").alias("min_gross_income"),
        F.max("gross_income").alias("max_gross_income"),
    )
    return dimension_join(genre_rows, materialize(income_ranges), ["genre"])


def _filter_at_income_bound(genre_rows: DataFrame, bound_col: str) -> DataFrame:
    at_bound = genre_rows.filter(col("gross_income") == col(bound_col))
    return at_bound.select("id", "name", "year", "genre", "gross_income", bound_col)

"""Rankings and breakdowns of the catalog by genre."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import correlations, estimates, genres, rankings
from cinelake.queries.common import read_clean_catalog, publish_table


def gross_against_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max normalize each movie's gross income within its genre.

    Returns one row per genre entry of each genre-checked movie with a known income.
    `range_position` ranges from 0 to 1, and is null if all of the genre's incomes are equal.
    """
    return genres.normalize_gross_by_genre(read_clean_catalog(spark, data_dir))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 distinct rankable movies per genre by weighted rating."""
    return rankings.get_top_per_genre(read_clean_catalog(spark, data_dir))


def full_weighted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank and percentile of every distinct movie that has a rating and votes.

    Ratings are shrunk towards the catalog's mean, with its median vote count as the prior weight,
    so the weighting adapts to any catalog. Tied scores share a rank.
    """
    return rankings.rank_all_movies(read_clean_catalog(spark, data_dir))


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct movie count, mean rating and total income per genre and year.

    `gross_growth` is relative to the previous calendar year, if that year had a positive total.
    `movies_so_far` is the genre's cumulative movie count.
    """
    return genres.compute_yearly_trends(read_clean_catalog(spark, data_dir))


def dashboard_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish pre-aggregated dashboard totals by genre, certificate and duration bucket.

    `level` identifies the dimensions a row is grouped by. Each distinct movie counts at most once
    per row, so totals are not additive across genres.
    """
    totals = genres.compute_dashboard_totals(read_clean_catalog(spark, data_dir))
    return publish_table("dashboard_totals", totals, output)


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring genre pairs with their distinct movie count and average income.

    A `lift` above 1 means that two genres co-occur more often than expected if independent.
    """
    return genres.genre_pairs(read_clean_catalog(spark, data_dir))


def approx_gross_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of the positive gross incomes in each genre.

    Percentiles are used because the biggest hits skew averages. Each value is an observed income,
    with a rank error of at most 0.05%.
    """
    return estimates.estimate_gross_quantiles(read_clean_catalog(spark, data_dir))


def approx_people_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's distinct count of directors and stars, per decade and overall ('all').

    The counts come from sketches, with a standard error under 1%.
    """
    return estimates.estimate_people_per_genre(read_clean_catalog(spark, data_dir))


def catalog_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate duration, rating and votes with gross income, per genre and overall.

    Only positive values are included. A coefficient is null if either measure has zero variance.
    """
    return correlations.compute_correlations(read_clean_catalog(spark, data_dir))

"""Queries on the catalog's directors and stars and their collaboration graph."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import collaboration, people
from cinelake.queries.common import read_clean_catalog
from cinelake.sources.tables import read_table


def movie_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per director or star credit of each clean movie.

    Names are paired with ids by position and keep their inner spaces. A comma within a name
    misaligns the names that follow it.
    """
    return people.explode_credits(read_table(spark, data_dir, "movies_raw"))


def people_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per credited person, with their most common name and movie count per role.

    `spellings` is the number of distinct names that the catalog has for the id.
    """
    return people.build_directory(movie_people(spark, data_dir))


def stars_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 stars by the average gross income of their movies.

    As in `directors_income`, people are grouped by id and name. `credits` is the number of credits
    aggregated for each star.
    """
    return people.get_top_stars_by_income(read_clean_catalog(spark, data_dir))


def director_star_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring director-star pairs with their average rating and total gross income.

    A pair must share at least two distinct movies. Self-pairs are excluded.
    """
    return people.find_director_star_pairs(read_clean_catalog(spark, data_dir))


def director_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each director's distinct movies by year and compare each with the previous one.

    Returns the gap in years, the change in rating, and the director's running average income.
    Movies without a year are excluded.
    """
    return people.build_director_careers(read_clean_catalog(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five most similar movies for each movie, based on shared directors and stars.

    Two movies must share at least two people and have a Jaccard similarity of at least 0.5. The
    search is exact.
    """
    return collaboration.find_similar_movies(read_clean_catalog(spark, data_dir))


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of people who share a movie.

    Returns one row per director or star, with their component (labelled by its first id) and its
    size.
    """
    return collaboration.find_collaboration_groups(read_clean_catalog(spark, data_dir))


def people_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each director and star in the graph of people who share a movie.

    `influence` averages 1 over people with `partners` and is 0.15 for those without. Every score is
    within 0.5% of the exact value.
    """
    return collaboration.compute_influence(read_clean_catalog(spark, data_dir))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's shortest-path distance from the person with the most movies.

    Each hop is a shared movie. Following `via_id` gives a shortest path back to the source. Both
    columns are null for unreachable people.
    """
    return collaboration.compute_degrees_of_separation(
        read_clean_catalog(spark, data_dir)
    )

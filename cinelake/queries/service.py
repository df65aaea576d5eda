"""Queries over the movie service's stored pages and credits, and feed-to-catalog matching."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.jobs.raw_zone import load_cast, load_genres
from cinelake.operators.lists import arrays_to_json
from cinelake.plans import cast, estimates, feed, listings, matching, series
from cinelake.queries.common import (
    Destination,
    read_clean_catalog,
    resolve_output_path,
    publish_table,
)
from cinelake.scratch import materialize
from cinelake.sources.tables import read_table
from cinelake.sources.topics import open_topic


def pages_to_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one message per movie on the stored now-playing pages to the topic `output`.

    The key is the polled list id and the value is the movie's JSON. Failed and malformed pages are
    skipped. Returns the published records with their source page and position.
    """
    items_df = materialize(
        feed.explode_page_items(read_table(spark, data_dir, "playing_pages"))
    )
    open_topic(resolve_output_path(spark, output)).send(feed.to_messages(items_df))
    return items_df.drop("fetched_at")


def listed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored top-rated pages into one typed row per movie per page.

    Failed and malformed pages are skipped. `genre_ids` is serialized as a JSON string.
    """
    listings_df = listings.parse_listed_movies(
        read_table(spark, data_dir, "rated_pages")
    )
    return arrays_to_json(listings_df.drop("fetched_at"))


def listing_vote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vote counts on the top-rated pages with the live feed to show which source lags.

    Returns one row per listed movie with an id. The feed count is the latest one sent at or before
    the fetch time, or null if there is none.
    """
    pages_df = read_table(spark, data_dir, "rated_pages")
    return listings.compute_vote_gaps(
        pages_df, read_table(spark, data_dir, "movie_messages")
    )


def movies_and_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the top-rated movies with genre names to a CSV folder, one row per movie and genre.

    A genre id missing from the genre dimension gets a null name. Movies without genres are
    dropped.
    """
    pages_df, genres_df = (
        read_table(spark, data_dir, name) for name in ("rated_pages", "genre_dim")
    )
    return load_genres(pages_df, genres_df, resolve_output_path(spark, output))


def movie_cast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run `movies_and_genres`, then write the cast of those movies to a second CSV folder.

    Returns one row per cast member. Credits may have been fetched several times, so only the latest
    valid response for each movie is used.
    """
    raw_zone_path = resolve_output_path(spark, output)
    movies_and_genres(spark, data_dir, raw_zone_path)
    return load_cast(read_table(spark, data_dir, "credit_replies"), raw_zone_path)


def credit_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the credits fetcher's worklist: every top-rated movie with its completion status.

    Movies are numbered in lexicographic id order so that fetchers can split the list and resume.
    `attempts` counts all requests, including failed ones.
    """
    listings_df = listings.explode_genre_ids(read_table(spark, data_dir, "rated_pages"))
    return cast.build_credit_worklist(
        listings_df, read_table(spark, data_dir, "credit_replies")
    )


def cast_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cast members added or removed between consecutive fetches of a movie's credits.

    Each valid response is compared by person id with the movie's previous valid response.
    """
    return cast.detect_cast_changes(read_table(spark, data_dir, "credit_replies"))


def cast_gender_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count roles, leads and movies per genre and gender, and compute each gender's share.

    Uses the latest cast of each top-rated movie. A missing gender defaults to 0 (unknown), and a
    lead is the first-billed role.
    """
    listings_df = listings.explode_genre_ids(read_table(spark, data_dir, "rated_pages"))
    movie_genres_df = listings.with_genre_names(
        listings_df, read_table(spark, data_dir, "genre_dim")
    )
    return cast.aggregate_gender_by_genre(
        movie_genres_df, read_table(spark, data_dir, "credit_replies")
    )


def actor_filmographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest casts into each actor's movies, lead count and co-star count.

    Returns one row per person id. `co_stars` is an exact distinct count, so a co-star in several
    shared movies is counted once.
    """
    return cast.build_filmographies(read_table(spark, data_dir, "credit_replies"))


def catalog_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each feed movie to the catalog and compute the rating difference.

    The sources share no ids, so the join key is the lowercased title and year. If several
    candidates match, the one with the most votes is chosen. Unmatched feed movies are retained.
    """
    messages_df = read_table(spark, data_dir, "movie_messages")
    return matching.find_exact_matches(messages_df, read_clean_catalog(spark, data_dir))


def genre_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-genre agreement between the feed and the catalog for movies present in both.

    Movies are matched as in `catalog_feed_match`. Only genres in the service's genre dimension can
    be compared.
    """
    messages_df = read_table(spark, data_dir, "movie_messages")
    genres_df = read_table(spark, data_dir, "genre_dim")
    return matching.compute_genre_agreement(
        messages_df, read_clean_catalog(spark, data_dir), genres_df
    )


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuzzy match candidates for the feed movies that `catalog_feed_match` leaves unmatched.

    Returns, for manual review, every catalog movie with a title edit distance of at most one and a
    year difference of at most one.
    """
    messages_df = read_table(spark, data_dir, "movie_messages")
    return matching.find_fuzzy_matches(messages_df, read_clean_catalog(spark, data_dir))


def approx_frequent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find the feed's most frequent movies, which dominate the vote totals.

    Includes every movie with at least 0.5% of the messages that identify a movie, and none with
    under 0.4%. The count error is less than 0.1% of those messages.
    """
    return estimates.estimate_frequent_movies(
        read_table(spark, data_dir, "movie_messages")
    )


def daily_movie_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each feed movie's metrics into a continuous daily (UTC) series for charting.

    `age_days` is the time since the metrics were sent. Messages need a valid vote count to be used.
    """
    return series.forward_fill_daily_metrics(
        read_table(spark, data_dir, "movie_messages")
    )


def unified_movies(
    spark: SparkSession, data_dir: str, output: Destination = None
) -> DataFrame:
    """Merge all catalog and feed movies into one serving table, with a rating pooled from both.

    Movies are matched as in `catalog_feed_match`, and `source` records where each one appears.
    """
    messages_df = read_table(spark, data_dir, "movie_messages")
    unified_df = matching.unify_movies(messages_df, read_clean_catalog(spark, data_dir))
    return publish_table("unified_movies", unified_df, output)

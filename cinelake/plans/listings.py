"""Movies with their genres, from the service's best-rated pages and from the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, explode, transform
from pyspark.sql.types import LongType, StringType

from cinelake.functions.text import first_year, parse_prefixed_number, remove_spaces
from cinelake.operators.as_of import as_of_join
from cinelake.operators.joins import dimension_join
from cinelake.operators.lists import explode_with_position
from cinelake.plans import catalog, feed
from cinelake.schemas import FEED_MOVIE_SCHEMA, select_fields, build_schema
from cinelake.sources.replies import BEST_RATED

# Movie fields included in the movie-genre table, in column order.
_DETAIL_FIELDS = (
    "overview",
    "popularity",
    "vote_average",
    "vote_count",
    "video",
    "original_title",
    "release_date",
    "adult",
    "original_language",
    "backdrop_path",
    "title",
    "poster_path",
)
MOVIE_GENRE_SCHEMA = build_schema(
    movie_id=LongType(),
    **{name: FEED_MOVIE_SCHEMA[name].dataType for name in _DETAIL_FIELDS},
    genre_name=StringType(),
)


def parse_listed_movies(
    pages: DataFrame, fields: Sequence[str] = tuple(FEED_MOVIE_SCHEMA.names)
) -> DataFrame:
    """Parse usable best-rated pages into one row per non-null item, with its `fields`."""
    usable_pages = BEST_RATED.usable(pages, select_fields(FEED_MOVIE_SCHEMA, fields))
    return (
        explode_with_position(usable_pages, col("items"), "movie")
        .filter(col("movie").isNotNull())
        .select("fetch_id", "fetched_at", "page", "position", "movie.*")
    )


def explode_genre_ids(pages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Explode each listed movie's `genre_ids` into rows of `movie_id`, `fields` and `genre_id`."""
    return parse_listed_movies(pages, ["id", "genre_ids", *fields]).select(
        col("id").alias("movie_id"), *fields, explode("genre_ids").alias("genre_id")
    )


def build_movies_and_genres(pages: DataFrame, genres: DataFrame) -> DataFrame:
    """Return one row per listed movie and genre. Movies without genres are dropped."""
    movie_genres = with_genre_names(explode_genre_ids(pages, _DETAIL_FIELDS), genres)
    return movie_genres.select(*MOVIE_GENRE_SCHEMA.names)


def with_genre_names(df: DataFrame, genres: DataFrame) -> DataFrame:
    """Add the `genre_name` for each row's `genre_id`, or null if it has no match in `genres`."""
    genre_names = genres.select(
        col("id").alias("genre_id"), col("name").alias("genre_name")
    )
    return dimension_join(df, genre_names, ["genre_id"], "left")


def compute_vote_gaps(pages: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare each listed movie's vote count with the feed's latest count as of the fetch time.

    The reported columns are null if the feed had no vote count for the movie by then.
    """
    listed_movies = parse_listed_movies(pages, ["id", "vote_count"]).withColumnRenamed(
        "id", "movie_id"
    )
    feed_votes = (
        feed.parse_messages_with_movie_id(messages, ["vote_count"])
        .filter(col("vote_count").isNotNull())
        .select(
            "movie_id", col("sent_at").alias("fetched_at"), "msg_offset", "vote_count"
        )
    )
    movies_with_id = listed_movies.filter(col("movie_id").isNotNull())
    return as_of_join(
        movies_with_id, feed_votes, ["movie_id"], "fetched_at", "feed"
    ).select(
        "fetch_id",
        "position",
        "movie_id",
        "fetched_at",
        col("vote_count").alias("listed_votes"),
        col("feed.fetched_at").alias("reported_at"),
        col("feed.vote_count").alias("reported_votes"),
        (col("vote_count").cast("bigint") - col("feed.vote_count")).alias("vote_gap"),
    )


def build_typed_catalog_genres(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Return one row per cleaned movie and genre entry, with numeric ids and years.

    `genre_id` is the lowest id in `genres` whose name, with spaces removed, matches the entry.
    """
    director_ids = transform(
        "directors_id",
        lambda raw_id: parse_prefixed_number(raw_id, catalog.PERSON_PREFIX),
    )
    movie_genres = movies.select(
        parse_prefixed_number(col("id"), catalog.MOVIE_PREFIX).alias("movie_id"),
        "name",
        first_year(col("year")).alias("year"),
        "rating",
        "certificate",
        "duration",
        "votes",
        "gross_income",
        array_compact(director_ids).alias("directors_id"),
        "genre",
    ).withColumn("genre", explode("genre"))
    genre_ids = genres.groupBy(remove_spaces(col("name")).alias("genre")).agg(
        F.min("id").alias("genre_id")
    )
    return dimension_join(movie_genres, genre_ids, ["genre"], "left").select(
        *movie_genres.columns, "genre_id"
    )

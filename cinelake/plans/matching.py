"""Match feed movies to the catalog by title and year, since the sources have unrelated ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from cinelake.functions.text import first_year, remove_spaces
from cinelake.operators.edit_distance import join_within_one_edit
from cinelake.operators.joins import dimension_join, salted_join
from cinelake.operators.ranking import first_per_key
from cinelake.plans import catalog, feed
from cinelake.scratch import materialize

_JOIN_KEYS = ["text", "year"]


def find_exact_matches(messages: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join each feed movie to the most-voted clean movie with the same title and year."""
    return _with_best_match(messages, "vote_average", movies, "rating", "left").select(
        "movie_id",
        "title",
        coalesce("candidates", lit(0)).alias("candidates"),
        col("best.id").alias("catalog_id"),
        (col("vote_average") - col("best.rating")).alias("rating_gap"),
    )


def compute_genre_agreement(
    messages: DataFrame, movies: DataFrame, genres: DataFrame
) -> DataFrame:
    """For each genre in `genres`, count the exact matches tagged with it in one or both sources.

    `agreement` is the fraction of those movies on which the feed and the catalog agree.
    """
    matched = materialize(
        _with_best_match(messages, "genre_ids", movies, "genre", "inner").select(
            "movie_id", "genre_ids", "best.genre"
        )
    )
    lookup = (
        genres.select("id", remove_spaces(col("name")))
        .toDF("genre_id", "genre")
        .dropna()
    )
    feed_genre_ids = matched.select("movie_id", explode("genre_ids").alias("genre_id"))
    catalog_genres = matched.select(
        "movie_id", explode(catalog.genre_set()).alias("genre")
    )
    in_feed = dimension_join(feed_genre_ids, lookup, ["genre_id"]).select(
        *catalog_genres.columns
    )
    in_catalog = dimension_join(
        catalog_genres, lookup.select("genre").distinct(), ["genre"]
    )
    overlap_count = count_if(col("in_feed") & col("in_catalog"))
    return (
        in_feed.withColumn("from_feed", lit(True))
        .unionByName(in_catalog.withColumn("from_feed", lit(False)))
        .groupBy("movie_id", "genre")
        .agg(
            F.max("from_feed").alias("in_feed"),
            (~F.min("from_feed")).alias("in_catalog"),
        )
        .groupBy("genre")
        .agg(
            overlap_count.alias("in_both"),
            count_if(~col("in_catalog")).alias("feed_only"),
            count_if(~col("in_feed")).alias("catalog_only"),
            (overlap_count / count("*")).alias("agreement"),
        )
    )


def find_fuzzy_matches(messages: DataFrame, movies: DataFrame) -> DataFrame:
    """Find all clean movies within one edit and one year of each feed movie with no exact match.

    Titles are deduplicated first, so a title shared by many movies is compared only once.
    """
    catalog_movies = materialize(_get_catalog_titles(movies))
    feed_movies = materialize(
        _get_feed_titles(messages).select("movie_id", *_JOIN_KEYS).dropna()
    )
    catalog_keys = catalog_movies.select(*_JOIN_KEYS).distinct()
    unmatched = (
        feed_movies.select(*_JOIN_KEYS)
        .distinct()
        .join(catalog_keys, _JOIN_KEYS, "left_anti")
    )

    title_pairs = join_within_one_edit(
        unmatched.select("text").distinct(), catalog_movies.select("text").distinct()
    )
    fuzzy_keys = materialize(
        unmatched.join(title_pairs.withColumnRenamed("sought", "text"), "text")
        .withColumn("year_gap", explode(lit([-1, 0, 1])))
        .withColumn("known_year", col("year") - col("year_gap"))
        .join(
            catalog_keys.toDF("known", "known_year"),
            ["known", "known_year"],
            "left_semi",
        )
    )
    candidates = salted_join(feed_movies, fuzzy_keys, _JOIN_KEYS, spread_by="movie_id")
    catalog_ids = catalog_movies.select("id", *_JOIN_KEYS).toDF(
        "catalog_id", "known", "known_year"
    )
    matches = salted_join(
        catalog_ids, candidates, ["known", "known_year"], spread_by="catalog_id"
    )
    return matches.select("movie_id", "catalog_id", "edits", "year_gap")


def unify_movies(messages: DataFrame, movies: DataFrame) -> DataFrame:
    """Merge the two sources into one row per movie, with a vote-weighted rating for movies in both.

    If several feed movies match the same clean movie, only the most-voted one is linked to it.
    """
    catalog_movies = materialize(
        catalog.deduplicate_by_id(
            movies, ["id", "name", "year", "rating", "votes", "gross_income"]
        )
    )
    feed_movies = materialize(
        _get_feed_titles(messages, "vote_average", "vote_count", "popularity")
    )
    best_per_title = _get_most_voted_per_title(
        catalog_movies.select("id", "votes", *_build_join_key("name", "year"))
    )
    matches = salted_join(
        feed_movies, best_per_title, _JOIN_KEYS, spread_by="movie_id"
    ).select("*", "best.id")
    links = first_per_key(matches, ["id"], [desc_nulls_last("vote_count"), "movie_id"])
    links = materialize(links.select("id", *feed_movies.columns))

    merged = catalog_movies.join(links.drop("year"), "id", "left").withColumns(
        {"title": col("name"), "year": first_year(col("year"))}
    )
    merged = merged.unionByName(
        feed_movies.join(links, "movie_id", "left_anti"), allowMissingColumns=True
    )
    source = (
        when(isnull("id"), "feed").when(isnull("movie_id"), "catalog").otherwise("both")
    )
    total_votes = weighted_sum = lit(0).cast("bigint")
    for rating_col, votes_col in (("rating", "votes"), ("vote_average", "vote_count")):
        valid_votes = when(isnotnull(rating_col) & (col(votes_col) > 0), col(votes_col))
        total_votes += zeroifnull(valid_votes)
        weighted_sum += zeroifnull(valid_votes * col(rating_col))
    return merged.select(
        col("id").alias("catalog_id"),
        "movie_id",
        source.alias("source"),
        "title",
        "year",
        "gross_income",
        "popularity",
        total_votes.alias("votes"),
        try_divide(weighted_sum, total_votes).alias("rating"),
    )


def _with_best_match(
    messages: DataFrame, feed_field: str, movies: DataFrame, catalog_col: str, how: str
) -> DataFrame:
    """Join feed movies to the catalog, adding the `candidates` count and the `best` match."""
    best_per_title = _get_most_voted_per_title(
        _get_catalog_titles(movies, catalog_col, "votes"), catalog_col
    )
    feed_movies = materialize(_get_feed_titles(messages, feed_field))
    return salted_join(
        feed_movies, best_per_title, _JOIN_KEYS, how, spread_by="movie_id"
    )


def _get_most_voted_per_title(titles: DataFrame, *columns: str) -> DataFrame:
    sort_key = struct(
        col("votes").isNull(), -col("votes").cast("bigint"), "id", *columns
    )
    by_title = titles.groupBy(*_JOIN_KEYS)
    return by_title.agg(count("*").alias("candidates"), F.min(sort_key).alias("best"))


def _get_catalog_titles(movies: DataFrame, *columns: str) -> DataFrame:
    deduped = catalog.deduplicate_by_id(movies, ["id", "name", "year", *columns])
    return deduped.select("id", *columns, *_build_join_key("name", "year")).dropna(
        subset=_JOIN_KEYS
    )


def _get_feed_titles(messages: DataFrame, *fields: str) -> DataFrame:
    latest = feed.get_latest_movies(messages, ["title", "release_date", *fields])
    return latest.select(
        "movie_id", "title", *fields, *_build_join_key("title", "release_date")
    )


def _build_join_key(title_col: str, date_col: str) -> list[Column]:
    """Return the join key columns: the trimmed, lowercased title (null if empty) and the year."""
    normalized_title = nullif(lower(trim(title_col)), lit(""))
    return [normalized_title.alias("text"), first_year(col(date_col)).alias("year")]

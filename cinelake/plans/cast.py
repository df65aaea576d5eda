"""Cast analyses built from movie credits API responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    shiftright,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from cinelake.operators.graph.network import build_network
from cinelake.operators.joins import dimension_join
from cinelake.operators.ranking import first_per_key, with_row_numbers
from cinelake.operators.running import running_max, with_preceding
from cinelake.schemas import CAST_MEMBER_SCHEMA, select_fields
from cinelake.scratch import materialize
from cinelake.sources.replies import CREDITS

LEAD_ORDER = 0
UNKNOWN_GENDER = 0

_CAST_COLUMNS = tuple(name for name in CAST_MEMBER_SCHEMA.names if name != "id")


def get_latest_casts(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the `fetch_id` and `cast` array of the latest valid response for each `movie_id`."""
    valid_responses = CREDITS.usable(
        responses, select_fields(CAST_MEMBER_SCHEMA, fields)
    )
    casts = valid_responses.select("movie_id", "fetch_id", col("items").alias("cast"))
    return first_per_key(casts, ["movie_id"], [desc("fetch_id")])


def get_distinct_movie_ids(movies: DataFrame) -> DataFrame:
    """Return the distinct non-null `movie_id` values for which credits are needed."""
    return movies.select("movie_id").filter(col("movie_id").isNotNull()).distinct()


def get_movie_cast(movies: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per member of the latest cast of each movie in `movies`.

    Responses for other movies are filtered out before parsing.
    """
    matched = dimension_join(
        responses,
        materialize(get_distinct_movie_ids(movies)),
        ["movie_id"],
        "left_semi",
    )
    return get_latest_casts(matched, _CAST_COLUMNS).select(
        "movie_id", inline(array_compact("cast"))
    )


def build_credit_worklist(movies: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each movie with its fetch status, numbered in lexicographic order of `movie_id`."""
    has_cast = CREDITS.accepted() & col("items").isNotNull()
    fetch_status = (
        CREDITS.parse(responses, select_fields(CAST_MEMBER_SCHEMA, ["id"]))
        .groupBy("movie_id")
        .agg(count("*").alias("attempts"), bool_or(has_cast).alias("has_credits"))
    )
    worklist = (
        get_distinct_movie_ids(movies)
        .join(fetch_status, "movie_id", "left")
        .fillna({"attempts": 0, "has_credits": False})
        .withColumn("movie_id", col("movie_id").cast("string"))
    )
    numbered = with_row_numbers(worklist, ["movie_id"], "position")
    return numbered.select("movie_id", "position", "attempts", "has_credits")


def detect_cast_changes(responses: DataFrame) -> DataFrame:
    """Return the people who joined or left a movie's cast between consecutive valid responses."""
    casts = materialize(
        CREDITS.usable(responses, select_fields(CAST_MEMBER_SCHEMA, ["id"])).select(
            "movie_id", "fetch_id", array_compact("items.id").alias("people")
        )
    )
    aggregates = {"previous_fetch_id": running_max(col("fetch_id"))}
    fetch_pairs = with_preceding(
        casts.drop("people"), ["movie_id"], ["fetch_id"], aggregates
    ).dropna()
    snapshots = casts.drop("movie_id")
    changes = stack(
        lit(2),
        *[lit("joined"), array_except("people", "previous_people")],
        *[lit("left"), array_except("previous_people", "people")],
    )
    return (
        fetch_pairs.join(snapshots, "fetch_id")
        .join(
            snapshots.toDF("previous_fetch_id", "previous_people"), "previous_fetch_id"
        )
        .select(*fetch_pairs.columns, changes.alias("change", "people"))
        .select(*fetch_pairs.columns, explode("people").alias("person_id"), "change")
    )


def aggregate_gender_by_genre(
    movie_genres: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compute the gender distribution of roles for each genre.

    `movie_genres` has the columns `movie_id` and `genre_name`. Roles are pre-aggregated per movie,
    so the join to genres processes only a few rows per movie.
    """
    gender = coalesce("gender", lit(UNKNOWN_GENDER)).alias("gender")
    role_counts = (
        get_latest_casts(responses, ["gender", "order"])
        .select("movie_id", inline(array_compact("cast")))
        .groupBy("movie_id", gender)
        .agg(
            count("*").alias("roles"),
            count_if(col("order") == LEAD_ORDER).alias("leads"),
        )
    )
    named_genres = movie_genres.select("movie_id", "genre_name").dropna().distinct()
    totals = (
        role_counts.join(named_genres, "movie_id")
        .groupBy("genre_name", "gender")
        .agg(
            F.sum("roles").alias("roles"),
            F.sum("leads").alias("lead_roles"),
            count("*").alias("movies"),
        )
    )
    genre_roles = F.sum("roles").over(Window.partitionBy("genre_name"))
    return totals.withColumn("percentage", col("roles") / genre_roles * 100)


def build_filmographies(responses: DataFrame) -> DataFrame:
    """Return each actor's movies, lead role count and exact number of co-stars."""
    casts = materialize(
        get_latest_casts(responses, ["id", "name", "order"]).select(
            "movie_id",
            F.filter("cast", lambda member: member["id"].isNotNull()).alias("cast"),
        )
    )
    careers = _aggregate_careers(casts.select("movie_id", inline("cast")))
    groups = casts.select("movie_id", array_distinct("cast.id")).toDF(
        "group", "members"
    )
    co_stars = build_network(groups).degrees().toDF("person_id", "co_stars")
    return careers.join(co_stars, "person_id").select(
        "person_id", "name", "movies", "lead_movies", "co_stars", "movie_ids"
    )


def _aggregate_careers(roles: DataFrame) -> DataFrame:
    """Return each person's name, movie counts and comma-separated movie ids.

    The id string is concatenated from one partial aggregate per range of 2**20 ids, so no single
    task has to collect and sort all movies of a prolific actor.
    """
    movie_id = col("movie_id")
    movie_ids = sort_array(collect_set(movie_id))
    partials = roles.groupBy(
        col("id").alias("person_id"), shiftright(movie_id, 20).alias("id_range")
    ).agg(
        F.min("name").alias("name"),
        size(movie_ids).alias("movies"),
        size(collect_set(when(col("order") == LEAD_ORDER, movie_id))).alias("leads"),
        array_join(movie_ids.cast("array<string>"), ",").alias("text"),
    )
    sorted_partials = sort_array(collect_list(struct("id_range", "text")))
    return partials.groupBy("person_id").agg(
        F.min("name").alias("name"),
        F.sum("movies").alias("movies"),
        F.sum("leads").alias("lead_movies"),
        array_join(sorted_partials["text"], ",").alias("movie_ids"),
    )

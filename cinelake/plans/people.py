"""Transformations for the catalog's directors and stars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from cinelake.functions.text import comma_list, first_year, trimmed_comma_list
from cinelake.operators.lists import explode_with_position, explode_parallel_arrays
from cinelake.operators.pairs import find_recurring_pairs
from cinelake.operators.ranking import top_k
from cinelake.operators.running import running_max, running_sum, with_preceding
from cinelake.plans import catalog
from cinelake.scratch import materialize


def explode_credits(raw: DataFrame) -> DataFrame:
    """Clean the raw catalog and explode it into one row per director or star credit.

    Names are paired with ids by position and keep their inner spaces.
    """

    def build_role_struct(role: str, ids: Column, names: Column) -> Column:
        # Credits are defined by ids, so a null names array must not make the zipped array null.
        entries = arrays_zip(
            ids.alias("person_id"), coalesce(names, array()).alias("person_name")
        )
        return struct(lit(role).alias("role"), entries.alias("entries"))

    stars = [trimmed_comma_list(col(name)) for name in ("stars_id", "stars_name")]
    roles = array(
        build_role_struct("director", col("directors_id"), col("directors_name")),
        build_role_struct("star", *stars),
    )
    credits_by_role = catalog.clean(raw, keep_inner_spaces=True).select(
        "id", inline(roles)
    )
    return (
        explode_with_position(credits_by_role, col("entries"), "entry")
        .select("id", "role", "position", "entry.*")
        .filter(col("person_id").startswith(catalog.PERSON_PREFIX))
    )


def get_most_common_names(credit_rows: DataFrame) -> DataFrame:
    """Return each named person's most common name and spelling count from `explode_credits`."""
    return (
        credit_rows.filter(col("person_name") != "")
        .groupBy("person_id", "person_name")
        .count()
        .groupBy("person_id")
        .agg(
            F.min(struct(-col("count"), "person_name"))["person_name"].alias(
                "person_name"
            ),
            count("*").alias("spellings"),
        )
    )


def build_directory(credit_rows: DataFrame) -> DataFrame:
    """Return each person in `explode_credits` with their most common name and movie counts."""
    movie_counts = (
        credit_rows.select("person_id", "role", "id")
        .distinct()
        .groupBy("person_id")
        .agg(
            count_if(col("role") == "director").alias("directed"),
            count_if(col("role") == "star").alias("starred"),
        )
    )
    return (
        movie_counts.join(get_most_common_names(credit_rows), "person_id", "left")
        .fillna({"spellings": 0})
        .select("person_id", "person_name", "spellings", "directed", "starred")
    )


def get_top_earners(movies: DataFrame, ids: Column, names: Column, k: int) -> DataFrame:
    """Return the top `k` people in the parallel `ids` and `names` arrays by average gross income.

    Groups by both id and name, so people who share a name stay separate, as do spelling variants.
    """
    averages = (
        explode_parallel_arrays(movies, person_id=ids, person_name=names)
        .filter(col("person_id").startswith(catalog.PERSON_PREFIX))
        .groupBy("person_id", "person_name")
        .agg(count("*").alias("credits"), avg("gross_income").alias("avg_gross_income"))
    )
    order = [
        desc_nulls_last("avg_gross_income"),
        "person_id",
        asc_nulls_last("person_name"),
    ]
    return top_k(averages, order, k)


def get_top_stars_by_income(movies: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` stars by the average gross income of their clean movies."""
    top_stars = get_top_earners(
        movies, comma_list(col("stars_id")), comma_list(col("stars_name")), k
    )
    return top_stars.withColumnsRenamed(
        {"person_id": "star_id", "person_name": "star_name"}
    )


def find_director_star_pairs(movies: DataFrame) -> DataFrame:
    """Aggregate rating and gross for director-star pairs that share at least two clean movies."""
    columns = ["id", "rating", "gross_income", "directors_id", "stars_id"]
    people_by_movie = catalog.deduplicate_by_id(movies, columns).select(
        col("id").alias("group"),
        catalog.director_set().alias("lefts"),
        catalog.star_set().alias("rights"),
        "rating",
        "gross_income",
    )
    total_gross = zeroifnull(F.sum("gross_income"))
    pairs = find_recurring_pairs(
        materialize(people_by_movie), avg("rating"), total_gross
    )
    return pairs.filter(col("left") != col("right")).toDF(
        "director_id", "star_id", "movies", "avg_rating", "total_gross"
    )


def build_director_careers(movies: DataFrame) -> DataFrame:
    """Compute lag and running metrics over each director's dated clean movies, ordered by year."""
    director_movies = (
        catalog.deduplicate_by_id(
            movies, ["id", "year", "rating", "gross_income", "directors_id"]
        )
        .withColumn("year", first_year(col("year")))
        .filter(col("year").isNotNull())
        .withColumn("director_id", explode(catalog.director_set()))
        .drop("directors_id")
    )
    gross = col("gross_income")
    has_gross = gross.isNotNull().cast("int")
    running_aggs = {
        "earlier_movies": running_sum(lit(1)),
        "earlier_gross": running_sum(gross),
        "earlier_with_gross": running_sum(has_gross),
        "previous": running_max(struct("year", "id", "rating")),
    }
    return with_preceding(
        director_movies, ["director_id"], ["year", "id"], running_aggs
    ).select(
        "director_id",
        "id",
        (col("earlier_movies") + 1).cast("int").alias("movie_no"),
        "year",
        (col("year") - col("previous.year")).alias("years_since_previous"),
        (col("rating") - col("previous.rating")).alias("rating_change"),
        try_divide(
            col("earlier_gross") + coalesce(gross, lit(0.0)),
            col("earlier_with_gross") + has_gross,
        ).alias("avg_gross_so_far"),
    )

"""Analyses by genre. Each takes cleaned movies and uses those that pass genre validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    grouping,
    lit,
    posexplode,
    size,
    try_divide,
    when,
)

from cinelake.functions.text import first_year
from cinelake.plans import catalog
from cinelake.plans.reports import join_genre_income_range
from cinelake.scratch import materialize


def normalize_gross_by_genre(movies: DataFrame) -> DataFrame:
    """Min-max normalize gross income to [0, 1] within each genre, for movies with earnings."""
    min_income = col("min_gross_income")
    max_income = col("max_gross_income")
    normalized_income = try_divide(
        col("gross_income") - min_income, max_income - min_income
    )
    return join_genre_income_range(movies).select(
        "id",
        "genre",
        "gross_income",
        "genre_rows",
        min_income,
        max_income,
        normalized_income.alias("range_position"),
    )


def compute_yearly_trends(movies: DataFrame) -> DataFrame:
    """Compute movie counts, rating, income and year-over-year income growth per genre and year."""
    yearly_stats = (
        _get_distinct_valid_movies(movies, ["year", "rating", "gross_income"])
        .withColumn("year", first_year(col("year")))
        .filter(col("year").isNotNull())
        .withColumn("genre", explode("genres"))
        .groupBy("genre", "year")
        .agg(
            count("*").alias("movies"),
            avg("rating").alias("avg_rating"),
            coalesce(F.sum("gross_income"), lit(0.0)).alias("total_gross"),
        )
    )
    year_window = Window.partitionBy("genre").orderBy("year")
    prev_year_gross = F.max("total_gross").over(year_window.rangeBetween(-1, -1))
    return yearly_stats.withColumns(
        {
            "gross_growth": when(
                prev_year_gross > 0, col("total_gross") / prev_year_gross - 1
            ),
            "movies_so_far": F.sum("movies").over(year_window),
        }
    )


def compute_dashboard_totals(movies: DataFrame) -> DataFrame:
    """Compute counts and averages for every combination of genre, certificate and duration bucket.

    `level` identifies the grouping set, e.g. 'g-d'. A rolled-up dimension is marked '-' and is null.
    """
    partials = _compute_partial_aggregates(
        _get_distinct_valid_movies(
            movies, ["rating", "certificate", "duration", "gross_income"]
        ),
        ["genres", "certificate", catalog.duration_bucket().alias("duration_class")],
        ["rating", "gross_income"],
    )
    # A cube over genre would count a movie once per genre. A null genre represents the total.
    by_genre = partials.withColumn("genre", explode(array_append("genres", lit(None))))
    other_dims = ["certificate", "duration_class"]
    level = concat(
        when(col("genre").isNull(), "-").otherwise("g"),
        when(grouping("certificate") == 1, "-").otherwise("c"),
        when(grouping("duration_class") == 1, "-").otherwise("d"),
    )
    grouping_sets = [
        ["genre", *dims] for dims in (other_dims, other_dims[:1], other_dims[1:], [])
    ]
    totals = by_genre.groupingSets(grouping_sets, "genre", *other_dims).agg(
        level.alias("level"),
        F.sum("movies").alias("movies"),
        *_means_from_partials(["rating", "gross_income"]),
    )
    return totals.select(
        "level", "genre", *other_dims, "movies", "avg_rating", "avg_gross_income"
    )


def genre_pairs(movies: DataFrame) -> DataFrame:
    """Compute genre co-occurrence. `lift` is the observed count over the count expected by chance.

    Movies are pre-aggregated by genre combination, so pairs are generated once per combination
    rather than once per movie.
    """
    partials = materialize(
        _compute_partial_aggregates(
            _get_distinct_valid_movies(movies, ["gross_income"]),
            ["genres"],
            ["gross_income"],
        )
    )
    total_movies = partials.agg(F.sum("movies")).first()[0] or 0
    exploded = partials.select("*", posexplode("genres").alias("index", "genre_a"))
    remaining_genres = F.slice("genres", col("index") + 2, size("genres"))
    pairs = (
        exploded.withColumn("genre_b", explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("movies").alias("movies"), *_means_from_partials(["gross_income"]))
    )
    genre_counts = exploded.groupBy("genre_a").agg(F.sum("movies").cast("double"))
    lift = col("movies") * float(total_movies) / (col("with_a") * col("with_b"))
    return (
        pairs.join(genre_counts.toDF("genre_a", "with_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "with_b"), "genre_b")
        .select("genre_a", "genre_b", "movies", lift.alias("lift"), "avg_gross_income")
    )


def _get_distinct_valid_movies(movies: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by id, apply genre validation, and select `columns` and the `genres` set."""
    valid_movies = catalog.filter_valid_genres(
        catalog.deduplicate_by_id(movies, [*columns, "genre"])
    )
    return valid_movies.select(*columns, catalog.genre_set().alias("genres"))


def _compute_partial_aggregates(
    movies: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Compute the `movies` count per key, plus the sums and counts for `_means_from_partials`."""
    return movies.groupBy(*keys).agg(
        count("*").alias("movies"),
        *[F.sum(name).alias(f"sum_{name}") for name in measures],
        *[count(name).alias(f"count_{name}") for name in measures],
    )


def _means_from_partials(measures: Sequence[str]) -> list[Column]:
    return [
        try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(f"avg_{name}")
        for name in measures
    ]

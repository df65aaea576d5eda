"""Approximate aggregates from mergeable sketches, whose size does not grow with the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lpad,
    percentile_approx,
    pmod,
    xxhash64,
)

from cinelake.functions.instants import utc_date
from cinelake.functions.text import first_year
from cinelake.operators.lists import explode_parallel_arrays
from cinelake.plans import catalog, feed
from cinelake.plans.reports import explode_genres

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of a quantile is at most 1/2000.
_QUANTILE_ACCURACY = 2000
# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14
# A frequent-items sketch of this size has a count error below 0.05% of its input messages.
_MAX_TRACKED_MOVIES = 6000
_NUM_SKETCHES = 16


def estimate_gross_quantiles(
    movies: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of positive gross income per genre from cleaned movies."""
    probabilities = [percentile / 100 for percentile in percentiles]
    genre_quantiles = (
        explode_genres(movies.filter(col("gross_income") > 0))
        .groupBy("genre")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("gross_income", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    exploded = explode_parallel_arrays(
        genre_quantiles, percent=lit(list(percentiles)), gross_income=col("quantiles")
    )
    return exploded.select("genre", "percent", "value_count", "gross_income")


def estimate_people_per_genre(movies: DataFrame) -> DataFrame:
    """Estimate each genre's distinct count of directors and stars, per decade and for 'all'."""
    year = first_year(col("year"))
    decade = coalesce(lpad((year - year % 10).cast("string"), 4, "0"), lit("unknown"))
    decade_sketches = (
        catalog.filter_valid_genres(movies)
        .select("genre", decade.alias("decade"), catalog.people_set().alias("people"))
        .withColumn("genre", explode(catalog.genre_set()))
        .withColumn("person_id", explode("people"))
        .groupBy("genre", "decade")
        .agg(_distinct_sketch("person_id").alias("sketch"))
    )
    return (
        decade_sketches.withColumn("decade", explode(array("decade", lit("all"))))
        .groupBy("genre", "decade")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("people"))
    )


def estimate_daily_movies(messages: DataFrame) -> DataFrame:
    """Estimate distinct movies per UTC day and language, along with the exact message count."""
    return (
        feed.parse_messages_with_movie_id(messages, ["original_language"])
        .groupBy(utc_date(col("sent_at")).alias("sent_date"), "original_language")
        .agg(
            count("*").alias("messages"),
            hll_sketch_estimate(_distinct_sketch("movie_id")).alias("movies"),
        )
    )


def estimate_frequent_movies(messages: DataFrame) -> DataFrame:
    """Find the heavy-hitter movies among messages with a movie id.

    The result includes every movie with at least 0.5% of those messages and none with under 0.4%.
    Movies are hash-partitioned into a fixed number of sketches, so merging is spread across tasks.
    """
    min_frequency = 0.0045
    top_movies = call_function(
        "approx_top_k", col("movie_id"), lit(int(1 / 0.004)), lit(_MAX_TRACKED_MOVIES)
    )
    return (
        feed.parse_messages_with_movie_id(messages)
        .groupBy(pmod(xxhash64("movie_id"), lit(_NUM_SKETCHES)))
        .agg(count("*").alias("seen"), top_movies.alias("top"))
        .agg(F.sum("seen").alias("seen"), flatten(collect_list("top")).alias("top"))
        .select("seen", inline("top").alias("movie_id", "messages"))
        .filter(col("messages") >= min_frequency * col("seen"))
        .drop("seen")
    )


def _distinct_sketch(column: str) -> Column:
    return hll_sketch_agg(column, _HLL_PRECISION)

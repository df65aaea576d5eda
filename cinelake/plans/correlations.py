"""Correlations between the catalog's measures, per genre and overall.

Pearson's coefficient is a plain aggregate. Spearman's needs the sum of the products of each movie's
two ranks. Movies are joined only with the ranks of a pair's higher-cardinality (`finer`) measure.
Those ranks are summed per value of the lower-cardinality (`coarser`) measure, and each sum is
multiplied by that value's rank.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    inline,
    least,
    lit,
    nullif,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cinelake.operators.joins import find_hot_keys_from_counts, salted_join
from cinelake.operators.running import running_sum, with_preceding
from cinelake.plans import catalog
from cinelake.scratch import materialize

MEASURES = ("duration", "gross_income", "rating", "votes")

# Genres are never empty, so the empty string is a safe sentinel for the all-movies group.
_ALL_MOVIES = ""
_COLUMNS = ("id", "genre", *MEASURES)
# Measures are indexed by descending cardinality. The order does not affect the result.
_MEASURES_BY_CARDINALITY = ("gross_income", "votes", "duration", "rating")
_SAMPLE_KEYS = ["genre", "finer", "coarser"]
_VALUE_KEYS = ["value", "measure", "genre"]
# Sums of rank products grow cubically with the movie count and risk catastrophic cancellation.
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"
_ZERO_TOLERANCE = 1e-9


def compute_correlations(movies: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations per genre (null for all) and pair of `MEASURES`."""
    genre_movies = materialize(
        _explode_genre_groups(
            catalog.filter_valid_genres(catalog.deduplicate_by_id(movies, _COLUMNS))
        )
    )
    samples = _build_measure_pairs(genre_movies).groupBy(
        *_SAMPLE_KEYS, "measure_a", "measure_b"
    )
    pearson = samples.agg(
        count("*").alias("movies"), _pearson_coefficient("a", "b").alias("pearson")
    )
    genre = nullif("genre", lit(_ALL_MOVIES)).alias("genre")
    return pearson.join(_compute_spearman(genre_movies), _SAMPLE_KEYS).select(
        genre, "measure_a", "measure_b", "movies", "pearson", "spearman"
    )


def _explode_genre_groups(movies: DataFrame) -> DataFrame:
    """Explode each movie into one row per genre, plus one for the all-movies group.

    Measures that are not positive and finite are set to null.
    """

    def nullify_invalid(name: str) -> Column:
        value = col(name).cast("double")
        return when((value > 0) & (value < float("inf")), value).alias(name)

    groups = array_append(catalog.genre_set(), _ALL_MOVIES)
    return movies.select(
        "id", explode(groups).alias("genre"), *map(nullify_invalid, MEASURES)
    )


def _build_measure_pairs(genre_movies: DataFrame) -> DataFrame:
    """Return the values `a` and `b` per movie, genre and measure pair, where both are non-null."""

    def build_pair(a: str, b: str) -> Column:
        labels = [*sorted(map(_MEASURES_BY_CARDINALITY.index, (a, b))), a, b]
        return struct(*map(lit, labels), col(a).alias("a"), col(b).alias("b"))

    pairs = inline(array(*[build_pair(a, b) for a, b in combinations(MEASURES, 2)]))
    columns = ("finer", "coarser", "measure_a", "measure_b", "a", "b")
    return genre_movies.select("genre", pairs.alias(*columns)).dropna(subset=["a", "b"])


def _compute_spearman(genre_movies: DataFrame) -> DataFrame:
    """Compute `spearman` per sample (genre and measure pair); null if either is constant."""
    unpivoted_measures = posexplode(array(*_MEASURES_BY_CARDINALITY)).alias(
        "measure", "value"
    )
    values = genre_movies.select("*", unpivoted_measures).dropna(subset="value")
    ranks = materialize(_compute_mean_ranks(values))
    sample_ranks = _get_ranks_by_sample(ranks)
    finer_ranks = sample_ranks.filter("measure = finer")
    coarser_ranks = sample_ranks.filter("measure = coarser")
    # Materialize so that no task holds both the join's sort buffer and the aggregation table.
    movie_ranks = materialize(_join_finer_ranks(values, ranks))
    combined_ranks = coarser_ranks.unionByName(movie_ranks, allowMissingColumns=True)
    rank_sums = combined_ranks.groupBy("value", *_SAMPLE_KEYS).agg(
        F.max("ties").alias("ties"),
        F.max("rank").alias("rank"),
        F.sum("finer_rank").alias("finer_ranks"),
    )
    samples = finer_ranks.unionByName(rank_sums, allowMissingColumns=True).groupBy(
        _SAMPLE_KEYS
    )
    return samples.agg(_spearman_coefficient().alias("spearman"))


def _compute_mean_ranks(values: DataFrame) -> DataFrame:
    """Rank each distinct `value` per `measure` and group, without sorting a group in one task.

    `count` is the number of movies with the value. Among movies where measure x is also non-null,
    `ties_x` is the number with the value and `rank_x` is their mean rank, doubled to be an integer.
    """
    tie_columns = {name: f"ties_{name}" for name in MEASURES}
    counts = values.groupBy(_VALUE_KEYS).agg(
        count("*").alias("count"),
        *[count(name).alias(tie_columns[name]) for name in MEASURES],
    )
    running_sums = {
        f"below_{name}": running_sum(col(tie_columns[name])) for name in MEASURES
    }
    # Materialize the counts because splitting them into ranges reads them twice.
    cumulative_counts = with_preceding(
        materialize(counts), ["genre", "measure"], ["value"], running_sums
    )
    ranks = [
        (2 * col(f"below_{name}") + col(tie_columns[name]) + 1).alias(f"rank_{name}")
        for name in MEASURES
    ]
    return cumulative_counts.select(*counts.columns, *ranks)


def _get_ranks_by_sample(ranks: DataFrame) -> DataFrame:
    """Unpivot to the `ties` and `rank` of each measure value in each sample that contains it."""
    rank_structs = [
        struct(
            lit(index), col(f"ties_{name}").alias("n"), col(f"rank_{name}").alias("r")
        )
        for index, name in enumerate(_MEASURES_BY_CARDINALITY)
    ]
    unpivoted = ranks.select(
        *_VALUE_KEYS, inline(array(*rank_structs)).alias("partner", "ties", "rank")
    )
    is_in_sample = (col("partner") != col("measure")) & (col("ties") > 0)
    return unpivoted.filter(is_in_sample).withColumns(
        {
            "finer": least("measure", "partner"),
            "coarser": greatest("measure", "partner"),
        }
    )


def _join_finer_ranks(values: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return each movie's `finer_rank` per sample, with its `value` of the coarser measure."""
    coarser_measures = dict(enumerate(_MEASURES_BY_CARDINALITY[1:], start=1))
    measure = col("measure")
    coarser_values = {
        name: when(measure < index, col(name))
        for index, name in coarser_measures.items()
    }
    paired_values = values.withColumns(coarser_values).dropna(
        how="all", subset=list(coarser_values)
    )
    finer_ranks = ranks.filter(measure < max(coarser_measures))
    joined = salted_join(
        paired_values,
        finer_ranks,
        _VALUE_KEYS,
        spread_by="id",
        hot=find_hot_keys_from_counts(finer_ranks, _VALUE_KEYS),
    )
    pair_structs = [
        struct(lit(index), col(name).alias("value"), col(f"rank_{name}").alias("rank"))
        for index, name in coarser_measures.items()
    ]
    pair_columns = inline(array(*pair_structs)).alias("coarser", "value", "finer_rank")
    movie_ranks = joined.select("genre", measure.alias("finer"), pair_columns).dropna(
        subset="value"
    )
    return movie_ranks.withColumn("finer_rank", col("finer_rank").cast("double"))


def _spearman_coefficient() -> Column:
    """Return the Spearman aggregate over the distinct values of both measures.

    Only the coarser measure's rows have `finer_ranks`.
    """
    is_finer = col("finer_ranks").isNull()
    rank = col("rank").cast(_EXACT_DECIMAL_TYPE)
    squares = col("ties") * rank * rank
    products = col("finer_ranks").cast(_EXACT_DECIMAL_TYPE) * rank
    num_movies = F.sum(when(is_finer, col("ties"))).cast(_EXACT_DECIMAL_TYPE)

    def centred_sum(terms: Column) -> Column:
        # The doubled ranks of n movies have mean n + 1, regardless of ties.
        return (F.sum(terms) - num_movies * (num_movies + 1) * (num_movies + 1)).cast(
            "double"
        )

    sum_squares_product = centred_sum(when(is_finer, squares)) * centred_sum(
        when(~is_finer, squares)
    )
    return _snap_to_zero(try_divide(centred_sum(products), sqrt(sum_squares_product)))


def _pearson_coefficient(a: str, b: str) -> Column:
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = when(
        has_variance, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    )
    return _snap_to_zero(coefficient)


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= _ZERO_TOLERANCE, 0.0).otherwise(value)

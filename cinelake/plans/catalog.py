"""Cleaning of the scraped catalog, and the filters on cleaned movies that reports share."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    desc_nulls_last,
    get,
    lit,
    sort_array,
    when,
)

from cinelake.functions.text import (
    comma_list,
    grouped_number,
    has_unit,
    parse_number_with_unit,
    trimmed_comma_list,
)
from cinelake.operators.ranking import first_per_key
from cinelake.schemas import CATALOG_COLUMNS

MOVIE_PREFIX = "tt"
PERSON_PREFIX = "nm"
DURATION_UNIT = "min"
ARRAY_COLUMNS = ("genre", "directors_id", "directors_name")

# Genres excluded from rankings.
EXCLUDED_GENRES = ("Adult", "Game-Show", "Animation")

# Duration buckets as (inclusive upper bound in minutes, label), then the label for longer movies.
DURATION_BUCKETS = ((60, "Less than 1 hour"), (120, "1-2 hours"), (180, "2-3 hours"))
LONGEST_DURATION_BUCKET = "More than 3 hours"


def clean(raw: DataFrame, keep_inner_spaces: bool = False) -> DataFrame:
    """Keep the rows with a movie id and a positive duration, and parse their text columns.

    `duration` is parsed to minutes, `gross_income` to a number (null if unparseable), and `genre`,
    `directors_id` and `directors_name` to arrays. Array elements have all spaces removed, or are
    only trimmed if `keep_inner_spaces` is set. Duplicate rows are kept.
    """
    split = trimmed_comma_list if keep_inner_spaces else comma_list
    return raw.filter(has_movie_id() & (_parse_duration_minutes() > 0)).withColumns(
        {
            "duration": _parse_duration_minutes(),
            "gross_income": grouped_number(col("gross_income")),
            **{name: split(col(name)) for name in ARRAY_COLUMNS},
        }
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `clean` drops, with the first failed check as `reason`."""
    reason = (
        when(col("id").isNull(), "missing_id")
        .when(~has_movie_id(), "bad_id")
        .when(col("duration").isNull(), "missing_duration")
        .when(~has_unit(col("duration"), DURATION_UNIT), "bad_duration")
        .when(coalesce(_parse_duration_minutes(), lit(0)) == 0, "duration_out_of_range")
    )
    return raw.withColumn("reason", reason).filter(col("reason").isNotNull())


def filter_valid_genres(movies: DataFrame) -> DataFrame:
    """Keep the cleaned movies whose first genre looks valid rather than like a misaligned field."""
    return movies.filter(has_valid_genre())


def filter_rankable(
    movies: DataFrame, excluded_genres: Sequence[str] = EXCLUDED_GENRES
) -> DataFrame:
    """Keep the movies that pass genre validation and have none of the `excluded_genres`."""
    return filter_valid_genres(movies).filter(
        ~arrays_overlap("genre", lit(list(excluded_genres)))
    )


def deduplicate_by_id(
    movies: DataFrame, columns: Sequence[str] = CATALOG_COLUMNS
) -> DataFrame:
    """Deduplicate cleaned movies by id, so repeated scrapes count once, and select `columns`.

    The row with the most votes is kept. Ties are broken by the catalog columns, ascending.
    """
    # Columns after the last requested one cannot affect the result, so they can be pruned.
    tiebreak_columns = CATALOG_COLUMNS[1 : 1 + max(map(CATALOG_COLUMNS.index, columns))]
    sort_keys = [desc_nulls_last("votes"), *ascending_sort_keys(tiebreak_columns)]
    return first_per_key(movies, ["id"], sort_keys).select(*columns)


def ascending_sort_keys(columns: Sequence[str]) -> list[Column]:
    """Return ascending, nulls-last sort keys for cleaned columns, comparing arrays as strings."""
    keys = [
        array_join(name, ",") if name in ARRAY_COLUMNS else col(name)
        for name in columns
    ]
    return [key.asc_nulls_last() for key in keys]


def has_movie_id() -> Column:
    """Return whether `id` starts with the movie prefix."""
    return col("id").startswith(MOVIE_PREFIX)


def has_valid_genre() -> Column:
    """Return whether the first genre starts with an uppercase A-Z, ignoring leading whitespace."""
    return get("genre", 0).rlike(r"\A\s*[A-Z]")


def genre_set() -> Column:
    """Return a cleaned movie's distinct non-empty genres, sorted."""
    return sort_array(array_distinct(array_remove("genre", "")))


def duration_bucket() -> Column:
    """Return the label of a cleaned movie's duration bucket."""
    labels = [
        when(col("duration") <= limit, label) for limit, label in DURATION_BUCKETS
    ]
    return coalesce(*labels, lit(LONGEST_DURATION_BUCKET))


def director_set() -> Column:
    """Return a cleaned movie's distinct director ids, or an empty array if it has none."""
    return _person_ids(col("directors_id"))


def star_set() -> Column:
    """Return a cleaned movie's distinct star ids, or an empty array if it has none."""
    return _person_ids(comma_list(col("stars_id")))


def people_set() -> Column:
    """Return a cleaned movie's distinct director and star ids, or an empty array if it has none."""
    return array_union(director_set(), star_set())


def _person_ids(raw_ids: Column) -> Column:
    valid_ids = F.filter(raw_ids, lambda raw_id: raw_id.startswith(PERSON_PREFIX))
    return array_distinct(coalesce(valid_ids, array()))


def _parse_duration_minutes() -> Column:
    return parse_number_with_unit(col("duration"), DURATION_UNIT)

"""Publish the cleaned catalog as five normalized tables for ad hoc queries.

Each `row_key` is a surrogate key hashed from the row's natural key, so it is stable across loads
without any stored state. The integrity check detects hash collisions before publishing.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, explode, lit, xxhash64

from cinelake.plans import catalog, people
from cinelake.scratch import materialize, scratch_scope
from cinelake.sinks.result_tables import ResultTables

# Maps each bridge table to its foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    "movie_genres": {"movie_key": "movies", "genre_key": "genres"},
    "credits": {"movie_key": "movies", "person_key": "people"},
}


class IntegrityError(ValueError):
    """Raised for a duplicate primary key or an orphaned foreign key."""


def publish_catalog(raw_df: DataFrame, tables: ResultTables) -> dict[str, DataFrame]:
    """Validate the five tables, overwrite them if the checks pass, and return them by name."""
    with scratch_scope(raw_df.sparkSession):
        staged_tables = {
            name: materialize(df)
            for name, df in build_normalized_tables(raw_df).items()
        }
        check_integrity(staged_tables)
        return {name: tables.replace(name, df) for name, df in staged_tables.items()}


def build_normalized_tables(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Build the deduplicated movies, genres and people tables, and their bridge tables."""
    movies_df = materialize(catalog.deduplicate_by_id(catalog.clean(raw_df)))
    genres_df = catalog.filter_valid_genres(movies_df).withColumn(
        "genre", explode(catalog.genre_set())
    )
    people_by_role = create_map(
        lit("director"), catalog.director_set(), lit("star"), catalog.star_set()
    )
    credits_df = movies_df.select(
        _key("id", "movie_key"), explode(people_by_role).alias("role", "people")
    )
    credits_df = credits_df.withColumn("person_id", explode("people"))
    names_df = people.get_most_common_names(people.explode_credits(raw_df))
    people_df = (
        credits_df.select("person_id").distinct().join(names_df, "person_id", "left")
    )
    list_columns = (*catalog.ARRAY_COLUMNS, "stars_id", "stars_name")
    return {
        "movies": movies_df.select(_key("id"), "*").drop(*list_columns),
        "genres": genres_df.select(_key("genre"), "genre").distinct(),
        "people": people_df.select(
            _key("person_id"), "person_id", col("person_name").alias("name")
        ),
        "movie_genres": genres_df.select(
            _key("id", "movie_key"), _key("genre", "genre_key")
        ),
        "credits": credits_df.select(
            "movie_key", _key("person_id", "person_key"), "role"
        ),
    }


def check_integrity(tables: dict[str, DataFrame]) -> None:
    """Raise `IntegrityError` unless all primary keys are unique and all foreign keys resolve."""
    checks = {}
    for bridge_table, references in FOREIGN_KEYS.items():
        for column, parent_table in references.items():
            key_counts_df = tables[parent_table].groupBy("row_key").count()
            foreign_keys_df = (
                tables[bridge_table].select(col(column).alias("row_key")).distinct()
            )
            checks[f"{parent_table}.row_key is repeated"] = key_counts_df.filter(
                col("count") > 1
            )
            checks[f"{bridge_table}.{column} is not in {parent_table}"] = (
                foreign_keys_df.join(key_counts_df, "row_key", "left_anti")
            )
    violation_dfs = [df.select(lit(message)) for message, df in checks.items()]
    if violations := reduce(DataFrame.union, violation_dfs).distinct().collect():
        raise IntegrityError("; ".join(sorted(message for message, in violations)))


def _key(column: str, name: str = "row_key") -> Column:
    return xxhash64(column).alias(name)

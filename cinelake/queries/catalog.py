"""Queries that ingest, read, clean and update the catalog."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cinelake.jobs.catalog_tables import FOREIGN_KEYS, publish_catalog
from cinelake.jobs.deliveries import RatingHistory, StoredCatalog
from cinelake.jobs.raw_zone import land_catalog, load_typed_catalog
from cinelake.operators.joins import dimension_join
from cinelake.operators.lists import arrays_to_json, arrays_to_strings
from cinelake.plans import catalog, exports, keywords
from cinelake.queries.common import (
    Destination,
    read_clean_catalog,
    resolve_output_path,
    publish_table,
    resolve_result_tables,
)
from cinelake.sources.catalog_csv import record_cells, with_types
from cinelake.sources.tables import read_table


def land_raw_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the source CSV records into the raw zone, leaving field values unchanged.

    Downstream jobs must be replayable from the raw zone, so nothing is trimmed or cast.
    Only headers and blank records are dropped. Empty or missing fields become null.
    """
    cells = record_cells(read_table(spark, data_dir, "movie_csv_records"))
    return land_catalog(cells, resolve_output_path(spark, output))


def read_typed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source CSV records into raw catalog rows with numeric `rating` and `votes`.

    Fields are mapped by position because header names vary between exports. Values that fail the
    numeric cast become null and the row is kept.
    """
    return with_types(record_cells(read_table(spark, data_dir, "movie_csv_records")))


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid catalog rows, with durations, incomes and arrays parsed from strings.

    All reports use these rows; see `catalog.clean`. Arrays are returned as comma-separated strings.
    """
    return arrays_to_strings(read_clean_catalog(spark, data_dir))


def genre_checked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean movies that have a valid genre list.

    A scraped row with misaligned columns has another value in its genre field. Such rows are
    detected by a first element that does not start with A to Z.
    """
    movies = catalog.filter_valid_genres(read_clean_catalog(spark, data_dir))
    return arrays_to_strings(movies.select("id", "name", "year", "genre"))


def rankable_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre-checked movies eligible for ranking: no adult films, game shows or animation."""
    movies = catalog.filter_rankable(read_clean_catalog(spark, data_dir))
    return arrays_to_strings(
        movies.select("id", "name", "year", "genre", "rating", "votes")
    )


def distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the clean catalog by movie id, for analyses that must count each movie once.

    Votes grow over time, so the row with the most votes is treated as the latest scrape. All
    columns come from that row.
    """
    return arrays_to_strings(
        catalog.deduplicate_by_id(read_clean_catalog(spark, data_dir))
    )


def publish_lists_as_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean catalog to the `clean_catalog` table, serializing arrays as JSON strings.

    Intended for databases and tools without array support. Null arrays stay null.
    """
    movies = read_clean_catalog(spark, data_dir)
    selected = movies.select(
        "id", "name", "duration", "gross_income", *catalog.ARRAY_COLUMNS
    )
    return publish_table("clean_catalog", arrays_to_json(selected), output)


def typed_catalog_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed catalog to a CSV folder, with one row per movie and genre.

    Movie ids, director ids and years are converted to numbers, and genre ids are looked up in the
    service's genre dimension. Failed conversions and lookups produce null.
    """
    raw, genres = (
        read_table(spark, data_dir, name) for name in ("movies_raw", "genre_dim")
    )
    return load_typed_catalog(raw, genres, resolve_output_path(spark, output))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each exported id as added, changed or unchanged, as a dry run of `catalog_upsert`.

    For changed movies, also returns the columns that differ and the votes gained.
    """
    raw = read_table(spark, data_dir, "movies_raw")
    return exports.detect_changes(raw, read_table(spark, data_dir, "movie_csv_records"))


def catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert exports into the stored catalog, replacing all rows for an id with its latest record.

    Returns the full catalog, where `source_file` identifies the export an updated row came from.
    Late and duplicate exports are safe because they are ordered by file name, not arrival time.
    """
    stored = StoredCatalog(spark, resolve_output_path(spark, output))
    stored.initialize(read_table(spark, data_dir, "movies_raw"))
    stored.merge(read_table(spark, data_dir, "movie_csv_records"))
    return stored.read()


def refresh_income_by_genre(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored genre income from the rows that the exports add or replace.

    The result matches `income_by_genre` on the merged catalog, plus each genre's row count
    (`entries`) and the number of those rows that have an income.
    """
    stored = StoredCatalog(spark, resolve_output_path(spark, output))
    stored.initialize(read_table(spark, data_dir, "movies_raw"))
    stored.track_income()
    stored.merge(read_table(spark, data_dir, "movie_csv_records"))
    return stored.income_by_genre()


def rating_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each movie's rating across exports as an SCD Type 2 history.

    A version is valid from the file in which a rating first appears to the file in which it next
    changes. `to_file` is null for the current version.
    """
    history = RatingHistory(spark, resolve_output_path(spark, output))
    history.merge(read_table(spark, data_dir, "movie_csv_records"))
    return history.read()


def plot_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top five keywords from each distinct movie's plot summary by TF-IDF.

    A word's score is its term frequency times the log of its inverse document frequency.
    """
    return keywords.plot_keywords(read_clean_catalog(spark, data_dir))


def publish_catalog_tables(
    spark: SparkSession, data_dir: str, output: Destination = None
) -> DataFrame:
    """Publish the catalog as movies, genres and people tables, plus two bridge tables.

    Returns all rows as read back, with their `table_name` and foreign keys resolved to natural keys.
    """
    tables = publish_catalog(
        read_table(spark, data_dir, "movies_raw"), resolve_result_tables(spark, output)
    )
    tables["movies"] = tables["movies"].withColumnRenamed("id", "movie_id")
    natural_keys = {"movies": "movie_id", "genres": "genre", "people": "person_id"}
    for bridge_table, references in FOREIGN_KEYS.items():
        for foreign_key, target in references.items():
            lookup = tables[target].select(
                col("row_key").alias(foreign_key), natural_keys[target]
            )
            tables[bridge_table] = dimension_join(
                tables[bridge_table], lookup, [foreign_key]
            )
    labelled = [df.withColumn("table_name", lit(name)) for name, df in tables.items()]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled
    )
    return combined.select(
        "table_name", *natural_keys.values(), "role", "name", "row_key"
    )

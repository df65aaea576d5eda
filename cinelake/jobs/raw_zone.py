"""Jobs that load the raw zone. Rerunning a job overwrites its output folder.

Each job returns a DataFrame read back from that folder.
"""

from pyspark.sql import DataFrame, SparkSession

from cinelake.filesystem import join_path, glob_paths
from cinelake.operators.lists import arrays_to_strings
from cinelake.plans import cast, catalog, listings
from cinelake.schemas import CATALOG_STRING_SCHEMA
from cinelake.sinks.csv_folder import read_csv, overwrite_and_read_csv
from cinelake.sinks.result_tables import FolderTables
from cinelake.sources.catalog_csv import with_types

CATALOG_FOLDER = "movies"
GENRES_FOLDER = "movies_and_genres"
CAST_FOLDER = "cast"
TYPED_CATALOG_FOLDER = "typed_catalog_genres"


def land_catalog(
    source_df: DataFrame, raw_zone: str, as_parquet: bool = False
) -> DataFrame:
    """Land the source catalog, keeping every field as an unmodified string.

    CSV can be opened with any tool. Parquet enables column pruning in downstream jobs.
    """
    if as_parquet:
        return FolderTables(raw_zone).replace(CATALOG_FOLDER, source_df)
    return overwrite_and_read_csv(source_df, join_path(raw_zone, CATALOG_FOLDER))


def read_landed_catalog(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Read the landed catalog from Parquet or CSV and cast it to the raw catalog schema."""
    folder = join_path(raw_zone, CATALOG_FOLDER)
    if glob_paths(spark, folder, "part-00000-*.parquet"):
        return with_types(spark.read.schema(CATALOG_STRING_SCHEMA).parquet(folder))
    return with_types(read_csv(spark, folder, CATALOG_STRING_SCHEMA))


def load_genres(pages_df: DataFrame, genres_df: DataFrame, raw_zone: str) -> DataFrame:
    """Write one row per movie and genre from the top-rated pages."""
    return overwrite_and_read_csv(
        listings.build_movies_and_genres(pages_df, genres_df),
        join_path(raw_zone, GENRES_FOLDER),
    )


def load_cast(responses_df: DataFrame, raw_zone: str) -> DataFrame:
    """Write one row per cast member of each movie that `load_genres` wrote."""
    spark = responses_df.sparkSession
    movie_genres_df = read_csv(
        spark, join_path(raw_zone, GENRES_FOLDER), listings.MOVIE_GENRE_SCHEMA
    )
    return overwrite_and_read_csv(
        cast.get_movie_cast(movie_genres_df, responses_df),
        join_path(raw_zone, CAST_FOLDER),
    )


def load_typed_catalog(
    raw_df: DataFrame, genres_df: DataFrame, raw_zone: str
) -> DataFrame:
    """Write the cleaned catalog with numeric ids and years, one row per movie and genre."""
    typed_df = listings.build_typed_catalog_genres(catalog.clean(raw_df), genres_df)
    return overwrite_and_read_csv(
        arrays_to_strings(typed_df), join_path(raw_zone, TYPED_CATALOG_FOLDER)
    )

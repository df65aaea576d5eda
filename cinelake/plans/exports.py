"""Subsequent catalog exports, parsed as updates to the catalog.

File names contain the export date, so updates are ordered by file name, regardless of when the
file arrived.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lag,
    lead,
    struct,
    when,
)

from cinelake.functions.csv_cells import has_sound_quoting
from cinelake.operators.joins import hybrid_broadcast_join
from cinelake.operators.ranking import first_per_key
from cinelake.plans import catalog
from cinelake.schemas import CATALOG_COLUMNS
from cinelake.scratch import materialize
from cinelake.sources.catalog_csv import split_records, with_types


def parse_updates(records: DataFrame) -> DataFrame:
    """Parse complete, validly quoted movie records, adding types, `source_file` and `record_no`."""
    parsed_records = split_records(records.filter(has_sound_quoting(col("csv_text"))))
    valid_records = parsed_records.filter(
        (col("cell_count") == len(CATALOG_COLUMNS)) & catalog.has_movie_id()
    )
    return with_types(valid_records).select(
        *CATALOG_COLUMNS, col("file_name").alias("source_file"), "record_no"
    )


def export_order() -> Column:
    """Return a sort key that orders updates from oldest to newest."""
    return struct("source_file", "record_no")


def get_latest_updates(records: DataFrame) -> DataFrame:
    """Parse the records with `parse_updates` and return the latest update for each id."""
    return first_per_key(
        parse_updates(records), ["id"], [desc("source_file"), desc("record_no")]
    )


def detect_changes(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Compare each id's latest update to its raw rows, giving the change type and columns."""
    latest_updates = materialize(get_latest_updates(records))
    new_values = latest_updates.select("id", struct(*CATALOG_COLUMNS).alias("new"))
    changed_columns = [
        when(bool_or(~col(name).eqNullSafe(col("new")[name])), name)
        for name in CATALOG_COLUMNS
    ]
    diffs = (
        hybrid_broadcast_join(raw.filter(catalog.has_movie_id()), new_values, ["id"])
        .groupBy("id")
        .agg(
            concat_ws(",", *changed_columns).alias("changed_columns"),
            F.max("votes").alias("votes_before"),
        )
    )
    change_type = (
        when(col("changed_columns").isNull(), "added")
        .when(col("changed_columns") == "", "unchanged")
        .otherwise("changed")
    )
    return latest_updates.join(diffs, "id", "left").select(
        "id",
        change_type.alias("change"),
        "changed_columns",
        (col("votes").cast("bigint") - col("votes_before")).alias("votes_gained"),
        "source_file",
    )


def get_latest_per_file(updates: DataFrame) -> DataFrame:
    """Return the last record for each id within each source file."""
    return first_per_key(updates, ["id", "source_file"], [desc("record_no")])


def build_rating_history(ratings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per id, with one version per run of exports with the same rating.

    `ratings` has one row per `id` and `source_file`, so the size of a window partition is bounded
    by the number of exports.
    """
    file_window = Window.partitionBy("id").orderBy("source_file")
    # The struct distinguishes a null rating in the previous file from having no previous file.
    rating = struct("rating")
    versions = (
        ratings.withColumn("is_new", ~rating.eqNullSafe(lag(rating).over(file_window)))
        .withColumn("version", count_if("is_new").over(file_window).cast("int"))
        .groupBy("id", "version", "rating")
        .agg(F.min("source_file").alias("from_file"), count("*").alias("exports"))
    )
    to_file = lead("from_file").over(Window.partitionBy("id").orderBy("version"))
    return versions.select(
        "id", "version", "rating", "from_file", to_file.alias("to_file"), "exports"
    )

"""Test that merges produce the same tables regardless of file order, batching or redelivery."""

import pytest

from cinelake.jobs.deliveries import (
    CATALOG,
    RATING_VERSIONS,
    RatingHistory,
    StoredCatalog,
)
from cinelake.sinks.keyed_table import KeyedTable
from cinelake.sources.tables import read_table
from tests.builders import make_csv_records, create_df, make_movie
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows

# Files arrive out of order, and two of them are delivered twice.
FILE_BATCHES = [["day-3.csv"], ["day-1.csv", "day-4.csv"], ["day-10.csv", "day-3.csv"]]
FILE_BATCHES += [["day-2.csv", "day-1.csv"]]


def read_batches(spark, data_dir):
    records_df = read_table(spark, data_dir, "movie_csv_records")
    return [
        records_df.filter(records_df.file_name.isin(files)) for files in FILE_BATCHES
    ]


def create_csv_records_df(spark, file_name, *rows):
    return create_df(spark, make_csv_records(file_name, *rows), "movie_csv_records")


def fail_writes_to(monkeypatch, layout):
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, rows, version):
        if table.path.endswith(layout.name):
            raise OSError("connection lost")
        return original_upsert(table, rows, version)

    monkeypatch.setattr(KeyedTable, "upsert", failing_upsert)


@pytest.mark.usefixtures("as_if_large")
def test_catalog_and_income_handle_late_and_duplicate_files(
    spark, awkward_dir, tmp_path
):
    for batch_df in read_batches(spark, awkward_dir):
        catalog = StoredCatalog(spark, str(tmp_path))
        catalog.initialize(read_table(spark, awkward_dir, "movies_raw"))
        catalog.track_income()
        catalog.merge(batch_df)
    assert_matches_sql(catalog.read(), "catalog_upsert", awkward_dir)
    assert_matches_sql(
        catalog.income_by_genre(), "refresh_income_by_genre", awkward_dir
    )


def test_history_handles_late_and_duplicate_files(spark, awkward_dir, tmp_path):
    for batch_df in read_batches(spark, awkward_dir):
        history = RatingHistory(spark, str(tmp_path))
        history.merge(batch_df)
    assert_matches_sql(history.read(), "rating_history", awkward_dir)


def test_extreme_incomes_are_retracted_without_precision_loss(spark, tmp_path):
    raw_rows = [
        make_movie("tt1", gross_income="0.25"),
        make_movie("tt2", gross_income="1.7e308", genre="Drama, War"),
        make_movie("tt2", gross_income="1e999"),
        make_movie("tt2", gross_income="-5e-324"),
    ]
    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.initialize(create_df(spark, raw_rows, "movies_raw"))
    catalog.track_income()
    catalog.merge(
        create_csv_records_df(spark, "a.csv", make_movie("tt2", duration="unknown"))
    )
    assert collect_rows(catalog.income_by_genre()) == [("Drama", 1, 1, 0.25)]


def test_merge_is_atomic_and_retryable_after_failure(spark, tmp_path, monkeypatch):
    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.initialize(create_df(spark, [make_movie(gross_income="10")], "movies_raw"))
    catalog.track_income()
    batch_df = create_csv_records_df(spark, "a.csv", make_movie(gross_income="30"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_writes_to(patch, CATALOG)
        catalog.merge(batch_df)
    assert collect_rows(catalog.read().select("gross_income")) == [("10",)]
    assert collect_rows(catalog.income_by_genre()) == [("Drama", 1, 1, 10.0)]

    catalog.merge(batch_df)
    assert collect_rows(catalog.income_by_genre()) == [("Drama", 1, 1, 30.0)]


def test_late_file_splits_history_version_when_failed_merge_is_retried(
    spark, tmp_path, monkeypatch
):
    history = RatingHistory(spark, str(tmp_path))
    history.merge(
        create_csv_records_df(spark, "a.csv", make_movie()).union(
            create_csv_records_df(spark, "c.csv", make_movie())
        )
    )
    late_df = create_csv_records_df(
        spark, "b.csv", make_movie(rating=1.0), make_movie(rating=None)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_writes_to(patch, RATING_VERSIONS)
        history.merge(late_df)
    assert collect_rows(history.read()) == [("tt1", 1, 7.5, "a.csv", None, 2)]

    history.merge(late_df)
    versions = [
        (1, 7.5, "a.csv", "b.csv"),
        (2, None, "b.csv", "c.csv"),
        (3, 7.5, "c.csv", None),
    ]
    assert_same_rows(history.read(), [("tt1", *version, 1) for version in versions])


def test_merge_requires_initialized_catalog(spark, tmp_path):
    with pytest.raises(ValueError, match="not been initialized"):
        StoredCatalog(spark, str(tmp_path)).merge(
            create_csv_records_df(spark, "a.csv", make_movie())
        )

"""Tests for the drop folder, catalog tables and archive compaction. All corruption is simulated."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from cinelake.jobs import catalog_tables, compaction
from cinelake.queries import catalog, statements
from cinelake.sinks.result_tables import open_tables
from cinelake.sources.tables import stream_table
from cinelake.streaming.run import StreamConfig
from tests.builders import (
    append_parquet_file,
    timestamp_at,
    create_df,
    make_message,
    make_movie,
)
from tests.compare import assert_same_rows, collect_rows, run_sql

RELATED_ROWS_SQL = """
SELECT 'movies', id, NULL, NULL, NULL, name FROM distinct_rows
UNION SELECT 'movie_genres', id, unnest(genres), NULL, NULL, NULL
      FROM distinct_rows WHERE genre_is_sound
UNION SELECT 'genres', NULL, unnest(genres), NULL, NULL, NULL
      FROM distinct_rows WHERE genre_is_sound
UNION SELECT 'credits', id, NULL, unnest(directors), 'director', NULL FROM distinct_rows
UNION SELECT 'credits', id, NULL, unnest(stars), 'star', NULL FROM distinct_rows
UNION SELECT 'people', NULL, NULL, person_id, NULL, person_name
      FROM team_members LEFT JOIN people_directory USING (person_id)
"""


@pytest.mark.usefixtures("as_if_large")
def test_normalized_tables_contain_full_catalog(spark, awkward_dir):
    catalog_df = catalog.publish_catalog_tables(spark, awkward_dir).drop("row_key")
    assert_same_rows(
        catalog_df,
        run_sql(awkward_dir, statements.prepend_dependencies(RELATED_ROWS_SQL)),
    )


def test_keys_are_stable_across_reloads_and_integrity_error_blocks_publish(
    spark, database, monkeypatch
):
    def publish(*movies: dict) -> set[tuple]:
        published_dfs = catalog_tables.publish_catalog(
            create_df(spark, movies, "movies_raw"), tables
        )
        return set(collect_rows(published_dfs["movies"].select("id", "row_key")))

    tables = open_tables(database)
    assert publish(make_movie("tt5")) < publish(
        make_movie("tt1"), make_movie("tt5", name="Renamed")
    )
    monkeypatch.setattr(
        catalog_tables, "_key", lambda _, name="row_key": lit(1).alias(name)
    )
    with pytest.raises(
        catalog_tables.IntegrityError, match="people.row_key is repeated"
    ):
        publish(make_movie("tt9"))
    assert tables.read(spark, "movies").count() == 2


def test_compaction_rewrites_only_closed_partitions_with_new_messages(
    spark, tmp_path, monkeypatch
):
    def append_messages(
        archive: compaction.MessageArchive, offsets_by_day: dict[int, list[int]]
    ) -> None:
        days = offsets_by_day.items()
        rows = [
            make_message(n, "same", sent_at=timestamp_at(days=day))
            for day, offsets in days
            for n in offsets
        ]
        append_parquet_file(tmp_path, "movie_messages", rows)
        messages_df = stream_table(spark, str(tmp_path), "movie_messages")
        archive.start_appending(
            messages_df, StreamConfig(str(tmp_path / "at"))
        ).awaitTermination()

    def list_partition_files(day: int) -> list[Path]:
        return sorted(
            tmp_path.rglob(f"sent_date={timestamp_at(days=day).date()}/*.parquet")
        )

    def assert_archive_rows(*expected: tuple) -> None:
        assert_same_rows(archive.read().select("msg_offset", "copies"), list(expected))

    archive = compaction.MessageArchive(spark, str(tmp_path))
    append_messages(archive, {0: [1], 1: [2, 3]})
    append_messages(archive, {0: [4], 2: [5, 6]})
    archive.compact()
    assert_archive_rows((1, 2), (2, 2), (5, 1), (6, 1))
    assert len(list_partition_files(0)) == 1 and archive.superseded() == []

    untouched_files, archive = list_partition_files(1) + list_partition_files(
        2
    ), compaction.MessageArchive(spark, str(tmp_path))
    append_messages(archive, {0: [7]})
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="does not stand"
    ):
        patch.setattr(compaction, "_messages_per_day", lambda df: object())
        archive.compact()
    assert_archive_rows((1, 2), (7, 1), (2, 2), (5, 1), (6, 1))
    archive.compact()
    assert_archive_rows((1, 3), (2, 2), (5, 1), (6, 1))
    assert list_partition_files(1) + list_partition_files(2) == untouched_files
    assert len(archive.superseded()) == 2 and len(list_partition_files(0)) == 3

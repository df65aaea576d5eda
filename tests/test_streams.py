"""Tests that streaming results are independent of batch boundaries, restarts and retries."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cinelake import queries
from cinelake.queries import statements
from cinelake.sinks.keyed_table import KeyedTable
from cinelake.sinks.result_tables import FolderTables
from cinelake.sources.tables import stream_table, table_path
from cinelake.sources.topics import FolderTopic
from cinelake.streaming import top_movies, totals
from cinelake.streaming.run import StreamConfig
from tests.builders import append_parquet_file, timestamp_at, create_df, make_message
from tests.compare import (
    collect_rows,
)

STREAMS = [
    name for name in statements.names() if name.startswith(("stream_", "feed_to_"))
]


def delete_last_commits(output_dir: Path) -> None:
    """Delete each stream's latest commit to simulate a crash after writing its last batch."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def make_vote_message(offset: int, vote_count: int, **time_offset) -> dict:
    return make_message(
        offset, {"id": 1, "vote_count": vote_count}, sent_at=timestamp_at(**time_offset)
    )


def test_write_failure_fails_batch_without_data_loss(spark, tmp_path):
    append_parquet_file(tmp_path, "movie_messages", [make_vote_message(1, 5)])
    messages_df = stream_table(spark, str(tmp_path), "movie_messages")
    config = StreamConfig(str(tmp_path / "checkpoint"))
    (tmp_path / "a-file").write_text("no folder can be made in here")
    unwritable_tables = FolderTables(str(tmp_path / "a-file"))
    with pytest.raises(StreamingQueryException):
        totals.start_vote_totals(
            messages_df, unwritable_tables, config
        ).awaitTermination()

    tables = FolderTables(str(tmp_path / "tables"))
    totals.start_vote_totals(messages_df, tables, config).awaitTermination()
    assert collect_rows(tables.read(spark, totals.KEY_TOTALS_TABLE)) == [("k", 5.0)]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    append_parquet_file(tmp_path, "movie_messages", [make_vote_message(1, 5)])
    append_parquet_file(tmp_path, "movie_messages", [make_vote_message(2, 6)])
    topic = FolderTopic(table_path(str(tmp_path), "movie_messages"), batch_size=1)
    tables = FolderTables(str(tmp_path / "tables"))
    config = StreamConfig(str(tmp_path / "checkpoint"), every="100 milliseconds")
    query = totals.start_vote_totals(topic.read(spark), tables, config)
    try:
        query.processAllAvailable()
        assert query.isActive
        assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 2
        assert collect_rows(tables.read(spark, totals.KEY_TOTALS_TABLE)) == [
            ("k", 11.0)
        ]
    finally:
        query.stop()


def test_full_ranking_is_recomputed_only_when_top_candidates_are_exhausted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(top_movies, "LEADERS_PER_PLACE", 2)
    original_read, tables_read = KeyedTable.read, []

    def record_read(table, **kwargs):
        tables_read.append(Path(table.path).name)
        return original_read(table, **kwargs)

    def run_ranking_batch(
        batch_id: int, ratings: dict[int, float | None]
    ) -> tuple[list[int], int]:
        payloads = [
            {"id": n, "vote_count": 500, "vote_average": r} for n, r in ratings.items()
        ]
        append_parquet_file(
            tmp_path,
            "movie_messages",
            [make_message(batch_id * 10 + p["id"], p) for p in payloads],
        )
        messages_df = stream_table(spark, str(tmp_path), "movie_messages")
        tables = FolderTables(str(tmp_path))
        config = StreamConfig(str(tmp_path / "checkpoint"))
        genres_df = create_df(spark, [], "genre_dim")
        top_movies.start_top_movies(
            messages_df, genres_df, tables, config, k=2
        ).awaitTermination()
        ranking = (
            tables.read(spark, top_movies.TOP_MOVIES_TABLE).orderBy("place").collect()
        )
        return [row.movie_id for row in ranking], tables_read.count("scores")

    monkeypatch.setattr(KeyedTable, "read", record_read)
    assert run_ranking_batch(0, {1: 9.0, 2: 8.0, 3: 7.0, 4: 6.0, 5: 5.0, 6: 4.0}) == (
        [1, 2],
        1,
    )
    assert run_ranking_batch(1, {1: 4.5, 2: None, 6: 7.0}) == ([3, 6], 1)
    assert run_ranking_batch(2, {3: 1.0, 6: 1.0}) == ([4, 5], 2)

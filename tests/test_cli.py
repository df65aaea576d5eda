"""Test jobs end to end through the CLI, using CSV source files."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from cinelake import cli, queries
from cinelake.jobs.deliveries import RatingHistory, StoredCatalog
from cinelake.jobs.raw_zone import read_landed_catalog
from cinelake.sinks.result_tables import open_tables
from cinelake.sources.tables import table_path
from cinelake.streaming import casts, routing, totals
from tests.builders import (
    append_parquet_file,
    timestamp_at,
    make_csv_records,
    make_message,
    make_movie,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def run(spark, monkeypatch):
    """Return a CLI runner that uses the test SparkSession. Keyword arguments become options."""
    monkeypatch.setattr(cli, "job_session", lambda name: spark)

    def run_command(*args: str, **options) -> None:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([*args, *flags])

    return run_command


def write_csv_file(path, *rows) -> None:
    path.write_text(
        "".join(
            record["csv_text"] + "\n" for record in make_csv_records(path.name, *rows)
        )
    )


def test_run_all_overwrites_reports_and_resumes_stream_on_rerun(
    spark, run, tmp_path, database
):
    write_csv_file(
        tmp_path / "movies.csv",
        make_movie(),
        make_movie("tt2", gross_income="3,000"),
        make_movie("bad"),
    )
    for offset in (1, 2):
        append_parquet_file(
            tmp_path, "movie_messages", [make_message(offset, {"vote_count": 5})]
        )
        run(
            "run-all",
            source=tmp_path / "movies.csv",
            raw_zone=tmp_path / "raw",
            topic=table_path(str(tmp_path), "movie_messages"),
            tables=database,
            checkpoint=tmp_path / "checkpoint",
        )

    def read_result(table_name: str, *columns: str):
        return open_tables(database).read(spark, table_name).select(*columns or ["*"])

    assert_same_rows(read_result("top_100_movies", "genre"), [('["Drama"]',)] * 2)
    assert collect_rows(read_result("income_by_genre")) == [("Drama", 2000.0)]
    assert collect_rows(read_result("directors_income")) == [("AnnLee", 2000.0)]
    assert collect_rows(read_result("movies_in_certificate_category")) == [("PG", 2)]
    assert collect_rows(read_result("highest_grossing_movies", "id")) == [("tt2",)]
    assert collect_rows(read_result("lowest_grossing_movies", "id")) == [("tt1",)]
    assert collect_rows(read_result("movie_duration_percentage")) == [
        ("1-2 hours", 100.0)
    ]
    assert collect_rows(read_result("movies_total_ratings")) == [("k", 10.0)]


def test_land_overwrites_previous_data_in_either_format(spark, run, tmp_path):
    for i, file_format in enumerate(["csv", "parquet", "csv"]):
        row = make_movie(f"tt{i}", name=' "padded" ')
        write_csv_file(tmp_path / "movies.csv", row)
        run(
            "land",
            source=tmp_path / "movies.csv",
            raw_zone=tmp_path / "raw",
            format=file_format,
        )
        assert collect_rows(read_landed_catalog(spark, str(tmp_path / "raw"))) == [
            tuple(row.values())
        ]


def test_merge_upserts_incremental_csv_into_landed_catalog(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setenv("CINELAKE_RAW_ZONE", str(tmp_path / "raw"))
    write_csv_file(tmp_path / "first.csv", make_movie(), make_movie("tt2"))
    write_csv_file(
        tmp_path / "later.csv", make_movie("tt2", rating=9.0, description="two\nlines")
    )
    run("land", source=tmp_path / "first.csv")
    run(
        "merge",
        exports=tmp_path / "later.csv",
        records="multi-line",
        output=tmp_path / "out",
    )

    merged_df = StoredCatalog(spark, str(tmp_path / "out")).read()
    expected = [("tt1", "A plot.", None), ("tt2", "two\nlines", "later.csv")]
    assert_same_rows(merged_df.select("id", "description", "source_file"), expected)
    history_df = RatingHistory(spark, str(tmp_path / "out")).read()
    assert collect_rows(history_df) == [("tt2", 1, 9.0, "later.csv", None, 1)]


def test_vote_totals_consumes_topic_produced_by_feed(spark, run, awkward_dir, tmp_path):
    pages_path = table_path(awkward_dir, "playing_pages")
    topic = tmp_path / "topic"
    run(
        "feed",
        arrivals=pages_path,
        topic=topic,
        checkpoint=tmp_path / "feeder",
        batch_size=2,
    )
    run("vote-totals", topic=topic, tables=tmp_path, checkpoint=tmp_path / "consumer")
    totals_df = open_tables(str(tmp_path)).read(spark, totals.KEY_TOTALS_TABLE)
    assert_matches_sql(totals_df, "feed_to_vote_totals", awkward_dir)


def test_archive_can_be_replayed_as_topic(spark, run, awkward_dir, tmp_path):
    topic = table_path(awkward_dir, "movie_messages")
    run(
        "stream",
        "archive",
        topic=topic,
        output=tmp_path,
        checkpoint=tmp_path / "archiver",
    )
    run(
        "stream-genres",
        "totals",
        topic=tmp_path / routing.ARCHIVE_FOLDER,
        genres=table_path(awkward_dir, "genre_dim"),
        tables=tmp_path,
        checkpoint=tmp_path / "replay",
    )
    totals_df = open_tables(str(tmp_path)).read(spark, totals.GENRE_TOTALS_TABLE)
    assert_matches_sql(totals_df, "stream_genre_vote_totals", awkward_dir)


def test_stream_casts_upserts_one_response_file_per_batch(
    spark, run, awkward_dir, tmp_path
):
    responses_path = table_path(awkward_dir, "credit_replies")
    run(
        "stream-casts",
        arrivals=responses_path,
        output=tmp_path,
        checkpoint=tmp_path / "at",
        batch_size=1,
    )
    members_df = casts.read_cast_members(spark, str(tmp_path))
    assert_matches_sql(members_df, "stream_cast_upsert", awkward_dir)


def test_trained_model_scores_newly_landed_data(spark, run, tmp_path):
    source = tmp_path / "movies.csv"
    raw_zone = tmp_path / "raw"
    write_csv_file(
        source,
        make_movie(genre="War", description="a battle"),
        make_movie("tt2", description="a kiss"),
    )
    run("land", source=source, raw_zone=raw_zone)
    run("train", "genre", raw_zone=raw_zone, output=tmp_path / "model")
    write_csv_file(source, make_movie("tt3", genre=None, description="The last BATTLE"))
    run("land", source=source, raw_zone=raw_zone)
    run("score", "genre", raw_zone=raw_zone, model=tmp_path / "model", tables=tmp_path)
    assert collect_rows(open_tables(str(tmp_path)).read(spark, "predicted_genre")) == [
        ("tt3", "War")
    ]


def test_compact_lists_and_retains_replaced_files_from_another_run(
    run, tmp_path, capsys
):
    append_parquet_file(
        tmp_path,
        "movie_messages",
        [make_message(n, {}, sent_at=timestamp_at(days=n)) for n in (0, 1)],
    )
    topic = table_path(str(tmp_path), "movie_messages")
    run("stream", "archive", topic=topic, output=tmp_path, checkpoint=tmp_path / "at")
    run("compact", output=tmp_path)
    [replaced_uri] = capsys.readouterr().out.split()
    assert (
        "sent_date=2024-02-22" in replaced_uri
        and Path(urlparse(replaced_uri).path).exists()
    )


def test_query_command_writes_result_table(spark, run, awkward_dir, tmp_path):
    run("query", "genre_pairs", data=awkward_dir, tables=tmp_path)
    result_df = open_tables(str(tmp_path)).read(spark, "genre_pairs")
    assert_matches_sql(result_df, "genre_pairs", awkward_dir)


def test_missing_location_option_fails_fast(run, capsys):
    with pytest.raises(SystemExit):
        run("reports", raw_zone="somewhere")
    assert "--tables" in capsys.readouterr().err

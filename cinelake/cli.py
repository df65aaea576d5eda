"""Run the library's jobs from the command line.

Omitted options fall back to environment variables: --raw-zone to CINELAKE_RAW_ZONE, and so on.
Database credentials come from CINELAKE_DB_USER and CINELAKE_DB_PASSWORD.
"""

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cinelake import queries, schemas
from cinelake.jobs import raw_zone, training
from cinelake.jobs.catalog_tables import publish_catalog
from cinelake.jobs.compaction import MessageArchive
from cinelake.jobs.deliveries import RatingHistory, StoredCatalog
from cinelake.jobs.reports import build_reports
from cinelake.jobs.run_all import run_all
from cinelake.scratch import scratch_scope
from cinelake.session import job_session
from cinelake.sinks.keyed_table import list_superseded_folders
from cinelake.sinks.result_tables import ResultTables, open_tables
from cinelake.sources import json_files
from cinelake.sources.catalog_csv import record_cells
from cinelake.sources.csv_files import read_csv_records
from cinelake.sources.tables import stream_parquet
from cinelake.sources.topics import Topic, open_topic
from cinelake.streaming import (
    board,
    casts,
    ingest,
    movies,
    routing,
    top_movies,
    totals,
    trending,
)
from cinelake.streaming.run import StreamConfig

_OPTIONS = {
    "source": "delivered catalog: CSV files, or a table of CSV records named *.parquet",
    "exports": "later exports: CSV files, or a table of CSV records named *.parquet",
    "records": "whether cells of CSV files hold line breaks; single-line unless given",
    "drop-folder": "folder in which CSV files of the catalog appear",
    "raw-zone": "folder that delivered data is landed in",
    "format": "format of the landed catalog; csv unless given",
    "tables": "folder or JDBC URL of the result tables",
    "topic": "folder of messages, or kafka://host:port/topic",
    "pages": "pages of movies: a table named *.parquet, or saved JSON files",
    "credits": "credits replies: a table named *.parquet, or saved JSON files",
    "genres": "genre list: a table named *.parquet, or a saved JSON file",
    "arrivals": "folder in which Parquet files of stored replies arrive",
    "output": "folder that the job writes to",
    "model": "output folder of an earlier training",
    "keyed-table": "folder of a table that a stream or merge keeps up to date",
    "data": "folder of the input tables",
    "checkpoint": "folder for the stream's progress and state",
    "every": "run until stopped, with a batch this often, such as '20 seconds'",
    "batch-size": "files (or Kafka messages) per batch",
}
_CHOICES = {"format": ("csv", "parquet"), "records": ("single-line", "multi-line")}
_RUN_OPTIONS = "checkpoint [every] [batch-size]"

_MESSAGE_STREAMS = {
    "archive": routing.start_archive,
    "triage": routing.start_triage,
    "parsed-movies": routing.start_parsed_movies,
    "movie-totals": totals.start_movie_totals,
    "distinct-totals": totals.start_distinct_totals,
    "hourly-totals": totals.start_hourly_totals,
    "daily-movies": totals.start_daily_movies,
    "latest-movies": movies.start_latest_movies,
    "vote-changes": movies.start_vote_changes,
    "playing-runs": movies.start_playing_runs,
    "trending": trending.start_trending,
}
_GENRE_STREAMS = {
    "totals": totals.start_genre_totals,
    "top-movies": top_movies.start_top_movies,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cinelake").setLevel(logging.INFO)
    spark = job_session(f"cinelake {args.command}")
    with scratch_scope(spark):
        args.job(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cinelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, job, options: str, kinds: Sequence[str] = ()) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if kinds:
            subparser.add_argument(
                "kind", choices=kinds, metavar="NAME", help=", ".join(kinds)
            )
        for option in options.split():
            _add_option(
                subparser, option.strip("[]"), required=not option.startswith("[")
            )

    add_command("land", _land, "source [records] raw-zone [format]")
    add_command("reports", _reports, "raw-zone tables")
    add_command("publish", _publish, "raw-zone tables")
    add_command("ingest", _ingest, f"drop-folder output {_RUN_OPTIONS}")
    add_command("feed", _feed, f"arrivals topic {_RUN_OPTIONS}")
    add_command("vote-totals", _vote_totals, f"topic tables {_RUN_OPTIONS}")
    add_command(
        "run-all",
        _run_all,
        f"source [records] raw-zone [format] topic tables {_RUN_OPTIONS}",
    )
    add_command("load-genres", _load_genres, "pages genres raw-zone")
    add_command("load-cast", _load_cast, "credits raw-zone")
    add_command("load-typed-catalog", _load_typed_catalog, "genres raw-zone")
    add_command("merge", _merge, "raw-zone exports [records] output [tables]")
    add_command("superseded", _superseded, "keyed-table")
    add_command("stream", _stream, f"topic output {_RUN_OPTIONS}", [*_MESSAGE_STREAMS])
    add_command(
        "stream-genres",
        _stream_genres,
        f"topic genres tables {_RUN_OPTIONS}",
        [*_GENRE_STREAMS],
    )
    add_command("stream-casts", _stream_casts, f"arrivals output {_RUN_OPTIONS}")
    add_command("stream-board", _stream_board, f"topic arrivals tables {_RUN_OPTIONS}")
    add_command("compact", _compact, "output")
    add_command("watch", _watch, f"topic {_RUN_OPTIONS}")
    add_command("train", _train, "raw-zone output", [*training.MODELS])
    add_command("score", _score, "raw-zone model tables", [*training.MODELS])
    add_command("query", _query, "data [output] [tables]", sorted(queries.by_name()))
    return parser


def _add_option(subparser: argparse.ArgumentParser, name: str, required: bool) -> None:
    default = os.environ.get("CINELAKE_" + name.upper().replace("-", "_"))
    subparser.add_argument(
        f"--{name}",
        type=int if name == "batch-size" else str,
        choices=_CHOICES.get(name),
        default=default,
        required=required and default is None,
        help=_OPTIONS[name],
    )
    if connector := {"tables": "jdbc", "topic": "kafka"}.get(name):
        subparser.add_argument(
            f"--{connector}-option",
            action="append",
            type=_parse_key_value,
            default=[],
            metavar="KEY=VALUE",
            help=f"option of Spark's {connector} source; may be repeated",
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _land(spark: SparkSession, args: Namespace) -> None:
    """Land the source catalog in the raw zone, keeping every field as an unmodified string."""
    source_df = record_cells(_read_csv_records(spark, args.source, args))
    raw_zone.land_catalog(source_df, args.raw_zone, as_parquet=args.format == "parquet")


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Clean the landed catalog and overwrite the seven report tables."""
    build_reports(
        raw_zone.read_landed_catalog(spark, args.raw_zone), _open_result_tables(args)
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the five normalized tables of movies, genres and people."""
    publish_catalog(
        raw_zone.read_landed_catalog(spark, args.raw_zone), _open_result_tables(args)
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest each CSV file in a drop folder once, with a quarantine and a ledger."""
    files_per_batch = args.batch_size or ingest.FILES_PER_BATCH
    ingest.start_ingest(
        spark, args.drop_folder, args.output, _build_stream_run(args), files_per_batch
    ).awaitTermination()


def _feed(spark: SparkSession, args: Namespace) -> None:
    """Publish one message per movie from each incoming page of now-playing movies."""
    pages_df = stream_parquet(
        spark, args.arrivals, schemas.PAGE_RESPONSE_SCHEMA, args.batch_size
    )
    routing.start_producer(
        pages_df, _open_message_topic(args), _build_stream_run(args)
    ).awaitTermination()


def _vote_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain the table of running vote totals per message key."""
    totals.start_vote_totals(
        _open_message_topic(args).read(spark),
        _open_result_tables(args),
        _build_stream_run(args),
    ).awaitTermination()


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Run land, reports and vote-totals, in that order."""
    source_df = record_cells(_read_csv_records(spark, args.source, args))
    messages_df = _open_message_topic(args).read(spark)
    run_all(
        source_df,
        messages_df,
        args.raw_zone,
        _open_result_tables(args),
        _build_stream_run(args),
        args.format == "parquet",
    )


def _load_genres(spark: SparkSession, args: Namespace) -> None:
    """Write one row per top-rated movie and genre to the raw zone."""
    pages_df = _read_table_or_files(
        spark, args.pages, schemas.PAGE_RESPONSE_SCHEMA, json_files.read_page_files
    )
    raw_zone.load_genres(pages_df, _read_genres(spark, args), args.raw_zone)


def _load_cast(spark: SparkSession, args: Namespace) -> None:
    """Write the cast of the movies that load-genres wrote to the raw zone."""
    responses_df = _read_table_or_files(
        spark,
        args.credits,
        schemas.CREDIT_RESPONSE_SCHEMA,
        json_files.read_credit_files,
    )
    raw_zone.load_cast(responses_df, args.raw_zone)


def _load_typed_catalog(spark: SparkSession, args: Namespace) -> None:
    """Write the landed catalog with numeric ids, years and genre ids to the raw zone."""
    raw_df = raw_zone.read_landed_catalog(spark, args.raw_zone)
    raw_zone.load_typed_catalog(raw_df, _read_genres(spark, args), args.raw_zone)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge incremental exports into the stored catalog, genre income and rating history."""
    records_df = _read_csv_records(spark, args.exports, args)
    stored_catalog = StoredCatalog(spark, args.output)
    stored_catalog.initialize(raw_zone.read_landed_catalog(spark, args.raw_zone))
    stored_catalog.track_income()
    stored_catalog.merge(records_df)
    RatingHistory(spark, args.output).merge(records_df)
    if args.tables:
        _open_result_tables(args).replace(
            "refreshed_income_by_genre", stored_catalog.income_by_genre()
        )


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the keyed table folders that were superseded by merges and can be deleted."""
    for path in list_superseded_folders(spark, args.keyed_table):
        print(path)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run one of the message streams that write to a folder."""
    start_stream = _MESSAGE_STREAMS[args.kind]
    start_stream(
        _open_message_topic(args).read(spark), args.output, _build_stream_run(args)
    ).awaitTermination()


def _stream_genres(spark: SparkSession, args: Namespace) -> None:
    """Run one of the message streams that use the genre lookup and overwrite a result table."""
    start_stream = _GENRE_STREAMS[args.kind]
    messages_df = _open_message_topic(args).read(spark)
    start_stream(
        messages_df,
        _read_genres(spark, args),
        _open_result_tables(args),
        _build_stream_run(args),
    ).awaitTermination()


def _stream_casts(spark: SparkSession, args: Namespace) -> None:
    """Upsert each movie's cast as credits responses arrive."""
    responses_df = stream_parquet(
        spark, args.arrivals, schemas.CREDIT_RESPONSE_SCHEMA, args.batch_size
    )
    casts.start_cast_upsert(
        responses_df, args.output, _build_stream_run(args)
    ).awaitTermination()


def _stream_board(spark: SparkSession, args: Namespace) -> None:
    """Maintain the table of now-playing movies and their lead actors."""
    messages_df = _open_message_topic(args).read(spark)
    responses_df = stream_parquet(
        spark, args.arrivals, schemas.CREDIT_RESPONSE_SCHEMA, args.batch_size
    )
    board.start_playing_board(
        messages_df, responses_df, _open_result_tables(args), _build_stream_run(args)
    ).awaitTermination()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the archive in --output and list the superseded files, which can be deleted."""
    archive = MessageArchive(spark, args.output)
    archive.compact()
    for path in archive.superseded():
        print(path)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Print the messages under the vote limit as typed rows."""
    routing.start_console_output(
        _open_message_topic(args).read(spark), _build_stream_run(args)
    ).awaitTermination()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the landed catalog; save it with its predictions and evaluation."""
    raw_df = raw_zone.read_landed_catalog(spark, args.raw_zone)
    training.train_and_score(training.MODELS[args.kind], raw_df, args.output)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the landed catalog with a saved model."""
    raw_df = raw_zone.read_landed_catalog(spark, args.raw_zone)
    scores_df = training.score(training.MODELS[args.kind], raw_df, args.model)
    _open_result_tables(args).replace(f"predicted_{args.kind}", scores_df)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a folder of input tables; write the result to --tables or print a preview."""
    query = queries.by_name()[args.kind]
    accepts_output = "output" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.data, args.output)
        if accepts_output
        else query(spark, args.data)
    )
    if args.tables:
        _open_result_tables(args).replace(args.kind, result_df)
    else:
        result_df.show(truncate=40)


def _read_csv_records(spark: SparkSession, path: str, args: Namespace) -> DataFrame:
    read_files = partial(read_csv_records, multi_line=args.records == "multi-line")
    return _read_table_or_files(spark, path, schemas.CSV_RECORD_SCHEMA, read_files)


def _read_genres(spark: SparkSession, args: Namespace) -> DataFrame:
    return _read_table_or_files(
        spark, args.genres, schemas.GENRE_SCHEMA, json_files.read_genre_files
    )


def _read_table_or_files(
    spark: SparkSession, path: str, schema, read_files
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(path)
        if _is_parquet_path(path)
        else read_files(spark, path)
    )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _open_result_tables(args: Namespace) -> ResultTables:
    return open_tables(args.tables, dict(args.jdbc_option))


def _open_message_topic(args: Namespace) -> Topic:
    return open_topic(args.topic, args.batch_size, dict(args.kafka_option))


def _build_stream_run(args: Namespace) -> StreamConfig:
    return StreamConfig(args.checkpoint, args.every)

"""Stateless streaming jobs that route messages. File sinks have exactly-once semantics.

Read a sink from its root directory with `spark.read.parquet` and filter to select partitions.
Spark then uses the sink's metadata log and ignores uncommitted files from failed batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, struct, to_json, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StringType

from cinelake.filesystem import join_path
from cinelake.functions.instants import utc_date
from cinelake.plans import feed
from cinelake.schemas import FEED_MOVIE_SCHEMA, MESSAGE_SCHEMA, to_ddl, build_schema
from cinelake.sources.topics import Topic
from cinelake.streaming.run import StreamConfig

PARSED_FOLDER = "parsed_movies"
TRIAGE_FOLDER = "triaged_messages"
ARCHIVE_FOLDER = "message_archive"

QUARANTINE = "quarantine"
VALID = "sound"


def start_producer(pages: DataFrame, topic: Topic, run: StreamConfig) -> StreamingQuery:
    """Publish one message for each movie in the incoming now-playing pages."""
    return run.start(topic.writer(feed.to_messages(feed.explode_page_items(pages))))


def start_parsed_movies(
    messages: DataFrame, folder: str, run: StreamConfig
) -> StreamingQuery:
    """Append each message under the vote limit to `PARSED_FOLDER` as a typed row."""
    return run.start(
        _build_parquet_writer(
            _parse_typed_rows(messages), join_path(folder, PARSED_FOLDER)
        )
    )


def start_console_output(messages: DataFrame, run: StreamConfig) -> StreamingQuery:
    """Print each typed row as an untruncated JSON line, fetching one partition at a time."""

    def print_batch(batch_df: DataFrame, _: int) -> None:
        json_lines = batch_df.select(
            to_json(struct("*"), {"ignoreNullFields": "false"})
        )
        for (line,) in json_lines.toLocalIterator():
            print(line)

    return run.each_batch(_parse_typed_rows(messages), "append", print_batch)


def read_parsed_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `start_parsed_movies`."""
    schema_ddl = f"msg_offset bigint, key string, {to_ddl(FEED_MOVIE_SCHEMA)}"
    return spark.read.schema(schema_ddl).parquet(join_path(folder, PARSED_FOLDER))


def start_triage(messages: DataFrame, folder: str, run: StreamConfig) -> StreamingQuery:
    """Route messages with a parsable vote count to `VALID` and the rest to `QUARANTINE`.

    Both outputs are partitions of `TRIAGE_FOLDER`, so each micro-batch commits to both atomically.
    """
    raw_vote_count = from_json("value", build_schema(vote_count=StringType()))[
        "vote_count"
    ]
    reason = (
        when(col("vote_count").isNotNull(), None)
        .when(coalesce("value", lit("")) == "", "no_value")
        .when(~col("well_formed"), "not_an_object")
        .when(raw_vote_count.isNull(), "no_vote_count")
        .otherwise("bad_vote_count")
    )
    validated = feed.parse_messages(messages, ["vote_count"]).select(
        *MESSAGE_SCHEMA.names, reason.alias("reason")
    )
    output = when(col("reason").isNull(), VALID).otherwise(QUARANTINE)
    writer = _build_parquet_writer(
        validated.withColumn("output", output), join_path(folder, TRIAGE_FOLDER)
    )
    return run.start(writer.partitionBy("output"))


def read_triaged(
    spark: SparkSession, folder: str, output: str = QUARANTINE
) -> DataFrame:
    """Read either the `QUARANTINE` messages, with their `reason`, or the `VALID` messages."""
    schema_ddl = (
        "msg_offset bigint, sent_at timestamp, key string, value string, reason string"
    )
    triaged = spark.read.schema(f"{schema_ddl}, output string").parquet(
        join_path(folder, TRIAGE_FOLDER)
    )
    return triaged.filter(col("output") == output).drop("output")


def start_archive(
    messages: DataFrame, folder: str, run: StreamConfig
) -> StreamingQuery:
    """Archive every message unmodified in `ARCHIVE_FOLDER`, partitioned by UTC `sent_date`."""
    with_sent_date = messages.withColumn("sent_date", utc_date(col("sent_at")))
    return run.start(
        _build_parquet_writer(
            with_sent_date, join_path(folder, ARCHIVE_FOLDER)
        ).partitionBy("sent_date")
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived messages. Filtering on `sent_date` enables partition pruning."""
    schema_ddl = f"{to_ddl(MESSAGE_SCHEMA)}, sent_date date"
    return spark.read.schema(schema_ddl).parquet(join_path(folder, ARCHIVE_FOLDER))


def _parse_typed_rows(messages: DataFrame) -> DataFrame:
    return feed.parse_countable_messages(messages, FEED_MOVIE_SCHEMA.names).select(
        "msg_offset", "key", *FEED_MOVIE_SCHEMA.names
    )


def _build_parquet_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    return df.writeStream.format("parquet").option("path", folder)

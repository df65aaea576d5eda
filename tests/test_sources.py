"""Test the file and topic sources. The malformed CSV and JSON inputs are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from cinelake.plans import cast, listings
from cinelake.schemas import MESSAGE_SCHEMA
from cinelake.sources import json_files, tables, topics
from tests.builders import BASE_TIME, create_df, make_message
from tests.compare import assert_same_rows, physical_plan, collect_rows


@pytest.fixture
def tiny_blocks(settings):
    """Use 700-byte input splits so that each file is read by many tasks."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


def test_json_files_load_into_listings_and_cast(spark, tmp_path):
    files = {
        "pages/page-1.json": {"page": 1, "results": [{"id": 5, "genre_ids": [1, 9]}]},
        "pages/page-2.json": {"page": 2, "results": [{"id": 6, "genre_ids": []}]},
        "genres/list-1.json": {"genres": [{"id": 1, "name": "Old"}]},
        "genres/list-2.json": {"genres": [{"id": 1, "name": "Drama"}, None]},
        "credits/9.json": {"id": 5, "cast": [{"name": "Earlier"}]},
        "credits/10.json": {"id": 5, "cast": [{"name": "Later"}]},
        "credits/11.json": {"id": 6, "cast": [{"name": "Unlisted"}]},
    }
    for name, body in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(json.dumps(body, indent=2))
    (tmp_path / "pages/page-3.json").write_text(
        '{"results": [{"id": 7, "genre_ids": [1]}'
    )

    listings_df = listings.build_movies_and_genres(
        json_files.read_page_files(spark, str(tmp_path / "pages")),
        json_files.read_genre_files(spark, str(tmp_path / "genres")),
    )
    credits_df = json_files.read_credit_files(spark, str(tmp_path / "credits"))
    assert_same_rows(
        listings_df.select("movie_id", "genre_name"), [(5, "Drama"), (5, None)]
    )
    assert collect_rows(
        cast.get_movie_cast(listings_df, credits_df).select("movie_id", "name")
    ) == [(5, "Later")]


def test_only_single_file_tables_of_unparsed_text_are_repartitioned(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_BYTES_TO_SPREAD", 1)
    for name in ("movie_messages", "movies_raw"):
        arrow_table = pq.read_table(tables.table_path(awkward_dir, name))
        pq.write_table(arrow_table, tables.table_path(str(tmp_path), name))
    single_file_df, directory_df = (
        tables.read_table(spark, data_dir, "movie_messages")
        for data_dir in (str(tmp_path), awkward_dir)
    )
    assert "Exchange" in physical_plan(single_file_df)
    assert "Exchange" not in physical_plan(directory_df)
    assert "Exchange" not in physical_plan(
        tables.read_table(spark, str(tmp_path), "movies_raw")
    )
    assert_same_rows(single_file_df, directory_df)


def test_open_topic_resolves_folder_and_kafka_uris():
    assert topics.open_topic("hdfs:///topic", 3) == topics.FolderTopic(
        "hdfs:///topic", 3
    )
    assert topics.open_topic("kafka://a:1,b:2/movies") == topics.KafkaTopic(
        "a:1,b:2", "movies"
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        topics.open_topic("kafka://a:1")


def test_kafka_offsets_map_to_unique_ordered_offsets(spark):
    partition_offsets = [(0, 0), (1, 0), (0, 1), (1, 2**40)]
    records = create_df(
        spark,
        [
            (b"k", b"{}", partition, offset, BASE_TIME)
            for partition, offset in partition_offsets
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages = topics.kafka_messages(records)
    offsets = [row[0] for row in collect_rows(messages)]
    assert messages.schema == MESSAGE_SCHEMA
    assert offsets == sorted(set(offsets))


def test_kafka_connector_receives_expected_options(spark, awkward_dir, monkeypatch):
    captured_options = []
    stream = tables.stream_table(spark, awkward_dir, "movie_messages")

    def record_options(builder, **settings):
        captured_options[-1].update(settings)
        return builder

    for builder in (DataStreamReader, DataStreamWriter, DataFrameWriter):
        monkeypatch.setattr(
            builder,
            "format",
            lambda self, name: captured_options.append({"as": name}) or self,
        )
        monkeypatch.setattr(builder, "options", record_options)
        monkeypatch.setattr(
            builder,
            "option",
            lambda self, key, value: record_options(self, **{key: value}),
        )
    monkeypatch.setattr(DataStreamReader, "load", lambda reader: None)
    monkeypatch.setattr(DataFrameWriter, "save", lambda writer: None)
    monkeypatch.setattr(topics, "kafka_messages", lambda records: records)

    topic = topics.open_topic(
        "kafka://a:1/movies", 500, {"kafka.security.protocol": "SSL"}
    )
    topic.read(spark)
    topic.send(create_df(spark, [make_message(1, {})], "movie_messages"))
    topic.writer(stream)
    connection_options = {
        "as": "kafka",
        "kafka.bootstrap.servers": "a:1",
        "kafka.security.protocol": "SSL",
    }
    read_options = {
        "subscribe": "movies",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 500,
    }
    assert (
        captured_options[0].pop("minPartitions")
        == spark.sparkContext.defaultParallelism
    )
    assert captured_options == [
        connection_options | read_options,
        *[connection_options | {"topic": "movies"}] * 2,
    ]

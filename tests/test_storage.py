"""Tests for CSV folders, result tables, keyed tables and scratch tables."""

from dataclasses import replace
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, raise_error, when

from cinelake import scratch
from cinelake.filesystem import CreatedFolderTracker
from cinelake.sinks import key_buckets
from cinelake.sinks.csv_folder import overwrite_and_read_csv
from cinelake.sinks.keyed_table import TableSpec, list_superseded_folders
from cinelake.sinks.result_tables import open_tables
from tests.builders import create_df
from tests.compare import assert_same_rows, bytes_scanned, physical_plan, collect_rows

LAYOUT = TableSpec("table", "key string, value int", ["key"], snapshot_every=3)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = Random(1)
    alphabet = [*"a \"',\n\r\\#\t\0", "é", "😀", "﻿", " ", "\r\n", "null"]

    def random_value() -> str | None:
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 4)))
        return None if rng.random() < 0.1 else text

    rows = [(random_value(), random_value(), random_value()) for _ in range(5000)]
    rows += [
        ("a", "b", "c"),
        (None, None, None),
        ("", "", ""),
        ("x" * 100_000, " ", "\\"),
    ]
    stored_df = overwrite_and_read_csv(
        create_df(spark, rows, "a string, b string, c string"), str(tmp_path)
    )
    assert_same_rows(stored_df, rows)
    assert_same_rows(stored_df.select("b"), [(b,) for _, b, _ in rows])


def test_csv_overwrite_replaces_rows_and_preserves_types(spark, tmp_path):
    schema = "big bigint, exact double, single float, flag boolean"
    overwrite_and_read_csv(
        create_df(spark, [(1, 1.0, 1.0, True)] * 9, schema), str(tmp_path)
    )
    df = create_df(
        spark, [(2**63 - 1, 0.1 + 0.2, 0.1, False), (None, 1e-300, None, None)], schema
    )
    assert set(collect_rows(overwrite_and_read_csv(df, str(tmp_path)))) == set(
        collect_rows(df)
    )
    assert (
        next(tmp_path.glob("*.csv")).read_text().startswith("big,exact,single,flag\n")
    )


def test_database_overwrite_serializes_arrays_as_json(spark, database):
    tables = open_tables(database)
    schema = "key string, count bigint, genre array<string>"
    tables.replace("movies", create_df(spark, [("old", 1, [])], schema))
    rows = [("é" * 50_000, 2, ["Drama", 'a"\t']), (None, None, None), ("", 0, [""])]
    expected = [
        ("é" * 50_000, 2, '["Drama","a\\"\\t"]'),
        (None, None, None),
        ("", 0, '[""]'),
    ]
    assert_same_rows(tables.replace("movies", create_df(spark, rows, schema)), expected)


def test_failed_database_write_raises(spark):
    with pytest.raises(Exception, match="not found|FAILED_JDBC"):
        open_tables("jdbc:derby:memory:never-created").replace("movies", spark.range(1))


def test_failed_query_leaves_database_table_unchanged(spark, database):
    tables = open_tables(database)
    tables.replace("movies", spark.range(1))
    failing_col = when(col("id") < 7, col("id")).otherwise(
        raise_error(lit("bad input"))
    )
    with pytest.raises(Exception, match="bad input"):
        tables.replace("movies", spark.range(8).select(failing_col.alias("id")))
    assert collect_rows(tables.read(spark, "movies")) == [(0,)]


def test_task_retry_leaves_no_duplicate_rows(spark, database, monkeypatch):
    original_write = DataFrameWriter.jdbc
    retry_modes = ["append"]

    def write_and_repeat_once(writer, url, name, mode, properties):
        original_write(writer, url, name, mode, properties)
        if retry_modes:
            original_write(writer, url, name, retry_modes.pop(), properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_and_repeat_once)
    assert_same_rows(
        open_tables(database).replace("movies", spark.range(2)), [(0,), (1,)]
    )


def test_postgresql_write_passes_native_arrays_and_jdbc_options(spark, monkeypatch):
    # The URL and credentials are dummy test values.
    url = "jdbc:postgresql://db/movies"
    write_calls = []
    monkeypatch.setenv("CINELAKE_DB_USER", "analyst")
    monkeypatch.setenv("CINELAKE_DB_PASSWORD", "hunter2")

    def record_write(writer, *args):
        write_calls.append((writer._df.dtypes, *args))

    monkeypatch.setattr(DataFrameWriter, "jdbc", record_write)
    monkeypatch.setattr(
        DataFrameReader, "jdbc", lambda *_, properties: spark.range(1, 2)
    )
    df = create_df(spark, [(["Drama"],)], "genre array<string>")
    open_tables(url, {"batchsize": "5"}).replace("movies", df)
    [(dtypes, *target, properties)] = write_calls
    assert (dtypes, target) == (
        [("genre", "array<string>")],
        [url, "movies", "overwrite"],
    )
    expected = {
        "user": "analyst",
        "password": "hunter2",
        "truncate": "true",
        "batchsize": "5",
    }
    assert properties.items() >= {**expected, "driver": "org.postgresql.Driver"}.items()


def test_repr_omits_credentials():
    # The URL and password are dummy test values.
    tables = open_tables(
        "jdbc:postgresql://db/movies?password=hunter2", {"password": "hunter2"}
    )
    assert "hunter2" not in repr(tables)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("skewed", [False, True])
def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path, skewed):
    rng, keys = Random(1), [None, "", *"abcdefgh"]
    table = replace(LAYOUT, skewed=skewed).open(spark, str(tmp_path))
    expected = [("a", 0)] * 50 + [(key, 0) for key in keys]
    table.upsert(create_df(spark, expected, table.schema), 0)
    for version in range(1, 11):
        previous_rows, changes = expected, [
            (key, version) for key in rng.choices(keys, k=3)
        ]
        expected = [
            row for row in previous_rows if row[0] not in dict(changes)
        ] + changes
        table.upsert(create_df(spark, changes, table.schema), version)
        assert_same_rows(table.read(), expected)

    assert_same_rows(table.read(before=10), previous_rows)
    keys_df = create_df(spark, [(None,), ("a",), ("a",), ("unknown",)], "key string")
    assert_same_rows(
        table.read(keys_of=keys_df), [row for row in expected if row[0] in (None, "a")]
    )
    assert len(list(Path(table.path).iterdir())) <= 2 * LAYOUT.snapshot_every


def test_single_key_operations_avoid_full_scans_and_rewrites(
    spark, tmp_path, monkeypatch
):
    def stored_bytes() -> int:
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    monkeypatch.setattr(key_buckets, "BUCKET_BYTES", 2**16)
    initial_df = spark.range(200_000).select(
        nullif("id", lit(7)).alias("key"), F.hash("id")
    )
    LAYOUT.open(spark, str(tmp_path)).upsert(initial_df.toDF("key", "value"), 0)
    initial_bytes = stored_bytes()
    for version, key in enumerate([None, "5", "new", "5", "6", "5"], start=1):
        table = LAYOUT.open(spark, str(tmp_path))
        change_df = create_df(spark, [(key, version)], table.schema)
        existing_df = table.read(keys_of=change_df)
        assert (
            existing_df.count() == (key != "new")
            and bytes_scanned(existing_df) < initial_bytes / 10
        )
        table.upsert(change_df, version)

    assert stored_bytes() < 1.02 * initial_bytes
    assert table.read(keys_of=change_df.limit(0)).isEmpty()
    assert table.read().count() == 200_001 and collect_rows(
        table.read(keys_of=change_df)
    ) == [("5", 6)]
    superseded = [
        Path(path).name for path in list_superseded_folders(spark, table.path)
    ]
    assert superseded == [f"changes-{version:010d}" for version in range(1, 5)]


def test_key_filter_is_pushed_down_to_every_version(spark, tmp_path):
    table = LAYOUT.open(spark, str(tmp_path))
    for version in range(2):
        table.upsert(
            create_df(spark, [("a", version), ("b", version)], table.schema), version
        )
    filtered_df = table.read().filter("key > 'a'")
    assert physical_plan(filtered_df).count("GreaterThan(key,a)") == 2
    assert collect_rows(filtered_df) == [("b", 1)]


def test_only_latest_version_can_be_overwritten(spark, tmp_path):
    table = LAYOUT.open(spark, str(tmp_path))
    for version, key in enumerate("abcde"):
        table.upsert(create_df(spark, [("retried", version)], table.schema), version)
        table.upsert(create_df(spark, [(key, version)], table.schema), version)
    assert_same_rows(
        table.read(), [(key, version) for version, key in enumerate("abcde")]
    )
    with pytest.raises(ValueError, match="already past version 0"):
        table.upsert(table.read(), 0)


def test_interrupted_upsert_leaves_table_unchanged(spark, tmp_path):
    table = LAYOUT.open(spark, str(tmp_path))
    table.upsert(create_df(spark, [("a", 1)], table.schema), 0)
    failing_col = when(col("id") < 7, 2).otherwise(raise_error(lit("disk full")))
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            spark.range(8).select(lit("a").alias("key"), failing_col.alias("value")), 1
        )
    assert collect_rows(table.read()) == [("a", 1)]
    assert table.next_version() == 1


def test_cleanup_preserves_preexisting_folders(spark, tmp_path):
    tracker = CreatedFolderTracker(spark)
    (tmp_path / "theirs").mkdir()
    for name in ("theirs", "ours"):
        tracker.claim(str(tmp_path / name))
        (tmp_path / name).mkdir(exist_ok=True)
    tracker.remove()
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_first_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_file(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_file = get_first_file(scratch.materialize(spark.range(3)))
        assert (
            scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_file.exists()
        )
    assert outer_file.exists() and not scoped_file.exists()


def test_retained_scratch_table_exists_until_enclosing_scope_exits(spark):
    with scratch.scratch_scope(spark):
        with scratch.scratch_scope(spark) as retain:
            retained_df = retain(scratch.materialize(spark.range(3)))
        assert retained_df.count() == 3
    assert not Path(urlparse(retained_df.inputFiles()[0]).path).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

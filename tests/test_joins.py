"""Test that skew-resistant joins match a plain join and keep partitions balanced."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from cinelake.operators import joins
from cinelake.scratch import materialized_by
from tests.compare import assert_same_rows, physical_plan

NUM_ROWS = 60_000
JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where key 7 and the null key each have a third of the rows."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 500).cast("int")
    return spark.range(0, NUM_ROWS, 1, 8).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(400).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


def max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_applies_threshold_and_limit(rows, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    assert len(joins.find_hot_keys(rows, ["key"])) == 2
    assert joins.find_hot_keys(rows, ["id"]) == []
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    assert len(joins.find_hot_keys(rows, ["id"])) == joins.MAX_HOT_KEYS


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_plain_join(rows, table, how):
    duplicated = table.union(table)
    salted = joins.salted_join(rows, duplicated, ["key"], how, spread_by="id")
    assert_same_rows(salted, rows.join(duplicated, "key", how))


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_hybrid_broadcast_join_matches_plain_join(rows, table, how):
    assert_same_rows(
        joins.hybrid_broadcast_join(rows, table, ["key"], how),
        rows.join(table, "key", how),
    )


def test_hot_keys_are_distributed_across_partitions(rows, table):
    assert max_partition_fraction(rows.join(table, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(
            joins.salted_join(rows, table, ["key"], "left", spread_by="id")
        )
        < 0.2
    )
    assert (
        max_partition_fraction(
            joins.hybrid_broadcast_join(rows.drop("id"), table, ["key"], "left")
        )
        < 0.2
    )


def test_dimension_join_broadcasts_only_small_tables(rows, table):
    unskewed = rows.withColumn("key", col("id"))
    broadcast_result = joins.dimension_join(unskewed, table, ["key"], "left")
    shuffle_result = joins.dimension_join(
        unskewed, table, ["key"], "left", max_bytes=1000
    )
    assert "Exchange hashpartitioning" not in physical_plan(broadcast_result)
    assert "Broadcast" not in physical_plan(shuffle_result)
    assert_same_rows(broadcast_result, shuffle_result)


def test_hot_key_filter_handles_high_cardinality(spark, monkeypatch):
    monkeypatch.setattr("cinelake.operators.joins.HOT_KEY_ROWS", 50)
    df = spark.range(1_000_000).selectExpr("if(id < 600, nullif(id % 3, 0), id) AS key")
    candidates = df.filter(joins.build_hot_key_filter(df, ["key"]))
    assert candidates.filter("key < 3 OR key IS NULL").count() == 600
    assert candidates.count() < 1000
    assert df.filter(joins.build_hot_key_filter(df.limit(0), ["key"])).isEmpty()


def test_bucketed_table_is_shuffled_only_for_hot_keys(rows, table):
    typed_df = rows.withColumn("key", col("key").cast(table.schema["key"].dataType))
    hot_keys = joins.find_hot_keys(typed_df.filter("key = 7"), ["key"])
    with materialized_by(table, "key") as bucketed_table:
        joined = joins.bucketed_join(
            typed_df, bucketed_table, ["key"], spread_by="id", hot=hot_keys
        )
        # The hot-key join shuffles both sides; the join on the remaining keys shuffles only one.
        assert physical_plan(joined).count("Exchange hashpartitioning") == 3
        assert_same_rows(joined, typed_df.join(table, "key"))

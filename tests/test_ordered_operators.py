"""Test running aggregates, ranks and intervals against brute-force implementations."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from cinelake.operators import ranking
from cinelake.operators.as_of import as_of_join
from cinelake.operators.intervals import merge_intervals
from cinelake.operators.running import running_max, running_sum, with_preceding
from tests.builders import timestamp_at, create_df
from tests.compare import assert_same_rows, physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return (key, step, value) rows with unique steps. About half share one hot key."""
    rng = Random(1)
    values = [None, None, *range(-5, 60), 2**31 - 1, -(2**31), 65_535, 65_536]
    return [
        (rng.choice(["hot", f"k{rng.randrange(40)}"]), step, rng.choice(values))
        for step in rng.sample(range(10**6), 1500)
    ]


@pytest.fixture
def rows(spark, events):
    return create_df(spark, events, "key string, step int, value int")


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "over all rows"])
def test_running_aggregates_cover_exactly_the_preceding_rows(rows, events, keys):
    expected = []
    for key, step, value in events:
        preceding = [
            v
            for k, s, v in events
            if s < step and v is not None and (k == key or not keys)
        ]
        expected.append(
            (key, step, value, sum(preceding), max(preceding, default=None))
        )
    aggregates = {"total": running_sum(col("value")), "peak": running_max(col("value"))}
    assert_same_rows(with_preceding(rows, keys, ["step"], aggregates), expected)


def test_hot_key_is_split_across_partitions(rows, events):
    result = with_preceding(
        rows, ["key"], ["step"], {"total": running_sum(col("value"))}
    )
    partition_stats = (
        result.groupBy(spark_partition_id()).agg(count("*"), F.max("total")).collect()
    )
    assert max(stats[1] for stats in partition_stats) < len(events) / 4


def test_as_of_join_matches_latest_entry_at_or_before_each_time(spark, events):
    history = [(key, step % 50, step) for key, step, _ in events[:300]]
    lookups = [(key, step % 60 - 5) for key, step, _ in events]
    expected = []
    for key, time in lookups:
        candidates = [
            entry[1:] for entry in history if entry[0] == key and entry[1] <= time
        ]
        expected.append((key, time, *max(candidates, default=(None, None))))
    joined = as_of_join(
        create_df(spark, lookups, "key string, time int"),
        create_df(spark, history, "key string, time int, step int"),
        ["key"],
        "time",
        "last",
    )
    flattened = joined.select(
        "key", "time", col("last.time").alias("since"), "last.step"
    )
    assert_same_rows(flattened, expected)


def test_row_numbers_have_no_gaps(rows, events):
    sorted_events = sorted(events, key=lambda event: -event[1])
    expected = [
        (*event, row_number) for row_number, event in enumerate(sorted_events, start=1)
    ]
    assert_same_rows(ranking.with_row_numbers(rows, [desc("step")], "number"), expected)


def test_ties_share_a_rank(rows, events):
    scored = [event for event in events if event[2] is not None]
    expected = [
        (*event, 1 + sum(other[2] > event[2] for other in scored)) for event in scored
    ]
    ranked = ranking.with_rank(rows.dropna(), col("value"), "rank", spread_by="step")
    assert_same_rows(ranked, expected)


def test_nth_smallest_is_exact(rows, events):
    values = sorted(value for _, _, value in events if value is not None)
    for n in (
        1,
        len(values) // 2,
        values.index(65_536),
        values.index(65_536) + 1,
        len(values),
    ):
        assert ranking.nth_smallest(rows.dropna(), "value", n) == values[n - 1]


def test_top_k_per_group_applies_limit_before_shuffle(rows, events):
    top_k = ranking.top_k_per_group(rows, ["key"], ["step"], 3)
    ranked_events = [
        (*e, sum(o[0] == e[0] and o[1] <= e[1] for o in events)) for e in events
    ]
    assert "row_number(), 3, Partial" in physical_plan(top_k)
    assert_same_rows(top_k, [row for row in ranked_events if row[-1] <= 3])


def test_merge_intervals_treats_max_gap_as_inclusive(spark):
    schema = "key int, start timestamp, end timestamp, weight bigint"
    just_past_gap = timestamp_at(hours=23, microseconds=1)
    intervals = [
        (1, timestamp_at(hours=0), timestamp_at(hours=10), 1),
        (1, timestamp_at(hours=1), timestamp_at(hours=2), 1),
        (1, timestamp_at(hours=16), timestamp_at(hours=17), 1),
        (1, just_past_gap, just_past_gap, 1),
        (2, timestamp_at(hours=5), timestamp_at(hours=5), 1),
    ]
    expected = [(1, timestamp_at(hours=0), timestamp_at(hours=17), 3), *intervals[3:]]
    merged = merge_intervals(
        create_df(spark, intervals, schema),
        ["key"],
        "start",
        "end",
        timedelta(hours=6),
        [count("*")],
    )
    assert_same_rows(merged, create_df(spark, expected, schema))

"""Test the scans and shuffles in the physical plans of the main queries."""

import re

import pytest

from cinelake.plans import cast, catalog, feed, listings, rankings, reports
from cinelake.sources.tables import read_table
from tests.compare import physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def movies(table):
    return catalog.clean(table("movies_raw"))


def columns_read(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_top_movies_avoids_shuffle_and_prunes_long_text_columns(movies):
    plan = physical_plan(reports.get_top_movies(movies))
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0
    assert "StringStartsWith(id,tt)" in plan
    assert not columns_read(plan) & {"description", "stars_id", "stars_name"}


def test_counts_use_partial_aggregation(movies):
    plan = physical_plan(reports.count_by_certificate(movies))
    assert "partial_count" in plan and "Window" not in plan
    assert columns_read(plan) == {"id", "duration", "certificate"}


def test_duration_percentages_use_single_scan(movies):
    assert (
        physical_plan(reports.compute_duration_percentages(movies)).count("FileScan")
        == 1
    )


def test_income_range_join_avoids_shuffle(movies):
    plan = physical_plan(
        reports.get_highest_grossing(reports.join_genre_income_range(movies))
    )
    assert "BroadcastHashJoin" in plan and count_shuffles(plan) == 0


def test_genre_name_lookup_avoids_shuffle(table):
    plan = physical_plan(
        listings.build_movies_and_genres(table("rated_pages"), table("genre_dim"))
    )
    assert "BroadcastHashJoin" in plan and count_shuffles(plan) == 0


def test_deduplication_prunes_unneeded_columns(movies):
    plan = physical_plan(rankings.get_top_per_genre(movies))
    assert plan.count("Partial") == 2
    assert not columns_read(plan) & {"description", "stars_id", "directors_id"}


def test_messages_are_parsed_once_with_pruned_schema(table):
    plan = physical_plan(
        feed.aggregate_vote_totals(
            feed.parse_countable_messages(table("movie_messages")), "key"
        )
    )
    assert plan.count("from_json") == 1 and "overview" not in plan
    assert count_shuffles(plan) == 1


def test_cast_is_parsed_only_for_requested_movies(spark, table):
    plan = physical_plan(
        cast.get_movie_cast(spark.range(3).toDF("movie_id"), table("credit_replies"))
    )
    assert plan.index("BroadcastHashJoin") > plan.rindex("from_json")

"""Test recurring pair detection against brute-force enumeration."""

from collections import defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from cinelake.operators.pairs import find_recurring_pairs
from tests.builders import create_df
from tests.compare import assert_same_rows

SCHEMA = "group int, lefts array<int>, rights array<int>"


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "max_short_list", [0, 3, 100], ids=["all wide", "mixed", "none wide"]
)
def test_recurring_pairs_aggregate_all_matching_groups(spark, max_short_list):
    rng = Random(1)
    groups = [
        (group, *[rng.sample(range(30), rng.randint(0, 7)) for _ in range(2)])
        for group in range(80)
    ]
    groups_by_pair = defaultdict(list)
    for group, lefts, rights in groups:
        for pair in product(lefts, rights):
            groups_by_pair[pair].append(group)
    expected = [
        (*pair, len(ids), sum(ids))
        for pair, ids in groups_by_pair.items()
        if len(ids) > 1
    ]
    groups_df = create_df(spark, groups, SCHEMA)
    assert_same_rows(
        find_recurring_pairs(groups_df, F.sum("group"), max_short_list=max_short_list),
        expected,
    )


def test_large_group_avoids_cartesian_product(spark):
    """Expanding the first group would produce 2.5 billion pairs."""
    members = list(range(50_000))
    groups_df = create_df(spark, [(0, members, members), (1, [7], [8, -1])], SCHEMA)
    assert_same_rows(find_recurring_pairs(groups_df), [(7, 8, 2)])

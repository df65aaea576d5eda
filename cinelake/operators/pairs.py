"""Pairs from the cross product of a group's two arrays that co-occur in multiple groups.

If either array is short, the number of pairs is linear in the number of elements. A group with two
long arrays is called wide. A recurring pair must also occur outside its left element's widest
group, so that cross product is never expanded: the group is only probed for pairs found elsewhere.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, explode, least, size

from cinelake.operators.joins import dimension_join, salted_join_where
from cinelake.operators.ranking import first_per_key
from cinelake.scratch import materialize

MAX_SHORT_ARRAY_SIZE = 16

_TASKS_PER_WIDE_GROUP = 32


def find_recurring_pairs(
    groups: DataFrame, *aggregations: Column, max_short_list: int = MAX_SHORT_ARRAY_SIZE
) -> DataFrame:
    """Return (`left`, `right`) pairs in two or more `groups`, with `aggregations` over those groups.

    The input has a unique `group`, the arrays `lefts` and `rights` of distinct non-null values,
    and the columns referenced by `aggregations`. It is read several times.
    """
    is_wide = least(size("lefts"), size("rights")) > max_short_list
    pairs = _explode_side(_explode_side(groups.filter(~is_wide), "left"), "right")
    if not groups.filter(is_wide).isEmpty():
        pairs = _add_wide_groups(pairs, materialize(groups.filter(is_wide)))
    totals = pairs.groupBy("left", "right").agg(
        count("*").alias("groups"), *aggregations
    )
    return totals.filter(col("groups") >= 2)


def _add_wide_groups(pairs: DataFrame, wide_groups: DataFrame) -> DataFrame:
    lefts = _explode_side(
        wide_groups.select("group", "lefts", size("rights").alias("width")), "left"
    )
    widest = materialize(
        first_per_key(lefts, ["left"], [desc("width"), "group"]).drop("width")
    )
    remaining = lefts.drop("width").join(widest, ["left", "group"], "left_anti")
    with_rights = salted_join_where(
        remaining,
        wide_groups.drop("lefts"),
        ["group"],
        spread_by="left",
        salts=_TASKS_PER_WIDE_GROUP,
    )
    expanded_pairs = pairs.unionByName(_explode_side(with_rights, "right"))
    candidates = dimension_join(
        expanded_pairs.select("left", "right"), widest, ["left"]
    ).distinct()
    matches = candidates.join(
        _explode_side(wide_groups.drop("lefts"), "right"), ["group", "right"]
    )
    return expanded_pairs.unionByName(matches)


def _explode_side(groups: DataFrame, side: str) -> DataFrame:
    return groups.withColumn(side, explode(f"{side}s")).drop(f"{side}s")

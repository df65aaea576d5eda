"""Breadth-first search over the bipartite graph of nodes and their groups.

Groups are never expanded into pairs or visited twice. Memberships are bucketed by node and by
group, so each step reads only its frontier's buckets and long paths avoid repeated full scans.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from cinelake.operators.joins import find_hot_keys, salted_join
from cinelake.scratch import IterationState, materialize, new_scratch_path
from cinelake.sinks.key_buckets import KeyBuckets

_MAX_LEVEL_TABLES = 32


def explode_memberships(groups: DataFrame) -> DataFrame:
    """Return one row per (`group`, `node`) membership."""
    return groups.select("group", explode("members").alias("node"))


def distances_from(groups: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` with its shortest-path `distance` from the nearest node in `sources`.

    `sources` must contain distinct `node` values. `via` is the smallest neighbour that is one hop
    closer. `distance` and `via` are null for unreachable nodes. `groups` is read several times.
    """
    memberships = explode_memberships(groups)
    by_node = _MembershipIndex(memberships, "node", "group")
    by_group = _MembershipIndex(memberships, "group", "node")
    nodes = memberships.select("node").distinct()

    null_node = lit(None).cast(nodes.schema["node"].dataType)
    frontier = materialize(
        sources.select("node", lit(0).alias("distance"), null_node.alias("via"))
    )
    levels, previous_frontier = [frontier], frontier
    group_state = IterationState(groups.sparkSession)
    group_frontier = memberships.limit(0)
    while not frontier.isEmpty():
        # The graph is undirected, so an adjacent group can only have been visited in the last
        # step, and a neighbour only in the last two.
        adjacent_groups = by_node.join(frontier.drop("via")).groupBy(
            "group", "distance"
        )
        group_frontier = group_state.advance(
            adjacent_groups.agg(F.min("node").alias("via")).join(
                group_frontier, "group", "left_anti"
            )
        )
        neighbours = by_group.join(group_frontier).groupBy(
            "node", (col("distance") + 1).alias("distance")
        )
        next_frontier = neighbours.agg(F.min("via").alias("via")).join(
            frontier.union(previous_frontier), "node", "left_anti"
        )
        previous_frontier = frontier
        frontier = materialize(next_frontier)
        if len(levels) >= _MAX_LEVEL_TABLES:
            levels = [materialize(_union(levels))]
        levels.append(frontier)
    return nodes.join(_union(levels), "node", "left")


class _MembershipIndex:
    """Memberships bucketed by either `node` or `group`."""

    def __init__(self, memberships: DataFrame, key: str, other_col: str):
        self._key, self._other = key, other_col
        self._buckets = KeyBuckets.write(
            memberships, new_scratch_path(memberships.sparkSession), [key]
        )
        self._hot = find_hot_keys(self._buckets.read(), [key])

    def join(self, df: DataFrame) -> DataFrame:
        """Join `df` to the memberships on the index key, reading only the matching buckets."""
        memberships = self._buckets.read(keys_of=df)
        return salted_join(
            memberships, df, [self._key], spread_by=self._other, hot=self._hot
        )


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)

"""The co-membership graph, stored as adjacency lists instead of one row per edge.

A node's adjacency list is the union of its groups' member lists, which is only affordable for
small groups. For a node in any large group (`crowd`), the largest one is its home group. Home
group members are never listed per node: the group's size, or an aggregate over the group, is used
instead. Nodes in exactly the same large groups form an equivalence class (`circle`). Their shared
neighbours from the other large groups are listed once, under the class representative (`speaker`).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    pmod,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cinelake.operators.joins import dimension_join, salted_join, salted_join_where
from cinelake.scratch import materialize

# Maximum average number of adjacency list entries per membership for small groups.
ENTRIES_PER_MEMBERSHIP = 64
# If a node's groups total more entries than this, its list is split into parts of about this size.
ENTRIES_PER_PART = 20_000

# Groups above this size are always large, and joins on them are salted across several tasks.
_MAX_MEMBERS_PER_TASK = 1000
_TASKS_PER_LARGE_GROUP = 32


@dataclass(frozen=True)
class Network:
    """Adjacency lists with large groups factored out.

    A node and each of its neighbours appear exactly once across the node's `lists`, its home group
    and its representative's `circle_lists`.

    lists: per-node adjacency lists, with `node`, `part` and the array `neighbours`.
    homes: home group assignments, with `node`, `crowd`, `crowd_size` and `speaker`.
    crowds: large groups, with `crowd` and `members`.
    circle_lists: shared adjacency lists, with `speaker`, `part` and `neighbours`.

    The last three are None if there are no large groups.
    """

    lists: DataFrame
    homes: DataFrame | None = None
    crowds: DataFrame | None = None
    circle_lists: DataFrame | None = None

    def degrees(self) -> DataFrame:
        """Return each `node` with its exact `degree`: its neighbour count, excluding itself."""
        size = F.size("neighbours")
        sizes = self.lists.select("node", size.alias("size"))
        if self.homes is not None:
            shared_counts = self.circle_lists.groupBy("speaker").agg(
                F.sum(size).alias("away")
            )
            home_groups = salted_join(
                self.homes, shared_counts, ["speaker"], "left", spread_by="node"
            )
            sizes = sizes.union(
                home_groups.select("node", col("crowd_size") + zeroifnull("away"))
            )
        return sizes.groupBy("node").agg((F.sum("size") - 1).alias("degree"))


def build_network(groups: DataFrame, max_small_group: int | None = None) -> Network:
    """Build the co-membership graph from `groups`, which is read several times.

    `max_small_group` is the size limit for small groups. By default it is derived from the data.
    """
    sized_groups = groups.select("group", "members", F.size("members").alias("size"))
    is_large = col("size") > (max_small_group or _choose_max_small_group(sized_groups))
    member_lists = _explode_members(sized_groups.filter(~is_large)).select(
        "node", "members"
    )
    if sized_groups.filter(is_large).isEmpty():
        return Network(_union_member_lists(member_lists))

    large_groups = materialize(sized_groups.filter(is_large))
    home_groups = materialize(_assign_home_groups(large_groups))
    non_home_memberships = dimension_join(
        _explode_members(sized_groups).drop("members"), home_groups, ["node"]
    ).filter(
        (col("group") != col("crowd")) & (~is_large | (col("node") == col("speaker")))
    )
    non_home_lists = salted_join_where(
        non_home_memberships,
        materialize(
            _members_outside_home_group(
                non_home_memberships, sized_groups, large_groups
            )
        ),
        ["crowd", "group", "size"],
        spread_by="node",
        where=col("size") > _MAX_MEMBERS_PER_TASK,
        salts=_TASKS_PER_LARGE_GROUP,
    )
    shared_lists = materialize(
        _union_member_lists(
            non_home_lists.filter(is_large).select(*member_lists.columns)
        ).withColumnRenamed("node", "speaker")
    )
    member_lists = dimension_join(
        member_lists, home_groups, ["node"], "left_anti"
    ).union(_exclude_shared_neighbours(non_home_lists.filter(~is_large), shared_lists))
    large_groups = large_groups.select(col("group").alias("crowd"), "members")
    return Network(
        _union_member_lists(member_lists), home_groups, large_groups, shared_lists
    )


def _assign_home_groups(large_groups: DataFrame) -> DataFrame:
    """Assign each node its home group and class representative.

    An equivalence class is identified by a 128-bit hash of its set of large groups.
    """
    largest_group = F.max(
        struct(col("size").alias("crowd_size"), col("group").alias("crowd"))
    )
    class_hash = array(*[bit_xor(xxhash64(lit(seed), "group")) for seed in range(2)])
    by_node = _explode_members(large_groups).groupBy("node")
    home_groups = materialize(
        by_node.agg(largest_group.alias("home"), class_hash.alias("circle"))
    )
    representatives = home_groups.groupBy("circle").agg(F.min("node").alias("speaker"))
    assignments = salted_join(
        home_groups, representatives, ["circle"], spread_by="node"
    )
    return assignments.select("node", "home.*", "speaker")


def _exclude_shared_neighbours(
    member_lists: DataFrame, shared_lists: DataFrame
) -> DataFrame:
    """Return each `node` with the `members` that are not already in its shared adjacency list."""
    if shared_lists.isEmpty():
        return member_lists.select("node", "members")
    shared_pairs = shared_lists.select("speaker", explode("neighbours").alias("member"))
    pairs = materialize(
        member_lists.select("node", "speaker", explode("members").alias("member"))
    )
    unmatched = salted_join(
        pairs, shared_pairs, ["speaker", "member"], "left_anti", spread_by="node"
    )
    return unmatched.select("node", array("member").alias("members"))


def _choose_max_small_group(groups: DataFrame) -> int:
    """Choose the size limit for small groups.

    Large groups cost extra joins, so use the higher limit if the adjacency lists stay in budget.
    """
    size = col("size")
    avg_entries_expr = try_divide(F.sum(size * size), F.sum(size))
    avg_entries = (
        groups.filter(size <= _MAX_MEMBERS_PER_TASK).agg(avg_entries_expr).first()[0]
        or 0
    )
    in_budget = avg_entries <= ENTRIES_PER_MEMBERSHIP
    return _MAX_MEMBERS_PER_TASK if in_budget else ENTRIES_PER_MEMBERSHIP


def _explode_members(groups: DataFrame) -> DataFrame:
    return groups.withColumn("node", explode("members"))


def _members_outside_home_group(
    memberships: DataFrame, groups: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """For each (`crowd`, `group`) pair, return the group's `members` outside that home group.

    Nodes with the same home group share this list, so heavily overlapping large groups add very
    few entries.
    """
    home_members = _explode_members(large_groups).select(
        col("group").alias("crowd"), "node"
    )
    group_pairs = memberships.select("crowd", "group").distinct().join(groups, "group")
    return (
        dimension_join(
            _explode_members(group_pairs).drop("members"),
            home_members,
            home_members.columns,
            "left_anti",
        )
        .groupBy("crowd", "group", "size")
        .agg(collect_list("node").alias("members"))
    )


def _union_member_lists(member_lists: DataFrame) -> DataFrame:
    """Union each node's `members` arrays, split into disjoint parts of bounded size."""
    num_parts = col("parts")
    required_parts = ceil(F.sum(F.size("members")) / ENTRIES_PER_PART).alias("parts")
    hot_nodes = materialize(
        member_lists.groupBy("node").agg(required_parts).filter(num_parts > 1)
    )
    singletons = transform("members", lambda member: array(member))
    chunks = when(num_parts.isNull(), array("members")).otherwise(singletons)
    part_id = when(num_parts.isNull(), 0).otherwise(pmod(xxhash64("piece"), num_parts))
    return (
        dimension_join(member_lists, hot_nodes, ["node"], "left")
        .withColumn("piece", explode(chunks))
        .groupBy("node", part_id.alias("part"))
        .agg(array_distinct(flatten(collect_set("piece"))).alias("neighbours"))
    )

"""Connected components of the graph of verified near-duplicate pairs.

Each distributed pass contracts the graph by a constant factor, and the first resolves every pair
and clique of duplicates. Once at most `MAX_LEFTOVER_EDGES` edges remain, they are merged with
union-find in a single partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from cinelake.llm.tasks import map_partitions
from cinelake.operators.graph.components import contract_edges, pick_parents
from cinelake.operators.joins import find_hot_keys_from_counts, salted_join
from cinelake.scratch import materialize

MAX_LEFTOVER_EDGES = 200_000


def link_components(pairs: DataFrame, seed: int = 0) -> DataFrame:
    """Return each `node` and its `component`. The two-column edge list `pairs` is read twice."""
    edges = pairs.toDF("a", "b")
    parents_with_counts = materialize(pick_parents(edges, seed))
    parents = parents_with_counts.drop("count")
    hot_keys = find_hot_keys_from_counts(parents_with_counts, ["node"])
    return merge_components(
        parents, contract_edges(edges, parents, hot_keys), hot_keys, seed
    )


def merge_components(
    parents: DataFrame,
    parent_edges: DataFrame,
    hot_keys: list[int] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Merge parents connected by `parent_edges`, and return each `node` with its `component`.

    Both DataFrames have two columns. `hot_keys` lists the skewed parent keys, if known.
    """
    parents = parents.toDF("node", "parent")
    remaining_edges = materialize(parent_edges.toDF("a", "b"))
    if remaining_edges.count() > MAX_LEFTOVER_EDGES:
        roots = link_components(remaining_edges, seed + 1)
    else:
        roots = map_partitions(
            remaining_edges.coalesce(1), _union_find, remaining_edges.schema
        )
    joined = salted_join(
        parents,
        roots.toDF("parent", "root"),
        ["parent"],
        "left",
        spread_by="node",
        hot=hot_keys,
    )
    return joined.select("node", coalesce("root", "parent").alias("component"))


def _union_find(batches):
    parents = {}

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    yield [list(parents), [find_root(node) for node in parents]]

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration every node picks a parent among itself and its neighbours, and nodes with the
same parent are merged. The graph shrinks by a constant factor per iteration, so even a long chain
converges in a logarithmic number of iterations, and later iterations are very cheap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    stack,
    struct,
    transform,
    xxhash64,
)

from cinelake.operators.joins import find_hot_keys_from_counts, salted_join
from cinelake.scratch import IterationState, materialize


def connected_components(groups: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the smallest node id in it) and `component_size`."""
    edge_state = IterationState(groups.sparkSession)
    # Linking each member to one anchor connects a group without generating all pairs.
    anchor = array_min(
        transform("members", lambda member: _random_priority(member, 0))
    )["node"]
    edges = edge_state.advance(
        groups.select(anchor.alias("a"), "members").select(
            "a", explode("members").alias("b")
        )
    )
    iterations = []
    while not iterations or not edges.isEmpty():
        assignments = materialize(pick_parents(edges, seed=len(iterations)))
        parents = assignments.drop("count")
        hot_keys = find_hot_keys_from_counts(assignments, ["node"])
        iterations.append((parents, hot_keys))
        edges = edge_state.advance(contract_edges(edges, parents, hot_keys))
    return _label_components(materialize(_resolve_roots(iterations)))


def _random_priority(node: Column, seed: int) -> Column:
    """Return a (hash, node) sort key that is pseudo-random but deterministic across retries."""
    # Spark would inline a numeric seed into generated code, forcing a recompile every iteration.
    return struct(xxhash64(lit(str(seed)), node).alias("lot"), node.alias("node"))


def pick_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its `parent` and the `count` of its incident edges."""
    directed_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_priority = least(
        F.min(_random_priority(col("neighbour"), seed)),
        _random_priority(col("node"), seed),
    )
    return directed_edges.groupBy("node").agg(
        min_priority["node"].alias("parent"), count("*").alias("count")
    )


def contract_edges(
    edges: DataFrame, parents: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Replace each endpoint with its parent, dropping self-loops and duplicate edges."""
    with_parent_a = salted_join(
        edges, parents.toDF("a", "of_a"), ["a"], spread_by="b", hot=hot_keys
    )
    with_parents = salted_join(
        with_parent_a, parents.toDF("b", "of_b"), ["b"], spread_by="a", hot=hot_keys
    )
    return (
        with_parents.filter(col("of_a") != col("of_b"))
        .select(least("of_a", "of_b").alias("a"), greatest("of_a", "of_b").alias("b"))
        .distinct()
    )


def _resolve_roots(iterations: list[tuple[DataFrame, list[int]]]) -> DataFrame:
    """Resolve each node to its root, working backwards from the last (smallest) iteration."""
    roots = iterations[-1][0].toDF("node", "root")
    for parents, hot_keys in reversed(iterations[:-1]):
        joined = salted_join(
            parents,
            roots.toDF("parent", "root"),
            ["parent"],
            "left",
            spread_by="node",
            hot=hot_keys,
        )
        roots = joined.select("node", coalesce("root", "parent").alias("root"))
    return roots


def _label_components(roots: DataFrame) -> DataFrame:
    labels = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return salted_join(roots, labels, ["root"], spread_by="node").drop("root")

"""PageRank on an undirected graph, with a guaranteed relative error bound for every node.

With undirected edges the iteration matrix has real eigenvalues, so Chebyshev acceleration applies
(Golub and Varga, 1961). At a damping factor of 0.85 each iteration scales the error by 0.56 instead
of 0.85, so convergence takes under a third as many passes over the edges.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from cinelake.operators.graph.network import Network
from cinelake.operators.joins import find_hot_keys_from_counts, salted_join
from cinelake.scratch import IterationState, materialize
from cinelake.session import shuffle_partitions

# Iterations within one query reuse a single shuffle of the adjacency lists.
_STEPS_PER_QUERY = 3
# Per-node state carried between iterations. The acceleration `weight` is the same for all nodes,
# but as a literal it would make Spark compile new code for every iteration.
_STATE_COLUMNS = ("degree", "estimate", "previous", "weight")


def pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Return each `node` with its `degree` and `rank`, solving to a relative error of `tolerance`:

    rank(p) = 1 - damping + damping * sum(rank(q) / degree(q) for q adjacent to p).
    """
    network = replace(network, lists=materialize(network.lists))
    state_store = IterationState(network.lists.sparkSession)
    initial = when(col("degree") > 0, 1.0).otherwise(1 - damping)
    state = state_store.advance(
        network.degrees().withColumns(
            {"estimate": initial, "previous": initial, "weight": lit(1.0)}
        )
    )
    router = _ContributionRouter(network, _hubs(state))

    error, rank_per_edge = float("inf"), 0.0
    while error > tolerance:
        for _ in range(_STEPS_PER_QUERY):
            state = _next_state(router.exchange(state), damping)
        state = state_store.advance(state)
        error, rank_per_edge = _error_bound(state, damping, rank_per_edge)
    return state.select("node", "degree", "rank")


class _ContributionRouter:
    """Routes each node's rank contribution to its neighbours and to itself.

    Neighbours in the adjacency lists receive it directly. Contributions from nodes with the same
    home `crowd` are summed at one of those nodes (`host`), which forwards the sum to every member.
    Contributions from a `circle` are likewise summed at its representative (`speaker`), which
    forwards the sum to the nodes in the circle's adjacency lists.
    """

    def __init__(self, network: Network, hubs: list[int]):
        self._hubs = hubs
        self._lists, self._hosted = network.lists, None
        if network.homes is not None:
            contributors, recipients = _build_contribution_pools(network)
            to_hosts = contributors.withColumn(
                "neighbours", array_distinct(array("node", "host"))
            )
            self._lists = network.lists.unionByName(
                materialize(to_hosts), allowMissingColumns=True
            )
            self_loops = recipients.select(
                "node", array("node").alias("members")
            ).distinct()
            self._hosted = materialize(
                recipients.unionByName(self_loops, allowMissingColumns=True)
            )

    def exchange(self, state: DataFrame) -> DataFrame:
        """Return the state with `total`, the sum of a node's own and neighbouring contributions."""
        senders = salted_join(
            self._lists, state, ["node"], spread_by="part", hot=self._hubs
        )
        if self._hosted is None:
            return _aggregate_messages(
                senders, col("neighbours"), total=_rank_contribution()
            )
        pool = col("pool")
        targets_host = col("host") == col("target")
        received = _aggregate_messages(
            senders,
            col("neighbours"),
            total=when(pool.isNull(), _rank_contribution()),
            home=when(targets_host & (pool == "home"), _rank_contribution()),
            circle=when(targets_host & (pool == "circle"), _rank_contribution()),
        )
        pool_total = when(pool == "home", col("home")).when(
            pool == "circle", col("circle")
        )
        return _aggregate_messages(
            received.join(self._hosted, "node", "left"),
            coalesce("members", array("node")),
            total=pool_total.otherwise(col("total")),
        )


def _build_contribution_pools(network: Network) -> tuple[DataFrame, DataFrame]:
    """Return pool contributors (`node`, `host`, `pool`) and each pool's recipient `members`."""
    home = lit("home").alias("pool")
    circle = lit("circle")
    hosts = network.homes.groupBy("crowd").agg(F.min("node").alias("host"))
    home_nodes = salted_join(network.homes, hosts, ["crowd"], spread_by="node")
    representatives = network.circle_lists.select("speaker").distinct()
    circle_nodes = salted_join(
        network.homes, representatives, ["speaker"], spread_by="node"
    )
    contributors = home_nodes.select("node", "host", home).union(
        circle_nodes.select("node", "speaker", circle)
    )
    recipients = hosts.toDF("crowd", "node").join(network.crowds, "crowd")
    recipients = recipients.select("node", "members", home)
    return contributors, recipients.union(
        network.circle_lists.select("speaker", "neighbours", circle)
    )


def _hubs(state: DataFrame) -> list[int]:
    """Return the key hashes of nodes whose degree is high enough to skew a task."""
    total_degree = state.agg(F.sum("degree")).first()[0] or 0
    hubs = state.filter(
        col("degree") > total_degree / shuffle_partitions(state.sparkSession) / 2
    )
    return find_hot_keys_from_counts(
        hubs.withColumnRenamed("degree", "count"), ["node"]
    )


def _aggregate_messages(
    senders: DataFrame, targets: Column, **messages: Column
) -> DataFrame:
    """Sum `messages` per target. Each node sends its own state to itself to avoid a join."""
    is_self_loop = col("target") == col("node")
    own_state = [
        F.max(when(is_self_loop, col(name))).alias(name) for name in _STATE_COLUMNS
    ]
    return (
        senders.withColumn("target", explode(targets))
        .groupBy("target")
        .agg(
            *[F.sum(message).alias(name) for name, message in messages.items()],
            *own_state
        )
        .withColumnRenamed("target", "node")
    )


def _rank_contribution() -> Column:
    return try_divide("estimate", "degree")


def _next_state(received: DataFrame, damping: float) -> DataFrame:
    """Compute the power iteration update (`rank`) and the accelerated update (`estimate`)."""
    rank = 1 - damping + damping * zeroifnull(col("total") - _rank_contribution())
    weight = col("weight")
    coefficient = when(weight == 1, 1 / 2).otherwise(weight / 4)
    return received.select(
        "node",
        "degree",
        rank.alias("rank"),
        (weight * rank + (1 - weight) * col("previous")).alias("estimate"),
        col("estimate").alias("previous"),
        (1 / (1 - damping**2 * coefficient)).alias("weight"),
    )


def _error_bound(
    state: DataFrame, damping: float, rank_per_edge: float
) -> tuple[float, float]:
    """Return a bound on the relative error of every rank, and the minimum rank per edge.

    If no residual exceeds r * (1 + rank_per_edge * degree), then no error exceeds
    r * (rank + rank_per_edge * degree) / (1 - damping). This holds for any `rank_per_edge` and is
    tightest near the minimum rank per edge, so each convergence check passes that to the next.
    """
    residual = F.abs(col("rank") - col("previous")) / (
        1 + rank_per_edge * col("degree")
    )
    max_residual, max_ratio, min_rank_per_edge = state.agg(
        F.max(residual),
        F.max(try_divide(rank_per_edge * col("degree"), F.abs("rank"))),
        F.min(try_divide(F.abs("rank"), "degree")),
    ).first()
    return (max_residual or 0.0) * (1 + (max_ratio or 0.0)) / (
        1 - damping
    ), min_rank_per_edge or 0.0

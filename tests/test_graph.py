"""Test the graph algorithms against pure Python reference implementations."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from cinelake.operators.graph.components import connected_components
from cinelake.operators.graph.distances import distances_from
from cinelake.operators.graph.network import build_network
from cinelake.operators.graph.pagerank import pagerank
from cinelake.queries import people, statements
from cinelake.sinks import key_buckets
from tests.builders import create_df
from tests.compare import assert_same_rows, bytes_scanned, collect_rows, run_sql


def build_adjacency(groups: list[list[str]]) -> dict[str, set]:
    neighbours = defaultdict(set)
    for members in groups:
        for member in members:
            neighbours[member] |= set(members) - {member}
    return neighbours


def breadth_first_search(origin: str, neighbours: dict[str, set]) -> dict[str, tuple]:
    visited, frontier, distance = {origin: (0, None)}, {origin}, 0
    while frontier:
        distance += 1
        next_frontier = {
            other for node in frontier for other in neighbours[node]
        } - visited.keys()
        visited |= {
            node: (distance, min(neighbours[node] & frontier)) for node in next_frontier
        }
        frontier = next_frontier
    return visited


def expected_distances(origin: str, neighbours: dict[str, set]) -> list[tuple]:
    visited = breadth_first_search(origin, neighbours)
    return [(node, *visited.get(node, (None, None))) for node in neighbours]


def expected_components(neighbours: dict[str, set]) -> list[tuple]:
    rows = {}
    for root in sorted(neighbours):
        if root not in rows:
            component = breadth_first_search(root, neighbours)
            rows |= {node: (node, root, len(component)) for node in component}
    return list(rows.values())


def assert_ranks(result, neighbours: dict[str, set], tolerance: float) -> None:
    expected = dict.fromkeys(neighbours, 1.0)
    for _ in range(150):
        expected = {
            node: 0.15
            + 0.85 * sum(expected[other] / len(neighbours[other]) for other in adjacent)
            for node, adjacent in neighbours.items()
        }
    rows = collect_rows(result)
    assert_same_rows(
        [row[:2] for row in rows], [(k, len(v)) for k, v in neighbours.items()]
    )
    assert {node: rank for node, _, rank in rows} == pytest.approx(
        expected, rel=tolerance
    )


def create_groups_df(spark, groups: list[list[str]]):
    return create_df(spark, list(enumerate(groups)), "group int, members array<string>")


@pytest.fixture(scope="module")
def groups() -> list[list[str]]:
    """A star, overlapping large groups, a chain, small components, isolated nodes and an empty group."""
    rng = Random(1)
    nodes = [f"t{i}" for i in range(150)]
    return [
        *[rng.sample(nodes, rng.randint(2, 4)) for _ in range(60)],
        *[["hub", f"leaf{i}"] for i in range(200)],
        *[nodes[:30], nodes[20:50], nodes[20:50], nodes[45:60] + ["hub"]],
        *[[f"c{i}", f"c{i + 1}"] for i in range(8)],
        *[["c0", "t0"], ["x", "y"], ["y", "x"], ["é", "😀", "￮"], ["loner"], []],
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "max_small_group", [1, 10, 1000], ids=["all crowds", "mixed", "no crowds"]
)
def test_degrees_count_each_neighbour_once(spark, groups, max_small_group):
    degrees = build_network(create_groups_df(spark, groups), max_small_group).degrees()
    assert_same_rows(degrees, [(k, len(v)) for k, v in build_adjacency(groups).items()])


def test_large_group_avoids_pairwise_expansion(spark):
    members = [f"p{i}" for i in range(50_000)]
    degrees = build_network(
        create_groups_df(spark, [members, ["p0", "p1", "outsider"]])
    ).degrees()
    assert_same_rows(
        degrees.groupBy("degree").count(), [(49_999, 49_998), (50_000, 2), (2, 1)]
    )


def test_near_duplicate_large_groups_avoid_pairwise_expansion(spark):
    members = [f"p{i}" for i in range(50_000)]
    degrees = build_network(
        create_groups_df(spark, [members, members, [*members[1:], "guest"]])
    ).degrees()
    assert_same_rows(degrees.groupBy("degree").count(), [(50_000, 49_999), (49_999, 2)])


def test_half_overlapping_large_groups_avoid_pairwise_expansion(spark):
    """Each node in the overlap also belongs to its own two-member group."""
    nodes = [f"p{i}" for i in range(30_000)]
    pairs = [[person, f"friend of {person}"] for person in nodes[10_000:20_000]]
    network = build_network(
        create_groups_df(spark, [nodes[:20_000], nodes[10_000:], *pairs])
    )
    adjacency_lists = network.lists.union(network.circle_lists)
    assert adjacency_lists.agg(F.sum(size("neighbours"))).first()[0] == 40_000
    ranks = pagerank(network).groupBy("degree").agg(count("*"), F.sum("rank")).collect()
    assert sorted(row[:2] for row in ranks) == [
        (1, 10_000),
        (19_999, 20_000),
        (30_000, 10_000),
    ]
    assert sum(row[2] for row in ranks) == pytest.approx(40_000, rel=0.005)


def test_repeated_large_group_creates_no_per_node_adjacency_lists(spark):
    members = [f"p{i}" for i in range(150)]
    network = build_network(
        create_groups_df(spark, [[*members, "guest"], *[members] * 200])
    )
    assert network.lists.isEmpty()
    assert_same_rows(network.degrees().groupBy("degree").count(), [(150, 151)])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_small_group", [10, 1000], ids=["mixed", "no crowds"])
def test_pagerank_converges_within_tolerance(spark, groups, max_small_group):
    ranks = pagerank(
        build_network(create_groups_df(spark, groups), max_small_group), tolerance=0.005
    )
    assert_ranks(ranks, build_adjacency(groups), 0.005)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_handle_long_chains(spark, groups):
    groups_with_chain = groups + [[f"n{i:04}", f"n{i + 1:04}"] for i in range(1000)]
    components = connected_components(create_groups_df(spark, groups_with_chain))
    assert_same_rows(
        components, expected_components(build_adjacency(groups_with_chain))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("origin", ["hub", "loner"])
def test_distances_and_predecessors_match_bfs(spark, groups, origin):
    distances = distances_from(
        create_groups_df(spark, groups), create_df(spark, [(origin,)], "node string")
    )
    assert_same_rows(distances, expected_distances(origin, build_adjacency(groups)))


def test_chain_traversal_avoids_full_scans(spark, monkeypatch):
    original_read = key_buckets.KeyBuckets.read
    scan_fractions = []

    def spy_read(buckets, keys_of=None):
        if keys_of is not None:
            scan_fractions.append(
                bytes_scanned(original_read(buckets, keys_of))
                / bytes_scanned(original_read(buckets))
            )
        return original_read(buckets, keys_of)

    monkeypatch.setattr(key_buckets, "BUCKET_BYTES", 2**16)
    monkeypatch.setattr(key_buckets.KeyBuckets, "read", spy_read)
    edges = spark.range(100_000).filter("id != 5")
    groups = edges.selectExpr("id AS group", "array(id, id + 1) AS members")
    reachable = distances_from(groups, spark.range(1).toDF("node")).filter(
        "distance > 0"
    )
    assert_same_rows(reachable, [(node, node, node - 1) for node in range(1, 6)])
    assert len(scan_fractions) == 12 and max(scan_fractions) < 0.1


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def catalog(request) -> tuple[str, list[list[str]]]:
    """Return a data directory and the person IDs for each of its movies."""
    data_dir = request.getfixturevalue(request.param)
    teams_sql = statements.prepend_dependencies(
        "SELECT list(person_id) FROM team_members GROUP BY id"
    )
    return data_dir, [
        members for members, in collect_rows(run_sql(data_dir, teams_sql))
    ]


def test_collaboration_groups(spark, catalog):
    data_dir, teams = catalog
    expected = expected_components(build_adjacency(teams))
    assert_same_rows(people.collaboration_groups(spark, data_dir), expected)


def test_people_influence(spark, catalog):
    data_dir, teams = catalog
    assert_ranks(people.people_influence(spark, data_dir), build_adjacency(teams), 0.01)


def test_degrees_of_separation(spark, catalog):
    data_dir, teams = catalog
    movie_counts = Counter(person for team in teams for person in team)
    most_credited = min(
        movie_counts, key=lambda person: (-movie_counts[person], person)
    )
    expected = expected_distances(most_credited, build_adjacency(teams))
    assert_same_rows(people.degrees_of_separation(spark, data_dir), expected)

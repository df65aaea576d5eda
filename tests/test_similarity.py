"""Test set and text similarity against brute-force pairwise comparison."""

from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import array, concat, lit

from cinelake.operators.edit_distance import BLOCKS, join_within_one_edit
from cinelake.operators.similarity import long_sets
from cinelake.operators.similarity.nearest import find_nearest_neighbors
from cinelake.operators.similarity.search import SearchConfig
from tests.builders import create_df
from tests.compare import assert_same_rows

SEARCH = SearchConfig(partners=5, min_shared=2, min_similarity=Fraction(1, 2))


def expected_top_matches(sets: dict[str, set], config: SearchConfig) -> list[tuple]:
    rows = []
    for item_id, members in sets.items():
        candidates = sorted(
            (
                -Fraction(len(members & other_members), len(members | other_members)),
                other_id,
                len(members & other_members),
            )
            for other_id, other_members in sets.items()
            if other_id != item_id and len(members & other_members) >= config.min_shared
        )
        matches = [
            candidate
            for candidate in candidates
            if -candidate[0] >= config.min_similarity
        ]
        for rank, (neg_similarity, other_id, overlap) in enumerate(
            matches[: config.partners], start=1
        ):
            rows.append((item_id, rank, other_id, overlap, float(-neg_similarity)))
    return rows


def create_items_df(spark, sets: dict[str, set]):
    rows = [(item_id, list(members)) for item_id, members in sets.items()]
    return create_df(spark, rows, "id string, members array<string>")


def generate_set_families(seed: int) -> dict[str, set]:
    """Generate clusters of similar sets by adding and dropping members of base sets of varied sizes."""
    rng = Random(seed)
    people = [f"p{i}" for i in range(120)]
    base_sets = [
        rng.sample(people, size) for size in (0, 1, 2, 3, 4, 4, 5, 7, 8, 9, 12, 16, 40)
    ]
    sets = {}
    for i in rng.sample(range(10_000), 500):
        retained = [member for member in rng.choice(base_sets) if rng.random() < 0.85]
        added = rng.sample(people, rng.choice([0, 0, 1, 2]))
        unique_members = [f"g{i}-{j}" for j in range(rng.choice([0, 0, 0, 1, 3]))]
        sets[f"m{i}"] = {*retained, *added, *unique_members, *["hub"] * (i % 3 == 0)}
    return sets


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "search",
    [
        SEARCH,
        SearchConfig(2, 1, Fraction(1, 3), max_short_set=4, max_rare_count=20),
        SearchConfig(30, 3, Fraction(7, 10), max_rare_count=1000),
    ],
    ids=["usual", "loose", "strict"],
)
def test_nearest_neighbors_match_brute_force(spark, search):
    sets = generate_set_families(search.partners)
    assert_same_rows(
        find_nearest_neighbors(create_items_df(spark, sets), search),
        expected_top_matches(sets, search),
    )


@pytest.mark.parametrize("regulars", ["abc", "abcdefghijkl"], ids=["short", "long"])
def test_large_cluster_of_similar_sets_avoids_pairwise_expansion(spark, regulars):
    """All 900 million pairs of these sets meet the similarity threshold."""
    num_items = 30_000
    unique_member = concat(lit("guest"), "id")
    items = spark.range(num_items).withColumn(
        "members", array(*map(lit, regulars), unique_member)
    )
    match_counts = (
        find_nearest_neighbors(items, SEARCH)
        .groupBy("similar_id", "similarity")
        .count()
    )
    similarity = len(regulars) / (len(regulars) + 2)
    expected = [(item_id, similarity, num_items - 1) for item_id in range(5)] + [
        (5, similarity, 5)
    ]
    assert_same_rows(match_counts, expected)


def test_shared_rare_members_count_within_and_across_long_set_clusters(spark):
    rng = Random(1)
    base_sets = [[f"r{i}" for i in range(start, start + 10)] for start in (0, 1, 3)]
    rare_members = [f"g{i}" for i in range(150)]
    sets = {
        f"m{i}": {*rng.choice(base_sets), *rng.sample(rare_members, rng.randint(0, 3))}
        for i in range(400)
    }
    assert_same_rows(
        find_nearest_neighbors(create_items_df(spark, sets), SEARCH),
        expected_top_matches(sets, SEARCH),
    )


def test_long_sets_from_small_pool_produce_few_candidate_pairs(spark, monkeypatch):
    original_compare = long_sets._compare
    pair_counts = []

    def spy_compare(pairs, *args):
        pair_counts.append(pairs.count())
        return original_compare(pairs, *args)

    monkeypatch.setattr(long_sets, "_compare", spy_compare)
    rng = Random(1)
    pool = [f"p{i}" for i in range(100)]
    casts = [rng.sample(pool, 10) for _ in range(900)]
    casts += [cast[:7] + rng.sample(pool, 3) for cast in casts[:100]]
    sets = {f"m{i}": set(cast) for i, cast in enumerate(casts)}
    assert_same_rows(
        find_nearest_neighbors(create_items_df(spark, sets), SEARCH),
        expected_top_matches(sets, SEARCH),
    )
    assert sum(pair_counts) < 0.03 * 1000 * 999


def test_finds_matches_at_similarity_threshold_across_set_sizes(spark):
    """The shared members are the most frequent ones, which minimises signature overlap."""
    config = SearchConfig(50, 2, Fraction(1, 2), max_rare_count=1)
    sets = {}
    for size in (9, 10, 15, 16, 17, 31, 32, 33, 63, 64, 65, 130):
        people = [f"p{size}-{i}" for i in range(2 * size)]
        sets[f"whole{size}"] = set(people[:size])
        sets[f"half{size}"] = set(people[size // 2 : size])
        sets[f"shifted{size}"] = set(people[size // 3 : size + size // 3])
    assert_same_rows(
        find_nearest_neighbors(create_items_df(spark, sets), config),
        expected_top_matches(sets, config),
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("blocks", [1, 3, 16, BLOCKS])
def test_join_finds_all_pairs_within_one_edit(spark, blocks):
    rng = Random(blocks)
    long_text = "the quick brown 😀 jumps over the lazy dög"

    def generate_short_texts() -> set[str]:
        return {"".join(rng.choices("ab😀", k=rng.randint(1, 6))) for _ in range(150)}

    edited_texts = {
        long_text[:position] + inserted + long_text[position + num_removed :]
        for position in range(len(long_text) + 1)
        for inserted, num_removed in (("é", 0), ("é", 1), ("", 1), ("éé", 2))
    }
    queries = generate_short_texts() | edited_texts
    references = generate_short_texts() | {long_text, long_text[1:]}
    distances = [(a, b, edit_distance(a, b)) for a in queries for b in references]
    dfs = [
        create_df(spark, [(text,) for text in texts], "text string")
        for texts in (queries, references)
    ]
    assert_same_rows(
        join_within_one_edit(*dfs, blocks), [row for row in distances if row[2] <= 1]
    )

"""Test MinHash near-duplicate clustering against brute-force pairwise comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cinelake import scratch
from cinelake.llm import queries
from cinelake.llm.near_dedup import components, links
from cinelake.llm.near_dedup.groups import find_near_duplicates
from cinelake.llm.near_dedup.sketches import Banding, parity_bits, shingle_sets
from tests.compare import assert_same_rows, physical_plan
from tests.llm.brute_force import find_near_duplicate_components, shingles
from tests.llm.documents import (
    LONG,
    NAMELESS,
    EDGE_CASE_ROWS,
    WORDS,
    create_corpus_df,
    generate_prose,
)


def apply_random_edits(text: str, num_edits: int, random: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = random.randrange(len(words))
        words[position : position + random.randint(0, 1)] = random.choices(
            WORDS, k=random.randint(0, 1)
        )
    return " ".join(words)


def expected_near_dedup_rows(
    docs: dict[int, str], width: int, similarity: str
) -> list[tuple]:
    component_ids = find_near_duplicate_components(docs, width, similarity)
    return [
        (n, len(shingles(docs[n], width)), c, n == c) for n, c in component_ids.items()
    ]


@pytest.fixture
def stored_plans(settings, monkeypatch) -> list[str]:
    """Capture the physical plan of each intermediate table, with auto-broadcast disabled."""
    original_store, plans = scratch._store, []

    def recording_store(df, path):
        plans.append(physical_plan(df))
        return original_store(df, path)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "_store", recording_store)
    return plans


def test_hashed_shingles_preserve_intersection_sizes():
    random = Random(1)
    alphabet = "aAbÉé  \n\x0b\xa0"
    texts = [
        "".join(random.choices(alphabet, k=random.randint(0, 14))) for _ in range(150)
    ]
    hashed = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts), 3)]
    raw = [shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


@pytest.mark.parametrize(
    "union", [5, 50, 5000], ids=["tiny", "mostly empty bins", "full bins"]
)
def test_signature_agreement_estimates_jaccard_similarity(union):
    banding = Banding(0.8, 1e-5)
    random = np.random.default_rng(1)
    agreement = []
    for _ in range(300):
        hashes = random.integers(0, 2**64, union, np.uint64)
        a = np.sort(hashes[union // 5 :])
        b = np.sort(hashes[: -union // 5])
        agreement.append(np.mean(banding.signature(a) == banding.signature(b)))
        differing_bits = np.unpackbits((parity_bits(a) ^ parity_bits(b)).view(np.uint8))
        assert differing_bits.sum() <= 2 * union // 5
    assert (
        np.mean(agreement) == pytest.approx(0.6, abs=0.01) and np.std(agreement) < 0.05
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("width, similarity", [(3, "0.85"), (5, "0.8")])
def test_clusters_with_transitive_links_and_outliers_match_brute_force(
    spark, monkeypatch, width, similarity
):
    monkeypatch.setattr(links, "MEMBERS_PER_PART", 8)
    monkeypatch.setattr(links, "CROWD_OF_STRAYS", 2)
    random = Random(width)
    texts = [
        generate_prose(n, num_words) for n, num_words in enumerate((30, 60, 120, 400))
    ]
    for _ in range(250):
        texts.append(
            apply_random_edits(
                random.choice(texts), random.choice([0, 1, 2, 3, 5, 8]), random
            )
        )
    texts += [f"{texts[1]} {generate_prose(100 + n, n % 25)}" for n in range(60)] + [
        "a b",
        "A\tb",
        "a b c",
    ]
    random.shuffle(texts)
    docs = create_corpus_df(spark, texts)
    result = find_near_duplicates(
        docs, shingle_words=width, similarity=float(similarity)
    )
    expected = expected_near_dedup_rows(dict(enumerate(texts)), width, similarity)
    assert_same_rows(result.drop("text_hash"), expected)


def test_contracts_graph_until_remaining_edges_are_within_limit(spark, monkeypatch):
    original_map_partitions = components.map_partitions
    edge_counts = []

    def counting_map_partitions(edges, *args):
        edge_counts.append(edges.count())
        return original_map_partitions(edges, *args)

    monkeypatch.setattr(components, "MAX_LEFTOVER_EDGES", 100)
    monkeypatch.setattr(components, "map_partitions", counting_map_partitions)
    chain_edges = spark.range(997).selectExpr("id", "id + 3")
    result = (
        components.link_components(chain_edges)
        .groupBy("component")
        .agg({"node": "collect_list"})
    )
    assert sorted(sorted(nodes) for _, nodes in result.collect()) == [
        list(range(start, 1000, 3)) for start in range(3)
    ]
    assert 0 < sum(edge_counts) <= 100


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(words)
        for words in (WORDS[:22], WORDS[:19], WORDS[30:51], WORDS[30:48])
    ]
    result = find_near_duplicates(
        create_corpus_df(spark, texts), shingle_words=3, similarity=0.85
    )
    expected = [(0, 20, 0), (1, 17, 0), (2, 19, 2), (3, 16, 3)]
    assert_same_rows(result.select("doc_id", "n_shingles", "component_id"), expected)


def test_comparison_count_is_linear_in_cluster_size(spark, monkeypatch):
    original_confirm = links.Candidates._confirm
    comparison_counts = []

    def counting_confirm(candidates, edges, hot_nodes):
        comparison_counts.append(edges.select("node", "centre").distinct().count())
        return original_confirm(candidates, edges, hot_nodes)

    monkeypatch.setattr(links.Candidates, "_confirm", counting_confirm)
    random = Random(1)
    base_text = generate_prose(1, 150)
    texts = [
        base_text,
        *(apply_random_edits(base_text, 1 + n % 12, random) for n in range(3000)),
    ]
    result = find_near_duplicates(create_corpus_df(spark, texts))
    assert result.filter("component_id = 0").count() > 1000
    assert sum(comparison_counts) < 10 * len(texts)


@pytest.mark.parametrize(
    "own_words, families", [(22, 2), (16, 1)], ids=["apart", "touching"]
)
def test_large_clusters_near_threshold_avoid_candidate_pair_explosion(
    spark, monkeypatch, own_words, families
):
    find_pairs = links.Candidates._meetings
    pair_counts = []

    def counting_find_pairs(candidates, members):
        pair_counts.append(find_pairs(candidates, members).count())
        return find_pairs(candidates, members)

    monkeypatch.setattr(links.Candidates, "_meetings", counting_find_pairs)
    monkeypatch.setattr(links, "CROWD_OF_STRAYS", 2)
    random = Random(1)
    base_texts = [
        f"{generate_prose(1, 150)} {generate_prose(n, own_words)}" for n in (2, 3)
    ]
    texts = [
        *base_texts,
        *(apply_random_edits(base_texts[n % 2], 1, random) for n in range(4000)),
    ]
    result = find_near_duplicates(create_corpus_df(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result, [(n, n % families) for n in range(len(texts))])
    assert sum(pair_counts) < 10 * len(texts)


def test_lsh_bucket_entries_are_shuffled_once(spark, stored_plans):
    texts = [
        generate_prose(1, 100),
        f"{generate_prose(1, 100)} more",
        generate_prose(2, 100),
    ]
    result = find_near_duplicates(create_corpus_df(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result, [(0, 0), (1, 0), (2, 2)])
    bucket_plans = "".join(plan for plan in stored_plans if "explode(buckets" in plan)
    assert bucket_plans.count("Exchange hashpartitioning(bucket") == 1


def test_shingle_set_joins_use_bucketed_scans(spark, stored_plans):
    find_near_duplicates(
        create_corpus_df(
            spark, [generate_prose(1, 100), f"{generate_prose(1, 100)} more"]
        )
    )
    lines = "".join(stored_plans).splitlines()
    scans = [line for line in lines if "FileScan" in line and ",shingles:array" in line]
    assert scans and all("Bucketed: true" in scan for scan in scans)
    assert not spark.catalog.listTables(pattern="scratch_*")


def test_keeps_all_rows_when_every_text_is_blank(spark):
    result = find_near_duplicates(
        create_corpus_df(spark, [(1, None), (2, " "), (2, " ")])
    )
    assert_same_rows(result.drop("text_hash"), [(n, 0, n, True) for n in (1, 2, 2)])


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows_in_skewed_cluster(spark):
    cluster = [(n, f"{generate_prose(1, 100)} {WORDS[n]}") for n in range(10, 30)]
    rows = [
        *cluster,
        cluster[0],
        (None, cluster[1][1]),
        (12, generate_prose(2, 100)),
        (1, None),
        (2, ""),
    ]
    result = find_near_duplicates(create_corpus_df(spark, rows)).select(
        "doc_id", "component_id", "kept"
    )
    duplicate_rows = [(n, 10, False) for n in (*range(10, 30), None)]
    assert_same_rows(result, [*duplicate_rows, *((n, n, True) for n in (1, 2, 10, 12))])


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (7, LONG + " more"), (8, NAMELESS + " more")]
    result = find_near_duplicates(create_corpus_df(spark, rows)).select(
        "doc_id", "component_id", "kept"
    )
    canonical_rows = [(n, n, True) for n in (1, 2, 3, 4, 4, None, -5, 2**62, 8)]
    assert_same_rows(
        result, [*canonical_rows, (4, 4, False), (None, 8, False), (7, -5, False)]
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = dict(
        queries.read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    assert_same_rows(
        queries.near_copies(spark, sample_dir),
        expected_near_dedup_rows(docs, 3, "0.85"),
    )

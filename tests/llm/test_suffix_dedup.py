"""Test suffix arrays against naive sorting and substring deduplication against brute force."""

import hashlib
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.llm import queries
from cinelake.llm.suffix_dedup import repeats
from cinelake.llm.suffix_dedup.anchors import anchor_runs
from cinelake.llm.suffix_dedup.induced_sort import permuted_lcp, suffix_array
from tests.compare import assert_same_rows
from tests.llm.brute_force import find_repeated_spans, utf8, remove_byte_spans
from tests.llm.documents import EDGE_CASE_ROWS, create_corpus_df, generate_prose


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int = 200, **options
) -> None:
    spans_per_doc = find_repeated_spans([text for _, text in rows], length)
    result_df = repeats.remove_repeated_strings(
        create_corpus_df(spark, rows), length=length, **options
    )
    assert_same_rows(
        [
            (*row[:2], list(map(tuple, row.spans)), bytes(row.kept))
            for row in result_df.collect()
        ],
        [
            (doc_id, len(utf8(text)), spans, remove_byte_spans(text, spans))
            for (doc_id, text), spans in zip(rows, spans_per_doc)
        ],
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=60), st.integers(1, 4))
def test_induced_sort_matches_naive_sort(pattern, repetitions):
    text = [*pattern * repetitions, 0]
    order = suffix_array(np.array(text, np.int16))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    plcp, _ = permuted_lcp(np.array(text), order)
    expected = [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])
    ]
    assert plcp[order].tolist() == [0, *expected]


def test_sorts_text_requiring_many_induction_steps():
    text = generate_prose(1, 20_000).encode() + b"\0"
    order = suffix_array(np.frombuffer(text, np.uint8).astype(np.int16))
    assert order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + 99]
    )


def test_few_anchor_runs_cover_each_window_once_even_in_repetitive_text():
    for text in (generate_prose(1, 20_000).encode(), b"ab" * 50_000):
        starts, window_counts, _, _ = anchor_runs(text, 200)
        assert [*starts, len(text) - 199] == [0, *(starts + window_counts)]
        assert len(starts) < len(text) / 50


def test_matches_respect_min_length_and_document_boundaries(spark):
    a, b, c = (
        generate_prose(seed, 100).encode("ascii", "ignore").decode()
        for seed in range(3)
    )
    texts = [f"1{a[:199]}2", f"3{a[:199]}4", f"é{b[:200]}é", f"ĩ{b[:200]}è"]
    texts += [
        c[:150],
        c[150:300],
        c[:300],
        "x" * 200,
        "y" * 201,
        "pq" * 101,
        "z" * 70_000,
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)))


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_anchors_are_split_without_losing_matches(spark, monkeypatch):
    original_segments = repeats._segments
    max_group_sizes = []

    def segments_spy(*args):
        segments_df = original_segments(*args)
        max_group_sizes.append(
            segments_df.groupBy("group").count().agg({"count": "max"}).first()[0]
        )
        return segments_df

    monkeypatch.setattr(repeats, "_segments", segments_spy)
    rng = Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randint(10, 60))) for _ in range(300)]
    assert_matches_brute_force(
        spark, list(enumerate(texts + texts[:1] * 150)), 14, group_runs=16
    )
    assert len(max_group_sizes) > 1 and max(filter(None, max_group_sizes)) < 2 * 16


def test_query_matches_brute_force_on_smallest_sample(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = queries.read_corpus_table(spark, data_dir).collect()
    expected = []
    for row, spans in zip(docs, find_repeated_spans([row.text for row in docs], 200)):
        num_bytes = len(utf8(row.text))
        deduplicated = remove_byte_spans(row.text, spans)
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (row.doc_id, num_bytes, num_bytes - len(deduplicated), len(spans), digest)
        )
    assert_same_rows(queries.repeated_strings(spark, data_dir), expected)

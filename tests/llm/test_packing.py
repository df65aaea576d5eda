"""Test sequence packing against the reference tokenizer, and check packing plans for optimality."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cinelake.llm import queries
from cinelake.llm.packing import encoder
from cinelake.llm.packing.nnls import solve_repeats
from cinelake.llm.packing.plan import exact_fit_combinations, plan_layouts
from cinelake.llm.packing.sequences import assemble_sequences, pack_sequences
from cinelake.llm.vocabularies import resolve_tokenizer_path
from tests.llm.brute_force import group_rows
from tests.llm.documents import EDGE_CASE_ROWS, create_corpus_df


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous_sequences(pieces: list, window: int) -> int:
    """Assert that sequence IDs and offsets are contiguous from 0, and return the sequence count."""
    sequences = group_rows(
        pieces, lambda piece: piece.sequence_id, lambda piece: piece.offset
    )
    for sequence in sequences.values():
        ends = np.cumsum([piece.length for piece in sequence])
        assert [piece.offset for piece in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= window
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_cached_word_encoding_matches_tokenizer(path, ids_of, monkeypatch):
    monkeypatch.setattr(encoder, "CACHED_WORDS", 50)
    rng = Random(1)
    fragments = [*"ab .,\n\t\r1'é😀\0\x1c\x85\xa0᠎ 　", " the", "'s", "<|endoftext|>"]
    with open(path, "rb") as tokenizer_file:
        word_encoder = encoder.WordEncoder(tokenizer_file.read())
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(200)
        ]
        ids, offsets = word_encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == list(map(ids_of, texts))


def test_rejects_tokenizer_that_modifies_text():
    with open(resolve_tokenizer_path("word_bpe_49k.json"), "rb") as tokenizer_file:
        with pytest.raises(ValueError, match="byte-level"):
            encoder.WordEncoder(tokenizer_file.read())


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    histogram = np.append(0, np.random.default_rng(seed).integers(0, 1000, 96)).astype(
        float
    )
    combinations = exact_fit_combinations(histogram > 0)
    assert (combinations.sum(axis=1) == 96).all()
    columns = np.array(
        [np.bincount(lengths, minlength=97)[1:] for lengths in combinations]
    )
    repeats = solve_repeats(combinations, histogram)
    negative_gradient = columns @ (histogram[1:] - repeats @ columns)
    assert repeats.min() >= 0 and negative_gradient.max() < 0.06
    assert np.abs(negative_gradient[repeats > 0]).max() < 1e-4


def test_least_squares_outperforms_greedy_packing():
    """Greedy longest-first packing would pair 5 with 4 and require padding."""
    layouts = plan_layouts({5: 1000, 4: 1000, 3: 3000, 2: 1000}, 10)
    assert sum(layout.repeats for layout in layouts) == 2000


@pytest.mark.parametrize(
    "histogram",
    [
        {},
        {1: 10**12},
        {700: 5},
        {1024: 3, 1: 1},
        {n: 10**9 // n for n in range(1, 1025)},
    ],
    ids=["none", "only end ids", "no partners", "full", "billions"],
)
def test_plan_assigns_each_piece_once_with_bounded_layout_count(histogram):
    layouts = plan_layouts(histogram, 1024)
    assigned_counts = Counter()
    for pieces, repeats in layouts:
        assert sum(pieces.elements()) <= 1024
        assigned_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert assigned_counts == histogram and len(layouts) < 4 * 1024


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_round_trip_through_packing(spark, path, ids_of):
    packed_df = pack_sequences(create_corpus_df(spark, EDGE_CASE_ROWS), path, window=64)
    pieces = packed_df.collect()
    sequences = assemble_sequences(packed_df).collect()
    assert assert_contiguous_sequences(pieces, 64) == len(sequences)
    tokens = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    unpacked = Counter(
        (
            row.doc_id,
            row.doc_tokens,
            row.start + i,
            tokens[row.sequence_id][row.offset + i],
        )
        for row in pieces
        for i in range(row.length)
    )
    encoded = [(doc_id, [*ids_of(text), 0]) for doc_id, text in EDGE_CASE_ROWS]
    assert unpacked == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )


def test_sample_is_packed_with_under_one_percent_padding(spark, sample_dir, ids_of):
    docs = queries.read_corpus_table(spark, sample_dir).collect()
    token_ids = {row.doc_id: np.array([*ids_of(row.text), 0], "<u4") for row in docs}
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens > 0.99 * 1024 * assert_contiguous_sequences(pieces, 1024)

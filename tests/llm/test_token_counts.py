"""Test chunked token counting against encoding each text in a single pass."""

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from cinelake.llm import queries, token_counts
from cinelake.llm.vocabularies import resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.brute_force import utf8
from tests.llm.documents import EDGE_CASE_ROWS, create_corpus_df, generate_prose


def expected_token_counts(rows) -> list[tuple]:
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    return [
        (doc_id, len(utf8(text)), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]


def assert_exact_token_counts(spark, rows, **chunk_options) -> None:
    path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    counts_df = token_counts.count_tokens(
        create_corpus_df(spark, rows), path, **chunk_options
    )
    assert_same_rows(counts_df, expected_token_counts(rows))


@pytest.fixture
def attempts(monkeypatch) -> list[tuple[int, int]]:
    """Record the overlap size and text count of each chunking attempt."""
    original_chunks, calls = token_counts._chunks, []

    def chunks_spy(texts_df, step, overlap):
        calls.append((overlap, texts_df.count()))
        return original_chunks(texts_df, step, overlap)

    monkeypatch.setattr(token_counts, "_chunks", chunks_spy)
    return calls


def test_edge_case_rows_need_no_retry(spark, attempts):
    assert_exact_token_counts(spark, EDGE_CASE_ROWS)
    assert attempts == [(128, 1)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("chunk, overlap", [(7, 2), (16, 16)])
def test_counts_are_exact_with_small_chunks_and_overlaps(spark, chunk, overlap):
    rng = Random(chunk)
    fragments = [
        *"aab  \n\r.=1▁é😀𓀀\0",
        "the",
        "ing",
        "<s>",
        "    ",
        "-----",
        "international",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(400)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS[:8]]
    assert_exact_token_counts(spark, rows, chunk_chars=chunk, overlap_chars=overlap)


def test_only_misaligned_texts_are_retried_with_larger_overlap(spark, attempts):
    rows = [
        (1, generate_prose(1, 500)),
        (2, f"{generate_prose(2, 50)} {'=' * 3001} {generate_prose(3, 500)}"),
    ]
    assert_exact_token_counts(spark, rows, chunk_chars=101, overlap_chars=30)
    assert attempts[:2] == [(30, 2), (30 * token_counts.OVERLAP_GROWTH_FACTOR, 1)]


def test_query_matches_tokenizer_on_sample(spark, sample_dir):
    docs = (
        queries.read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    expected = [(*row, row[2] > 4096) for row in expected_token_counts(docs)]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)

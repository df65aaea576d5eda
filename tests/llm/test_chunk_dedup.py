"""Test content-defined chunking, and check chunk deduplication against a sequential reference."""

import re
from random import Random

import numpy as np
import pytest

from cinelake.llm import chunk_dedup
from cinelake.llm.chunk_dedup import chunk_bounds, gear_hashes, remove_duplicate_chunks
from tests.compare import assert_same_rows
from tests.llm.brute_force import utf8, remove_byte_spans
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_corpus_df,
    generate_prose,
)


def split_into_chunks(text: str, radius: int = 20) -> list[bytes]:
    bounds = chunk_bounds(text.encode(), radius)
    return [text.encode()[start:end] for start, end in zip(bounds, bounds[1:])]


def test_gear_hashes_match_reference_rolling_hash():
    data = np.frombuffer(generate_prose(1, 50).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (
            2 * rolling_hash + int(gear_hashes(np.array([byte]))[0])
        ) % 2**chunk_dedup.GEAR_BITS
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    text = generate_prose(1, 2000)
    for offset in (0, 1234, 7777):
        edited_text = text[:offset] + "INSERTED" + text[offset:]
        assert (
            len(set(split_into_chunks(text)) - set(split_into_chunks(edited_text))) <= 3
        )


@pytest.mark.parametrize("radius", [3, 20])
def test_chunks_respect_max_size_and_utf8_boundaries(radius):
    mixed_text = "".join(Random(1).choices("aé語😀", k=3000))
    for text in (
        "",
        "a",
        "x" * 5000,
        "é" + "😀" * 2000,
        mixed_text,
        *(mixed_text[:n] for n in range(30)),
    ):
        chunks = split_into_chunks(text, radius)
        assert "".join(chunk.decode() for chunk in chunks) == text
        assert all(
            len(chunk) <= chunk_dedup.MAX_CHUNK_RADII * radius + 3 for chunk in chunks
        )


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_51_word_passages_keeping_first_occurrence(spark):
    passages = [generate_prose(1000 + n // 3, 51) for n in range(150)]
    texts = [
        f"{generate_prose(n, n)} {passage} {generate_prose(500 + n, 40)}"
        for n, passage in enumerate(passages)
    ]
    texts += [
        f"{generate_prose(2000, 60)} and again {generate_prose(2000, 60)}",
        texts[0],
    ]
    texts += [
        f"{generate_prose(n, 60)} All rights are reserved by their owners."
        for n in (3000, 3001)
    ]
    result = collect_by_doc_id(remove_duplicate_chunks(create_corpus_df(spark, texts)))
    expect_removal = [n % 3 > 0 for n in range(150)] + [True, True, False, False]
    assert [result[n].n_removed > 0 for n in range(len(texts))] == expect_removal
    assert [result[n].n_repeated > 0 for n in range(len(texts))] == [True] * 152 + [
        False
    ] * 2
    assert result[151].text == ""

    seen = set()
    for n, text in enumerate(texts):
        duplicate_mask = b""
        for chunk in split_into_chunks(text):
            duplicate_mask += (b"x" if chunk in seen else b".") * len(chunk)
            seen.add(chunk)
        spans = [match.span() for match in re.finditer(b"x{150,}", duplicate_mask)]
        assert result[n].text.encode() == remove_byte_spans(text, spans)


def test_preserves_text_of_edge_case_rows(spark):
    result = remove_duplicate_chunks(create_corpus_df(spark, EDGE_CASE_ROWS)).drop(
        "n_repeated"
    )
    assert_same_rows(
        result, [(n, len(utf8(text)), 0, [], text or "") for n, text in EDGE_CASE_ROWS]
    )

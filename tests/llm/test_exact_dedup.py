"""Test hash-based exact deduplication against direct text comparison."""

import hashlib
import re
from random import Random

import pytest

from cinelake.llm import queries
from cinelake.llm.exact_dedup import find_exact_duplicates
from tests.compare import assert_same_rows, run_sql
from tests.llm.documents import (
    LONG,
    NAMELESS,
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_prose,
)


def expected_exact_dedup_rows(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "digest_bits", [64, 1], ids=["distinct digests", "clashing digests"]
)
def test_groups_documents_by_normalized_text(spark, digest_bits):
    random = Random(1)
    texts = [
        "".join(random.choices("aA. \n\x0b\xa0😀", k=random.randint(0, 4)))
        for _ in range(400)
    ]
    first = generate_prose(1, 400) + "."
    second = generate_prose(2, 400) + "."
    texts += [
        first + second,
        second + first,
        first + first,
        first,
        "é😀" * 40_000,
        "." * 40_000,
    ]
    texts += [LONG.replace(" ", "\t \r\n"), LONG + " ", LONG[:-1] + "x", NAMELESS]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=10)]
    result = find_exact_duplicates(
        create_corpus_df(spark, rows), digest_bits=digest_bits
    )
    assert_same_rows(result.drop("text_hash"), expected_exact_dedup_rows(rows))


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.EXACT_DUPLICATES_SQL)
    result = queries.exact_copies(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)

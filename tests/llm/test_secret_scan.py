"""Test secret scanning against hand-computed results. All credentials here are fake."""

import base64
import hashlib
import string
import uuid
from random import Random

from cinelake.llm import queries
from cinelake.llm.secret_scan import scan_secrets
from cinelake.llm.vocabularies import resolve_tokenizer_path
from cinelake.sources.tables import table_path
from tests.compare import assert_same_rows
from tests.llm.documents import (
    LONG,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_corpus_df,
)


def scan(spark, texts):
    return scan_secrets(
        create_corpus_df(spark, texts),
        resolve_tokenizer_path(queries.SCANNING_TOKENIZER),
    )


def collect_secret_spans(spark, texts) -> list[list[tuple]]:
    rows_by_id = collect_by_doc_id(scan(spark, texts))
    return [list(map(tuple, rows_by_id[doc_id].spans)) for doc_id in range(len(texts))]


def test_patterns_match_leftmost_with_code_point_offsets(spark):
    expected = {
        '😀 PassWord" : "made.up-1"': [("assign", 2, 24)],
        "secret=1234567 apikey=12345678": [("assign", 15, 30)],
        # The first match is too short, but consumes the keyword that would start a second match.
        "token: secret: 123456789": [],
        "paſſword=12345678 token\t=12345678": [],
        "AKIA" + "X" * 11 + " AKIA" + "X" * 12: [("access", 16, 32)],
        "ab" * 15 + "c " + "AB" * 16: [],
        "api_key=" + "0f" * 16: [("assign", 0, 40), ("hex", 8, 40)],
        LONG + " token=12345678": [("assign", len(LONG) + 1, len(LONG) + 15)],
    }
    assert collect_secret_spans(spark, list(expected)) == list(expected.values())


def test_detects_random_strings_by_tokenization(spark):
    rng = Random(1)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(200)
    ]
    keys += [
        base64.b64encode(rng.randbytes(size)).decode()
        for size in (*range(20, 220), 10**5)
    ]
    detected_spans = collect_secret_spans(
        spark, [f"sign in with {key} today" for key in keys]
    )
    hits = [
        spans == [("random", 13, 13 + len(key))]
        for key, spans in zip(keys, detected_spans)
    ]
    assert sum(hits) >= 0.99 * len(keys) and hits[-1]


def test_digests_and_identifiers_are_not_flagged_as_random_strings(spark):
    digest = base64.b64encode(hashlib.sha256(b"a file").digest()).decode()
    texts = [
        str(uuid.uuid5(uuid.NAMESPACE_DNS, "example")),
        hashlib.sha1(b"a commit").hexdigest().upper(),
        f"sha256-{digest}",
        f"checksum: {digest}",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean MAX_XML_HTTP_REQUEST_BYTES_V2",
        "src/main/resources/db/migration/2024 Donaudampfschifffahrtsgesellschaft",
        "-" * 80 + " " + "_" * 80,
    ]
    assert collect_secret_spans(spark, texts) == [[]] * len(texts)


def test_edge_case_rows_have_no_secrets(spark):
    assert_same_rows(
        scan(spark, EDGE_CASE_ROWS), [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    )


def test_query_digest_includes_only_base_spans(spark, tmp_path):
    texts = ["zQ8vK2xW9pLm4RtY7uBn3cJd token=" + "ab" * 16, None]
    create_corpus_df(spark, texts).write.parquet(table_path(str(tmp_path), "documents"))
    base_spans = "assign:25:63,hex:31:63"
    expected = [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"random:0:24,{base_spans}",
        ),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), expected)

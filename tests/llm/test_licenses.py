"""Test the license scan against a brute-force phrase search and hand-computed examples."""

from random import Random

import pytest

from cinelake.llm import queries
from cinelake.llm.licenses.scan import scan_licenses
from cinelake.llm.licenses.templates import NOTICES, Template
from cinelake.sources.tables import table_path
from tests.compare import assert_same_rows
from tests.llm.brute_force import find_phrase_positions
from tests.llm.documents import (
    LONG,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_corpus_df,
    generate_prose,
)

LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def get_license_coverage(row) -> dict[str, float]:
    return {match.label: match.coverage for match in row.matches if not match.is_name}


def test_license_name_detection_matches_brute_force(spark):
    random = Random(1)
    words = [
        "MIT",
        "mit",
        "License",
        "licenses",
        "Apache",
        "general public",
        "é",
        "MİT",
        "2",
    ]
    parts = [
        word + separator
        for word in words
        for separator in (" ", " ", "_\n", "", "\xa0")
    ]
    texts = [
        "".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(400)
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (9, f"{LONG} MIT license"),
        *[(8, "license mit")] * 9,
    ]
    actual = [
        (row.doc_id, row.n_words, [(m.word, m.label) for m in row.matches if m.is_name])
        for row in scan_licenses(create_corpus_df(spark, rows)).collect()
    ]
    assert_same_rows(
        actual, [(n, *find_phrase_positions(text, LICENSE_NAMES)) for n, text in rows]
    )


def test_detects_every_notice_embedded_in_text(spark):
    texts = [
        f"{generate_prose(1, 30)}\n{notice.wording.upper()}\n{generate_prose(2, 30)}"
        for notice in NOTICES
    ]
    result = collect_by_doc_id(scan_licenses(create_corpus_df(spark, texts)))
    assert all(
        get_license_coverage(result[n])[notice.label] == 1
        for n, notice in enumerate(NOTICES)
    )


def test_fuzzy_notice_match_requires_exact_key_phrases(spark):
    notice = Template(
        "own", "{use is allowed} for every reader of this text, {free of charge}"
    )
    texts = [
        "Use is allowed for each and every user of this text, free of charge.",
        "Use is not allowed for every reader of this text, free of charge.",
        "Use is allowed for every reader of this text, free of any charge.",
        f"Use is allowed for every reader of this text. {generate_prose(1, 20)} Free of charge.",
        "Use is allowed. Parking on our lot is never free of charge.",
    ]
    result = collect_by_doc_id(scan_licenses(create_corpus_df(spark, texts), [notice]))
    assert 0.8 < get_license_coverage(result[0])["own"] < 1
    assert not any(get_license_coverage(result[n]) for n in range(1, 5))


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="no key phrase"):
        Template("own", "anything goes")


def test_query_distinguishes_license_names_from_notices(spark, tmp_path):
    texts = [
        "See MIT License. Licensed under the Apache License, Version 2.0",
        "mit license",
        None,
    ]
    create_corpus_df(spark, [*texts, "CC BY-NC 4.0"]).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    expected = [
        (0, 11, 2, 1, 6, "apache,mit", "apache,apache-2.0,mit", 1.0),
        (1, 2, 1, 0, 0, "mit", "mit", 0.5),
        (2, 0, 0, None, None, "", "", 0.0),
        (3, 5, 0, None, None, "", "cc-by-nc", 1.0),
    ]
    assert_same_rows(queries.license_labels(spark, str(tmp_path)), expected)

"""Test benchmark contamination detection with synthetic questions inserted into documents."""

import pytest

from cinelake.llm import decontamination, queries
from cinelake.llm.decontamination import find_benchmark_items
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.documents import (
    LONG,
    EDGE_CASE_ROWS,
    REPEATED,
    collect_by_doc_id,
    create_corpus_df,
    generate_prose,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} there. On the way back {} carries {} baskets for "
    "{}. How far has {} walked in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", "Tom", "two", "Ann", "Tom"
)
NUMERIC_QUESTION = "Sort 14 9 27 3 81 56 42 7 19 64 33 5 70 11"
GERMAN_QUESTION = (
    "wie groß ist die straße vor dem großen haus am fuß des berges bei nacht"
)
BENCHMARK_ITEMS = [
    (7, ORIGINAL_QUESTION),
    (8, NUMERIC_QUESTION),
    (9, GERMAN_QUESTION),
    (10, None),
    (11, ""),
    (12, "the market"),
]


def create_benchmark_df(spark, items):
    return create_df(spark, items, "item_id long, text string")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("index_bytes", [2**20, 0], ids=["broadcast", "shuffled"])
def test_detects_items_with_consistent_slot_substitutions(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", index_bytes)
    expected = {
        ORIGINAL_QUESTION: (7, 28, 0),
        ORIGINAL_QUESTION.upper(): (7, 28, 0),
        ORIGINAL_QUESTION.title(): (7, 28, 0),
        ORIGINAL_QUESTION.replace(" m", " M")
        .replace(" b", " B")
        .replace(" w", " W"): (7, 28, 0),
        ORIGINAL_QUESTION.lower().replace(" ", " |\n"): (7, 28, 0),
        QUESTION_TEMPLATE.format(
            "Zoë", "1,250.5", "km", "Raj", "Zoë", 12, "Raj", "Zoë"
        ): (7, 28, 5),
        ORIGINAL_QUESTION.replace("there.", "there, as agreed."): (7, 28, 0),
        " ".join(ORIGINAL_QUESTION.split()[:13]): (7, 13, 0),
        " ".join(ORIGINAL_QUESTION.split()[:12]): (None, 0, 0),
        QUESTION_TEMPLATE.format("Zoë", 4, "km", "Raj", "Max", 12, "Ida", "Uli"): (
            None,
            0,
            0,
        ),
        QUESTION_TEMPLATE.format("Zoë", 4, "km", "On", "Zoë", 12, "On", "Zoë").replace(
            "How", "Zoë"
        ): (
            None,
            0,
            0,
        ),
        NUMERIC_QUESTION: (8, 15, 0),
        "Scores 1 2 3 4 5 6 7 8 9 10 11 12 13 14": (None, 0, 0),
        GERMAN_QUESTION.upper(): (9, 15, 0),
    }
    texts = [
        f"{generate_prose(n, 40)} {text} {generate_prose(-n, 40)}"
        for n, text in enumerate(expected)
    ]
    result = collect_by_doc_id(
        find_benchmark_items(
            create_corpus_df(spark, texts), create_benchmark_df(spark, BENCHMARK_ITEMS)
        )
    )
    rows = [result[n] for n in range(len(texts))]
    assert [(r.item_id, r.matched_words, r.changed_slots) for r in rows] == [
        *expected.values()
    ]
    assert all(row.contaminated == (row.item_id is not None) for row in rows)


def test_common_phrases_do_not_cause_join_explosion(spark, monkeypatch):
    original_align = decontamination._alignments
    hit_counts = []

    def counting_align(hits):
        hit_counts.append(hits.count())
        return original_align(hits)

    monkeypatch.setattr(decontamination, "_alignments", counting_align)
    common_phrase = "which of the following statements is true of this"
    items = [(n, f"{common_phrase} item {generate_prose(n, 20)}") for n in range(300)]
    texts = [
        f"{generate_prose(1000 + n, n % 50)} {common_phrase} page {generate_prose(5000 + n, 9)}"
        for n in range(2000)
    ]
    result = find_benchmark_items(
        create_corpus_df(spark, [*texts, items[7][1]]),
        create_benchmark_df(spark, items),
    )
    assert_same_rows(
        result.filter("contaminated").select("doc_id", "item_id"), [(2000, 7)]
    )
    assert sum(hit_counts) < 10 * len(items)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        *BENCHMARK_ITEMS,
        *BENCHMARK_ITEMS,
        (6, ORIGINAL_QUESTION),
        (None, REPEATED),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (None, ORIGINAL_QUESTION),
        (20, f"{LONG} {ORIGINAL_QUESTION}"),
    ]
    result = find_benchmark_items(
        create_corpus_df(spark, rows), create_benchmark_df(spark, items)
    )
    expected = [(n, int(text == REPEATED), None) for n, text in EDGE_CASE_ROWS]
    expected += [(None, 2, 6), (20, 2, 6)]
    assert_same_rows(result.select("doc_id", "n_items", "item_id"), expected)


def test_query_flags_only_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    docs, items = (
        queries.read_corpus_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    item_texts = [item.text.upper() for item in items]
    expected = [
        (row.doc_id, any(map(row.text.upper().__contains__, item_texts)))
        for row in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result = queries.benchmark_leaks(spark, sample_dir)
    assert_same_rows(result.select("doc_id", "contaminated"), expected)

"""Test pipeline stages on known cases and every query on empty tables. All text is synthetic."""

import pytest

import corpus_pipeline
from cinelake.llm import __main__ as command_line
from cinelake.llm import queries
from cinelake.scratch import materialize
from cinelake.sources.tables import table_path
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    REPEATED,
    create_corpus_df,
    generate_prose,
)

QUESTION = generate_prose(700, 30)
CLEAN_DOCS = [(n, generate_prose(n, 120)) for n in range(100, 200)]
TOXIC_DOCS = [
    (n, f"{generate_prose(n, 20)} grunk {generate_prose(n + 300, 20)} snarf grunk")
    for n in range(200, 240)
]
EXACT_DUPLICATE = (300, CLEAN_DOCS[0][1].replace(" ", "\n"))
NEAR_DUPLICATE = (301, CLEAN_DOCS[1][1] + " the end")
CONTAMINATED_DOC = (302, f"{generate_prose(701, 50)} {QUESTION}")
ROWS = [
    *EDGE_CASE_ROWS,
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    EXACT_DUPLICATE,
    NEAR_DUPLICATE,
    CONTAMINATED_DOC,
]

# Rows that each filtering stage is expected to drop from `ROWS`.
DROPPED_BY_STAGE = {
    "toxicity": TOXIC_DOCS,
    "exact_dedup": [EXACT_DUPLICATE, (4, REPEATED), (2, ""), (None, None)],
    "near_dedup": [EXACT_DUPLICATE, (4, REPEATED), NEAR_DUPLICATE],
    "decontamination": [CONTAMINATED_DOC],
}
STAGES = dict(corpus_pipeline.STAGES)


def write_tables(spark, data_dir, docs, labels, benchmark_items) -> str:
    tables = {
        "documents": create_corpus_df(spark, docs),
        "labels": create_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_df(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_DOCS] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS
    ]
    return write_tables(
        spark, tmp_path_factory.mktemp("planted"), ROWS, labels, [(1, QUESTION)]
    )


@pytest.fixture(scope="module")
def bare_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("bare"), [], [], [])


@pytest.mark.parametrize("name", DROPPED_BY_STAGE)
def test_stage_drops_expected_rows_and_preserves_others(spark, planted_dir, name):
    docs_df = queries.read_corpus_table(spark, planted_dir)
    expected = list(ROWS)
    for row in DROPPED_BY_STAGE[name]:
        expected.remove(row)
    filtered_df = materialize(STAGES[name](spark, docs_df, planted_dir))
    assert filtered_df.schema == docs_df.schema
    assert_same_rows(filtered_df, create_corpus_df(spark, expected))


def test_pipeline_packs_documents_that_pass_all_filters(spark, planted_dir):
    packed_df = (
        corpus_pipeline.run(spark, planted_dir).filter("start = 0").select("doc_id")
    )
    expected = [1, 3, 4, 4, None, -5, 2**62, *range(100, 200)]
    assert_same_rows(packed_df, [(doc_id,) for doc_id in expected])


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.repeated_strings,
        queries.repeated_chunks,
        queries.token_counts,
        queries.license_labels,
        queries.exact_copies,
        queries.secret_spans,
        queries.toxicity_scores,
        queries.benchmark_leaks,
        queries.near_copies,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, bare_dir, query):
    result_df = query(spark, bare_dir)
    assert result_df.columns[0] == "doc_id" and result_df.collect() == []


def test_query_runs_from_cli(spark, planted_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "job_session", lambda name: spark)
    command_line.main(
        ["secret_spans", "--data", planted_dir, "--output", str(tmp_path / "spans")]
    )
    assert spark.read.parquet(str(tmp_path / "spans")).count() == len(ROWS)

"""Test the language models on hand-computed cases and the classifier on held-out texts. Insults are made up."""

import pickle
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from cinelake.llm import queries
from cinelake.llm.toxicity import classifier
from cinelake.llm.toxicity.classifier import fit_toxicity
from cinelake.llm.toxicity.kneser_ney import BigramCounts, BigramModel, shared_backoff
from cinelake.sources.tables import table_path
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.documents import (
    LONG,
    EDGE_CASE_ROWS,
    WORDS,
    collect_by_doc_id,
    create_corpus_df,
    generate_prose,
)


def generate_toxic_text(seed: int) -> str:
    """Generate prose with four insults that share a stem and have random, rarely repeated suffixes."""
    suffixes = Random(seed).sample(WORDS, 4)
    return " ".join(
        f"{generate_prose(4 * seed + n, 25)} “Grunk{suffix}”!"
        for n, suffix in enumerate(suffixes)
    )


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id long, toxic int").withColumn(
        "text", lit("unused")
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_prose(-n, 100))
        for n in range(10, 410)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in docs]
    labels += [(1, 0), (2, None), (None, 1), (4, 0), (4, 0), (10, 0), (999_999, 1)]
    return fit_toxicity(
        create_corpus_df(spark, [*docs, *EDGE_CASE_ROWS]),
        create_labels_df(spark, labels),
    )


def test_kneser_ney_matches_hand_computed_probabilities():
    """Use a three-token vocabulary: one class has bigrams (0, 0) x3 and (0, 1) x1, the other (2, 1) x5."""
    first_counts = BigramCounts(np.array([0, 1]), np.array([3, 1]))
    backoff = shared_backoff(
        [first_counts, BigramCounts(np.array([7]), np.array([5]))], 3
    )
    assert backoff == pytest.approx([2 / 6, 3 / 6, 1 / 6])
    bigram_probs = (
        BigramModel(first_counts, backoff).probabilities(np.arange(9)).reshape(3, 3)
    )
    unigram_probs = np.array([0.25 / 2, 0.25 / 2, 0]) + 0.75 * backoff
    assert bigram_probs[0] == pytest.approx(
        np.array([2.25, 0.25, 0]) / 4 + 1.5 / 4 * unigram_probs
    )
    assert bigram_probs[1] == pytest.approx(unigram_probs)
    assert bigram_probs.sum(axis=1) == pytest.approx(1)


def test_pickled_model_detects_unseen_variants_at_any_text_length(spark, model):
    texts = [
        generate_toxic_text(1000),
        generate_toxic_text(1001).upper(),
        generate_toxic_text(1002) * 500,
        generate_prose(1003, 100),
        LONG,
    ]
    scored = collect_by_doc_id(
        pickle.loads(pickle.dumps(model)).score(create_corpus_df(spark, texts))
    )
    assert [scored[n].score > queries.TOXICITY_THRESHOLD for n in range(5)] == [
        True
    ] * 3 + [False] * 2
    assert scored[2].log_ratio == pytest.approx(scored[0].log_ratio, rel=0.05)


def test_edge_case_rows_get_low_scores(spark, model):
    scored_df = model.score(create_corpus_df(spark, EDGE_CASE_ROWS))
    is_low = col("score").between(0, 0.1)
    assert_same_rows(
        scored_df.select("doc_id", is_low),
        [(doc_id, True) for doc_id, _ in EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize("mark", [0, 1])
def test_single_class_model_always_predicts_training_label(spark, mark):
    docs_df = create_corpus_df(spark, ["some words", None])
    scored_df = fit_toxicity(docs_df, create_labels_df(spark, [(0, mark)])).score(
        docs_df
    )
    assert [row.score for row in scored_df.collect()] == [mark, mark]


def test_training_examples_are_capped_per_class(spark):
    docs_df = create_corpus_df(spark, [generate_prose(n, 5) for n in range(100)])
    labels_df = create_labels_df(spark, [(n, int(n < 4)) for n in range(1000)])
    examples_df = classifier._sample_examples(docs_df, labels_df, per_class=10)
    assert_same_rows(examples_df.groupBy("toxic").count(), [(True, 4), (False, 10)])


def test_held_out_recall_and_precision(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    actual, predicted = np.array(scored_df.select("toxic", "predicted").collect()).T
    # Allow for label noise: about 5% of the texts labelled toxic are junk with no insults.
    assert predicted[actual == 1].mean() > 0.9 and actual[predicted == 1].mean() > 0.95


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    original_dir = str(data_root / "sf0.001")
    flipped_dir = str(tmp_path)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    labels_df = queries.read_corpus_table(spark, original_dir, "labels")
    labels_df = labels_df.withColumn(
        "toxic", F.abs(is_held_out.cast("int") - col("toxic"))
    )
    labels_df.write.parquet(table_path(flipped_dir, "labels"))
    queries.read_corpus_table(spark, original_dir).write.parquet(
        table_path(flipped_dir, "documents")
    )
    assert_same_rows(
        *(
            queries.toxicity_scores(spark, data_dir)
            for data_dir in (original_dir, flipped_dir)
        )
    )

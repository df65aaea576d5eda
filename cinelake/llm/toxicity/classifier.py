"""Training of per-class language models and calibration of their log-ratio into a probability.

A text's log-ratio is its log-likelihood under the toxic model minus that under the non-toxic model,
divided by its word count. Spark counts the words and bigrams; the models store only those counts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from cinelake.llm.corpus import keyed, select_texts, working_tables
from cinelake.llm.near_dedup.sketches import shingle_sets
from cinelake.llm.tasks import Columns, map_partitions, map_texts, slice_batches
from cinelake.llm.toxicity.kneser_ney import BigramCounts, BigramModel, shared_backoff
from cinelake.llm.toxicity.stems import StemTokenizer, select_stems
from cinelake.scratch import materialize

# Hold out one in this many examples, so calibration uses the log-ratios of unseen texts.
CALIBRATION_FOLDS = 4

_FAMILY_WORDS = 5
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ClassModels:
    """The non-toxic and toxic language models and their shared tokenizer."""

    stems: StemTokenizer
    ordinary: BigramModel
    toxic: BigramModel

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-ratio, or 0 for a text with no words."""
        bigrams, row_indices = self.stems.bigrams(texts)
        bigram_log_ratios = np.log(
            self.toxic.probabilities(bigrams) / self.ordinary.probabilities(bigrams)
        )
        word_counts = np.bincount(row_indices, minlength=len(texts))
        return np.bincount(row_indices, bigram_log_ratios, len(texts)) / np.maximum(
            word_counts, 1
        )


@dataclass(frozen=True)
class Calibration:
    """Platt scaling (Platt, 1999) of log-ratios, with arcsinh damping beyond `scale`."""

    scale: float
    slope: float
    intercept: float

    @classmethod
    def fit(cls, log_ratios: np.ndarray, is_toxic: np.ndarray) -> "Calibration":
        """Fit the logistic curve. It is constant 0 if no example is toxic, and 1 if all are."""
        toxic = log_ratios[is_toxic]
        non_toxic = log_ratios[~is_toxic]
        if not (len(toxic) and len(non_toxic)):
            return cls(1.0, 0.0, np.inf if len(toxic) else -np.inf)
        scale = max(abs(np.median(toxic) - np.median(non_toxic)), 0.01)
        targets = np.where(is_toxic, 1 - 1 / (len(toxic) + 2), 1 / (len(non_toxic) + 2))
        features = np.stack([np.arcsinh(log_ratios / scale), np.ones(len(log_ratios))])
        weights = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            predictions = _logistic(weights @ features)
            hessian = (
                features * predictions * (1 - predictions)
            ) @ features.T + 1e-3 * np.eye(2)
            weights += np.linalg.solve(hessian, features @ (targets - predictions))
        return cls(scale, *weights)

    def scores(self, log_ratios: np.ndarray) -> np.ndarray:
        """Convert log-ratios to toxicity probabilities."""
        return _logistic(
            self.slope * np.arcsinh(log_ratios / self.scale) + self.intercept
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A self-contained, picklable toxicity classifier that can score any corpus."""

    models: ClassModels
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `text_hash`, `log_ratio`, and `score` from 0 to 1.

        Scores depend only on the text, so ids may be null or duplicated. Texts that are null, empty
        or have no words get a log-ratio of 0 and the corresponding baseline score.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> Columns:
            log_ratios = model_broadcast.value.models.log_ratios(texts)
            return [log_ratios, model_broadcast.value.calibration.scores(log_ratios)]

        return map_texts(
            keyed(docs).drop("id"), score_batch, "log_ratio double, score double"
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, examples_per_class: int = 20_000
) -> ToxicityModel:
    """Train a classifier on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    To bound the model size, at most `examples_per_class` labelled documents per class are sampled
    by a hash of their id. Null ids and labels are ignored. A duplicated id counts once, as toxic if
    any of its labels is toxic, and texts are deduplicated within each class. Every score is 0 if
    there are no toxic examples, and 1 if there are only toxic examples.
    """
    with working_tables(docs.sparkSession):
        examples = materialize(_sample_examples(docs, labels, examples_per_class))
        models = _fit_models(examples)
        is_holdout = xxhash64("text") % CALIBRATION_FOLDS == 0
        splits_have_both_classes = (
            examples.select(is_holdout, "toxic").distinct().count() == 4
        )
        if splits_have_both_classes:
            train_split_models = _fit_models(examples.filter(~is_holdout))
            return ToxicityModel(
                models, _calibrate(train_split_models, examples.filter(is_holdout))
            )
        return ToxicityModel(models, _calibrate(models, examples))


def _sample_examples(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = materialize(
        doc_labels.join(select_texts(docs).select("doc_id").distinct(), "doc_id")
    )
    toxic, non_toxic = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for label in (True, False)
    )
    sampled = select_texts(docs).join(broadcast(toxic.union(non_toxic)), "doc_id")
    deduplicated = sampled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return _drop_near_duplicates(deduplicated)


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates so a widely copied toxic text does not make all its words look toxic."""

    def add_min_shingle(batches):
        for batch in slice_batches(batches):
            min_shingles = [
                shingles[:1].tobytes()
                for shingles in shingle_sets(batch["text"], _FAMILY_WORDS)
            ]
            yield [batch["toxic"], batch["text"], min_shingles]

    schema = "toxic boolean, text string, least binary"
    fingerprinted = map_partitions(examples, add_min_shingle, schema)
    return (
        fingerprinted.groupBy("least", "toxic")
        .agg(F.max("text").alias("text"))
        .drop("least")
    )


def _fit_models(examples: DataFrame) -> ClassModels:
    tokenizer = select_stems(examples)

    def count_bigrams(batches):
        for batch in slice_batches(batches):
            bigrams, row_indices = tokenizer.bigrams(batch["text"])
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_indices]
            for label in (False, True):
                unique_bigrams, counts = np.unique(
                    bigrams[is_toxic == label], return_counts=True
                )
                yield [np.full(len(unique_bigrams), int(label)), unique_bigrams, counts]

    partial_counts = map_partitions(
        examples, count_bigrams, "toxic long, bigram long, count long"
    )
    rows = sorted(partial_counts.groupBy("toxic", "bigram").sum("count").collect())
    labels, bigrams, counts = np.array(rows, np.int64).reshape(-1, 3).T
    counts_by_class = [
        BigramCounts(bigrams[labels == label], counts[labels == label])
        for label in (0, 1)
    ]
    backoff_probs = shared_backoff(counts_by_class, tokenizer.size)
    return ClassModels(
        tokenizer,
        *(
            BigramModel(bigram_counts, backoff_probs)
            for bigram_counts in counts_by_class
        ),
    )


def _calibrate(models: ClassModels, examples: DataFrame) -> Calibration:
    scored = map_texts(
        examples, lambda texts: [models.log_ratios(texts)], "log_ratio double"
    )
    labels, log_ratios = np.array(sorted(scored.collect()), float).reshape(-1, 2).T
    return Calibration.fit(log_ratios, labels == 1)


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))

"""Stem-based tokenization for the toxicity language models.

Most words are equally frequent in both classes, so estimating them separately would only add
noise. A word therefore gets a dedicated token only if it starts with a stem that is significantly
more frequent in toxic text. All other words share one out-of-vocabulary token. Stemming pools the
counts of an insult's rare inflections and misspellings.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    log,
    substring,
    when,
)

from cinelake.llm.arrays import LOWER_ALPHANUMERIC, group_indices, split_words
from cinelake.llm.tasks import map_partitions, slice_batches
from cinelake.operators.ranking import first_per_key
from cinelake.scratch import materialize

# A stem is a word prefix of one of these lengths, or the whole word including its end marker.
STEM_LENGTHS = range(3, 9)
# A stem must be this many times more frequent in toxic text (G-test, significance level 0.001).
MIN_LIFT = 3
MIN_G_STATISTIC = 10.83

_END_MARK = " "
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


class StemTokenizer:
    """Converts texts to token bigrams. Each word maps to its first matching entry in `stems`."""

    def __init__(self, stems: Sequence[str]):
        self._stems = pa.array(stems, pa.string())
        self._other = len(stems)
        self._start = len(stems) + 1
        self.size = len(stems) + 2

    def bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's bigram id (`previous_token * size + token`) and text index."""
        vocab, word_ids, text_indices = _index_words(texts)
        vocab_tokens = np.full(len(vocab), self._other)
        for stems in [
            vocab,
            *(pc.utf8_slice_codeunits(vocab, 0, n) for n in STEM_LENGTHS),
        ]:
            stem_ids = pc.index_in(stems, self._stems).fill_null(self._other)
            vocab_tokens = np.minimum(vocab_tokens, stem_ids.to_numpy())
        tokens = vocab_tokens[word_ids]
        previous_tokens = np.where(
            np.diff(text_indices, prepend=-1) > 0, self._start, np.roll(tokens, 1)
        )
        return previous_tokens * self.size + tokens, text_indices


def select_stems(examples: DataFrame) -> StemTokenizer:
    """Build a tokenizer from significant stems in `examples` (`text`, `toxic`), highest G first."""
    batch_counts = map_partitions(
        examples, _count_words, "word string, toxic long, ordinary long"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "ordinary")]
    word_counts = materialize(batch_counts.groupBy("word").agg(*sum_exprs))
    totals = word_counts.agg(*sum_exprs).first()
    if not (totals.toxic and totals.ordinary):
        return StemTokenizer([])
    prefixes = array("word", *(substring("word", 1, length) for length in STEM_LENGTHS))
    candidates = word_counts.withColumn("stem", explode(array_distinct(prefixes)))
    toxic_fraction = (
        MIN_LIFT * totals.toxic / (MIN_LIFT * totals.toxic + totals.ordinary)
    )

    def find_significant_stems(word_stems: DataFrame) -> DataFrame:
        scores = (
            word_stems.groupBy("stem")
            .agg(*sum_exprs)
            .select("stem", _g_statistic(toxic_fraction))
        )
        return scores.filter(col("evidence") >= MIN_G_STATISTIC)

    # A short stem may be significant only because of a longer one, so assign each word to its
    # best stem and retest.
    order_by = [desc("evidence"), F.length("stem").desc(), "stem"]
    best_stems = first_per_key(
        candidates.join(find_significant_stems(candidates), "stem"), ["word"], order_by
    )
    return StemTokenizer(
        [
            row.stem
            for row in find_significant_stems(best_stems).orderBy(order_by).collect()
        ]
    )


def _g_statistic(toxic_fraction: float) -> Column:
    """Return the one-sided G statistic for a stem's toxic proportion exceeding `toxic_fraction`."""
    toxic = col("toxic")
    ordinary = col("ordinary")
    total = toxic + ordinary

    def g_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    statistic = g_term(toxic, total * toxic_fraction) + g_term(
        ordinary, total * (1 - toxic_fraction)
    )
    return (
        when(toxic > total * toxic_fraction, statistic).otherwise(0).alias("evidence")
    )


def _index_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary (with end markers), and each word's vocabulary id and text index."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, r" \0 "
    )
    words, offsets = split_words(normalized, LOWER_ALPHANUMERIC)
    words = words.dictionary_encode()
    vocab = pc.binary_join_element_wise(
        words.dictionary.cast(pa.string()), _END_MARK, ""
    )
    return vocab, words.indices.to_numpy(), group_indices(offsets)


def _count_words(batches):
    """Yield each word's document frequency in toxic and non-toxic texts, per batch slice."""
    for batch in slice_batches(batches):
        vocab, word_ids, text_indices = _index_words(batch["text"])
        word_text_keys, _ = np.unique(
            word_ids.astype(np.int64) * len(batch) + text_indices, return_counts=True
        )
        word_ids, text_indices = np.divmod(word_text_keys, len(batch))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        yield [
            vocab,
            np.bincount(word_ids[is_toxic], minlength=len(vocab)),
            np.bincount(word_ids[~is_toxic], minlength=len(vocab)),
        ]

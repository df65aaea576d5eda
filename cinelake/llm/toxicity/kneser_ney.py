"""Interpolated Kneser-Ney bigram models with a shared final back-off distribution."""

from typing import NamedTuple

import numpy as np

DISCOUNT = 0.75


class BigramCounts(NamedTuple):
    """Sorted `bigrams`, encoded as `prev_token * vocab_size + token`, and their counts."""

    bigrams: np.ndarray
    counts: np.ndarray


def shared_backoff(counts_by_class: list[BigramCounts], vocab_size: int) -> np.ndarray:
    """Return each token's continuation probability across all classes, with add-one smoothing."""
    unique_bigrams = np.unique(
        np.concatenate([bigram_counts.bigrams for bigram_counts in counts_by_class])
    )
    continuation_counts = (
        np.bincount(unique_bigrams % vocab_size, minlength=vocab_size) + 1
    )
    return continuation_counts / continuation_counts.sum()


class BigramModel:
    """A model that interpolates discounted bigram and continuation counts with `backoff_probs`."""

    def __init__(self, bigram_counts: BigramCounts, backoff_probs: np.ndarray):
        self._size = len(backoff_probs)
        prev_tokens, tokens = np.divmod(bigram_counts.bigrams, self._size)
        continuation_counts = np.bincount(tokens, minlength=self._size)
        continuation_probs = np.maximum(continuation_counts - DISCOUNT, 0) / max(
            len(tokens), 1
        )
        self._unigram = (
            continuation_probs + (1 - continuation_probs.sum()) * backoff_probs
        )

        context_counts = np.bincount(prev_tokens, bigram_counts.counts, self._size)
        discounted_probs = (bigram_counts.counts - DISCOUNT) / context_counts[
            prev_tokens
        ]
        self._left_over = 1 - np.bincount(prev_tokens, discounted_probs, self._size)
        # Append a sentinel larger than any bigram so `searchsorted` always returns a valid index.
        self._bigrams = np.append(bigram_counts.bigrams, self._size**2)
        self._discounted = np.append(discounted_probs, 0)

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(token | previous token) for each bigram."""
        prev_tokens, tokens = np.divmod(bigrams, self._size)
        indices = np.searchsorted(self._bigrams, bigrams)
        discounted_probs = np.where(
            self._bigrams[indices] == bigrams, self._discounted[indices], 0
        )
        return discounted_probs + self._left_over[prev_tokens] * self._unigram[tokens]

"""Shingle sets, and their one-permutation MinHash signatures with optimal densification."""

from functools import cached_property
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cinelake.llm.arrays import (
    byte_class,
    combine_hashes,
    group_indices,
    mix_hash,
    split_words,
)

ROWS_PER_BAND = 7
PARITY_LONGS = 16

_NOT_WHITESPACE = ~byte_class((0x09, 0x0D), (0x20, 0x20))


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_words` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace, with A to Z lower-cased. Fewer words make one shingle.
    """
    words, bounds = split_words(pc.ascii_lower(texts), _NOT_WHITESPACE)
    words = words.dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[words.indices.to_numpy()]
    words_left = bounds[1:][group_indices(bounds)] - np.arange(len(hashes))
    shingles = hashes
    for offset in range(1, shingle_words):
        shingles = combine_hashes(
            shingles, np.roll(hashes, -offset) * (words_left > offset)
        )
    starts, ends = bounds[:-1], bounds[1:]
    ends = np.minimum(np.maximum(ends - shingle_words + 1, starts + 1), ends)
    return [_sorted_distinct(shingles[start:end]) for start, end in zip(starts, ends)]


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Build a parity bitmap in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference.
    """
    num_bits = 64 * PARITY_LONGS
    counts = np.bincount(
        (shingles % np.uint64(num_bits)).astype(np.intp), minlength=num_bits
    )
    return np.packbits(counts & 1).view(np.int64)


class Banding:
    """LSH banding with enough bands for a false negative rate of `miss_rate` at `similarity`."""

    def __init__(self, similarity: float, miss_rate: float):
        band_miss_prob = 1 - similarity**ROWS_PER_BAND
        self.bands = ceil(log(miss_rate) / log(band_miss_prob)) if band_miss_prob else 1
        self.bins = self.bands * ROWS_PER_BAND
        self._bin_starts = np.arange(self.bins, dtype=np.uint64) * np.uint64(
            2**64 // self.bins
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return a non-empty set's signature: its minimum hash in each bin of the hash range.

        Each empty bin probes the other bins in its own random order, which is the same for all
        sets, and takes the value of the first non-empty one (Shrivastava, 2017).
        """
        bin_offsets = shingles.searchsorted(self._bin_starts)
        is_filled = bin_offsets < np.append(bin_offsets[1:], len(shingles))
        source_bins = self._probes[is_filled].min(axis=0) % self.bins
        return shingles[bin_offsets[source_bins]]

    def buckets(self, sets: list[np.ndarray]) -> list[np.ndarray]:
        """Return one bucket hash per signature band for each set. Empty sets have no buckets."""
        signatures = [self.signature(shingles) for shingles in sets if len(shingles)]
        banded = np.array(signatures, np.uint64).reshape(-1, self.bands, ROWS_PER_BAND)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(ROWS_PER_BAND):
            buckets = combine_hashes(buckets, banded[:, :, row])
        bucket_iter = iter(buckets.view(np.int64))
        return [
            next(bucket_iter) if len(shingles) else np.empty(0, np.int64)
            for shingles in sets
        ]

    @cached_property
    def _probes(self) -> np.ndarray:
        """Probe order table used for densification.

        Entry [source, bin] is `attempt * bins + source`, where `bin` probes `source` on `attempt`.
        """
        random_keys = mix_hash(mix_hash(np.arange(self.bins**2, dtype=np.uint64)))
        random_keys = random_keys.reshape(self.bins, self.bins)
        np.fill_diagonal(random_keys, 0)
        attempts = random_keys.argsort(axis=0).argsort(axis=0)
        return (attempts * self.bins + np.arange(self.bins)[:, None]).astype(np.uint32)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])

"""NumPy and Arrow primitives for byte-level text processing."""

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with well-distributed bits, from the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Build a boolean lookup table marking the byte values in any of the inclusive `ranges`."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


# Digits, the letters a to z, and all non-ASCII bytes.
LOWER_ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts`, and their start offsets plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and byte `offsets`. Inverse of `byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Tokenize into runs of `word_bytes`. Return a flat word array and per-text offsets into it."""
    data, offsets = byte_view(texts)
    is_word_byte = word_bytes[data]
    follows_word_byte = np.append(False, is_word_byte)
    follows_word_byte[offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_data = data[is_word_byte]
    words = binary_array(
        word_data,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_data)),
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return each item's group index, given the group boundaries `bounds`."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values."""
    values = values * _GOLDEN_RATIO + _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix_hash(first) + second


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def subdivide(bounds: np.ndarray, max_length: int) -> np.ndarray:
    """Split oversized intervals in the sorted `bounds` by adding a boundary every `max_length`."""
    oversized = np.flatnonzero(bounds[1:] - bounds[:-1] > max_length)
    if not len(oversized):
        return bounds
    extra_bounds = [
        np.arange(bounds[i] + max_length, bounds[i + 1], max_length) for i in oversized
    ]
    return np.sort(np.concatenate([bounds, *extra_bounds]))
